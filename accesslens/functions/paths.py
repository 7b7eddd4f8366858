"""Parts of a log file's path inside a share.

A request-log file sits at
``logs/<category>/subscriptions/<sub>/resourceGroups/<rg>/providers/
Microsoft.Storage/storageAccounts/<account>/blobServices/default/
y=YYYY/m=MM/d=DD/h=HH/m=00/<file>.json``. The path names the sender's
subscription, resource group and account, which the records themselves do not
always carry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions._util import as_col
from accesslens.schema import LAYOUT_REGEX


def log_folder(path: Column | str) -> Column:
    """The folder right after 'logs/' (read, write, delete, or anything else)."""
    return F.regexp_extract(as_col(path), r"^logs/([^/]+)", 1)


def path_account(path: Column | str) -> Column:
    """The storage account: the segment after 'storageAccounts/'."""
    return F.regexp_extract(as_col(path), r"storageAccounts/([^/]*)", 1)


def path_subscription(path: Column | str) -> Column:
    """The subscription: the segment after 'subscriptions/'."""
    return F.regexp_extract(as_col(path), r"subscriptions/([^/]*)", 1)


def path_resource_group(path: Column | str) -> Column:
    """The text between '/resourceGroups/' and the next '/', case kept."""
    return F.regexp_extract(as_col(path), r"/resourceGroups/([^/]*)", 1)


def folder_hour(path: Column | str) -> Column:
    """The UTC hour named by the first y=, m=, d=, h= folders; NULL if invalid."""
    p = as_col(path)
    pattern = r"/y=(\d+)/m=(\d+)/d=(\d+)/h=(\d+)/"
    parts = [F.regexp_extract(p, pattern, i) for i in range(1, 5)]
    found = F.length(parts[0]) > 0
    # Digits are bounded before the cast so that a huge folder value cannot
    # overflow; try_make_timestamp rejects impossible dates and hours.
    small = F.greatest(*[F.length(x) for x in parts]) <= 9
    y, mo, d, h = [x.try_cast("int") for x in parts]
    return F.when(
        found & small,
        F.try_make_timestamp(y, mo, d, h, F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC")),
    )


def folder_day(path: Column | str) -> Column:
    """The date named by the first y=, m=, d= folders; NULL if invalid."""
    p = as_col(path)
    pattern = r"/y=(\d+)/m=(\d+)/d=(\d+)/"
    parts = [F.regexp_extract(p, pattern, i) for i in range(1, 4)]
    found = F.length(parts[0]) > 0
    small = F.greatest(*[F.length(x) for x in parts]) <= 9
    y, mo, d = [x.try_cast("int") for x in parts]
    stamp = F.try_make_timestamp(y, mo, d, F.lit(0), F.lit(0), F.lit(0).cast("decimal(16,6)"), F.lit("UTC"))
    return F.when(found & small, F.to_date(stamp))


def folder_tuple(path: Column | str) -> Column:
    """The text of the first y=/m=/d=/h= folders, e.g. 'y=2026/m=03/d=01/h=05'."""
    return F.regexp_extract(as_col(path), r"(y=[^/]*/m=[^/]*/d=[^/]*/h=[^/]*)/", 1)


def fits_layout(path: Column | str) -> Column:
    """True when a path relative to the share root is a request-log file."""
    return as_col(path).rlike("^" + LAYOUT_REGEX + "$") & ~as_col(path).contains("\n")


def layout_category(path: Column | str) -> Column:
    """Category of a path (absolute or relative to the share root) that ends in
    the request-log layout; '' when it does not."""
    return F.regexp_extract(as_col(path), "(?:^|/)" + LAYOUT_REGEX + "$", 1)
