"""Expressions over record fields: byte ranges, callers, status codes, objects,
client software and sender names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from accesslens.functions._util import as_col

# First 'bytes=<start>-<end>' in a download range header (case-sensitive,
# unanchored); both bounds are required.
BYTE_RANGE_REGEX = r"bytes=(\d+)-(\d+)"


def range_start(download_range: Column | str) -> Column:
    """Start of the first complete byte range as text; '' without one."""
    return F.regexp_extract(as_col(download_range), BYTE_RANGE_REGEX, 1)


def range_end(download_range: Column | str) -> Column:
    """End of the first complete byte range as text; '' without one."""
    return F.regexp_extract(as_col(download_range), BYTE_RANGE_REGEX, 2)


def caller_address(ip: Column | str) -> Column:
    """Client address without port: trimmed, cut before ':' when the value holds
    exactly one ':' (so IPv6 stays whole); NULL when nothing is left."""
    a = F.trim(as_col(ip))
    colons = F.length(a) - F.length(F.replace(a, F.lit(":"), F.lit("")))
    cut = F.when(colons == 1, F.substring_index(a, ":", 1)).otherwise(a)
    return F.when(F.length(cut) > 0, cut)


def caller_subnet(address: Column | str) -> Column:
    """The /24 network of an IPv4 address as written ('10.1.2.0/24'), 'other'
    for any other non-empty address and 'none' for NULL or empty."""
    a = as_col(address)
    ipv4 = r"^(\d+)\.(\d+)\.(\d+)\.(\d+)$"
    parts = [F.regexp_extract(a, ipv4, i) for i in range(1, 5)]
    # A number is valid when, without leading zeros, it has at most three
    # digits and is at most 255; the text itself is kept as written.
    valid = a.rlike(ipv4) & F.forall(
        F.array(*parts),
        lambda x: (F.length(F.ltrim(x, F.lit("0"))) <= 3)
        & (F.coalesce(F.ltrim(x, F.lit("0")).try_cast("int"), F.lit(0)) <= 255),
    )
    return (
        F.when(a.isNull() | (a == ""), F.lit("none"))
        .when(valid, F.concat(F.concat_ws(".", parts[0], parts[1], parts[2]), F.lit(".0/24")))
        .otherwise(F.lit("other"))
    )


def status_code(code: Column | str) -> Column:
    """Trimmed status code when it is exactly three digits, else NULL."""
    c = F.trim(as_col(code))
    return F.when(c.rlike(r"^\d{3}$"), c.cast("int"))


def is_error(code: Column | str) -> Column:
    """True when the trimmed status code is three digits of value 400 or more."""
    return F.coalesce(status_code(code) >= 400, F.lit(False))


def object_of_uri(uri: Column | str) -> Column:
    """The requested object: the uri up to its first '?'."""
    return F.substring_index(as_col(uri), "?", 1)


def uri_path(uri: Column | str) -> Column:
    """The text of a uri after its host and '/', up to '?'; NULL if absent or empty."""
    path = F.regexp_extract(as_col(uri), r"^[^/?]*://[^/?]*/([^?]*)", 1)
    return F.when(path != "", path)


def uri_filesystem(uri: Column | str) -> Column:
    """First path segment after the host of an http(s) uri; NULL if absent."""
    seg = F.regexp_extract(as_col(uri), r"^https?://[^/]*/([^/?]+)", 1)
    return F.when(seg != "", seg)


def whitespace_trim(text: Column | str) -> Column:
    """Trim any Unicode white space at both ends."""
    return F.regexp_replace(as_col(text), r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def share_slug(tenant_name: Column | str) -> Column:
    """Container name a receiver creates for a sender: white space trimmed,
    runs of white space replaced by '-', letters lower-cased."""
    trimmed = whitespace_trim(tenant_name)
    return F.lower(F.regexp_replace(trimmed, r"[\s\p{Z}]+", "-"))


# Share name prefix the receiver gives to an accepted share.
SHARE_NAME_PREFIX = "adls-share-logs-from-"


def share_name(slug: Column | str) -> Column:
    """Name of the received share for a sender slug."""
    return F.concat(F.lit(SHARE_NAME_PREFIX), as_col(slug))


def table_name_for(container: Column | str) -> Column:
    """Share table name: 'logs_' + container with non-alphanumerics as '_'."""
    return F.concat(F.lit("logs_"), F.regexp_replace(as_col(container), r"[^A-Za-z0-9]", "_"))
