"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they run inside whole-stage code generation."""

from accesslens.functions.fields import (
    BYTE_RANGE_REGEX,
    caller_address,
    caller_subnet,
    is_error,
    object_of_uri,
    range_end,
    range_start,
    share_name,
    share_slug,
    status_code,
    table_name_for,
    uri_filesystem,
    uri_path,
    whitespace_trim,
)
from accesslens.functions.paths import (
    fits_layout,
    folder_day,
    folder_hour,
    folder_tuple,
    layout_category,
    log_folder,
    path_account,
    path_resource_group,
    path_subscription,
)
from accesslens.functions.times import ISO_TIME_REGEX, event_time, hour_start, utc_day

__all__ = [
    "BYTE_RANGE_REGEX",
    "ISO_TIME_REGEX",
    "caller_address",
    "caller_subnet",
    "event_time",
    "fits_layout",
    "folder_day",
    "folder_hour",
    "folder_tuple",
    "hour_start",
    "is_error",
    "layout_category",
    "log_folder",
    "object_of_uri",
    "path_account",
    "path_resource_group",
    "path_subscription",
    "range_end",
    "range_start",
    "share_name",
    "share_slug",
    "status_code",
    "table_name_for",
    "uri_filesystem",
    "uri_path",
    "utc_day",
    "whitespace_trim",
]
