"""Readers: raw request-log JSON trees and the stored tables."""

from accesslens.sources.raw_logs import scan_logs
from accesslens.sources.tables import TABLES, read_table

__all__ = ["TABLES", "read_table", "scan_logs"]
