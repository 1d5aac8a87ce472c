"""Edges of the pipeline: topic sources, landed-message files, JDBC and console."""

from spindle.sources.console import console_sink
from spindle.sources.files import message_file_stream, read_table, spread, table_path
from spindle.sources.jdbc import jdbc_append, jdbc_write_options, log_scan

__all__ = [
    "console_sink",
    "jdbc_append",
    "jdbc_write_options",
    "log_scan",
    "message_file_stream",
    "read_table",
    "spread",
    "table_path",
]
