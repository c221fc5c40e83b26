"""Writers: partitioned files, idempotent run exports, delimited text, JDBC, metric lines."""

from tallyflow.sinks.files import (
    preview, read_delimited_files, read_split, split_by_key, write_delimited, write_partitioned,
    write_run, write_text_lines)

__all__ = [
     "preview",
    "read_delimited_files", "read_split", "split_by_key",
    "write_delimited", "write_partitioned", "write_run", "write_text_lines",
]
