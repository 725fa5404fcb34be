"""Readers and writers: Parquet tables, XML dumps and JDBC databases."""

from linkgraph.sources.tables import (
    decode_arrays,
    encode_arrays,
    read_jdbc,
    read_table,
    table_path,
    write_jdbc,
    write_table,
)

__all__ = [
    "decode_arrays",
    "encode_arrays",
    "read_jdbc",
    "read_table",
    "table_path",
    "write_jdbc",
    "write_table",
]
