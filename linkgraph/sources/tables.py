"""Reading and writing stored tables: Parquet folders and JDBC databases.

Every stored table in the pipeline (pages, edges, link counts, page degrees,
token counts, link lifetimes) goes through the same two functions per format;
tables differ only in columns and save mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """A named Parquet table under ``base`` (a file or a folder of files).

    With ``schema`` the columns and types are declared rather than taken
    from whatever the files hold.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(base, name))


def write_table(
    df: DataFrame,
    path: str,
    mode: str = "overwrite",
    partition_by: list[str] | None = None,
) -> None:
    """Write a Parquet table; ``partition_by`` enables partition pruning on read."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


# --- JDBC ------------------------------------------------------------------


def encode_arrays(df: DataFrame) -> DataFrame:
    """Array columns as JSON text, for databases without an array type."""
    return df.select(
        *[
            F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.ArrayType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def decode_arrays(df: DataFrame, array_columns: dict[str, str]) -> DataFrame:
    """Inverse of :func:`encode_arrays`: ``{column: element type}`` parsed from JSON."""
    for name, element in array_columns.items():
        df = df.withColumn(name, F.from_json(F.col(name), f"array<{element}>"))
    return df


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    mode: str = "append",
    properties: dict[str, str] | None = None,
    column_types: dict[str, str] | None = None,
    batch_size: int = 10000,
) -> None:
    """Append or overwrite a database table; executors write in parallel.

    ``column_types`` sets the created column types (e.g. ``VARCHAR(512)``)
    where the database's default for strings cannot be filtered on.
    """
    writer = df.write.format("jdbc").mode(mode).option("url", url).option("dbtable", table)
    writer = writer.option("batchsize", str(batch_size))
    if column_types:
        writer = writer.option("createTableColumnTypes", ", ".join(f"{k} {v}" for k, v in column_types.items()))
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 8,
    properties: dict[str, str] | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a table, split into ``num_partitions`` range queries on a numeric column."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", str(fetch_size))
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    return reader.load()
