"""Intermediate tables in the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkgraph.session import checkpoint_dir


def written(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the folder that ``spark.checkpoint.dir`` names, and read it from there.

    The result survives lost executors and has a known size, by which Spark
    chooses joins.  The files stay in the application's checkpoint folder.
    """
    spark = df.sparkSession
    folder = f"{checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def most_frequent(df: DataFrame, count: str, most: int) -> DataFrame:
    """The rows with the highest ``count``, at most ``most`` of them.

    Rows are cut at a level of the logarithm of the count, so only the number
    of rows per level reaches the driver, and rows of one level stay together.
    """
    level = F.floor(16 * F.log2(F.greatest(F.col(count), F.lit(1))))
    total, lowest = 0, None
    for row in df.groupBy(level.alias("level")).agg(F.count("*").alias("n")).orderBy(F.desc("level")).collect():
        total += row["n"]
        if total > most:
            break
        lowest = row["level"]
    return df.filter(level >= lowest) if lowest is not None else df.limit(0)
