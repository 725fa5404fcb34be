"""A folder of stored tables with versioned, atomic replacement.

Parquet folders cannot be overwritten while they are being read, and a job
that dies half-way through an overwrite leaves a broken table.  So every
write of a table goes to a new version folder (``<table>/v=<n>``) and the
table's current version is the highest one that finished (has ``_SUCCESS``).
Rewriting a table is then safe to retry: a failed attempt leaves an
unfinished folder that readers ignore.

A table partitioned by one column can also be changed in part: the replaced
partitions go to ``<table>/v=<n>.<m>``, and readers take each partition from
the latest folder that has it.  Nothing else is rewritten.

Paths go through Hadoop's FileSystem API, so the store can live on any
shared storage Spark can write (HDFS, object stores, a local folder in tests).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkgraph.session import checkpoint_dir


class Store:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._path_cls = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._path_cls(self.root).getFileSystem(conf)
        self._made: list[str] = []

    # -- paths -------------------------------------------------------------

    def table_root(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _versions(self, table: str) -> list[int]:
        root = self._path_cls(self.table_root(table))
        if not self._fs.exists(root):
            return []
        found = []
        for status in self._fs.listStatus(root):
            name = status.getPath().getName()
            if name[:2] == "v=" and name[2:].isdigit() and self._fs.exists(self._path_cls(status.getPath(), "_SUCCESS")):
                found.append(int(name[2:]))
        return sorted(found)

    def current_path(self, table: str, at_most: int | None = None) -> str | None:
        versions = [v for v in self._versions(table) if at_most is None or v <= at_most]
        return f"{self.table_root(table)}/v={versions[-1]}" if versions else None

    def exists(self, table: str) -> bool:
        return self.current_path(table) is not None

    # -- read and write ------------------------------------------------------

    def read(self, table: str, at_most: int | None = None) -> DataFrame:
        """The newest finished version (or the newest not above ``at_most``)."""
        path = self.current_path(table, at_most)
        if path is None:
            raise FileNotFoundError(f"no finished version of table {table!r} under {self.root}")
        if not self._changes(path):
            return self.spark.read.parquet(path)
        parts = self._parts(path, "*")
        return self.spark.read.option("basePath", self.table_root(table)).parquet(*parts.values()).drop("v")

    def _changes(self, version: str) -> list[str]:
        """Finished folders of partial changes to a version, oldest first."""
        found = self._fs.globStatus(self._path_cls(f"{version}.*/_SUCCESS")) or []
        return sorted((f.getPath().getParent().toString() for f in found), key=lambda path: int(path.rsplit(".", 1)[1]))

    def _parts(self, version: str, column: str) -> dict[str, str]:
        """Where each partition of a version now is, by its folder name."""
        parts = {}
        for folder in [version, *self._changes(version)]:
            for status in self._fs.globStatus(self._path_cls(f"{folder}/{column}=*")) or []:
                parts[status.getPath().getName()] = status.getPath().toString()
        return parts

    def is_partitioned_by(self, table: str, column: str) -> bool:
        path = self.current_path(table)
        return path is not None and bool(self._parts(path, column))

    def replace_parts(self, table: str, df: DataFrame, column: str) -> None:
        """Replace the partitions of ``table`` that ``df`` has rows for; all others stay as they are.

        ``df`` may be computed from the table itself.  A failed attempt leaves an
        unfinished folder that readers ignore.
        """
        version = self.current_path(table)
        changes = self._changes(version)
        number = int(changes[-1].rsplit(".", 1)[1]) + 1 if changes else 1
        df.write.mode("overwrite").partitionBy(column).parquet(f"{version}.{number}")

    def read_batches(self, table: str, at_most: int | None = None) -> DataFrame:
        """All finished versions (not above ``at_most``) together, for tables to which every micro-batch adds its own rows."""
        versions = [v for v in self._versions(table) if at_most is None or v <= at_most]
        if not versions:
            raise FileNotFoundError(f"no finished version of table {table!r} under {self.root}")
        return self.spark.read.parquet(*[f"{self.table_root(table)}/v={v}" for v in versions])

    def write(self, table: str, df: DataFrame, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's next version and return it read back."""
        versions = self._versions(table)
        path = f"{self.table_root(table)}/v={(versions[-1] + 1) if versions else 1}"
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        self._made.append(path)
        return self.spark.read.parquet(path)

    def write_at(self, table: str, df: DataFrame, version: int) -> DataFrame:
        """Write ``df`` as exactly ``version`` of the table, replacing any earlier attempt.

        Streaming jobs key versions by micro-batch id: a batch replayed after a
        failure rewrites the same version from the same inputs.
        """
        path = f"{self.table_root(table)}/v={version}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def exists_at(self, table: str, at_most: int) -> bool:
        return self.current_path(table, at_most) is not None

    def prune(self, table: str, keep: int = 1) -> None:
        """Delete older versions of ``table`` that this store object wrote itself."""
        current = self.current_path(table)
        for path in list(self._made):
            if path.startswith(self.table_root(table) + "/") and path != current:
                versions = self._versions(table)
                if len(versions) > keep:
                    self._fs.delete(self._path_cls(path), True)
                    self._made.remove(path)


def scratch_store(spark: SparkSession, name: str) -> Store:
    """A new, empty store under the session's shared checkpoint folder."""
    return Store(spark, f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}")
