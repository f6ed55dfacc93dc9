"""Layer tables stored under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException

DEFAULT_FORMAT = "parquet"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = DEFAULT_FORMAT,
                partition_by: list | None = None, options: dict | None = None) -> None:
    """Store a table at a path. The format name is passed to Spark unchanged,
    so a misspelt format is an error rather than a silent fallback. Parquet is
    compressed with Zstandard, unless ``options`` say otherwise."""
    compressed = {"compression": "zstd"} if fmt == DEFAULT_FORMAT else {}
    writer = df.write.format(fmt).mode(mode).options(**compressed | (options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> DataFrame:
    return spark.read.format(fmt).load(path)


def table_exists(spark: SparkSession, path: str, fmt: str = DEFAULT_FORMAT) -> bool:
    """True when a readable table is stored at the path (an empty table counts)."""
    try:
        spark.read.format(fmt).load(path).schema
        return True
    except AnalysisException:
        return False


class LayerStore:
    """Named tables under a root folder: <root>/<table name>.

    A table may have internal columns, which later stages need and users of the table don't: they are
    stored with a prefix, and only ``read_whole`` returns them.
    """

    INTERNAL = "_internal_"

    def __init__(self, spark: SparkSession, root: str, fmt: str = DEFAULT_FORMAT):
        self.spark = spark
        self.root = root.rstrip("/")
        self.fmt = fmt

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, mode: str = "overwrite", partition_by=None, internal: tuple = ()) -> DataFrame:
        df = df.withColumnsRenamed({c: self.INTERNAL + c for c in internal})
        write_table(df, self.path(name), mode=mode, fmt=self.fmt, partition_by=partition_by)
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        table = read_table(self.spark, self.path(name), self.fmt)
        return table.drop(*[c for c in table.columns if c.startswith(self.INTERNAL)])

    def read_whole(self, name: str) -> DataFrame:
        """The table with its internal columns, under their own names."""
        table = read_table(self.spark, self.path(name), self.fmt)
        return table.withColumnsRenamed({c: c.removeprefix(self.INTERNAL) for c in table.columns})

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name), self.fmt)
