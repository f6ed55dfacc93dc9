"""Loading the feed tables and configuration tables of one data folder."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.conform import canonical_union
from ..operators.standardize import standardize, transaction_sources
from ..sources.bronze import add_lineage
from ..sources.feeds import FeedSpec, feed_specs, read_feed_files


@dataclass
class Inputs:
    """Feeds as received plus the configuration that drives the pipeline."""

    spark: SparkSession
    feeds: Mapping         # feed name -> DataFrame of raw columns, src_file, landed_at
    specs: list            # FeedSpec, priority order
    category_aliases: DataFrame | dict | None
    quality_rules: DataFrame | None

    def spec(self, name: str) -> FeedSpec:
        return next(s for s in self.specs if s.source_name == name)

    def only(self, names) -> "Inputs":
        """The same inputs restricted to some feeds."""
        keep = set(names)
        return Inputs(self.spark, {k: self.feeds[k] for k in self.feeds if k in keep},
                      [s for s in self.specs if s.source_name in keep], self.category_aliases, self.quality_rules)

    def filtered(self, predicate) -> "Inputs":
        """The same inputs with a row predicate applied to every feed."""
        return Inputs(self.spark, {k: v.where(predicate) for k, v in self.feeds.items()},
                      self.specs, self.category_aliases, self.quality_rules)

    def dealt(self, most: int) -> "Inputs":
        """The same inputs with feeds of more than ``most`` rows dealt evenly to partitions of about that many at most."""
        def deal(feed: DataFrame) -> DataFrame:
            partitions = -(-feed.count() // most)
            return feed.repartition(partitions) if partitions > 1 else feed
        return replace(self, feeds={k: deal(v) for k, v in self.feeds.items()})

    def by_supplier(self) -> "Inputs":
        """The same inputs with rows of equal supplier names next to each other in every partition.

        What is stored or shuffled in this order compresses better. Feeds of raw files stay as they are: a compressed
        file is read by one task, which would have to sort all of it, however large it is."""
        if isinstance(self.feeds, LazyFeeds) and not self.feeds.in_bounded_tasks:
            return self
        names = {s.source_name: s.column_mapping.get("supplier_name") for s in self.specs}
        return replace(self, feeds={k: v.sortWithinPartitions(F.col(f"`{names[k]}`")) if names.get(k) in v.columns else v
                                    for k, v in self.feeds.items()})

    def bronze(self, batch_id) -> dict:
        return {s.source_name: add_lineage(self.feeds[s.source_name], s, batch_id)
                for s in self.specs if s.source_name in self.feeds}

    def canonical(self, batch_id=None, keep_batch: bool = False) -> DataFrame:
        return canonical_union(self.bronze(batch_id), self.specs, keep_batch=keep_batch)

    def silver(self, batch_id=None) -> DataFrame:
        """The standardized silver records of every feed (not stored).

        ``batch_id`` is a string or a Column computed per row."""
        return standardize(self.canonical(batch_id, keep_batch=True), self.category_aliases,
                           transaction_sources(self.specs))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


#: Rows of a feed in one task. Standardized records take about 1 kB each while they are sorted to be combined by supplier.
MOST_IN_ONE_TASK = 200_000


def spread(df: DataFrame) -> DataFrame:
    """Spread a table read as fewer partitions than the session has cores.

    A feed stored as one file with a single row group is read by one task;
    everything downstream of the scan (all of standardization) would then run
    on one core. Such a feed is redistributed round-robin right after the
    scan; column pruning still reaches the scan. Inputs that already split
    into many scan partitions, as large inputs do, are left as they are.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def spread_by_supplier(df: DataFrame, supplier: str | None) -> DataFrame:
    """Spread a stored table; one with too many rows for the tasks that scan it is dealt out by ranges of supplier names.

    A scan task reads as many rows as fit its bytes, which are millions in a compressed table. Ranges bound the rows of a
    task, and bring the rows of a supplier together, so that they are combined before they are shuffled as records. The
    time of arrival cuts a name of very many rows into several ranges.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if supplier not in df.columns or (rows := df.count()) <= MOST_IN_ONE_TASK * max(cores, df.rdd.getNumPartitions()):
        return spread(df)
    return df.repartitionByRange(max(cores, -(-rows // MOST_IN_ONE_TASK)), F.col(f"`{supplier}`"), "landed_at")


class LazyFeeds(Mapping):
    """Feed tables by name, each spread on first use: by ranges of the columns ``suppliers``, if it is large."""

    def __init__(self, raw: dict, suppliers: Mapping | None = None):
        self._raw = dict(raw)
        self._suppliers = suppliers
        self._ready: dict = {}

    @property
    def in_bounded_tasks(self) -> bool:
        """Whether the rows of a task stay bounded as a feed grows."""
        return self._suppliers is not None

    def __getitem__(self, name):
        if name not in self._ready:
            raw = self._raw[name]
            self._ready[name] = spread(raw) if self._suppliers is None else spread_by_supplier(raw, self._suppliers.get(name))
        return self._ready[name]

    def __iter__(self):
        return iter(self._raw)

    def __len__(self):
        return len(self._raw)


def load_inputs(spark: SparkSession, data_dir: str, feed_sources: DataFrame | None = None) -> Inputs:
    """Read feed_sources, category_aliases, quality_rules and every configured
    feed table (``<name>.parquet``) from a folder."""
    sources = feed_sources if feed_sources is not None else spark.read.parquet(table_path(data_dir, "feed_sources"))
    specs = feed_specs(sources)
    feeds = LazyFeeds({s.source_name: spark.read.parquet(table_path(data_dir, s.source_name)) for s in specs},
                      {s.source_name: s.column_mapping.get("supplier_name") for s in specs})
    aliases = spark.read.parquet(table_path(data_dir, "category_aliases"))
    rules = spark.read.parquet(table_path(data_dir, "quality_rules"))
    return Inputs(spark, feeds, specs, aliases, rules)


def load_raw_inputs(spark: SparkSession, files: Mapping[str, str], feed_sources: DataFrame, category_aliases: DataFrame | dict | None = None,
                    quality_rules: DataFrame | None = None) -> Inputs:
    """Inputs whose feeds are read from raw files alone: ``files`` names each feed's file or folder.

    A feed's files are in the format that feed_sources declares for it.
    """
    specs = feed_specs(feed_sources)
    feeds = {s.source_name: read_feed_files(spark, files[s.source_name], s.file_format) for s in specs if s.source_name in files}
    return Inputs(spark, LazyFeeds(feeds), specs, category_aliases, quality_rules)
