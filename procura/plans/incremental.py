"""Incremental loads: feed rows arrive in monthly batches and are merged into
stored tables.

A batch is the UTC calendar month of a row's landed_at. Every version of a stored
table has one commit record: the batches that it includes, each with a mark of the
rows it had. A version counts only once its record is written, so a run that
stops at any point resumes from the last recorded version. A batch whose mark has
changed since is applied again, and what it added before is replaced.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from ..functions import keys
from ..functions.timeutil import utc_month
from ..operators import marts
from ..operators.resolve import packed, records, survivorship_key, with_short_hashes
from ..schema import SILVER_STANDARDIZED_COLUMNS
from .inputs import Inputs


class CommitLog:
    """The versions of a stored table: one record, in one file, for each."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def last(self) -> tuple[int, dict[str, int]]:
        """The last recorded version (-1 if none), and its batches with their marks."""
        try:
            newest = self.spark.read.option("recursiveFileLookup", True).schema("version long, batches map<string,long>") \
                .parquet(self.path).orderBy(F.desc("version")).first()
        except AnalysisException:  # nothing has been stored yet
            return -1, {}
        return (newest["version"], dict(newest["batches"])) if newest else (-1, {})

    def commit(self, version: int, batches: dict[str, int]) -> None:
        self.record(version, batches)

    def record(self, version: int, batches: dict[str, int]) -> None:
        self.spark.createDataFrame([(version, batches)], "version long, batches map<string,long>") \
            .coalesce(1).write.mode("overwrite").parquet(f"{self.path}/version_{version}")


def place(table: str, version: int) -> str:
    """Where a version of a table is stored: versions take turns in two places, so one before the last is overwritten."""
    return f"{table}/{version % 2}"


def arrivals(frames: list[DataFrame], ts_col: str = "landed_at", file_col: str = "src_file") -> dict[str, int]:
    """The UTC months in which rows arrived, in order, each with a mark: one short list per calendar.

    The mark changes with the number of rows, their files and times of arrival, so rows that replace as many others are noticed.
    """
    rows = reduce(DataFrame.union, [f.select(utc_month(F.col(ts_col)).alias("month"), F.xxhash64(ts_col, file_col).alias("row")) for f in frames])
    mark = F.xxhash64(F.count(F.lit(1)), F.sum(F.col("row").cast("decimal(20,0)"))).alias("mark")
    return {r["month"]: r["mark"] for r in rows.where("month is not null").groupBy("month").agg(mark).orderBy("month").collect()}


def in_months(months: list[str], ts_col: str = "landed_at") -> Column:
    """Whether a row arrived in these months, as ranges of time, which reach the scan."""
    def start(index: int) -> Column:
        return F.lit(datetime(index // 12, index % 12 + 1, 1, tzinfo=timezone.utc))

    ranges: list[list[int]] = []
    for index in sorted(int(m[:4]) * 12 + int(m[5:]) - 1 for m in months):
        if ranges and ranges[-1][1] == index:
            ranges[-1][1] += 1
        else:
            ranges.append([index, index + 1])
    return reduce(Column.__or__, [(F.col(ts_col) >= start(a)) & (F.col(ts_col) < start(b)) for a, b in ranges])


def pending(log: CommitLog, found: dict[str, int], size: int | None):
    """(version, months to apply, all months the version then includes), for each version still to be stored."""
    version, done = log.last()
    todo = [m for m, mark in found.items() if done.get(m) != mark]
    size = size or len(todo) or 1
    for i in range(0, len(todo), size):
        months = todo[i:i + size]
        done = done | {m: found[m] for m in months}
        version += 1
        yield version, months, done


def latest_per_key(rows: DataFrame, key: str, order_col: str) -> DataFrame:
    """One row per key: the one with the greatest ``order_col``.

    Rows equal in key and order are identical, so a tie yields that row once.
    A max over a struct combines partially before the shuffle, so a key with
    very many versions is not gathered into one task.
    """
    others = [c for c in rows.columns if c not in (key, order_col)]
    latest = rows.groupBy(key).agg(F.max(F.struct(order_col, *others)).alias("_latest"))
    return latest.select(key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *others]]).select(*rows.columns)


class MergedState:
    """What all changes to a table amount to. Changes come in sets, which are stored apart.

    Sets are merged into the stored state, under <root>/state, once they have as many rows as it has; until then they are
    merged whenever the state is read. So a row is merged a few times, however many sets arrive one after another.
    """

    def __init__(self, spark: SparkSession, root: str, changes: Callable[[list[str]], DataFrame], merge: Callable[[DataFrame], DataFrame]):
        """``changes`` reads the sets of these names; ``merge`` combines rows of sets and of the state."""
        self.spark, self.root, self.changes, self.merge = spark, root.rstrip("/"), changes, merge
        self.merged = CommitLog(spark, f"{self.root}/merged")

    def _parts(self, sets: dict[str, int]) -> tuple[int, DataFrame | None, DataFrame | None]:
        """The number of the stored state, its rows, and those of the sets that it lacks. One that includes a set
        whose mark has changed isn't used."""
        number, included = self.merged.last()
        if any(sets.get(name) != mark for name, mark in included.items()):
            included = {}
        new = [name for name in sets if name not in included]
        return (number, self.spark.read.parquet(place(f"{self.root}/state", number)) if included else None,
                self.changes(new) if new else None)

    def read(self, sets: dict[str, int]) -> DataFrame:
        """The state after these sets of changes, given with their marks."""
        _, state, new = self._parts(sets)
        return state if new is None else self.merge(new if state is None else state.unionByName(new))

    def update(self, sets: dict[str, int]) -> None:
        """Merge these sets into the stored state if it is time to."""
        number, state, new = self._parts(sets)
        if new is not None and (state is None or new.count() >= state.count()):
            self.read(sets).write.mode("overwrite").parquet(place(f"{self.root}/state", number + 1))
            self.merged.record(number + 1, sets)


def upsert_current_state(spark: SparkSession, rows: DataFrame, root: str, key: str = "PO_ID",
                         order_col: str = "landed_at", batches_per_job: int | None = 1) -> DataFrame:
    """Merge monthly arrival batches into a current-state table keyed by ``key``.

    The rows of each version's batches are stored once, under <root>/changes. Merging rows that the table has seen changes
    nothing, so a batch may be applied again.
    """
    log = CommitLog(spark, f"{root}/commits")
    state = MergedState(spark, root, lambda versions: spark.read.schema(rows.schema).parquet(*[f"{root}/changes/{v}" for v in versions]),
                        lambda changes: latest_per_key(changes, key, order_col))

    def applied(version: int) -> dict[str, int]:
        return {str(v): 0 for v in range(version + 1)}

    for version, months, included in pending(log, arrivals([rows]), batches_per_job):
        rows.where(in_months(months)).write.mode("overwrite").option("compression", "zstd").parquet(f"{root}/changes/{version}")
        log.commit(version, included)
        state.update(applied(version))
    return state.read(applied(log.last()[0]))


#: Records that a task sorts by batch to write them; they take about 2 kB each.
MOST_TO_SORT = 200_000


def append_history(inputs: Inputs, root: str, batches_per_job: int | None = 1) -> DataFrame:
    """Land and standardize monthly batches into a history table partitioned by
    batch_id; reprocessing a batch replaces its partition.

    Returns the history table: cleaned and typed silver records with their record hash.
    """
    spark = inputs.spark
    log = CommitLog(spark, f"{root}/commits")
    history = f"{root}/history"
    for version, months, included in pending(log, arrivals(list(inputs.feeds.values())), batches_per_job):
        silver = records(inputs.filtered(in_months(months)).dealt(MOST_TO_SORT).silver(utc_month(F.col("landed_at"))))
        (silver.select(*SILVER_STANDARDIZED_COLUMNS, "record_hash").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(history))
        log.commit(version, included)
    return spark.read.parquet(history).withColumn("batch_id", F.col("batch_id").cast("string"))


def batch_record_counts(history: DataFrame) -> DataFrame:
    return history.groupBy("batch_id", "source_system").agg(F.count(F.lit(1)).alias("record_count"))


# --- golden records kept current by merging entity states ---------------------

def entity_state(recs: DataFrame, *by: str) -> DataFrame:
    """Mergeable state of each entity (and each value of ``by``): survivor, record count, exact completeness
    sum, source set (bounded by the number of feeds), activity maxima. Entities go by their keys, and hashes are
    shortened, since states are stored and shuffled."""
    fields = F.struct(*[F.col(src).alias(out) for out, src in marts.SURVIVOR_FIELDS])
    return packed(with_short_hashes(recs)).groupBy(*by, "dedupe_key").agg(
        F.min(F.struct(survivorship_key().alias("k"), fields.alias("v"))).alias("survivor"),
        F.count(F.lit(1)).alias("records"),
        F.sum(F.col("completeness_score").cast("decimal(20,4)")).cast("decimal(38,4)").alias("completeness_sum"),
        F.array_sort(F.collect_set("source_system")).alias("sources"),
        F.max("activity_count").cast("int").alias("activity_count"),
        F.max("last_activity_date").alias("last_activity_date"),
    )


def merge_entity_states(states: DataFrame) -> DataFrame:
    """Combine several states of the same entities (at most one per input)."""
    return states.groupBy("dedupe_key").agg(
        F.min("survivor").alias("survivor"),
        F.sum("records").cast("long").alias("records"),
        F.sum("completeness_sum").cast("decimal(38,4)").alias("completeness_sum"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("sources")))).alias("sources"),
        F.max("activity_count").alias("activity_count"),
        F.max("last_activity_date").alias("last_activity_date"),
    )


def master_from_state(state: DataFrame) -> DataFrame:
    """The 22-column golden record of each entity state."""
    return state.select(
        keys.entity_id(F.col("dedupe_key")).alias("master_supplier_id"),
        *[F.col(f"survivor.v.{o}").alias(o) for o, _ in marts.SURVIVOR_FIELDS],
        F.col("records").alias("source_record_count"),
        F.size("sources").cast("long").alias("source_system_count"),
        F.col("records").alias("duplicate_record_count"),
        (F.col("completeness_sum").cast("double") / F.col("records")).alias("avg_completeness_score"),
        "activity_count", "last_activity_date",
    )


def upsert_master(inputs: Inputs, root: str, batches_per_job: int | None = 1) -> DataFrame:
    """Keep a stored master of golden records current, one monthly batch at a time.

    What each month says of its entities is stored apart, under <root>/months, so
    that a month can be applied again; the master is what these months amount to.
    Returns the golden records of the last version; their batch_id is the month in
    which the surviving record arrived.
    """
    spark = inputs.spark
    log = CommitLog(spark, f"{root}/commits")
    state = MergedState(spark, root, lambda months: spark.read.parquet(f"{root}/months").where(F.col("month").cast("string").isin(months)).drop("month"),
                        merge_entity_states)
    todo = list(pending(log, arrivals(list(inputs.feeds.values())), batches_per_job))
    if todo:
        new = inputs.filtered(in_months([m for _, months, _ in todo for m in months]))
        (entity_state(records(new.silver(utc_month(F.col("landed_at")))), "batch_id").withColumnRenamed("batch_id", "month")
         .write.mode("overwrite").options(compression="zstd", partitionOverwriteMode="dynamic").partitionBy("month").parquet(f"{root}/months"))
    for version, _, included in todo:
        log.commit(version, included)
        state.update(included)
    return master_from_state(state.read(log.last()[1]))
