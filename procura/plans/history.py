"""Stored histories: vendor versions from snapshots, and the results of monthly quality runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from ..functions.timeutil import utc_month
from ..operators.quality import load_rules, run_quality_checks
from ..operators.resolve import records
from .incremental import CommitLog, arrivals, in_months, pending, place
from .inputs import Inputs
from .pipeline import silver_tables


class VersionHistory:
    """Versions of keyed rows with the dates between which they were valid, merged from whole snapshots.

    Snapshots are applied one at a time, in order of their date. Ended versions are stored once, by the date on which they
    ended, under <root>/ended; current ones are written anew with every snapshot, under <root>/merged, in one of two
    places by turns. A snapshot counts once its commit record is written, so a stopped run goes on with the first one
    that hasn't been applied. A snapshot that has changed, or that arrives late, takes the history back to the date
    before it; what follows is applied again.
    """

    def __init__(self, snapshots: DataFrame, root: str, key: str, date_col: str, untracked: tuple = ("src_file", "landed_at")):
        """``untracked`` columns don't make a new version and aren't kept. ``landed_at`` tells when a snapshot has been replaced."""
        self.spark, self.root, self.key, self.date_col = snapshots.sparkSession, root.rstrip("/"), key, date_col
        self.snapshots = snapshots
        self.columns = [key, *[c for c in snapshots.columns if c not in (key, date_col, *untracked)]]
        self.log = CommitLog(self.spark, f"{self.root}/commits")
        fields = snapshots.select(*self.columns, F.col(date_col).alias("valid_from")).schema
        self.schema = StructType([*fields, StructField("valid_to", DateType())])

    def _ended(self, dates) -> DataFrame:
        """Versions that ended on these dates."""
        paths = [f"{self.root}/ended/valid_to={d}" for d in sorted(dates)]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("basePath", f"{self.root}/ended").parquet(*paths)

    def _current(self, version: int) -> DataFrame:
        if version < 0:
            return self.spark.createDataFrame([], self.schema)
        return self._merged(version).where("is_current").drop("is_current")

    def _merged(self, version: int) -> DataFrame:
        return self.spark.read.schema(StructType([*self.schema, StructField("is_current", BooleanType())])).parquet(place(f"{self.root}/merged", version))

    def _store(self, version: int, merged: DataFrame, date: str | None, applied: dict[str, int]) -> None:
        merged.withColumn("is_current", F.col("valid_to").isNull()).write.mode("overwrite").partitionBy("is_current") \
            .parquet(place(f"{self.root}/merged", version))
        if date is not None:
            self._merged(version).where("not is_current").drop("valid_to", "is_current").write.mode("overwrite").parquet(f"{self.root}/ended/valid_to={date}")
        self.log.commit(version, applied)

    def _merge(self, before: DataFrame, date: str) -> DataFrame:
        """Versions before a snapshot, and those that it begins; ``valid_to`` is set where it ends one."""
        day = F.lit(date).cast("date")
        new = self.snapshots.where(F.col(self.date_col) == day).select(*self.columns, F.lit(None).cast("date").alias("valid_from"), F.lit(True).alias("seen"))
        rows = before.select(*self.columns, "valid_from", F.lit(False).alias("seen")).unionByName(new)
        return rows.groupBy(*self.columns).agg(F.coalesce(F.min("valid_from"), day).alias("valid_from"),
                                               F.when(~F.max("seen"), day).alias("valid_to"))

    def update(self) -> DataFrame:
        """Apply all snapshots that are new, and return the history."""
        mark = F.xxhash64(F.count(F.lit(1)), F.max("landed_at"))
        found = {str(r[0]): r[1] for r in self.snapshots.where(F.col(self.date_col).isNotNull()).groupBy(self.date_col).agg(mark).collect()}
        version, applied = self.log.last()
        todo = sorted(d for d in found if applied.get(d) != found[d])
        if todo and applied and todo[0] <= max(applied):
            todo = sorted({*todo, *(d for d in applied if d > todo[0])})
            if lost := [d for d in todo if d not in found]:
                raise ValueError(f"the snapshot of {todo[0]} comes before applied ones that are missing: {lost}")
            version, applied = self._go_back(version, applied, todo[0])
        for date in todo:
            applied = applied | {date: found[date]}
            self._store(version + 1, self._merge(self._current(version), date), date, applied)
            version += 1
        return self.read()

    def _go_back(self, version: int, applied: dict[str, int], date: str) -> tuple[int, dict[str, int]]:
        """Store the versions that were current before this date as the latest ones."""
        kept = {d: m for d, m in applied.items() if d < date}
        rows = self._current(version).unionByName(self._ended(applied.keys() - kept.keys()))
        self._store(version + 1, rows.where(F.col("valid_from") < date).withColumn("valid_to", F.lit(None).cast("date")), None, kept)
        return version + 1, kept

    def read(self) -> DataFrame:
        """Every version: its columns, valid_from, valid_to (NULL if current) and is_current."""
        version, applied = self.log.last()
        rows = self._current(version).withColumn("valid_to", F.lit(None).cast("date")).unionByName(self._ended(applied))
        return rows.select(self.key, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"), *self.columns[1:])


def quality_runs(inputs: Inputs, root: str) -> DataFrame:
    """Keep one stored quality run for each month of arrival, over that month's records alone.

    A month whose rows have changed is run again, and its run is replaced.
    """
    spark, rules = inputs.spark, load_rules(inputs.quality_rules)
    log = CommitLog(spark, f"{root}/commits")
    for version, months, included in pending(log, arrivals(list(inputs.feeds.values())), None):
        recs = records(inputs.filtered(in_months(months)).silver(utc_month(F.col("landed_at"))))
        runs = run_quality_checks(spark, silver_tables(recs, rules, within=("batch_id",)), rules, None, by=("batch_id",))
        runs.withColumn("dq_run_id", F.concat(F.lit("dq-"), "batch_id")).coalesce(1).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{root}/runs")
        log.commit(version, included)
    return spark.read.parquet(f"{root}/runs").withColumn("batch_id", F.col("batch_id").cast("string"))


def rule_trend(runs: DataFrame) -> DataFrame:
    """Every rule's failure rate in each stored run, and how it changed since the run before."""
    previous = F.lag("failure_percentage").over(Window.partitionBy("rule_name").orderBy("batch_id"))
    change = F.round(F.col("failure_percentage") - F.col("previous_failure_percentage"), 4)
    return runs.withColumn("previous_failure_percentage", previous).select(
        "batch_id", "rule_name", "severity", "records_checked", "records_failed", "failure_percentage", "quality_status",
        "previous_failure_percentage", change.alias("failure_change"))
