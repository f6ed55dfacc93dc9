"""Incremental loads that are stopped midway, and rows that arrive late for an applied month."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from procura.operators import marts
from procura.plans import catalog, incremental
from procura.plans.inputs import load_inputs

COLUMNS = ["master_supplier_id", "supplier_name", "source_record_count", "source_system_count", "activity_count"]


def rows(df):
    return sorted(map(repr, df.collect()))


@pytest.fixture
def inputs(spark, small_dir):
    return load_inputs(spark, small_dir).only(["erp_export", "activity_extract"])


def stop_at(monkeypatch, number):
    """Fail at the commit with this number, as a run that is stopped just before it."""
    commit, seen = incremental.CommitLog.commit, []

    def stopping(self, version, batches):
        seen.append(version)
        if len(seen) == number:
            raise KeyboardInterrupt
        commit(self, version, batches)

    monkeypatch.setattr(incremental.CommitLog, "commit", stopping)
    return seen


@pytest.mark.parametrize("number", [1, 3])
def test_master_resumes_and_takes_late_rows(inputs, scratch, monkeypatch, number):
    early = inputs.filtered(F.col("landed_at").isNull() | (F.hash("landed_at") % 4 != 0))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, number)
        incremental.upsert_master(early, scratch, batches_per_job=6)
    with monkeypatch.context() as patch:
        seen = stop_at(patch, 0)
        got = incremental.upsert_master(early, scratch, batches_per_job=6)
        assert seen[0] == number - 1  # finished versions are not made again
    assert rows(got.select(COLUMNS)) == rows(marts.supplier_master(catalog.records(early.silver("b"))).select(COLUMNS))
    late = incremental.upsert_master(inputs, scratch, batches_per_job=6)
    assert rows(late.select(COLUMNS)) == rows(marts.supplier_master(catalog.records(inputs.silver("b"))).select(COLUMNS))


def test_history_and_current_state_take_late_rows(spark, inputs, small_dir, scratch, monkeypatch):
    early = inputs.filtered(F.hash("landed_at") % 4 != 0)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        stop_at(patch, 2)
        incremental.append_history(early, f"{scratch}/h", batches_per_job=9)
    incremental.append_history(early, f"{scratch}/h", batches_per_job=9)
    counts = incremental.batch_record_counts(incremental.append_history(inputs, f"{scratch}/h", batches_per_job=9))
    assert counts.agg(F.sum("record_count")).first()[0] == sum(f.count() for f in inputs.feeds.values())
    orders = load_inputs(spark, small_dir).feeds["purchase_orders"]
    incremental.upsert_current_state(spark, orders.where(F.hash("PO_ID", "landed_at") % 4 != 0), f"{scratch}/o", batches_per_job=20)
    late = incremental.upsert_current_state(spark, orders, f"{scratch}/o", batches_per_job=20)
    assert rows(late) == rows(incremental.latest_per_key(orders, "PO_ID", "landed_at"))


def test_replaced_rows_of_equal_number_are_applied_again(inputs, scratch):
    part = inputs.filtered(F.col("landed_at") < "2023-06-01")
    first = incremental.append_history(part, scratch, batches_per_job=None).count()
    moved = {n: f.withColumns({"src_file": F.concat("src_file", F.lit(".new")), "city": F.lit("Elsewhere")}) for n, f in part.feeds.items()}
    again = incremental.append_history(replace(part, feeds=moved), scratch, batches_per_job=None)
    assert [tuple(r) for r in again.groupBy("city").count().collect()] == [("Elsewhere", first)]


def test_state_is_written_anew_only_when_changes_have_grown(spark, scratch):
    # 32 months of as many orders each; a state written anew each month would take 528 of these months
    orders = spark.range(320).select(F.concat(F.lit("PO-"), F.col("id") * 7 % 320).alias("PO_ID"), F.lit("f").alias("src_file"),
                                     F.expr("timestamp'2022-01-05 00:00:00' + make_interval(0, int(id / 10))").alias("landed_at"))
    written = []

    class Counted(incremental.MergedState):
        def update(self, sets):
            number = self.merged.last()[0]
            super().update(sets)
            if self.merged.last()[0] > number:
                written.append(10 * len(sets))

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(incremental, "MergedState", Counted)
        got = incremental.upsert_current_state(spark, orders, scratch)
    assert rows(got) == rows(orders) and written == [10, 20, 40, 80, 160, 320]


def test_master_state_is_merged_only_when_changes_have_grown(inputs, scratch):
    few = inputs.filtered((F.col("landed_at") >= "2023-01-01") & (F.col("landed_at") < "2023-09-01"))
    got = incremental.upsert_master(few, scratch)
    versions, merges = [incremental.CommitLog(few.spark, f"{scratch}/{log}").last()[0] + 1 for log in ("commits", "merged")]
    assert rows(got.select(COLUMNS)) == rows(marts.supplier_master(catalog.records(few.silver("b"))).select(COLUMNS))
    assert versions >= 5 and 0 < merges < versions


def test_months_are_ranges_of_time(spark):
    times = ["2024-12-31 23:59:59", "2025-01-01 00:00:00", "2025-02-28 23:00:00", "2025-03-01 00:00:00", "2025-05-31 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("landed_at"))
    found = df.where(incremental.in_months(["2025-05", "2025-01", "2025-02"])).count()
    assert found == 3


def test_history_is_written_by_tasks_of_bounded_rows(spark, inputs, scratch, monkeypatch):
    # a task sorts what it writes by batch, so its memory follows its rows
    monkeypatch.setattr(incremental, "MOST_TO_SORT", 10)
    history = incremental.append_history(inputs, scratch, batches_per_job=None)
    task = F.concat("source_system", F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1))
    sizes = [r["count"] for r in history.groupBy(task).count().collect()]
    assert sum(sizes) == sum(feed.count() for feed in inputs.feeds.values()) and max(sizes) <= 20
