"""Stored histories that are stopped, rerun or get late data, and profiles of stored tables. Snapshots are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from procura.operators.profile import profile_columns
from procura.plans import catalog, history, incremental

DAYS = [dt.date(2025, m, 1) for m in (1, 2, 3, 4)]


def snapshots(spark, *states, landed=1):
    """One snapshot a month; a state maps vendors to their name."""
    rows = [(v, day, name, "f", dt.datetime(2025, 6, landed)) for day, state in zip(DAYS, states) for v, name in state.items()]
    return spark.createDataFrame(rows + rows[:1], "vendor_no long, snapshot_date date, name string, src_file string, landed_at timestamp")


STATES = [{1: "a", 2: None, 3: "x"}, {1: "a", 2: "b"}, {1: "A", 2: "b", 3: "x"}, {2: "b", 3: "x"}]


def keep(snaps, root):
    return history.VersionHistory(snaps, root, "vendor_no", "snapshot_date").update()


def check(versions, states):
    """Every date gives exactly its snapshot."""
    rows = versions.collect()
    for day, state in zip(DAYS, states):
        valid = [(r.vendor_no, r.name) for r in rows if r.valid_from <= day and (r.valid_to is None or r.valid_to > day)]
        assert sorted(valid) == sorted(state.items())
    assert all(r.is_current == (r.valid_to is None) for r in rows)
    return sorted(map(repr, rows))


def test_versions_survive_stops_late_and_replaced_snapshots(spark, scratch, monkeypatch):
    whole = snapshots(spark, *STATES)
    want = check(keep(whole, f"{scratch}/whole"), STATES)
    commit = incremental.CommitLog.commit
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        def stopping(self, version, batches):
            if version == 2:
                raise KeyboardInterrupt
            commit(self, version, batches)
        patch.setattr(incremental.CommitLog, "commit", stopping)
        keep(whole, f"{scratch}/stopped")
    assert check(keep(whole, f"{scratch}/stopped"), STATES) == want
    assert check(keep(whole.where(F.col("snapshot_date") == DAYS[3]), f"{scratch}/stopped"), STATES) == want  # only the last is sent again
    keep(whole.where(F.col("snapshot_date") != DAYS[1]), f"{scratch}/late")
    assert check(keep(whole, f"{scratch}/late"), STATES) == want
    changed = [STATES[0], {1: "new"}, *STATES[2:]]
    second = snapshots(spark, *changed, landed=2).where(F.col("snapshot_date") == DAYS[1])
    check(keep(whole.where(F.col("snapshot_date") != DAYS[1]).unionByName(second), f"{scratch}/late"), changed)
    with pytest.raises(ValueError, match="missing"):
        keep(whole.where(F.col("snapshot_date") == DAYS[0]).withColumn("landed_at", F.lit(dt.datetime(2026, 1, 1))), f"{scratch}/late")


def test_profile_counts_every_value(spark, small_dir):
    odd = spark.createDataFrame([("a", 0.0, True), ("A", -0.0, None), (" ", None, None), (None, 1.5, True)], "t string, d double, b boolean")
    assert {tuple(r) for r in profile_columns(odd).collect()} == {("t", "string", 1, 1, 3), ("d", "double", 1, 0, 2), ("b", "boolean", 2, 0, 1)}
    stored = catalog.build_silver_standardized(spark, small_dir)
    got = {r.column_name: r for r in profile_columns(stored).collect()}
    rows = stored.toPandas()
    assert list(stored.columns) == list(rows.columns) and len(got) == 55
    for name in rows.columns:
        assert got[name].null_count == rows[name].isna().sum() and got[name].distinct_count == rows[name].nunique(), name
    assert dict(stored.dtypes)["order_date"] == "date" and dict(stored.dtypes)["activity_count"] == "int"
    assert set(rows["risk_signal"].dropna()) <= {"low", "medium", "high", ""}
