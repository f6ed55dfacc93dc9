"""Reading feeds from raw CSV and JSON-lines files. Rows and files are made up for the tests."""

import datetime as dt
import logging
import os

import pytest
from pyspark.sql import functions as F

from procura.plans.inputs import load_raw_inputs
from procura.plans.pipeline import Pipeline, export_extracts
from procura.sources.audit import mapping_audit
from procura.sources.feeds import FeedSpec, mapping_problems, read_feed_files
from procura.sources.tables import LayerStore


def write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(os.path.join(folder, name.replace("_", ".")), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return folder


def test_csv_keeps_null_apart_from_empty_text_and_line_breaks(spark, scratch):
    folder = write(f"{scratch}/feed", a_csv='name,city,note\n"Acme, ""Inc""",  Oslo ,"two\r\nlines"\nÅsa,,""\n',
                   b_csv='note,name\n\\,Bo\n', empty_csv="")
    got = {r.name: (r.city, r.note, r.src_file) for r in read_feed_files(spark, folder, "CSV").collect()}
    assert got == {'Acme, "Inc"': ("  Oslo ", "two\r\nlines", "a.csv"), "Åsa": (None, "", "a.csv"), "Bo": (None, "\\", "b.csv")}


def test_files_that_carry_lineage_keep_it(spark, scratch):
    folder = write(f"{scratch}/feed", a_json='{"n": 1.5, "src_file": "x.json", "landed_at": "2024-05-01T10:00:00.123456Z"}\n{"n": 2}\n')
    rows = {r.n: r for r in read_feed_files(spark, folder, "json").collect()}
    assert (rows[1.5].src_file, rows[1.5].landed_at) == ("x.json", dt.datetime(2024, 5, 1, 10, 0, 0, 123456))
    assert rows[2.0].src_file == "a.json" and rows[2.0].landed_at is not None


SOURCES = [("crm", "supplier_profile", "Csv", 1, [("supplier_name", "name"), ("email", "Mail"), ("phone", "tel"), ("city", "town")]),
           ("orders", "procurement_transaction", "json", 2, [("supplier_name", "vendor"), ("po_id", "po"), ("quantity", "qty")])]


def sources(spark, *changes):
    schema = "source_name string, record_type string, file_format string, source_priority int, " \
             "column_mapping array<struct<canonical_column: string, raw_column: string>>"
    return spark.createDataFrame([*SOURCES, *changes], schema)


def test_pipeline_runs_from_raw_files_and_reports_all_mapping_problems(spark, scratch, caplog):
    files = {"crm": write(f"{scratch}/crm", a_csv='name,mail,tel\n"Acme\nInc",x@y.example,2125550100\n,,\n'),
             "orders": write(f"{scratch}/orders", a_json='{"vendor": "Acme Inc", "po": "1", "qty": 2}\n')}
    inputs = load_raw_inputs(spark, files, sources(spark))
    problems = mapping_problems(inputs.specs, inputs.feeds)
    assert problems == ["crm: email is mapped to Mail, which has not arrived", "orders: negotiated_price is not mapped"]
    with pytest.raises(ValueError, match="Mail.*negotiated_price"):
        Pipeline(inputs, LayerStore(spark, f"{scratch}/strict"), "b", strict=True).run()
    assert not os.path.exists(f"{scratch}/strict")
    pipeline = Pipeline(inputs, LayerStore(spark, f"{scratch}/layers"), "b")
    with caplog.at_level(logging.WARNING):
        pipeline.run()
    assert all(p in caplog.text for p in problems)
    assert {r.supplier_name for r in pipeline.metrics().collect()} == {"Acme\ninc", "Acme Inc", None}
    audit = {(r.source_name, r.canonical_column): r for r in mapping_audit(inputs.specs, inputs.feeds).collect()}
    assert len(audit) == 2 * 26 and sum(r.is_violation for r in audit.values()) == 2
    assert audit["crm", "supplier_name"].filled_rows == 1 and not audit["crm", "city"].has_arrived
    assert audit["crm", "city"].raw_column == "town" and not audit["crm", "city"].is_violation
    with pytest.raises(ValueError, match="xml"):
        load_raw_inputs(spark, files | {"z": scratch}, sources(spark, ("z", "supplier_profile", "xml", 9, [])))


def test_landing_a_raw_file_does_not_sort_all_of_it(spark, scratch, capsys):
    # made-up rows: a missing name, and one row that comes twice
    files = {"crm": write(f"{scratch}/crm", a_csv='name,Mail,tel\nBo,,\nAl,,1\n,,2\nBo,,\n')}
    inputs = load_raw_inputs(spark, files, sources(spark).where("source_name = 'crm'"))
    feed = inputs.by_supplier().feeds["crm"]
    feed.explain()
    assert "Sort" not in capsys.readouterr().out
    Pipeline(inputs, LayerStore(spark, f"{scratch}/layers"), "b").land_bronze()
    landed = spark.read.parquet(f"{scratch}/layers/bronze_crm").select("name", "tel").collect()
    assert sorted(map(tuple, landed), key=str) == [("Al", "1"), ("Bo", None), ("Bo", None), (None, "2")]


def test_extracts_can_be_read_back(spark, scratch):
    files = {"crm": write(f"{scratch}/crm", a_csv='name,Mail,tel\n"Acme, ""X""\nInc",,\n" Bo ",b@c.example,""\n')}
    inputs = load_raw_inputs(spark, files, sources(spark).where("source_name = 'crm'"))
    pipeline = Pipeline(inputs, LayerStore(spark, f"{scratch}/layers"), "b")
    pipeline.run()
    counts = {r.table_name: r.rows_exported for r in export_extracts(pipeline, f"{scratch}/out").collect()}
    assert counts["bronze_crm"] == counts["silver_supplier_standardized"] == counts["gold_supplier_master"] == 2
    back = read_feed_files(spark, f"{scratch}/out/bronze_crm", "csv")
    assert sorted(map(tuple, back.select("name", "tel").collect()), key=str) == [(" Bo ", ""), ('Acme, "X"\nInc', None)]


def test_feed_without_arrived_columns_is_audited(spark):
    spec = FeedSpec("x", "supplier_activity", "csv", 1, {"email": "e"})
    rows = mapping_audit([spec], {"x": spark.range(3).select(F.lit("a").alias("E"))}).collect()
    assert {r.canonical_column for r in rows if r.is_violation} == {"supplier_name", "email", "phone"} and not any(r.filled_rows for r in rows)


def test_stored_layers_are_compressed_well(spark, scratch):
    store = LayerStore(spark, scratch)
    assert store.write(spark.range(10), "numbers").count() == 10
    assert [name for name in os.listdir(store.path("numbers")) if name.endswith(".zstd.parquet") or name.endswith(".zst.parquet")]
