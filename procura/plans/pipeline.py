"""The batch pipeline: bronze, silver, resolution, quality and gold layers.

Each stage reads the stored output of the previous stage and overwrites its
own tables, so a run can start again at any stage and a rerun with the same
batch id yields the same tables. Quality results are stored, never raised.
"""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schema
from ..functions.measures import delivery_days
from ..operators import marts
from ..operators.conform import canonical_union
from ..operators.quality import QualityRule, run_quality_checks
from ..operators.resolve import packed, records, resolve, stored_to_resolve, unpacked, with_keys, with_short_hashes
from ..operators.standardize import checked_values, order_values, spend_value, standardize, transaction_sources
from ..sources.bronze import add_lineage, land_summary
from ..sources.feeds import CSV_OPTIONS, CSV_READ_OPTIONS, check_format, mapping_problems, safe_name
from ..sources.tables import LayerStore
from .inputs import Inputs
from .workspace import checkpoint_root

log = logging.getLogger(__name__)

STAGES = ("bronze", "silver", "resolve", "quality", "gold")


def bronze_table(feed: str) -> str:
    return f"bronze_{safe_name(feed)}"


def store_silver(store: LayerStore, silver: DataFrame) -> DataFrame:
    """Store standardized records, cleaned and typed. What resolving needs of the hash of what was received is an internal column."""
    return store.write(packed(with_short_hashes(records(silver))).select(*schema.SILVER_STANDARDIZED_COLUMNS, "record_hash"),
                       schema.SILVER_STANDARDIZED, internal=("record_hash",))


def store_deduplicated(store: LayerStore) -> DataFrame:
    """Resolve the stored standardized records and store them with their labels. Their rank stands for the survivorship
    order from here on, so the hash isn't kept. Values that easily follow from others are left out while records are
    shuffled, and derived again."""
    recs = with_keys(unpacked(store.read_whole(schema.SILVER_STANDARDIZED)))
    recs = recs.drop(*order_values(), *checked_values(), "annual_spend_amount", "delivery_days")
    labelled = resolve(recs).withColumns({**order_values(), **checked_values(), "delivery_days": delivery_days(F.col("order_date"), F.col("delivery_date"))}) \
        .withColumn("annual_spend_amount", spend_value())
    return store.write(labelled.select(*schema.SILVER_DEDUPLICATED_COLUMNS), schema.SILVER_DEDUPLICATED)


def silver_tables(recs: DataFrame, rules: list[QualityRule], within: tuple = (), columns: tuple = ()) -> dict:
    """Both silver tables by name, with the columns that the rules test and ``columns``; each record is standardized once.

    ``recs`` are keyed records; entities are resolved within equal values of the columns ``within``.
    """
    tested = [c for c in ["source_system", *columns, *(r.column_name for r in rules)] if c in recs.columns]
    recs = stored_to_resolve(recs, *tested)
    return {schema.SILVER_STANDARDIZED: recs, schema.SILVER_DEDUPLICATED: resolve(recs, within=within)}


class Pipeline:
    """One batch of the supplier pipeline over a layer store."""

    def __init__(self, inputs: Inputs, store: LayerStore, batch_id: str,
                 dq_run_id: str | None = None, run_timestamp: datetime | None = None, strict: bool = False):
        """With ``strict``, feeds whose declared mappings have problems are an error; otherwise these are logged."""
        self.inputs = inputs
        self.store = store
        self.spark = inputs.spark
        self.batch_id = batch_id
        self.dq_run_id = dq_run_id or batch_id
        self.run_timestamp = run_timestamp
        self.strict = strict

    def check_mappings(self) -> list[str]:
        """All problems of the declared feeds, before anything is landed. An unknown file format is always an error."""
        for spec in self.inputs.specs:
            check_format(spec.file_format)
        problems = mapping_problems(self.inputs.specs, self.inputs.feeds)
        if problems and self.strict:
            raise ValueError("; ".join(problems))
        for problem in problems:
            log.warning("batch %s: %s", self.batch_id, problem)
        return problems

    # stage 1
    def land_bronze(self) -> DataFrame:
        """Write one bronze table per configured feed; summary of what landed."""
        self.check_mappings()
        summaries = []
        feeds = self.inputs.by_supplier().feeds
        for spec in self.inputs.specs:
            bronze = add_lineage(feeds[spec.source_name], spec, self.batch_id)
            stored = self.store.write(bronze, bronze_table(spec.source_name))
            summaries.append(land_summary(stored, spec))
        out = summaries[0]
        for s in summaries[1:]:
            out = out.unionByName(s)
        return out

    def bronze_frames(self) -> dict:
        return {s.source_name: self.store.read(bronze_table(s.source_name)) for s in self.inputs.specs
                if self.store.exists(bronze_table(s.source_name))}

    # stage 2
    def build_silver(self) -> DataFrame:
        canonical = canonical_union(self.bronze_frames(), self.inputs.specs, keep_batch=True)
        silver = standardize(canonical, self.inputs.category_aliases, transaction_sources(self.inputs.specs))
        return store_silver(self.store, silver)

    # stage 3
    def build_deduplicated(self) -> DataFrame:
        return store_deduplicated(self.store)

    # stage 4
    def run_quality(self) -> DataFrame:
        tables = {name: self.store.read(name) for name in (schema.SILVER_STANDARDIZED, schema.SILVER_DEDUPLICATED)}
        dq = run_quality_checks(self.spark, tables, self.inputs.quality_rules, self.dq_run_id, self.run_timestamp)
        return self.store.write(dq, schema.GOLD_QUALITY)

    # stage 5
    def build_gold(self, view_name: str | None = schema.METRICS_VIEW) -> dict:
        checkpoint_root(self.spark)
        recs = self.store.read(schema.SILVER_DEDUPLICATED)
        # one aggregate feeds three entity marts; its checkpoint keeps it from
        # being recomputed for each write
        rollup = marts.entity_rollup(recs).checkpoint(eager=True)
        out = {
            schema.GOLD_MASTER: self.store.write(marts.master_of(rollup), schema.GOLD_MASTER),
            schema.GOLD_SPEND: self.store.write(marts.spend_of(rollup), schema.GOLD_SPEND),
            schema.GOLD_CATEGORY: self.store.write(marts.category_analytics(recs), schema.GOLD_CATEGORY),
            schema.GOLD_FEATURES: self.store.write(marts.features_of(rollup), schema.GOLD_FEATURES),
        }
        marts.metrics_view(out[schema.GOLD_MASTER], out[schema.GOLD_SPEND], out[schema.GOLD_FEATURES], view_name)
        return out

    def run(self, start: str = "bronze") -> DataFrame:
        """Run the stages from ``start`` on; the stored tables with their row counts."""
        if start not in STAGES:
            raise ValueError(f"unknown stage {start!r}; expected one of {STAGES}")
        todo = STAGES[STAGES.index(start):]
        if "bronze" in todo:
            self.land_bronze()
        if "silver" in todo:
            self.build_silver()
        if "resolve" in todo:
            self.build_deduplicated()
        if "quality" in todo:
            self.run_quality()
        if "gold" in todo:
            self.build_gold()
        return self.row_counts()

    def metrics(self) -> DataFrame:
        """The published supplier metrics, from the stored gold tables."""
        return marts.metrics_view(*[self.store.read(t) for t in (schema.GOLD_MASTER, schema.GOLD_SPEND, schema.GOLD_FEATURES)])

    def stored_tables(self) -> list[tuple[str, str]]:
        """(layer, table) for every table a full run stores."""
        names = [("bronze", bronze_table(s.source_name)) for s in self.inputs.specs]
        names += [("silver", schema.SILVER_STANDARDIZED), ("silver", schema.SILVER_DEDUPLICATED)]
        names += [("gold", t) for t in schema.GOLD_TABLES]
        return names

    def row_counts(self) -> DataFrame:
        return self.census().select("table_name", F.col("rows").alias("row_count"))

    def census(self) -> DataFrame:
        """layer, table_name, rows and columns of every stored table."""
        parts = []
        for layer, name in self.stored_tables():
            if not self.store.exists(name):
                continue
            t = self.store.read(name)
            parts.append(t.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(layer).alias("layer"), F.lit(name).alias("table_name"), "rows",
                F.lit(len(t.columns)).cast("long").alias("columns")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out


def bronze_presence(store: LayerStore, expected_sources: list[str]) -> DataFrame:
    """Per expected source: rows in its bronze table (0 if missing) and whether it exists."""
    spark = store.spark
    parts = []
    for name in expected_sources:
        table = bronze_table(name)
        if store.exists(table):
            parts.append(store.read(table).agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("source_system"), "row_count", F.lit(True).alias("is_present")))
        else:
            parts.append(spark.range(1).select(F.lit(name).alias("source_system"),
                                               F.lit(0).cast("long").alias("row_count"),
                                               F.lit(False).alias("is_present")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


EXTRACT_ROWS = 1000


def export_extracts(pipeline: Pipeline, out_root: str, silver_columns: list | None = None) -> DataFrame:
    """Headered CSV extracts of the stored layers; one summary row per extract.

    Bronze: any 1,000 rows. Silver: the requested columns that exist, first
    1,000 rows by display name (NULLs first). Gold: every row.
    """
    spark = pipeline.spark
    summary = []
    for layer, name in pipeline.stored_tables():
        if not pipeline.store.exists(name):
            continue
        t = pipeline.store.read(name)
        if layer == "bronze":
            extract = t.limit(EXTRACT_ROWS)
        elif layer == "silver":
            wanted = t.columns if silver_columns is None else [c for c in silver_columns if c in t.columns]
            extract = t.orderBy(F.col("supplier_name_clean").asc_nulls_first()).limit(EXTRACT_ROWS).select(*wanted)
        else:
            extract = t
        path = f"{out_root.rstrip('/')}/{name}"
        extract.write.mode("overwrite").options(**CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
        written = spark.read.schema(extract.limit(0).select([F.col(c).cast("string") for c in extract.columns]).schema) \
            .options(**CSV_READ_OPTIONS).csv(path)
        summary.append(written.agg(F.count(F.lit(1)).alias("rows_exported")).select(
            F.lit(name).alias("table_name"), "rows_exported",
            F.lit(len(extract.columns)).cast("long").alias("columns_exported")))
    parts = summary
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
