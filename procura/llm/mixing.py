"""Mixing sources to target weights by taking each document a whole number of times.

A source whose target is r times its size should give each of its documents r
times. The whole part of r is taken as it is; the fraction left is a
probability for one more copy. Pivotal rounding settles these probabilities
together: of two documents, one gives word mass to the other, in a direction
drawn so that neither probability changes on average, until one of them is 0
or 1. The words taken from both stay the same, so a source misses its target
only by the last document, which has no partner and is rounded. That gap is
closed by changing the decision on the document whose size is nearest, twice.

Pairs are formed in blocks of about ``BLOCK`` documents, each block leaving one
open document; the open ones of ``BLOCK`` blocks form a block of the next
level, up to one for each source. Random draws are hashes of ids, so reruns
agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root

BLOCK, SALTS = 64, 64
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Words of a text; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: float = 3) -> DataFrame:
    """Words to take from each source: (source, source_size, target).

    ``sizes`` has (source, size). Sources in order of code points, NULL last,
    weigh ``weights`` in turn and share the sum of all sizes. A target stops at
    ``most`` times its source's size, and the excess goes to the others by
    weight. So a target is the smaller of that stop and weight * level, where
    the level makes the sum right; it is found among the sources in order of
    the level at which they stop.
    """
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*(F.lit(float(w)) for w in weights))
    stops = per_source.select(
        "source", "source_size", F.element_at(cycle, (F.row_number().over(order) - 1) % len(weights) + 1).alias("weight"),
        (F.col("source_size") * float(most)).alias("stop"))
    by_level = Window.orderBy(F.col("stop") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_level.rowsBetween(Window.unboundedPreceding, -1), by_level.rowsBetween(0, Window.unboundedFollowing)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = stops.withColumn("level", (F.sum("source_size").over(every) - F.coalesce(F.sum("stop").over(before), F.lit(0.0)))
                              / F.sum("weight").over(after))
    reached = F.max(F.when(F.col("level") * F.col("weight") <= F.col("stop"), F.col("level"))).over(every)
    return levels.withColumn("reached", reached).select(
        "source", "source_size",
        F.coalesce(F.least("stop", F.col("reached") * F.col("weight")), F.col("stop")).alias("target"))


def _of_source(rows: DataFrame, per_source: DataFrame) -> DataFrame:
    """Add what is known of each row's source. A source may hold most rows, so each is joined in ``SALTS`` parts."""
    parts = per_source.withColumnRenamed("source", "s").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    same = F.col("source").eqNullSafe(F.col("s")) & (F.pmod(F.xxhash64("id", "size"), F.lit(SALTS)) == F.col("part"))
    return rows.join(parts, same).drop("s", "part")


def _pair(open_: Column, other: Column) -> Column:
    """Transfer mass between two units until one is settled: (open, settled, extra)."""
    a, b, p, q = open_["mass"], other["mass"], open_["p"], other["p"]
    room_a, room_b = (1 - p) * a, (1 - q) * b  # mass that each can still take
    up, down = F.least(room_a, q * b), F.least(p * a, room_b)  # most that can move to the open unit, and from it
    draw = F.pmod(F.xxhash64(open_["key"], other["key"]), F.lit(1 << 30)) / float(1 << 30)

    def keep(unit: Column, new: Column) -> Column:
        return F.struct(unit["mass"].alias("mass"), unit["key"].alias("key"), unit["id"].alias("id"), unit["size"].alias("size"), new.alias("p"))

    def result(held: Column, done: Column, extra: int) -> Column:
        return F.struct(held.alias("open"), F.struct(done["id"].alias("id"), done["size"].alias("size"), done["mass"].alias("mass"), F.lit(extra).alias("extra")).alias("done"))

    return F.when(draw * (up + down) < down,
                  F.when(room_a <= q * b, result(keep(other, q - up / b), open_, 1)).otherwise(result(keep(open_, p + up / a), other, 0))) \
        .otherwise(F.when(p * a <= room_b, result(keep(other, q + down / b), open_, 0)).otherwise(result(keep(open_, p - down / a), other, 1)))


def _settle(units: Column) -> Column:
    """Pair the units of one block in turn: the one that stays open, and all others settled."""
    def step(state: Column, unit: Column) -> Column:
        pair = F.element_at(F.transform(F.array(F.struct(state["open"].alias("a"), unit.alias("b"))), lambda x: _pair(x["a"], x["b"])), 1)
        return F.element_at(F.transform(F.array(pair), lambda r: F.struct(
            r["open"].alias("open"), F.concat(state["done"], F.array(r["done"])).alias("done"))), 1)

    none = F.from_json(F.lit("[]"), "array<struct<id:bigint,size:bigint,mass:double,extra:int>>")
    return F.aggregate(F.slice(units, F.lit(2), F.size(units)), F.struct(units[0].alias("open"), none.alias("done")), step)


def _close_gaps(units: DataFrame, targets: DataFrame) -> DataFrame:
    """Change the decision on one unit of each source, where that brings it nearer to its target."""
    got = units.groupBy("source").agg(F.sum(F.col("extra") * F.col("mass")).alias("got"))
    gaps = targets.join(got.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))) \
        .select("source", (F.col("target") - F.col("whole") * F.col("source_size") - F.col("got")).alias("gap"))
    miss = F.abs(F.abs("gap") - F.col("mass"))
    changed = _of_source(units, gaps) \
        .where((F.col("extra") == (F.col("gap") < 0).cast("int")) & (miss < F.abs("gap"))) \
        .groupBy("source").agg(F.min(F.struct(miss, "id", "size")).alias("best")) \
        .select(F.col("source").alias("s"), "best.id", "best.size", F.lit(1).alias("change"))
    changed = changed.select("s", F.col("id").alias("i"), F.col("size").alias("z"), "change")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("size") == F.col("z"))
    return units.join(changed, same, "left").select(
        "source", "id", "size", "mass", F.when(F.col("change") == 1, 1 - F.col("extra")).otherwise(F.col("extra")).alias("extra"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
                weights: tuple[float, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How often to take each document: (id, source, size, source_size, target, copies).

    One row per input row; ``size`` counts words. Rows that repeat id, source
    and size are settled together. Empty and NULL texts weigh nothing and keep
    the whole part of their source's rate. A NULL source is a source; NULL ids
    are allowed. No document is taken more than ``most`` times.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                       word_count(F.col(text_col)).alias("size")).checkpoint()
    rate = F.least(F.coalesce(F.col("target") / F.nullif("source_size", F.lit(0)), F.lit(0.0)), F.lit(float(most)))
    targets = source_targets(rows, weights, most).withColumn("whole", F.floor(rate)).withColumn("p", rate - F.floor(rate)).checkpoint()
    units = _of_source(rows.where("size > 0").groupBy("source", "id", "size").count(), targets.where("p > 0"))
    per_source = units.groupBy("source").agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("blocks")).checkpoint()
    blocks = per_source.agg(F.max("blocks")).first()[0] or 0
    key = F.xxhash64("id", "size")
    open_units = _of_source(units, per_source).select(
        "source", F.pmod(key, F.col("blocks")).alias("block"),
        F.struct((F.col("size") * F.col("count")).cast("double").alias("mass"), key.alias("key"), "id", "size", "p").alias("unit"))
    settled = []
    while blocks:
        # largest first, so that what stays open is small
        level = open_units.groupBy("source", "block").agg(F.sort_array(F.collect_list("unit"), asc=False).alias("units")) \
            .select("source", "block", _settle(F.col("units")).alias("r")).select("source", "block", "r.open", "r.done").checkpoint()
        settled.append(level.select("source", F.inline("done")))
        if blocks == 1:
            settled.append(level.select("source", "open.id", "open.size", "open.mass", (F.col("open.p") >= 0.5).cast("int").alias("extra")))
            break
        open_units = level.select("source", F.floor(F.col("block") / BLOCK).alias("block"), F.col("open").alias("unit"))
        blocks = -(-blocks // BLOCK)
    result = _of_source(rows, targets)
    if not settled:
        return result.select("id", "source", "size", "source_size", "target", F.col("whole").alias("copies"))
    extra = settled[0]
    for more in settled[1:]:
        extra = extra.unionByName(more)
    for _ in range(2):
        extra = _close_gaps(extra, targets).checkpoint()
    extra = extra.where("extra > 0") \
        .select(F.col("source").alias("s"), F.col("id").alias("i"), F.col("size").alias("z"), "extra")
    same = F.col("source").eqNullSafe(F.col("s")) & F.col("id").eqNullSafe(F.col("i")) & (F.col("size") == F.col("z"))
    return result.join(extra, same, "left").select(
        "id", "source", "size", "source_size", "target", (F.col("whole") + F.coalesce("extra", F.lit(0))).alias("copies"))
