"""Differences between versions of a text, from invertible Bloom lookup sketches.

A text's paragraphs are digested, and its sketch is a table of cells. Each
digest is added to one cell in each of three parts of the table; a cell holds
the number of its digests, their sum, and the sum of their checks. Subtracting
the cells of another version cancels what both have. A cell that is left with
one digest (any number of times) gives it away; removing that digest from its
other cells uncovers more. If cells remain that nothing uncovers, the versions
are compared again with larger sketches.

Cells are rows, keyed by document, so a comparison is a chain of aggregates over
rows that lie together: if ``rows`` are partitioned by a column of ``by``,
nothing is shuffled.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import checkpoint_root

#: Digests and checks have 40 bits, so that the sum of up to 8 million of them fits a long.
BITS = (1 << 40) - 1
#: The first part of a paragraph has so many characters; each next one ends at twice the length.
FIRST_PART = 16
PARTS = 3
CELL = ("count", "digests", "checks")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda total, x: total + x)


def _check(digest: Column) -> Column:
    return F.xxhash64(F.lit("check"), digest).bitwiseAND(F.lit(BITS))


def digests(text: Column) -> Column:
    """Digests of a text's paragraphs (its lines that aren't empty), repeats included; NULL has none.

    A paragraph is digested in parts that end after 16, 32, 64, ... characters, so
    a change within it leaves the parts before.
    """
    def parts(line: Column) -> Column:
        last = F.ceil(F.log2(F.greatest(F.length(line), F.lit(FIRST_PART)) / F.lit(float(FIRST_PART)))).cast("int")

        def digest(part: Column) -> Column:
            size = (FIRST_PART * F.pow(F.lit(2), F.greatest(part - 1, F.lit(0)))).cast("int")
            start = F.when(part == 0, F.lit(1)).otherwise(size + 1)
            return F.xxhash64(part, F.substring(line, start, size)).bitwiseAND(F.lit(BITS))

        return F.transform(F.sequence(F.lit(0), last), digest)

    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line != "")
    return F.flatten(F.transform(lines, parts))


def fingerprint(found: Column) -> Column:
    """A text's sketch folded into a single cell, in hexadecimal: what the cells of any size add up to."""
    cell = (F.size(found).cast("long"), _sum(found), _sum(F.transform(found, _check)))
    return F.lower(F.concat(*(F.lpad(F.hex(x), 16, "0") for x in cell)))


def with_next(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """(block, position, id, text, next_text): every row with the text of the next one in the order of ids, the first after the last.

    Rows are dealt to blocks of neighbouring ids, by default eight for each
    shuffle partition, and the first row of a block is also sent to the block before. NULL
    ids come last; rows that share an id go by their texts.
    """
    n = blocks or 8 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    place = F.coalesce("id", F.lit(2**63 - 1))
    bounds = sorted(set(rows.agg(F.percentile_approx(place, [i / n for i in range(n)], max(10_000, 20 * n))).first()[0] or []))
    if not bounds:
        return rows.select(F.lit(0).alias("block"), F.lit(0).alias("position"), "id", "text", F.col("text").alias("next_text")).limit(0)
    # a block is found in two steps: first among every step-th bound
    step = int(len(bounds) ** 0.5) + 1
    groups = [bounds[i:i + step] for i in range(0, len(bounds), step)]

    def reached(starts: Column) -> Column:
        return F.size(F.filter(starts, lambda start: start <= F.col("place")))

    longs = "array<array<bigint>>"
    table = F.from_json(F.lit(str(groups)), longs)
    heads = F.from_json(F.lit(str([[g[0] for g in groups]])), longs)[0]
    dealt = rows.withColumn("place", place) \
        .withColumn("group", F.greatest(reached(heads) - 1, F.lit(0))) \
        .withColumn("within", F.greatest(reached(table[F.col("group")]) - 1, F.lit(0))) \
        .withColumn("block", F.col("group") * step + F.col("within"))
    own = F.struct("block", F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("block") - 1, F.lit(len(bounds))).alias("block"), F.lit(True).alias("guest"))
    opens = F.col("place") == table[F.col("group")][F.col("within")]
    dealt = dealt.select("id", "place", "text", F.inline(F.when(opens, F.array(own, before)).otherwise(F.array(own))))
    order = Window.partitionBy("block").orderBy("guest", "place", "text")
    return dealt.select("block", F.row_number().over(order).alias("position"), "id", "text", F.lead("text").over(order).alias("next_text"), "guest") \
        .where(~F.col("guest")).drop("guest")


def _slot(digest: Column, part: int, width: Column, attempt: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(PARTS * attempt + part), digest), width) + part * width


def _cell(slot: Column, *values: Column) -> Column:
    return F.struct(slot.alias("slot"), *(x.cast("long").alias(c) for x, c in zip(values, CELL)))


def _uncover(cells: DataFrame, keys: list[str], part: int, attempt: int) -> DataFrame:
    """Take the lone digests of one part of the tables out of all their cells.

    A digest has one cell in a part, so none is taken twice. Uncovered digests are
    rows with a negative slot.
    """
    count, total, checks, slot, width = (F.col(c) for c in (*CELL, "slot", "width"))
    digest = F.col("digest")
    lone = (slot >= part * width) & (slot < (part + 1) * width) & (count != 0) & (digest * count == total) \
        & (_check(digest) * count == checks) & (_slot(digest, part, width, attempt) == slot)
    found = F.array(_cell(-1 - digest, count, total, checks),
                    *(_cell(_slot(digest, other, width, attempt), -count, -total, -checks) for other in range(PARTS) if other != part))
    empty = (slot >= 0) & (count == 0) & (total == 0) & (checks == 0)
    rest = F.when(empty, F.array().cast(f"array<struct<slot:bigint,{','.join(c + ':bigint' for c in CELL)}>>")) \
        .otherwise(F.array(_cell(slot, count, total, checks)))
    divided = F.expr("digests div if(count = 0, 1, count)")
    return _add(cells.withColumn("digest", divided).select(*keys, F.inline(F.when(lone, found).otherwise(rest))), keys)


def _add(cells: DataFrame, keys: list[str]) -> DataFrame:
    return cells.groupBy(*keys, "slot").agg(*(F.sum(c).alias(c) for c in CELL))


def uncovered(rows: DataFrame, by: list[str], attempt: int = 0, turns: int = 15) -> DataFrame:
    """What subtracting sketches gives away, with whatever cells are left.

    ``rows`` have the columns ``by`` and ``versions``, an array of digest arrays. The
    first version is compared with each other one. Returns (by..., number, row, slot,
    count, digests, checks). For each comparison, by ``number``, the digests that differ
    have a negative slot, and a count above 0 if the first version has them more often;
    other cells that aren't empty mean failure. A row with number 0 carries the input
    row's other columns as ``row``.
    """
    whole = F.col("versions")
    others = F.transform(F.slice(whole, 2, F.greatest(F.size(whole) - 1, F.lit(0))), lambda other, i: F.struct(
        (i + 1).alias("number"), other.alias("other"),
        F.greatest(F.lit(4), F.ceil((F.size(whole[0]) + F.size(other)) * F.lit(2.0 ** (attempt + 1) / PARTS))).cast("long").alias("width")))

    def side(comparison: Column, sign: int, own: Column) -> Column:
        return F.struct(comparison["number"].alias("number"), comparison["width"].alias("width"), F.lit(sign).alias("sign"), own.alias("own"))

    nothing = F.struct(F.lit(0).alias("number"), F.lit(0).cast("long").alias("width"))
    sides = F.concat(F.array(side(nothing, 0, F.array(F.lit(0).cast("long")))),
                     F.flatten(F.transform(others, lambda o: F.array(side(o, 1, whole[0]), side(o, -1, o["other"])))))
    row = F.struct(*(c for c in rows.columns if c not in by))
    each = rows.select(*by, row.alias("row"), F.inline(sides)) \
        .select(*by, "number", "width", "sign", F.when(F.col("number") == 0, F.col("row")).alias("row"), F.explode("own").alias("digest"))
    sign, digest, width = F.col("sign"), F.col("digest"), F.col("width")
    slots = F.when(sign == 0, F.array(F.lit(-1).cast("long"))).otherwise(F.array(*(_slot(digest, p, width, attempt) for p in range(PARTS))))
    keys = [*by, "number", "width", "row"]
    cells = _add(each.select(*keys, F.explode(slots).alias("slot"), sign.cast("long").alias("count"),
                             (sign * digest).alias("digests"), (sign * _check(digest)).alias("checks")), keys)
    for turn in range(turns):
        cells = _uncover(cells, keys, turn % PARTS, attempt)
    return cells.drop("width")


def likeness(rows: DataFrame, by: list[str]) -> DataFrame:
    """``rows`` with ``likeness``: for each version after the first, the share of digests that it has in common with the first, from 0 to 1.

    ``rows`` are those of ``uncovered``; the columns ``by`` have to tell them apart.
    Versions without digests are alike. A column ``likeness`` is replaced. A row whose sketches don't give away all
    differences is compared again with sketches of twice the size.
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.drop("likeness")
    columns, done, attempt = rows.columns, [], 0
    while True:
        cells = uncovered(rows, by, attempt)
        left = (F.col("slot") >= 0) & ((F.col("count") != 0) | (F.col("digests") != 0) | (F.col("checks") != 0))
        counted = cells.groupBy(*by, "number", "row").agg(
            F.sum(F.when(F.col("slot") < 0, F.abs("count")).otherwise(0)).alias("differ"), F.max(left).alias("failed"))
        joined = counted.groupBy(*by).agg(
            F.first("row", ignorenulls=True).alias("row"), F.max("failed").alias("failed"),
            F.map_from_entries(F.collect_list(F.struct("number", "differ"))).alias("differ"))
        sizes = F.transform("row.versions", lambda v: F.size(v))
        alike = F.transform(F.slice(sizes, 2, F.greatest(F.size(sizes) - 1, F.lit(0))), lambda size, i: F.coalesce(
            1 - F.coalesce(F.col("differ")[i + 1], F.lit(0)) / F.nullif(sizes[0] + size, F.lit(0)), F.lit(1.0)))
        result = joined.select(*by, "row", F.when(~F.col("failed"), alike).alias("likeness")) \
            .select(*by, "row.*", "likeness").select(*columns, "likeness").checkpoint()
        done.append(result.where("likeness is not null"))
        rows, attempt = result.where("likeness is null").drop("likeness"), attempt + 1
        if rows.isEmpty():
            return reduce(DataFrame.unionByName, done)
        rows = rows.repartition(*by)
