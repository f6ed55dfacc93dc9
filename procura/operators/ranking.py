"""Ranking rows within groups of any size.

A window over a group puts all its rows into one task, which suits most groups. One
of very many rows is cut into parts by the leading part of its own order, so that it
spreads over many tasks: the parts are counted, the counts of earlier parts are added
up, and each row gets its place within its part plus that offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import stored

#: A group of more rows than this is ranked in parts.
MOST_IN_ONE_TASK = 20_000

#: Rows that a task sorts to rank them. Whole records take about 1 kB each then, however short they are when shuffled.
MOST_TO_SORT = 200_000


def rank_within_groups(df: DataFrame, groups: list[str], part: Column, order: Column, *, order_by: list[Column] | None = None,
                       rank_col: str = "rank", size_col: str = "group_size", value_col: str | None = None,
                       value_name: str | None = None, most: int = MOST_IN_ONE_TASK) -> DataFrame:
    """Number each group's rows 1, 2, ... in ``order`` and add the group's size.

    ``order`` is one orderable value, a struct of several sort keys as a rule; ``order_by`` may give the same order
    as columns of ``df``, so that rows needn't carry these values twice. ``part`` never falls in that order, and a
    group of more than ``most`` rows has few values of it compared with its rows. Neither these nor the columns
    ``groups`` may be NULL. With ``value_col``, also add as ``value_name`` the group's first non-NULL value of that
    column in this order. Equal rows get consecutive numbers. ``df`` is read more than once, so pass a stored table.
    """
    value = F.col(value_col) if value_col else F.lit(None).cast("string")
    names = rank_col, size_col, value_name or "_value"
    # hashes are short to shuffle; groups that share one are at worst cut into parts without need
    of_group = F.xxhash64(*groups)
    large = F.broadcast(df.groupBy(of_group.alias("_group")).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > most).select("_group"))
    small = df.join(large, of_group == large["_group"], "left_anti")
    tasks = -(-df.count() // MOST_TO_SORT)
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        small = small.repartition(tasks, *groups)
    ranked = _rank_whole(small, groups, order_by or [order], value, names).unionByName(
        _rank_in_parts(df.join(large, of_group == large["_group"], "left_semi"), groups, part, order, order_by or [order], value, names))
    return ranked if value_col else ranked.drop("_value")


def _rank_whole(rows: DataFrame, groups: list[str], order_by: list[Column], value: Column, names: tuple) -> DataFrame:
    rank_col, size_col, value_name = names
    place = Window.partitionBy(*groups).orderBy(*order_by)
    whole = place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return rows.select("*", F.row_number().over(place).alias(rank_col), F.count(F.lit(1)).over(whole).alias(size_col),
                       F.first(value, ignorenulls=True).over(whole).alias(value_name))


def _rank_in_parts(rows: DataFrame, groups: list[str], part: Column, order: Column, order_by: list[Column], value: Column,
                   names: tuple) -> DataFrame:
    rank_col, size_col, value_name = names
    rows = rows.withColumn("_part", part)
    parts = rows.groupBy(*groups, "_part").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.min(F.when(value.isNotNull(), F.struct(order.alias("at"), value.alias("value")))).alias("_first"))
    group = Window.partitionBy(*groups)
    earlier = group.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(
        *groups, "_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_rows").over(group).alias(size_col), F.min("_first").over(group)["value"].alias(value_name))
    # rows are numbered first, so that the join finds them dealt out and in order
    placed = rows.withColumn(rank_col, F.row_number().over(Window.partitionBy(*groups, "_part").orderBy(*order_by)))
    ranked = placed.join(parts, [*groups, "_part"]).withColumn(rank_col, (F.col("_before") + F.col(rank_col)).cast("int"))
    return ranked.drop("_part", "_before")


def rank_all(df: DataFrame, order: list[Column], amount: str, *, rank_col: str = "rank") -> DataFrame:
    """Number all rows of a table 1, 2, ... in ``order``, with ``amount_to_here`` and ``amount_in_all``.

    Rows are dealt to tasks by ranges of the order and stored with the number of their range. Each range is numbered
    on its own; what lies before it is added up over the ranges, which are as many as the session's shuffle partitions.
    ``amount`` is a decimal column, so that the sums are exact.
    """
    ranges = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df.repartitionByRange(ranges, *order).withColumn("_range", F.spark_partition_id()), "ranked")
    totals = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows"), F.sum(amount).alias("_amount"))
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_range", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_rows_before"),
                           F.coalesce(F.sum("_amount").over(earlier), F.lit(0)).alias("_before"),
                           F.sum("_amount").over(Window.partitionBy()).alias("amount_in_all"))
    inside = Window.partitionBy("_range").orderBy(*order)
    here = F.sum(amount).over(inside.rowsBetween(Window.unboundedPreceding, 0))
    return rows.join(F.broadcast(totals), "_range").withColumns({
        rank_col: F.col("_rows_before") + F.row_number().over(inside), "amount_to_here": F.col("_before") + here,
    }).drop("_range", "_rows_before", "_before")
