"""Values and sizes at the edge: repeated aliases, extreme amounts, numeric text, very many categories."""

import math

from pyspark.sql import functions as F

from procura.operators import analytics, marts
from procura.operators.standardize import _with_category


def test_aliases_match_exactly_and_repeats_add_no_rows(spark):
    aliases = spark.createDataFrame([("mro", "B"), ("mro", "A"), ("IT", "never"), (None, "x")], "alias string, display_name string")
    df = spark.createDataFrame([(" MRO ",), ("it",), (None,)], "category string")
    for known in (aliases, {"mro": "A", "IT": "never"}):
        assert sorted(map(repr, (r.category_standardized for r in _with_category(df, known).collect()))) == ["'A'", "'It'", "None"]
    assert {r.category_standardized for r in _with_category(df, None).collect()} == {"Mro", "It", None}


def test_sums_hold_extreme_amounts(spark):
    def total(*values):
        return spark.createDataFrame([(v,) for v in values], "v double").agg(marts.exact_sum(F.col("v"))).first()[0]

    assert total(0.1, 0.2, 0.3, None) == 0.6 and total(None) == 0.0
    assert total(1e30, 5.0) == 1e30 and total(math.inf, 1.0) == math.inf and math.isnan(total(math.nan, 1.0))


def test_matrix_of_very_many_categories(spark):
    recs = spark.range(3000).select(F.when(F.col("id") % 2 == 0, "NY").alias("state_clean"), F.lit(0.5).alias("completeness_score"),
                                    F.when(F.col("id") > 1, F.col("id").cast("string")).alias("category_standardized"))
    cells = analytics.completeness_matrix(recs).collect()
    assert len(cells) == 3000 and {r.avg_completeness_score for r in cells} == {0.5}
    assert {r.state_clean for r in cells if r.category_standardized is None} == {"NY", None}
