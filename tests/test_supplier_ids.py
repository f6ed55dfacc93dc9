"""Lasting supplier ids against grouping all records anew after every month."""

import pytest
from pyspark.sql import functions as F
from procura.plans import  supplier_ids
from procura.plans.inputs import load_inputs


def rows(df):
    return sorted((r.supplier_id, r.issued_batch, r.retired_batch or "", r.current_id, r.record_count) for r in df.collect())


def test_no_rows(spark, small_dir, scratch):
    nothing = load_inputs(spark, small_dir).filtered(F.lit(False))
    assert supplier_ids.keep_supplier_ids(nothing, scratch).count() == 0
