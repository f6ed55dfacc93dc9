"""Cleaning, typing and keying rules on small hand-built rows.

All names, e-mails, phones and tax ids here are made up for the tests.
"""

import pytest
from pyspark.sql import functions as F

from procura.functions import codes, contacts, keys, measures, names, places
from procura.functions.risk import risk_signal
from procura.functions.similarity import edit_similarity, name_similarity, token_set_similarity
from procura.functions.text import half_up_ratio


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_display_name(spark):
    got = one_col(spark, ["Quillmere_Harbor__Supply_Inc", "  acme  tools ", "ABC", None], names.display_name)
    assert got == ["Quillmere Harbor Supply Inc", "Acme  Tools", "Abc", None]


def test_normalized_name_and_match_key(spark):
    raw = ["Co-op Technology Ltd", "Oak L.L.C.", "Café Inc", "Bora Bora Co", "LLC", "ABC Technologies LLC",
           "ABC Tech LLC", "North Wind", "Northwind", None, ""]
    got = one_col(spark, raw, names.normalized_name)
    assert got == ["OP TECH", "OAK L L C", "CAF", "BORA BORA", None, "ABC TECH", "ABC TECH", "NORTH WIND",
                   "NORTHWIND", None, None]
    keys_ = one_col(spark, raw, lambda c: names.match_key(names.normalized_name(c)))
    assert keys_[7] == keys_[8] == "NORTHWIND"


def test_normalized_name_ignores_case_and_punctuation(spark):
    got = one_col(spark, ["acme supply, inc.", "ACME SUPPLY INC", "Acme-Supply Inc"], names.normalized_name)
    assert got[0] == got[1] == "ACME SUPPLY"
    assert got[2] == "ACME SUPPLY"


def test_email(spark):
    cleaned = one_col(spark, ["  Ops@Example.COM ", "ops-at-example", "", None, "a@b.c"], contacts.email_clean)
    assert cleaned == ["ops@example.com", "ops-at-example", "", None, "a@b.c"]
    valid = one_col(spark, cleaned, contacts.email_is_valid)
    assert valid == [True, False, False, None, False]


def test_phone(spark):
    digits = one_col(spark, ["+1 (212) 555-0199", "555", "n/a", "22125550100", "0000000000", None],
                     contacts.phone_digits)
    assert digits == ["2125550199", "555", None, "22125550100", "0000000000", None]
    assert one_col(spark, digits, contacts.phone_is_valid) == [True, False, None, False, True, None]


def test_places(spark):
    assert one_col(spark, ["  12  mill\trd ", None], places.address_clean) == ["12 Mill Rd", None]
    assert one_col(spark, [" new york ", ""], places.city_clean) == ["New York", ""]
    assert one_col(spark, [" calif. ", "ny"], places.state_clean) == ["CALIF.", "NY"]
    assert one_col(spark, [" usa ", "United States", "de", None], places.country_clean) == ["US", "US", "DE", None]


def test_codes(spark):
    assert one_col(spark, [" raw GOODS", None], codes.category_title) == ["Raw Goods", None]
    assert one_col(spark, ["54-1510", "n/a", None], codes.naics_clean) == ["541510", "", None]
    tax = one_col(spark, [" 12-3456789 ", "BAD", "123456789", None], codes.tax_id_clean)
    assert one_col(spark, tax, codes.tax_id_is_valid) == [True, False, False, None]


def test_numbers_and_dates(spark):
    got = one_col(spark, ["12", " 17.9 ", "n/a", "TBD", "", None, "1.5d", "NaN", "1.23E7", "-3"], measures.to_number)
    assert got == [12.0, 17.9, None, None, None, None, None, None, 12300000.0, -3.0]
    assert one_col(spark, ["17.9", "abc", "-1"], measures.to_integer) == [17, None, -1]
    dates = one_col(spark, ["2024-02-03", "2024/02/03", "2024", "n/a", "2023-02-30", None], measures.to_iso_date)
    assert [str(d) if d else None for d in dates] == ["2024-02-03", None, None, None, None, None]


def test_spend_amount(spark):
    df = spark.createDataFrame([("n/a", "3", None, "2"), ("100", "3", "1", "2"), (None, "2", "1.5", "2")],
                               "s string, q string, n string, u string")
    num = measures.to_number
    got = [r[0] for r in df.select(measures.spend_amount(num(F.col("s")), num(F.col("q")), num(F.col("n")),
                                                         num(F.col("u")))).collect()]
    assert got == [6.0, 100.0, 3.0]


@pytest.mark.parametrize("supplied,compliance,defects,status,po,expected", [
    (None, "Yes", 0.0, "Delivered", "PO-1", "low"),
    (None, "Yes", 99.0, "Delivered", "PO-1", "medium"),
    (None, "Yes", 100.0, "Delivered", "PO-1", "high"),
    (None, "No", None, "Delivered", "PO-1", "high"),
    (" LOW ", "No", 500.0, "Pending", "PO-1", "low"),
    ("  ", None, None, None, None, ""),
    (None, None, None, None, "PO-1", "low"),
    (None, None, None, "Pending", "PO-1", "medium"),
    (None, None, None, None, None, None),
])
def test_risk_signal(spark, supplied, compliance, defects, status, po, expected):
    df = spark.createDataFrame([(supplied, compliance, defects, status, po)],
                               "s string, c string, d double, st string, po string")
    got = df.select(risk_signal(F.col("s"), F.col("c"), F.col("d"), F.col("st"), F.col("po"))).first()[0]
    assert got == expected


def test_half_up_ratio_is_exact(spark):
    df = spark.createDataFrame([(1, 32), (7, 8), (1, 3), (0, 5), (5, 0), (45, 100000)], "a long, b long")
    got = [r[0] for r in df.select(half_up_ratio(F.col("a"), F.col("b"), 4)).collect()]
    assert got == [0.0313, 0.875, 0.3333, 0.0, None, 0.0005]


def test_similarities(spark):
    df = spark.createDataFrame([("RED WOOD", "REDWOOD"), ("ABC", "ABC"), (None, None), ("ABC", None)],
                               "a string, b string")
    got = [r[0] for r in df.select(name_similarity(F.col("a"), F.col("b"))).collect()]
    assert got == [87.5, 100.0, 0.0, None]
    assert [r[0] for r in df.limit(1).select(edit_similarity(F.col("a"), F.col("b"))).collect()] == [87.5]
    ts = spark.createDataFrame([("ACME TOOLS", "ACME TOOLS SUPPLY"), ("A B", "C D"), ("ASH BREHOLT", "ASHBREHOLT")],
                               "a string, b string")
    got = [r[0] for r in ts.select(token_set_similarity(F.col("a"), F.col("b"))).collect()]
    assert got == [100.0, 33.33, 90.91]


def test_record_hash_and_keys(spark):
    from procura.schema import CANONICAL_COLUMNS
    row = {c: None for c in CANONICAL_COLUMNS}
    row.update(source_system="feed", supplier_name="Acme")
    df = spark.createDataFrame([row], ", ".join(f"{c} string" for c in ["source_system", *CANONICAL_COLUMNS]))
    import hashlib
    text = "\x1f".join(["feed", "Acme"] + ["\x00"] * 25)
    assert df.select(keys.record_hash()).first()[0] == hashlib.sha256(text.encode()).hexdigest()
    k = spark.createDataFrame([("2125550199", True, "a@b.co", True, "X", "C", "S", "h"),
                               ("555", False, "a@b.co", True, "X", "C", "S", "h"),
                               ("555", False, "bad", False, "X", "C", None, "h"),
                               (None, None, None, None, None, None, None, "h")],
                              "p string, pv boolean, e string, ev boolean, mk string, c string, s string, h string")
    got = [r[0] for r in k.select(keys.dedupe_key(*[F.col(x) for x in ["p", "pv", "e", "ev", "mk", "c", "s", "h"]]))
           .collect()]
    assert got == ["phone:2125550199", "email:a@b.co", "name:X", "h"]
    assert [r[0] for r in spark.createDataFrame([("phone:1",), ("abc",)], "k string")
            .select(keys.key_kind(F.col("k"))).collect()] == ["phone", "hash"]
