"""Sketch differences and source mixes against brute force."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from procura.llm import mixing, version_sketch

from .rows import DOCUMENTS, documents


def test_sketches_recover_all_differences(spark):
    sets = [([1, 2, 3], [1, 2, 4]), ([], []), ([5] * 9 + [6], [5] * 4), (list(range(3000)), list(range(1000, 3500))), ([7], []), (list(range(50)), list(range(50)))]
    rows = spark.createDataFrame([(i, [a, b, a], "kept") for i, (a, b) in enumerate(sets)], "n int, versions array<array<long>>, row string")
    found = {r.n: r for r in version_sketch.likeness(rows, ["n"]).collect()}
    for i, (a, b) in enumerate(sets):
        x, y = Counter(a), Counter(b)
        differ = ((x - y) + (y - x)).total()
        assert found[i].likeness == pytest.approx([1 - differ / (len(a) + len(b)) if a or b else 1.0, 1.0]) and found[i].row == "kept"
    cells = version_sketch.uncovered(rows.where("n = 0"), ["n"]).where("slot < 0 and number = 1").collect()
    assert {(r.digests // r["count"], r["count"]) for r in cells} == {(3, 1), (4, -1)}


def test_larger_sketches_after_a_failure(spark, monkeypatch):
    whole = version_sketch.uncovered
    tried = []

    def few_turns(rows, by, attempt=0):
        tried.append(attempt)
        return whole(rows, by, attempt, turns=3 if attempt < 2 else 15)

    monkeypatch.setattr(version_sketch, "uncovered", few_turns)
    rows = spark.createDataFrame([(i, [list(range(200)), list(range(i, 200 + i))]) for i in (1, 190)], "n int, versions array<array<long>>")
    assert {r.n: round(r.likeness[0], 4) for r in version_sketch.likeness(rows, ["n"]).collect()} == {1: 0.995, 190: 0.05}
    assert tried[:2] == [0, 1]


def test_next_documents_across_blocks(spark):
    docs = documents(spark)
    ordered = sorted(((2**63 - 1 if r.doc_id is None else r.doc_id, r.text is not None, r.text or "", r.doc_id, r.text) for r in docs.collect()))
    expected = Counter((r[3], r[4], ordered[(i + 1) % len(ordered)][4]) for i, r in enumerate(ordered))
    for blocks in (1, 5, None):
        assert Counter((r.id, r.text, r.next_text) for r in version_sketch.with_next(docs, blocks=blocks).collect()) == expected
    assert version_sketch.with_next(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert version_sketch.likeness(spark.createDataFrame([], "n int, versions array<array<long>>"), ["n"]).count() == 0


def test_digests_keep_the_unchanged_start_of_a_paragraph(spark):
    line = "".join(chr(97 + i % 23) for i in range(200))
    rows = spark.createDataFrame([(line, line[:150] + "!" + line[151:]), (line + "\n\nb", "b\n" + line), (None, "")], "a string, b string")
    a, b, c = rows.select(*(version_sketch.digests(F.col(x)).alias(x) for x in "ab")).collect()
    assert len(a.a) == 5 and a.a[:-1] == a.b[:-1] and a.a[-1] != a.b[-1]
    assert sorted(b.a) == sorted(b.b) and c.a == c.b == []


def targets(sizes, weights=(1, 2, 3), most=3):
    """Shares by weight, stopped at ``most`` times the size, until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    fixed, total = {}, sum(sizes.values())
    while True:
        free = [s for s in names if s not in fixed]
        level = (total - sum(fixed.values())) / max(1, sum(weight[s] for s in free))
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return fixed | {s: level * weight[s] for s in free}
        fixed |= {s: most * sizes[s] for s in over}


@pytest.mark.parametrize("count", [45, 6000])
def test_sources_reach_their_targets(spark, count):
    docs = documents(spark) if count < 100 else spark.range(count).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.hash("id") % 40 + 40).cast("int")).alias("text"),
        F.when(F.col("id") % 10 < 6, "hot").when(F.col("id") % 10 < 8, "b").when(F.col("id") % 10 == 8, "c").alias("source"))
    rows = docs.collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.source] += len(re.findall("[^\x20\x09-\x0d]+", r.text or ""))
    goal = targets(sizes)
    found = mixing.mix_sources(docs).collect()
    assert Counter(r.id for r in found) == Counter(r.doc_id for r in rows)
    taken = defaultdict(int)
    for r in found:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(goal[r.source]) and 0 <= r.copies <= 3
        taken[r.source] += r.size * r.copies
    for source, goal_ in goal.items():
        largest = max(r.size for r in found if r.source == source)
        assert abs(taken[source] - goal_) <= largest
    again = mixing.mix_sources(docs.repartition(3)).collect()
    assert Counter(found) == Counter(again)


def test_empty_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCUMENTS)).count() == 0
