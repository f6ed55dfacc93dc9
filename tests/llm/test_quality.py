"""The factorisation machine against sums over all pairs, and its accuracy on held-out texts made up for the test."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from procura.llm import quality, spans

from .rows import documents, texts, words


def test_score_is_the_sum_over_all_pairs():
    r = np.random.default_rng(1)
    machine = quality.Machine(0.3, r.normal(size=quality.FEATURES), r.normal(size=(quality.FEATURES, quality.FACTORS)))
    found, values, offsets = quality.features(*spans.column_bytes(pa.array(texts())))
    for n, logit in enumerate(machine.logits(found, values, offsets)):
        f, x = (part[offsets[n]:offsets[n + 1]][:60] for part in (found, values))
        pairs = sum(machine.factors[f[i]] @ machine.factors[f[j]] * x[i] * x[j] for i in range(len(f)) for j in range(i))
        want = machine.bias + machine.weights[f] @ x + pairs
        assert np.isclose(machine.logits(f, x, np.array([0, len(f)]))[0], want)
        assert len(f) == 60 or np.isclose(logit, want)


def test_features_do_not_depend_on_the_batch():
    every = texts()
    found, values, offsets = quality.features(*spans.column_bytes(pa.array(every)))
    for n, text in enumerate(every):
        f, x, _ = quality.features(*spans.column_bytes(pa.array([text], pa.string())))
        assert list(f) == list(found[offsets[n]:offsets[n + 1]]) and np.allclose(x, values[offsets[n]:offsets[n + 1]])


def made_up(r, good):
    tokens = words(r, r.randint(20, 200))
    if good:
        return ". ".join(" ".join(tokens[i:i + 8]) for i in range(0, len(tokens), 8)) + "."
    return r.choice([" ".join(t + "$$$" for t in tokens), " ".join(tokens[:3] * 30), " | ".join(tokens)])


def test_held_out_texts_are_told_apart(spark):
    r = random.Random(2)
    rows = [(i, made_up(r, i % 3 > 0), int(i % 3 > 0)) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int").repartition(4)
    machine = quality.learn(docs.select("doc_id", "text"), docs.where("doc_id < 1000").select("doc_id", "quality"), most=800)
    scores = {x.id: x.score for x in quality.score(docs, machine).collect()}
    assert len(scores) == 1500 and np.mean([(scores[i] >= 0.3) == label for i, _, label in rows if i >= 1000]) > 0.97


def test_odd_rows_and_missing_labels(spark):
    docs = documents(spark)
    labels = spark.createDataFrame([(0, 1), (3, 0), (6, None), (None, 1), (9, 7), (0, 1)], "doc_id long, quality int")
    for known in (labels, labels.where(F.lit(False)), labels.where("quality = 1")):
        machine = quality.learn(docs, known, metadata=("size",))
        scores = quality.score(docs, machine, metadata=("size",)).collect()
        assert len(scores) == docs.count() and all(0 <= x.score <= 1 for x in scores)
    assert quality.score(docs.where(F.lit(False)), machine).count() == 0
