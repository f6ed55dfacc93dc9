"""Toxicity scores from bags of subwords.

A text is the bag of its words and of their character n-grams, with the words'
borders marked. Every bucket of hashed subwords has an embedding; a text's
embeddings are averaged, and a linear softmax turns the average into the
probabilities of both labels. Embeddings and softmax are trained together, so a
misspelt or newly inflected word scores like those it shares n-grams with.

Training runs on the driver over a bounded sample, of which it gets only the
bags (at most ``BUCKETS`` entries a document).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import spans
from .characters import LETTER, character_classes

BUCKETS, DIMENSIONS = 1 << 17, 8
SIZES = (3, 4, 5)
#: The softmax sees the average times this; a text has many subwords, and few that matter.
SCALE = 40.0
#: Every bag also holds so many subwords without meaning, so that a few words decide little.
NEUTRAL = 100
BLOCK = 1 << 20


def subwords(text: str) -> np.ndarray:
    """Buckets of all words and n-grams of a text, repeats included."""
    found = []
    for i in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[i:i + BLOCK].lower().encode("utf-32-le"), dtype="<u4")
        letter = character_classes()[codes] == LETTER
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        marked = np.concatenate([[0], np.where(letter, codes, 0)[keep], [0]]).astype(np.uint64)
        inside = marked > 0
        if not inside.any():
            continue
        values = spans.mix(marked + np.uint64(1))
        for size in SIZES:
            n = len(marked) - size + 1
            if n <= 0:
                continue
            whole, h = np.ones(n, dtype=bool), np.full(n, size, dtype=np.uint64)
            for k in range(size):
                h = h * np.uint64(spans.BASE) + values[k:k + n]
                if 0 < k < size - 1:
                    whole &= inside[k:k + n]
            found.append(h[whole])
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        found.append(spans.range_hashes(values, starts, ends))
    if not found:
        return np.empty(0, np.int64)
    return (np.concatenate(found) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)


@dataclass
class Model:
    """What scoring needs of a trained model: each bucket's share in the logit of label 1, and the bias."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        bag = subwords(text or "")
        logit = self.bias + float(self.weights[bag].sum(dtype=np.float64)) / (len(bag) + NEUTRAL)
        return float(1 / (1 + np.exp(-np.clip(logit, -40, 40))))


def train(bags: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, share: float,
          epochs: int = 5, steps: int = 200, batch: int = 128, rate: float = 0.1, seed: int = 3) -> Model:
    """Fit embeddings and softmax to (buckets, counts) of each text by AdaGrad.

    ``share`` is how often label 1 occurs outside the sample; the bias is moved to it.
    Buckets of very few texts keep a zero embedding: they would only learn these texts by heart. Training takes
    ``epochs`` passes, or more until it has taken ``steps`` steps.
    """
    if not len(bags) or labels.min() == labels.max():
        return Model(np.zeros(BUCKETS, np.float32), float(np.log(max(share, 1e-4) / max(1 - share, 1e-4))))
    random = np.random.default_rng(seed)
    least = 3 + len(bags) // 200
    common = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS) >= least
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32) * common[:, None]
    bags = [(b[common[b]], c[common[b]] / (c.sum() + NEUTRAL) * SCALE) for b, c in bags]
    softmax, bias = random.normal(0, 0.1, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    seen = np.full(BUCKETS, 1e-6, np.float32)
    seen_softmax, seen_bias = np.full(softmax.shape, 1e-6, np.float32), np.full(2, 1e-6, np.float32)
    for _ in range(max(epochs, -(-steps * batch // len(bags)))):
        order = random.permutation(len(bags))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            buckets, at = np.unique(np.concatenate([bags[j][0] for j in chosen]), return_inverse=True)
            mix = np.zeros((len(chosen), len(buckets)), np.float32)
            row = np.repeat(np.arange(len(chosen)), [len(bags[j][0]) for j in chosen])
            mix[row, at] = np.concatenate([bags[j][1] for j in chosen])
            average = mix @ embeddings[buckets]
            logits = average @ softmax + bias
            wrong = np.exp(logits - logits.max(axis=1, keepdims=True))
            wrong /= wrong.sum(axis=1, keepdims=True)
            wrong[np.arange(len(chosen)), labels[chosen]] -= 1
            wrong /= len(chosen)
            step, step_softmax, step_bias = mix.T @ (wrong @ softmax.T), average.T @ wrong, wrong.sum(axis=0)
            seen[buckets] += (step ** 2).mean(axis=1)
            seen_softmax += step_softmax ** 2
            seen_bias += step_bias ** 2
            embeddings[buckets] -= rate * step / np.sqrt(seen[buckets])[:, None]
            softmax -= rate * step_softmax / np.sqrt(seen_softmax)
            bias -= rate * step_bias / np.sqrt(seen_bias)
    sampled = float(labels.mean())
    prior = np.log(max(share, 1e-4) / max(1 - share, 1e-4)) - np.log(sampled / (1 - sampled))
    return Model(SCALE * embeddings @ (softmax[:, 1] - softmax[:, 0]), float(bias[1] - bias[0] + prior))


def learn(docs: DataFrame, labels: DataFrame, most: int = 6000, toxic: float = 0.25, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic") -> Model:
    """Train on the texts of at most about ``most`` labelled documents, the share ``toxic`` of them with label 1 where there are enough.

    Documents are drawn by a hash of their id, so reruns agree. Labels other than 0 and 1, and NULLs, are left out.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("int").alias("label"))
    counts = {r.label: r["count"] for r in labels.groupBy("label").count().collect()}
    draw = F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) / float(1 << 30)
    rows = F.when(F.col("label") == 1, F.lit(counts.get(1, 0) / toxic)).otherwise(F.lit(counts.get(0, 0) / (1 - toxic)))
    chosen = labels.where(draw * rows < most)

    @spans.releasing
    def bag(batches):
        for batch in spans.slices(batches, "text"):
            bags = [np.unique(subwords(t or ""), return_counts=True) for t in batch["text"].to_pylist()]
            yield pa.record_batch([batch["label"], *(pa.array([x[k].astype("<i4").tobytes() for x in bags], pa.binary()) for k in (0, 1))],
                                  names=["label", "buckets", "counts"])

    # the sample's ids are few whatever the input's size
    texts = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled"]).select("label", F.col(text_col).alias("text"))
    rows = texts.mapInArrow(bag, "label int, buckets binary, counts binary").toArrow().sort_by([("label", "ascending"), ("buckets", "ascending")])
    bags = [(np.frombuffer(b.as_py(), "<i4"), np.frombuffer(c.as_py(), "<i4").astype(np.float32)) for b, c in zip(rows["buckets"], rows["counts"])]
    keep = [i for i, (b, _) in enumerate(bags) if len(b)]
    return train([bags[i] for i in keep], rows["label"].to_numpy()[keep], counts.get(1, 0) / max(1, sum(counts.values())))


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, score) of every row: the probability of label 1 for its whole text; a NULL text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @spans.releasing
    def run(batches):
        for batch in spans.slices(batches, "text"):
            yield pa.record_batch([batch["id"], pa.array([shared.value.score(t) for t in batch["text"].to_pylist()], pa.float64())], names=["id", "score"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(run, "id long, score double")
