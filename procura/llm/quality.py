"""Text quality by a factorisation machine.

A text is a sparse vector of features: its hashed words, the ranges in which statistics of its structure fall, and
those of given metadata. The machine adds up a weight for every feature and, for every pair of them, the product of
two short vectors, so it knows that a feature means something else beside another. The sum over all pairs is half the
difference of the squared sum and the sum of squares, which takes time in proportion to the features.

Training runs on the driver over a bounded sample of labelled texts, of which it gets only the features.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import spans

#: Hashed words; ranges of each statistic; statistics and metadata columns at most; length of the vectors.
WORDS, RANGES, STATISTICS, FACTORS = 1 << 14, 24, 32, 8
FEATURES = WORDS + RANGES * STATISTICS

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_KINDS = np.full(256, 3, np.uint8)  # other characters
for _kind, _bytes in enumerate((range(97, 123), range(65, 91), range(48, 58))):
    _KINDS[list(_bytes)] = _kind
_KINDS[128:] = 0  # parts of letters beyond ASCII, as a rule
_KINDS[spans.SPACE] = 4


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """The range of part / whole, out of RANGES."""
    return (part / np.maximum(whole, 1) * (RANGES - 1)).astype(np.int64).clip(0, RANGES - 1)


def _size(count: np.ndarray) -> np.ndarray:
    return np.log2(np.nan_to_num(count, nan=0.0, posinf=0.0).clip(0) + 1).astype(np.int64).clip(0, RANGES - 1)


def _distinct(owners: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (owner, hash) pairs by owner, and how often each occurs."""
    order = np.lexsort((hashes, owners))
    owners, hashes = owners[order], hashes[order]
    first = np.flatnonzero(np.concatenate([[True], (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])])) if len(owners) else order
    return owners[first], hashes[first], np.diff(np.append(first, len(owners)))


def features(data: np.ndarray, offsets: np.ndarray, metadata: list[np.ndarray] = ()) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features and values of texts, given as bytes and n + 1 offsets, and the texts' n + 1 offsets in them.

    Every text has one feature for each statistic and metadata value (NaN: none known), and its distinct words, whose squares add up to 1.
    """
    n = len(offsets) - 1
    kinds, sizes = _KINDS[data], np.diff(offsets)
    letters, capitals, digits, others, spaces = (np.diff(np.concatenate([[0], np.cumsum(kinds == k, dtype=np.int32)])[offsets]) for k in range(5))
    starts, ends, at = spans.word_spans(data, offsets)
    counts = np.diff(at)
    who, words, often = _distinct(np.repeat(np.arange(n), counts), spans.range_hashes(_LOWER[data], starts, ends, spans.BYTE_CODES))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, who, often)
    breaks = np.flatnonzero(data == 10)
    begins = np.union1d(offsets[:-1][sizes > 0], breaks + 1)
    begins = begins[begins < len(data)]
    line_ends = np.append(begins[1:], len(data))[:len(begins)]
    line_owner = np.searchsorted(offsets, begins, side="right") - 1
    lines = np.bincount(line_owner, minlength=n)
    own_lines = np.bincount(_distinct(line_owner, spans.range_hashes(data, begins, line_ends, spans.BYTE_CODES))[0], minlength=n)
    tails = np.maximum(line_ends - 1 - (data[line_ends - 1] == 10), begins) if len(begins) else begins
    finished = np.bincount(line_owner[np.isin(data[tails], [33, 46, 63])], minlength=n)
    distinct = np.bincount(who, minlength=n)
    statistics = [_size(sizes), _share(letters, sizes), _share(4 * capitals, sizes), _share(8 * digits, sizes), _share(4 * others, sizes),
                  _share(3 * spaces, sizes), _share(distinct, counts), _share(4 * most, counts), _share(sizes - spaces, 16 * counts),
                  _share(own_lines, lines), _share(finished, lines), _share(32 * lines, sizes), *map(_size, metadata)]
    fixed = np.stack([WORDS + RANGES * i + s for i, s in enumerate(statistics)], axis=1)
    who, buckets, _ = _distinct(who, words >> np.uint64(64 - WORDS.bit_length() + 1))
    weight = 1 / np.sqrt(np.maximum(np.bincount(who, minlength=n), 1))
    owners = np.concatenate([np.repeat(np.arange(n), fixed.shape[1]), who])
    order = np.argsort(owners, kind="stable")
    found = np.concatenate([fixed.ravel(), buckets.astype(np.int64)])[order]
    values = np.concatenate([np.ones(fixed.size), weight[who]]).astype(np.float32)[order]
    return found, values, np.concatenate([[0], np.cumsum(np.bincount(owners, minlength=n))])


@dataclass
class Machine:
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def logits(self, found: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """One for each text; every text has a feature."""
        if len(offsets) < 2:
            return np.empty(0)
        vectors = self.factors[found] * values[:, None]
        sums, squares = np.add.reduceat(vectors, offsets[:-1]), np.add.reduceat(vectors ** 2, offsets[:-1])
        return self.bias + np.add.reduceat(self.weights[found] * values, offsets[:-1]) + (sums ** 2 - squares).sum(axis=1) / 2


def train(found: np.ndarray, values: np.ndarray, offsets: np.ndarray, labels: np.ndarray, epochs: int = 12, batch: int = 64,
          rate: float = 0.05, decay: float = 1e-4, seed: int = 5) -> Machine:
    """Fit a machine to labels 0 and 1 by AdaGrad on the logistic loss."""
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    random = np.random.default_rng(seed)
    machine = Machine(float(np.log(share / (1 - share))), np.zeros(FEATURES, np.float32), random.normal(0, 0.02, (FEATURES, FACTORS)).astype(np.float32))
    if not len(labels) or labels.min() == labels.max():
        machine.factors[:] = 0
        return machine
    seen, seen_factors, seen_bias = np.full(FEATURES, 1e-4, np.float32), np.full((FEATURES, FACTORS), 1e-4, np.float32), 1e-4
    sizes = np.diff(offsets)
    for _ in range(epochs):
        order = random.permutation(len(labels))
        for i in range(0, len(order), batch):
            chosen = order[i:i + batch]
            at = spans.gather(np.arange(len(found)), offsets[:-1][chosen], sizes[chosen])
            f, x = found[at], values[at]
            cuts = np.concatenate([[0], np.cumsum(sizes[chosen])])
            wrong = 1 / (1 + np.exp(-machine.logits(f, x, cuts).clip(-30, 30))) - labels[chosen]
            each = np.repeat(wrong / len(chosen), sizes[chosen]).astype(np.float32) * x
            vectors = machine.factors[f]
            sums = np.repeat(np.add.reduceat(vectors * x[:, None], cuts[:-1]), sizes[chosen], axis=0)
            used, place = np.unique(f, return_inverse=True)
            step = np.bincount(place, each, len(used)) + decay * machine.weights[used]
            pull = each[:, None] * (sums - vectors * x[:, None])
            steps = np.stack([np.bincount(place, p, len(used)) for p in pull.T], axis=1) + decay * machine.factors[used]
            seen[used] += step ** 2
            seen_factors[used] += steps ** 2
            seen_bias += wrong.mean() ** 2
            machine.weights[used] -= rate * step / np.sqrt(seen[used])
            machine.factors[used] -= rate * steps / np.sqrt(seen_factors[used])
            machine.bias -= rate * wrong.mean() / np.sqrt(seen_bias)
    return machine


def _batches(batches, metadata: int):
    """Record batches of (first column, text, metadata ...) with the features of their texts."""
    for part in spans.slices(batches, "text"):
        if part.num_rows:
            known = [part[2 + i].to_numpy(zero_copy_only=False).astype(np.float64) for i in range(metadata)]
            yield part[0], features(*spans.column_bytes(part["text"]), known)


def _columns(first, text_col: str, metadata: tuple) -> list:
    return [first, F.col(text_col).alias("text"), *[F.col(m).cast("double").alias(f"metadata_{i}") for i, m in enumerate(metadata)]]


def learn(docs: DataFrame, labels: DataFrame, most: int = 4000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
          metadata: tuple = ()) -> Machine:
    """Train on the texts of at most about ``most`` labelled documents, drawn by a hash of their id, so that reruns agree.

    ``metadata`` names further numeric columns to learn from. Labels other than 0 and 1, and NULLs, are left out. The driver
    gets at most WORDS features of a text, however long it is.
    """
    labels = labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull()) \
        .groupBy(F.col(id_col).alias("labelled")).agg(F.max(label_col).cast("int").alias("label"))
    share = most / max(1, labels.count())
    chosen = labels.where(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) < int(share * (1 << 30)))

    @spans.releasing
    def run(batches):
        for label, (found, values, offsets) in _batches(batches, len(metadata)):
            yield pa.record_batch([label, spans.packed_column(found.astype("<u2"), offsets), spans.packed_column(values.astype("<f4"), offsets)],
                                  names=["label", "features", "values"])

    # the sample's ids are few whatever the input's size
    rows = docs.join(F.broadcast(chosen), docs[id_col] == chosen["labelled"]).select(*_columns(F.col("label"), text_col, metadata)) \
        .mapInArrow(run, "label int, features binary, values binary").toArrow().sort_by([("label", "ascending"), ("features", "ascending")]).combine_chunks()
    column = lambda name, kind: spans.packed_values(rows[name].combine_chunks() if rows.num_rows else pa.array([], pa.binary()), kind)
    (found, offsets), (values, _) = column("features", "<u2"), column("values", "<f4")
    return train(found.astype(np.int64), values, offsets, rows["label"].to_numpy().astype(np.float64))


def score(docs: DataFrame, machine: Machine, id_col: str = "doc_id", text_col: str = "text", metadata: tuple = ()) -> DataFrame:
    """(id, score) of every row: the probability of label 1 for its whole text; a NULL text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    @spans.releasing
    def run(batches):
        for ids, parts in _batches(batches, len(metadata)):
            yield pa.record_batch([ids, pa.array(1 / (1 + np.exp(-shared.value.logits(*parts).clip(-40, 40))), pa.float64())], names=["id", "score"])

    return docs.select(*_columns(F.col(id_col).cast("long").alias("id"), text_col, metadata)).mapInArrow(run, "id long, score double")
