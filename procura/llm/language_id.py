"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1. An n-gram of three letters is
bound into one vector: the letters' vectors, permuted (rotated) by their place,
are multiplied. A text's profile bundles its n-grams: it is the sum of their
vectors, each as often as it occurs. A language's prototype bundles the
profiles of its documents, all scaled to equal length. A document gets the
language whose prototype has the largest cosine with its profile.

The product of a profile with a prototype is the sum over the document's
n-grams of their vectors' products with it, and these are remembered by the
workers. N-gram vectors are nearly orthogonal, so a profile's length is taken
as the root of DIMENSIONS times the sum of squared counts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .characters import LETTER, character_classes
from . import spans

DIMENSIONS = 2048
SYMBOLS = 4096  # letters beyond share vectors by code point
UNKNOWN = "und"
#: Characters of a text handled at once, n-grams vectorized at once, and n-grams remembered by a worker.
BLOCK, STEP, REMEMBERED = 1 << 20, 1024, 300_000


def ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Distinct three-letter n-grams and their counts; anything between words is one gap."""
    found = []
    for i in range(0, len(text), BLOCK):
        codes = np.frombuffer(text[i:i + BLOCK].lower().encode("utf-32-le"), dtype="<u4")
        letter = character_classes()[codes] == LETTER
        symbols = np.where(letter, codes % (SYMBOLS - 1) + 1, 0).astype(np.int64)
        keep = letter.copy()
        keep[1:] |= letter[:-1]
        symbols = np.concatenate([[0], symbols[keep], [0]])
        found.append(symbols[:-2] << 24 | symbols[1:-1] << 12 | symbols[2:])
    grams = np.concatenate(found) if found else np.empty(0, np.int64)
    return np.unique(grams[(grams >> 12 & (SYMBOLS - 1)) > 0], return_counts=True)


class Space:
    """The letters' vectors, one copy for each place in an n-gram."""

    def __init__(self, seed: int = 7):
        letters = np.random.default_rng(seed).integers(0, 2, (SYMBOLS, DIMENSIONS), dtype=np.int8) * 2 - 1
        self.places = [np.roll(letters, shift, axis=1) for shift in (2, 1, 0)]

    def bind(self, grams: np.ndarray) -> np.ndarray:
        a, b, c = (place[grams >> shift & (SYMBOLS - 1)] for place, shift in zip(self.places, (24, 12, 0)))
        return (a * b * c).astype(np.float32)

    def bundle(self, grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return sum((weights[i:i + STEP].astype(np.float32) @ self.bind(grams[i:i + STEP]) for i in range(0, len(grams), STEP)),
                   np.zeros(DIMENSIONS, np.float32))


class Scorer:
    """Cosines of documents with prototypes."""

    def __init__(self, prototypes: np.ndarray):
        self.space = Space()
        self.unit = (prototypes / np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-30)).T.astype(np.float32)
        self.forget()

    def forget(self) -> None:
        self.known, self.products = np.empty(0, np.int64), np.empty((0, self.unit.shape[1]), np.float32)

    def cosines(self, grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, grams), max(len(self.known) - 1, 0))
        new = grams if not len(self.known) else grams[self.known[at] != grams]
        if len(new):
            if len(self.known) > REMEMBERED:
                self.forget()
                new = grams
            products = np.concatenate([self.products, *(self.space.bind(new[i:i + STEP]) @ self.unit for i in range(0, len(new), STEP))])
            codes = np.concatenate([self.known, new])
            order = np.argsort(codes)
            self.known, self.products = codes[order], products[order]
            at = np.searchsorted(self.known, grams)
        return counts @ self.products[at] / np.sqrt(DIMENSIONS * float(counts @ counts))


def learn_prototypes(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """Prototypes of all languages, from every row with a language and a letter.

    Each task bundles what it reads, so one vector a task and language is shuffled.
    """
    @spans.releasing
    def bundle(batches):
        space, sums = Space(), {}
        waiting: dict[str, list] = {}

        def settle(lang):
            grams, weights = (np.concatenate(x) for x in zip(*waiting.pop(lang)))
            distinct, at = np.unique(grams, return_inverse=True)
            sums[lang] = sums.get(lang, 0) + space.bundle(distinct, np.bincount(at, weights))

        for batch in spans.slices(batches, "text"):
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                grams, counts = ngrams(text)
                if len(grams):
                    waiting.setdefault(lang, []).append((grams, counts / np.sqrt(float(counts @ counts))))
                    if len(waiting[lang]) >= 500:
                        settle(lang)
        for lang in list(waiting):
            settle(lang)
        yield pa.record_batch([pa.array(list(sums), pa.string()), pa.array([x.astype("<f4").tobytes() for x in sums.values()], pa.binary())],
                              names=["lang", "bundle"])

    def total(table: pa.Table) -> pa.Table:
        whole = sum(np.frombuffer(x.as_py(), "<f4").astype(np.float64) for x in table["bundle"])
        return pa.table({"lang": table["lang"][:1], "bundle": pa.array([whole.astype("<f4").tobytes()], pa.binary())})

    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull()) \
        .select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")) \
        .mapInArrow(bundle, "lang string, bundle binary").groupBy("lang").applyInArrow(total, "lang string, bundle binary").collect()
    rows = sorted(rows)
    return [r.lang for r in rows], np.array([np.frombuffer(r.bundle, "<f4") for r in rows]).reshape(len(rows), DIMENSIONS)


def identify(docs: DataFrame, languages: list[str], prototypes: np.ndarray, text_col: str = "text",
             lang_to: str = "lang_pred", score_to: str = "score") -> DataFrame:
    """``docs`` with the language (``lang_to``) and ``score_to``, the cosine with its prototype (0 to 1).

    A NULL text, one without letters, or any text when no language has been
    learned gets ``und`` and 0. Equal cosines go to the first language by name.
    The two columns replace columns of the same names.
    """
    kept = [c for c in docs.columns if c not in (lang_to, score_to)]
    shared = docs.sparkSession.sparkContext.broadcast((languages, prototypes))
    docs = docs.select(*kept, F.lit(UNKNOWN).alias(lang_to), F.lit(0.0).alias(score_to))

    @spans.releasing
    def run(batches):
        names, vectors = shared.value
        scorer = Scorer(vectors) if names else None
        for batch in spans.slices(batches, text_col):
            best, scores = [], []
            for text in batch[text_col].to_pylist():
                grams, counts = ngrams(text or "")
                if scorer and len(grams):
                    cosines = scorer.cosines(grams, counts)
                    best.append(names[int(np.argmax(cosines))])
                    scores.append(min(1.0, max(0.0, float(cosines.max()))))
                else:
                    best.append(UNKNOWN)
                    scores.append(0.0)
            columns = [batch[c] for c in batch.schema.names[:-2]]
            yield pa.record_batch([*columns, pa.array(best, pa.string()), pa.array(scores)], names=batch.schema.names)

    return docs.mapInArrow(run, docs.schema)


def held_out(id_: Column) -> Column:
    """A quarter of all ids, never learned from."""
    return F.coalesce(F.crc32(id_.cast("string")) % 4 == 2, F.lit(False))
