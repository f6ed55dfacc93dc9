"""Byte-level BPE encoding and decoding with a given vocabulary of ranks.

A text is split into pre-tokens; most of them are in the vocabulary as a whole.
A minimal perfect hash resolves those for all pre-tokens of a block of texts at
once. The rest is merged pair by pair: the bytes form a linked list, and a heap
yields the pair of lowest rank, the leftmost first.

Token ids are packed as little-endian unsigned 32-bit integers, the layout of
token files for training.
"""

from __future__ import annotations

import base64
import heapq
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import spans
from .characters import LETTER, SPACE, character_classes

#: Endings that stay with the apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Bytes of text handled at once, and merged pre-tokens remembered by a worker.
BLOCK_BYTES = 1 << 20
REMEMBERED = 250_000


def pretoken_starts(codes: np.ndarray, begins: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Where pre-tokens start in these code points; a text starts at each of ``begins``.

    A pre-token is a contraction's ending, or a run of letters, of digits or of
    other characters with at most one space before it, or white space without
    the last character that goes with (or stands right before) what follows.
    """
    n = len(codes)
    if not n:
        return np.empty(0, np.int64)
    kind = classes[codes]
    fresh = np.zeros(n + 1, dtype=bool)
    fresh[begins] = True
    fresh = fresh[:n]
    start = fresh.copy()
    start[1:] |= kind[1:] != kind[:-1]
    runs = np.flatnonzero(start & (kind != SPACE))
    inner = runs[~fresh[runs]]
    spaced = inner[kind[inner - 1] == SPACE]
    start[spaced - 1] = True
    attached = spaced[codes[spaced - 1] == 32]
    start[attached] = False
    quote = np.setdiff1d(runs[codes[runs] == 39], attached, assume_unique=True)
    quote = quote[quote + 1 < n]
    quote = quote[(kind[quote + 1] == LETTER) & ~fresh[quote + 1]]
    for ending in CONTRACTIONS:
        here = quote[quote + len(ending) < n]
        for i, letter in enumerate(ending):
            here = here[(codes[here + 1 + i] == ord(letter)) & ~fresh[here + 1 + i]]
        start[here + 1] = False
        after = here + 1 + len(ending)
        start[after[after < n]] = True
    return np.flatnonzero(start)


class Vocabulary:
    """Tokens by rank, their minimal perfect hash, and the heap merge for the rest."""

    def __init__(self, tokens: list[bytes]):
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.sizes = np.array([len(t) for t in tokens], dtype=np.int64)
        self.pool = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        ends = np.cumsum(self.sizes)
        self.begins = ends - self.sizes
        self.hashes = spans.range_hashes(self.pool, self.begins, ends, spans.BYTE_CODES)
        self.classes = character_classes()
        self.merged: dict[bytes, bytes] = {}
        self._place()

    def _place(self) -> None:
        """Hash and displace: one seed for each bucket of keys, the fullest first, sends each key to a slot of its own."""
        n = len(self.tokens)
        bucket = (self.hashes % np.uint64(n)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        cuts = np.searchsorted(bucket[order], np.arange(n + 1))
        self.seeds, self.slots = np.zeros(n, dtype=np.int64), np.full(n, -1, dtype=np.int64)
        single = []
        for b in np.argsort(-np.diff(cuts), kind="stable").tolist():
            keys = order[cuts[b]:cuts[b + 1]]
            if len(keys) < 2:
                single += [(b, k) for k in keys.tolist()]
                continue
            seeds = np.arange(1, 65)
            while True:
                places = self._slot(self.hashes[keys][None, :], seeds[:, None])
                ranked = np.sort(places, axis=1)
                fits = np.flatnonzero((self.slots[places] < 0).all(axis=1) & (ranked[:, 1:] != ranked[:, :-1]).all(axis=1))
                if len(fits):
                    break
                seeds = seeds + 64
            self.seeds[b] = seeds[fits[0]]
            self.slots[places[fits[0]]] = keys
        for (b, key), free in zip(single, np.flatnonzero(self.slots < 0).tolist()):
            self.seeds[b], self.slots[free] = -free - 1, key  # a lone key names its slot

    def _slot(self, hashes: np.ndarray, seeds: np.ndarray) -> np.ndarray:
        return (spans.mix(hashes + seeds.astype(np.uint64)) % np.uint64(len(self.tokens))).astype(np.int64)

    def look_up(self, hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Rank of each pre-token with this hash and size, -1 if it isn't a token."""
        seeds = self.seeds[(hashes % np.uint64(len(self.tokens))).astype(np.int64)]
        found = self.slots[np.where(seeds < 0, -seeds - 1, self._slot(hashes, np.abs(seeds)))]
        return np.where((self.hashes[found] == hashes) & (self.sizes[found] == sizes), found, -1)

    def merge(self, piece: bytes) -> bytes:
        """Packed ranks of a pre-token's parts after all merges."""
        ranks, n = self.ranks, len(piece)
        after, before = list(range(1, n + 2)), list(range(-1, n))
        rank = [ranks.get(piece[i:i + 2], -1) for i in range(n - 1)] + [-1, -1]
        heap = [(r, i) for i, r in enumerate(rank) if r >= 0]
        heapq.heapify(heap)
        while heap:
            r, i = heapq.heappop(heap)
            if rank[i] != r:
                continue  # one of its parts has been merged since
            j = after[i]
            k = after[i] = after[j]
            before[k] = i
            rank[j] = -1
            rank[i] = new = ranks.get(piece[i:after[k]], -1) if k < n else -1
            if new >= 0:
                heapq.heappush(heap, (new, i))
            p = before[i]
            if p >= 0:
                rank[p] = new = ranks.get(piece[p:k], -1)
                if new >= 0:
                    heapq.heappush(heap, (new, p))
        out, i = [], 0
        while i < n:
            out.append(ranks[piece[i:after[i]]])
            i = after[i]
        return np.array(out, "<u4").tobytes()

    def _block(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of some whole texts, and how many each has."""
        raw = data.tobytes()
        codes = np.frombuffer(raw.decode("utf-8").encode("utf-32-le"), dtype=np.uint32)
        heads = np.flatnonzero((data & 0xC0) != 0x80)
        chars = np.searchsorted(heads, offsets)
        starts = heads[pretoken_starts(codes, chars[:-1], self.classes)]
        if not len(starts):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        ends = np.append(starts[1:], len(data))
        hashes, at, inverse = np.unique(spans.range_hashes(data, starts, ends, spans.BYTE_CODES), return_index=True, return_inverse=True)
        low, high = starts[at], ends[at]
        ids = self.look_up(hashes, high - low)
        if len(self.merged) > REMEMBERED:
            self.merged.clear()
        merged, missing = [], np.flatnonzero(ids < 0)
        for a, b in zip(low[missing].tolist(), high[missing].tolist()):
            piece = raw[a:b]
            if (parts := self.merged.get(piece)) is None:
                parts = self.merged[piece] = self.merge(piece)
            merged.append(parts)
        sizes = np.ones(len(ids), dtype=np.int64)
        sizes[missing] = [len(x) // 4 for x in merged]
        first = np.arange(len(ids))
        first[missing] = len(ids) + np.cumsum(sizes[missing]) - sizes[missing]
        pool = np.concatenate([ids.astype(np.uint32), np.frombuffer(b"".join(merged), "<u4")])
        counts = sizes[inverse]
        total = np.concatenate([[0], np.cumsum(counts)])
        return spans.gather(pool, first[inverse], counts), np.diff(total[np.searchsorted(starts, offsets)])

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts given as bytes and n + 1 offsets, and the texts' n + 1 offsets in ids."""
        cuts = [int(offsets[0])]
        edges = np.unique(offsets)
        while cuts[-1] < offsets[-1]:
            low = cuts[-1]
            stop = int(edges[np.searchsorted(edges, low + BLOCK_BYTES, side="right") - 1])
            cuts.append(stop if stop > low else self._cut(data, low, int(edges[np.searchsorted(edges, low, side="right")])))
        marks = np.union1d(edges, cuts)
        ids, counts = [], []
        for low, high in zip(cuts[:-1], cuts[1:]):
            i, c = self._block(data[low:high], marks[(marks >= low) & (marks <= high)] - low)
            ids.append(i)
            counts.append(c)
        total = np.concatenate([[0], np.cumsum(np.concatenate(counts))]) if counts else np.zeros(1, np.int64)
        return np.concatenate(ids) if ids else np.empty(0, np.uint32), total[np.searchsorted(marks, offsets)]

    @staticmethod
    def _cut(data: np.ndarray, low: int, end: int) -> int:
        """A place to cut a very long text: before a space between two ASCII letters, where a pre-token always starts."""
        for start in range(low + BLOCK_BYTES, end - 1, BLOCK_BYTES):
            part = data[start - 1:min(start + BLOCK_BYTES, end - 1) + 1]
            letter = ((part | 32) >= 97) & ((part | 32) <= 122)
            here = np.flatnonzero(letter[:-2] & (part[1:-1] == 32) & letter[2:])
            if len(here):
                return start + int(here[0])
        return end

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of these ids, and the offset of each id in them, with the end."""
        sizes = self.sizes[ids]
        return spans.gather(self.pool, self.begins[ids], sizes), np.concatenate([[0], np.cumsum(sizes)])


def read_ranks(path: str) -> list[bytes]:
    """Tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, filter(bytes.strip, lines)))
    if [r for r, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"ranks of {path} are not 0, 1, 2, ...")
    return [t for _, t in ranked]


_built: dict[tuple[int, int], Vocabulary] = {}


def _vocabulary(tokens: list[bytes]) -> Vocabulary:
    """One per worker process, so that later tasks find its hash and merges ready."""
    key = (len(tokens), hash(tuple(tokens)))
    if key not in _built:
        _built.clear()
        _built[key] = Vocabulary(tokens)
    return _built[key]


def vocabulary_path(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> str:
    """Path of a rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


IDS = "id long, n_tokens long, ids binary"


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text", decoded: bool = False) -> DataFrame:
    """(id, n_tokens, ids) of every row: its whole text's token ids, packed. A NULL or empty text has none.

    With ``decoded``, the rows are those of ``decode``; the same Python workers do both.
    """
    shared = _share(docs.sparkSession, ranks_path)

    @spans.releasing
    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in spans.slices(batches, "text", BLOCK_BYTES):
            ids, offsets = vocabulary.encode(*spans.column_bytes(batch["text"]))
            out = pa.record_batch([batch["id"], pa.array(np.diff(offsets)), spans.packed_column(ids.astype("<u4"), offsets)],
                                  names=["id", "n_tokens", "ids"])
            yield _with_bytes(vocabulary, out) if decoded else out
        vocabulary.merged.clear()

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, f"{IDS}, decoded binary" if decoded else IDS)


def decode(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """Rows of ``encode`` with the bytes that their ids stand for, as ``decoded``. NULL ids stand for none."""
    shared = _share(encoded.sparkSession, ranks_path)

    @spans.releasing
    def run(batches):
        vocabulary = _vocabulary(shared.value)
        for batch in spans.slices(batches, "ids", BLOCK_BYTES):
            yield _with_bytes(vocabulary, batch)

    return encoded.mapInArrow(run, f"{IDS}, decoded binary")


def _with_bytes(vocabulary: Vocabulary, batch: pa.RecordBatch) -> pa.RecordBatch:
    ids, at = spans.packed_values(batch["ids"], "<u4")
    data, ends = vocabulary.decode(ids)
    return pa.record_batch([*batch.columns, spans.packed_column(data, ends[at])], names=[*batch.schema.names, "decoded"])


def _share(spark: SparkSession, ranks_path: str):
    """The vocabulary, read by the driver and broadcast; a vocabulary doesn't grow with the data."""
    return spark.sparkContext.broadcast(read_ranks(ranks_path))
