"""Packing token ids of documents into rows of equal length.

Documents longer than a row are split, so that no token is lost. The pieces go by
decreasing length, each into the row with the least space that still holds it; a
segment tree over the free lengths finds that row. A row has the packed ids, the
cumulative lengths of its pieces and each token's position, which starts anew with
every piece.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from . import spans

#: Tokens packed at once; only the last rows of such a block are far from full.
BLOCK_TOKENS = 2 << 20
PACKED = "ids binary, positions binary, ends array<int>, doc_ids array<long>, starts array<long>"


def best_fit(sizes: np.ndarray, length: int) -> list[list[int]]:
    """Rows of piece indices; ``sizes`` are from 1 to ``length``."""
    leaves = 1 << length.bit_length()
    tree, free, rows = [0] * (2 * leaves), [[] for _ in range(length + 1)], []

    def count(space: int, change: int) -> None:
        node = leaves + space
        while node:
            tree[node] += change
            node >>= 1

    for piece in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[piece])
        node = leaves + size
        while node > 1 and not tree[node]:  # the nearest subtree to the right that has a row
            while node > 1 and node & 1:
                node >>= 1
            node = node + 1 if node > 1 else 0
        if node > 1:
            while node < leaves:
                node = 2 * node if tree[2 * node] else 2 * node + 1
            space = node - leaves
            row = free[space].pop()
            count(space, -1)
        else:
            space, row = length, len(rows)
            rows.append([])
        rows[row].append(piece)
        if space > size:
            free[space - size].append(row)
            count(space - size, 1)
    return rows


def pack(encoded: DataFrame, length: int = 2048, padding: int = 0) -> DataFrame:
    """Packed rows of (id, ids) as ``byte_bpe.encode`` gives them.

    ``ids`` and ``positions`` are ``length`` packed 32-bit integers, filled up with
    ``padding`` and 0; ``ends`` are the pieces' cumulative lengths, ``doc_ids`` and ``starts``
    say which document and which of its tokens each piece begins with. Documents without
    tokens, and NULL ids, are in no row.
    """
    def packed(documents: list[tuple[int | None, np.ndarray]]) -> pa.RecordBatch:
        pieces = [(i, at, ids[at:at + length]) for i, ids in documents for at in range(0, len(ids), length)]
        out = []
        for row in best_fit(np.array([len(p[2]) for p in pieces], np.int64), length):
            ids, positions = np.full(length, padding, "<u4"), np.zeros(length, "<u4")
            ends = np.cumsum([len(pieces[k][2]) for k in row])
            for k, end in zip(row, ends):
                part = pieces[k][2]
                ids[end - len(part):end], positions[end - len(part):end] = part, np.arange(len(part))
            out.append((ids.tobytes(), positions.tobytes(), ends.tolist(), [pieces[k][0] for k in row], [pieces[k][1] for k in row]))
        kinds = (pa.binary(), pa.binary(), pa.list_(pa.int32()), pa.list_(pa.int64()), pa.list_(pa.int64()))
        return pa.record_batch([pa.array([r[c] for r in out], kind) for c, kind in enumerate(kinds)], names=["ids", "positions", "ends", "doc_ids", "starts"])

    @spans.releasing
    def run(batches):
        waiting, tokens = [], 0
        for batch in batches:
            for i, ids in zip(batch["id"].to_pylist(), batch["ids"]):
                waiting.append((i, np.frombuffer(ids.as_py() or b"", "<u4")))
                tokens += len(waiting[-1][1])
                if tokens >= BLOCK_TOKENS:
                    yield packed(waiting)
                    waiting, tokens = [], 0
        if tokens:
            yield packed(waiting)

    return encoded.select("id", "ids").mapInArrow(run, PACKED)
