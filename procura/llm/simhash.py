"""SimHash fingerprints, and groups of documents whose fingerprints are near.

The 64 bits are split into three segments of 22, 21 and 21 bits. Fuzzy keys
come from the binary Golay code of length 23: every vector lies within 4 bits
of one or of six codewords, and two vectors at most 2 bits apart always share
such a codeword (their midpoint lies within 3 bits of one). A key joins the
codeword of one segment with 21 or 22 bits that have to agree exactly: another
whole segment, or half of each of the two others.

With at most 4 differing bits in all, either a segment has none, and one of
the others has at most 2; or each has 1 or 2 and at most one has 2, and then
the two others have a clean half each. So near fingerprints always share a
key, and every shared key is verified by counting differing bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.workspace import checkpoint_root
from . import spans

SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
MOST_BITS = 4


def _mask(start: int, size: int) -> int:
    return ((1 << size) - 1) << start


def _templates() -> list[tuple[int, int]]:
    """(segment that is decoded, mask of the bits that agree exactly)."""
    out = []
    for z in range(3):
        (a, la), (b, lb) = (SEGMENTS[i] for i in range(3) if i != z)
        out += [(z, _mask(a, la)), (z, _mask(b, lb))]
        halves = [[_mask(s, n // 2), _mask(s + n // 2, n - n // 2)] for s, n in ((a, la), (b, lb))]
        out += [(z, x | y) for x in halves[0] for y in halves[1]]
    return out


TEMPLATES = _templates()


def syndromes(vectors: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit vectors by the generator polynomial."""
    rest = vectors.astype(np.uint32)
    for bit in range(22, 10, -1):
        rest = np.where(rest >> np.uint32(bit) & np.uint32(1), rest ^ np.uint32(GOLAY << (bit - 11)), rest)
    return rest


def near_errors() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of up to 4 bits; missing ones repeat the first."""
    patterns = np.array([sum(1 << i for i in c) for w in range(MOST_BITS + 1) for c in combinations(range(23), w)], np.uint32)
    found: list[list[int]] = [[] for _ in range(2048)]
    for s, p in zip(syndromes(patterns).tolist(), patterns.tolist()):
        found[s].append(p)
    return np.array([x + x[:1] * (6 - len(x)) for x in found], dtype=np.uint32)


def near_codewords(segment: np.ndarray, errors: np.ndarray) -> np.ndarray:
    """Index (its upper 12 bits) of each codeword within 4 bits: six columns, where one codeword may repeat."""
    return (segment.astype(np.uint32)[:, None] ^ errors[syndromes(segment)]) >> np.uint32(11)


def fuzzy_keys(prints: np.ndarray, errors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position in prints, key) of every distinct key of every fingerprint."""
    rows, keys = [], []
    at = np.arange(len(prints))
    for number, (z, exact) in enumerate(TEMPLATES):
        start, size = SEGMENTS[z]
        words = near_codewords(prints >> np.uint64(start) & np.uint64((1 << size) - 1), errors)
        fixed = spans.mix((prints & np.uint64(exact)) + np.uint64(number + 1))
        for column in range(6):
            # six different codewords, or one that fills all columns
            use = slice(None) if column == 0 else words[:, column] != words[:, 0]
            rows.append(at[use])
            keys.append(spans.mix(fixed[use] ^ words[use, column].astype(np.uint64)))
    return np.concatenate(rows), np.concatenate(keys)


def fingerprint_column(column: pa.Array, shingle: int) -> np.ndarray:
    """SimHash of each text: a bit is 1 if set in over half of its shingles' XXH64 (seed 42)."""
    data, offsets = spans.column_bytes(column)
    data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    starts, ends, words = spans.word_spans(data, offsets)
    # the words again, each followed by one space
    begin = np.concatenate([[0], np.cumsum(ends - starts + 1)])
    letters = np.ones(begin[-1], dtype=bool)
    letters[begin[1:] - 1] = False
    joined = np.full(begin[-1], 32, dtype=np.uint8)
    joined[letters] = data[~spans.SPACE[data]]
    del letters, data, starts, ends
    text, digest = memoryview(joined), xxhash.xxh64_intdigest
    low, high = begin[:-1].tolist(), (begin[1:] - 1).tolist()
    out = np.zeros(len(offsets) - 1, dtype=np.uint64)
    for i, (a, b) in enumerate(zip(words[:-1].tolist(), words[1:].tolist())):
        if a == b:
            continue
        width = min(shingle, b - a)
        last = high[a + width - 1:b]
        votes, count = np.zeros(64, dtype=np.int64), b - a - width + 1
        for k in range(0, count, 1 << 16):
            h = np.array([digest(text[x:y], 42) for x, y in zip(low[a + k:min(a + k + (1 << 16), a + count)], last[k:k + (1 << 16)])], dtype="<u8")
            votes += np.unpackbits(h.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[i] = np.packbits(votes * 2 > count, bitorder="little").view("<u8")[0]
    return out


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 4) -> DataFrame:
    """(id, fingerprint) of every row, over its whole text.

    A-Z are lower-cased; words are separated by ASCII white space; shingles
    count as often as they occur. A text of fewer words is one shingle. A NULL
    text or one without words has fingerprint 0.
    """
    @spans.releasing
    def run(batches):
        for batch in spans.slices(batches, "text", 1 << 20):
            yield pa.record_batch([batch["id"], pa.array(fingerprint_column(batch["text"], shingle).view(np.int64))],
                                  names=["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")) \
        .mapInArrow(run, "id long, fingerprint long")


def links_in_run(prints: np.ndarray, most: int) -> list[tuple[int, int]]:
    """Links that connect whatever of these distinct fingerprints is near: a spanning forest.

    Breadth first; each fingerprint is compared only with those not reached yet.
    """
    left, links = prints, []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            one = frontier.pop()
            near = np.bitwise_count(left ^ one) <= most
            reached = left[near]
            links += [(one, x) for x in reached]
            frontier += list(reached)
            left = left[~near]
    return links


def links_in_runs(keys: np.ndarray, prints: np.ndarray, most: int, short: int = 8) -> np.ndarray:
    """Linking pairs (n x 2) within each run of equal keys; keys are sorted."""
    heads = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(heads, len(keys)))
    small = prints[np.repeat(sizes <= short, sizes)]
    small_keys = keys[np.repeat(sizes <= short, sizes)]
    found = []
    for step in range(1, short):
        a, b = small[:-step], small[step:]
        same = (small_keys[:-step] == small_keys[step:])
        a, b = a[same], b[same]
        near = np.bitwise_count(a ^ b) <= most
        found.append(np.stack([a[near], b[near]], axis=1))
    for h, n in zip(heads[sizes > short].tolist(), sizes[sizes > short].tolist()):
        if links := links_in_run(np.unique(prints[h:h + n]), most):
            found.append(np.array(links, dtype=np.uint64))
    pairs = np.concatenate(found) if found else np.empty((0, 2), np.uint64)
    return np.unique(np.sort(pairs, axis=1), axis=0)


def near_fingerprint_links(distinct: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """Pairs (u, v) of distinct fingerprints that differ in at most ``most_bits`` bits.

    Not every such pair comes out, but all that are linked stay connected. Only
    distinct fingerprints that share a key meet in a task, 16 bytes each.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"keys find at most {MOST_BITS} differing bits")
    errors = near_errors()

    @spans.releasing
    def emit(batches):
        for batch in batches:
            prints = batch["fingerprint"].to_numpy().view(np.uint64)
            for i in range(0, len(prints), 4096):
                part = prints[i:i + 4096]
                rows, keys = fuzzy_keys(part, errors)
                yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(part[rows].view(np.int64))], names=["key", "fingerprint"])

    @spans.releasing
    def link(batches):
        rest_keys, rest = [], []
        def done(keys, prints):
            pairs = links_in_runs(keys, prints.view(np.uint64), most_bits).view(np.int64)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["u", "v"])
        for batch in batches:
            keys, prints = batch["key"].to_numpy(), batch["fingerprint"].to_numpy()
            if not len(keys):
                continue
            open_run = int(np.searchsorted(keys, keys[-1]))  # the last run may go on in the next batch
            if open_run or (rest_keys and rest_keys[-1][-1] != keys[-1]):
                yield done(np.concatenate([*rest_keys, keys[:open_run]]), np.concatenate([*rest, prints[:open_run]]))
                rest_keys, rest = [], []
            rest_keys.append(keys[open_run:])
            rest.append(prints[open_run:])
        if rest:
            yield done(np.concatenate(rest_keys), np.concatenate(rest))

    keyed = distinct.select("fingerprint").mapInArrow(emit, "key long, fingerprint long")
    return keyed.repartition("key").sortWithinPartitions("key").mapInArrow(link, "u long, v long").distinct()


def near_groups(prints: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """(id, fingerprint, component_id) for rows of ``fingerprints``.

    ``component_id`` is the smallest id that links of at most ``most_bits``
    bits reach, the row's own included. Rows with a NULL id are linked like
    others, but only a group without any other id has a NULL component.
    """
    checkpoint_root(prints.sparkSession)
    prints = prints.checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).checkpoint()
    parts = connected_components(near_fingerprint_links(distinct, most_bits))
    groups = distinct.join(parts, distinct["fingerprint"] == parts["node"], "left") \
        .select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("component"))
    smallest = groups.groupBy("component").agg(F.min("least").alias("component_id"))
    return prints.join(groups.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint") \
        .select("id", "fingerprint", "component_id")
