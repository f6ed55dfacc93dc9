"""Repeated passages, SimHash groups and near embeddings against brute force."""

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from procura.llm import embedding_dedup, simhash, substring_dedup

from .rows import DOCUMENTS, documents

WORD = re.compile("[^\x20\x09-\x0d]+")
LAST = 2**63 - 1


def test_passages_of_earlier_documents_are_cut(spark):
    docs = documents(spark)
    rows = docs.collect()
    first = {}
    for row in rows:
        w, at = WORD.findall(row.text or ""), LAST if row.doc_id is None else row.doc_id
        for i in range(len(w) - 12):
            key = tuple(w[i:i + 13])
            first[key] = min(first.get(key, at), at)
    expected = Counter()
    for row in rows:
        w, at = WORD.findall(row.text or ""), LAST if row.doc_id is None else row.doc_id
        cut = [False] * len(w)
        for i in range(len(w) - 12):
            if first[tuple(w[i:i + 13])] < at:
                cut[i:i + 13] = [True] * 13
        expected[row.doc_id, len(w), sum(cut), " ".join(x for x, c in zip(w, cut) if not c)] += 1
    for groups in (None, 3):
        kept = substring_dedup.remove_repeated_passages(docs, groups=groups)
        assert kept.columns == docs.columns + ["n_words", "n_removed", "removed"]
        found = kept.collect()
        assert Counter((r.doc_id, r.n_words, r.n_removed, " ".join(WORD.findall(r.text))) for r in found) == expected
        assert all(sum(x.length for x in r.removed) == r.n_removed for r in found)
    assert sum(n for _, _, n, _ in expected) > 1000


def fingerprint(text):
    w = WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(values, linked):
    """Smallest index reachable from each one, by brute force."""
    root = list(range(len(values)))
    changed = True
    while changed:
        changed = False
        for i in range(len(values)):
            for j in range(i):
                if linked(values[i], values[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_simhash_groups(spark):
    docs = documents(spark)
    rows = docs.collect()
    prints = [fingerprint(r.text) for r in rows]
    root = components(prints, lambda a, b: (a ^ b).bit_count() <= 4)
    least = defaultdict(lambda: None)
    for r, g in zip(rows, root):
        if r.doc_id is not None:
            least[g] = r.doc_id if least[g] is None else min(least[g], r.doc_id)
    found = simhash.near_groups(simhash.fingerprints(docs, shingle=4)).collect()
    assert Counter((r.id, r.fingerprint % 2**64, r.component_id) for r in found) == \
        Counter((r.doc_id, p, least[g]) for r, p, g in zip(rows, prints, root))


def test_fingerprints_up_to_four_bits_apart_share_a_key():
    random = np.random.default_rng(1)
    base = random.integers(0, 2**64, 3000, dtype=np.uint64)
    for bits in range(5):
        flips = np.array([sum(1 << int(b) for b in random.choice(64, bits, replace=False)) for _ in base], np.uint64)
        keys = []
        for prints in (base, base ^ flips):
            at, key = simhash.fuzzy_keys(prints, simhash.near_errors())
            keys.append(set(zip(at.tolist(), key.tolist())))
        assert {i for i, _ in keys[0] & keys[1]} == set(range(len(base)))


@pytest.mark.parametrize("block", [7, 2048])
def test_embedding_links_match_brute_force(spark, block):
    random = np.random.default_rng(2)
    centers = random.normal(size=(6, 12))
    rows = [(i, (centers[i % 6] + random.normal(size=12) * 0.06).tolist(), "ab"[i % 2]) for i in range(150)]
    rows += [(200 + i, rows[0][1], "a") for i in range(20)] + [(300, None, "a"), (301, [0.0] * 12, "a"), (302, rows[0][1], None),
             (303, [math.nan] + [1.0] * 11, "a"), (304, [None] + [1.0] * 11, "a"), (305, [], "a"), (306, [1e300] * 12, "a"), (307, [1e-300] * 12, "a"), (308, [1.0], "a")]
    found = {r.id: r for r in embedding_dedup.near_duplicates(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string").repartition(4), block=block).collect()}
    assert len(found) == len(rows)

    def unit(v):
        if not v or any(x is None or not math.isfinite(x) for x in v) or not any(v):
            return None
        x = np.array(v) / np.abs(v).max()
        return x / np.sqrt(x @ x)

    units = [(unit(v), label) for _, v, label in rows]

    def linked(a, b):
        return a[0] is not None and b[0] is not None and a[1] is not None and a[1] == b[1] and len(a[0]) == len(b[0]) and a[0] @ b[0] >= 0.98

    root = components(units, linked)
    for i, (id_, _, _) in enumerate(rows):
        r = found[id_]
        assert r.n_links == sum(linked(units[i], units[j]) for j in range(len(rows)) if j != i)
        assert r.component_id == rows[root[i]][0] and r.kept == (r.component_id == id_)


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCUMENTS)
    assert substring_dedup.remove_repeated_passages(none).count() == 0
    assert simhash.near_groups(simhash.fingerprints(none)).count() == 0
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>, label string")).count() == 0


def test_hashes_are_those_of_whole_ranges():
    from procura.llm import spans
    data = np.frombuffer(hashlib.sha256(b"x").digest() * 4, np.uint8)
    starts = np.array([0, 3, 32, 35, 64])
    h = spans.range_hashes(data, starts, starts + 9, spans.BYTE_CODES)
    assert h[0] == h[2] == h[4] and h[1] == h[3] != h[0]
