"""Packed rows hold every token once, and pieces go where they fit best."""

import numpy as np

from procura.llm import packing


def naive(sizes, length):
    space = []
    for size in sorted(sizes, reverse=True):
        fits = [i for i, s in enumerate(space) if s >= size]
        best = min(fits, key=lambda i: space[i]) if fits else len(space)
        if not fits:
            space.append(length)
        space[best] -= size
    return sorted(space)


def test_best_fit_matches_a_plain_search():
    random = np.random.default_rng(1)
    for length in (1, 7, 64, 100):
        sizes = random.integers(1, length + 1, 300)
        rows = packing.best_fit(sizes, length)
        assert sorted(k for r in rows for k in r) == list(range(300))
        assert sorted(length - int(sizes[r].sum()) for r in rows) == naive(sizes.tolist(), length)


def test_documents_come_back_whole(spark):
    docs = {i: np.arange(n, dtype="<u4") + i for i, n in enumerate([0, 1, 5, 16, 17, 100, 3, 8])}
    df = spark.createDataFrame([(i, bytearray(x.tobytes())) for i, x in docs.items()] + [(99, None)], "id long, ids binary")
    found = {i: {} for i in docs}
    for row in packing.pack(df, length=16).collect():
        ids, positions = np.frombuffer(row.ids, "<u4"), np.frombuffer(row.positions, "<u4")
        assert len(ids) == len(positions) == 16
        for begin, end, doc, start in zip([0, *row.ends], row.ends, row.doc_ids, row.starts):
            found[doc][start] = ids[begin:end].tolist()
            assert positions[begin:end].tolist() == list(range(end - begin))
    assert {i: [t for _, p in sorted(x.items()) for t in p] for i, x in found.items()} == {i: x.tolist() for i, x in docs.items()}
    assert packing.pack(df.limit(0)).count() == 0
