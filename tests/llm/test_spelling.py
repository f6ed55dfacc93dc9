"""Spelling variants against comparing all pairs of words. Words are made up for the tests."""

import random
from collections import Counter

from procura.llm import spelling


def one_edit(a, b):
    if len(a) < len(b):
        a, b = b, a
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a != b and len(a) - len(b) < 2 and a[start + 1:] == b[start + (len(a) == len(b)):]


def made_up(seed, count, letters, shortest, longest):
    r = random.Random(seed)
    return sorted({"".join(r.choices(letters, k=r.randint(shortest, longest))) for _ in range(count)})


def test_composition_accepts_pairs_one_edit_apart_once():
    words = made_up(1, 300, "ab", 0, 8)
    acceptor = spelling.Acceptor()
    got = sorted(tuple(sorted(p)) for p in acceptor.near(acceptor.build(words)))
    assert got == [(a, b) for i, a in enumerate(words) for b in words[i + 1:] if one_edit(a, b)]
    assert len(acceptor.states) < sum(map(len, words)) / 4


def test_variants_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "REMEMBERED", 50)
    r = random.Random(2)
    counts = {w: r.choice([2, 3, 25, 40, 300, 5000, 60000]) for w in made_up(3, 700, "abé", 2, 9)}
    words = spark.createDataFrame(list(counts.items()), "word string, n long").repartition(3)
    forms = {}
    for word, n in counts.items():
        near = [w for w in counts if one_edit(w, word)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        forms[word] = (best if best and counts[best] >= 10 * n else None, len(near))

    def root(word):
        return root(forms[word][0]) if forms[word][0] else word

    want = {(w, form, root(w), counts[w], near, counts.get(form)) for w, (form, near) in forms.items()}
    got = [tuple(x) for x in spelling.variants(words).collect()]
    assert len(got) == len(counts) and set(got) == want
    assert max(len({w, forms[w][0], root(w)}) for w in counts if forms[w][0]) == 3


def test_vocabulary_of_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = ["Straßen STRASSEN, strassen;don't", None, "", "ÀÉÎabcd àéîabcd ÀÉÎABCD", "x÷y×zabcd x÷y×zabcd", "Łódźstraßen 漢字abcdefg abcdefg1abcdefg", "once_upon"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, n int").repartition(2)
    got = {x.word: x.n for x in spelling.vocabulary(docs).collect()}
    assert got == {"strassen": 2, "straßen": 2, "ÀÉÎabcd": 2, "x÷y×zabcd": 2, "abcdefg": 3}
    assert got == {w: n for w, n in Counter(w for t in texts for w in spelling.runs(t or "")).items() if n > 1 and len(w) > 6}
    empty = spelling.vocabulary(docs.where("text is null"))
    assert spelling.variants(empty).count() == 0
