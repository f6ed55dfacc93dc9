"""Spelling variants: words one letter apart, grouped under the form that is far more frequent.

Pairs of near words are what the vocabulary's acceptor, a transducer for exactly one edit and the acceptor once more
accept when they are composed. An edit leaves the start or the end of a word as it is, so the composition falls apart by
initial states: one for each start that words of about one length share, and, over reversed words, one for each end.
Spark deals these initial states to tasks; a task builds the minimal acceptor of what follows each of them and
enumerates the accepted pairs.
"""

from __future__ import annotations

import re
from collections import Counter
from math import ceil, log2, log10

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..plans.workspace import stored
from . import spans

#: Letters of the Latin-1 block; its two signs among them count as letters, too.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Distinct words that a task counts at once, and states that it remembers.
COUNTED, REMEMBERED = 300_000, 300_000


def runs(text: str) -> list[str]:
    """The words of a text, with only A-Z lower-cased."""
    return RUN.findall(text.encode().translate(_LOWER).decode())


def vocabulary(docs: DataFrame, text_col: str = "text", shortest: int = 7, least: int = 2) -> DataFrame:
    """(word, n) of every word of at least ``shortest`` letters that occurs ``least`` times or more in all texts. NULL texts have none."""
    @spans.releasing
    def count(batches):
        counts: Counter = Counter()

        def batch():
            words = [w for w in counts if len(w) >= shortest]
            return pa.record_batch([pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())], names=["word", "n"])

        for part in spans.slices(batches, "text"):
            for text in part["text"].to_pylist():
                counts.update(runs(text or ""))
                if len(counts) > COUNTED:
                    yield batch()
                    counts.clear()
        yield batch()

    found = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "word string, n long")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


class Acceptor:
    """Minimal acceptors: a state is (accepts, arcs), and states with equal futures are one."""

    def __init__(self):
        self.forget()

    def forget(self) -> None:
        self.states: list[tuple[bool, dict[str, int]]] = []
        self.register: dict = {}
        self.both: dict[tuple[int, int], tuple[str, ...]] = {}

    def build(self, words: list[str], depth: int = 0, low: int = 0, high: int | None = None) -> int:
        """The state from which exactly the rests (from ``depth`` on) of these sorted, distinct words are accepted."""
        high = len(words) if high is None else high
        accepts = len(words[low]) == depth
        low += accepts
        arcs = {}
        while low < high:
            letter, end = words[low][depth], low + 1
            while end < high and words[end][depth] == letter:
                end += 1
            arcs[letter] = self.build(words, depth + 1, low, end)
            low = end
        key = (accepts, *arcs.items())
        if (state := self.register.get(key)) is None:
            state = self.register[key] = len(self.states)
            self.states.append((accepts, arcs))
        return state

    def common(self, a: int, b: int) -> tuple[str, ...]:
        """All texts that both states accept."""
        key = (a, b) if a <= b else (b, a)
        if (found := self.both.get(key)) is None:
            (accepts, arcs), (also, others) = self.states[a], self.states[b]
            rests = [""] if accepts and also else []
            for letter, state in arcs.items():
                if (other := others.get(letter)) is not None:
                    rests += [letter + rest for rest in self.common(state, other)]
            found = self.both[key] = tuple(rests)
        return found

    def near(self, state: int, start: str = ""):
        """Pairs of accepted texts that one inserted, deleted or replaced letter apart, each once."""
        arcs = list(self.states[state][1].items())
        for i, (letter, after) in enumerate(arcs):
            for rest in self.common(after, state):  # the letter is inserted; of equal letters, the last
                if rest[:1] != letter:
                    yield start + letter + rest, start + rest
            for other, beside in arcs[:i]:
                for rest in self.common(after, beside):
                    yield start + letter + rest, start + other + rest
            yield from self.near(after, start + letter)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, near, near_n): how many words of the vocabulary are one edit away, and the most frequent of them (of
    equals, the first by code point). Words without any are left out. ``words`` has distinct (word, n) of two letters or more.

    Words of 2c - 1 to 2c + 1 letters are compared by their first c letters, and by their last c - 1 if the first differ; each pair
    of lengths belongs to one c.
    """
    size = F.length("word")
    c = F.explode(F.array_distinct(F.array(F.floor(size / 2), F.floor((size + 1) / 2)))).alias("c")
    by_half = words.select("word", "n", c).select("word", "n", "c", F.explode(F.array(F.lit(False), F.lit(True))).alias("backwards"))
    initial = F.when(F.col("backwards"), F.expr("right(word, c - 1)")).otherwise(F.expr("left(word, c)"))
    dealt = by_half.select(F.col("c").cast("int").alias("c"), "backwards", initial.alias("initial"), "word", "n")
    alone = ["c", "backwards", "initial"]

    @spans.releasing
    def run(batches):
        acceptor, found = Acceptor(), {}

        def note(word, other, n):
            count, best = found.get(word, (0, None))
            found[word] = (count + 1, min(best, (-n, other)) if best else (-n, other))

        def enumerate_pairs(key, group):
            c, backwards, initial = key
            rests = {(w[::-1] if backwards else w)[len(initial):]: (w, n) for w, n in group}
            for a, b in acceptor.near(acceptor.build(sorted(rests))):
                (a, n), (b, m) = rests[a], rests[b]
                if len(a) == len(b) == 2 * c - 1 or backwards and a[:c] == b[:c]:
                    continue  # another initial state has this pair
                note(a, b, m)
                note(b, a, n)
            if len(acceptor.states) + len(acceptor.both) > REMEMBERED:
                acceptor.forget()

        def batch():
            rows = [(w, count, -n, near) for w, (count, (n, near)) in found.items()]
            columns = list(zip(*rows)) or [()] * 4
            found.clear()
            return pa.record_batch([pa.array(x, k) for x, k in zip(columns, (pa.string(), pa.int64(), pa.int64(), pa.string()))],
                                   names=["word", "n_near", "near_n", "near"])

        key, group = None, []
        for part in batches:
            for c, backwards, initial, word, n in zip(*(x.to_pylist() for x in part.columns)):
                if (c, backwards, initial) != key:
                    if len(group) > 1:
                        enumerate_pairs(key, group)
                    key, group = (c, backwards, initial), []
                group.append((word, n))
            if len(found) >= COUNTED // 4:
                yield batch()
        if len(group) > 1:
            enumerate_pairs(key, group)
        yield batch()

    pairs = dealt.repartition(*alone).sortWithinPartitions(*alone).mapInArrow(run, "word string, n_near long, near_n long, near string")
    return pairs.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("best")) \
        .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.n")).alias("near_n"))


def variants(words: DataFrame, times: int = 10) -> DataFrame:
    """(word, form, root, n, n_near, form_n) of every word of a stored vocabulary (word, n).

    A word's form is its most frequent near word if that is at least ``times`` as frequent (2 or more); ``root`` is where following forms
    ends. Frequency grows with every step, so the steps are few, and following them doubles in reach with every join.
    """
    near = near_words(words)
    formed = F.col("near_n") >= times * F.col("n")
    every = stored(words.join(near, "word", "left").select(
        "word", F.when(formed, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(formed, F.col("near_n")).alias("form_n")), "near-words")
    most = every.agg(F.max("n")).first()[0] or 1
    roots = every.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(ceil(log2(1 + log10(most) / log10(times)))):
        roots = stored(roots, "roots")
        roots = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("further")), "root", "left") \
            .select("word", F.coalesce("further", "root").alias("root"))
    return every.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
