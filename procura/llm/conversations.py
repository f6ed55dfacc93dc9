"""Repair of conversations whose turns don't alternate.

A sound conversation is an optional system turn, then user and assistant turns by turns, and ends with an
assistant. A turn may be kept, get another role, be deleted, or a turn without text be inserted; each edit has a
cost, and the cheapest sequence of edits is wanted.

A turn's role and fault are one symbol, so a conversation is a short string, and the same stretches occur in very
many conversations. Re-Pair gives the frequent pairs of symbols a symbol of their own, time and again; the pairs are
counted in Spark. Each symbol has one matrix: for every state before and after it, the cost of the cheapest edits and
these edits. A rule's matrix is the min-plus product of those of its two sides, so it is worked out once for all
conversations. A conversation is then a product of few matrices.
"""

from __future__ import annotations

import hashlib
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.workspace import stored
from . import spans

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED = 1  # an unfinished turn that stays
#: After nothing, a system turn, a user's, an assistant's.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (ASSISTANT, "u"): USER, (USER, "a"): ASSISTANT}
#: The turn that may follow each state by an insertion or a new role.
EXPECTED = {START: USER, SYSTEM: USER, ASSISTANT: USER, USER: ASSISTANT}
ROLES = {USER: "user", ASSISTANT: "assistant"}
#: Symbols of turns: the role's initial, in upper case if the text is unfinished; any other role; a turn that must go.
OTHER, GONE = "x", "-"
TURNS = "suaxSUAX-"
#: Pairs that become rules in a round, rounds, and symbols of a conversation handled as one string.
PAIRS, ROUNDS, BLOCK = 16, 6, 4096
FIRST_RULE = 0xE000


def _best(options):
    """The cheapest (cost, edits), of equal ones the first in ASCII order.

    Edits that cost the same and lead through the same turns are never each other's beginning, since each ends with a turn;
    so the first of two stretches stays the first whatever follows.
    """
    return min(options, default=None)


def product(a: dict, b: dict) -> dict:
    found: dict = {}
    for (i, k), (cost, edits) in a.items():
        for (m, j), (more, after) in b.items():
            if k == m:
                found.setdefault((i, j), []).append((cost + more, edits + after))
    return {at: _best(options) for at, options in found.items()}


def insertions() -> dict:
    """No, one or two inserted turns; more of them lead nowhere else."""
    none = {(s, s): (0, "") for s in range(4)}
    one = {(s, EXPECTED[s]): (COSTS[INSERT], INSERT) for s in range(4)}
    return {at: _best([m[at] for m in (none, one, product(one, one)) if at in m]) for at in {**product(one, one), **one, **none}}


def turn_matrix(symbol: str) -> dict:
    """What one turn can become, with turns inserted before it."""
    late = TRUNCATED if symbol.isupper() else 0
    edits: dict = {(s, s): [(COSTS[DELETE], DELETE)] for s in range(4)}
    if symbol != GONE:
        for s in range(4):
            if (s, symbol.lower()) in NEXT:
                edits.setdefault((s, NEXT[s, symbol.lower()]), []).append((COSTS[KEEP] + late, KEEP))
            edits.setdefault((s, EXPECTED[s]), []).append((COSTS[REROLE] + late, REROLE))
    return product(insertions(), {at: _best(options) for at, options in edits.items()})


class Grammar:
    """Rules (symbol, pair) in the order they were made, and the matrix of every symbol."""

    def __init__(self, rules: list[tuple[str, str]]):
        self.rules = rules
        self.matrices = {symbol: turn_matrix(symbol) for symbol in TURNS}
        for symbol, pair in rules:
            self.matrices[symbol] = product(*(self.matrices[side] for side in pair))
        self.steps = {symbol: [[(i, *m[i, j]) for i in range(4) if (i, j) in m] for j in range(4)] for symbol, m in self.matrices.items()}
        self.known: dict[str, str] = {}

    def compress(self, turns: str) -> str:
        for symbol, pair in self.rules:
            turns = turns.replace(pair, symbol)
        return turns

    def repair(self, blocks: list[str]) -> str:
        """The cheapest edits of a conversation, given as strings of symbols."""
        if len(blocks) == 1 and blocks[0] in self.known:
            return self.known[blocks[0]]
        # For each state: cost, place among the others in ASCII order, and the edits as (all before, last stretch)
        best = [(0, 0, None), None, None, None]
        for symbol in (s for block in blocks for s in self.compress(block)):
            after = []
            for options in self.steps[symbol]:
                found = [(best[i][0] + cost, best[i][1], edits, best[i]) for i, cost, edits in options if best[i]]
                after.append(min(found, key=lambda f: f[:3]) if found else None)
            order = {f[1:3]: None for f in sorted(filter(None, after), key=lambda f: f[1:3])}
            places = {at: n for n, at in enumerate(order)}
            best = [f and (f[0], places[f[1:3]], (f[3][2], f[2])) for f in after]
        closing = [(best[s][0] + cost, best[s][1], edits, best[s][2]) for (s, end), (cost, edits) in insertions().items()
                   if best[s] and end in (START, ASSISTANT)]
        _, _, last, rope = min(closing, key=lambda f: f[:3])
        parts = [last]
        while rope:
            rope, part = rope
            parts.append(part)
        edits = "".join(reversed(parts))
        if len(blocks) == 1 and len(self.known) < 100_000:
            self.known[blocks[0]] = edits
        return edits


def learn_grammar(sequences: DataFrame, rounds: int = ROUNDS, pairs: int = PAIRS) -> Grammar:
    """Rules for the pairs of symbols that occur most often in all ``sequences`` (seq, times).

    Every round takes up to ``pairs`` pairs that don't share symbols in other places. The rules only save time: results don't depend on them.
    """
    rules: list[tuple[str, str]] = []
    for _ in range(rounds):
        seq = reduce(lambda text, rule: F.replace(text, F.lit(rule[1]), F.lit(rule[0])), rules, F.col("seq"))
        found = sequences.select(seq.alias("seq"), "times").where(F.length("seq") > 1).select(
            "times", F.explode(F.expr("transform(sequence(1, length(seq) - 1), i -> substring(seq, i, 2))")).alias("pair"))
        counts = found.groupBy("pair").agg(F.sum("times").alias("times")).where("times > 1") \
            .orderBy(F.desc("times"), "pair").limit(4 * pairs).collect()
        left, right, new = set(), set(), []
        for pair in (r["pair"] for r in counts):
            if len(new) < pairs and pair[0] not in right and pair[1] not in left and (pair[0] != pair[1] or pair[0] not in left | right):
                left.add(pair[0])
                right.add(pair[1])
                new.append(pair)
        if not new:
            break
        rules += [(chr(FIRST_RULE + len(rules) + i), pair) for i, pair in enumerate(new)]
    return Grammar(rules)


FAULTS = ("blank", "duplicate", "truncated")


def examine(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """(conversation, position, turn, role, text, fault, follows) of every turn, in the order of turn numbers, role and text; NULL comes first.

    ``fault`` is the first that applies: blank, duplicate (role and text stood earlier in the conversation), truncated (the text
    doesn't end like a sentence), or NULL. ``follows`` tells whether the role may follow the one before. A NULL conversation
    is one of its own; a NULL role or text is one space.
    """
    space = F.lit(" ")
    rows = turns.select(F.col(conv_col).alias("conversation"), F.col(turn_col).alias("turn"),
                        F.coalesce(F.col(role_col), space).alias("role"), F.coalesce(F.col(text_col), space).alias("text"))
    order = Window.partitionBy("conversation").orderBy("turn", "role", "text")
    same = Window.partitionBy("conversation", "role", "text").orderBy("position")
    initials = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    end = F.substring(F.rtrim(F.col("text"), F.lit(" \t\n\v\f\r")), -1, 1)
    fault = F.when(end == "", "blank").when(F.row_number().over(same) > 1, "duplicate").when(~end.isin(*".!?"), "truncated")
    return rows.withColumns({"position": F.row_number().over(order) - 1, "follows": F.coalesce(initials.isin("su", "ua", "au"), F.lit(True))}) \
        .withColumn("fault", fault)


def repair(examined: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation: (conversation, place, edit, role, text, fault), one row an edit.

    ``examined`` is what ``examine`` returns, stored, since it is read several times. What isn't deleted is the repaired
    conversation, in the order of ``place``; inserted turns have an empty text. Of equally cheap edits, the first in ASCII
    order are taken.
    """
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin(*"sua"), initial).otherwise(OTHER)
    symbol = F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(known)).otherwise(known)
    blocks = examined.groupBy("conversation", F.floor(F.col("position") / BLOCK).alias("block")).agg(
        F.array_sort(F.collect_list(F.struct("position", symbol.alias("symbol")))).alias("turns")) \
        .select("conversation", "block", F.array_join("turns.symbol", "").alias("seq"))
    blocks = stored(blocks, "turns")
    grammar = learn_grammar(stored(blocks.groupBy("seq").agg(F.count(F.lit(1)).alias("times")), "sequences"))

    @spans.releasing
    def run(batches):
        def edits(conversation, found):
            state, position, rows = START, 0, []
            for place, edit in enumerate(grammar.repair(found)):
                at, new = (None if edit == INSERT else position), None
                if edit in (REROLE, INSERT):
                    state = EXPECTED[state]
                    new = ROLES[state]
                elif edit == KEEP:
                    state = NEXT[state, found[position // BLOCK][position % BLOCK].lower()]
                position += edit != INSERT
                rows.append((conversation, place, edit, at, new))
                if len(rows) == 10_000:
                    yield rows
                    rows = []
            yield rows

        def batch(rows):
            columns = list(zip(*rows)) or [()] * 5
            return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["conversation", "place", "edit", "position", "new_role"])

        kinds, now, found, waiting = None, None, [], []
        for rows in batches:
            kinds = [rows.schema.field(0).type, pa.int64(), pa.string(), pa.int32(), pa.string()]
            for conversation, block, seq in zip(*(c.to_pylist() for c in rows.columns)):
                if found and (block == 0):
                    for part in edits(now, found):
                        waiting += part
                        if len(waiting) >= 10_000:
                            yield batch(waiting)
                            waiting = []
                    found = []
                now = conversation
                found.append(seq)
        if found:
            for part in edits(now, found):
                yield batch(waiting + part)
                waiting = []

    kind = dict(examined.dtypes)["conversation"]
    done = blocks.repartition("conversation").sortWithinPartitions("conversation", "block") \
        .mapInArrow(run, f"conversation {kind}, place long, edit string, position int, new_role string")
    turns = examined.select(F.col("conversation").alias("of"), F.col("position").alias("at"), "role", "text", "fault")
    return done.join(turns, F.col("conversation").eqNullSafe(F.col("of")) & (F.col("position") == F.col("at")), "left").select(
        "conversation", "place", "edit", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"), "fault")


def summarize(examined: DataFrame, repaired: DataFrame) -> DataFrame:
    """One row a conversation: gaps in its turn numbers, its faults, pairs of roles that may not follow each other, the cost of the repair,
    its edits as letters, and the SHA-256 of the repaired ``role:text`` lines."""
    @spans.releasing
    def run(batches):
        kind, now, letters, digest, lines, rows = None, None, [], None, 0, []

        def batch():
            return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), (kind, pa.string(), pa.string()))], names=["of", "audit", "repaired_sha256"])

        for part in batches:
            kind = part.schema.field(0).type
            for conversation, place, edit, line in zip(*(c.to_pylist() for c in part.columns)):
                if place == 0:
                    if letters:
                        rows.append((now, "".join(letters), digest.hexdigest()))
                    now, letters, digest, lines = conversation, [], hashlib.sha256(), 0
                letters.append(edit)
                if edit != DELETE:
                    digest.update((("\n" if lines else "") + line).encode())
                    lines += 1
            if len(rows) >= 10_000:
                yield batch()
                rows = []
        if letters:
            rows.append((now, "".join(letters), digest.hexdigest()))
            yield batch()

    lines = repaired.select("conversation", "place", "edit", F.concat_ws(":", "role", "text").alias("line"))
    digests = lines.repartition("conversation").sortWithinPartitions("conversation", "place") \
        .mapInArrow(run, f"of {dict(repaired.dtypes)['conversation']}, audit string, repaired_sha256 string")
    cost = reduce(lambda a, b: a + b, [F.count_if(F.col("edit") == e) * F.lit(c) for e, c in COSTS.items()])
    unfinished = F.count_if((F.col("fault") == "truncated") & (F.col("edit") != DELETE)) * F.lit(TRUNCATED)
    costs = repaired.groupBy(F.col("conversation").alias("costly")).agg((cost + unfinished).alias("cost"))
    whole = examined.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS], F.count_if(~F.col("follows")).alias("illegal"))
    return whole.join(costs, whole["conversation"].eqNullSafe(costs["costly"])).join(digests, whole["conversation"].eqNullSafe(digests["of"])) \
        .select("conversation", "gaps", *FAULTS, "illegal", "cost", "audit", "repaired_sha256")
