"""Conversation repair against all sequences of edits. Turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import functions as F

from procura.llm import conversations as c

ROLE = {"s": "system", "u": "user", "a": "assistant", "x": "tool"}


def cheapest(turns):
    """(cost, edits) by trying every edit at every turn, breadth first over roles so far."""
    best = {"": (0, "")}

    def add(found, roles, option):
        if re.fullmatch("s?(ua)*u?", roles) and (roles not in found or option < found[roles]):
            found[roles] = option

    def insert(found):
        for _ in range(3):
            for roles, (cost, edits) in list(found.items()):
                for role in "ua":
                    add(found, roles + role, (cost + 2, edits + "I"))
        return found

    for turn in turns:
        after = {}
        for roles, (cost, edits) in insert(best).items():
            add(after, roles, (cost + 3, edits + "D"))
            if turn != "-":
                late = turn.isupper()
                if turn.lower() != "x":
                    add(after, roles + turn.lower(), (cost + late, edits + "K"))
                for role in "ua":
                    add(after, roles + role, (cost + late + 2, edits + "R"))
        best = after
    return min(option for roles, option in insert(best).items() if re.fullmatch("(s?(ua)+)?", roles))


def price(turns, edits):
    left = iter(turns)
    return sum(c.COSTS[e] + (e != "I" and next(left).isupper() and e != "D") for e in edits)


def test_edits_are_the_cheapest_and_first():
    r = random.Random(3)
    rules = [(chr(c.FIRST_RULE + i), pair) for i, pair in enumerate(["ua", chr(c.FIRST_RULE) * 2, "-U", "su"])]
    with_rules, without = c.Grammar(rules), c.Grammar([])
    for _ in range(400):
        turns = "".join(r.choices(c.TURNS, k=r.randint(1, 6)))
        want = cheapest(turns)
        assert (price(turns, with_rules.repair([turns])), with_rules.repair([turns])) == want, turns
        assert without.repair([turns]) == want[1]
    long = "".join(r.choices(c.TURNS, k=3000))
    assert with_rules.repair([long[:1000], long[1000:]]) == without.repair([long])


def test_conversations_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(c, "BLOCK", 4)  # so that a conversation has several blocks
    r = random.Random(4)
    texts = ["Yes.", "No", "", " \n", None, "Why?  ", "Fine!", "one more."]
    rows = [(v, r.choice([None, *range(8)]), r.choice(["user", "assistant", "system", "tool", None, ""]), r.choice(texts), "z") for v in range(30) for _ in range(r.randint(1, 9))]
    rows += [(None, 1, "user", "Who?", "z"), (99, None, "user", "Hi.", "z"), (99, 3, "assistant", "Ho. ", "z"), (99, 2**40, "assistant", "Ho. ", "z")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position string")
    examined = c.examine(turns).cache()
    repaired = c.repair(examined).cache()
    got = {x.conversation: x for x in c.summarize(examined, repaired).collect()}
    edits = repaired.orderBy("place").collect()
    assert set(got) == {x[0] for x in rows}
    for conversation, found in got.items():
        mine = sorted(((t is not None, t or 0, role or " " if role is None else role, text if text is not None else " ") for v, t, role, text, _ in rows if v == conversation))
        seen, symbols, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
        for _, _, role, text in mine:
            fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "truncated" if text.strip()[-1] not in ".!?" else None
            seen.add((role, text))
            if fault:
                faults[fault] += 1
            symbol = role[:1] if role[:1] in ("s", "u", "a") else "x"
            symbols += "-" if fault in ("blank", "duplicate") else symbol.upper() if fault else symbol
        assert faults == {f: found[f] for f in faults}
        assert (found.cost, found.audit) == cheapest(symbols)
        initials = [m[2][:1] for m in mine]
        assert found.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        numbers = {m[1] for m in mine if m[0]}
        assert found.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        lines = [f"{e.role}:{e.text}" for e in edits if e.conversation == conversation and e.edit != "D"]
        assert re.fullmatch("(s?(ua)+)?", "".join(line[:1] for line in lines))
        assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert got[99].audit == "KKD" and [x.text for x in edits if x.conversation == 99 and x.edit == "K"] == ["Hi.", "Ho. "]
    nothing = c.examine(turns.where(F.lit(False)))
    assert c.summarize(nothing, c.repair(nothing)).count() == 0
