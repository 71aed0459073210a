"""Conversation repair against an exhaustive search; all turns are made up for the tests."""

import hashlib
import random
from functools import cache

import pytest

from ratemart.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn int, role string, text string, cost string, audit string, digest string"


def cheapest(codes):
    """Least (price, letters) by trying all edits from every state, from the last turn on."""
    follows = {0: "su", 1: "u", 2: "a", 3: "u"}
    state = {"s": 1, "u": 2, "a": 3}

    @cache
    def rest(at, last, inserted):
        due = state[follows[last][-1]]
        found = [(0, "")] if at == len(codes) and last in (0, 3) else []
        if inserted < 2:
            found.append((3, "I", at, due, inserted + 1))
        if at < len(codes):
            fault, role = divmod(codes[at], 4)
            found.append((4, "D", at + 1, last, 0))
            if fault < 2:
                found.append((3 + 3 * fault, "R", at + 1, due, 0))
                if role and "?sua"[role] in follows[last]:
                    found.append((3 * fault, "K", at + 1, role, 0))
        whole = [f[:2] if len(f) == 2 else tuple(a + b for a, b in zip(f, rest(*f[2:]), strict=False)) for f in found]
        return min(whole, default=(10**9, ""))

    for at in range(len(codes), -1, -1):  # from the end, so that no call goes deep
        for last in range(4):
            for inserted in (1, 0):
                rest(at, last, inserted)
    return rest(0, 0, 0)


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    draw = random.Random(3)
    for size in [*range(10)] * 60 + [63, 64, 65, 128, 200, 500] * 3:
        codes = bytes(draw.choice((0, 0, 0, 1, 2, 3)) * 4 + draw.choice((0, 1, 2, 3, 2, 3)) for _ in range(size))
        assert repair.cheapest_edits(codes) == cheapest(codes)


def test_long_conversations_take_time_in_proportion():
    codes = bytes(random.Random(1).choice((2, 3, 6, 10)) for _ in range(30_000))
    cost, audit = repair.cheapest_edits(codes)
    assert cost > 0 and len(audit) >= 30_000


@pytest.fixture(scope="module")
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
        (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "user", "Two"), (2, 7, "assistant", " \n"),
        (3, None, "assistant", "Who."), (3, 5, None, None), (3, 6, "", "é."),
        (4, 0, "user", "word " * 200_000 + "."), (4, 1, "assistant", "Fine. \n"),
        (None, 0, "user", "No id."),
        (6, None, "system", "Alone."),
    ]
    return spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)


def sha(*lines):
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_findings_and_digests(spark, turns):
    ids = spark.createDataFrame([(1,), (2,), (2,), (5,), (None,)], "conv_id long")
    found = {r.conv_id: tuple(r)[1:] for r in repair.digests(turns, ids).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be kind.", "user:Hello?", "assistant:Hi!")),
        2: (5, 1, 1, 1, 2, 14, "KDRD", sha("user:One.", "assistant:Two")),
        3: (0, 1, 0, 0, 2, 10, "RDR", sha("user:Who.", "assistant:é.")),
        4: (0, 0, 0, 0, 0, 0, "KK", sha("user:" + "word " * 200_000 + ".", "assistant:Fine. \n")),
        5: (0, 0, 0, 0, 0, 0, "", sha()),
        6: (0, 0, 0, 0, 0, 4, "D", sha()),
        None: (0, 0, 0, 0, 0, 3, "KI", sha("user:No id.", "assistant:")),
    }
    assert {r.conv_id: tuple(r)[1:] for r in repair.findings(turns).collect()} == {c: f[:-1] for c, f in found.items() if c != 5}


def test_repaired_turns_and_empty_tables(spark, turns):
    rows = [tuple(r) for r in repair.repaired(turns).where("conv_id is null or conv_id in (1, 6)").orderBy("conv_id", "turn").collect()]
    assert rows == [
        (None, 0, "user", "No id."), (None, 1, "assistant", ""),
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    ]
    assert repair.digests(turns.limit(0), turns.limit(0)).count() == 0 and repair.repaired(turns.limit(0)).count() == 0
