"""Conversation repair against a search through all edits; all turns are made up for these tests."""

import hashlib
from itertools import product

import pytest

from kedai.llm import dialogues

TURNS = "conv_id long, turn long, role string, text string, fault string"


def cheapest(turns, inserts=2):
    """The least ``(cost, edits)`` among all edits with a few inserts, and what they leave."""
    best = None
    gaps = [""] + ["I" * k for k in range(1, inserts + 1)]
    for edits in product("DKR", repeat=len(turns)):
        for added in product(gaps, repeat=len(turns) + 1):
            if sum(map(len, added)) > inserts:
                continue
            text = added[0] + "".join(e + a for e, a in zip(edits, added[1:], strict=True))
            size = len(text) - text.count("D")
            rows, out, cost = iter(turns), [], 0
            for edit in text:
                turn = None if edit == "I" else next(rows)
                if edit == "D":
                    cost += 2
                    continue
                want = "assistant" if (size - len(out)) % 2 else "user"
                cost += {"I": 5, "R": 1, "K": 0}[edit] + 5 * (turn is not None and turn["fault"] == "truncated")
                system = edit == "K" and turn["role"] == "system" and not out and size % 2
                if turn and turn["fault"] in ("blank", "duplicate") or edit == "K" and not system and turn["role"] != want or not out and size % 2 and not system:
                    break
                out.append(f"{turn['role'] if edit == 'K' else want}:{turn['text'] if turn else ''}")
            else:
                if size != 1:
                    best = min(best or (99, "", []), (cost, text, out))
    return best


@pytest.mark.parametrize("roles", ["".join(r) for n in range(4) for r in product("sua", repeat=n)] + ["suua", "aaaa", "uxua"])
@pytest.mark.parametrize("faults", ["", "t", "bt", ".d"])
def test_no_edits_are_cheaper(roles, faults):
    names = {"s": "system", "u": "user", "a": "assistant", "x": "tool", "t": "truncated", "b": "blank", "d": "duplicate", ".": None}
    turns = [{"role": names[r], "fault": names[(faults + "....")[i]], "text": str(i)} for i, r in enumerate(roles)]
    cost, edits, digest = dialogues._repaired(iter(turns))
    want = cheapest(turns)
    assert (cost, edits) == want[:2] and digest == hashlib.sha256("\n".join(want[2]).encode()).hexdigest()


def test_stretches_change_nothing(monkeypatch):
    turns = [{"role": ("user", "assistant", "system", "user")[i * i % 7 % 4], "fault": (None, None, "truncated", None, "blank")[i * i % 11 % 5], "text": str(i)} for i in range(200)]
    whole = dialogues._repaired(iter(turns))
    for size in (1, 3, 64):
        monkeypatch.setattr(dialogues, "STRETCH", size)
        assert dialogues._repaired(iter(turns)) == whole


def test_faults_are_counted_and_repaired_turns_match_the_digest(spark):
    rows = [(1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 1, "user", "Why?"), (1, 5, "assistant", "Because it"), (1, None, "user", None),
            (2, 3, "user", "Hi."), (2, 4, "assistant", "Hello!\n\t"), (2, 6, "user", "Bye."), (None, None, None, "Odd."), (3, 0, "assistant", " \r\n"),
            *((4, i, ("user", "assistant")[i % 2], f"{i}. " + "long " * 2000 + "end.") for i in range(6))]
    turns = spark.createDataFrame([(*r, "x") for r in rows], TURNS)
    found = dialogues.repair(turns)
    got = {r.conv_id: r for r in found.collect()}
    assert got[1][1:8] == (3, 1, 1, 1, 2, 8, "DRRDD")
    assert got[2][1:8] == (1, 0, 0, 0, 0, 2, "KKD")
    assert got[3][1:8] == (0, 1, 0, 0, 0, 2, "D") and got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert got[None][1:8] == (0, 0, 0, 0, 0, 2, "D") and got[4].audit == "KKKKKK"
    lines = {}
    for r in sorted(dialogues.repaired_turns(turns, found).collect(), key=lambda r: r.place):
        lines.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for conv, r in got.items():
        assert r.repaired_sha256 == hashlib.sha256("\n".join(lines.get(conv, [])).encode()).hexdigest()


def test_no_conversations_give_no_rows(spark):
    assert dialogues.repair(spark.createDataFrame([], TURNS)).isEmpty()
