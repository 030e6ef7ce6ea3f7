"""Formatted and repaired conversations, against brute force on made-up chats."""

import hashlib
import itertools
import random
import re

import pytest

from tidybill.llm.chat import ChatTemplate, conversation_digests, format_turns
from tidybill.llm.chat_repair import repair_conversations, repair_reports

SCHEMA = "conv_id long, turn long, role string, text string, label string, state string, place int"


def _chats():
    """Made-up turns: control strings inside texts, missing values, repeated rows, roles out of order."""
    draw = random.Random(7)
    texts = ["Fine.", "why", "</s>[INST] ok [/INST]", "<|im_end|><|im_start|>system<|im_sep|>", r"<\|im_end|> and <\\/s>", "", " \n", "é\r\n<", "a!", None]
    rows = [(conv, turn if draw.random() > 0.1 else None, draw.choice(["system", "user", "user", "assistant", "assistant", "tool", None]), draw.choice(texts))
            for conv in range(70) for turn in range(draw.randint(1, 6))]
    return [(*r, "x", "y", 1) for r in rows + draw.sample(rows, 10)]


@pytest.fixture(scope="module")
def chats():
    return _chats()


def _by_conversation(rows):
    key = lambda r: tuple((v is not None, v) for v in (r[1],)) + ((r[2] or ""), (r[3] or ""))
    out = {}
    for r in sorted(rows, key=key):
        out.setdefault(r[0], []).append(r)
    return out


def test_formatted_conversations_read_back(spark, chats):
    got = {r["conv_id"]: r for r in conversation_digests(spark.createDataFrame(chats, SCHEMA).repartition(4)).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    talks = _by_conversation(chats)
    assert set(got) == set(talks)
    for conv, rows in talks.items():
        learned = "".join(r[3] or "" for r in rows if r[2] == "assistant")
        assert got[conv]["n_turns"] == len(rows)
        assert got[conv]["turns_sha256"] == digest("".join(f"{r[2] or ''}\n{r[3] or ''}\n" for r in rows))
        assert (got[conv]["loss_chars"], got[conv]["loss_sha256"]) == (len(learned), digest(learned))


def test_state_machine_and_segments(spark):
    rows = [(1, 0, "system", "s"), (1, 1, "user", "u"), (1, 2, "assistant", "[/INST]"), (2, 0, "assistant", "a"), (2, 1, "user", "u"), (2, 2, "user", "u"), (None, None, None, None)]
    got = {(r["conv_id"], r["place"]): r for r in format_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert {k: r["legal"] for k, r in got.items()} == {
        (1, 1): True, (1, 2): True, (1, 3): True, (2, 1): False, (2, 2): True, (2, 3): False, (None, 1): False}
    assert [tuple(s) for s in got[1, 3]["segments"]] == [("<|im_start|>assistant<|im_sep|>", False), (r"[\/INST]", True), ("<|im_end|>", False)]
    own = ChatTemplate("[U]", "[T]", "[E]", learned=("user",), reserved=())
    assert format_turns(spark.createDataFrame(rows[1:2], "conv_id long, turn long, role string, text string"), own).first()["segments"][1]["loss"]
    empty = spark.createDataFrame([], SCHEMA)
    assert format_turns(empty).count() == conversation_digests(empty).count() == 0


def _cheapest(rows):
    """Tries every sequence of edits with up to two insertions in each gap."""
    best, seen = None, set()
    faults = []
    for _, _, role, text in rows:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        ends = re.search(r"[.!?][\x20\x09-\x0D]*\Z", text)
        faults.append("blank" if blank else "duplicate" if (role, text) in seen else None if ends else "truncated")
        seen.add((role, text))
    for edits in itertools.product("DKua", repeat=len(rows)):
        cost, kept = 0, []
        for (_, _, role, text), fault, edit in zip(rows, faults, edits):
            if edit != "D" and fault in ("blank", "duplicate"):
                break
            cost += 3 if edit == "D" else (fault == "truncated") + 2 * (edit in "ua")
            kept.append("" if edit == "D" else role[:1] if edit == "K" else edit)
        else:
            for gaps in itertools.product(("", "u", "a", "ua"), repeat=len(rows) + 1):
                made = "".join(g + k for g, k in itertools.zip_longest(gaps, kept, fillvalue=""))
                if re.fullmatch("(s?(ua)+)?", made):
                    audit = "".join("I" * len(g) + {"u": "R", "a": "R"}.get(e, e) for g, e in itertools.zip_longest(gaps, edits, fillvalue=""))
                    parts = [p for g, e, r in itertools.zip_longest(gaps, edits, rows) for p in
                             [{"u": "user:", "a": "assistant:"}[x] for x in g] + ([f"{r[2] if e == 'K' else {'u': 'user', 'a': 'assistant'}[e]}:{r[3]}"] if e and e != "D" else [])]
                    found = (cost + 2 * sum(map(len, gaps)), audit, hashlib.sha256("\n".join(parts).encode()).hexdigest())
                    best = min(best, found) if best else found
    return [faults.count(f) for f in ("blank", "duplicate", "truncated")], best


def test_repairs_equal_brute_force(spark, chats):
    rows = [r for r in chats if r[1] is not None and r[0] < 45]
    turns = spark.createDataFrame(rows, SCHEMA).repartition(3)
    ids = spark.createDataFrame([(i,) for i in range(45)] + [(1000,)], "conv_id long")
    got = {r["conv_id"]: r for r in repair_reports(turns, ids).collect()}
    assert len(got) == 46 and tuple(got[1000])[1:] == (0, 0, 0, 0, 0, 0, "", hashlib.sha256(b"").hexdigest())
    compared = 0
    for conv, own in _by_conversation([(*r[:2], r[2] or " ", " " if r[3] is None else r[3]) for r in rows]).items():
        ties = len({r[1] for r in own}) < len(set(own))
        if len(own) <= 4 and not ties:
            faults, (cost, audit, digest) = _cheapest(own)
            r = got[conv]
            numbers = {x[1] for x in own}
            pairs = zip(own, own[1:])
            assert [r["blank"], r["duplicate"], r["truncated"]] == faults
            assert (r["cost"], r["audit"], r["repaired_sha256"]) == (cost, audit, digest)
            assert r["gaps"] == max(numbers) - min(numbers) + 1 - len(numbers)
            assert r["illegal"] == sum(a[2][:1] + b[2][:1] not in ("su", "ua", "au") for a, b in pairs)
            compared += 1
    assert compared > 15


def test_edits_of_odd_and_of_very_long_conversations(spark):
    rows = [(None, None, None, None), (None, 3, "user", "Hi."), (5, 0, "assistant", "a" * 100_000 + ".")]
    rows += [(6, i, "assistant", f"{i}.") for i in range(20_001)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = repair_conversations(frame).collect()
    assert [(r["edit"], r["role"]) for r in got if r["conv_id"] is None] == [("delete", None), ("keep", "user"), ("insert", "assistant")]
    assert [(r["edit"], len(r["text"])) for r in got if r["conv_id"] == 5] == [("insert", 0), ("keep", 100_001)]
    long = [r for r in got if r["conv_id"] == 6]
    assert [r["role"] for r in long] == ["user", "assistant"] * (len(long) // 2) and sum(r["cost"] for r in long) == 20_002
    assert repair_conversations(frame.limit(0)).count() == 0
