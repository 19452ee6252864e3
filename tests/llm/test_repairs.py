"""Conversation repair, shared lines and periodic runs against plain versions."""

import random

import pytest
from plain_versions import (
    WORD,
    best_edits,
    collapsed,
    periodic_runs,
    repaired,
    without_shared_lines,
)

from shoplens.llm import periodic_runs as runs
from shoplens.llm.conversations import cheapest_edits, repair_conversations
from shoplens.llm.line_dedup import drop_shared_lines
from shoplens.llm.periodic_runs import collapse_runs

TURNS = "conv_id long, turn int, role string, text string, repaired string"


def test_edits_are_the_cheapest_and_first_in_order():
    rng = random.Random(2)
    for _ in range(400):
        turns = [(rng.choice("suuaa-"), rng.choice("---tx")) for _ in range(rng.randint(0, 6))]
        initials, faults = ("".join(t[k] for t in turns) for k in (0, 1))
        assert cheapest_edits(initials, faults) == best_edits(turns)
    assert cheapest_edits("s", "-") == (3, "D") and cheapest_edits("uu", "--") == (2, "KR")


def test_long_conversation_keeps_all_turns():
    assert cheapest_edits("ua" * 2000, "-" * 4000) == (0, "K" * 4000)


def test_conversations_equal_plain_version(spark):
    # Chat turns made up for the test, with nulls, repeated rows and repeated turn numbers.
    rng = random.Random(7)
    texts = ["Hi.", "Hi.", "Who?", "No end", " ", "", None, "A\nb! \t", "日本。", "x."]
    roles = ["user", "assistant", "user", "assistant", "system", None, "", "User"]
    rows = [(i, rng.choice([None, *range(7)]), rng.choice(roles[:rng.choice([2, 8])]), rng.choice(texts), "z")
            for i in range(150) for _ in range(rng.randint(1, 6))]
    rows += [(None, 0, "user", "Hi.", None), (None, 1, "assistant", "Yo!", None)]
    table = spark.createDataFrame(rows, TURNS)
    got = {r[0]: (*r[1:8], [tuple(t) for t in r[8]]) for r in repair_conversations(table.repartition(5)).collect()}
    assert got == {c: repaired([r[1:4] for r in rows if r[0] == c]) for c in {r[0] for r in rows}}
    assert got[None] == (0, 0, 0, 0, 0, 0, "KK", [("user", "Hi."), ("assistant", "Yo!")])
    assert repair_conversations(table.limit(0)).count() == 0


def test_shared_lines_equal_plain_version(spark):
    rng = random.Random(3)
    lines = [f"{c} line that quite a few of the documents hold {c}" for c in "aBéd"] + ["short", "", "  "]
    docs = [(i, "\n".join(rng.choice([" ", ""]) + rng.choice([str, str.upper])(rng.choice(lines))
                          for _ in range(rng.randint(1, 6)))) for i in range(40)]
    docs += [(50, None), (51, ""), (52, "\n"), (53, lines[0]), (53, lines[0]), (53, "more\n" + lines[1])]
    docs += [(60 + i % 4, "a line that six rows with only four ids hold: too few") for i in range(6)]
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, n_lines string")
    got = [tuple(r) for r in drop_shared_lines(table.repartition(4)).collect()]
    assert sorted(got) == sorted(without_shared_lines(docs))
    assert sum(r[2] for r in got) > 40
    assert drop_shared_lines(table.limit(0)).count() == 0


def test_shared_lines_without_id(spark):
    line = "a line of more than forty characters that all rows hold"
    table = spark.createDataFrame([(i, line) for i in (None, None, 1, 2, 3, 4)], "doc_id int, text string")
    kept = sorted((r.doc_id or 0, r.text) for r in drop_shared_lines(table).collect())
    assert kept == [(0, ""), (0, ""), (1, ""), (2, ""), (3, ""), (4, line)]


def looping_words(rng):
    words = rng.choices("abcdefgh"[:rng.choice([2, 8])], k=rng.randint(0, 50))
    for _ in range(rng.randint(0, 3)):
        loop = rng.choices("abc", k=rng.randint(1, 90))
        words += (loop * 9)[:rng.randint(1, len(loop) * 8)]
    return words


@pytest.mark.parametrize("short", [1, 2, 16])
def test_runs_equal_plain_version(monkeypatch, short):
    monkeypatch.setattr(runs, "SHORT", short)
    rng = random.Random(short)
    for _ in range(150):
        texts = [looping_words(rng) for _ in range(rng.randint(1, 5))]
        assert runs.find_runs([[w.encode() for w in t] for t in texts]) == [periodic_runs(t) for t in texts]


def test_runs_of_documents(spark):
    rng = random.Random(11)
    texts = [" ".join(looping_words(rng)) for _ in range(60)] + [None, "", " \n", "é " * 7, "a b \x1cc " * 4]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, runs int")
    got = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in collapse_runs(table).collect()}
    for i, text in enumerate(texts):
        words = WORD.findall(text or "")
        assert got[i] == (periodic_runs(words), collapsed(words, periodic_runs(words)))
    assert got[63] == ([(0, 7, 1)], "é") and collapse_runs(table.limit(0)).count() == 0
