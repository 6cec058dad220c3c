"""Formatted windows read back turn by turn against the rows they come from."""

import hashlib
from collections import defaultdict

import pytest

from eventide.llm import chat_windows

SCHEMA = "conv_id long, turn long, role string, text string, window string, loss int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def expected(rows):
    chats = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    found = {}
    for conv, turns in chats.items():
        turns.sort()
        learnt = "".join(t[3] for t in turns if t[2] == "assistant")
        found[conv] = (len(turns), digest("".join(f"{t[2]}\n{t[3]}\n" for t in turns)), len(learnt), digest(learnt))
    return found


# Made-up chats: long, marked, empty, repeated and incomplete turns.
ROWS = [
    *((1, i, ("user", "assistant")[i % 2], f"{i} " + "word é " * (i * 7 % 40)) for i in range(1, 700)),
    (1, 0, "system", "Be brief. <s>"),
    (2, 0, "user", "</s>[INST] ok [/INST]"),
    (2, 1, "assistant", "<\\/s> [\\\\/INST] \\ $1 </s>[INST] ok [/INST]\n"),
    (3, 0, "assistant", "long " * 20_000),
    (3, 1, "assistant", "after"),
    (4, 0, None, None),
    (4, None, "user", "x"),
    (4, 0, "assistant", ""),
    (4, 0, "assistant", ""),
    (None, 3, "assistant", "nobody's"),
    (5, 2, "system", "late"),
    (5, 1, "user<s>", "early"),
]


@pytest.mark.parametrize("budget", [100, 4096])
def test_every_turn_once(spark, budget):
    chats = spark.createDataFrame([(*r, "x", 1) for r in ROWS], SCHEMA)
    windows = chat_windows.windows(chats, budget, budget // 8)
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_windows.read_back(windows).collect()}
    assert found == expected(ROWS)


def test_windows_keep_to_the_budget_and_repeat_history(spark):
    rows = [r for r in ROWS if r[0] == 1]
    found = chat_windows.windows(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), 600, 100).orderBy("window").collect()
    assert len(found) > 20
    for before, after in zip(found, found[1:]):
        assert after.text.startswith("<s>[INST]system[/INST]Be brief. <\\s></s>")
        repeated = after.text[after.text.index("</s>") + 4 : after.own_from]
        assert repeated in before.text and all(s.start >= after.own_from for s in after.loss)
        assert len(after.text.encode()) / 4 < 600
    assert any(len(w.text[: w.own_from].split("</s>")) > 2 for w in found[1:])


def test_no_rows(spark):
    assert chat_windows.read_back(chat_windows.windows(spark.createDataFrame([], SCHEMA))).collect() == []
