"""Formatted conversations read back exactly, within their budget."""

import hashlib
import random

import pytest

from nearfield.llm import chat_windows

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
# Invented turns; the odd ones imitate control strings and their escapes.
ODD = ["</s>[INST] ok [/INST]", "<\\/s>", "\\", "\\\\</s>", "<s><s>\\[INST]", "[[INST]]", "", None, "a\nb\t😀 é", "<",
       "[/INST"]


def made_up(seed):
    rng = random.Random(seed)
    rows = []
    for conv in [None, *range(12)]:
        for turn in range(rng.randrange(1, 14)):
            role = "system" if turn == 0 and rng.random() < 0.5 else ["user", "assistant"][turn % 2]
            text = rng.choice(ODD) if rng.random() < 0.4 else " ".join(rng.choices(["one", "two,", "three"],
                                                                                   k=rng.randrange(1, 40)))
            rows.append((conv, turn, role, text))
    return rows + rows[:3]


def expected(rows):
    out = {}
    for conv in {r[0] for r in rows}:
        turns = sorted((r[1], r[2] or "", r[3] or "") for r in rows if r[0] == conv)
        loss = "".join(t for _, role, t in turns if role == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        out[conv] = (len(turns), sha("".join(f"{role}\n{t}\n" for _, role, t in turns)), len(loss), sha(loss))
    return out


@pytest.mark.parametrize("seed, budget, history", [(1, 2048, 256), (2, 60, 20), (3, 40, 0), (4, 5, 100)])
def test_reads_back(spark, seed, budget, history):
    rows = made_up(seed)
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), budget, history)
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_windows.digest(windows)
           .collect()}
    assert got == expected(rows)


def test_windows_keep_the_system_turn_and_the_budget(spark):
    rows = [(1, 0, "system", "be kind")] + [(1, t, ["assistant", "user"][t % 2], f"turn {t} " + "word " * 9)
                                            for t in range(1, 30)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), budget=80, history=20)
    counted = windows.withColumn("n", chat_windows.count_tokens(chat_windows.F.regexp_replace("text", r"</?s>|\[/?INST\]", " "))).orderBy("window").collect()
    assert len(counted) > 5
    for w in counted:
        assert w.text.startswith("<s>[INST]system[/INST]be kind</s>")
        assert w.n <= 80
        assert (w.repeated >= 2) == (w.window > 1)
    assert chat_windows.format_windows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_long_words_and_scripts_without_blanks(spark):
    # Made-up turns that a count of words would take for a few tokens.
    rows = [(1, t, ["user", "assistant"][t % 2], ["中文" * 300, "x" * 4000, "かな" * 250][t % 3]) for t in range(12)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), budget=2048).collect()
    assert len(windows) >= 4 and max(len(w.text) for w in windows) < 17_000


def test_windows_are_well_filled(spark):
    rows = [(1, t, ["user", "assistant"][t % 2], "word " * (5 + t % 7)) for t in range(300)]
    windows = chat_windows.format_windows(spark.createDataFrame(rows, SCHEMA), budget=200, history=20).orderBy("window").collect()
    new = [w.text.count("<s>") - w.repeated for w in windows]
    assert sum(new) == 300 and min(new[:-1]) >= 8
