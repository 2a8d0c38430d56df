"""Conversation windows: exact read-back, budgets and masks.  All turns are made up for the test."""

import random

from ledgerlane.llm import chat


def conversations():
    rng = random.Random(4)
    bits = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|", "<", "|", "\\", "\n", "hello", "é", " ", "<|", "\\\\|"]
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 12)):
            role = "system" if turn == 0 and conv % 3 == 0 else ["user", "assistant"][turn % 2]
            rows.append((conv, turn, role, "".join(rng.choice(bits) for _ in range(rng.randint(0, 40)))))
    rows += [(100, k, ["user", "assistant"][k % 2], f"word {k} " * 9) for k in range(300)]
    return [*rows, (101, 0, "a\n\\b", None), (101, 0, None, "x"), (None, 0, "user", "alone"), (102, 1, "assistant", "y " * 5000), (102, 2, "user", "z")]


def test_read_back_exactly(spark):
    rows = conversations()
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(4)
    for budget, history in ((60, 30), (200, 100), (10**6, 0)):
        found = {}
        for r in chat.format_conversations(frame, budget, history).collect():
            found.setdefault(r.conv_id, []).append(r)
        for conv in {r[0] for r in rows}:
            turns = sorted((t, role or "", text or "") for c, t, role, text in rows if c == conv)
            windows = sorted(found[conv], key=lambda w: w.window)
            new, trained, sent = [], [], 0
            for w in windows:
                read = chat.read_turns(w.text)
                assert w.first_turn == len(new)
                fresh = read[w.n_repeated :]
                assert fresh and (w.n_tokens <= budget or len(fresh) == 1)
                if w.window and turns[0][1] == "system" and w.n_repeated:
                    assert read[0] == turns[0][1:]
                sent += w.n_repeated
                new += fresh
                trained += [chat.unescape(w.text[s.begin : s.end]) for s in w.loss]
            assert new == [t[1:] for t in turns]
            assert trained == [t[2] for t in turns if t[1] == "assistant"]
            assert history or not sent or turns[0][1] == "system"


def test_history_is_repeated(spark):
    frame = spark.createDataFrame(conversations(), "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(frame.where("conv_id = 100"), 200, 100).collect()
    assert len(windows) > 3 and all(w.n_repeated > 0 for w in windows if w.window)


def test_no_turns(spark):
    frame = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.digest_windows(chat.format_conversations(frame)).count() == 0
