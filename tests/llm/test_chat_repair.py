import hashlib
import itertools
import re

import numpy as np

from roadlens.llm.chat_repair import cheapest_edits, conversation_hashes, repair_conversations, repair_report


def by_trying(turns):
    """Cost and letters of the cheapest edits among all with up to two new turns in each gap."""
    gaps = [p for n in range(3) for p in itertools.product("ua", repeat=n)]
    best = None
    for inserts in itertools.product(gaps, repeat=len(turns) + 1):
        for edits in itertools.product(["D", "K", "Ru", "Ra"], repeat=len(turns)):
            letters, roles, cost = "I" * len(inserts[0]), "".join(inserts[0]), 3 * sum(map(len, inserts))
            for (initial, fault), edit, after in zip(turns, edits, inserts[1:], strict=True):
                if edit != "D" and fault in ("blank", "duplicate"):
                    break
                cost += 4 if edit == "D" else 3 * (edit != "K") + 3 * (fault == "truncated")
                roles += ("" if edit == "D" else initial if edit == "K" else edit[1]) + "".join(after)
                letters += edit[0] + "I" * len(after)
            else:
                if re.fullmatch("(s?(ua)+)?", roles) and (best is None or (cost, letters) < best):
                    best = cost, letters
    return best


def test_edits_are_the_cheapest_and_first():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 2, 2, 2, 3, 3, 3):
        for _ in range(12 if n < 3 else 1):
            turns = [(str(rng.choice(list("suax"))), [None, None, "truncated", "blank", "duplicate"][rng.integers(5)]) for _ in range(n)]
            assert cheapest_edits(turns)[:2] == by_trying(turns), turns


def test_long_conversation_costs_the_same_in_parts():
    turns = [(initial, None) for initial in "ua" * 5000]
    turns[5001] = ("a", "blank")
    cost, audit, left = cheapest_edits(turns)
    assert cost == 7 and len(left) == 10000 and audit == "K" * 5001 + "DI" + "K" * 4998


def test_faults_and_repaired_turns(spark):
    # Conversations made up for the test.
    rows = [(1, 1, "system", "Be kind."), (1, 2, "user", "Hi!"), (1, 2, "user", "Hi!"), (1, 5, "assistant", "cut off"), (1, 6, "user", " \n"),
            (2, None, "user", "Why?"), (2, 3, "user", "So."), (None, None, None, None), (4, 1, "assistant", "One. \t"), (4, 0, "user", "é?")]
    turns = spark.createDataFrame([(*row, 0) for row in rows], "conv_id long, turn long, role string, text string, place int")
    summary, repaired = repair_conversations(turns)
    found = {row.conv_id: tuple(row)[1:] for row in summary.collect()}
    assert found == {1: (2, 1, 1, 1, 1, 11, "KKDKD"), 2: (0, 0, 0, 0, 1, 3, "KR"), None: (0, 1, 0, 0, 0, 4, "D"), 4: (0, 0, 0, 0, 0, 0, "KK")}
    left = sorted((row.conv_id, row.place, row.role, row.text) for row in repaired.collect())
    assert left == [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "cut off"),
                    (2, 0, "user", "Why?"), (2, 1, "assistant", "So."), (4, 0, "user", "é?"), (4, 1, "assistant", "One. \t")]
    lines = {conv: "\n".join(f"{row[2]}:{row[3]}" for row in left if row[0] == conv) for conv in (1, 2, 4)}
    assert {row.conv_id: row.sha256 for row in conversation_hashes(repaired).collect()} == {
        conv: hashlib.sha256(text.encode()).hexdigest() for conv, text in lines.items()}
    report = {row.conv_id: row for row in repair_report(turns.where("conv_id = 4"), turns).collect()}
    assert set(report) == {1, 2, 4, None} and (report[1].cost, report[1].audit, report[1].repaired_sha256) == (0, "", hashlib.sha256().hexdigest())
    assert repair_report(turns.limit(0), turns.limit(0)).count() == 0
