"""Formatted conversations read back unchanged, with the loss on exactly the assistant's texts."""

import hashlib
import random

from pyspark.sql import functions as F

from rowsmith.llm.chat import conversation_digests, format_conversations, parse_conversations


def made_up_turns():
    """Invented turns that are full of the template's own markers."""
    rng = random.Random(2)
    parts = ["<turn>", "</turn>", "<next>", "\\", "\n", "user\n", "é", "x", "", "\n</turn>\n", "\n<next>\n", "$1", "### Assistant:"]
    rows = [(c, t, rng.choice(["user", "assistant", "assistant", "a\\nb\n\\", ""]), "".join(rng.choices(parts, k=rng.randrange(9))), "x") for c in range(150) for t in range(rng.randrange(1, 9))]
    return rows + [(200, None, "user", None, "x"), (200, 1, None, "a", "x"), (200, 1, None, "a", "x"), (201, 5, "assistant", "\\" * 50_000 + "<next>", "x")]


def test_round_trip(spark):
    rows = made_up_turns()
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, turns string").repartition(4)
    wanted = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        wanted.setdefault(conv, []).append((role or "", text or ""))
    formatted = format_conversations(df)
    read = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", parse_conversations(F.col("formatted")).alias("turns")).collect()}
    assert read == wanted
    for r in formatted.collect():
        assert r.formatted == "".join(s.text for s in r.segments)
        same_role = sum(a[0] == b[0] for a, b in zip(wanted[r.conv_id], wanted[r.conv_id][1:]))
        assert r.formatted.count("\n</turn>\n") == len(wanted[r.conv_id]) - same_role
    for r in conversation_digests(df).collect():
        learned = "".join(t for role, t in wanted[r.conv_id] if role == "assistant")
        lines = "".join(f"{role}\n{t}\n" for role, t in wanted[r.conv_id])
        assert (r.n_turns, r.loss_chars) == (len(wanted[r.conv_id]), len(learned))
        assert (r.turns_sha256, r.loss_sha256) == tuple(hashlib.sha256(x.encode()).hexdigest() for x in (lines, learned))


def test_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
