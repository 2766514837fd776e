"""Conversation trees read back against the turns they were made from. All chats are made up."""

from __future__ import annotations

import hashlib
import random

from aqpanel.llm.conversation_tree import attention, conversation_trees, escape, escape_role, read_back, unescape, unescape_role
from aqpanel.llm.packing import tokenizer_file

PARTS = ["### ", "</turn>", "\\", "\n", "user:", "hi", " ", "é", "\U0001F600", "###", "### assistant:\n"]


def test_escaping_is_reversible():
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 8)))
        assert unescape(escape(text)) == text
        assert unescape_role(escape_role(text)) == text and "\n" not in escape_role(text)


def test_every_conversation_reads_back(spark):
    rng = random.Random(2)
    say = lambda: None if rng.random() < 0.03 else "".join(rng.choices(PARTS, k=rng.randint(0, 6)))
    shared, rows = [[("user", say()), ("assistant", say())] for _ in range(3)], []
    for conv in range(150):
        turns = list(rng.choice(shared)) * rng.randint(0, 1) + [(rng.choice(["user", "assistant", None]), say()) for _ in range(rng.randint(1, 4))]
        rows += [(conv, t if rng.random() > 0.02 else None, role, text, "clash") for t, (role, text) in enumerate(turns)]
    rows += rows[:3]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, said string").repartition(4)
    trees = conversation_trees(turns, tokenizer_file(), sequence_tokens=500).cache()
    want = {}
    for conv in {r[0] for r in rows}:
        said = sorted((t is not None, t or 0, role or "", text or "") for c, t, role, text, _ in rows if c == conv)
        loss = "".join(t for *_, role, t in said if role == "assistant")
        digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
        want[conv] = (len(said), digest("".join(f"{r}\n{t}\n" for *_, r, t in said)), len(loss), digest(loss))
    got = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in read_back(trees, tokenizer_file()).collect()}
    assert got == want
    written = 0
    for row in trees.collect():
        for i, node in enumerate(row.nodes):
            seen = attention(row.nodes, i)
            assert seen[-1][1] == node.end and sum(b - a for a, b in seen) == node.position + node.end - node.start
            assert node.parent < i
        assert [n.end for n in row.nodes[:-1]] == [n.start for n in row.nodes[1:]] and row.nodes[-1].end == len(row.token_ids)
        written += len(row.nodes)
    assert written < len(rows)  # shared turns are written once
    trees.unpersist()
    assert conversation_trees(turns.limit(0), tokenizer_file()).count() == 0


def test_backslashes_before_the_closing_mark(spark):
    texts = ["\\" * n + end for n in range(4) for end in ("", "\n", "</turn>", "\n</turn>")]
    roles = ["user", "a:\nb", "x\\", "### y"]
    rows = [(1, k, roles[k % 4], text) for k, text in enumerate(texts)]
    trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file())
    got = read_back(trees, tokenizer_file(), loss_role="x\\").first()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got.n_turns, got.turns_sha256) == (len(rows), digest("".join(f"{r}\n{t}\n" for _, _, r, t in rows)))
    assert got.loss_sha256 == digest("".join(t for _, _, r, t in rows if r == "x\\"))


def test_late_branches_are_written_once(spark):
    turn = lambda k, name="": ("user" if k % 2 else "assistant", f"made-up turn {k} {name}")
    said = {}
    for conv in range(60):
        branch = conv % 4
        said[conv] = [*(turn(k) for k in range(11)), *(turn(k, f"branch {branch}") for k in range(11, 16)), turn(16, f"end {conv}")]
    rows = [(conv, k, *t) for conv, turns in said.items() for k, t in enumerate(turns)]
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        trees = conversation_trees(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), tokenizer_file()).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    assert sum(len(t.nodes) for t in trees) == len({tuple(turns[:k + 1]) for turns in said.values() for k in range(len(turns))})
