"""Formatting conversations as prefix trees: turns that conversations share are written once.

Conversations are sorted by their turns, so those that begin alike stand together, in the order in
which a depth-first walk of their tree meets them. Each sequence holds a run of them: for every
conversation only the turns that it doesn't share with the one before. A token's position counts
the tokens of its own conversation before it, and it may attend only to its own turn and to the
turns before it in its conversation, given as intervals of the sequence.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A sequence is closed at the next conversation once it has this many tokens.
SEQUENCE_TOKENS = 65_536

TURN = "### "
# The mark begins with a line break, so that a backslash at the end of a text can't seem to escape it.
CLOSE = "\n</turn>\n"
# Anything in a text that could be read as a mark, or as an escaped one, gets one backslash more.
_MARK = re.compile(r"\\*(?:### |</turn>)")
_ESCAPED = re.compile(r"\\(\\*(?:### |</turn>))")


def escape(text: str) -> str:
    return _MARK.sub(lambda m: "\\" + m[0], text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


def format_turn(role: str, text: str) -> tuple[str, str, str]:
    """Opening, body and close; a mark is what is not preceded by a backslash."""
    return f"{TURN}{escape_role(role)}:\n", escape(text), CLOSE


NODE = "struct<role:string,parent:int,start:int,body_start:int,body_end:int,end:int,position:int>"
LEAF = "struct<conv_id:long,node:int>"
SEQUENCES = f"token_ids array<int>, nodes array<{NODE}>, conversations array<{LEAF}>"


def conversation_trees(turns: DataFrame, tokenizer: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token sequences that hold all conversations.

    turns: conv_id, turn, role and text, one row per turn; other columns are ignored. A
    conversation's turns go by turn, null first, then by role and text, so repeated rows stay, in a
    fixed order. Null roles and texts count as empty. `tokenizer` is a file of the `tokenizers` library.

    One row per sequence: token_ids; nodes, the turns in depth-first order; conversations, the last
    node of each conversation in it. A node has its role, its parent's place in nodes (-1 for none),
    its tokens [start, end) of the sequence, those of its text [body_start, body_end), and the
    position id of its first token. `attention` gives the intervals that its tokens see.
    """

    def build(batches):
        import os

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        encoder = Tokenizer.from_file(tokenizer)
        encoder.encode_special_tokens = True
        ids, nodes, leaves, path = [], [], [], []

        def sequence():
            kinds = pa.struct([("role", pa.string()), *((n, pa.int32()) for n in ("parent", "start", "body_start", "body_end", "end", "position"))])
            return pa.RecordBatch.from_arrays([
                pa.array([ids], pa.list_(pa.int32())), pa.array([nodes], pa.list_(kinds)),
                pa.array([leaves], pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))],
                names=["token_ids", "nodes", "conversations"])

        for batch in batches:
            for conv_id, said in zip(batch.column("conv_id").to_pylist(), batch.column("said").to_pylist()):
                if len(ids) >= sequence_tokens:
                    yield sequence()
                    ids, nodes, leaves, path = [], [], [], []
                said = [(s["role"], s["text"]) for s in said]
                shared = 0
                while shared < min(len(path), len(said)) and path[shared][0] == said[shared]:
                    shared += 1
                del path[shared:]
                parts = [p for turn in said[shared:] for p in format_turn(*turn)]
                encoded = [e.ids for e in encoder.encode_batch(parts, add_special_tokens=False)]
                for k, turn in enumerate(said[shared:]):
                    head, body, tail = encoded[3 * k:3 * k + 3]
                    parent = path[-1][1] if path else -1
                    before = nodes[parent]["position"] + nodes[parent]["end"] - nodes[parent]["start"] if path else 0
                    start = len(ids)
                    ids += head + body + tail
                    nodes.append({"role": turn[0], "parent": parent, "start": start, "body_start": start + len(head),
                                  "body_end": start + len(head) + len(body), "end": len(ids), "position": before})
                    path.append((turn, len(nodes) - 1))
                leaves.append({"conv_id": conv_id, "node": path[-1][1]})
        if leaves:
            yield sequence()

    said = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = turns.groupBy("conv_id").agg(F.array_sort(F.collect_list(said)).alias("said"))
    # All turns decide the place of a conversation, so branches stay together however late they part.
    # Hashes keep the sort key short, and conv_id lets many equal conversations spread over several tasks.
    key = F.transform("said", lambda s: F.xxhash64(s["role"], s["text"]))
    ordered = whole.withColumn("key", key).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    return ordered.select("conv_id", "said").mapInArrow(build, SEQUENCES)


def attention(nodes: list, node: int) -> list[tuple[int, int]]:
    """The intervals of the sequence that a node's tokens may attend to, its own (causally) at last."""
    found = []
    while node >= 0:
        found.append((nodes[node]["start"], nodes[node]["end"]))
        node = nodes[node]["parent"]
    merged: list[tuple[int, int]] = []
    for start, end in reversed(found):
        if merged and merged[-1][1] == start:
            start = merged.pop()[0]
        merged.append((start, end))
    return merged


DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def read_back(sequences: DataFrame, tokenizer: str, loss_role: str = "assistant") -> DataFrame:
    """What each conversation says, decoded from the tokens that its last turn may attend to.

    One row per conversation: conv_id, n_turns, turns_sha256 (role, line break, text, line break for each
    turn), loss_chars and loss_sha256 (the texts of `loss_role`, joined), formatted_chars (characters of
    the formatted conversation). Digests are lower-case hex of UTF-8.
    """
    turn_pattern = re.compile(r"### ([^\n]*):\n(.*?)\n</turn>\n", re.DOTALL)

    def read(batches):
        from tokenizers import Tokenizer

        decoder = Tokenizer.from_file(tokenizer)
        digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
        for batch in batches:
            rows = []
            for ids, nodes, leaves in zip(*(batch.column(c).to_pylist() for c in ("token_ids", "nodes", "conversations"))):
                texts = decoder.decode_batch([ids[n["start"]:n["end"]] for n in nodes], skip_special_tokens=False)
                for leaf in leaves:
                    path, node = [], leaf["node"]
                    while node >= 0:
                        path.append(node)
                        node = nodes[node]["parent"]
                    formatted = "".join(texts[n] for n in reversed(path))
                    turns = [(unescape_role(m[1]), unescape(m[2])) for m in turn_pattern.finditer(formatted)]
                    masked = [unescape(t) for t in decoder.decode_batch(
                        [ids[nodes[n]["body_start"]:nodes[n]["body_end"]] for n in reversed(path) if nodes[n]["role"] == loss_role],
                        skip_special_tokens=False)]
                    rows.append((leaf["conv_id"], len(turns), digest(f"{r}\n{t}\n" for r, t in turns), sum(map(len, masked)), digest(masked), len(formatted)))
            columns = list(zip(*rows)) if rows else [[]] * 6
            kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=[c.split()[0] for c in DIGESTS.split(", ")])

    return sequences.mapInArrow(read, DIGESTS)
