"""Packing tokenized documents into training sequences of a fixed length.

Only the number of pieces of each length is needed to plan the packing, and there are at most as
many lengths as a sequence has places. Best-fit runs over those counts; pieces then take the planned
slots by their rank among pieces of the same length.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored, use_small_batches
from aqpanel.llm.tokens import Encoder, encoded_texts

# Pieces of one length are ranked in parts of about so many.
RANK_PART = 100_000


def tokenized_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """The token ids of each document and `end_id`, cut into pieces of at most `capacity` tokens.

    docs: doc_id and text; null counts as empty, which gives the end alone. Pieces other than a
    document's first one are full. Returns doc_id, piece (from 0), start (its tokens before the
    piece), length and ids (unsigned 32-bit little-endian). `tokenizer` is a file of the
    `tokenizers` library that every executor can read.
    """
    use_small_batches(docs.sparkSession)
    schema = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

    def cut(batches):
        encoder = Encoder(tokenizer)
        for batch in batches:
            rows, size = [], 0
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded_texts(encoder, batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = max(0, end - capacity) if piece else 0
                    rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                size += len(ids)
                if size > 1 << 20:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)
                    rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit over a histogram of lengths: (length, first rank, count, first sequence, offset).

    Lengths go from long to short. All sequences with equal content so far are one entry; a length
    goes to the entry with the least room that fits, as often as it fits. Pieces `first rank` to
    `first rank + count - 1` of that length go to as many sequences in a row, each at `offset`.
    """
    room: dict[int, list[tuple[int, tuple]]] = {capacity: []}
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            best = next((r for r in range(length, capacity) if room.get(r)), capacity)
            n, content = room[best].pop() if room.get(best) else (left, ())
            fits = min(best // length, left)
            used = min(n, left // fits)
            if used < n and best < capacity:
                room[best].append((n - used, content))
            room.setdefault(best - length * fits, []).append((used, content + ((length, fits),)))
            left -= used * fits
    plan, ranks, sequence = [], dict.fromkeys(counts, 0), 0
    for entries in room.values():
        for n, content in entries:
            offset = 0
            for length, times in content:
                for _ in range(times):
                    plan.append((length, ranks[length], n, sequence, offset))
                    ranks[length] += n
                    offset += length
            sequence += n
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the sequence each one goes to and its place there.

    pieces: doc_id, piece and length, from 1 to `capacity`; all other columns pass through. Adds
    sequence_id and offset; every sequence is filled from 0 without gaps. Rows that are equal, null
    ids included, each get a place of their own. No pieces give no sequences.
    """
    pieces = stored(pieces, "pieces")
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    if any(not length or not 0 < length <= capacity for length in counts):
        raise ValueError(f"piece lengths must be from 1 to {capacity}")
    slots = pieces.sparkSession.createDataFrame(
        plan_packing(counts, capacity), "length long, rank long, n long, sequence_id long, offset long")
    slots = (slots.withColumn("k", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
             .select("length", (F.col("rank") + F.col("k")).alias("rank"), (F.col("sequence_id") + F.col("k")).alias("sequence_id"), "offset"))
    # Ranks within a length: parts by hash are numbered on their own and follow one another.
    parts = sum(counts.values()) // RANK_PART + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "part").agg(F.count("*").alias("n")).select(
        "length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    place = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    return (dealt.withColumn("place", place).join(first, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("place")).join(slots, ["length", "rank"])
            .select(*[f"`{c}`" for c in pieces.columns], "sequence_id", "offset"))


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
