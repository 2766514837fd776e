"""Importance resampling: draws the documents that look most like a target collection.

Every run of one to three words is a feature, hashed into a bucket. A bucket's gain says how much more
often the target has it than the corpus; a document's weight adds up the gains of its features. Seeded
noise of the Gumbel distribution turns "take the highest" into a draw by weight without replacement.

The draw is a parallel sort by regular sampling: sorted runs give regular samples, those give splitters,
rows between two splitters are exchanged and ranked together, and the counts before them do the rest.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored, use_small_batches
from aqpanel.llm.words import TextReader

BUCKETS = 10_000
LONGEST_RUN = 3
# Rows ranked together, about, and regular samples that each sorted run gives (up to twice as many).
SEGMENT_ROWS = 500_000
RUN_SAMPLES = 32
_POLYNOMIAL = 0xEDB88320
# Words of fewer bytes are appended to a checksum through tables, longer ones by zlib.
_TABLE_BYTES = 128


class FeatureReader(TextReader):
    """Words are runs of digits, letters a to z and characters beyond ASCII; A to Z count as a to z."""

    def __init__(self):
        super().__init__(lower=True)
        code = np.arange(256)
        self.space = ~((code >= 48) & (code < 58) | (code >= 97) & (code < 123) | (code >= 128))
        table = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            table = np.where(table & 1, (table >> 1) ^ np.uint32(_POLYNOMIAL), table >> 1)
        self.table = table.astype(np.uint32)
        # zeros[n, k, b]: what n zero bytes make of a checksum that holds b as its k-th byte.
        self.zeros = np.zeros((_TABLE_BYTES + 1, 4, 256), np.uint32)
        self.zeros[0] = np.arange(256, dtype=np.uint32) << (8 * np.arange(4, dtype=np.uint32)[:, None])
        for n in range(_TABLE_BYTES):
            self.zeros[n + 1] = self._step(self.zeros[n])
        self.blank = np.uint32(zlib.crc32(b" "))

    def _step(self, state: np.ndarray, data: np.ndarray | int = 0) -> np.ndarray:
        return self.table[(state ^ data) & 0xFF] ^ (state >> 8)

    def _shift(self, sums: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (self.zeros[n, 0, sums & 0xFF] ^ self.zeros[n, 1, sums >> 8 & 0xFF]
                ^ self.zeros[n, 2, sums >> 16 & 0xFF] ^ self.zeros[n, 3, sums >> 24])

    def _checksums(self, block) -> tuple[np.ndarray, dict[int, bytes]]:
        """CRC-32 of every word, and the bytes of the long ones."""
        size = block.ends - block.starts
        sums = np.full(len(size), 0xFFFFFFFF, np.uint32)
        left, k = np.flatnonzero(size < _TABLE_BYTES), 0
        while len(left):
            sums[left] = self._step(sums[left], block.data[block.starts[left] + k])
            k += 1
            left = left[size[left] > k]
        sums ^= np.uint32(0xFFFFFFFF)
        long = {i: block.data[block.starts[i]:block.ends[i]].tobytes() for i in np.flatnonzero(size >= _TABLE_BYTES).tolist()}
        for i, data in long.items():
            sums[i] = zlib.crc32(data)
        return sums, long

    def buckets(self, block, count: int):
        """(bucket, text of the block) of all features, in one pair of arrays for each length of run."""
        word, long = self._checksums(block)
        size = np.minimum(block.ends - block.starts, _TABLE_BYTES - 1)
        spaced = self._shift(np.full(len(size), self.blank), size) ^ word
        rows, at, sums = block.word_rows(), np.arange(len(size)), word
        for length in range(1, LONGEST_RUN + 1):
            yield sums % np.uint32(count), rows[at]
            on = at + length < len(rows)
            on[on] = rows[at[on] + length] == rows[at[on]]
            at, before = at[on], sums[on]
            last = at + length
            sums = self._shift(before, size[last] + 1) ^ spaced[last]
            if long:
                for k in np.flatnonzero(np.isin(last, list(long))).tolist():
                    sums[k] = zlib.crc32(b" " + long[int(last[k])], int(before[k]))


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall in each bucket. Null texts have none."""
    use_small_batches(texts.sparkSession)

    def count(batches):
        reader, total = FeatureReader(), np.zeros(buckets, np.int64)
        for batch in batches:
            for block in reader.blocks(batch.column(0)):
                for bucket, _ in reader.buckets(block, buckets):
                    total += np.bincount(bucket, minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["bucket", "n"])

    parts = texts.select("text").mapInArrow(count, "bucket long, n long")
    out = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row.bucket] = row.n
    return out


def bucket_gains(target: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of the smoothed shares in target and corpus, rounded down."""
    n, all_target, all_corpus = len(target), float(target.sum()), float(corpus.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1.0) * (all_corpus + n) / ((s + 1.0) * (all_target + n))))
        for t, s in zip(target.tolist(), corpus.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """doc_id, n_words, n_features and weight, the sum of the gains of all features, of every document."""
    use_small_batches(docs.sparkSession)

    def add(batches):
        reader = FeatureReader()
        for batch in batches:
            n = batch.num_rows
            words, features, weight = (np.zeros(n, np.int64) for _ in range(3))
            for block in reader.blocks(batch.column("text")):
                part = slice(block.first, block.first + len(block))
                words[part] = np.diff(block.firsts)
                for bucket, row in reader.buckets(block, len(gains)):
                    features[part] += np.bincount(row, minlength=len(block))
                    # Exact: sums of whole numbers far below 2^53.
                    weight[part] += np.bincount(row, gains[bucket], len(block)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, (words, features, weight))], ["doc_id", "n_words", "n_features", "weight"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(add, "doc_id long, n_words long, n_features long, weight long")


def _keys(score: np.ndarray, doc_id: np.ndarray) -> np.ndarray:
    """Byte strings that sort by falling score, then rising id."""
    flip = np.uint64(1 << 63)
    pair = np.stack([~(score.view(np.uint64) ^ flip), doc_id.view(np.uint64) ^ flip], axis=1)
    return np.ascontiguousarray(pair.astype(">u8")).view("S16").ravel()


def _columns(batch: pa.RecordBatch) -> np.ndarray:
    ids = batch.column("doc_id").fill_null((1 << 63) - 1)
    return _keys(np.array(batch.column("score"), np.int64), np.array(ids, np.int64))


def splitters(rows: DataFrame, segment_rows: int = SEGMENT_ROWS) -> np.ndarray:
    """Keys that cut rows with score and doc_id into segments of about `segment_rows`, in order."""

    def sample(batches):
        held, step, seen = np.zeros(0, "S16"), 1, 0
        for batch in batches:
            keys = _columns(batch)
            held = np.concatenate([held, keys[-seen % step::step]])
            seen += len(keys)
            while len(held) > 2 * RUN_SAMPLES:
                held, step = held[::2], 2 * step
        padded = [key.ljust(16, b"\0") for key in held.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(padded, pa.binary()), pa.array([step] * len(held), pa.int64())], ["key", "step"])

    runs = rows.select("score", "doc_id").sortWithinPartitions(F.desc("score"), F.asc_nulls_last("doc_id"))
    found = sorted((bytes(r.key), r.step) for r in runs.mapInArrow(sample, "key binary, step long").collect())
    cuts, before = [], 0
    for key, step in found:
        if before >= segment_rows:
            cuts.append(key)
            before = 0
        before += step
    return np.array(cuts, "S16")


def ranked(rows: DataFrame, draw: int, segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """`rows` with rank, 1 to `draw` by falling score, then rising doc_id (null last); null for the rest.

    rows: doc_id, score and other columns, read several times. Only segments that hold drawn rows are
    exchanged. Equal rows get different ranks.
    """
    cuts = splitters(rows, segment_rows)

    def deal(batches):
        for batch in batches:
            segment = np.searchsorted(cuts, _columns(batch), side="right").astype(np.int32)
            yield batch.append_column("segment", pa.array(segment))

    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = rows.mapInArrow(deal, f"{columns}, segment int")
    counts = {r.segment: r["count"] for r in dealt.groupBy("segment").count().collect()}
    starts, before = [], 0
    for segment in sorted(counts):
        if before < draw:
            starts.append((segment, before))
        before += counts[segment]
    # One row per segment: as many as rows by the half million.
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "segment int, before long"))
    place = F.row_number().over(Window.partitionBy("segment").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
    rank = F.col("before") + F.col("place")
    drawn = dealt.join(offsets, "segment").withColumn("place", place).withColumn("rank", F.when(rank <= draw, rank))
    rest = dealt.join(offsets, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return drawn.select(*rows.columns, "rank").union(rest.select(*rows.columns, "rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int, least_words: int, seed: int = 42,
             segment_rows: int = SEGMENT_ROWS) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank of every document; undrawn ones have no rank.

    docs: doc_id and text; target: text; other columns are ignored. `percent` of the documents with at
    least `least_words` words are drawn, rounded down. A null or empty text has no features and weight 0.
    Rows that repeat an id have the same noise; a null id has that of the word "null". Without target
    texts every gain comes from the corpus alone; without documents the result is empty.
    """
    scored = weigh(docs, bucket_gains(bucket_counts(target), bucket_counts(docs)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("null")))
    drawn_number = F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(F.lit(-1000.0) * F.log(-F.log((drawn_number + 0.5) / F.lit(4294967296.0))))
    scored = stored(scored.withColumn("score", (F.col("weight") + noise).cast("long")), "importance")
    long_enough = scored.where(F.col("n_words") >= least_words)
    rest = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked(long_enough, percent * long_enough.count() // 100, segment_rows).union(rest)
