"""Exact and approximate quantiles of many columns at once, without gathering a column anywhere.

Columns are unpivoted to (group..., value) rows and every statistic is a grouped aggregate with
map-side combine, so only small per-group results ever leave the executors. The exact median
selects the middle ranks by narrowing a value range through bucket counts (see `exact_medians`).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


# Relative rank error of the approximate quantile sketches.
SKETCH_ACCURACY = 10_000
# Equal-width buckets per narrowing pass, and the most rows a kept range may hold before its
# distinct values are ranked instead of narrowed again.
BUCKETS = 4096
BRACKET_ROW_LIMIT = 2_000_000
# Buckets per column and pass, as a power of two, when the columns of wide rows are counted.
RANK_BITS = 12


def unpivot(df: DataFrame, columns, keep=(), name: str = "feature", value: str = "value") -> DataFrame:
    """Long form (keep..., name, value) of the given columns; NULL values are dropped."""
    pairs = [F.struct(F.lit(c).alias(name), F.col(f"`{c}`").cast("double").alias(value)) for c in columns]
    return (
        df.select(*keep, F.explode(F.array(*pairs)).alias("_kv"))
        .select(*keep, F.col(f"_kv.{name}").alias(name), F.col(f"_kv.{value}").alias(value))
        .where(F.col(value).isNotNull())
    )


def _ranks(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 in the order of the doubles, NaN last; 0.0 and -0.0 are one."""
    bits = (values + 0.0).view(np.uint64)
    return np.where(bits >> np.uint64(63), ~bits, bits | np.uint64(1 << 63))


def _double(rank: int) -> float:
    bits = rank ^ (1 << 63) if rank >> 63 else rank ^ ((1 << 64) - 1)
    return float(np.array([bits], np.uint64).view(np.float64)[0])


def _bucket_counts(df: DataFrame, ranges: dict[str, tuple[int, int]]):
    """Per column and bucket of its range of ranks: the number of values, the lowest and the highest rank."""
    names, bits = list(ranges), RANK_BITS

    def count(batches):
        held = {}
        for batch in batches:
            for i, name in enumerate(names):
                low, high = ranges[name]
                ranks = np.sort(_ranks(batch.column(i).drop_null().to_numpy(zero_copy_only=False)))
                ranks = ranks[np.searchsorted(ranks, np.uint64(low)):np.searchsorted(ranks, np.uint64(high), "right")]
                if not len(ranks):
                    continue
                buckets = (ranks - np.uint64(low)) >> np.uint64(max(0, (high - low).bit_length() - bits))
                first = np.flatnonzero(np.diff(buckets, prepend=buckets[:1] + np.uint64(1)))
                last = np.append(first[1:], len(ranks)) - 1
                n, least, most = held.setdefault(i, (np.zeros(1 << bits, np.int64), np.full(1 << bits, (1 << 64) - 1, np.uint64), np.zeros(1 << bits, np.uint64)))
                at = buckets[first].astype(np.int64)
                n[at] += last - first + 1
                least[at] = np.minimum(least[at], ranks[first])
                most[at] = np.maximum(most[at], ranks[last])
        for i, (n, least, most) in held.items():
            at = np.flatnonzero(n)
            # Signed numbers in the same order: Spark has no others.
            signed = [(x[at] ^ np.uint64(1 << 63)).view(np.int64) for x in (least, most)]
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(at), i, np.int32)), pa.array(at), pa.array(n[at]), *map(pa.array, signed)],
                                             names=["i", "bucket", "n", "least", "most"])

    counts = df.select(*[F.col(f"`{c}`").cast("double") for c in names]).mapInArrow(count, "i int, bucket long, n long, least long, most long")
    found = {name: [] for name in names}
    for r in counts.groupBy("i", "bucket").agg(F.sum("n").alias("n"), F.min("least").alias("least"), F.max("most").alias("most")).orderBy("i", "bucket").collect():
        found[names[r["i"]]].append((r["n"], r["least"] + (1 << 63), r["most"] + (1 << 63)))
    return found


def column_medians(df: DataFrame, columns) -> dict[str, tuple[int, float | None]]:
    """(n, exact median) of each column's values; n is 0 and the median None if it has none.

    Every pass counts a column's values in up to 2^RANK_BITS buckets and goes on with the bucket that holds
    the middle, until that is a single value. Six passes do for any doubles, two or three for most; a
    pass reads only the columns that are left, and returns counts alone.
    """
    ranges, state, out = {c: (0, (1 << 64) - 1) for c in columns}, {}, {}
    while ranges:
        for c, buckets in _bucket_counts(df, ranges).items():
            n, below = state.get(c) or (sum(b[0] for b in buckets), 0)
            if not n:
                out[c] = (0, None)
                continue
            middle, start = [], below
            for size, least, most in buckets:
                middle += [(start, least, most) for rank in {(n + 1) // 2, n // 2 + 1} if start < rank <= start + size]
                start += size
            (before, least, most), (_, second, _) = middle[0], middle[-1]
            if len({m[0] for m in middle}) > 1:
                # The middle ranks are neighbours: the last value of one bucket, the first of the next.
                out[c] = (n, (_double(most) + _double(second)) / 2.0)
            elif least == most:
                out[c] = (n, _double(least))
            else:
                state[c], ranges[c] = (n, before), (least, most)
        ranges = {c: r for c, r in ranges.items() if c not in out}
    return out


def exact_medians(long_df: DataFrame, group_cols, value: str = "value", weight: str | None = None) -> DataFrame:
    """Exact median per group: the middle value, or the mean of the two middle values.

    Returns (group..., n, median); a group appears only when it has at least one value.

    The middle ranks are selected exactly by narrowing a value range. One aggregate finds each
    group's count and value range; the next counts values in equal-width buckets of that range
    and keeps the bucket(s) holding the middle ranks, with the number of values below them.
    Once the kept range holds few enough rows (for whole-number readings, usually a single
    distinct value after one bucket pass), its distinct values are counted and ranked. Every
    pass is a hash aggregate with map-side combine whose output is bounded by the bucket count,
    so no task ever holds a whole group, whatever its size or number of distinct values.

    With `weight`, each row stands for that many copies of its value (a histogram row).
    """
    v = F.col(value)
    wt = F.col(weight).cast("bigint") if weight else F.lit(1).cast("bigint")
    first = long_df.where(v.isNotNull()).groupBy(*group_cols).agg(
        F.sum(wt).alias("n"), F.min(v).alias("lo"), F.max(v).alias("hi")
    ).collect()
    if not first:
        return _medians_frame(long_df.sparkSession, list(group_cols), dict(long_df.dtypes), [])
    return _select_middle(long_df.where(v.isNotNull()), list(group_cols), value, first, wt)


def _select_middle(long_df: DataFrame, gnames, value: str, first, weight: F.Column) -> DataFrame:
    spark = long_df.sparkSession
    gtypes = dict(long_df.dtypes)
    gschema = ", ".join(f"`{g}` {gtypes[g]}" for g in gnames)
    v = F.col(value)

    def key_of(row):
        return tuple(row[g] for g in gnames)

    state = {}
    for r in first:
        n = r["n"]
        state[key_of(r)] = {"n": n, "r1": (n + 1) // 2, "r2": n // 2 + 1, "lo": r["lo"], "hi": r["hi"],
                            "below": 0, "rows": n}

    def in_range(groups):
        bounds = spark.createDataFrame(
            [(*k, s["lo"], s["hi"], s["below"], s["r1"], s["r2"], s["n"]) for k, s in groups.items()],
            gschema + ", lo double, hi double, below bigint, r1 bigint, r2 bigint, n bigint",
        )
        # One row per group: a bounded lookup, safe to broadcast.
        return long_df.join(F.broadcast(bounds), gnames, "inner").where((v >= F.col("lo")) & (v <= F.col("hi")))

    pending = dict(state)
    results = []
    settled = []
    while pending:
        ready = {k: s for k, s in pending.items() if s["rows"] <= BRACKET_ROW_LIMIT or s["lo"] == s["hi"]}
        wide = {k: s for k, s in pending.items() if k not in ready}
        if ready:
            hist = in_range(ready).groupBy(*gnames, "below", "r1", "r2", "n", v.alias("_v")).agg(
                F.sum(weight).alias("cnt")
            )
            results.append(_rank_middle(hist, gnames))
        if not wide:
            pending = {}
            break
        width = (F.col("hi") - F.col("lo")) / F.lit(float(BUCKETS))
        bucket = F.least(F.floor((v - F.col("lo")) / width), F.lit(BUCKETS - 1)).cast("int")
        counts = in_range(wide).groupBy(*gnames, "below", "r1", "r2", bucket.alias("b")).agg(
            F.sum(weight).alias("cnt"), F.min(v).alias("bmin"), F.max(v).alias("bmax")
        )
        w = Window.partitionBy(*gnames).orderBy("b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        cum = counts.withColumn("upto", F.col("below") + F.sum("cnt").over(w))
        cum = cum.withColumn("start", F.col("upto") - F.col("cnt") + 1)
        keep = cum.where((F.col("upto") >= F.col("r1")) & (F.col("start") <= F.col("r2")))
        nxt = {}
        for r in keep.groupBy(*gnames).agg(
            F.min("start").alias("start"), F.max("upto").alias("upto"),
            F.min("bmin").alias("lo"), F.max("bmax").alias("hi"), F.count("*").alias("buckets"),
            F.min_by("bmax", "b").alias("first_end"), F.max_by("bmin", "b").alias("second_start"),
        ).collect():
            s = dict(wide[key_of(r)])
            if r["buckets"] > 1:
                # The middle ranks are neighbours: the last value of one bucket, the first of the next.
                settled.append((*key_of(r), s["n"], (r["first_end"] + r["second_start"]) / 2.0))
                continue
            s.update(lo=r["lo"], hi=r["hi"], below=r["start"] - 1, rows=r["upto"] - r["start"] + 1)
            nxt[key_of(r)] = s
        pending = nxt
    out = _medians_frame(spark, gnames, gtypes, settled)
    for r in results:
        out = out.unionByName(r)
    return out


def _rank_middle(hist: DataFrame, gnames) -> DataFrame:
    """Values at ranks r1 and r2 from a histogram of the values in a group's kept range.

    `below` counts the group's values under that range.
    """
    w = Window.partitionBy(*gnames).orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = hist.withColumn("upto", F.col("below") + F.sum("cnt").over(w)).withColumn(
        "from_rank", F.col("upto") - F.col("cnt") + 1
    )
    hit1 = (F.col("from_rank") <= F.col("r1")) & (F.col("upto") >= F.col("r1"))
    hit2 = (F.col("from_rank") <= F.col("r2")) & (F.col("upto") >= F.col("r2"))
    return ranked.groupBy(*gnames).agg(
        F.first("n").alias("n"),
        ((F.max(F.when(hit1, F.col("_v"))) + F.max(F.when(hit2, F.col("_v")))) / 2.0).alias("median"),
    )


def _medians_frame(spark, gnames, gtypes, rows):
    schema = ", ".join([f"`{g}` {gtypes[g]}" for g in gnames] + ["n bigint", "median double"])
    return spark.createDataFrame(rows, schema)


def approx_quantiles(long_df: DataFrame, group_cols, probs, accuracy: int = SKETCH_ACCURACY,
                     value: str = "value") -> DataFrame:
    """Approximate quantiles per group with rank error at most n / accuracy.

    Returns (group..., n, p, value); a group appears only when it has at least one value.
    """
    v = F.col(value)
    probs = [float(p) for p in probs]
    agg = long_df.groupBy(*group_cols).agg(
        F.count(v).alias("n"), F.percentile_approx(v, probs, accuracy).alias("_q")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("_q").alias("v"))
    return agg.select(*group_cols, "n", F.explode(pairs).alias("_pq")).select(
        *group_cols, "n", F.col("_pq.p").alias("p"), F.col("_pq.v").alias(value)
    )
