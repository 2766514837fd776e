"""Quality rules: documents whose statistics are unlike those of their language and source.

Each document gets a vector of transformed statistics. Per language and source, the centre and the
covariance are minimum-covariance-determinant estimates: taken over the three quarters of the
documents that lie closest to them, found by repeated concentration steps. So bad documents don't
widen the range that hides them. A document is rejected by its Mahalanobis distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored
from aqpanel.llm.words import TextReader, mix, windows

SYMBOLS = b"#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks", "n_digits")
# Part of a group's documents that its estimates rest on.
CORE = 0.75
STEPS = 4
# Spread that is added to each statistic's own, so that one that is equal in most documents rejects
# no slight change, and groups of a few documents have a covariance too. It is about the noise of a
# share in a short text, 1 / (2 * sqrt(n)) on this scale: n is some 25 for lines and for repeated
# passages, and some 70 for numbers.
FLOORS = (0.05, 0.05, 0.03, 0.1, 0.1, 0.05, 0.06)


def text_statistics(docs: DataFrame) -> DataFrame:
    """All columns of `docs` but text, then COUNTS as long; a null text counts as empty.

    word_chars: characters in words; n_symbols: characters of #*$%&|<>; n_dup_lines: lines with a
    word that equal an earlier line; n_repeat_words: words in three-word windows that the text has
    at least twice; n_lines: lines with a word; n_upper, n_digits, n_marks: upper-case letters,
    digits and other printable marks, of ASCII.
    """
    others = [c for c in docs.columns if c not in ("text", *COUNTS)]

    def count(batches):
        reader = TextReader()
        codes = np.arange(256)
        upper, digit = (codes >= 65) & (codes <= 90), (codes >= 48) & (codes <= 57)
        marks = (codes > 32) & (codes < 127) & ~upper & ~digit & ~((codes >= 97) & (codes <= 122))
        symbols = np.isin(codes, list(SYMBOLS))
        character = (codes & 0xC0) != 0x80
        for batch in batches:
            rows = []
            for b in reader.blocks(batch.column("text")):
                n, own = len(b), mix(np.arange(len(b), dtype=np.uint64) + np.uint64(1))

                def per_text(table):
                    total = np.zeros(len(b.data) + 1, np.int64)
                    np.cumsum(table[b.data], out=total[1:])
                    return total[b.offsets[1:]] - total[b.offsets[:-1]]

                breaks = np.flatnonzero(b.data == 10)
                starts = np.union1d(b.offsets[:-1], breaks + 1)
                starts = starts[starts < len(b.data)]
                text = np.searchsorted(b.offsets, starts, side="right") - 1
                ends = np.append(breaks, len(b.data))[np.searchsorted(breaks, starts)]
                ends = np.minimum(ends, b.offsets[text + 1])
                worded = np.searchsorted(b.starts, ends) > np.searchsorted(b.starts, starts)
                starts, ends, text = starts[worded], ends[worded], text[worded]
                first = np.unique(reader.hashes(b, starts, ends) ^ own[text], return_index=True)[1]
                lines = np.bincount(text, minlength=n)

                word_text = b.word_rows()
                keys = windows(reader.words(b), 3)
                at = np.flatnonzero(word_text[2:] == word_text[:-2]) if len(keys) else np.zeros(0, np.int64)
                keys = keys[at] ^ own[word_text[at]]
                order = np.argsort(keys)
                same = keys[order][1:] == keys[order][:-1]
                again = np.zeros(len(keys), dtype=bool)
                again[order[1:][same]] = again[order[:-1][same]] = True
                repeated = np.zeros(len(word_text), dtype=bool)
                for k in range(3):
                    repeated[at[again] + k] = True
                rows.append(np.stack([
                    np.diff(b.firsts), per_text(character & ~reader.space), per_text(symbols), lines - np.bincount(text[first], minlength=n),
                    np.bincount(word_text[repeated], minlength=n), lines, per_text(upper), per_text(marks), per_text(digit)]))
            table = np.concatenate(rows, axis=1) if rows else np.zeros((len(COUNTS), 0), np.int64)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in others), *map(pa.array, table)], names=[*others, *COUNTS])

    schema = docs.select(*[f"`{c}`" for c in others], *(F.lit(0).cast("long").alias(c) for c in COUNTS)).schema
    return docs.select(*[f"`{c}`" for c in others], "text").mapInArrow(count, schema)


def transformed() -> list[Column]:
    """Statistics that don't depend on a text's length, on scales where most texts are near normal."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    share = lambda part, whole: F.asin(F.sqrt(F.least(F.col(part) / whole, F.lit(1.0))))
    return [
        F.log(chars / words), share("n_upper", chars), share("n_symbols", chars), share("n_dup_lines", F.greatest("n_lines", F.lit(1))),
        share("n_repeat_words", words), share("n_marks", chars), share("n_digits", chars),
    ]


def _distance(x: list[Column]) -> Column:
    """Squared Mahalanobis distance of x by the columns centre and precision (row by row)."""
    p = len(x)
    apart = [v - F.col("centre")[i] for i, v in enumerate(x)]
    terms = [apart[i] * apart[j] * F.col("precision")[i * p + j] * (1 if i == j else 2) for i in range(p) for j in range(i, p)]
    return sum(terms[1:], terms[0])


def _inverted(groups: DataFrame, p: int) -> DataFrame:
    """Centre and precision from each group's n, sums (s0..) and sums of products (c0_0..)."""

    def invert(batches):
        floor = np.diag(np.square(FLOORS[:p]))
        for batch in batches:
            get = lambda c: batch.column(c).to_numpy(zero_copy_only=False).astype(float)
            n = get("n")
            centre = np.stack([get(f"s{i}") for i in range(p)], axis=1) / n[:, None]
            products = np.zeros((len(n), p, p))
            for i in range(p):
                for j in range(i, p):
                    products[:, i, j] = products[:, j, i] = get(f"c{i}_{j}") - n * centre[:, i] * centre[:, j]
            precision = np.linalg.inv(products / n[:, None, None] + floor)
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang"), batch.column("source"), pa.array(centre.tolist(), pa.list_(pa.float64())),
                 pa.array(precision.reshape(len(n), -1).tolist(), pa.list_(pa.float64()))], names=["lang", "source", "centre", "precision"])

    return groups.mapInArrow(invert, "lang string, source string, centre array<double>, precision array<double>")


def normal_quantile(p: int, z: float) -> float:
    """The squared distance that vectors of p normal values exceed as often as one exceeds z."""
    return p * (1 - 2 / (9 * p) + z * (2 / (9 * p)) ** 0.5) ** 3


def with_distances(vectors: DataFrame, p: int) -> DataFrame:
    """`vectors` (lang, source, usable and x0.. as double) with distance, squared and scaled.

    Groups are null-safe. Estimates rest on the group's usable rows; a group without any leaves
    distance null. In a group of normal vectors half the distances are below the median of their
    chi-squared distribution; the scale makes it so in every group.
    """
    x = [F.col(f"x{i}") for i in range(p)]
    usable = vectors.where("usable")

    def joined(rows, groups):
        groups = groups.withColumnsRenamed({"lang": "g_lang", "source": "g_source"})
        return rows.join(groups, F.col("lang").eqNullSafe(F.col("g_lang")) & F.col("source").eqNullSafe(F.col("g_source")), "left").drop("g_lang", "g_source")

    def moments(rows):
        return rows.groupBy("lang", "source").agg(
            F.count("*").alias("n"), *(F.sum(x[i]).alias(f"s{i}") for i in range(p)),
            *(F.sum(x[i] * x[j]).alias(f"c{i}_{j}") for i in range(p) for j in range(i, p)))

    # Start from medians and, for the spread, the median distance from them.
    middle = stored(usable.groupBy("lang", "source").agg(*(F.percentile_approx(v, 0.5).alias(f"m{i}") for i, v in enumerate(x))), "medians")
    spread = joined(usable, middle).groupBy("lang", "source").agg(
        F.array(*(F.first(f"m{i}") for i in range(p))).alias("centre"),
        F.array(*(F.percentile_approx(F.abs(x[i] - F.col(f"m{i}")), 0.5) for i in range(p))).alias("mad"))
    flat = [F.lit(0.0) if i != j else 1 / (F.pow(1.4826 * F.col("mad")[i], 2) + FLOORS[i] ** 2) for i in range(p) for j in range(p)]
    groups = stored(spread.select("lang", "source", "centre", F.array(*flat).alias("precision")), "first_estimates")
    for _ in range(STEPS):
        near = joined(usable, groups).withColumn("distance", _distance(x)).drop("centre", "precision")
        cut = stored(near.groupBy("lang", "source").agg(F.percentile_approx("distance", CORE).alias("cut")), "concentration")
        groups = stored(_inverted(moments(joined(near, cut).where("distance <= cut")), p), "estimates")
    far = joined(usable, groups).withColumn("distance", _distance(x))
    scale = stored(far.groupBy("lang", "source").agg(F.percentile_approx("distance", 0.5).alias("half")), "distance_scales")
    middle_distance = normal_quantile(p, 0)
    return (joined(joined(vectors, groups).withColumn("distance", _distance(x)), scale)
            .withColumn("distance", F.col("distance") / F.greatest(F.col("half") / middle_distance, F.lit(1.0)))
            .drop("centre", "precision", "half"))


def quality_verdicts(docs: DataFrame, least_words: int = 50, most_repeats: int = 50, cutoff: float = 5.0) -> DataFrame:
    """Which documents to keep.

    docs: doc_id, text, lang and source; other columns are ignored. base_failed: fewer than
    `least_words` words, or more than `most_repeats` percent of them in repeated three-word windows.
    Other documents are kept if their distance is one that normal vectors exceed no more often than
    a normal value exceeds `cutoff` standard deviations.

    Returns one row per input row: doc_id, the COUNTS, base_failed, distance (null in groups where
    every document fails) and kept. Null texts count as empty and fail.
    """
    counts = text_statistics(docs.select("doc_id", "lang", "source", "text"))
    failed = (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeats * F.col("n_words"))
    x = transformed()
    vectors = stored(counts.withColumns({"base_failed": failed, "usable": ~failed} | {f"x{i}": v.cast("double") for i, v in enumerate(x)}), "text_statistics")
    limit = normal_quantile(len(x), cutoff)
    return with_distances(vectors, len(x)).select(
        "doc_id", *COUNTS, "base_failed", "distance", (~F.col("base_failed") & (F.col("distance") <= limit)).alias("kept"))
