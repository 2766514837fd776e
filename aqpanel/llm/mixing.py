"""Mixing sources to target weights by repeating and dropping whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored
from aqpanel.runtime import join_lookup

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], percent: int, most: int) -> DataFrame:
    """Words wanted from each source: source, source_size, target, rate.

    Sources in code-point order, null last, take the weights in turn. They share `percent` of all
    words by weight, but none gets more than `most` times its own; what is over goes to the others
    by weight. Sorted by what they can give per unit of weight, the sources that reach their limit
    come first, so running sums over the sources find the level that all others share.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weight = F.element_at(F.array(*map(F.lit, weights)), (place - 1) % len(weights) + 1).cast("double")
    limit = most * F.col("source_size")
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = (F.sum("source_size").over(every) * percent / 100 - F.coalesce(F.sum(limit).over(before), F.lit(0)))
    level = left / (F.sum("weight").over(every) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sources.withColumn("weight", weight)
        .withColumn("level", level)
        # The level rises until the first source that stays below its limit, which fixes it.
        .withColumn("turn", F.row_number().over(filling))
        .withColumn("fixed", F.min(F.when(limit >= F.col("level") * F.col("weight"), F.struct("turn", "level"))).over(every)["level"])
        .withColumn("target", F.least(limit.cast("double"), F.coalesce(F.col("fixed") * F.col("weight"), limit.cast("double"))))
        .select("source", "source_size", "target",
                F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0).alias("rate"))
    )


def copies(seed: int, doc_id: Column, rate: Column) -> Column:
    """floor(rate), and one more with the rate's fraction as probability, by a hash of doc_id and `seed`."""
    draw = F.pmod(F.xxhash64(F.lit(seed), doc_id), F.lit(1 << 52)) / float(1 << 52)
    return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")


def mix_sources(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), percent: int = 150, most: int = 2,
                seed: int = 17) -> DataFrame:
    """How often the mix takes each document.

    docs: doc_id, text and source; other columns are ignored. A source is repeated at the rate
    target / size: each of its documents is taken floor(rate) times, and once more with the
    rate's fraction as probability. That draw is a hash of doc_id and `seed`, so runs agree;
    rows that share a doc_id share their draw.

    Returns one row per input row: doc_id, size (words), source, source_size, target, copies.
    Null texts have size 0. A null source is a source of its own. Sources without words have
    target 0 and give nothing.
    """
    sizes = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document_sizes")
    targets = source_targets(sizes, weights, percent, most)
    return (
        sizes.alias("d").join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select("doc_id", "size", "d.source", "source_size", "target",
                copies(seed, F.col("doc_id"), F.col("rate")).alias("copies"))
    )


def take_copies(docs: DataFrame, weights: Sequence[float] = (3, 1, 2), percent: int = 150, most: int = 2,
                seed: int = 17) -> DataFrame:
    """The mix itself: every row of `docs`, all its columns, as often as `mix_sources` takes it.

    Only the sources' rates are joined to the documents. Rows with a null doc_id draw by their text.
    """
    sizes = docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("size"))
    rates = stored(source_targets(sizes, weights, percent, most).select(F.col("source").alias("__source"), F.col("rate").alias("__rate")), "source_rates")
    times = copies(seed, F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")), F.col("__rate"))
    return (join_lookup(docs, rates, F.col("source").eqNullSafe(F.col("__source")))
            .withColumn("__copy", F.explode(F.array_repeat(F.lit(1), times.cast("int"))))
            .select(*[f"`{c}`" for c in docs.columns]))
