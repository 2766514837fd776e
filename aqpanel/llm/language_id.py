"""Language of every word in text that may switch language, by a linear-chain conditional random field.

A word's features are its prefixes and suffixes, the character n-grams inside it and the word itself
(the lexicon). They give each language a score; learned transitions say how readily one language
follows another. Forward-backward then labels every word given its whole text, and a text's language
is the one with the most expected words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import use_small_batches
from aqpanel.llm.words import Block, TextReader, mix

# Labelled documents that the model is fitted on: about so many of each language, chosen by hash.
SAMPLE = 200
BUCKETS = 1 << 16
EPOCHS = 15
# Words of one language in a row in the sequences made for training.
LONGEST_RUN = 60
# Words of a text that are stepped through one after another; see `marginals`.
RUN = 128
# Bytes of text labelled at a time.
BLOCK_BYTES = 1 << 18
UNKNOWN = "und"
LABELS = "lang_pred string, score double, lang_words map<string, double>"


def word_features(block: Block, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of the words `at`, one after another, and where each word's begin.

    Features are hashes of the byte n-grams of 1 to 4 bytes in "^word$", so those that touch an end
    are affixes, and of the whole word.
    """
    starts, ends = block.starts[at], block.ends[at]
    sizes = ends - starts + 2
    firsts = np.cumsum(sizes) - sizes
    total = int(sizes.sum())
    place = np.arange(total) - np.repeat(firsts, sizes)
    inside = (place > 0) & (place < np.repeat(sizes, sizes) - 1)
    text = np.where(place == 0, 1, 2).astype(np.uint64)
    text[inside] = block.data[(np.repeat(starts, sizes) + place - 1)[inside]]
    left = np.repeat(sizes, sizes) - place
    out, keep, gram = np.zeros((total, 5), dtype=np.uint64), np.ones((total, 5), dtype=bool), np.zeros(total, np.uint64)
    for n in range(1, 5):
        gram[:total - n + 1] = gram[:total - n + 1] * np.uint64(257) + text[n - 1:]
        out[:, n - 1] = gram * np.uint64(8) + np.uint64(n)
        keep[:, n - 1] = left >= n
    whole = np.add.reduceat(mix(text + np.uint64(1000) * place.astype(np.uint64)), firsts) if len(at) else np.zeros(0, np.uint64)
    keep[:, 4] = place == 0
    out[firsts, 4] = whole
    return (mix(out[keep]) % np.uint64(BUCKETS)).astype(np.int32), np.cumsum(np.append(0, np.add.reduceat(keep.sum(axis=1), firsts)))[:-1] if len(at) else firsts


def _steps(firsts: np.ndarray, sizes: np.ndarray):
    """Rows to handle together, one step after another: the t-th row of every run that is so long.

    Runs must be ordered by size, longest first, so the ones still going on are always the first ones.
    """
    for t, n in enumerate(np.searchsorted(-sizes, -np.arange(int(sizes.max(initial=0))), side="left")):
        yield n, firsts[:n] + t


def _scaled(values: np.ndarray) -> np.ndarray:
    """Each entry of the first axis divided by its sum; only ratios matter here, and products stay in range."""
    return values / values.sum(axis=tuple(range(1, values.ndim)), keepdims=True)


def marginals(scores: np.ndarray, sizes: np.ndarray, transition: np.ndarray, start: np.ndarray) -> np.ndarray:
    """Each word's label probabilities given its whole sequence, for many sequences at once.

    scores: log-scores of all words in a row, by label; sizes: words per sequence. Sequences are cut
    into runs of at most RUN words. One matrix per run says what it passes on, so the runs' borders are
    known first and then all runs are stepped through side by side. The result is that of whole sequences.
    """
    k = scores.shape[1]
    potential = np.exp(scores - scores.max(axis=1, keepdims=True))
    move = np.exp(transition)
    runs = -(-sizes // RUN)
    firsts_of = np.cumsum(runs) - runs
    at = (np.arange(int(runs.sum())) - np.repeat(firsts_of, runs)) * RUN
    lengths = np.minimum(RUN, np.repeat(sizes, runs) - at)
    firsts = np.repeat(np.cumsum(sizes) - sizes, runs) + at
    order = np.argsort(-lengths, kind="stable")

    passed = np.tile(np.eye(k), (len(firsts), 1, 1))
    state = None
    for n, rows in _steps(firsts[order], lengths[order]):
        state = (np.eye(k) if state is None else state[:n] @ move) * potential[rows][:, None, :]
        state = _scaled(state)
        passed[order[:n]] = state
    before, after = np.tile(np.exp(start), (len(firsts), 1)), np.ones((len(firsts), k))
    sequences = np.argsort(-runs, kind="stable")
    borders = list(_steps(firsts_of[sequences], runs[sequences]))[1:]
    for _, run in borders:
        before[run] = _scaled((before[run - 1, None] @ passed[run - 1])[:, 0] @ move)
    for _, run in reversed(borders):
        after[run - 1] = _scaled((passed[run] @ after[run, :, None])[:, :, 0] @ move.T)

    forward, backward = np.empty_like(potential), np.empty_like(potential)
    steps = list(_steps(firsts[order], lengths[order]))
    state = None
    for n, rows in steps:
        state = _scaled((before[order] if state is None else state[:n] @ move) * potential[rows])
        forward[rows] = state
    backward[firsts + lengths - 1] = after
    for n, rows in reversed(steps[1:]):
        backward[rows - 1] = _scaled((potential[rows] * backward[rows]) @ move.T)
    return _scaled(forward * backward)


@dataclass
class Model:
    labels: list[str]
    weights: np.ndarray
    transition: np.ndarray
    start: np.ndarray

    def scores(self, features: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        if not len(firsts):
            return np.zeros((0, len(self.labels)))
        return np.stack([np.add.reduceat(w[features], firsts) for w in np.ascontiguousarray(self.weights.T)], axis=1)


def fit(texts: list[str], languages: list[str], epochs: int = EPOCHS, seed: int = 5) -> Model:
    """Fit on texts of one known language each.

    Code-switched sequences are made from them: runs of up to LONGEST_RUN words, each from a text of
    any language, so that the transitions are learned too.
    """
    rng = np.random.default_rng(seed)
    labels = sorted(set(languages))
    reader, features, counts, words, truth, size = TextReader(lower=True), [], [], [], [], 0
    for block in reader.blocks(pa.array(texts)):
        unique, at, inverse = np.unique(reader.words(block), return_index=True, return_inverse=True)
        found, firsts = word_features(block, at)
        features.append(found)
        counts.append(np.diff(np.append(firsts, len(found))))
        words.append(inverse + size)
        truth.append(np.array([labels.index(languages[block.first + i]) for i in range(len(block))], dtype=np.int64)[block.word_rows()])
        size += len(unique)
    features, counts, words, truth = map(np.concatenate, (features, counts, words, truth))
    firsts = np.cumsum(counts) - counts
    runs, at = [], 0
    while at < len(words):
        stop = min(len(words), at + int(rng.integers(1, LONGEST_RUN)))
        change = np.flatnonzero(truth[at:stop] != truth[at])
        stop = at + int(change[0]) if len(change) else stop
        runs.append((at, stop))
        at = stop
    order = np.concatenate([np.arange(*runs[k]) for k in rng.permutation(len(runs))])
    words, truth = words[order], truth[order]
    sizes = np.full(len(words) // 200 + 1, 200)
    sizes[-1] = len(words) - 200 * (len(sizes) - 1)
    sizes = sizes[sizes > 0]
    starts = np.cumsum(sizes) - sizes
    k = len(labels)
    model = Model(labels, np.zeros((BUCKETS, k)), np.zeros((k, k)), np.zeros(k))
    known = np.eye(k)[truth]
    inner = np.ones(len(words), dtype=bool)
    inner[starts] = False
    inner = np.flatnonzero(inner)
    moves = np.zeros((k, k))
    np.add.at(moves, (truth[inner - 1], truth[inner]), 1)
    squares = np.full((BUCKETS, k), 1e-8)
    for _ in range(epochs):
        p = marginals(model.scores(features, firsts)[words], sizes, model.transition, model.start)
        by_word = np.stack([np.bincount(words, (known - p)[:, j], minlength=len(firsts)) for j in range(k)], axis=1)
        spread = np.repeat(np.arange(len(firsts)), counts)
        gradient = np.stack([np.bincount(features, by_word[spread, j], minlength=BUCKETS) for j in range(k)], axis=1) - 0.1 * model.weights
        squares += gradient ** 2
        model.weights += 0.3 * gradient / np.sqrt(squares)
        # Expected moves, with neighbours taken as independent given the text.
        expected = p[inner - 1].T @ p[inner]
        model.transition += 0.5 * np.log((moves + 1) / (expected + 1))
        model.start += 0.5 * np.log((known[starts].sum(axis=0) + 1) / (p[starts].sum(axis=0) + 1))
    return model


def sampled(labelled: DataFrame, each: int = SAMPLE) -> tuple[list[str], list[str]]:
    """Texts and languages of about `each` documents per language, chosen by a hash of doc_id."""
    labelled = labelled.where("lang is not null and text is not null")
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / float(1 << 40)
    rows = labelled.join(F.broadcast(counts), "lang").where(draw < each / F.col("n")).select("doc_id", "lang", "text").toPandas()
    rows = rows.sort_values(["lang", "doc_id"])
    return rows["text"].tolist(), rows["lang"].tolist()


def identify(docs: DataFrame, labelled: DataFrame, each: int = SAMPLE) -> DataFrame:
    """All columns of `docs`, then lang_pred, score and lang_words (columns of these names are replaced).

    docs: text; only the text is looked at. labelled: doc_id, text and lang, with a few dozen languages
    at most; see `sampled` for the part that the model learns from. lang_pred is the language with the
    most expected words, score its share of them, and lang_words maps every language to its expected
    number of words. Null texts and texts without a letter are `und` with score 0, as is everything if
    nothing is labelled.
    """
    use_small_batches(docs.sparkSession)
    texts, languages = sampled(labelled, each)
    model = fit(texts, languages) if texts else None
    shared = docs.sparkSession.sparkContext.broadcast(model and (model.labels, model.weights.astype(np.float32), model.transition, model.start))
    docs = docs.drop("lang_pred", "score", "lang_words")

    # Only texts go to Python and only results come back; other columns stay with the executor.
    @F.arrow_udf(LABELS)
    def label(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        reader = TextReader(lower=True)
        trained = shared.value and Model(*shared.value)
        for texts in columns:
            # Results leave block by block, so a task never holds those of a whole batch.
            for block in reader.blocks(texts, BLOCK_BYTES) if trained else ():
                sizes = np.diff(block.firsts)
                unique, at, inverse = np.unique(reader.words(block), return_index=True, return_inverse=True)
                p = marginals(trained.scores(*word_features(block, at))[inverse].astype(float), sizes, trained.transition, trained.start)
                total = np.zeros((len(p) + 1, len(trained.labels)))
                np.cumsum(p, axis=0, out=total[1:])
                expected = total[block.firsts[1:]] - total[block.firsts[:-1]]
                yield found([trained.labels[i] for i in expected.argmax(axis=1)],
                            expected.max(axis=1) / np.maximum(sizes, 1), [list(zip(trained.labels, e)) for e in expected.tolist()])
            if not trained:
                yield found([UNKNOWN] * len(texts), [0.0] * len(texts), [[]] * len(texts))

    def found(names, scores, words):
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(words, pa.map_(pa.string(), pa.float64()))],
            names=["lang_pred", "score", "lang_words"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    # Not deterministic as far as Spark is told, so that a filter on the result doesn't label texts twice.
    return docs.withColumn("__found", label.asNondeterministic()("text")).select(
        *[f"`{c}`" for c in docs.columns],
        F.when(has_letter, F.col("__found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(has_letter, F.least("__found.score", F.lit(1.0))).otherwise(0.0).alias("score"),
        F.col("__found.lang_words").alias("lang_words"))


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: crc32 of its id as text, modulo `folds`."""
    return F.crc32(doc_id.cast("string")) % folds
