"""Scoring texts with a log-bilinear neural language model and with unigram counts.

The model works in two steps. It first predicts a word's unit from the units of the two words before it:
the most frequent words are units of their own, all others are in classes by their last letters. The word
within its class is then predicted from the nearest of the two that has its own unit. Each word that tasks
hold has its own embedding for that; rarer ones have their smoothed share of the class's counts. So the number of
words told apart by context grows with the corpus, up to HELD_WORDS. The embeddings of units are trained with noise-contrastive estimation: every task
learns from its own part of the corpus, and the parts' parameters are averaged, weighted by words.
As the two context words add up in the exponent, one matrix product normalises all contexts at once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored, use_small_batches
from aqpanel.llm.words import Block, TextReader, mix

UNITS = 1024
CLASSES = 64
WIDTH = 24
NOISE = 64
BATCH = 8192
ROUNDS = 2
RATE = 0.15
# Newton steps for words' embeddings, and the weight, in occurrences, that pulls these towards zero.
WORD_STEPS = 4
WORD_PRIOR = 4.0
# Words times contexts whose probabilities are held at once.
BLOCK_CELLS = 1 << 20
# Words whose counts and embeddings every task holds; the counts of others are joined.
HELD_WORDS = 1 << 18
# Unigram counts are smoothed by so much.
SMOOTHING = 0.1
END = 0


def word_classes(block: Block) -> np.ndarray:
    last = block.data[block.ends - 1].astype(np.uint64)
    before = np.where(block.ends - block.starts > 1, block.data[np.maximum(block.ends - 2, 0)], 0).astype(np.uint64)
    return (mix(last * np.uint64(256) + before) % np.uint64(CLASSES)).astype(np.int64)


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, class, n) over all texts; word is a hash, END the end of each text."""

    def count(batches):
        reader = TextReader(lower=True)
        for batch in batches:
            words, kinds, n = [np.array([END], np.uint64)], [np.zeros(1, np.int64)], [np.array([len(batch)])]
            for block in reader.blocks(batch.column(0)):
                unique, at, times = np.unique(reader.words(block), return_index=True, return_counts=True)
                words, kinds, n = [*words, unique], [*kinds, word_classes(block)[at]], [*n, times]
            unique, at, inverse = np.unique(np.concatenate(words), return_index=True, return_inverse=True)
            yield pa.RecordBatch.from_arrays([
                pa.array(unique.view(np.int64)), pa.array(np.concatenate(kinds)[at]),
                pa.array(np.bincount(inverse, np.concatenate(n)).astype(np.int64))], names=["word", "class", "n"])

    return docs.select("text").mapInArrow(count, "word long, class long, n long").groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """Sorted words with their counts and units, and the log10 size of each class of other words."""

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    units: np.ndarray
    class_sizes: np.ndarray
    unit_counts: np.ndarray

    def sequence(self, reader: TextReader, block: Block):
        """Per token, ends included: its unit, its place among the held words (-1 if not held), its text and its hash."""
        hashes, own = reader.words(block), word_classes(block)
        unique, inverse = np.unique(hashes, return_inverse=True)
        at = np.minimum(np.searchsorted(self.words, unique), len(self.words) - 1)
        held = self.words[at] == unique
        places, units = np.where(held, at, -1)[inverse], np.where(held, self.units[at], -1)[inverse]
        units = np.where(units < 0, UNITS - CLASSES + own, units)
        ends, end = block.firsts[1:], np.searchsorted(self.words, END)
        text = np.insert(block.word_rows(), ends, np.arange(len(block)))
        return np.insert(units, ends, 0), np.insert(places, ends, end), text, np.insert(hashes, ends, END)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """The HELD_WORDS most frequent words at most (words as frequent as the next one are left out)."""
    left, least = HELD_WORDS, 1
    for r in counts.where(f"word != {END}").groupBy("n").agg(F.count("*").alias("words")).orderBy(F.desc("n")).toLocalIterator():
        left -= r.words
        if left <= 0:
            least = r.n + 1
            break
    held = counts.where((F.col("n") >= least) | (F.col("word") == END)).toArrow().to_pandas().sort_values(["n", "word"], ascending=[False, True])
    if END not in set(held["word"]):
        held.loc[len(held)] = {"word": END, "class": 0, "n": 0}
    units = np.full(len(held), -1)
    units[np.flatnonzero(held["word"] != END)[:UNITS - CLASSES - 1]] = np.arange(1, UNITS - CLASSES)[:len(held) - 1]
    units[held["word"] == END] = 0
    words, n, own = held["word"].to_numpy(np.int64).view(np.uint64), held["n"].to_numpy(np.int64), units >= 0
    sizes = np.zeros((2, CLASSES))
    for r in counts.where(f"word != {END}").groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("words")).collect():
        sizes[:, r["class"]] = r.n, r.words
    top = own & (held["word"].to_numpy() != END)
    sizes -= np.stack([np.bincount(held["class"].to_numpy(np.int64)[top], w, CLASSES) for w in (n[top], np.ones(top.sum()))])
    unit_counts = np.zeros(UNITS)
    unit_counts[units[own]] = n[own]
    unit_counts[-CLASSES:] = sizes[0]
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], held["class"].to_numpy(np.int64)[order], units[order], np.log10(sizes[0] + SMOOTHING * (sizes[1] + 1)), unit_counts)


def contexts_of(units: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The units one and two places before each token; before a text stand ends."""
    one, two = np.zeros_like(units), np.zeros_like(units)
    one[1:] = np.where(text[1:] == text[:-1], units[:-1], 0)
    two[2:] = np.where(text[2:] == text[:-2], units[:-2], 0)
    return one, two


SHAPES = {"inputs": (UNITS, WIDTH), "outputs": (UNITS, WIDTH), "near": (WIDTH, WIDTH), "far": (WIDTH, WIDTH), "bias": (UNITS,)}


def unpacked(flat: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.cumsum([0, *(int(np.prod(s)) for s in SHAPES.values())])
    return {k: flat[a:b].reshape(s) for (k, s), a, b in zip(SHAPES.items(), sizes, sizes[1:])}


def first_parameters(unit_counts: np.ndarray) -> np.ndarray:
    rng = np.random.default_rng(3)
    share = (unit_counts + 1) / (unit_counts + 1).sum()
    parts = {k: rng.normal(0, 0.1, s) for k, s in SHAPES.items()} | {"near": np.eye(WIDTH), "far": np.eye(WIDTH) * 0.5, "bias": np.log(share)}
    return np.concatenate([parts[k].ravel() for k in SHAPES])


class Trainer:
    """Stochastic steps of noise-contrastive estimation with step sizes per parameter."""

    def __init__(self, flat: np.ndarray, unit_counts: np.ndarray, seed: int):
        self.flat = flat.astype(np.float32).copy()
        self.p = unpacked(self.flat)
        self.squares = {k: np.full(s, 1e-6, np.float32) for k, s in SHAPES.items()}
        noise = (unit_counts + 1) / (unit_counts + 1).sum()
        self.log_noise, self.cumulative = np.log(NOISE * noise).astype(np.float32), np.cumsum(noise)
        self.rng = np.random.default_rng(seed)

    def step(self, one: np.ndarray, two: np.ndarray, target: np.ndarray) -> None:
        """Tell each target from NOISE units drawn by frequency, the same for the whole batch."""
        p = self.p
        drawn = np.minimum(np.searchsorted(self.cumulative, self.rng.random(NOISE)), UNITS - 1)
        a, b, q = p["inputs"][one], p["inputs"][two], p["outputs"][target]
        context = a @ p["near"] + b @ p["far"]
        true = 1 / (1 + np.exp(np.clip((context * q).sum(axis=1) + p["bias"][target] - self.log_noise[target], -30, 30)))
        false = -1 / (1 + np.exp(np.clip(self.log_noise[drawn] - context @ p["outputs"][drawn].T - p["bias"][drawn], -30, 30)))
        back = true[:, None] * q + false @ p["outputs"][drawn]
        spread = lambda at, rows: np.stack([np.bincount(at, rows[:, j], UNITS) for j in range(WIDTH)], axis=1)
        outputs = spread(target, true[:, None] * context)
        np.add.at(outputs, drawn, false.T @ context)
        bias = np.bincount(target, true, UNITS)
        np.add.at(bias, drawn, false.sum(axis=0))
        gradients = {"inputs": spread(one, back @ p["near"].T) + spread(two, back @ p["far"].T), "outputs": outputs,
                     "near": a.T @ back, "far": b.T @ back, "bias": bias}
        for k, g in gradients.items():
            g = (g / len(target)).astype(np.float32)
            self.squares[k] += g * g
            p[k] += (RATE * g / np.sqrt(self.squares[k])).astype(np.float32)


def trained(docs: DataFrame, known: Vocabulary) -> np.ndarray:
    """Parameters learned from all texts: each round takes its share of them, chosen by a hash."""
    context = docs.sparkSession.sparkContext
    vocabulary_, flat = context.broadcast(known), first_parameters(known.unit_counts)
    for turn in range(ROUNDS):
        start = context.broadcast(flat)

        def learn(batches, start=start):
            reader, trainer, seen = TextReader(lower=True), None, 0
            for batch in batches:
                for block in reader.blocks(batch.column(0)):
                    trainer = trainer or Trainer(start.value, vocabulary_.value.unit_counts, TaskContext.get().partitionId())
                    units, _, text, _ = vocabulary_.value.sequence(reader, block)
                    one, two = contexts_of(units, text)
                    order = trainer.rng.permutation(len(units))
                    for part in np.array_split(order, len(order) // BATCH + 1):
                        trainer.step(one[part], two[part], units[part])
                    seen += len(units)
            if seen:
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(len(trainer.flat))), pa.array(trainer.flat.astype(float) * seen), pa.array(np.full(len(trainer.flat), seen))],
                    names=["place", "value", "weight"])

        part = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        mean = (part.mapInArrow(learn, "place long, value double, weight long").groupBy("place")
                .agg((F.sum("value") / F.sum("weight")).alias("value")).toPandas())
        if len(mean):
            flat = np.zeros(len(flat))
            flat[mean["place"]] = mean["value"]
    return flat


def unit_tables(flat: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """near[a, t] + far[b, t] - norm[a, b] is the natural log-probability of t after b, a."""
    p = unpacked(flat.astype(np.float64))
    near = p["inputs"] @ p["near"] @ p["outputs"].T + p["bias"]
    far = p["inputs"] @ p["far"] @ p["outputs"].T
    norm = np.log(np.exp(near) @ np.exp(far).T)
    return near.astype(np.float32), far.astype(np.float32), norm.astype(np.float32)


def nearest_known(one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """The unit before each token, or the one before that if only it belongs to a single word."""
    return np.where((one >= UNITS - CLASSES) & (two < UNITS - CLASSES), two, one)


@dataclass
class WithinClasses:
    """base[w] + contexts[u] @ vectors[w] - norms[class of w, u] is the natural log-probability of w among its class's held words."""

    contexts: np.ndarray
    base: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray


def fit_class(pairs: pa.Table, contexts: np.ndarray) -> pa.Table:
    """Embeddings of one class's words by noise-contrastive estimation, from how often each follows which unit.

    The units' vectors are given, and noise words are not drawn: each counts by its share. So every word's loss is
    convex, and a few Newton steps lead to its minimum.
    """
    pair, times = pairs["pair"].to_numpy(), pairs["n"].to_numpy().astype(np.float32)
    order = np.argsort(pair)
    pair, times = pair[order], times[order]
    words, firsts, target = np.unique(pair // UNITS, return_index=True, return_inverse=True)
    before, counts = pair % UNITS, np.bincount(target, times)
    share, seen = (counts + SMOOTHING) / (counts + SMOOTHING).sum(), np.bincount(before, times, UNITS)
    middle = seen @ contexts / seen.sum()
    # One scale for all directions: those in which units differ most, such as their language, are learned first.
    scale = np.sqrt(WIDTH / max(1e-6, seen @ ((contexts - middle) ** 2).sum(axis=1) / seen.sum()))
    # The last direction is the same for all units: how frequent the word is.
    near = np.column_stack([(contexts - middle) * scale, np.ones(UNITS)]).astype(np.float32)
    width = WIDTH + 1
    vectors, expected = np.zeros((len(words), width), np.float32), (NOISE * share).astype(np.float32)[:, None]
    # A block of contexts at a time, so that large classes need no more memory.
    blocks = np.array_split(np.flatnonzero(seen), max(1, len(words) * UNITS // BLOCK_CELLS))
    squares = (near[:, :, None] * near[:, None, :]).reshape(UNITS, -1)
    for _ in range(WORD_STEPS):
        true = times / (1 + np.exp(np.minimum((near[before] * vectors[target]).sum(axis=1), 30)) / NOISE)
        gradient = np.add.reduceat(near[before] * true[:, None], firsts, axis=0) - WORD_PRIOR * vectors
        bend = np.tile((WORD_PRIOR * np.eye(width, dtype=np.float32)).ravel(), (len(words), 1))
        for part in blocks:
            false = expected * seen[part].astype(np.float32) / (1 + NOISE * np.exp(np.minimum(-vectors @ near[part].T, 30)))
            gradient -= false @ near[part]
            bend += false @ squares[part]
        step = np.linalg.solve(bend.reshape(-1, width, width), gradient[:, :, None])[:, :, 0]
        # No step changes a word's log-odds by more than 1.5 in any context.
        change = np.max([np.abs(step @ near[part].T).max(axis=1) for part in blocks], axis=0)
        vectors += step * np.minimum(1, 1.5 / np.maximum(change, 1e-6))[:, None].astype(np.float32)
    base, vectors = np.log(share) + vectors[:, -1], vectors[:, :-1] * np.float32(scale)
    base -= vectors @ middle
    norms = [np.log(np.exp(part @ vectors.T + base).sum(axis=1)) for part in np.array_split(contexts, max(1, len(words) * UNITS // BLOCK_CELLS))]
    return pa.table({"class": pairs["class"][:1], "words": [words], "base": [base], "vectors": [vectors.ravel().astype(float)], "norms": [np.concatenate(norms).astype(float)]})


def within_classes(docs: DataFrame, known: Vocabulary, flat: np.ndarray) -> WithinClasses:
    """Learns every held word's embedding, one task for each class.

    The pairs of words and units before them are counted over all texts first. There are at most
    HELD_WORDS * UNITS different ones, so what a class's task gets does not grow with the corpus without end.
    """
    p = unpacked(flat)
    contexts, vocabulary_ = (p["inputs"] @ p["near"]).astype(np.float32), docs.sparkSession.sparkContext.broadcast(known)

    def count(batches):
        reader, known = TextReader(lower=True), vocabulary_.value
        for batch in batches:
            pairs = [np.zeros(0, np.int64)]
            for block in reader.blocks(batch.column(0)):
                units, places, text, _ = known.sequence(reader, block)
                classed = (units >= UNITS - CLASSES) & (places >= 0)
                pairs.append(places[classed] * UNITS + nearest_known(*contexts_of(units, text))[classed])
            pair, n = np.unique(np.concatenate(pairs), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(known.classes[pair // UNITS]), pa.array(pair), pa.array(n)], names=["class", "pair", "n"])

    pairs = docs.select("text").mapInArrow(count, "class long, pair long, n long").groupBy("class", "pair").agg(F.sum("n").alias("n"))
    fitted = pairs.groupBy("class").applyInArrow(
        lambda table: fit_class(table, contexts), "class long, words array<long>, base array<double>, vectors array<double>, norms array<double>")
    model = WithinClasses(contexts, np.zeros(len(known.words), np.float32), np.zeros((len(known.words), WIDTH), np.float32), np.zeros((CLASSES, UNITS), np.float32))
    for batch in fitted.toArrow().to_batches():
        for i, kind in enumerate(batch["class"].to_pylist()):
            base, vectors, norms = (batch[name][i].values.to_numpy() for name in ("base", "vectors", "norms"))
            words = batch["words"][i].values.to_numpy()
            model.base[words], model.vectors[words], model.norms[kind] = base, vectors.reshape(-1, WIDTH), norms
    return model


SCORES = "row long, doc_id long, n_tokens long, n_known long, counted double, base double, score double, others array<long>"


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Log10 probabilities of whole texts.

    docs: doc_id (integer) and text; training: the same columns, the corpus to learn from. Other columns
    are ignored. A-Z count as a-z. A text's tokens are its words and one end; null counts as empty, which
    is the end alone. If there is nothing to learn from, every token counts as unseen.

    Returns one row per row of docs: doc_id, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (smoothed unigram counts) and score (the neural model).
    """
    use_small_batches(docs.sparkSession)
    counts = stored(word_counts(training), "word_counts")
    tokens, distinct = counts.where("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    known = vocabulary(counts)
    flat = trained(training, known)
    tables, within = unit_tables(flat), within_classes(training, known, flat)
    context = docs.sparkSession.sparkContext
    shared, base_size = context.broadcast((known, tables, within)), float(np.log10(tokens + SMOOTHING * (distinct + 1)))

    def score(batches):
        known, (near, far, norm), within = shared.value
        reader, row = TextReader(lower=True), TaskContext.get().partitionId() << 40
        own_class = known.units < 0
        # Log10 share of each class that its held words have together.
        held_share = np.log10(np.maximum(np.bincount(known.classes[own_class], known.counts[own_class] + SMOOTHING, CLASSES), SMOOTHING)) - known.class_sizes
        for batch in batches:
            ids = batch.column("doc_id").cast(pa.int64())
            for block in reader.blocks(batch.column("text")):
                n = len(block)
                units, places, text, hashes = known.sequence(reader, block)
                held = np.where(places >= 0, known.counts[places], -1)
                one, two = contexts_of(units, text)
                model = (near[one, units] + far[two, units] - norm[one, two]) / np.log(10)
                share = np.where(held >= 0, np.log10(np.maximum(held, 0) + SMOOTHING), 0)
                classed, other = units >= UNITS - CLASSES, held < 0
                model[other] -= known.class_sizes[units[other] - (UNITS - CLASSES)]
                word, kind, before = places[classed & ~other], units[classed & ~other] - (UNITS - CLASSES), nearest_known(one, two)[classed & ~other]
                chosen = within.base[word] + (within.contexts[before] * within.vectors[word]).sum(axis=1) - within.norms[kind, before]
                model[classed & ~other] += held_share[kind] + chosen / np.log(10)
                size = np.bincount(text, minlength=n)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.arange(row, row + n)), ids.slice(block.first, n), pa.array(size), pa.array(np.bincount(text[held > 0], minlength=n)),
                    pa.array(np.bincount(text, share, n)), pa.array(-base_size * size), pa.array(np.bincount(text, model, n)),
                    pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(np.bincount(text[other], minlength=n))), pa.int32()), pa.array(hashes[other].view(np.int64)))],
                    names=["row", "doc_id", "n_tokens", "n_known", "counted", "base", "score", "others"])
                row += n

    first = stored(docs.select("doc_id", "text").mapInArrow(score, SCORES), "text_scores")
    # Words too rare to be held by every task get their counts here.
    others = first.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word", "left")
    n = F.coalesce("n", F.lit(0))
    others = others.groupBy("row").agg(F.sum(F.log10(n + SMOOTHING)).alias("more"), F.sum((n > 0).cast("long")).alias("more_known"))
    more = F.coalesce("more", F.lit(0.0))
    return first.drop("others").join(others, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"), F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("base") + F.col("counted") + more).alias("base_score"), (F.col("score") + more).alias("score"))
