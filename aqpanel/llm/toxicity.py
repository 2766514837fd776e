"""Toxicity of documents by abusive terms, misspelled ones included, and the way they are used.

The lexicon is learned from labelled documents: words, and beginnings that many words share, which occur
in toxic documents and next to never in others. It becomes a trie, and the Levenshtein automata of all its
terms are intersected with that trie ahead of time, into one table of states. All words of many texts then
step through the table side by side, and most of them drop out after a few letters.

A term inside quotation marks that open and close within a window of words around it is a quotation, any
other is abuse. Logistic regression on the four counts (abuse or quotation, exact or misspelled) gives the
score.
"""

from __future__ import annotations

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aqpanel.llm.storage import stored, use_small_batches

# At most about so many labelled documents of each kind are learned from.
EXAMPLES = 10_000
# A term is in at least so many toxic documents, and its share among them is at least LIFT times that
# among others.
SUPPORT = 8
LIFT = 30.0
TERMS = 500
SHORTEST, LONGEST = 3, 20
# A beginning gives way to a longer one with nearly all of its occurrences.
SAME = 0.95
# Letters from which on a term may be misspelled by one and by two edits, never in its first letter.
ONE_EDIT, TWO_EDITS = 5, 9
WINDOW = 8
BLOCK_CHARS = 1 << 18
END = "$"
QUOTES = '"“”„‟«»「」'
# Weights before any example speaks: of exact and misspelled abuse, of exact and misspelled quotations.
PRIOR = (2.0, 1.0, 0.3, 0.2)


class TermAutomaton:
    """A table of states that tells words with a term from others, misspelled terms included.

    A term that ends in END is a whole word, any other a beginning of words. A state is a set of
    (trie node, edits so far); `table[state, letter]` is the next one, state 0 has no way on. `verdict`
    is what a word that ends in a state is: 0 no term, 1 a term, 2 a misspelled one.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = []
        self.last: list[bool] = []  # where a term ends
        self.open: list[bool] = []  # where a beginning ends: the rest of the word is free
        self.budget: list[int] = []
        roots = {}
        for term in terms:
            word = term.removesuffix(END)
            edits = (len(word) >= ONE_EDIT) + (len(word) >= TWO_EDITS)
            node = roots.setdefault(edits, None)
            if node is None:
                node = roots[edits] = self._node(edits)
            for letter in word:
                if letter not in self.children[node]:
                    self.children[node][letter] = self._node(edits)
                node = self.children[node][letter]
            self.open[node] |= term == word
            self.last[node] = True
        letters = sorted({c for node in self.children for c in node})
        self.letters = np.zeros(sys.maxunicode + 1, np.uint16)
        self.letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        start = frozenset((node, 0) for node in roots.values())
        states, rows, self.verdict, k = {start: 1} | {frozenset(): 0}, [], [], 0
        known = [frozenset(), start]
        first = set(roots.values())
        while k < len(known):
            row = []
            for letter in (None, *letters):
                after = self._after(known[k], letter, first)
                if after not in states:
                    states[after] = len(known)
                    known.append(after)
                row.append(states[after])
            rows.append(row)
            found = [edits for node, edits in known[k] if self.last[node]]
            self.verdict.append(0 if not found else 1 if min(found) == 0 else 2)
            k += 1
        self.table = np.array(rows, np.int32)
        self.verdict = np.array(self.verdict, np.int8)

    def _node(self, edits: int) -> int:
        self.children.append({})
        self.last.append(False)
        self.open.append(False)
        self.budget.append(edits)
        return len(self.children) - 1

    def _after(self, state: frozenset, letter: str | None, first: set[int]) -> frozenset:
        """The state after one more letter; None is any letter that no term has."""
        best: dict[int, int] = {}
        todo = []
        for node, edits in state:
            if self.open[node]:
                todo.append((node, edits))
            if letter in self.children[node]:
                todo.append((self.children[node][letter], edits))
            if node not in first:
                todo.append((node, edits + 1))
                todo.extend((child, edits + 1) for child in self.children[node].values())
        while todo:
            node, edits = todo.pop()
            if edits > self.budget[node] or best.get(node, 9) <= edits:
                continue
            best[node] = edits
            todo.extend((child, edits + 1) for child in self.children[node].values())
        return frozenset(best.items())

    def judge(self, letters: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The verdict on every word; `letters` holds the texts by the numbers in `self.letters`."""
        out = np.zeros(len(starts), np.int8)
        going, state, k = np.arange(len(starts)), np.ones(len(starts), np.int32), 0
        while len(going):
            state = self.table[state, letters[starts[going] + k]]
            k += 1
            over = ends[going] - starts[going] == k
            out[going[over]] = self.verdict[state[over]]
            stay = ~over & (state > 0)
            going, state = going[stay], state[stay]
        return out


class Reader:
    """Finds words and quotation marks in lower-case texts; learns each new character once per task."""

    def __init__(self):
        self.kinds = np.zeros(sys.maxunicode + 1, np.uint8)  # 0 unknown, 1 letter, 2 other

    def words(self, chars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        seen = self.kinds[chars]
        if not seen.all():
            for code in np.unique(chars[seen == 0]).tolist():
                self.kinds[code] = 1 if unicodedata.category(chr(code))[0] == "L" else 2
            seen = self.kinds[chars]
        edges = np.diff(np.concatenate([[0], (seen == 1).astype(np.int8), [0]]))
        return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def quoted(chars: np.ndarray, starts: np.ndarray, ends: np.ndarray, hits: np.ndarray) -> np.ndarray:
    """Whether each of the words `hits` stands in a quotation of its line, no further than WINDOW words from both marks."""
    marks = np.isin(chars, [ord(c) for c in QUOTES])
    count = np.concatenate([[0], np.cumsum(marks)])
    lines = np.flatnonzero(chars == 10)
    at = np.searchsorted(lines, starts[hits])
    line_start = np.concatenate([[0], lines + 1])[at]
    line_end = np.append(lines, len(chars))[at]
    left = np.maximum(line_start, ends[np.maximum(hits - WINDOW - 1, 0)] * (hits > WINDOW))
    right = np.minimum(line_end, np.append(starts, len(chars))[np.minimum(hits + WINDOW + 1, len(starts))])
    before, after = count[starts[hits]], count[ends[hits]]
    return ((before - count[line_start]) % 2 == 1) & (before > count[left]) & (count[right] > after)


def evidence(texts, automaton: TermAutomaton, reader: Reader) -> np.ndarray:
    """Per text: exact and misspelled abuse, exact and misspelled quotations."""
    out, first = [], 0
    while first < len(texts):
        stop, size = first, 0
        while stop < len(texts) and (stop == first or size + len(texts[stop]) < BLOCK_CHARS):
            size += len(texts[stop])
            stop += 1
        # Line ends between texts keep words and quotations apart.
        block = [text.lower() for text in texts[first:stop]]
        bounds = np.cumsum([len(text) + 1 for text in block])
        chars = np.frombuffer(("\n".join(block) + "\n").encode("utf-32-le", "surrogatepass"), np.uint32)
        starts, ends = reader.words(chars)
        verdict = automaton.judge(automaton.letters[chars], starts, ends)
        hits = np.flatnonzero(verdict)
        kind = 2 * quoted(chars, starts, ends, hits) + verdict[hits] - 1
        text = np.searchsorted(bounds, starts[hits], side="right")
        out.append(np.bincount(4 * text + kind, minlength=4 * len(block)).reshape(-1, 4))
        first = stop
    return np.concatenate(out) if out else np.zeros((0, 4), np.int64)


def _examples(docs: DataFrame, labels: DataFrame, per_kind: int) -> tuple[DataFrame, int, int]:
    """text and toxic of labelled documents, about `per_kind` of each kind at most, and how many there are.

    Which ones is decided by a hash of the id. An id with two different labels counts as toxic.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg((F.max("toxic") > 0).alias("toxic"))
    known = docs.select("doc_id").where("doc_id IS NOT NULL").distinct().join(known, "doc_id")
    n = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic"), per_kind / max(n.get(True, 0), 1)).otherwise(per_kind / max(n.get(False, 0), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30))
    # About 2 * per_kind rows of ids.
    found = stored(docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(chosen), "doc_id"), "labelled_texts")
    kept = {r.toxic: r["count"] for r in found.groupBy("toxic").count().collect()}
    return found, kept.get(True, 0), kept.get(False, 0)


def learn_terms(examples: DataFrame, n_toxic: int, n_clean: int) -> list[str]:
    """Words and beginnings of words that mark toxic documents; see SUPPORT and LIFT.

    A word after one and the same other word counts for one document only: copies of a text add nothing.
    """
    words = F.expr(r"regexp_extract_all(lower(text), '\\p{L}+', 0)")
    beginnings = F.expr(
        f"transform(sequence({SHORTEST}, greatest({SHORTEST}, least(length(word) + 1, {LONGEST}))), n -> left(concat(word, '{END}'), n))")
    long_enough = F.length("word") >= SHORTEST
    clean = stored(examples.where("NOT toxic").select(F.explode(F.array_distinct(words)).alias("word")).where(long_enough)
                   .groupBy("word").count(), "clean_words")
    # What is common in clean documents can't reach the lift, nor can its beginnings. There are at most
    # LIFT times as many such words as a clean document has different ones on average.
    common = clean.where(F.col("count") > n_clean / LIFT).select("word")
    in_toxic = (examples.where("toxic").select("doc_id", words.alias("w"))
                .select("doc_id", F.explode(F.expr("transform(w, (x, i) -> struct(x AS word, if(i > 0, w[i - 1], '') AS before))")).alias("p"))
                .select("doc_id", "p.word", "p.before").where(long_enough).join(F.broadcast(common), "word", "left_anti")
                .groupBy("word", "before").agg(F.min("doc_id").alias("doc_id")).select("word", "doc_id").distinct())
    support = stored(in_toxic.select("doc_id", F.explode(beginnings).alias("term")).groupBy("term")
                     .agg(F.countDistinct("doc_id").alias("support")).where(F.col("support") >= SUPPORT), "term_support")
    in_clean = clean.select("count", F.explode(beginnings).alias("term")).join(support, "term", "left_semi").groupBy("term").agg(F.sum("count").alias("clean"))
    lift = (F.col("support") / max(n_toxic, 1)) / ((F.coalesce("clean", F.lit(0)) + 0.5) / max(n_clean, 1))
    # The strongest beginnings and words; longer forms of one term are among them.
    found = (support.join(in_clean, "term", "left").where(lift >= LIFT).orderBy(F.desc("support"), "term")
             .limit(TERMS * LONGEST).collect())
    contexts = {r.term: r.support for r in found}
    terms: dict[str, None] = {}
    for r in found:
        term = r.term
        if any(term[:n] in contexts for n in range(SHORTEST, len(term))):
            continue  # a shorter beginning stands for it
        while longer := [t for t in contexts if len(t) == len(term) + 1 and t.startswith(term) and contexts[t] >= SAME * contexts[term]]:
            term = max(longer, key=contexts.get)
        terms[term] = None
        if len(terms) == TERMS:
            break
    return list(terms)


def _features(counts: np.ndarray) -> np.ndarray:
    return np.log1p(counts.astype(np.float64))


@dataclass
class ToxicityModel:
    terms: list[str]
    weights: np.ndarray
    bias: float

    def scores(self, counts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(_features(counts) @ self.weights + self.bias)))


def fit_weights(counts: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Logistic regression by Newton's method, drawn towards PRIOR where there are few examples."""
    x = np.column_stack([_features(counts), np.ones(len(counts))])
    prior = np.array([*PRIOR, 0.0])
    pull = np.array([0.1] * 4 + [1e-3])
    w = np.array([*PRIOR, -1.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - toxic) + pull * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(pull), slope)
        w -= np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w[:4], float(w[4])


def learn(docs: DataFrame, labels: DataFrame, per_kind: int = EXAMPLES) -> ToxicityModel:
    """A model from the labelled ones of `docs`; without toxic or without clean examples it knows no terms."""
    use_small_batches(docs.sparkSession)
    examples, n_toxic, n_clean = _examples(docs, labels, per_kind)
    if not n_toxic or not n_clean:
        return ToxicityModel([], np.array(PRIOR), 3.0 if n_toxic else -3.0)
    terms = learn_terms(examples, n_toxic, n_clean)

    def count(batches):
        automaton, reader = TermAutomaton(terms), Reader()
        for batch in batches:
            counts = evidence(batch.column("text").to_pylist(), automaton, reader)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), *map(pa.array, np.minimum(counts, 1 << 30).T.astype(np.int64))], ["toxic", "a", "b", "c", "d"])

    # Equal counts are one row: few, and at most as many as there are examples.
    rows = (examples.select("toxic", "text").mapInArrow(count, "toxic boolean, a long, b long, c long, d long")
            .collect())
    table = np.array([tuple(r) for r in rows], np.int64)
    return ToxicityModel(terms, *fit_weights(table[:, 1:], table[:, 0]))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1), n_terms and n_quoted of every document; a null text counts as empty."""
    use_small_batches(docs.sparkSession)

    def score(batches):
        automaton, reader = TermAutomaton(model.terms), Reader()
        for batch in batches:
            counts = evidence([text or "" for text in batch.column("text").to_pylist()], automaton, reader)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(model.scores(counts)), pa.array(counts[:, :2].sum(axis=1)), pa.array(counts[:, 2:].sum(axis=1))],
                ["doc_id", "score", "n_terms", "n_quoted"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double, n_terms long, n_quoted long")
