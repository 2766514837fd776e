"""Finding credentials in texts with regular expressions behind a trigram index.

Each rule's expression says which three-character sequences a match must contain: an and/or query
over trigrams. Every block of texts gets an inverted index of the trigrams that the queries name;
intersecting their postings leaves few texts for a rule to be verified on. A rule whose matches
need not contain any fixed trigram is run on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from aqpanel.llm.words import TextReader

# Literal sequences with more alternatives than this are cut into shorter ones.
ALTERNATIVES = 64
ANY = "any text"


@dataclass(frozen=True)
class Rule:
    """A match counts if `group` has at least `least` characters; the span is the whole match."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    ignore_case: bool = False

    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]+", 24),
    Rule("github", r"gh[opsur]_[A-Za-z0-9]+", 40),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]+", 24),
    Rule("google", r"AIza[A-Za-z0-9_-]+", 39),
    Rule("stripe", r"[rs]k_live_[A-Za-z0-9]+", 24),
    # It starts where a token starts; otherwise every part of a long run would be tried in turn.
    Rule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 40),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*"),
)


def _literals(items) -> set[str] | None:
    """All strings that a sequence of parsed items can match, in lower case, if they are few."""
    found = {""}
    for kind, arg in items:
        if kind is op.LITERAL:
            new = {chr(arg).lower()} if arg < 128 else None
        elif kind is op.IN:
            new = {chr(a).lower() for k, a in arg if k is op.LITERAL and a < 128} if all(k is op.LITERAL and a < 128 for k, a in arg) else None
        elif kind is op.SUBPATTERN:
            new = _literals(arg[3])
        elif kind is op.BRANCH:
            each = [_literals(x) for x in arg[1]]
            new = None if None in each else set().union(*each)
        elif kind is op.MAX_REPEAT and arg[1] == 1:
            once = _literals(arg[2])
            new = None if once is None else once | ({""} if arg[0] == 0 else set())
        else:
            new = None
        if new is None or len(found) * len(new) > ALTERNATIVES:
            return None
        found = {a + b for a in found for b in new}
    return found


def _contains(strings: set[str]):
    """The query that one of `strings` occurs."""
    if min(map(len, strings)) < 3:
        return ANY
    return ("or", [("and", sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)])


def trigram_query(items):
    """The trigrams that every match contains: a trigram, ('and' | 'or', queries), or ANY."""
    parts, run = [], {""}
    for item in items:
        kind, arg = item
        new = _literals([item])
        if new is not None and len(run) * len(new) <= ALTERNATIVES:
            run = {a + b for a in run for b in new}
            continue
        parts.append(_contains(run))
        run = new or {""}
        if kind is op.SUBPATTERN:
            parts.append(trigram_query(arg[3]))
        elif kind is op.BRANCH:
            each = [trigram_query(x) for x in arg[1]]
            parts.append(ANY if ANY in each else ("or", each))
        elif kind is op.MAX_REPEAT and arg[0] > 0:
            parts.append(trigram_query(arg[2]))
    parts = [p for p in [*parts, _contains(run)] if p != ANY]
    return ("and", parts) if parts else ANY


def _trigrams(query) -> set[str]:
    return set() if query == ANY else {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


class TrigramIndex:
    """Postings of the trigrams that some queries name, over one block of lower-cased texts."""

    def __init__(self, queries):
        names = sorted(set().union(*map(_trigrams, queries)))
        self.number = {t: i for i, t in enumerate(names)}
        self.numbers = np.zeros(1 << 24, dtype=np.uint16)
        for t, i in self.number.items():
            self.numbers[int.from_bytes(t.encode(), "big")] = i + 1

    def read(self, data: np.ndarray, offsets: np.ndarray) -> None:
        d = data.astype(np.uint32)
        found = self.numbers[(d[:-2] << 16) | (d[1:-1] << 8) | d[2:]] if len(d) > 2 else np.zeros(0, np.uint16)
        at = np.flatnonzero(found)
        text = np.searchsorted(offsets, at, side="right") - 1
        inside = at + 3 <= offsets[text + 1]
        self.postings = np.zeros((len(self.number), len(offsets) - 1), dtype=bool)
        self.postings[found[at[inside]].astype(np.int64) - 1, text[inside]] = True

    def search(self, query) -> np.ndarray:
        """Which texts satisfy the query."""
        if query == ANY:
            return np.ones(self.postings.shape[1], dtype=bool)
        if isinstance(query, str):
            return self.postings[self.number[query]]
        each = [self.search(q) for q in query[1]]
        return np.logical_and.reduce(each) if query[0] == "and" else np.logical_or.reduce(each)


SPANS = T.StructField("secrets", T.ArrayType(T.StructType().add("kind", "string").add("start", "long").add("end", "long")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """All columns of `docs` (a column named secrets is replaced), then secrets: the spans found.

    docs: text; other columns pass through. Each rule's matches are leftmost and don't overlap each
    other; those of different rules may. Spans count code points, the end excluded, and are sorted by
    start, then by the rules' order. Null and empty texts have no secrets.
    """

    def scan(batches):
        reader, compiled = TextReader(lower=True), [r.regex() for r in rules]
        queries = [trigram_query(parser.parse(r.pattern)) for r in rules]
        index = TrigramIndex(queries)
        for batch in batches:
            texts, found = batch.column("text"), []
            for block in reader.blocks(texts):
                index.read(block.data, block.offsets)
                hits = np.stack([index.search(q) for q in queries])
                for i in range(len(block)):
                    wanted = np.flatnonzero(hits[:, i])
                    text = texts[block.first + i].as_py() if len(wanted) else None
                    spans = [(m.start(), k, m.end()) for k in wanted.tolist() for m in compiled[k].finditer(text or "")
                             if m.end(rules[k].group) - m.start(rules[k].group) >= rules[k].least]
                    found.append([{"kind": rules[k].kind, "start": a, "end": b} for a, k, b in sorted(spans)])
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, kind)], names=[*batch.schema.names, "secrets"])

    docs = docs.drop("secrets")
    return docs.mapInArrow(scan, T.StructType([*docs.schema.fields, SPANS]))


def redact(docs: DataFrame, mask: str = "[secret]", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """`docs` with every secret in text replaced by `mask`; spans that overlap are masked as one."""

    def cut(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for i, spans in enumerate(batch.column("secrets").to_pylist()):
                if spans:
                    out, at = [], 0
                    for s in spans:
                        if s["start"] >= at:
                            out += [texts[i][at:s["start"]], mask]
                        at = max(at, s["end"])
                    texts[i] = "".join(out) + texts[i][at:]
            columns = {n: batch.column(n) for n in batch.schema.names if n != "secrets"} | {"text": pa.array(texts, pa.string())}
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    found = find_secrets(docs, rules)
    return found.mapInArrow(cut, found.drop("secrets").schema)
