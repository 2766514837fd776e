"""Importance resampling against a plain version, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from aqpanel.llm.importance import ranked, resample
from tests.llm.brute import lower_ascii

SCHEMA = "doc_id long, text string, weight string, segment string"


def buckets(text):
    w = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))
    return w, [zlib.crc32(" ".join(w[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(w) - n + 1)]


def expected(docs, target, percent, least):
    s, t = Counter(), Counter()
    for d in docs:
        s.update(buckets(d[1])[1])
    for text in target:
        t.update(buckets(text)[1])
    S, T = sum(s.values()), sum(t.values())
    out = []
    for doc_id, text, *_ in docs:
        words, found = buckets(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (S + 10_000) / ((s[b] + 1) * (T + 10_000)))) for b in found)
        h = int(hashlib.sha256(f"42:{'null' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        out.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + .5) / 4294967296))), len(words) >= least])
    order = sorted((r for r in out if r[4]), key=lambda r: (-r[3], math.inf if r[0] is None else r[0]))
    return Counter(tuple(r[:4]) for r in out), [r[:4] for r in order[:percent * len(order) // 100]]


def test_draw_equals_the_plain_version(spark):
    rng = random.Random(3)
    words = ["alpha", "Beta", "été", "ÉTÉ", "x1", "two-part", "q" * 127, "w" * 300, "日本", "a_b", "9"]
    text = lambda: rng.choice((" ", ", ", "\n")).join(rng.choices(words, k=rng.randint(0, 60)))
    docs = [(i, text(), "clash", "clash") for i in range(700)] + [(None, text(), None, None), (5, "", None, None), (6, None, None, None)]
    docs += [(9, docs[9][1], None, None)] * 3 + [(9000, "beta alpha " * 40_000, None, None)]
    target = ["alpha beta x1 " * 30, None, "w" * 300 + " 9"]
    for segment_rows in (40, 10**6):
        got = resample(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame([(t,) for t in target], "text string"),
                       20, 10, segment_rows=segment_rows).collect()
        rows, drawn = expected(docs, target, 20, 10)
        assert Counter((r.doc_id, r.n_features, r.weight, r.score) for r in got) == rows
        found = sorted((r for r in got if r.rank), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == list(range(1, len(drawn) + 1))
        assert [[r.doc_id, r.n_features, r.weight, r.score] for r in found] == drawn


@pytest.mark.parametrize("draw", (0, 1, 999, 3000))
def test_one_score_for_nearly_all_rows_is_ranked_by_id(spark, draw):
    rows = spark.range(3000).selectExpr("id AS doc_id", "IF(id % 100 = 0, id, -5) AS score").repartition(7)
    got = {r.doc_id: r["rank"] for r in ranked(rows, draw, 100).collect()}
    order = sorted(range(3000), key=lambda i: (-(i if i % 100 == 0 else -5), i))
    assert got == {i: k if k <= draw else None for k, i in enumerate(order, 1)}


def test_nothing_to_draw(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resample(none, none, 5, 20).count() == 0
    assert [r["rank"] for r in resample(spark.createDataFrame([(1, "a b", None, None)], SCHEMA), none, 5, 20).collect()] == [None]
