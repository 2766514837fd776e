"""Source mixing and shard placement on small made-up tables."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from aqpanel.llm.mixing import mix_sources, take_copies
from aqpanel.llm.sharding import lookup_table, place

SCHEMA = "doc_id long, text string, source string, copies string"


def expected_targets(sizes: dict, weights, percent, most) -> dict:
    """Share out by weight, cap, and share the excess again, until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    total, capped = sum(sizes.values()) * percent / 100, {}
    while True:
        free = [s for s in order if s not in capped]
        level = (total - sum(capped.values())) / sum(weight[s] for s in free) if free else 0
        over = [s for s in free if level * weight[s] > most * sizes[s]]
        if not over:
            return capped | {s: level * weight[s] for s in free}
        capped |= {s: most * sizes[s] for s in over}


def test_targets_and_copies(spark):
    rows, n = [], 0
    for source, docs in (("b", 400), ("a", 3000), ("é", 50), (None, 900), ("", 10), ("z", 1)):
        for _ in range(docs):
            n += 1
            rows.append((n, "one  two\nthree" if n % 3 else "x" if n % 2 else None, source, "clash"))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    got = mix_sources(docs).collect()
    assert len(got) == len(rows)
    sizes = defaultdict(int)
    for r in rows:
        sizes[r[2]] += len((r[1] or "").split())
    want, taken = expected_targets(sizes, (3, 1, 2), 150, 2), Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r.size
    for source, words in taken.items():
        assert abs(words - want[source]) <= 0.1 * want[source] + 12
    assert {(r.doc_id, r.copies) for r in mix_sources(docs.repartition(2)).collect()} == {(r.doc_id, r.copies) for r in got}
    mix = take_copies(docs)
    assert mix.columns == docs.columns
    assert Counter(r.doc_id for r in mix.collect()) == Counter({r.doc_id: r.copies for r in got if r.copies})


def test_mixing_nothing(spark):
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
    only_null = mix_sources(spark.createDataFrame([(1, None, None, None)], SCHEMA)).collect()
    assert [(r.size, r.target, r.copies) for r in only_null] == [(0, 0.0, 0)]


def test_lookup_table_is_fair_and_stable():
    shards = {"a": 1, "b": 1, "c": 2, "d": 1}
    table = lookup_table(shards, 1009)
    n = Counter(table)
    assert all(abs(n[s] - 1009 * w / 5) <= w + 1 for s, w in shards.items())
    less = lookup_table({s: w for s, w in shards.items() if s != "d"}, 1009)
    moved = sum(x != y for x, y in zip(table, less))
    assert n["d"] <= moved <= 2 * n["d"]
    for wrong in ({}, {"a": 0}, {"a": 2000}):
        with pytest.raises(ValueError):
            lookup_table(wrong, 1009)
    with pytest.raises(ValueError):
        lookup_table(shards, 1000)


def test_every_row_has_a_shard(spark):
    docs = spark.createDataFrame([(i, None, None, None) for i in range(3000)] + [(None, "x", "s", "c"), (7, "y", None, None)], SCHEMA)
    got = place(docs, {"x": 1, "y": 3}).collect()
    assert len(got) == 3002 and all(r.shard in ("x", "y") for r in got)
    assert len({r.shard for r in got if r.doc_id == 7}) == 1
    assert 0.2 < sum(r.shard == "x" for r in got) / 3002 < 0.3
    assert place(docs.limit(0), {"x": 1}).count() == 0
