"""The corpus pipeline on a small table of texts made up for the test."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from aqpanel.llm.storage import stored

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {"en": ("the", "ing", "ow", "sh", "er"), "fr": ("eau", "que", "le", "ri", "on")}


def corpus():
    rng = random.Random(12)

    def text(lang, n):
        return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))

    rows = [(i, text(lang := ("en", "fr")[i % 2], rng.randint(30, 90)), lang if i % 5 else None, ("a", "b", None)[i % 3], None) for i in range(120)]
    same_id = [(7000, text("en", 50), "en", "a", 1) for _ in range(4)]
    no_id = [(None, text("fr", 50), None, None, None) for _ in range(4)]
    copies = [(8000 + i, rows[10][1] + " extra" * (i % 2), "en", "b", None) for i in range(20)]
    secret = [(9000, text("en", 60) + " password=made-up-123", "en", "a", None)]
    empty = [(9001, None, None, None, None), (9002, "", "en", "a", 0), (9003, "12 34 !", "en", "a", 7)]
    return rows, same_id, no_id, copies, secret, empty


def test_every_stage_keeps_what_it_should(spark):
    rows, same_id, no_id, copies, secret, empty = corpus()
    docs = spark.createDataFrame(rows + same_id + no_id + copies + secret + empty, SCHEMA).repartition(4)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "pipeline_test")
        kept[name] = docs.collect()
        if name != "sequence packing":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    texts = lambda name: Counter(r.text for r in kept[name])
    assert texts("language identification") == Counter(r[1] for r in rows + same_id + no_id + copies + secret)
    assert all(r.lang for r in kept["language identification"])
    # One of each group stays; texts that share an id or have none are different documents.
    one_each = texts("near-duplicate removal")
    assert one_each == Counter(r[1] for r in rows + same_id + no_id + secret)
    clean = texts("secret removal")
    assert len(clean - one_each) == 1 and "[secret]" in (clean - one_each).popitem()[0]
    mixed = texts("source mixing")
    assert set(mixed) <= set(clean) and max(mixed.values()) <= 2 and sum(mixed.values()) > len(clean)
    packed = kept["sequence packing"]
    used = Counter()
    for r in packed:
        used[r.sequence_id] += r.length
    assert len({(r.sequence_id, r.offset) for r in packed}) == len(packed) >= sum(mixed.values()) and max(used.values()) <= 1024


def test_nothing_in_nothing_out(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "pipeline_test")
        assert docs.count() == 0
