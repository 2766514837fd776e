"""Text statistics, quality verdicts and fingerprints on small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from aqpanel.llm.fingerprints import as_text, containment, fingerprint, merged, resemblance
from aqpanel.llm.quality import quality_verdicts, text_statistics
from tests.llm.brute import WORD

SCHEMA = "doc_id long, text string, lang string, source string, kept string"


def expected_counts(text):
    text = text or ""
    w = WORD.findall(text)
    windows = Counter(zip(w, w[1:], w[2:]))
    repeated = {i + k for i in range(len(w) - 2) if windows[w[i], w[i + 1], w[i + 2]] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_statistics_equal_plain_counting(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices(["a", "b ", " ", "\n", "é", "#", "\t", "c d e ", "\n\n"], k=rng.randint(0, 60))) for _ in range(600)]
    texts += [None, "", "\n", "x" * 3_000_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in text_statistics(docs).collect()}
    assert got == {i: expected_counts(t) for i, t in enumerate(texts)}


def test_junk_goes_and_clean_text_stays(spark):
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    clean = lambda: ". ".join(" ".join(rng.choices(words, k=12)).capitalize() for _ in range(rng.randint(6, 40)))
    rows = [(i, clean(), "en", ("s1", "s2", None)[i % 3], None) for i in range(300)]
    junk = [(1000 + i, re.sub(" ", " ### $$ ", clean()), "en", "s1", None) for i in range(60)]
    short = [(2000, None, None, None, None), (2001, "too short", "en", "s1", None), (2002, "again and " * 90, "en", "s1", None)]
    docs = spark.createDataFrame(rows + junk + short + rows[:2], SCHEMA)
    got = quality_verdicts(docs).collect()
    assert len(got) == len(rows + junk + short) + 2
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & {r[0] for r in rows}) >= 297 and not kept & {r[0] for r in junk + short}
    counts = {i: expected_counts(text) for i, text, *_ in rows + junk + short}
    assert {r.doc_id for r in got if r.base_failed} == {i for i, (n, *_, repeated) in counts.items() if n < 50 or 2 * repeated > n}
    assert quality_verdicts(docs.limit(0)).count() == 0


def test_one_unusual_statistic_is_enough(spark):
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(500)]
    line = lambda: " ".join(rng.choices(words, k=12)).capitalize() + "."
    clean = lambda: [line() for _ in range(rng.randint(10, 40))]
    rows = [(i, "\n".join(clean()), "en", "s1", None) for i in range(300)]
    # Made up: one slip that clean texts may have, a line twice or a year.
    slips = [(1000, "\n".join([*(x := clean()), x[0]]), "en", "s1", None), (1001, "\n".join([*clean(), "In 2019 1"]), "en", "s1", None)]
    lines = [(2000 + i, "\n".join(f"Menu\nMenu\n{x}" for x in clean()), "en", "s1", None) for i in range(5)]
    lines += [(2010, "\n".join(["menu"] * 90 + [line() + line() for _ in range(10)]), "en", "s1", None)]
    number = lambda m: "".join(rng.choices("0123456789", k=len(m[0]))) if rng.random() < 0.35 else m[0]
    digits = [(3000 + i, re.sub("[a-j]+", number, "\n".join(clean())), "en", "s1", None) for i in range(5)]
    got = {r.doc_id: r for r in quality_verdicts(spark.createDataFrame(rows + slips + lines + digits, SCHEMA)).collect()}
    assert not any(r.base_failed for r in got.values())
    assert not [i for i, *_ in lines + digits if got[i].kept]
    assert got[1000].kept and got[1001].kept and sum(got[i].kept for i, *_ in rows) >= 297


def test_fingerprints_estimate_overlap(spark):
    rng = random.Random(8)
    long = [str(rng.randint(0, 10_000)) for _ in range(6000)]
    part = long[2000:4000]
    rows = [(0, " ".join(long), " ".join(part)), (1, "a b", "a  b"), (2, None, " "), (3, "one", "two"), (4, " ".join(part), None)]
    a, b = fingerprint(F.col("a")), fingerprint(F.col("b"))
    got = {r.id: r for r in spark.createDataFrame(rows, "id long, a string, b string").select(
        "id", a.alias("x"), b.alias("y"), as_text(a).alias("t"), resemblance(a, b).alias("near"), containment(b, a).alias("inside"),
        (merged(a, b) == a).alias("same_union")).collect()}
    assert abs(got[0].near - 1 / 3) < 0.05 and got[0].inside == 1 and got[0].same_union
    assert (got[1].near, got[2].near, got[3].near, got[4].near) == (1, 1, 0, 0)
    assert got[2].x == [] and got[2].t == "" and len(got[0].t) == 16 * len(got[0].x)
    assert 1350 < len(got[0].x) < 1650 and got[4].x == got[0].y


def test_short_texts_inside_long_ones(spark):
    rng = random.Random(3)
    long = [str(rng.randint(0, 10_000)) for _ in range(3000)]
    rows = [(i, " ".join(long[i * 10:i * 10 + 5 + i % 10]), " ".join(long), f"other {i} words than those") for i in range(200)]
    a, b, c = (fingerprint(F.col(x)) for x in "abc")
    got = spark.createDataFrame(rows, "id long, a string, b string, c string").select(
        containment(a, b).alias("inside"), containment(c, b).alias("outside"), (merged(a, b) == b).alias("same_union"),
        (merged(a, a) == a).alias("same_alone"), (merged(a, fingerprint(F.lit(""))) == a).alias("same_with_none")).collect()
    named = spark.createDataFrame(rows[:9], "id long, a string, b string, c string").select(a.alias("a"), b.alias("b"))
    assert named.select(as_text(F.col("b")).alias("b"), containment(F.col("a"), F.col("b")).alias("inside")).where("inside < 1").count() == 0
    assert {r.inside for r in got} == {1, None} and {r.outside for r in got} == {0, None}
    assert all(r.same_union and r.same_alone and r.same_with_none for r in got)
