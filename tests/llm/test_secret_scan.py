"""The secret scan against running every rule on every text. All credentials are made up."""

from __future__ import annotations

import random
from re import _parser as parser

from aqpanel.llm.secret_scan import ANY, RULES, find_secrets, redact, trigram_query

PARTS = [
    "password=hunter22", "API_KEY: 'abc.def-12'", "token = ab", "secret:\"zzzzzz\"", "AKIA" + "B7" * 8, "AKIA12", "0af9" * 6, "0af9" * 5,
    "ghp_" + "aB3" * 12, "xoxb-" + "12-ab" * 5, "AIza" + "x_Y-9" * 7, "sk_live_" + "9z" * 12, "eyJ" + "a1" * 9 + ".eyJ" + "b2" * 9 + ".cc3",
    "-----BEGIN RSA PRIVATE KEY-----\nMIIB\n", "pass", "word", "é", "\U0001F600", " ", "\n", "ſecret=abcdefg", "to", "ken=abcdef",
]


def expected(text):
    found = []
    for k, rule in enumerate(RULES):
        for m in rule.regex().finditer(text or ""):
            if len(m[rule.group]) >= rule.least:
                found.append((m.start(), k, m.end()))
    return [(RULES[k].kind, a, b) for a, k, b in sorted(found)]


def masked(text, spans):
    """Every stretch of characters that spans cover becomes one mask; spans that only touch stay apart."""
    merged = []
    for _, start, end in spans:
        if merged and start < merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    for start, end in reversed(merged):
        text = text[:start] + "[secret]" + text[end:]
    return text


def test_same_spans_as_a_full_scan(spark):
    rng = random.Random(2)
    texts = ["".join(rng.choices(PARTS, k=rng.randint(0, 9))) for _ in range(1500)] + [None, "", "x" * 300_000 + " token=abcdef"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, secrets string").repartition(3)
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}
    clean = redact(docs)
    assert clean.columns == ["doc_id", "text"]
    assert {r.doc_id: r.text for r in clean.collect()} == {i: masked(t, got[i]) for i, t in enumerate(texts)}
    assert find_secrets(docs.limit(0)).count() == 0


def test_queries_name_what_a_match_must_contain():
    query = lambda p: trigram_query(parser.parse(p))
    assert query("[0-9a-f]+") == ANY and query("ab") == ANY and query("(abc)?") == ANY and query("abc|x") == ANY
    assert query("AKIA[A-Z]+") == ("and", [("or", [("and", ["aki", "kia"])])])
    assert query("x(abc|bcd)[0-9]*") == ("and", [("or", [("and", ["abc", "xab"]), ("and", ["bcd", "xbc"])])])


def test_a_long_run_without_a_secret_takes_linear_time(spark):
    docs = spark.createDataFrame([(1, "eyJ" * 400_000), (2, "eyJ" * 400_000 + ".eyJab.cd")], "doc_id long, text string")
    got = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(docs).collect()}
    assert got == {1: [], 2: [("web_token", 0, 1_200_009)]}
