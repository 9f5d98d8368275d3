"""The automaton against Python's regular expressions. All secrets here are made up."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from liquida.llm.secret_scan import BASE_RULES, Rule, compiled, find_secrets

PATTERNS = [("assign", re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""), 1, 6),
            ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20), ("hex", re.compile("[0-9a-f]+"), 0, 24)]


def by_regex(text):
    found = [(m.start(), n, kind, m.end()) for n, (kind, pattern, group, least) in enumerate(PATTERNS)
             for m in pattern.finditer(text or "") if len(m.group(group)) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def spans(df):
    return {r.doc_id: [tuple(s) for s in r.spans] for r in df.collect()}


PARTS = ["password", "PassWD", "secret", "token", "api_key", "apikey", "api", "AKIA", "AKIAKIA", "\"", "'", " ", "  ", ":", "=", "==", "ab12", "é", "ñ中",
         "deadbeef0123", "0123456789abcdef" * 2, "XYZ0", "QWERTY0123456789", ".", "\n", "-", "_", "x", "\x00", "a" * 300, "Z" * 600]


def test_equals_regular_expressions(spark, documents):
    draw = random.Random(7)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 40))) for _ in range(3000)] + [None, "", "é" * 100_000 + " token: abcdef", "f" * 500_000]
    assert spans(find_secrets(documents(texts), BASE_RULES)) == {i: by_regex(t) for i, t in enumerate(texts)}


def test_a_match_consumes_what_it_covers(spark, documents):
    # The value of the first is too short, but the word inside it can't begin another match.
    texts = ["token=token:abcdefgh", "secrettoken = 'abcdef'", "token=secret:abcdefgh", "token=ab\ntoken=abcdef"]
    assert [len(s) for s in spans(find_secrets(documents(texts), BASE_RULES)).values()] == [0, 1, 1, 1]


def test_further_kinds_leave_the_basic_ones(spark, documents):
    texts = ["key ghp_" + "a1B2" * 9, "AKIA" + "A1" * 8 + " xoxb-" + "1234-" * 5, "AIza" + "x" * 35]
    everything = spans(find_secrets(documents(texts)))
    assert [[s[0] for s in v] for v in everything.values()] == [["code_host"], ["access", "chat"], ["cloud"]]
    basic = {r.kind for r in BASE_RULES}
    assert {k: [s for s in v if s[0] in basic] for k, v in everything.items()} == {i: by_regex(t) for i, t in enumerate(texts)}


def test_odd_tables(spark, documents):
    assert find_secrets(documents(["x"]).limit(0)).count() == 0
    twice = documents(["token=abcdef"]).withColumn("spans", F.lit(1)).withColumn("key", F.lit(None))
    assert [tuple(r.spans[0]) for r in find_secrets(twice.union(twice)).collect()] == [("assign", 0, 12)] * 2


def test_small_and_exact_arrays():
    automaton = compiled(BASE_RULES)
    assert len(automaton.tails) < 200
    data = np.frombuffer(b"token=" + b"0a" * 5000, np.uint8)
    start, end, rule = automaton.matches(data)
    assert list(zip(start.tolist(), end.tolist(), rule.tolist())) == [(0, len(data), 0), (6, len(data), 2)]


def test_ambiguous_rules_are_refused():
    with pytest.raises(ValueError):
        compiled((Rule("blurred", b"ab", 1, (b"a",), ((b"b", "*"),)),))
