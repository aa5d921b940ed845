import random
import re

import pytest

from tradewatch.llm.automaton import compile_patterns
from tradewatch.llm.secret_scan import RULES, Scanner, find_secrets

# Every credential below is made up for these tests.
KEY = "AKIA" + "Z9" * 8
TEXTS = [None, "", "é password = 'hunter2hunter2' and token:short", "token=secret:abcdefgh12", f"x{KEY}y {KEY[:12]}",
         "0123456789abcdef" * 2 + "g" + "ab" * 40, "API_KEY\":  \"a.b-c_d=e/f+g", "apikey==abcdefg", "passwd:" + "x" * 7,
         "日本 ghp_" + "a1" * 20 + " -----BEGIN RSA PRIVATE KEY-----", "secret = token = abcdefghij"]


def _by_regex(text):
    found = []
    for i, rule in enumerate(RULES):
        pattern = rule.pattern.replace("{32,}", "+")
        found += [(m.start(), i, m.end()) for m in re.finditer(pattern, text or "") if len(m[1]) >= rule.least]
    return [(RULES[i].kind, a, b) for a, i, b in sorted(found)]


def test_spans_match_regular_expressions(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, spans string")
    got = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in find_secrets(docs).collect()}
    assert got == {i: _by_regex(t) for i, t in enumerate(TEXTS)}
    assert find_secrets(docs.limit(0)).count() == 0


def test_random_texts():
    rng = random.Random(4)
    parts = ["token", "Secret", "api_key", "apikey", "password", "=", ":", " ", "  ", "'", '"', "abc", "12ef", "AKIA", "KIA",
             "deadbeef" * 4, "é", "\n", "Z" * 9, "-", "xoxb-", "ghp_", "a" * 31]
    patterns = [r.pattern for r in RULES]
    scanner = Scanner(RULES, compile_patterns(patterns, True), [compile_patterns([p], False) for p in patterns])
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        assert scanner.spans(text.encode()) == _by_regex(text), text


def test_merging_leaves_the_fewest_states():
    table, accept = compile_patterns(["(?:a|b)(?:a|b)(?:a|b)", "aaa"], search=False)
    # After 0, 1 or 2 letters: only a's or not; then two ends and the dead state.
    assert table.shape == (8, 256) and sorted(accept.tolist()) == [0] * 6 + [1, 3]


def test_unsupported_patterns_are_refused():
    with pytest.raises(ValueError):
        compile_patterns([r"a\b"], search=True)
