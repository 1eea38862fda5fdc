"""The credentials here are made up for the tests."""

import re
import time

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.helpers import documents
from tidemark.llm.secrets import RULES, SecretScanner, scan_documents

SCANNER = SecretScanner()
PARTS = [
    "token", "SECRET", "api_key", "apiKey", "passwd", "password", "=", ":", " ", "  ", '"', "'", "AKIA", "AK", "Z9", "ABCDEFGHIJ012345",
    "0a1b2c3d4e5f", "deadbeef", "é", "\n", "ghp_", "a" * 36, "AIza", "xoxb-", "12345-abc", "-----BEGIN ", "RSA ", "PRIVATE KEY-----", ".", "g",
]


def plain(text):
    """Rule by rule with the regex library."""
    data, found = text.encode(), []
    for k, rule in enumerate(RULES):
        for m in re.finditer(rule.pattern, data):
            if len(m[rule.group]) >= rule.least:
                found.append((len(data[: m.start()].decode()), k, len(data[: m.end()].decode())))
    return sorted(found)


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(PARTS), max_size=14).map("".join))
def test_one_pass_finds_what_each_rule_finds(text):
    assert SCANNER.find(text) == plain(text)


def test_a_short_value_uses_up_its_text():
    assert SCANNER.find("secret=token:abcdefgh") == []
    assert SCANNER.find("secret=abc token:abcdefgh") == [(11, 0, 25)]


def test_long_texts_take_time_in_proportion():
    """Matches that begin inside the one before them, a million characters long."""
    assert SCANNER.find("secret=token:" + "z" * 1_000_000) == plain("secret=token:" + "z" * 1_000_000)
    assert SCANNER.find("é secret=token:" + "b" * 1_000_000 + " token=abcdefgh") == plain("é secret=token:" + "b" * 1_000_000 + " token=abcdefgh")
    many = "é token=abcdefgh;" * 60_000
    assert SCANNER.find(many)[-1] == (len(many) - 15, 0, len(many) - 1)


def test_table(spark):
    texts = ["é password = 'hunter22x'", None, "", "AKIA" + "A" * 16 + " " + "0f" * 12, "x" * 200_000 + " token=abcdef"]
    rows = scan_documents(documents(spark, texts)).collect()
    assert [(r["n_assign"], r["n_access"], r["n_hex"]) for r in rows] == [(1, 0, 0), (0, 0, 0), (0, 0, 0), (0, 1, 1), (1, 0, 0)]
    assert rows[0]["spans"] == "assign:2:23" and rows[1]["spans"] == ""
    assert scan_documents(documents(spark, texts).limit(0)).count() == 0


def test_states_stay_few():
    start = time.process_time()
    assert len(SecretScanner().scanner.all.table) < 256 * 3000
    assert time.process_time() - start < 60
