"""Secrets in texts. All credentials here are made up for the tests."""

import re
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tenantwatch.llm import credentials

WORDS = credentials.common_words()


def known_forms(text):
    """The known forms, each by its whole pattern, failing matches dropped afterwards."""
    assign = re.finditer(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text)
    found = [("assign", *m.span()) for m in assign if len(m[2]) >= 6]
    found += [("access", *m.span()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return sorted(found, key=lambda s: (s[1], credentials.ORDER.index(s[0])))


PIECES = ["token", "PassWord", "api_key", "ſecret", "toKen", " ", ": ", "=", '"', "AKIA", "ABCDEFGH01234567", "a1" * 12, "abc", "é", ".", "İ", "secret=", "x9_/+"]


@settings(max_examples=400, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=12).map("".join))
def test_known_forms_stay_as_their_patterns_say(text):
    found = credentials.find_secrets(text, WORDS)
    assert [s[:3] for s in found if s[0] != "guess"] == known_forms(text)


def test_words_that_announce_a_password_are_not_enough():
    def guessed(text):
        return [text[a:b] for kind, a, b, _ in credentials.find_secrets(text, WORDS) if kind == "guess"]

    assert guessed("The login is xK9#vQ2!mZ7p, keep it. é pwd: 'Tr7$kk0Zq!w9'") == ["xK9#vQ2!mZ7p", "Tr7$kk0Zq!w9"]
    for text in ("The password is required.", "passcode: 12.03.1987", "pin = qwertyuiop", "pwd: aaaaaaaaaaaaaaaa", "Password is P@ssword1999", "the token was nothing", "login: abcabcabcabc"):
        assert guessed(text) == [], text


@settings(max_examples=200, deadline=None)
@given(st.text(st.sampled_from("pas2019qwe-.Aé"), max_size=9))
def test_cheapest_cut_matches_all_cuts(value):
    parts = credentials.guessable_parts(value, WORDS)

    @cache
    def least(at):
        if at == len(value):
            return 0.0
        ways = [digits + credentials.CUT + least(end) for start, end, digits in parts if start == at]
        return min([credentials._character(value[at]) + least(at + 1), *ways])

    assert credentials.guess_digits(value, WORDS) == pytest.approx(least(0))


def test_parts_are_cheaper_than_single_characters():
    single = sum(map(credentials._character, "monkeymonkey"))
    assert credentials.guess_digits("monkey", WORDS) < 6 and credentials.guess_digits("monkeymonkey", WORDS) < single
    for value in ("2019-12-31", "31121999", "asdfghjk", "zzzzzzzzzz", "xyxyxyxyxy"):
        assert credentials.guess_digits(value, WORDS) < 0.75 * sum(map(credentials._character, value)), value


def test_column_for_any_text(spark):
    texts = [None, "", "pwd=" + "k7#Q" * 5000, "token: abcdef", "token: abcdef"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "kind")
    rows = {r["kind"]: [tuple(s)[:3] for s in r["secrets"]] for r in credentials.with_secrets(docs, WORDS).collect()}
    assert rows == {0: [], 1: [], 2: [], 3: [("assign", 0, 13)], 4: [("assign", 0, 13)]}
    assert credentials.with_secrets(docs.limit(0), WORDS).count() == 0
