"""Column functions agree with plain-Python statements of their rules on generated text.

Each example is a batch of generated strings evaluated in one Spark job, and
the results are compared with a direct Python version of the rule.
"""

from __future__ import annotations

import itertools
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tally.functions.lists import split_list_field, unordered_pairs
from tally.functions.text import contains_word, cut_before_hyphen, integer_text_or_null, last_four_digit_year

ALPHABET = "ab Z,-'\"0123456789éöß\t\n+"
texts = st.lists(st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=14)), min_size=1, max_size=40)
WHITE_SPACE = " \t\n\x0b\x0c\r"


def _column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(fn("s")).collect()]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_split_list_field(spark, values):
    def rule(s):
        if s is None:
            return []
        pieces = s.split(", ")
        return pieces if pieces[0] != "" else []
    assert _column(spark, values, split_list_field) == [rule(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_cut_before_hyphen(spark, values):
    def rule(s):
        if not s:
            return None
        pos = s.find("-", 1)
        return s[:pos] if pos > 0 else s
    assert _column(spark, values, cut_before_hyphen) == [rule(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(texts)
def test_last_four_digit_year(spark, values):
    def rule(s):
        if s is None:
            return None
        runs = [s[i:i + 4] for i in range(len(s) - 3) if re.fullmatch(r"[0-9]{4}", s[i:i + 4])]
        return int(runs[-1]) if runs else None
    assert _column(spark, values, last_four_digit_year) == [rule(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(texts, st.sampled_from(["ab", "Zé", "ß", "b"]))
def test_contains_word(spark, values, word):
    def rule(s):
        if s is None:
            return False
        runs = re.findall(r"[^\W\d_]+", s.lower())
        return word.lower() in runs
    assert _column(spark, values, lambda c: contains_word(c, word)) == [rule(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(alphabet=" \t+-0123456789x", max_size=13)), min_size=1, max_size=40))
def test_integer_text(spark, values):
    def rule(s):
        if s is None:
            return None
        t = s.strip(WHITE_SPACE)
        if not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        n = int(t)
        return n if -2**31 <= n < 2**31 else None
    assert _column(spark, values, lambda c: integer_text_or_null(c, "int")) == [rule(v) for v in values]


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.lists(st.one_of(st.none(), st.text(alphabet="abcé ", max_size=3)),
                                                max_size=6)), min_size=1, max_size=30))
def test_unordered_pairs(spark, lists):
    df = spark.createDataFrame([(v,) for v in lists], "l array<string>")
    got = [None if r[0] is None else [tuple(p) for p in r[0]] for r in df.select(unordered_pairs("l")).collect()]

    def rule(items):
        if items is None:
            return None
        distinct = sorted({x for x in items if x is not None})
        return list(itertools.combinations(distinct, 2))
    assert got == [rule(v) for v in lists]
