"""Test column expressions on hand-picked values. All names and malformed strings are synthetic."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import arrays_overlap, col, unix_millis

from tallygram.functions import dates, markup, names, numbers, text
from tallygram.functions.edits import edit_join_keys
from tests.builders import make_df, misspell, reference_clean_body, plain_tokens, utc


def evaluate(spark, function, values):
    df = make_df(spark, [(value,) for value in values], "value STRING")
    return dict(df.select("value", function(col("value"))).collect())


EXAMPLES = {
    text.tokens: {
        "Don't re-use a/b_c#!": ["don", "t", "re", "use", "a/b_c#"],
        "a\vb\xa0c\fd\te": ["a\vb\xa0c", "d", "e"],
        "ΟΔΟΣ İ": ["οδος", "i\u0307"],
        "\"!'?()-.:;=,[]": [],
        None: None,
    },
    text.words: {" Straße  the, THE, a\tb": ["STRASSE", "THE,", "A\tB"], " ": []},
    names.trim_name: {"\x00\t Ana  Costa\x1f": "Ana  Costa", "\xa0Ana": "\xa0Ana"},
    names.surname_key: {"Ana B. Costa": "s1_Costa", "Wei": "s1_Wei", "": "s1_"},
    names.prefix_key: {
        "Ana B. Costa": "s2_ACos",
        "Wei Li": None,
        "Lin": "s2_LLin",
        "😀 a😀cd": "s2_😀a😀c",
        "": None,
    },
    names.normalize_name: {
        "ANA B.  Costa-Lí 0001": "ana b costa lí",
        "A1b": "ab",
        "1.-2": "",
    },
    names.fold_name: {
        '"Zoéra\xa0T. Łø-Groß, Jr. 0001"': "zoera t lo gross",
        "Zoe\u0301ra": "zoera",
    },
    markup.clean_body: {
        "&lt;p&gt;a/b; c&lt;/p&gt;&#xA;": "ab c",
        "&lt;sup&gt;2&lt;/sup&gt;": "su2su",
        None: None,
    },
    markup.decode_entities: {
        " &lt;&gt;&amp;&quot;&apos; ": " <>&\"' ",
        "&amp;lt; &&amp;": "&lt; &&",
        "&#39;&#x1f600;&#000000000065;&#xFEFF;": "'😀A\ufeff",
        "&#0; &#xD800; &#x110000; &#X41; &nbsp; &#; &lt": "&#0; &#xD800; &#x110000; &#X41; &nbsp; &#; &lt",
        "": "",
    },
    numbers.parse_integer: {"027": 27, "-0": 0, "9" * 18: 10**18 - 1}
    | dict.fromkeys(["", "-", "+1", " 1", "1\n", "3.5", "1,204", "١", "1" * 19]),
}


@pytest.mark.parametrize("function", EXAMPLES, ids=lambda function: function.__name__)
def test_examples(spark, function):
    assert evaluate(spark, function, EXAMPLES[function]) == EXAMPLES[function]


def test_has_word_is_punctuation_sensitive_unless_tokenized(spark):
    texts = ["THE end", "the, end", "other", "a\tthe"]
    untokenized = evaluate(spark, lambda value: text.has_word(value, "The"), texts)
    tokenized = evaluate(
        spark, lambda value: text.has_word(value, "The", tokenized=True), texts
    )
    assert list(untokenized.values()) == [True, False, False, False]
    assert list(tokenized.values()) == [True, True, False, True]


def test_timestamps_are_utc_regardless_of_session_time_zone(at_scale):
    # The first timestamp falls in a daylight saving gap in the session time zone.
    texts = [
        "2024-09-29T02:30:00.500",
        "2023-02-29T00:00:00.000",
        "2024-01-01T24:00:00.000",
        "2024-01-01",
        "",
    ]
    parsed = evaluate(
        at_scale, lambda value: unix_millis(dates.parse_timestamp(value)), texts
    )
    assert list(parsed.values()) == [
        utc(2024, 9, 29, 2, 30).timestamp() * 1000 + 500,
        None,
        None,
        None,
        None,
    ]

    timestamps_df = make_df(
        at_scale,
        [(utc(1969, 12, 31, 23, 59, 59, 1),), (utc(2024, 3, 31, 23),)],
        "at TIMESTAMP",
    )
    date_rows = timestamps_df.select(
        dates.utc_date("at"), dates.utc_period_start("at", "quarter")
    ).collect()
    assert [tuple(map(str, row)) for row in date_rows] == [
        ("1969-12-31", "1969-10-01"),
        ("2024-03-31", "2024-01-01"),
    ]


def test_format_mean_rounds_exactly(spark):
    cases = {
        (1, 8): "0.13",
        (-1, 8): "-0.13",
        (201, 200): "1.01",
        (-1, 1000): "-0.00",
        (1999, 1000): "2.00",
        (0, 3): "0.00",
    }
    actual_df = make_df(spark, cases, "total BIGINT, n BIGINT").select(
        numbers.format_mean("total", "n")
    )
    assert [row[0] for row in actual_df.collect()] == list(cases.values())


def test_correlation_is_zero_when_undefined(spark):
    df = spark.range(196, numPartitions=4).selectExpr(
        "id AS x", "0.5D AS constant", "if(id = 0, 1, NULL) AS once"
    )
    assert tuple(
        df.agg(
            numbers.correlation("x", "constant"), numbers.correlation("x", "once")
        ).first()
    ) == (0, 0)


def test_correlation_uses_only_complete_pairs(spark):
    df = make_df(
        spark, [(1, 3), (2, 2), (3, 1), (900, None), (None, 900)], "x BIGINT, y BIGINT"
    )
    assert df.agg(numbers.correlation("x", "y")).first()[0] == pytest.approx(-1)


TEXT_FRAGMENTS = st.sampled_from(
    [*"aB é\t\v\f-.'[#/;&", "&lt", "&gt", "p", "code", "&quot", "&#xA"]
)


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=30, max_size=30
    )
)
def test_tokens_and_clean_body_match_python_reference(spark, texts):
    assert evaluate(spark, text.tokens, texts) == {
        value: plain_tokens(value) for value in texts
    }
    assert evaluate(spark, markup.clean_body, texts) == {
        value: reference_clean_body(value) for value in texts
    }


@pytest.mark.parametrize("max_edits", [1, 2])
def test_strings_within_edit_distance_share_join_key(spark, max_edits):
    rng = random.Random(max_edits)
    originals = [
        "".join(rng.choices("abcdefé😀", k=length))
        for length in range(70)
        for _ in range(12)
    ]
    pairs_df = make_df(
        spark,
        [(word, misspell(word, max_edits, rng)) for word in originals],
        "a STRING, b STRING",
    )
    assert (
        pairs_df.where(
            ~arrays_overlap(
                edit_join_keys("a", max_edits), edit_join_keys("b", max_edits)
            )
        ).collect()
        == []
    )
