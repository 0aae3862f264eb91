"""Tests JSON handling against Python's strict parser. All malformed inputs are synthetic."""

import json

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from pricelake.functions import json_values
from tests.brute_force import INVALID, canonical_json, decode

JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False, allow_infinity=False)
    | st.text('ns"\\/ \n-1e.é🪙'),
    lambda children: st.lists(children) | st.dictionaries(st.text('ns"1é'), children),
    max_leaves=8,
)
FRAGMENTS = [
    "{",
    "}",
    "[",
    "]",
    ",",
    ":",
    '"v"',
    '"',
    "1",
    " ",
    "null",
    "{}",
    "\\",
    *"0-.e\t'",
]


def evaluate(spark, column_func, texts):
    df = spark.createDataFrame(pa.table({"text": pa.array(texts, pa.string())}))
    return [row[0] for row in df.select(column_func(F.col("text"))).collect()]


def test_is_valid_accepts_only_a_single_complete_json_value(spark):
    valid = ["null", " 17\n", '""', "[]", '{"a":1,"a":2}', "1e400"]
    malformed = [
        None,
        "",
        " ",
        "NaN",
        '{"a":NaN}',
        "{'a':1}",
        "[1,]",
        "01",
        '"a\tb"',
        '{"a":1',
    ]
    trailing_data = ["1 2", "1,2", "{}{}", "{} x", "{}]", "{}}", '1,"v":2', "1] ["]
    actual = evaluate(spark, json_values.is_valid, valid + malformed + trailing_data)
    assert actual == [True] * len(valid) + [False] * len(malformed + trailing_data)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=6).map("".join), min_size=100
    )
)
def test_is_valid_matches_python_parser(spark, texts):
    assert evaluate(spark, json_values.is_valid, texts) == [
        decode(t) is not INVALID for t in texts
    ]


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(JSON_VALUES, min_size=10, max_size=30))
def test_normal_form_preserves_values_and_ignores_formatting(spark, documents):
    plain = [json.dumps(document, ensure_ascii=False) for document in documents]
    pretty_printed = [
        json.dumps(document, indent=2, sort_keys=True) for document in documents
    ]
    normalized = evaluate(spark, json_values.normal_form, plain)
    assert normalized == evaluate(spark, json_values.normal_form, pretty_printed)
    assert [canonical_json(decode(t)) for t in normalized] == [
        canonical_json(decode(t)) for t in plain
    ]


def test_unicode_escape_resembling_exponent_does_not_affect_numbers(spark):
    texts = ['{"\\u00e91": 1.50}', '{"é1": 1.50}']
    assert evaluate(spark, json_values.normal_form, texts) == ['{"é1":1.5}'] * 2


def test_normal_form_preserves_numbers_not_representable_as_double(spark):
    big_integer = "1" * 50
    text = f'{{"z": 1e400, "n": ["n1", -1e-400, "1e400"], "z": {big_integer}, "s\\"": 1e400}}'
    assert evaluate(spark, json_values.normal_form, [text, "2e23"]) == [
        f'{{"n":["n1",-1e-400,"1e400"],"s\\"":1e400,"z":{big_integer}}}',
        "2e23",
    ]


def test_duplicate_keys_keep_last_value_at_every_depth(spark):
    text = '{"b": 0, "a": {"x": 1, "\\u0078": [2]}, "b": {"y": 1, "y": null}}'
    assert evaluate(spark, json_values.normal_form, [text]) == [
        '{"a":{"x":[2]},"b":{"y":null}}'
    ]
    counts = evaluate(spark, json_values.member_count, [text, "{}", "[1]", '"{}"', "{"])
    assert counts == [2, 0, None, None, None]


def test_digests_compare_numbers_by_value(spark):
    equivalence_classes = [
        ["[1]", "[1.0]", "[10e-1]", "[0.1E+1]"],
        ["[0.000015]", "[1.5e-05]"],
        ["[0]", "[-0.0]", "[0e5]"],
        ["[100]", "[1e2]"],
        ["[1e400]", "[10e399]"],
        ['["1"]'],
        ['["1.0"]'],
        ["[-1]"],
        ["[true]"],
        ["[1,2]"],
        ["[2,1]"],
        ["[1.00000000000000000001]"],
    ]
    texts = [text for variants in equivalence_classes for text in variants]
    digests = evaluate(
        spark, lambda t: json_values.value_digest(json_values.normal_form(t)), texts
    )
    digest_by_text = dict(zip(texts, digests))
    assert all(
        len({digest_by_text[text] for text in variants}) == 1
        for variants in equivalence_classes
    )
    assert len(set(digests)) == len(equivalence_classes)


def test_long_keys_and_numbers_are_valid_json(spark):
    texts = ['{"%s": 1}' % ("k" * 60_000), "[%s]" % ("9" * 5_000)]
    malformed = [text[:-1] for text in texts] + ["[" * 2_000, '"' + '\\"' * 200_000]
    assert (
        evaluate(spark, json_values.is_valid, texts + malformed)
        == [True] * 2 + [False] * 4
    )
    assert evaluate(spark, json_values.normal_form, texts[1:]) == texts[1:]


@pytest.mark.parametrize(
    ("function", "text"),
    [
        (json_values.is_valid, "[" * 2_000 + "]" * 2_000),
        (json_values.member_count, '{"%s": 1}' % ("k" * 60_000)),
    ],
    ids=["depth", "key"],
)
def test_valid_json_exceeding_parser_limits_raises(spark, function, text):
    with pytest.raises(SparkRuntimeException, match="beyond the limits of the parser"):
        evaluate(spark, function, [text])
