"""Test column expressions against hand-computed values and Python equivalents."""

import math
import sys
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from reelgauge.functions import arrays, means, numbers, text, times
from reelgauge.sources.tables import create_local_df
from tests.support import INF, NAN, at


def evaluate_expression(spark, expr_fn, values, data_type="string") -> list:
    df = create_local_df(spark, [(value,) for value in values], f"x {data_type}")
    return [row[0] for row in df.select(expr_fn(col("x"))).collect()]


def test_parse_double_accepts_only_finite_decimal_strings(spark):
    valid_cases = {" 7.5 ": 7.5, "+.5": 0.5, "8.": 8.0, "-1E3": -1000.0, "1e-999": 0.0}
    invalid_inputs = [None, "", ".", "e3", "1e", "NaN", "Infinity", "1e999"]
    invalid_inputs += ["0x1p3", "1d", "\t7", "7\n", "7,5"]
    assert evaluate_expression(spark, numbers.parse_double, valid_cases) == list(
        valid_cases.values()
    )
    assert set(evaluate_expression(spark, numbers.parse_double, invalid_inputs)) == {
        None
    }


def test_parse_integer_truncates_without_precision_loss(spark):
    cases = {
        "1994.7": 1994,
        "-1.9": -1,
        "-.9": 0,
        "1919.99999999999999999999": 1919,
        " 9007199254740993 ": 9007199254740993,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "9.223372036854775808e18": None,
        "2.003e3": 2003,
    }
    assert evaluate_expression(spark, numbers.parse_integer, cases) == list(
        cases.values()
    )
    int32_values = evaluate_expression(
        spark, lambda x: numbers.parse_integer(x, "int"), ["2147483648", "1e12", "7"]
    )
    assert int32_values == [None, None, 7]


def test_rounding_to_multiple_handles_positive_and_negative_values(spark):
    values = [-15, -10, -5, 0, 5, 19]

    def round_values(round_fn):
        return evaluate_expression(spark, lambda x: round_fn(x, 10), values, "int")

    assert round_values(numbers.truncate_to) == [-10, -10, 0, 0, 0, 10]
    assert round_values(numbers.floor_to) == [-20, -10, -10, 0, 0, 10]
    assert round_values(numbers.ceil_to) == [-10, -10, 0, 0, 10, 20]


def test_rounded_mean_rounds_half_up(spark):
    scores = [7.1, 7.35] * 500
    assert evaluate_expression(
        spark, lambda x: means.rounded_mean(x, 2), scores, "double"
    ) == [7.23]


def test_tokenisation_matches_python_split(spark):
    all_chars = (
        chr(code) for code in range(sys.maxunicode) if not 0xD800 <= code < 0xE000
    )
    line = "a".join(all_chars)
    assert evaluate_expression(spark, text.words, [line, "", " \t"]) == [
        line.split(),
        [],
        [],
    ]


def test_delimited_values_are_trimmed_of_spaces_only(spark):
    delimited_strings = [" a  b //\tc/ /a  b", "/", None]
    assert evaluate_expression(spark, text.pieces, delimited_strings) == [
        ["a  b", "\tc", "a  b"],
        [],
        None,
    ]
    assert evaluate_expression(spark, lambda x: text.pieces(x, "]"), ["a] b"]) == [
        ["a", "b"]
    ]
    assert evaluate_expression(spark, lambda x: text.pieces(x, " "), [" a  b"]) == [
        ["a", "b"]
    ]


def test_time_functions_ignore_dst_gap(spark):
    in_dst_gap = at(2.5 * 3600)
    before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    timestamps = [in_dst_gap, before_epoch]
    hours = evaluate_expression(
        spark, lambda x: times.floor_time(x, times.HOUR), timestamps, "timestamp_ntz"
    )
    assert hours == [at(2 * 3600), datetime(1969, 12, 31, 23)]
    round_tripped = evaluate_expression(
        spark,
        lambda x: times.from_micros(times.to_micros(x)),
        timestamps,
        "timestamp_ntz",
    )
    assert round_tripped == timestamps


def test_array_predicates_never_return_null(spark):
    values = [[0, 255], [0], [0, None], [0, 256], [-1, 0], [None, None], None]
    is_valid = evaluate_expression(
        spark, lambda x: arrays.is_byte_array(x, 2), values, "array<smallint>"
    )
    assert is_valid == [True] + [False] * 6
    scores = [[1.0, -2.0], [1.0, NAN], [1.0, -INF], [1.0, None], None]
    is_finite = evaluate_expression(
        spark, lambda x: arrays.is_finite_array(x, 2), scores, "array<float>"
    )
    assert is_finite == [True] + [False] * 4


def test_argmax_and_cross_entropy_handle_large_logits(spark):
    logits = [[5000.0, 5000.0, -5000.0], [0.0, 4000.0, 0.0]]
    assert evaluate_expression(spark, arrays.argmax, logits, "array<float>") == [0, 1]
    losses = evaluate_expression(
        spark, lambda x: arrays.cross_entropy(x, lit(0)), logits, "array<float>"
    )
    assert losses == pytest.approx([math.log(2), 4000])
