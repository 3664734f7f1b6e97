"""Tests for column expression helpers."""

import csv
import math
import re
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, transform

from genelean.functions import csv_text, genes, scores, significance
from tests.helpers import arrow_table, assert_same_rows, collect_tuples


def evaluate(spark, schema, rows, *columns):
    return collect_tuples(
        spark.createDataFrame(arrow_table(schema, rows)).select(*columns)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.text('a,"é ', max_size=8), min_size=200, max_size=200))
def test_split_fields_matches_csv_reader(spark, lines):
    text = col("text")
    fields = transform(csv_text.split_fields(text), csv_text.unescape)
    columns = csv_text.has_valid_quoting(text), fields, csv_text.field_count(text)
    for line, (is_valid, parsed_fields, field_count) in zip(
        lines, evaluate(spark, "text string", zip(lines), *columns)
    ):
        assert is_valid == bool(re.fullmatch(r'(("([^"]|"")*"|[^,"]*),)+', line + ","))
        if is_valid:
            assert parsed_fields == (next(csv.reader([line])) or [""])
            assert field_count == len(parsed_fields)


def test_long_records_do_not_cause_stack_overflow(spark):
    lines = ['"a""b",' * 100_000, '"' + '""' * 100_000, "1" * 200_000 + "x"]
    text = col("text")
    checks = csv_text.has_valid_quoting(text), csv_text.matches(
        text, csv_text.DECIMAL_PATTERN
    )
    actual = evaluate(spark, "text string", zip(lines), *checks)
    assert actual == [(True, False), (False, False), (True, False)]


def test_headers_split_into_symbol_and_both_ids(spark):
    expected = [
        ("AAA (1)", "AAA", "1", "1"),
        ("CTRL", "CTRL", "", ""),
        ("E.1 (alt) (55)", "E.1", "55", "alt) (55"),
        ("DDD (Unknown)", "DDD", "", "Unknown"),
        ("X(7) ()", "X(7)", "7", "7) ("),
        (") (", ")", "", ""),
        ("", "", "", ""),
    ]
    parts = [
        f("header")
        for f in (genes.header_symbol, genes.header_digit_id, genes.header_any_id)
    ]
    assert evaluate(spark, "header string", expected, "header", *parts) == expected


def test_search_term_trims_all_whitespace_and_normalize_symbol_trims_only_spaces(spark):
    expected = [
        (" a b ", "A B", "A B"),
        ("\tronβ \n", "RONΒ", "\tRONΒ \n"),
        ("  ", None, None),
        (None, None, None),
    ]
    normalized_columns = genes.search_term("typed"), genes.normalize_symbol("typed")
    assert (
        evaluate(spark, "typed string", expected, "typed", *normalized_columns)
        == expected
    )


def test_essential_threshold_is_inclusive(spark):
    values = [-1.0, -0.999999, -math.inf, math.nan, None]
    actual = evaluate(
        spark,
        "dependency_score double",
        zip(values),
        scores.is_essential(),
        scores.is_finite(),
    )
    assert actual == [
        (True, True),
        (False, True),
        (True, False),
        (False, False),
        (None, None),
    ]


@pytest.mark.parametrize(
    ("hit", "line"),
    [
        (
            ("M-1", "17", -1.03125),
            "M-1             | 17         | -1.0312    (Essential)",
        ),
        ((None, None, -0.00001), "                |            | -0.0000   "),
        (("M-1", "17", -0.99999), "M-1             | 17         | -1.0000   "),
        (("M" * 16, "1" * 11, 0.00015), "MMMMMMMMMMMMMMMM | 11111111111 | 0.0001    "),
    ],
)
def test_format_report_line(spark, hit, line):
    column = scores.format_report_line("model", "gene", "score")
    assert evaluate(
        spark, "model string, gene string, score double", [hit], column
    ) == [(line,)]


def test_student_p_values_match_closed_forms(spark):
    expected = [
        (t, 1.0, 2 * math.atan2(1, abs(t)) / math.pi) for t in (0.0, -0.3, 4.0, 1e8)
    ]
    expected += [(t, 2.0, 1 - t / math.sqrt(2 + t * t)) for t in (1e-9, 1.0, 30.0)]
    expected += [(t, 1e9, math.erfc(t / math.sqrt(2))) for t in (0.5, 1.73, 1.74, 6.0)]
    expected += [(60.0, 5000.0, 0.0), (1e200, 3.0, 0.0)]
    p_value = significance.student_p_value("t", "degrees")
    actual = evaluate(spark, "t double, degrees double", expected, "*", p_value)
    assert_same_rows(actual, expected, rel_tol=1e-6, abs_tol=0)


def test_hypergeometric_p_values_match_exact_fractions(spark):
    def exact_p_value(population, successes, draws, observed):
        tail_count = sum(
            math.comb(successes, k) * math.comb(population - successes, draws - k)
            for k in range(observed, draws + 1)
        )
        return float(Fraction(tail_count, math.comb(population, draws)))

    cases = [
        (1, 1, 1, 1),
        (10, 8, 5, 1),
        (50, 5, 10, 4),
        (17000, 900, 800, 200),
        (9000, 900, 900, 900),
    ]
    p_value = significance.hypergeometric_p_value(*"abcd")
    actual = evaluate(
        spark, "a bigint, b bigint, c bigint, d bigint", cases, "*", p_value
    )
    assert_same_rows(
        actual, [(*case, exact_p_value(*case)) for case in cases], abs_tol=0
    )
