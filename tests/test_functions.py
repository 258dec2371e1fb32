"""Tests for text, money, date and path column expressions."""

from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerspark.functions import dates, money, paths, text


def evaluate(spark, expression, values: list, data_type: str = "string") -> list:
    df = spark.createDataFrame(pa.table({"x": pa.array(values, pa.string())}))
    return [
        row[0]
        for row in df.select(F.col("x").cast(data_type)).select(expression).collect()
    ]


def round_half_up(value: Fraction, scale: int) -> Fraction:
    unscaled = int(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(unscaled if value >= 0 else -unscaled, 10**scale)


def test_matches_label_ignores_only_case_and_trailing_spaces(spark):
    spellings = [
        "Służba",
        "SŁUŻBA  ",
        " służba",
        "sluzba",
        "służba\t",
        "służba\u00a0",
        None,
    ]
    assert (
        evaluate(spark, text.matches_label("x", "służba "), spellings)
        == [True, True] + [False] * 5
    )


def test_first_nonblank_preserves_blank_fallback(spark):
    result = evaluate(
        spark, text.first_nonblank("x", F.lit(" ")), [None, "", "  ", "\t", "a "]
    )
    assert result == [" ", " ", " ", "\t", "a "]


def test_truncation_counts_code_points_and_ignores_trailing_spaces(spark):
    assert evaluate(
        spark, text.truncate_if_longer("x", 2), ["🚗🚗🚗", "ab   ", "a c", None]
    ) == ["🚗🚗", "ab   ", "a ", None]


def test_day_serial_rounds_up_from_noon(spark):
    timestamps = [
        "2024-01-15 00:00:00",
        "2024-01-15 11:59:59.999999",
        "2024-01-15 12:00:00",
        None,
    ]
    assert evaluate(
        spark, dates.day_serial(F.col("x")), timestamps, "timestamp_ntz"
    ) == [45304, 45304, 45305, None]


def test_parse_date_prefix_requires_valid_zero_padded_date(spark):
    result = evaluate(
        spark,
        dates.parse_date_prefix("x"),
        ["2024-02-29T10:00", "2023-02-29", "2024-1-5", " 2024-01-05", "2024", None],
    )
    assert [value and str(value) for value in result] == ["2024-02-29"] + [None] * 5


def test_paths_sort_in_tree_order(spark):
    expected = ["/", "/-1/", "/1/", "/1/2/", "/1/10/", "/1.1/", "/2/"]
    df = spark.createDataFrame(pa.table({"x": sorted(expected, reverse=True)}))
    assert [row.x for row in df.orderBy(paths.steps("x")).collect()] == expected
    assert evaluate(spark, paths.from_steps(paths.steps("x")), expected) == expected


def test_ancestor_paths_start_at_root_and_are_null_for_invalid_paths(spark):
    result = evaluate(
        spark,
        paths.ancestor_paths(paths.valid_path_or_null("x")),
        ["/", "/1/2.5/", "/01/", "/1", "/1/\n", None],
    )
    assert result == [["/"], ["/", "/1/", "/1/2.5/"], None, None, None, None]


def test_very_deep_path_is_valid(spark):
    assert evaluate(
        spark, paths.depth(paths.valid_path_or_null("x")), ["/" + "1.2/" * 20_000]
    ) == [20_000]


def test_allocation_rounds_to_six_places_first(spark):
    share = F.lit(Decimal("0.0049999996")).cast(money.SHARE_TYPE)
    assert evaluate(
        spark, money.allocate(F.col("x"), share), ["1", "-1"], money.MONEY_TYPE
    ) == [Decimal("0.01"), Decimal("-0.01")]


def test_ratio_is_not_rounded_twice(spark):
    ratio = money.rounded_ratio(F.col("x"), F.lit(10**9).cast(money.TOTAL_TYPE), 4)
    assert evaluate(
        spark, ratio, ["49999.99", "50000", "-50000"], money.TOTAL_TYPE
    ) == [0, Decimal("0.0001"), Decimal("-0.0001")]


CENTS = st.integers(-(10**8), 10**8)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(CENTS, CENTS, CENTS.filter(bool)), min_size=30, max_size=60))
def test_money_arithmetic_matches_exact_fractions(spark, cases):
    columns = {
        name: pa.array([Decimal(c).scaleb(-2) for c in cents], pa.decimal128(18, 2))
        for name, cents in zip("apt", zip(*cases))
    }
    amount = F.col("a")
    part = F.col("p")
    total = F.col("t")
    results = spark.createDataFrame(pa.table(columns)).select(
        money.allocate(amount, money.share_of(part, total.cast("decimal(28,2)"))),
        money.included_tax(amount, F.lit(Decimal(23))),
        money.implied_rate(amount, total),
        money.rounded_ratio(
            amount.cast(money.TOTAL_TYPE), total.cast(money.TOTAL_TYPE), 4
        ),
    )
    for (a, p, t), row in zip(cases, results.collect()):
        assert [Fraction(value) for value in row] == [
            round_half_up(
                round_half_up(Fraction(a, 100) * round_half_up(Fraction(p, t), 20), 6),
                2,
            ),
            round_half_up(Fraction(a * 23, 100 * 123), 2),
            abs(round_half_up(Fraction(a, t), 4)),
            round_half_up(Fraction(a, t), 4),
        ]
