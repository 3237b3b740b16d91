"""Unit tests for the column functions that implement the business rules."""

import unicodedata
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyloom.functions.columns import (
    all_not_null,
    fingerprint_columns,
    null_column_names,
)
from tallyloom.functions.dates import (
    date_literal,
    format_year_month,
    periods_between,
    timestamp_ntz_literal,
)
from tallyloom.functions.money import mean_price, net_amount, platform_fee
from tallyloom.functions.statuses import is_done, status_rank, status_from_rank
from tallyloom.functions.text import normalize_text, trim_and_lower


def evaluate(spark, *columns):
    return list(spark.sql("SELECT 1").select(*columns).first())


def decimal_literal(text):
    return F.lit(text).cast("decimal(35,2)")


def test_money_rounds_half_away_from_zero(spark):
    fees = evaluate(
        spark,
        *(platform_fee(decimal_literal(text)) for text in ("25", "-25", "24.99", None)),
    )
    assert fees == [3, -3, 2, None]
    net_amounts = evaluate(
        spark, net_amount(decimal_literal("0.05")), net_amount(decimal_literal("-0.05"))
    )
    assert net_amounts == [Decimal("0.05"), Decimal("-0.05")]


def test_amounts_that_overflow_become_null_instead_of_failing(spark):
    in_range = decimal_literal("11111111111111.10")
    out_of_range = decimal_literal("11111111111111.11")
    net_amounts = evaluate(
        spark,
        *(net_amount(value, "decimal(15,2)") for value in (in_range, out_of_range)),
    )
    assert net_amounts == [Decimal("9999999999999.99"), None]


@pytest.mark.parametrize(
    "turnover, orders, mean",
    [
        ("49999.99", 10**7, "0.00"),
        ("50000", 10**7, "0.01"),
        ("499999999.99", 10**11, "0.00"),
        ("-0.03", 2, "-0.02"),
        ("199999999.98", 2, "99999999.99"),
        ("199999999.99", 2, None),
        (None, 0, None),
    ],
)
def test_mean_price_is_rounded_only_once(spark, turnover, orders, mean):
    mean_col = mean_price(
        decimal_literal(turnover), F.lit(orders).cast("bigint"), "decimal(10,2)"
    )
    assert evaluate(spark, mean_col) == [mean and Decimal(mean)]


def test_statuses_are_case_sensitive_and_null_is_not_counted(spark):
    df = spark.sql(
        "SELECT explode(array('done', 'Done', 'delivery', NULL)) AS order_status"
    )
    actual = df.select(
        ~is_done(), status_rank(), status_from_rank(status_rank())
    ).collect()
    assert actual == [
        (False, 4, "done"),
        (True, 0, None),
        (True, 3, "delivery"),
        (None, 0, None),
    ]


def test_periods_are_calendar_months(spark):
    days = (date(2024, 12, 31), date(2025, 1, 1))
    assert evaluate(spark, *(format_year_month(date_literal(day)) for day in days)) == [
        "2024-12",
        "2025-01",
    ]
    assert periods_between("2024-11", "2025-01") == ["2024-11", "2024-12", "2025-01"]


@pytest.mark.parametrize(
    "first, last", [("2024-05", "2024-04"), ("2024-13", "2025-01"), ("May", "June")]
)
def test_invalid_month_range_raises(first, last):
    with pytest.raises(ValueError):
        periods_between(first, last)


def test_timestamp_literals_have_no_time_zone(spark):
    # The second timestamp falls in a daylight saving gap in the test session's time zone.
    timestamps = [datetime(2024, 12, 10), datetime(2024, 9, 29, 2, 30, 0, 1)]
    assert (
        evaluate(
            spark,
            timestamp_ntz_literal(timestamps[0].date()),
            timestamp_ntz_literal(timestamps[1]),
        )
        == timestamps
    )
    with pytest.raises(ValueError):
        timestamp_ntz_literal(datetime(2024, 12, 10, tzinfo=timezone.utc))


def test_null_columns_are_listed_in_order_and_empty_string_is_not_null(spark):
    df = spark.sql("SELECT NULL AS a, '' AS b, NULL AS c")
    result_df = df.select(
        null_column_names("cba"),
        null_column_names("b"),
        all_not_null("ab"),
        all_not_null("b"),
    )
    assert result_df.collect() == [("c,a", "", False, True)]


def test_fingerprints_distinguish_null_positions_and_column_boundaries(spark):
    pairs = "('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a'), ('ab', 'c'), ('a', 'bc'), ('a', NULL)"
    df = spark.sql(f"SELECT * FROM VALUES {pairs} AS pairs(x, y)")
    assert df.select(fingerprint_columns("xy")).distinct().count() == 6


def test_normalize_text_lowercases_and_strips_accents_and_punctuation(spark):
    texts = (
        "  ZOË  D'Arc-Lé ",
        unicodedata.normalize("NFD", "Zoë D’Arc Le"),
        "Ёлка",
        " - ",
    )
    actual = evaluate(spark, *(normalize_text(F.lit(text)) for text in texts))
    assert actual == ["zoe darc le", "zoe darc le", "елка", None]


def test_trim_and_lower_preserves_accents_and_inner_spaces(spark):
    assert evaluate(
        spark, trim_and_lower(F.lit(" ZOË  Lé ")), trim_and_lower(F.lit("  "))
    ) == ["zoë  lé", None]
