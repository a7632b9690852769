from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import col, lit, posexplode

from gridmarket.functions import clock
from gridmarket.periods import DateRange, Period, market_now, tag_periods
from tests.rows import ZONE, column, to_utc, price, make_raw_df, collect_sorted

DST_TRANSITIONS = ("2024-03-10T00:00Z", "2024-11-03T00:00Z", "1969-12-31T20:00Z")
INSTANTS = sorted(
    to_utc(start) + timedelta(minutes=15 * n, microseconds=n % 3 - 1)
    for start in DST_TRANSITIONS
    for n in range(60)
)


@pytest.fixture(scope="module")
def instants(spark):
    raw_df = make_raw_df(spark, "energy_prices", [price(ts, 0.0) for ts in INSTANTS])
    return raw_df.select(col("intervalstarttime").alias("ts_utc"))


def wall_clock(at):
    return at.astimezone(ZONE).replace(tzinfo=None)


def parse_texts(spark, parser, texts):
    texts_df = spark.range(1).select(posexplode(lit(list(texts))))
    return dict(
        zip(texts, column(texts_df.withColumn("value", parser("col")), "value", "pos"))
    )


def test_local_time_conversions_match_tz_database(instants):
    converted_df = instants.select(
        "ts_utc",
        clock.local_time("ts_utc").alias("time"),
        clock.local_date("ts_utc").alias("date"),
        clock.local_hour("ts_utc").alias("hour"),
        clock.utc_hour("ts_utc").alias("utc_hour"),
    )
    assert collect_sorted(converted_df) == [
        (
            ts,
            local,
            local.date(),
            local.hour,
            ts.replace(minute=0, second=0, microsecond=0),
        )
        for ts, local in zip(INSTANTS, map(wall_clock, INSTANTS))
    ]


@pytest.mark.parametrize("closed", [True, False])
@pytest.mark.parametrize(
    "start, end",
    [
        ("2024-03-10", "2024-11-03"),
        ("2024-03-10T02:30", "2024-11-03T01:30"),
        ("2024-11-03T01:15", "2024-11-03T01:45"),
        ("2024-03-09T20:00", "2024-03-10T02:15"),
    ],
)
def test_tag_periods_filters_by_local_time_bounds(instants, start, end, closed):
    period = Period.of("p", start, end, closed)
    assert column(tag_periods(instants, [period]), "ts_utc") == [
        ts
        for ts, local in zip(INSTANTS, map(wall_clock, INSTANTS))
        if period.start <= local < period.end or (closed and local == period.end)
    ]


def test_tag_periods_emits_one_row_per_overlapping_period(instants):
    periods = [Period.of(name, "2024-11-03", "2024-11-03T00:10") for name in "ab"]
    assert column(tag_periods(instants, periods), "period") == ["a", "b"]
    with pytest.raises(ValueError, match="distinct names"):
        tag_periods(instants, periods[:1] * 2)


def test_period_length_and_label():
    period = Period.of("p", "2024-01-01T12:00", "2024-06-30")
    assert period.elapsed_days == 180
    assert period.label("-") == "Jan 01, 2024-Jun 30, 2024"
    with pytest.raises(ValueError, match="ends before"):
        Period.of("p", "2024-02-01", "2024-01-01")


def test_missing_end_defaults_to_now():
    before = market_now()
    assert before <= Period.of("p", "2024-01-01").end <= market_now()
    assert before.date() <= DateRange.of("2024-01-01").final <= market_now().date()


def test_parse_registry_time_drops_offset_and_returns_null_for_invalid_input(spark):
    expected = {
        " 2024-03-10 ": datetime(2024, 3, 10),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-06-08 23:00:00-08:00": datetime(2024, 6, 8, 23),
        **dict.fromkeys(
            ["", "TBD", "2024-02-30", "2024-6-8", "2024-06-08 05:00", "2024-06-08\n"]
        ),
    }
    assert parse_texts(spark, clock.parse_registry_time, expected) == expected


def test_parse_leading_date_ignores_trailing_text(spark):
    expected = {
        "2024-06-08, or so": date(2024, 6, 8),
        " 2024-06-08": None,
        "2024": None,
    }
    assert parse_texts(spark, clock.parse_leading_date, expected) == expected


def test_parse_instant_defaults_to_utc(spark):
    midnight = to_utc("2024-03-10T00:00Z")
    valid_inputs = (
        "2024-03-10",
        "2024-03-10 00:00",
        "2024-03-10T00:00:00.000",
        "2024-03-09T16:00-08",
    )
    expected = {
        **dict.fromkeys(valid_inputs, midnight),
        "12:00": None,
        "now": None,
        "2024": None,
    }
    assert parse_texts(spark, clock.parse_instant, expected) == expected
