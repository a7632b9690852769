from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from gridmarket.operators.resampling import date_spine, resample
from gridmarket.periods import DateRange
from gridmarket.plans import demand
from tests.rows import NAN, column, area_reading, collect_sorted

REPEATED_HOUR = ("2024-11-03T01:30-07:00", "2024-11-03T01:30-08:00")


def test_repeated_dst_hour_fans_out_only_when_joined_on_local_time(spark, market):
    source = market(
        area_load=[
            area_reading(ts, load=mw) for ts, mw in zip(REPEATED_HOUR, (100, 200))
        ],
        fuel_mix=[
            area_reading(ts, wind=mw, solar=NAN)
            for ts, mw in zip(REPEATED_HOUR, (1, 2))
        ],
    )
    assert column(demand.net_load(spark, source), "net_load") == [98, 99, 198, 199]
    assert column(demand.net_load(spark, source, on="ts_utc"), "net_load") == [99, 198]


def test_skewed_join_key_is_spread_across_partitions(spark, market):
    skewed_ts = "2024-05-01T12:00"
    normal_ts = "2024-05-01T12:05"
    source = market(
        area_load=[area_reading(skewed_ts, load=100), area_reading(skewed_ts, load=NAN)]
        * 750
        + [area_reading(normal_ts, load=50)],
        fuel_mix=[area_reading(skewed_ts, wind=1), area_reading(skewed_ts, wind=2)]
        * 500
        + [area_reading(normal_ts, solar=5)] * 2,
    )
    joined = demand.net_load(spark, source).select(
        "net_load", spark_partition_id().alias("task")
    )
    joined = joined.toArrow().to_pydict()
    assert Counter(joined["net_load"]) == {
        99: 375_000,
        98: 375_000,
        None: 750_000,
        45: 2,
    }
    assert max(Counter(joined["task"]).values()) < len(joined["task"]) / 4


def test_resample_emits_empty_bin_for_skipped_dst_hour(spark, market):
    source = market(
        area_load=[area_reading(f"2024-03-10T0{hour}:30", load=hour) for hour in (1, 3)]
    )
    assert [
        row[2:] for row in collect_sorted(demand.resample_load(spark, source, ["hour"]))
    ] == [
        (datetime(2024, 3, 10, 1), 1, 1, 1, 1, 1),
        (datetime(2024, 3, 10, 2), 0, 0, None, None, None),
        (datetime(2024, 3, 10, 3), 1, 3, 3, 3, 3),
    ]


def test_resample_last_value_ignores_nulls(spark):
    rows = [
        (date(2023, 12, 30), 1.0),
        (date(2023, 12, 31), None),
        (date(2025, 1, 1), 3.0),
    ]
    df = spark.createDataFrame(rows, "day date, mw double")
    yearly_df = resample(df, ["mw"], ["day", "year"], time="day").filter(
        "freq = 'year'"
    )
    assert column(yearly_df, "mw_last", "bin_label") == [1, None, 3]


@pytest.mark.parametrize(
    "freq, expected",
    [("month", ["01-31", "02-29", "03-31"]), ("quarter", ["03-31"]), ("year", [])],
)
def test_date_spine_contains_period_ends_within_range(spark, freq, expected):
    period_ends = column(
        date_spine(spark, DateRange.of("2024-01-31", "2024-04-30"), freq), "local_date"
    )
    assert [f"{end:%m-%d}" for end in period_ends] == expected


def test_ramp_uses_elapsed_hours_and_is_assigned_to_start_date(spark, market):
    loads = {"2024-03-09T23:00": 10, "2024-03-10T03:00": 25, "2024-03-10T05:00": 99}
    source = market(
        area_load=[area_reading(ts, load=mw) for ts, mw in loads.items()],
        fuel_mix=[area_reading(ts) for ts in loads],
    )
    assert collect_sorted(demand.net_load_ramps(spark, source)) == [
        ("MAIN", date(2024, 3, 9), 10, 10, 15),
        ("MAIN", date(2024, 3, 10), 25, 99, None),
    ]
