import csv
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from gridmarket.functions.labels import (
    BY_MARKET,
    BY_RUN,
    BY_SERVICE,
    COARSE,
    ServiceGrouping,
    display_label,
)
from gridmarket.operators.revenue import long_index
from gridmarket.plans.charts import index_lookback, revenue_waterfall
from gridmarket.plans.index import revenue_index, revenue_index_per_mwh
from gridmarket.sources.warehouse import open_source
from tests.compare import assert_same_rows
from tests.rows import NAN, award, capacity, column, collect_sorted


def apply_to_labels(spark, function, labels):
    return list(
        spark.range(1).select(*(function(lit(label)) for label in labels)).first()
    )


def read_csv(path):
    return list(csv.reader(Path(path).read_text().splitlines()))


@pytest.mark.parametrize(
    "grouping, expected",
    [
        (BY_MARKET, ["da_energy", "rt_energy", "as", "as", "as", "as"]),
        (COARSE, ["energy", "energy", "as", "as", "as", "as"]),
        (BY_RUN, ["ifm_energy", "ruc_energy", "as", "as", "as", "as"]),
        (BY_SERVICE, ["ifm_energy", "ruc_energy", "ru", "", " energy", ""]),
    ],
)
def test_classify_splits_labels_on_first_space(spark, grouping, expected):
    labels = ["ifm energy", "ruc energy", "fmm ru", "energy", "ifm  energy", None]
    assert apply_to_labels(spark, grouping.classify, labels) == expected


def test_display_label_expands_known_abbreviations(spark):
    assert apply_to_labels(
        spark, display_label, ["rtd_energy", "ifm nr", "IFM;;ru-x"]
    ) == [
        "Real-Time Dispatch Energy",
        "Integrated Forward Market nr",
        "IFM  Regulation Up x",
    ]


def test_index_is_zero_without_revenue_and_null_without_capacity(spark, market):
    revenues = {
        "ifm energy": 100,
        "fmm energy": 30,
        "ruc energy": 10,
        "ifm ru": 20,
        "ifm rd": NAN,
    }
    source = market(
        index_revenue=[
            *(
                award("2024-01-01", label, revenue=value)
                for label, value in revenues.items()
            ),
            award("2024-01-01T00:05", "rtd energy", revenue=-20),
            award("2024-01-02", "ifm energy", revenue=50),
            award("2024-01-03", "ifm energy", revenue=50),
        ],
        index_capacity=[capacity("2024-01-01", 10), capacity("2024-01-03", 0)],
    )
    assert collect_sorted(revenue_index(spark, source)) == [
        (datetime(2024, 1, 1), 10, 4, 2),
        (datetime(2024, 1, 1, 0, 5), 0, -2, 0),
        (datetime(2024, 1, 2), None, None, None),
        (datetime(2024, 1, 3), None, None, None),
    ]


def test_repeated_dst_hour_is_summed_in_local_time(spark, market):
    timestamps = ("2024-11-03T01:30-07:00", "2024-11-03T01:30-08:00")
    source = market(
        index_revenue=[award(ts, "ifm energy", revenue=10) for ts in timestamps],
        index_capacity=[capacity("2024-11-03", 5)],
    )
    assert collect_sorted(revenue_index(spark, source)) == [
        (datetime(2024, 11, 3, 1, 30), 4, 0, 0)
    ]
    assert column(revenue_index(spark, source, on="ts_utc"), "da_energy") == [2, 2]


def test_total_is_independent_of_grouping(spark, tiny):
    totals = [
        revenue_index(spark, tiny, grouping=grouping)
        .drop("local_time")
        .toPandas()
        .sum()
        .sum()
        for grouping in (
            BY_MARKET,
            COARSE,
            BY_RUN,
            BY_SERVICE,
            ServiceGrouping("merged", "by_service"),
        )
    ]
    assert totals == pytest.approx([totals[0]] * 5)


def test_pivot_supports_arbitrary_labels_as_column_names(spark, market):
    labels = ["ifm energy", "IFM Energy", "x a.b`c", "x capacity", "x"]
    source = market(
        index_revenue=[
            award("2024-01-01", label, revenue=n) for n, label in enumerate(labels)
        ],
        index_capacity=[capacity("2024-01-01", 1)],
    )
    index_df = revenue_index(
        spark, source, grouping=ServiceGrouping("merged", "by_service")
    )
    assert index_df.columns[1:] == [
        "unlabelled",
        "Energy",
        "a.b`c",
        "capacity",
        "energy",
    ]
    assert index_df.first()[1:] == (4, 1, 2, 3, 0)


def test_long_index_is_unchanged_when_labels_exceed_max_listed(spark, messy):
    warehouse = open_source(spark, messy)
    inputs = warehouse.cleaned("index_revenue"), warehouse.cleaned("index_capacity")
    assert_same_rows(long_index(*inputs, max_listed=2), long_index(*inputs))


def test_unknown_arguments_are_rejected(spark, tiny):
    with pytest.raises(ValueError, match="unknown normalisation"):
        revenue_index_per_mwh(spark, tiny, norm="kw")
    with pytest.raises(ValueError, match="unknown energy grouping"):
        ServiceGrouping(energy="by_node")
    with pytest.raises(ValueError, match="unknown frequency"):
        index_lookback(spark, tiny, freq="fortnight")


def test_lookback_averages_blocks_and_keeps_empty_months(spark, market, target):
    revenue_by_day = {
        "2023-12-31": 99,
        "2024-01-05": 10,
        "2024-02-05": 20,
        "2024-04-05": 40,
        "2024-05-05": 50,
    }
    source = market(
        index_revenue=[
            award(day, "ifm ru", revenue=value) for day, value in revenue_by_day.items()
        ],
        index_capacity=[capacity(day, 1) for day in revenue_by_day],
    )
    monthly_df = index_lookback(spark, source, target, block_size=2)
    assert column(monthly_df, "average", "month_end") == [15, 15, 20, 20, 50]
    header, *rows = read_csv(f"{target}/index/monthly_lookback.csv")
    assert header[1:] == [
        "Day-Ahead Energy",
        "Real-Time Energy",
        "Ancillary Services",
        "Average",
    ]
    assert [row[0][5:] for row in rows] == ["01-31", "02-29", "03-31", "04-30", "05-31"]

    quarterly_df = index_lookback(spark, source, target, freq="quarter", block_size=0)
    assert collect_sorted(quarterly_df) == [
        (date(2024, 3, 31), 0, 0, 30),
        (date(2024, 6, 30), 0, 0, 90),
    ]


def test_waterfall_starts_with_total_and_excludes_ruc_energy(spark, market, target):
    revenues = {"ifm energy": (10, 7), "fmm ru": (4, 6), "ruc energy": (1, 5)}
    days = ("2024-02-01", "2025-02-01")
    source = market(
        index_revenue=[
            *(
                award(d, label, revenue=v)
                for label in revenues
                for d, v in zip(days, revenues[label])
            ),
            award("2024-09-01", "ifm sr", revenue=8),
        ],
        index_capacity=[capacity(day, 1) for day in (*days, "2024-09-01")],
    )
    expected_bars = [
        (1, "Jan 01, 2024 to Jun 30, 2024", 14),
        (2, "Integrated Forward Market Energy", -3),
        (3, "Regulation Up", 2),
        (4, "Spinning Reserve", 0),
        (5, "Jan 01, 2025 to Jun 30, 2025", None),
    ]
    assert revenue_waterfall(spark, source, target).collect() == expected_bars
    exported_rows = read_csv(f"{target}/index/waterfall.csv")
    assert [label for label, _ in exported_rows[1:]] == [
        label for _, label, _ in expected_bars
    ]


def test_pivot_supports_high_cardinality_and_explicit_services(spark, market):
    source = market(
        index_revenue=[
            award("2024-05-01", f"ifm s{n}", revenue=n) for n in range(1_001)
        ],
        index_capacity=[capacity("2024-05-01", 2)],
    )
    assert len(revenue_index(spark, source, grouping=BY_SERVICE).columns) == 1_002
    selected_df = revenue_index(
        spark, source, grouping=BY_SERVICE, services=["s8", "absent"]
    )
    assert collect_sorted(selected_df.drop("local_time")) == [(4, 0)]
