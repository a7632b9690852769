from datetime import timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit

from gridmarket.operators.joins import filter_by_keys, intersect_keys, union_keys
from gridmarket.periods import market_now
from gridmarket.plans import reads
from gridmarket.plans.extract import warehouse_sql_extract
from gridmarket.plans.index import revenue_index
from gridmarket.sources.files import MissingSourceError
from gridmarket.sources.schemas import SchemaError
from gridmarket.sources.table import Table
from gridmarket.sources.warehouse import (
    CatalogWarehouse,
    FrameWarehouse,
    JdbcWarehouse,
    open_source,
)
from tests.compare import assert_same_rows
from tests.rows import award, capacity, column, price, make_raw_table, collect_sorted


def test_date_range_is_half_open_and_ends_before_today_by_default(spark, market):
    today = market_now().date()
    days = [today - timedelta(days=n) for n in (3, 2, 1, -1)]
    source = market(index_capacity=[capacity(str(day), 1) for day in days])
    assert (
        column(reads.read_index_capacity(spark, source, days[1]), "date") == days[1:3]
    )
    assert (
        column(reads.read_index_capacity(spark, source, days[0], days[2]), "date")
        == days[:2]
    )


def test_read_range_sorts_by_timestamp_when_ordered(spark, messy):
    df = reads.read_range(spark, messy, "index_revenue", ordered=True)
    timestamps = df.toArrow()["timestamp"].to_pylist()
    assert timestamps and timestamps == sorted(timestamps)


def test_volumes_are_filtered_by_operating_day_or_utc_timestamp(spark, market):
    source = market(index_volume=[award("2024-12-31T20:00", "ifm ru")])
    assert reads.read_contracted_volumes(spark, source, "2025-01-01").count() == 0
    assert reads.read_index_volume(spark, source, "2025-01-01").count() == 1


@pytest.mark.parametrize(
    "nodes, expected", [("A", "A"), (["A", "C"], "AC"), ([], ""), (None, "ABC")]
)
def test_prices_are_filtered_by_market_and_nodes(spark, market, nodes, expected):
    source = market(
        energy_prices=[
            price("2025-02-01", 1, node, run)
            for node in "ABC"
            for run in ("DAM", "RTM")
        ]
    )
    prices_df = reads.read_energy_prices(spark, source, market="rt", nodes=nodes)
    assert collect_sorted(prices_df, "node", "market_run_id") == [
        (node, "RTM") for node in expected
    ]


def test_schema_error_lists_all_violations(spark, market):
    table = make_raw_table("index_revenue", []).drop_columns(["market", "revenue"])
    source = market(
        index_revenue=table.append_column("revenue", pa.array([], pa.string()))
    )
    with pytest.raises(
        SchemaError, match="market is missing; column revenue is string"
    ):
        revenue_index(spark, source)


def test_missing_source_error_includes_table_name(spark, market):
    with pytest.raises(MissingSourceError, match="index_capacity"):
        revenue_index(spark, market(index_revenue=[]))


def test_dataframe_source_resolves_columns_case_insensitively(spark, tiny):
    def read_uppercased(name):
        df = spark.read.parquet(f"{tiny}/{name}.parquet")
        return df.toDF(*map(str.upper, df.columns))

    warehouse = FrameWarehouse(
        **{name: read_uppercased(name) for name in ("index_revenue", "index_capacity")}
    )
    assert_same_rows(revenue_index(spark, warehouse), revenue_index(spark, tiny))


def test_catalog_tables_are_unioned(spark, tiny):
    for name in ("da", "rt"):
        open_source(spark, tiny).raw("energy_prices", name).createOrReplaceTempView(
            f"lmp_{name}"
        )
    catalog = CatalogWarehouse(spark, {"energy_prices": ["lmp_da", "lmp_rt"]})
    assert_same_rows(
        *(reads.read_energy_prices(spark, s, market="rt") for s in (catalog, tiny))
    )


@pytest.mark.parametrize("name", ["index_capacity", "index_revenue"])
def test_jdbc_read_is_partitioned_with_predicate_pushdown(spark, tiny, name):
    # Embedded in-memory database: it runs in the test JVM and opens no port.
    url = "jdbc:derby:memory:warehouse;create=true"
    open_source(spark, tiny).raw(name).write.jdbc(url, name)
    warehouse = JdbcWarehouse(spark, url, {name: name}, connections=4)

    df = reads.read_range(spark, warehouse, name, "2024-06-01", "2025-02-01")
    assert df.rdd.getNumPartitions() == 4
    assert "*GreaterThanOrEqual" in df._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(
        df, reads.read_range(spark, tiny, name, "2024-06-01", "2025-02-01")
    )
    count_df = warehouse.sql(f"SELECT count(*) AS n FROM {name}")
    assert count_df.first()[0] == warehouse.raw(name).count()


@pytest.mark.parametrize("broadcast_limit", [0, 10**6])
def test_filter_by_keys_does_not_duplicate_rows_or_match_nulls(spark, broadcast_limit):
    def make_keys_df(*values):
        return spark.range(1).select(explode(lit(list(values))).alias("node"))

    df = make_keys_df("A", "A", "B", "C", "D", None).select(lit(1).alias("lmp"), "node")
    left_keys = make_keys_df("A", "A", "B", None)
    right_keys = make_keys_df("A", "C", None)
    union_df = filter_by_keys(df, union_keys(left_keys, right_keys), broadcast_limit)
    assert collect_sorted(union_df) == [(1, node) for node in "AABC"]
    intersection_df = filter_by_keys(
        df, intersect_keys(left_keys, right_keys), broadcast_limit
    )
    assert collect_sorted(intersection_df) == [(1, "A"), (1, "A")]


def test_extract_is_idempotent_and_writes_raw_rows_in_order(spark, target):
    rows = [
        price("2025-01-02", float("nan")),
        price("2025-01-01", 3),
        price("2024-12-31", 9),
    ]
    spark.createDataFrame(
        make_raw_table("energy_prices", rows)
    ).createOrReplaceTempView("lmp_history")
    warehouse = CatalogWarehouse(spark, {"energy_prices": "lmp_history"})
    for _ in range(2):
        totals_df = warehouse_sql_extract(
            spark, warehouse, target, ["energy_prices_da"]
        )
    assert collect_sorted(totals_df, "n_rows", "n_missing", "measure_sum") == [
        (1, 0, 3),
        (1, 1, None),
    ]
    extracted_df = Table(spark, f"{target}/extract/energy_prices_da").read()
    assert [str(row.lmp) for row in extracted_df.collect()] == ["3.0", "nan"]
    with pytest.raises(ValueError, match="unknown dataset"):
        warehouse_sql_extract(spark, warehouse, target, ["weather"])
    with pytest.raises(MissingSourceError, match="no table for index_price"):
        warehouse_sql_extract(spark, warehouse, target, ["index_price"])
