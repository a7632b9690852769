from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from gridmarket.periods import DateRange
from gridmarket.plans import curation
from gridmarket.sources.datasets import Selection
from gridmarket.sources.files import MissingSourceError
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.schemas import SchemaError
from gridmarket.sources.store import CuratedStore
from gridmarket.sources.warehouse import FolderWarehouse, FrameWarehouse
from tests.compare import assert_same_rows
from tests.landed_files import parquet, make_zip
from tests.rows import (
    column,
    to_utc,
    master_list_row,
    resource_node_row,
    price,
    make_raw_df,
    make_raw_table,
    area_reading,
    collect_sorted,
)

FEBRUARY = DateRange.of("2025-02-01", "2025-03-01")


def make_monthly_prices(lmp):
    return [
        price(f"2025-0{month}-15", lmp, node) for month in (1, 2, 3) for node in "AB"
    ]


def read_in_file_order(df, *columns):
    files = sorted(urlparse(uri).path for uri in df.inputFiles())
    tables = (pq.ParquetFile(file).read(list(columns)) for file in files)
    return [tuple(row.values()) for table in tables for row in table.to_pylist()]


def test_reuses_committed_table(spark, market, target):
    curation.curate_energy_prices(
        spark, market(energy_prices=make_monthly_prices(1)), target
    )
    rerun_df = curation.curate_energy_prices(
        spark, market(energy_prices=make_monthly_prices(2)), target
    )
    assert column(rerun_df, "lmp") == [1] * 6


def test_rebuilds_table_after_interrupted_commit(spark, market, target, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "create", raise_interrupted)
        curation.curate_energy_prices(
            spark, market(energy_prices=make_monthly_prices(1)), target
        )
    assert list(Path(target).rglob("*.parquet"))
    rerun_df = curation.curate_energy_prices(
        spark, market(energy_prices=make_monthly_prices(2)), target
    )
    assert column(rerun_df, "lmp") == [2] * 6


def test_month_refresh_leaves_other_partitions_unchanged(spark, market, target):
    before_df = curation.curate_energy_prices(
        spark, market(energy_prices=make_monthly_prices(1)), target
    )
    corrected_source = market(energy_prices=make_monthly_prices(2))
    after_df = curation.curate_energy_prices(
        spark, corrected_source, target, refresh_month="2025-02-20"
    )
    assert column(after_df, "lmp", "ts_utc") == [1, 1, 2, 2, 1, 1]
    changed_files = set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    assert len(changed_files) == 2 and all(
        "=2025-02-01/" in file for file in changed_files
    )


def test_unknown_columns_pass_through(spark, market):
    table = make_raw_table("energy_prices", make_monthly_prices(1)).append_column(
        "loss.price", pa.array([0.5] * 6)
    )
    cleaned_df = curation.curate_energy_prices(spark, market(energy_prices=table))
    assert cleaned_df.columns[-1] == "loss.price" and cleaned_df.first()[-1] == 0.5


def test_tables_are_written_in_sort_order(spark, tiny):
    rt_prices = read_in_file_order(
        curation.curate_energy_prices(spark, tiny, market="rt"), "local_time"
    )
    assert rt_prices == sorted(rt_prices)
    all_prices = read_in_file_order(
        curation.curate_energy_prices(spark, tiny), "market", "local_time"
    )
    assert all_prices == sorted(all_prices)
    volumes = read_in_file_order(
        curation.curate_index_volume(spark, tiny), "local_time", "market"
    )
    assert volumes == sorted(volumes, key=lambda row: (row[0], row[1] is None, row[1]))
    batteries = read_in_file_order(curation.curate_master_list(spark, tiny), "cod")
    assert batteries == sorted(batteries, reverse=True)


def test_all_read_paths_return_same_filtered_rows(spark, market, tmp_path):
    def pull_prices(source, folder, **filters):
        filters = filters or {"nodes": "A", "dates": FEBRUARY}
        return curation.warehouse_price_pull(
            spark, source, str(tmp_path / folder), "da", **filters
        )

    misdated_row = price("2025-01-31T23", 7, "A", opr_dt=date(2025, 2, 1))
    rows = [*make_monthly_prices(1), misdated_row, price("2025-02-15", 9, "A", "RTM")]
    warehouse_df = pull_prices(market(energy_prices=rows), "direct")
    assert column(warehouse_df, "lmp") == [1, 7]

    pull_prices(market(energy_prices=rows), "cleaned", nodes=["A", "B"])
    assert_same_rows(pull_prices(None, "cleaned"), warehouse_df)

    landing_dir = tmp_path / "landed/landing/energy_prices_da"
    landing_dir.mkdir(parents=True)
    pq.write_table(make_raw_table("energy_prices", rows), landing_dir / "drop.parquet")
    assert_same_rows(pull_prices(None, "landed"), warehouse_df)

    store = CuratedStore(
        spark, tmp_path / "pulled", market(energy_prices=rows), land_pulls=True
    )
    store.raw("energy_prices")
    assert_same_rows(pull_prices(None, "pulled"), warehouse_df)


def test_store_raw_read_keeps_unknown_market_runs(spark, market, target):
    store = CuratedStore(
        spark, target, market(energy_prices=[price("2025-01-01", 1, run="HASP")])
    )
    assert column(store.raw("energy_prices"), "market_run_id") == ["HASP"]


def test_table_is_not_reused_for_wider_selection(spark, market, target):
    source = market(energy_prices=make_monthly_prices(1))
    curation.warehouse_price_pull(spark, source, target, "da", "A", FEBRUARY)
    with pytest.raises(MissingSourceError, match="no source for energy_prices_da"):
        curation.warehouse_price_pull(spark, None, target, "da", ["A", "B"], FEBRUARY)
    assert curation.warehouse_price_pull(spark, source, target, "da", "A").count() == 3


def test_filters_rows_by_snapshot_date(spark, market, target):
    source = market(
        resource_nodes=[
            resource_node_row("R", "A"),
            resource_node_row("R", "B", "2025-06-01"),
        ],
        master_list=[master_list_row(1, "R"), master_list_row(2, "R", "2025-06-01")],
        energy_prices=make_monthly_prices(1),
    )
    for snapshot_date, nodes in (
        ("2025-06-30", ["A"]),
        ("2025-06-01", ["B"]),
        ("2025-06-02", []),
    ):
        mappings_df = curation.curate_resource_nodes(
            spark, source, target, snapshot_date
        )
        assert column(mappings_df, "node_id") == nodes
        prices_df = curation.curate_battery_node_prices(
            spark, source, target, "da", snapshot=snapshot_date
        )
        assert column(prices_df, "node") == nodes * 3


@pytest.mark.parametrize(
    "job",
    [
        curation.warehouse_price_pull,
        curation.curate_battery_node_prices,
        curation.curate_as_prices,
    ],
)
def test_rejects_unknown_market(spark, tiny, job):
    with pytest.raises(ValueError, match="unknown market"):
        job(spark, tiny, market="fmm")


def test_fuel_mix_files_are_unioned_by_column_name(spark, tmp_path, target):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    local_ts = "2024-11-03T01:30:00-07:00"
    (input_dir / "a.csv").write_text(
        f"wind,coal,solar,interval_start_utc,interval_start_local,baa_id\n2,9,1,{local_ts},{local_ts},A\n"
    )
    time_columns = {
        "interval_start_local": [local_ts],
        "interval_start_utc": [to_utc(local_ts)],
    }
    (input_dir / "b.zip").write_bytes(
        make_zip({"b": parquet(baa_id=["B"], solar=[3], wind=[4], **time_columns)})
    )

    cleaned_df = curation.curate_fuel_mix(spark, None, target, files=str(input_dir))
    assert collect_sorted(
        cleaned_df, "baa_id", "solar", "wind", "natural_gas", "coal"
    ) == [
        ("A", 1, 2, None, 9),
        ("B", 3, 4, None, None),
    ]
    assert [str(ts) for ts in column(cleaned_df, "local_time")] == [
        "2024-11-03 01:30:00"
    ] * 2


def test_reads_source_table_from_directory_of_raw_files(spark, tmp_path):
    (tmp_path / "area_load").mkdir()
    table = make_raw_table("area_load", [area_reading("2024-01-01", load=5)])
    pq.write_table(table, tmp_path / "area_load/day.parquet")
    assert column(curation.curate_load(spark, tmp_path), "load_mw") == [5]


def test_curate_load_raises_without_raw_files(spark, tmp_path):
    (tmp_path / ".DS_Store").write_bytes(b"\0")
    with pytest.raises(MissingSourceError, match="no raw files"):
        curation.curate_load(spark, None, files=str(tmp_path))
    with pytest.raises(MissingSourceError, match="area_load"):
        curation.curate_load(spark, tmp_path)


def test_failed_refresh_keeps_completed_datasets(spark, market, target):
    def refresh(**tables):
        return curation.refresh_all_datasets(
            spark, market(**tables), target, ["area_load", "fuel_mix"]
        )

    initial_rows = [area_reading("2024-01-31T23")]
    updated_rows = [area_reading("2024-01-31T23"), area_reading("2024-02-01")]
    with pytest.raises(MissingSourceError):
        refresh(area_load=initial_rows)
    assert collect_sorted(
        refresh(area_load=updated_rows, fuel_mix=updated_rows),
        "dataset",
        "month_start",
        "n_rows",
    ) == [
        ("area_load", date(2024, 1, 1), 1),
        ("fuel_mix", date(2024, 1, 1), 1),
        ("fuel_mix", date(2024, 2, 1), 1),
    ]


def test_refresh_reads_shared_source_once_for_both_markets(
    spark, market, target, monkeypatch
):
    hour = "2025-01-31T23"
    rows = [
        price(hour, 1),
        price(hour, None, None, "RTM"),
        price(hour, 3, run="RUC"),
    ] * 2
    reads, original_raw = [], FolderWarehouse.raw

    def spy_raw(warehouse, name, *args):
        reads.append(name)
        return original_raw(warehouse, name, *args)

    monkeypatch.setattr(FolderWarehouse, "raw", spy_raw)
    tables = ["energy_prices_rt", "energy_prices_da", "energy_prices_rt"]
    manifest_df = curation.refresh_all_datasets(
        spark, market(energy_prices=rows), target, tables
    )
    assert collect_sorted(manifest_df, "dataset", "month_start", "n_rows") == [
        ("energy_prices_da", date(2025, 1, 1), 2),
        ("energy_prices_rt", date(2025, 1, 1), 2),
    ]
    assert reads == ["energy_prices"]


def test_refresh_builds_only_missing_requested_markets(spark, market, target):
    def refresh(n_copies, *markets, rebuild=False):
        rows = [price("2025-01-15", 1, run=run) for run in ("DAM", "RTM")] * n_copies
        source = market(energy_prices=rows)
        tables = [f"energy_prices_{name}" for name in markets]
        manifest_df = curation.refresh_all_datasets(
            spark, source, target, tables, rebuild
        )
        return column(manifest_df, "n_rows", "dataset")

    assert refresh(1, "rt") == [1]
    assert refresh(2, "da", "rt") == [2, 1]
    assert refresh(3, "da", "rt", rebuild=True) == [3, 3]


def test_large_multi_market_sort_preserves_parallelism_and_order(spark, target):
    rows = [
        price(f"2025-01-{1 + n % 28:02}", n, run=("DAM", "RTM")[n % 2])
        for n in range(2_000)
    ]
    source = FrameWarehouse(
        energy_prices=make_raw_df(spark, "energy_prices", rows).repartition(6)
    )
    stored_df = curation.curate_energy_prices(spark, source, target)
    assert len(stored_df.inputFiles()) >= 2 * int(
        spark.conf.get("spark.sql.shuffle.partitions")
    )
    actual = read_in_file_order(stored_df, "market", "local_time")
    assert len(actual) == len(rows) and actual == sorted(actual)


def test_rejects_unknown_dataset_before_writing(spark, tiny, target):
    with pytest.raises(ValueError, match="unknown dataset"):
        curation.refresh_all_datasets(spark, tiny, target, ["area_load", "weather"])
    assert not Path(target).exists()


def test_store_retains_all_snapshots_and_node_selections(spark, market, target):
    source = market(
        resource_nodes=[
            resource_node_row("R", "A"),
            resource_node_row("R", "B", "2025-01-01"),
        ],
        energy_prices=make_monthly_prices(1),
    )
    for warehouse in (source, None):
        for snapshot_date, node in (("2025-06-30", "A"), ("2025-01-01", "B")):
            mappings_df = curation.curate_resource_nodes(
                spark, warehouse, target, snapshot_date
            )
            assert column(mappings_df, "node_id") == [node]
            prices_df = curation.warehouse_price_pull(
                spark, warehouse, target, "da", node
            )
            assert column(prices_df, "node") == [node] * 3
    assert (
        curation.warehouse_price_pull(spark, None, target, "da", ["A", "B"]).count()
        == 6
    )


def test_wider_selection_writes_only_new_rows(spark, market, target):
    def curate_prices(lmp, selection, rebuild=False):
        store = CuratedStore(
            spark, target, market(energy_prices=make_monthly_prices(lmp))
        )
        return store.cleaned("energy_prices", "da", selection, rebuild)

    narrow_df = curate_prices(1, Selection.of(FEBRUARY, "A"))
    wider_df = curate_prices(2, Selection(DateRange.of("2025-02-01", "2025-04-01")))
    assert column(wider_df, "lmp", "ts_utc", "node") == [1, 2, 2, 2]
    assert set(narrow_df.inputFiles()) < set(wider_df.inputFiles())
    curate_prices(3, Selection.of(FEBRUARY, "B"), rebuild=True)
    assert column(curate_prices(4, Selection()), "lmp", "ts_utc", "node") == [
        4,
        4,
        1,
        3,
        2,
        2,
    ]


def test_malformed_load_file_blocks_write_until_fixed(spark, tmp_path, target):
    input_dir = tmp_path / "files"
    input_dir.mkdir()
    table = make_raw_table("area_load", [area_reading("2024-01-01", load=5)])
    pq.write_table(table, input_dir / "good.parquet")
    (input_dir / "bad.csv").write_text("<html>503</html>")
    with pytest.raises(SchemaError, match="bad.csv"):
        curation.curate_load(spark, None, target, str(input_dir))
    pq.write_table(table, input_dir / "bad.csv")
    assert column(
        curation.curate_load(spark, None, target, str(input_dir)), "load_mw"
    ) == [5, 5]
