import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, desc, lit, timestamp_seconds

from gridmarket.sources.export import chart_layout, write_csv
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.table import BatchId, Table, choose_partition_days
from tests.rows import collect_sorted

MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


@pytest.fixture
def table(spark, target):
    return Table(spark, target, "day")


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), "day date, n bigint")


def add_up(df):
    return df.groupBy("day").agg(F.sum("n").alias("n"))


def test_failed_write_leaves_table_unchanged(table, rows):
    failing_df = rows((MONDAY, 2), (TUESDAY, 3)).withColumn(
        "n", assert_true(col("n") < 3).cast("long")
    )
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df)
    assert not table.exists()

    table.replace(rows((MONDAY, 1)))
    with pytest.raises(Exception, match="is not true"):
        table.merge(failing_df, add_up, BatchId("feed", 1))
    assert collect_sorted(table.read()) == [(MONDAY, 1)]
    assert not table.has_applied(BatchId("feed", 1))


def test_merge_rewrites_only_affected_partitions(table, rows):
    table.replace(rows((MONDAY, 1), (TUESDAY, 1), (None, 1)))
    unaffected_files = table.read([MONDAY]).inputFiles()
    table.merge(rows((TUESDAY, 5), (None, 5)), add_up, BatchId("feed"))
    assert collect_sorted(table.read()) == [(None, 6), (MONDAY, 1), (TUESDAY, 6)]
    assert table.read([MONDAY]).inputFiles() == unaffected_files


def test_append_is_idempotent_per_batch_id(table, rows):
    for batch_id in (
        BatchId("feed", 0),
        BatchId("feed", 1),
        BatchId("feed", 0),
        BatchId("other"),
    ):
        table.append(rows((MONDAY, 1)), batch_id)
    assert table.read().count() == 3


@pytest.mark.parametrize("partition", ["day", None])
def test_append_compacts_files_at_fragment_limit(
    spark, target, rows, monkeypatch, partition
):
    monkeypatch.setattr("gridmarket.sources.table.MAX_FRAGMENTS", 2)
    table = Table(spark, target, partition)
    for n in range(5):
        table.append(rows((MONDAY, n)), BatchId("feed", n))
    assert collect_sorted(table.read()) == [(MONDAY, n) for n in range(5)]
    assert len(table.read().inputFiles()) == 1


def test_reopened_table_keeps_partition_granularity(spark, target):
    days_df = spark.range(14).select(
        timestamp_seconds(col("id") * 86_400).alias("ts_utc")
    )
    weekly_table = Table(spark, target, "stretch", partition_days=7)
    weekly_table.replace(weekly_table.with_partition(days_df))
    reopened_table = Table(spark, target, "stretch")
    assert weekly_table.partitions() == [date(1970, 1, 1), date(1970, 1, 8)]
    assert (
        reopened_table.read_alongside(
            reopened_table.with_partition(days_df.offset(13))
        ).count()
        == 7
    )


def test_large_tables_get_daily_partitions(spark):
    assert [choose_partition_days(spark.range(0, 1, 1, n)) for n in (1, 50, 5_000)] == [
        28,
        7,
        1,
    ]


def test_emptied_table_preserves_schema(table, rows):
    table.replace(rows((MONDAY, 1)))
    table.replace_partitions(rows(), [MONDAY])
    assert table.read().dtypes == rows().dtypes
    assert table.read().isEmpty()


def test_previous_snapshot_remains_readable_after_replace(table, rows):
    table.replace(rows((MONDAY, 1)))
    snapshot_df = table.read()
    table.replace(rows((TUESDAY, 2)))
    assert collect_sorted(snapshot_df) == [(MONDAY, 1)]
    (superseded_folder,) = table.superseded_folders()
    assert superseded_folder in snapshot_df.inputFiles()[0]


def test_path_supports_spaces_and_glob_characters(spark, tmp_path, rows):
    table = Table(spark, str(tmp_path / "run [1] *"), "day")
    table.replace(rows((MONDAY, 1)))
    assert collect_sorted(table.read()) == [(MONDAY, 1)]


def test_chart_layout_uses_fixed_column_order(spark):
    df = spark.range(1).select(
        *(lit(0).alias(c) for c in ("z", "ancillary", "t", "a", "da_energy"))
    )
    chart_df = df.select(chart_layout(df, ["t"]))
    assert chart_df.columns == ["t", "Day-Ahead Energy", "Ancillary Services", "a", "z"]
    assert df.select(chart_layout(df.select("z", "t", "a"), ["t"])).columns == [
        "t",
        "z",
        "a",
    ]


def test_csv_export_is_overwritten_atomically(spark, tmp_path):
    path = tmp_path / "new" / "chart.csv"
    for n in (300_000, 2):
        write_csv(spark.range(n), str(path), [desc("id")])
    with path.open() as reader:
        write_csv(spark.range(1), str(path), ["id"])
        assert reader.read() == "id\n1\n0\n"
    assert path.read_text() == "id\n0\n" and not list(path.parent.glob("*.draft*"))


def test_writes_one_file_per_table_partition(table, rows):
    table.replace(
        rows(*((day, n) for n in range(64) for day in (MONDAY, TUESDAY))).repartition(
            16
        )
    )
    assert len(table.read().inputFiles()) == 2


def test_finds_latest_commit_without_linear_scan(spark, table, rows, monkeypatch):
    table.replace(rows((MONDAY, 1)))
    commits_dir = Path(table.path, "commits")
    state = json.loads((commits_dir / f"{1:012d}.json").read_text())
    for version in range(2, 3_001):
        state.update(version=version, properties={"n": version})
        (commits_dir / f"{version:012d}.json").write_text(json.dumps(state))
    lookups, original_exists = [], FileSystem.exists
    monkeypatch.setattr(
        FileSystem,
        "exists",
        lambda *args: lookups.append(args) or original_exists(*args),
    )
    assert Table(spark, table.path).properties() == {"n": 3_000}
    assert len(lookups) < 50
