"""Tests that exports and releases are published atomically."""

from pathlib import Path

import pytest
from py4j.clientserver import ClientServerConnection
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from gridmarket.periods import Period
from gridmarket.plans import charts, release
from gridmarket.sources.export import publish_csv_parts, read_csv, write_csv
from gridmarket.sources.filesystem import FileSystem
from gridmarket.sources.publication import Publication
from tests.compare import assert_same_rows
from tests.rows import column, collect_sorted


def stop(*_, **__):
    raise InterruptedError


def read_published_ids(spark, path) -> list[int]:
    part_files = sorted(Path(Publication(spark, path).current()).glob("*.csv"))
    lines_per_file = [part_file.read_text().split() for part_file in part_files]
    assert lines_per_file and all(lines[0] == "id" for lines in lines_per_file)
    return [int(value) for lines in lines_per_file for value in lines[1:]]


def test_sorted_part_files_replace_larger_export(spark, target):
    for n_rows in (300_000, 2, 0):
        publish_csv_parts(spark.range(n_rows).repartition(4), target, ["id"])
        assert read_published_ids(spark, target) == list(range(n_rows))
    assert len(Publication(spark, target).superseded_folders()) == 2


def test_failed_write_or_commit_leaves_previous_export_intact(
    spark, target, monkeypatch
):
    publish_csv_parts(spark.range(0, 10, 1, 4), target, ["id"])
    replacement_df = spark.range(100, 200, 1, 20)
    fail_on_last_row = when(col("id") < 199, col("id")).otherwise(
        raise_error("stopped")
    )
    with pytest.raises(PySparkException, match="stopped"):
        publish_csv_parts(
            replacement_df, target, ["id"], [fail_on_last_row.alias("id")]
        )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", stop)
        publish_csv_parts(replacement_df, target, ["id"])
    assert read_published_ids(spark, target) == list(range(10))
    assert Publication(spark, target).superseded_folders() == []
    publish_csv_parts(replacement_df, target, ["id"])
    assert read_published_ids(spark, target) == list(range(100, 200))


def test_py4j_call_count_does_not_grow_with_part_file_count(
    spark, tmp_path, monkeypatch
):
    commands = []
    original_send = ClientServerConnection.send_command
    monkeypatch.setattr(
        ClientServerConnection,
        "send_command",
        lambda *args: commands.append(args[1]) or original_send(*args),
    )

    def count_py4j_calls(n_parts: int) -> int:
        commands.clear()
        publish_csv_parts(
            spark.range(0, 500, 1, n_parts), str(tmp_path / str(n_parts)), ["id"]
        )
        assert len(list(tmp_path.glob(f"{n_parts}/*/*.csv"))) == n_parts
        return sum(command.startswith("c\n") for command in commands)

    assert count_py4j_calls(2) >= count_py4j_calls(100)


def test_concurrent_exports_publish_only_first_to_commit(spark, target):
    with pytest.raises(FileNotFoundError, match="nothing has been published"):
        Publication(spark, target).current()
    with pytest.raises(FileExistsError), Publication(spark, target).new_version():
        publish_csv_parts(spark.range(3), target, ["id"])
    assert read_published_ids(spark, target) == [0, 1, 2]


def test_csv_round_trip_preserves_text_and_numbers(spark, tmp_path):
    texts = [
        None,
        "",
        " a ",
        'q"q',
        "a,b",
        "l\nf",
        "c\rr",
        "c\r\nl",
        "#hash",
        "b\\",
        '\\"',
        "é😀",
    ]
    numbers = [None, 0.1 + 0.2, 1e-300, -1.5e300, float("inf"), 1 / 3] * 2
    df = spark.createDataFrame(list(zip(texts, numbers)), "text string, number double")
    write_csv(df, path := str(tmp_path / "odd [1].csv"), ["text"])
    assert collect_sorted(
        read_csv(spark, path, "text string, number double")
    ) == collect_sorted(df)


def test_release_is_replaced_atomically_and_reuses_shared_tables(
    spark, messy, tmp_path, monkeypatch
):
    store = str(tmp_path / "store")
    target = str(tmp_path / "releases")
    spring = Period.of("current", "2025-03-01", "2025-05-31")

    def read_last_waterfall_label() -> str:
        return release.read_release(spark, target, "revenue_waterfall").tail(1)[0].label

    first_manifest = release.article_release(spark, messy, store, target).toArrow()
    commits = sorted(Path(store).glob("cleaned/*/commits/*.json"))
    assert [path.parts[-3] for path in commits] == sorted(release.SHARED_TABLES)
    assets_df = charts.new_operational_assets(spark, messy)
    exported_df = release.read_release(spark, target, "new_operational_assets")
    assert_same_rows(exported_df.select(*assets_df.columns), assets_df)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(charts, "price_extremes", stop)
        release.article_release(spark, messy, store, target, current=spring)
    assert read_last_waterfall_label() == "Jan 01, 2025 to Jun 30, 2025"
    assert_same_rows(release.read_release(spark, target, "manifest"), first_manifest)

    second_manifest = release.article_release(
        spark, messy, store, target, current=spring
    )
    assert read_last_waterfall_label() == "Mar 01, 2025 to May 31, 2025"
    assert sorted(Path(store).glob("cleaned/*/commits/*.json")) == commits
    assert (
        column(second_manifest, "dataset") == first_manifest["dataset"].to_pylist()
        and len(first_manifest) == 15
    )
