from pathlib import Path

import pytest

from gridmarket.cli import main
from tests.rows import area_reading


def test_list_describes_jobs(capsys):
    main(["list"])
    assert "revenue_index  " in capsys.readouterr().out


def test_refresh_overwrites_single_month(spark, market, target, capsys):
    rows = [area_reading("2024-01-15"), area_reading("2024-02-15")]
    options = [target, "--datasets", "area_load"]
    main(["refresh", market(area_load=rows), *options])
    capsys.readouterr()
    main(["refresh", market(area_load=rows * 3), *options, "--month", "2024-02"])
    manifest = capsys.readouterr().out.replace(" ", "")
    assert "|2024-01-01|1|" in manifest and "|2024-02-01|3|" in manifest


def test_review_exports_every_chart(spark, tiny, target):
    main(["review", tiny, target, "--current", "2025-01-01", "2025-03-31"])
    exports = (str(file.relative_to(target)) for file in Path(target).rglob("*.csv"))
    assert sorted({export.partition("/v000001-")[0] for export in exports}) == [
        "buildout/fleet_monthly.csv",
        "buildout/fleet_quarterly.csv",
        "buildout/new_since_2025-01-01",
        "index/monthly_lookback.csv",
        "index/waterfall.csv",
        "markets/price_extremes",
        "report/key_drivers.csv",
    ]
    assert (
        "Jan 01, 2025 to Mar 31, 2025"
        in Path(target, "index/waterfall.csv").read_text()
    )


def test_backfill_handles_unreachable_archive(spark, tmp_path, target, capsys):
    main(
        ["backfill", (tmp_path / "absent").as_uri(), target, "2025-01-01", "2025-01-03"]
    )
    assert "|master_list|failed|2|" in capsys.readouterr().out.replace(" ", "")


def test_load_reads_date_range_from_single_file(spark, tiny, target, capsys):
    date_args = ["--dates", "2021-01-01", "2021-01-04"]
    main(
        ["load", "index_capacity", f"{tiny}/index_capacity.parquet", target, *date_args]
    )
    assert "|3|" in capsys.readouterr().out.replace(" ", "")


def test_release_prints_manifest(spark, tiny, tmp_path, target, capsys):
    main(["release", tiny, str(tmp_path / "store"), target])
    assert (
        "|fleet_buildout_quarter|new_capacity|18|17|"
        in capsys.readouterr().out.replace(" ", "")
    )
