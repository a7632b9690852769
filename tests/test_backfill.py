import io
import json
import time
import uuid
from datetime import date

import pytest

from gridmarket.periods import DateRange
from gridmarket.plans.assets import asset_database, pull_asset_databases
from gridmarket.plans.ingestion import backfill_reports
from gridmarket.sources import schemas
from gridmarket.sources.archive import HttpArchive, build_report_requests
from gridmarket.sources.files import MissingSourceError
from gridmarket.sources.reports import LandedReports
from gridmarket.sources.store import CuratedStore
from tests.landed_files import make_zip
from tests.rows import column, collect_sorted

RESOURCE_NODES_ZIP = make_zip(
    {
        "1.csv": 'RESOURCE_ID,NODE_ID\nA,"N,\n1"\nA,N2\n',
        "2.csv": "NODE_ID,RESOURCE_ID\nN3,a\n",
        "readme.txt": "RESOURCE_ID,NODE_ID\nnot,data\n",
    }
)


@pytest.fixture
def archive(tmp_path_factory):
    """Return a factory for mock archives, with responses keyed by day of the month.

    The factory returns a fetch function and a function that lists the recorded requests.
    """

    def make_archive(responses):
        calls_dir = tmp_path_factory.mktemp("calls")

        def fetch(parameters, timeout):
            (calls_dir / uuid.uuid4().hex).write_text(json.dumps(parameters))
            response = responses[int(parameters["startdatetime"][6:8])]
            if response == "hang":
                time.sleep(20 * timeout)
            return (
                response[parameters["queryname"]]
                if isinstance(response, dict)
                else response
            )

        return fetch, lambda: [
            json.loads(path.read_text()) for path in calls_dir.iterdir()
        ]

    return make_archive


def test_requests_start_at_0700_utc_regardless_of_dst(spark):
    assert collect_sorted(
        build_report_requests(spark, ["master_list"], DateRange.day("2024-12-31"))
    ) == [
        ("master_list", date(2024, 12, 31), "ATL_GEN_CAP_LST", 4)
        + ("20241231T07:00-0000", "20250101T07:00-0000")
    ]


def test_rejects_unknown_report(spark):
    with pytest.raises(KeyError, match="unknown report"):
        backfill_reports(
            spark, HttpArchive("https://archive.example"), reports=["outages"]
        )


def test_appends_query_parameters_to_url():
    url = HttpArchive("https://archive.example/zip?a=1").address(
        {"t": "07:00", "id": "A B"}
    )
    assert url == "https://archive.example/zip?a=1&t=07:00&id=A+B"


def test_backfill_logs_failures_and_retries_only_failed_requests(
    spark, archive, target
):
    def run_backfill(fetch):
        dates = DateRange.of("2025-01-01", "2025-01-06")
        extra_params = {"resource_type": "GEN"}
        results_df = backfill_reports(
            spark, fetch, target, dates, ["resource_node"], extra_params, 1, 2, 3
        )
        return [
            row[1:]
            for row in collect_sorted(
                results_df, "request_date", "status", "n_rows", "n_resources"
            )
        ]

    succeeded, failed = ("ok", 3, 2), ("failed", 0, 0)
    fetch, get_calls = archive(
        {
            1: RESOURCE_NODES_ZIP,
            2: "hang",
            3: RESOURCE_NODES_ZIP[:50],
            4: make_zip({"error.xml": "<no/>"}),
        }
    )
    assert run_backfill(fetch) == [succeeded, *[failed] * 4]
    assert [call["resource_type"] for call in get_calls()] == ["GEN"] * 5
    errors = column(LandedReports(spark, target).log.read(), "error", "request_date")[
        1:
    ]
    assert [e.split(":")[0] for e in errors] == [
        "TimeoutError",
        "BadZipFile",
        "ValueError",
        "KeyError",
    ]

    fetch, get_calls = archive(dict.fromkeys(range(1, 5), RESOURCE_NODES_ZIP))
    assert run_backfill(fetch) == [*[succeeded] * 4, failed]
    assert sorted(call["startdatetime"][7] for call in get_calls()) == list("2345")
    assert LandedReports(spark, target).table("resource_node").read().count() == 12


def make_reports(*zones):
    def make_csv(zone):
        row = dict.fromkeys(
            schemas.MASTER_LIST.without("row_no", "snapshot_date").columns, ""
        )
        row.update(
            resource_id="a",
            resource_agg_type="N",
            energy_source="LESR",
            cod="x",
            zone=zone,
        )
        return f"{','.join(row).upper()}\n{','.join(row.values())}\n"

    master_list_zip = make_zip(
        {f"{9 - n}.csv": make_csv(zone) for n, zone in enumerate(zones)}
    )
    return {"ATL_GEN_CAP_LST": master_list_zip, "ATL_RESOURCE": RESOURCE_NODES_ZIP}


def test_landed_reports_preserve_row_order_and_populate_asset_database(
    spark, archive, target
):
    fetch, _ = archive({30: make_reports("FIRST", "SECOND")})
    backfill_reports(spark, fetch, target, DateRange.day("2025-06-30"))
    assets_df = asset_database(spark, CuratedStore(spark, target))
    assert collect_sorted(assets_df, "zone", "node_id") == [("FIRST", "N3")]


def test_fetches_only_missing_snapshots_and_writes_nothing_on_failure(
    spark, archive, target
):
    def pull_zones(fetch, *days):
        assets_df = pull_asset_databases(
            spark, fetch, target, [f"2025-01-0{day}" for day in days]
        )
        return column(assets_df, "zone", "snapshot_date")

    fetch, get_calls = archive({1: make_reports("ONE"), 3: make_reports("THREE")})
    assert pull_zones(fetch, 1) == ["ONE"]
    assert pull_zones(fetch, 1, 3) == ["ONE", "THREE"]
    assert sorted(call["startdatetime"][7] for call in get_calls()) == list("1133")
    with pytest.raises(
        MissingSourceError, match="cannot fetch master_list of 2025-01-02"
    ):
        pull_zones(fetch, 2)
    with pytest.raises(MissingSourceError, match="no source"):
        pull_zones(None, 2)
    assert pull_zones(None, 1, 3) == ["ONE", "THREE"]


def test_slow_response_times_out_and_is_closed(monkeypatch):
    class SlowResponse(io.BytesIO):
        def read1(self):
            time.sleep(0.01)
            return b"."

    response = SlowResponse()
    monkeypatch.setattr("gridmarket.sources.archive.urlopen", lambda *_, **__: response)
    with pytest.raises(TimeoutError):
        HttpArchive("https://archive.example")({}, 0.1)
    assert response.closed
