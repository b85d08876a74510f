"""End-to-end tests that run the CLI commands in sequence, as an operator would."""

import pytest
from pyspark.errors import AnalysisException

from skyledger.cli import build_parser
from skyledger.schemas import OBSERVATION, REPORT_REQUEST, RESPONSE
from skyledger.sources import locations
from skyledger.sources.tables import read_saved
from tests.builders import add_parquet_file, jan, observation, request, response
from tests.support import collect_tuples


@pytest.fixture
def skyledger(spark, tmp_path, capsys):
    """Run a CLI command, replacing ``@`` with a temporary directory, and return its stdout."""

    def run(command: str) -> str:
        argv = [arg.replace("@", str(tmp_path)) for arg in command.split()]
        args = build_parser().parse_args(argv)
        args.handler(spark, args)
        return capsys.readouterr().out

    return run


def test_two_day_workflow_end_to_end(spark, tmp_path, skyledger):
    (tmp_path / "cities.txt").write_text("Arby\n\nBelby\n")
    add_parquet_file(
        tmp_path / "recorded",
        RESPONSE,
        [response(d, "Arby", jan(d)) for d in (28, 29, 30)],
    )
    add_parquet_file(
        tmp_path / "export", OBSERVATION, [observation("Arby", jan(1), humidity=12.0)]
    )
    ingest_args = (
        "--root @/live --cities @/cities.txt --recorded @/recorded --lookback-days 2"
    )

    skyledger("seed @/export --root @/live")
    skyledger(f"run {ingest_args} --run-date 2024-01-30 --output @/overview")
    overview_df = read_saved(spark, f"{tmp_path}/overview")
    assert collect_tuples(overview_df, "city", "n_archived", "n_rows") == [
        ("Arby", 2, 3),
        ("Belby", 0, 0),
    ]

    skyledger(f"ingest {ingest_args} --run-date 2024-01-31")
    skyledger("load --root @/live")
    skyledger("compact-serving --root @/live")
    assert len(skyledger("superseded @/live/serving").splitlines()) == 3
    assert len(skyledger("superseded @/live/cursors").splitlines()) == 1
    assert skyledger("superseded @/live/rejected_requests") == ""
    assert locations.read_serving_rows(spark, f"{tmp_path}/live/serving").count() == 4

    report_output = skyledger("report --root @/live --range 0 2 --output @/report")
    assert "Minimum Humidity: 12.0%" in report_output
    series_df = read_saved(spark, f"{tmp_path}/report/series")
    assert collect_tuples(series_df, "date") == [(jan(1),), (jan(28),), (jan(29),)]

    assert '"date":"2024-01-30"' in skyledger("replay --root @/live --output @/texts")
    assert "2024-01-29" in skyledger(
        "monitor weekly-summary --root @/live --output @/weeks"
    )
    skyledger("archive rebuild --root @/live --output @/rebuilt")
    assert locations.read_serving_rows(spark, f"{tmp_path}/rebuilt").count() == 3

    add_parquet_file(tmp_path / "asked", REPORT_REQUEST, [request(1, "Arby", 0, 9)])
    as_of_command = (
        "report-as-of --root @/live --requests @/asked --start @/export --output @/past"
    )
    assert "Maximum Humidity: 12.0%" in skyledger(as_of_command)
    assert "applied" not in skyledger("salvage --root @/live --output @/salvaged")
    assert "not_archived" in skyledger("reconcile --root @/live --output @/drift")
    assert locations.read_archive_rows(spark, f"{tmp_path}/live/archive").count() == 4


def test_named_query_result_is_printed_and_saved(spark, tmp_path, odd_dir, skyledger):
    assert "Nowhere" in skyledger(
        f"query city_catalog --data {odd_dir} --output @/catalogue"
    )
    assert read_saved(spark, f"{tmp_path}/catalogue").count() == 10


def test_omitted_or_nonexistent_location_raises(skyledger):
    with pytest.raises(SystemExit, match="--archive or --root"):
        skyledger("load --topic @/topic")
    with pytest.raises(AnalysisException, match="mistyped"):
        skyledger("report --serving @/mistyped --output @/report")
