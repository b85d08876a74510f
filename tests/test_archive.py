"""Tests for the archive jobs against hand-written cases and brute-force references."""

import math
import random
from bisect import bisect_left, bisect_right
from collections import defaultdict
from itertools import groupby, zip_longest

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import archive
from skyledger.operators import arrivals, profiles, quality, repairs, revisions
from skyledger.plans.archive import approx_distinct_keys, approx_measure_quantiles
from skyledger.schemas import OBSERVATION_LOG
from skyledger.sources.datasets import read_table
from skyledger.sources.tables import read_saved
from tests.builders import INF, NAN, make_df, jan, log_row
from tests.support import assert_same_rows, collect_dicts, collect_tuples


@pytest.fixture(params=["odd", "sample"])
def data_dir(request, odd_dir, data_root):
    return odd_dir if request.param == "odd" else str(data_root / "sf0.01")


def test_validation_routes_each_row_to_clean_or_quarantine(spark, tmp_path):
    cases = [
        ({}, None),
        (
            {"humidity": 100.0, "wind_kph": 0.0, "wind_mph": 0.0, "max_temp_f": 68.25},
            None,
        ),
        ({"city": ""}, ["bad_key"]),
        ({"max_temp_c": NAN, "min_temp_c": INF, "humidity": -INF}, ["missing_measure"]),
        ({"humidity": 100.1}, ["out_of_range"]),
        ({"avg_temp_c": 25.0, "avg_temp_f": 77.0}, ["temp_order"]),
        ({"max_temp_f": 68.26}, ["unit_mismatch"]),
        (
            {"date": None, "avg_temp_c": None, "max_temp_c": -999.0},
            [
                "bad_key",
                "missing_measure",
                "out_of_range",
                "temp_order",
                "unit_mismatch",
            ],
        ),
    ]
    log_df = make_df(
        spark,
        OBSERVATION_LOG,
        [log_row(n, **overrides) for n, (overrides, _) in enumerate(cases)],
    )
    clean_df, quarantine_df = archive.validate(log_df, str(tmp_path))
    assert_same_rows(clean_df.union(quarantine_df.drop("rules")), log_df)
    expected = [(seq, rules) for seq, (_, rules) in enumerate(cases) if rules]
    assert collect_tuples(quarantine_df, "ingest_seq", "rules") == expected


def test_repairs_corrupted_readings_from_alternate_units_within_tolerance(
    spark, data_root
):
    log_df = read_table(spark, str(data_root / "sf0.001"), "observation_log")
    valid_df = (
        quality.with_violated_rules(log_df).filter("size(rules) = 0").drop("rules")
    )
    # Inject synthetic corruption into the valid rows.
    corruptions = {
        "max_temp_c": "min_temp_c",
        "min_temp_c": "max_temp_c",
        "avg_temp_c": "avg_temp_f",
        "wind_kph": "9999D",
        "precipitation_mm": "double('nan')",
    }
    corrupted_df = valid_df.withColumns(
        {name: F.expr(expr) for name, expr in corruptions.items()}
    )
    repaired = {
        row["ingest_seq"]: row for row in collect_dicts(repairs.repair(corrupted_df))
    }
    errors = [
        abs(row[m] - repaired[row["ingest_seq"]][m])
        for row in collect_dicts(valid_df)
        for m in corruptions
    ]
    assert max(errors) < 0.35
    assert repairs.build_repair_log(repairs.repair(valid_df)).count() == 0


def test_compaction_is_idempotent_and_writes_one_file_per_month(
    spark, odd_dir, tmp_path
):
    log_df = read_table(spark, odd_dir, "observation_log")
    for _ in range(2):
        manifest_df = archive.compact(log_df.repartition(5), str(tmp_path))
    compacted_df = read_saved(spark, str(tmp_path))
    assert_same_rows(compacted_df.drop("month"), log_df)
    assert len(compacted_df.inputFiles()) == manifest_df.count()


@pytest.mark.usefixtures("small_hot_keys")
@pytest.mark.parametrize("longest_run", [1, 30, 1000])
def test_hot_key_versions_are_merged_across_chunks(spark, longest_run):
    rng = random.Random(longest_run)
    rows, expected = [], []
    for first_seq, city in enumerate(["Arby", "Belby"]):
        readings = []
        while len(readings) < 300:
            readings += [rng.choice([1.0, 2.0, None, NAN])] * rng.randint(
                1, longest_run
            )
        city_rows = [
            log_row(first_seq + 2 * n, city, humidity=h)
            for n, h in enumerate(readings[:300])
        ]
        rows += city_rows
        runs = [
            list(run) for _, run in groupby(city_rows, lambda row: str(row["humidity"]))
        ]
        starts = [run[0]["ingest_seq"] for run in runs]
        for version, (run, start, end) in enumerate(
            zip_longest(runs, starts, starts[1:]), 1
        ):
            expected.append((city, version, start, end, len(run)))

    history_df = revisions.history(
        make_df(spark, OBSERVATION_LOG, rng.sample(rows, len(rows)))
    )
    assert (
        collect_tuples(
            history_df, "city", "version", "from_seq", "to_seq", "n_deliveries"
        )
        == expected
    )


def test_row_is_late_only_if_ingested_after_a_newer_date(spark):
    days = [5, 5, 3, 5, 9, 5, 3, 8, 9]
    log_df = make_df(
        spark,
        OBSERVATION_LOG,
        [log_row(n, date=jan(day)) for n, day in enumerate(days)],
    )
    [actual] = collect_dicts(arrivals.summarize_late_arrivals(log_df))
    assert actual == {
        "city": "Arby",
        "n_rows": 9,
        "n_late_inserts": 2,
        "n_late_overwrites": 2,
        "max_days_behind": 6,
    }


def test_approx_quantiles_are_within_one_percent_rank_error(spark, data_dir):
    groups = defaultdict(list)
    for row in collect_dicts(
        read_table(spark, data_dir, "observation_log").filter("date IS NOT NULL")
    ):
        for measure in ("avg_temp_c", "humidity", "wind_kph"):
            if row[measure] is not None and math.isfinite(row[measure]):
                groups[row["date"].replace(day=1), measure].append(row[measure])

    for actual in collect_dicts(approx_measure_quantiles(spark, data_dir)):
        values = sorted(groups.pop((actual["month"], actual["measure"])))
        assert actual["n_values"] == len(values)
        for name, quantile in profiles.QUANTILES.items():
            min_rank = bisect_left(values, actual[name]) + 1
            max_rank = bisect_right(values, actual[name])
            tolerance = len(values) / 100 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(values)
                <= max_rank + tolerance
            )
    assert not groups


def test_distinct_estimates_are_within_five_percent(spark, data_dir):
    keys_by_period = defaultdict(list)
    for row in collect_dicts(read_table(spark, data_dir, "observation_log")):
        if row["city"] and row["date"]:
            for period in (f"{row['ingested_at']:%Y-%m}", "all"):
                keys_by_period[period].append((row["city"], row["date"]))

    for actual in collect_dicts(approx_distinct_keys(spark, data_dir)):
        keys = keys_by_period.pop(actual["period"])
        assert actual["n_rows"] == len(keys)
        assert actual["approx_keys"] == pytest.approx(len(set(keys)), rel=0.05)
        assert actual["approx_cities"] == pytest.approx(len(dict(keys)), rel=0.05)
    assert not keys_by_period


def test_distinct_estimates_are_zero_without_valid_keys(spark):
    estimates_df = profiles.estimate_distinct_keys(
        make_df(spark, OBSERVATION_LOG, [log_row(1, city=None)])
    )
    assert collect_tuples(estimates_df, *estimates_df.columns) == [("all", 0, 0, 0)]
