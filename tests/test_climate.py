"""Tests for duplicate series detection, gap filling, climate normals and weather spells."""

import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skyledger.operators import climate, components, series, twins
from skyledger.schemas import OBSERVATION, record
from skyledger.sources.datasets import read_table
from tests.builders import NAN, make_df, jan, observation
from tests.support import collect_tuples


@pytest.mark.usefixtures("small_hot_keys")
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    chain = rng.sample(range(20), 20)
    edges = [
        *zip(chain, chain[1:]),
        *[(150, leaf) for leaf in range(100, 200)],
        (999, 999),
    ]
    edges += [(rng.randrange(200, 280), rng.randrange(200, 280)) for _ in range(40)] * 2

    component_by_node = {}
    for edge in edges:
        merged = set().union(*[component_by_node.get(node, {node}) for node in edge])
        component_by_node |= dict.fromkeys(merged, merged)
    expected = sorted(
        (node, min(group))
        for node, group in component_by_node.items()
        if len(group) > 1
    )

    rows = [{"node": node, "other": other} for node, other in edges]
    components_df = components.connected(
        make_df(spark, record(node=LongType(), other=LongType()), rows)
    )
    assert collect_tuples(components_df, "node", "root") == expected


def test_duplicate_series_match_transitively_on_three_consecutive_plausible_days(spark):
    days = {
        "Oldby": range(1, 6),
        "Midby": range(3, 11),
        "Newby": range(8, 15),
        "Twodays": [1, 2],
        "Gappy": [1, 2, 4, 5],
    }
    rows = [
        observation(city, jan(d), wind_kph=float(d))
        for city in days
        for d in days[city]
    ]
    rows += [observation("Later", jan(d + 1), wind_kph=float(d)) for d in range(1, 15)]
    rows += [
        observation(city, jan(d), wind_kph=9999.0) for city in "XY" for d in range(1, 6)
    ]
    duplicates_df = twins.find_duplicate_series(make_df(spark, OBSERVATION, rows))
    assert collect_tuples(duplicates_df, "city", "main_name", "n_names") == [
        (city, "Newby", 3) for city in ("Midby", "Newby", "Oldby")
    ]


def test_interpolates_only_short_gaps_between_plausible_values(spark):
    readings = {1: 10.0, 3: 20.0, 5: 9999.0, 9: 30.0}
    rows = [observation(date=jan(day), wind_kph=wind) for day, wind in readings.items()]
    filled_df = series.fill_gaps(
        make_df(spark, OBSERVATION, rows), ["wind_kph"], max_missing=2
    )
    assert collect_tuples(filled_df, "date", "wind_kph", "is_filled") == [
        (jan(1), 10.0, False),
        (jan(2), 15.0, True),
        (jan(3), 20.0, False),
        (jan(4), None, True),
        (jan(5), None, False),
        (jan(9), 30.0, False),
    ]


def test_mean_absolute_error_on_held_out_temperatures_is_below_two_degrees(
    spark, data_root
):
    serving_df = read_table(spark, str(data_root / "sf0.01"), "daily_weather")
    filled_df = series.fill_gaps(
        serving_df.filter("weekday(date) != 2"), ["avg_temp_c"]
    )
    imputed_df = filled_df.filter("is_filled").withColumnRenamed("avg_temp_c", "guess")
    comparison_df = imputed_df.join(
        serving_df.filter("avg_temp_c BETWEEN -90 AND 60"), ["city", "date"]
    )
    assert comparison_df.agg(F.expr("avg(abs(guess - avg_temp_c))")).first()[0] < 2


def test_normals_wrap_around_year_boundary_and_anomalies_preserve_all_rows(spark):
    baseline_temps = {-4: -1.0, -2: 1.0, 0: 3.0, -11: 50.0, -1: NAN}
    baseline = [
        observation(date=jan(day), avg_temp_c=t) for day, t in baseline_temps.items()
    ]
    current_temps = {3: NAN, 4: -999.0, 5: 5.0, 6: 5.0, 350: 5.0}
    current = [
        observation(date=jan(day), avg_temp_c=t) for day, t in current_temps.items()
    ]
    normals_df = climate.compute_normals(make_df(spark, OBSERVATION, baseline))
    anomalies_df = climate.compute_anomalies(
        make_df(spark, OBSERVATION, current), normals_df
    )
    assert collect_tuples(
        anomalies_df, "date", "n_days", "anomaly_c", "z_score", "reason"
    ) == [
        (jan(3), 3, None, None, "no_reading"),
        (jan(4), 3, None, None, "implausible_reading"),
        (jan(5), 3, 4.0, 2.0, None),
        (jan(6), 0, None, None, "no_normal"),
        (jan(350), 1, -45.0, None, "no_spread"),
    ]


def test_missing_day_or_sentinel_value_ends_spell_of_any_length(spark):
    lows = {1: -1.0, 2: -1.0, 3: -999.0, 4: -1.0, 6: -1.0, 7: -1.0, 8: -1.0, 9: 0.0}
    rows = [observation(date=jan(day), min_temp_c=low) for day, low in lows.items()]
    frost_df = climate.find_spells(make_df(spark, OBSERVATION, rows)).filter(
        "kind = 'frost'"
    )
    assert collect_tuples(frost_df, "first_date", "n_days") == [
        (jan(1), 2),
        (jan(4), 1),
        (jan(6), 3),
    ]
