"""Scalability tests for scan pruning, key skew handling and shared storage."""

import re
from itertools import pairwise
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skyledger import session
from skyledger.operators.report import Report
from skyledger.operators.skew import HotKeys
from skyledger.plans import archive, fetching, planning, report, topic, upkeep
from skyledger.schemas import RESPONSE
from skyledger.sources.datasets import read_table
from skyledger.sources.history import RecordedHistory
from tests.builders import body, forecast_day, make_df, jan, response
from tests.support import assert_same_rows, collect_plan_metrics


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_table_scans(plan: str, table: str) -> list[str]:
    scans = [node for node in plan.split("\n\n") if f"{table}.parquet" in node]
    assert scans
    return scans


@pytest.mark.parametrize(
    "query",
    [
        planning.backfill_plan,
        fetching.extract_daily,
        topic.topic_audit,
        archive.late_arrivals,
        archive.frequent_cities,
        report.position_slice,
        upkeep.load_preview,
    ],
)
def test_plans_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, odd_dir, plan_of, query
):
    plan = plan_of(query(spark, odd_dir))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow", plan
    )


def test_first_days_reads_seven_columns_and_limits_before_the_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(archive.first_days_extremes(spark, odd_dir))
    [scan] = find_table_scans(plan, "observation_log")
    assert "Output [7]" in scan and "IsNotNull(date)" in scan
    assert "row_number(), 10, Partial" in plan


def test_lookback_filter_is_pushed_down_to_responses_scan(spark, odd_dir, plan_of):
    [scan] = find_table_scans(
        plan_of(fetching.history_fetch(spark, odd_dir)), "api_responses"
    )
    assert "GreaterThanOrEqual(request_date,2024-01-06)" in scan


def test_city_filter_is_pushed_down_to_every_scan(spark, odd_dir, plan_of):
    city_report = Report.for_city(read_table(spark, odd_dir, "daily_weather"), "Arby")
    for scan in find_table_scans(plan_of(city_report.summary()), "daily_weather"):
        assert "EqualTo(city,Arby)" in scan and "condition_text" not in scan


def test_range_request_on_long_history_joins_only_overlapping_blocks(spark, plan_of):
    city_expr = "string(id div 99999) AS city"
    observation_exprs = [
        city_expr,
        "date_from_unix_date(int(id)) AS date",
        "double(id) AS humidity",
    ]
    request_exprs = [
        "id AS request_id",
        city_expr,
        "int(id * 128 - id % 2) AS range_lo",
    ]
    requests_df = spark.range(80).selectExpr(*request_exprs, "range_lo + 6 AS range_hi")
    slices_df = Report(
        spark.range(30 * 365).selectExpr(*observation_exprs), requests_df
    ).slices(["humidity"])
    assert re.search(r"Left keys \[2\]: \[city#\d+, block#", plan_of(slices_df))
    assert max(collect_plan_metrics(slices_df, "SortMergeJoin")) == 40 + 40 * 2
    assert slices_df.count() == 80 * 7


def test_ingest_does_not_shuffle_accepted_response_bodies(spark):
    padded_rows = [
        response(n, body=body(forecast_day(jan(30)), padding="x" * 9000))
        for n in range(9)
    ]
    recorded_df = make_df(spark, RESPONSE, padded_rows)
    results_df = RecordedHistory.latest(recorded_df).results(recorded_df.limit(1))
    assert max(collect_plan_metrics(results_df, "Exchange", "dataSize")) < 9000


def test_outcome_filter_does_not_reparse_json(spark, odd_dir, plan_of):
    nodes = plan_of(fetching.extract_daily(spark, odd_dir)).split("\n\n")
    assert sum("from_json" in node for node in nodes) == 1


def test_skew_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(90_000).withColumn("key", F.expr("if(id % 3 = 0, -1, id)"))
    lookup_df = spark.range(-1, 500).selectExpr("id AS key", "id * 2 AS value")
    assert not HotKeys.find(skewed_df.filter("key != -1"), ["key"])

    with session.overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = HotKeys.find(skewed_df, ["key"]).join(
            skewed_df, lookup_df, "left", spread_by="id"
        )
        partition_counts_df = (
            joined_df.filter("key = -1").groupBy(F.spark_partition_id()).count()
        )
        assert partition_counts_df.agg(F.max("count")).first()[0] < 10_000
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))


def test_hot_key_is_split_into_balanced_chunks_despite_uneven_sequence_gaps(spark):
    skewed_df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS key", "id * id * id AS seq"
    )
    non_hot_df, chunked_df = HotKeys.find(skewed_df, ["key"]).split(skewed_df, "seq")
    assert_same_rows(non_hot_df.union(chunked_df.drop("chunk")), skewed_df)
    agg_exprs = map(
        F.expr, ["min(seq) AS first", "max(seq) AS last", "count(*) AS size"]
    )
    chunks = chunked_df.groupBy("chunk").agg(*agg_exprs).orderBy("chunk").collect()
    assert all(earlier["last"] < later["first"] for earlier, later in pairwise(chunks))
    assert max(chunk["size"] for chunk in chunks) < 2_000


def make_fake_cluster_session(conf):
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_workspace_requires_shared_checkpoint_dir():
    spark = make_fake_cluster_session({session.CHECKPOINT_DIR: "hdfs://nn/shared/"})
    assert session.new_workspace(spark, "x").startswith("hdfs://nn/shared/skyledger/x-")
    with pytest.raises(ValueError, match=session.CHECKPOINT_DIR):
        session.new_workspace(make_fake_cluster_session({}), "x")
