"""Test large-input code paths, triggered by lowering size limits, and query plan structure."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count, spark_partition_id

from strayscan.operators import grouping, neighbors, ranks
from strayscan.operators.cleaning import parse_points
from strayscan.operators.grouping import Grouping
from strayscan.operators.outliers import flag_outliers, select_outliers
from strayscan.plans import delivered, inspection, monitoring, scaling, tuning
from strayscan.plans.inputs import load_scored_typed_points, typed_points
from strayscan.sources.tables import read_table
from tests.support.compare import assert_matches_sql


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    monkeypatch.setattr(grouping, "MAX_BROADCAST_VALUES", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 500)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def _capture_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_with_identical_rows_is_spread_across_tasks(spark):
    df = spark.range(0, 40_000, numPartitions=40).selectExpr(
        "IF(id % 4 = 0, id, NULL) AS lot"
    )
    sizes = df.groupBy("lot").agg(count("*").alias("n_points"))
    joined = (
        Grouping(("lot",)).attach(df, sizes).withColumn("task", spark_partition_id())
    )
    result = joined.toPandas()
    assert result.n_points.value_counts().to_dict() == {30_000: 30_000, 1: 10_000}
    assert result.task.value_counts().max() < 12_000
    assert Grouping(("lot",)).exclude(df, sizes, "n_points > 1").count() == 10_000


@pytest.mark.usefixtures("no_broadcast")
def test_hot_key_in_single_partition_is_spread_across_tasks(spark):
    df = spark.range(0, 30_000, numPartitions=1).selectExpr("id", "0 AS lot")
    joined = Grouping(("lot",)).attach(df, df.groupBy("lot").count(), size="count")
    assert (
        joined.groupBy(spark_partition_id()).count().toPandas()["count"].max() < 10_000
    )


@pytest.mark.usefixtures("no_broadcast")
def test_probes_in_hot_cell_are_spread_across_tasks(spark):
    probes = (
        spark.range(30_000)
        .coalesce(1)
        .selectExpr("id", "IF(id % 3 = 0, 0, id) AS cell")
    )
    joined = neighbors.join_on_cell(
        probes, spark.range(4).selectExpr("id DIV 3 AS cell"), 4
    )
    partition_sizes = joined.groupBy(spark_partition_id()).count().toPandas()["count"]
    assert partition_sizes.sum() == 3 * 10_000 + 1 and partition_sizes.max() < 15_000


@pytest.mark.usefixtures("no_broadcast")
def test_settings_join_spreads_skewed_source_across_tasks(
    spark, awkward_dir, monkeypatch
):
    original_attach = Grouping.attach
    partition_ids = set()

    def attach_spy(self, *args, **kwargs):
        joined = original_attach(self, *args, **kwargs)
        if self.keys == ("source_id",):
            rows = joined.select("source_id", spark_partition_id()).collect()
            partition_ids.update(
                partition_id for source_id, partition_id in rows if source_id == 1
            )
        return joined

    monkeypatch.setattr(Grouping, "attach", attach_spy)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 100)
    # Allow broadcast joins for the model's few clusters, but not for sources.
    monkeypatch.setattr(
        Grouping, "can_broadcast", lambda self, *_: self.keys == ("cluster_id",)
    )
    result = monitoring.outlier_rates_by_source(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, monitoring.OUTLIER_RATES_BY_SOURCE_SQL)
    assert len(partition_ids) > 3


@pytest.mark.usefixtures("no_broadcast")
def test_isolation_matches_sql_with_salted_cells(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(
        Grouping, "can_broadcast", lambda self, *_: self.keys == ("cluster_id",)
    )
    result = inspection.outlier_isolation(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, inspection.OUTLIER_ISOLATION_SQL)


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (scaling.per_source_scaling, scaling.PER_SOURCE_SCALING_SQL),
        (delivered.flag_outliers, delivered.FLAG_OUTLIERS_SQL),
        (delivered.median_rule_outliers, delivered.MEDIAN_RULE_OUTLIERS_SQL),
    ],
    ids=["bounds", "statistics", "brackets"],
)
def test_queries_match_sql_when_aggregates_exceed_broadcast_limit(
    spark, awkward_dir, query, sql
):
    assert_matches_sql(query(spark, awkward_dir), awkward_dir, sql)


def test_ranks_are_exact_after_range_narrowing(spark, monkeypatch):
    monkeypatch.setattr(ranks, "MAX_SORTED_VALUES", 10)
    rng = np.random.default_rng(8)
    sample = rng.standard_cauchy(60_000)
    groups = [
        sample,
        sample.round(),
        np.where(sample > -0.1, 0.25, sample),
        np.zeros(9),
        sample[:1],
    ]
    frames = [
        pd.DataFrame({"lot": group_id, "value": values})
        for group_id, values in enumerate(groups * 2)
    ]
    requested_ranks = [
        (group_id, len(values), rank)
        for group_id, values in enumerate(groups * 2)
        for rank in (
            {1, len(values)}
            if group_id < 5
            else {len(values) // 2 + 1, len(values) // 7 + 1}
        )
    ]
    result = ranks.find_values_at_ranks(
        spark.createDataFrame(pd.concat(frames)),
        Grouping(("lot",), 10),
        "value",
        spark.createDataFrame(
            requested_ranks, "lot bigint, n_points bigint, rank bigint"
        ),
        ranks_per_group=2,
        largest_group=60_000,
    ).collect()
    assert sorted(row[:3] for row in result) == sorted(requested_ranks)
    for row in result:
        values = np.sort(groups[row.lot % 5])
        assert (row.value, row.n_smaller) == (
            values[row.rank - 1],
            (values < row.value).sum(),
        )


def test_budget_multipliers_are_exact_after_range_narrowing(
    spark, awkward_dir, monkeypatch
):
    monkeypatch.setattr(ranks, "MAX_SORTED_VALUES", 20)
    result = tuning.multiplier_for_budget(spark, awkward_dir)
    assert_matches_sql(result, awkward_dir, tuning.MULTIPLIER_FOR_BUDGET_SQL)


def test_flagging_shuffles_only_statistics_and_prunes_scans(spark, awkward_dir, capsys):
    outliers = select_outliers(
        flag_outliers(*load_scored_typed_points(spark, awkward_dir))
    )
    plan = _capture_plan(outliers.select("x", "y"), capsys)
    assert plan.count("Exchange hashpartitioning") == 1
    assert (
        plan.count("ArrowEvalPython")
        == plan.count("ReadSchema: struct<x:double,y:double>")
        == 2
    )
    assert "PushedFilters: [IsNotNull(x)" in plan
    assert not any(
        node in plan for node in ("Window", "SortMergeJoin", "NestedLoop", "Cartesian")
    )


def test_isolation_scores_points_once_and_retains_only_outliers(
    spark, awkward_dir, written_plans
):
    result = inspection.outlier_isolation(spark, awkward_dir)
    assert "".join(written_plans).count("ArrowEvalPython") == 1
    n_outliers = assert_matches_sql(
        result, awkward_dir, inspection.OUTLIER_ISOLATION_SQL
    )
    assert spark.read.parquet(*result.inputFiles()).count() <= 2 * n_outliers


def test_lines_are_parsed_once_in_the_jvm(spark, awkward_dir, capsys):
    points = parse_points(read_table(spark, awkward_dir, "point_lines"))
    plan = _capture_plan(points.where("x > y"), capsys)
    assert plan.count("try_cast") == 2
    assert "Python" not in plan and "Exchange" not in plan
