"""Compare models on the same points. Each comparison scans the points at most twice."""

from __future__ import annotations

import itertools
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    desc,
    expr,
    inline,
    lit,
    row_number,
    struct,
    var_pop,
)
from pyspark.sql.types import DoubleType

from strayscan.functions.rule import DEFAULT_MULTIPLIER
from strayscan.kernels.batches import to_coordinate_array
from strayscan.kernels.nearest import (
    CenterIndex,
    iter_chunk_slices,
    squared_distances_to_assigned,
)
from strayscan.model import Model, shared_axes, add_suffix
from strayscan.operators.assignment import (
    predict_cluster_id,
    multi_model_cluster_grouping,
    score_with_models,
    squared_error,
)
from strayscan.operators.outliers import flag_outliers, select_outliers
from strayscan.operators.scaling import scaled_position


def vote_on_outliers(
    points_df: DataFrame,
    models: Mapping[str, Model],
    id_col: str,
    multiplier: float = DEFAULT_MULTIPLIER,
) -> DataFrame:
    """Return each point flagged by any model, with its `votes` and whether they form a majority."""
    flagged_df = flag_outliers(
        score_with_models(points_df, models),
        multi_model_cluster_grouping(models),
        multiplier,
    )
    return (
        select_outliers(flagged_df)
        .groupBy(id_col, *shared_axes(models))
        .agg(expr("size(collect_set(model_name)) AS votes"))
        .withColumn("is_consensus", expr(f"2 * votes > {len(models)}"))
    )


def match_to_earlier(
    points_df: DataFrame, model: Model, previous_model: Model
) -> DataFrame:
    """Match each cluster to the previous cluster it overlaps most, with their Jaccard similarity."""
    overlaps_df = (
        points_df.select(
            predict_cluster_id(model).alias("cluster_id"),
            predict_cluster_id(previous_model).alias("previous_id"),
        )
        .groupBy("cluster_id", "previous_id")
        .agg(expr("count(*) AS n_shared"))
    )
    # These windows process one row per cluster pair, not per point.
    cluster_window = Window.partitionBy("cluster_id")
    rank_window = cluster_window.orderBy(desc("n_shared"), "previous_id")
    return (
        overlaps_df.withColumn(
            "n_previous", F.sum("n_shared").over(Window.partitionBy("previous_id"))
        )
        .withColumn("n_points", F.sum("n_shared").over(cluster_window))
        .withColumn("place", row_number().over(rank_window))
        .filter("place = 1")
        .withColumn("jaccard", expr("n_shared / (n_points + n_previous - n_shared)"))
        .select("cluster_id", "n_points", "previous_id", "n_shared", "jaccard")
    )


def pairwise_agreement(points_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute the adjusted Rand index (Hubert and Arabie, 1985) for each pair of models.

    Point pairs are counted from cluster sizes rather than materialized. The counts use decimals
    because they overflow 64-bit integers at a few billion points.
    """
    id_cols = {name: f"cluster_{index}" for index, name in enumerate(sorted(models))}
    predictions = [
        predict_cluster_id(models[name]).cast("bigint").alias(id_cols[name])
        for name in id_cols
    ]
    joint_counts_df = points_df.select(*predictions).groupBy(*id_cols.values()).count()
    pair_type = "struct<model_a: string, model_b: string, a: bigint, b: bigint>"
    pair_structs = [
        struct(lit(name_a), lit(name_b), id_cols[name_a], id_cols[name_b]).cast(
            pair_type
        )
        for name_a, name_b in itertools.combinations(id_cols, 2)
    ]
    keys = ["model_a", "model_b"]
    contingency_df = (
        joint_counts_df.select("count", inline(array(*pair_structs)))
        .groupingSets(
            [[*keys, "a", "b"], [*keys, "a"], [*keys, "b"], keys], *keys, "a", "b"
        )
        .agg(expr("cast(sum(count) AS decimal(18, 0)) AS n"))
    )
    # Count ordered pairs, since the factor of two cancels out in the index.
    pair_counts_df = contingency_df.groupBy(*keys).agg(
        expr("count_if(a IS NOT NULL AND b IS NOT NULL) AS n_cells"),
        expr(
            "sum(n * (n - 1)) FILTER (WHERE a IS NOT NULL AND b IS NOT NULL) AS in_both"
        ),
        expr("sum(n * (n - 1)) FILTER (WHERE a IS NOT NULL AND b IS NULL) AS in_a"),
        expr("sum(n * (n - 1)) FILTER (WHERE a IS NULL AND b IS NOT NULL) AS in_b"),
        expr("sum(n * (n - 1)) FILTER (WHERE a IS NULL AND b IS NULL) AS in_all"),
    )
    expected_index = "double(in_a) * double(in_b) / double(in_all)"
    ari_expr = f"""
        CASE WHEN in_a = in_b AND (in_a = 0 OR in_a = in_all) THEN 1D
             ELSE (double(in_both) - {expected_index}) / (double(in_a + in_b) / 2 - {expected_index}) END
    """
    return pair_counts_df.selectExpr(*keys, "n_cells", f"{ari_expr} AS adjusted_rand")


def cost_and_silhouette(points_df: DataFrame, models: Mapping[str, Model]) -> DataFrame:
    """Compute each model's non-empty cluster count, sum of squared errors and mean silhouette.

    A point's mean squared distance to a cluster's points equals its squared distance to their mean
    plus their variance. This gives the exact squared-distance silhouette (Rousseeuw, 1987) without
    computing pairwise distances.
    """
    axes = shared_axes(models)
    scaled_cols = add_suffix(axes, "scaled")
    cluster_stats = (
        score_with_models(points_df, models)
        .groupBy("model_name", "cluster_id")
        .agg(
            expr("count(*) AS n_points"),
            F.sum(squared_error(axes)).alias("cost"),
            sum(var_pop(name) for name in scaled_cols).alias("variance"),
            *(avg(name).alias(name) for name in scaled_cols),
        )
        .toArrow()
        .sort_by("cluster_id")
    )
    metric_structs = []
    for name, model in models.items():
        model_stats = cluster_stats.filter(pc.equal(cluster_stats["model_name"], name))
        silhouette = (
            _silhouette(model, model_stats)
            if model_stats.num_rows > 1
            else lit(None).cast("double")
        )
        metric_structs.append(
            struct(
                lit(name).alias("model_name"),
                lit(model_stats.num_rows).cast("bigint").alias("n_clusters"),
                lit(float(model_stats["cost"].to_numpy().sum())).alias("sum_squares"),
                avg(silhouette).alias("silhouette"),
            )
        )
    metrics_df = points_df.agg(array(*metric_structs).alias("verdicts"))
    return metrics_df.select(inline("verdicts")).filter("n_clusters > 0")


def _silhouette(model: Model, cluster_stats: pa.Table) -> Column:
    """Build a per-point silhouette column from each non-empty cluster's size, mean and variance."""
    is_nonempty = np.isin(model.centers.ids, cluster_stats["cluster_id"].to_numpy())
    index = CenterIndex(model.centers.positions[is_nonempty])
    means = to_coordinate_array(
        cluster_stats.select(model.bounds.scaled_axes).columns
    ).T
    sizes = cluster_stats["n_points"].to_numpy()
    variances = cluster_stats["variance"].to_numpy()
    offsets = np.square(means).sum(axis=1) + variances

    @arrow_udf(DoubleType())
    def silhouette(*axes: pa.Array) -> pa.Array:
        points = to_coordinate_array(axes)
        labels = index.nearest(points)
        neighbor_labels = np.empty_like(labels)
        for chunk in iter_chunk_slices(len(labels), len(means)):
            # Omit the point's squared norm, which is the same for every cluster.
            partial_distances = points[:, chunk].T @ (-2 * means.T) + offsets
            partial_distances[np.arange(len(partial_distances)), labels[chunk]] = np.inf
            neighbor_labels[chunk] = partial_distances.argmin(axis=1)
        size = sizes[labels]
        intra_dist = (
            (squared_distances_to_assigned(points, means, labels) + variances[labels])
            * size
            / np.fmax(size - 1, 1)
        )
        inter_dist = (
            squared_distances_to_assigned(points, means, neighbor_labels)
            + variances[neighbor_labels]
        )
        max_dist = np.fmax(intra_dist, inter_dist)
        is_defined = (size > 1) & (max_dist > 0)
        return pa.array(
            np.divide(
                inter_dist - intra_dist,
                max_dist,
                np.zeros(len(labels)),
                where=is_defined,
            )
        )

    return silhouette(*scaled_position(model.bounds))
