"""Queries that compare the stored models on the typed points feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strayscan.operators import comparison
from strayscan.plans.inputs import typed_points
from strayscan.plans.shared_sql import TYPED_POINTS_CTE, build_scored_cte
from strayscan.sources.models import load_models

# Contingency table: the number of points shared by each pair of clusters from two different models.
_OVERLAPS_CTE = """
located AS (SELECT model_name, point_id, cluster_id, count(*) AS copies FROM scored GROUP BY ALL),
shared AS (
    SELECT a.model_name AS model_a, b.model_name AS model_b,
        a.cluster_id AS id_a, b.cluster_id AS id_b, sum(a.copies)::BIGINT AS n_shared
    FROM located a JOIN located b ON a.point_id = b.point_id AND a.model_name < b.model_name
    GROUP BY ALL
),
cells AS (
    SELECT *, (sum(n_shared) OVER (PARTITION BY model_a, model_b, id_a))::BIGINT AS n_a,
        (sum(n_shared) OVER (PARTITION BY model_a, model_b, id_b))::BIGINT AS n_b
    FROM shared
)"""


def model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored model's cost and silhouette score on the same points."""
    models = load_models(spark, data_dir)
    return comparison.cost_and_silhouette(typed_points(spark, data_dir), models)


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the adjusted Rand index for each pair of stored models.

    Each fit is randomly initialized, so cluster assignments can differ between models.
    """
    models = load_models(spark, data_dir)
    return comparison.pairwise_agreement(typed_points(spark, data_dir), models)


MODEL_AGREEMENT_SQL = f"""
WITH {TYPED_POINTS_CTE}, {build_scored_cte()}, {_OVERLAPS_CTE},
pairs AS (
    SELECT model_a, model_b, count(*) AS n_cells, sum(n_shared * (n_shared - 1)) / 2 AS in_both,
        sum(n_shared * (n_a - 1)) / 2 AS in_a, sum(n_shared * (n_b - 1)) / 2 AS in_b,
        in_a * in_b / nullif(sum(n_shared) * (sum(n_shared) - 1) / 2, 0) AS by_chance
    FROM cells GROUP BY model_a, model_b
)
SELECT model_a, model_b, n_cells,
    coalesce((in_both - by_chance) / nullif((in_a + in_b) / 2 - by_chance, 0), 1) AS adjusted_rand
FROM pairs
"""


def match_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match the current model's clusters to the previous model's to track them across refits."""
    current, previous = load_models(spark, data_dir, ["current", "previous"]).values()
    return comparison.match_to_earlier(typed_points(spark, data_dir), current, previous)


MATCH_CLUSTERS_SQL = f"""
WITH {TYPED_POINTS_CTE}, {build_scored_cte("current", "previous")}, {_OVERLAPS_CTE}
SELECT id_a AS cluster_id, n_a AS n_points, id_b AS previous_id, n_shared,
    n_shared / (n_a + n_b - n_shared) AS jaccard
FROM cells QUALIFY row_number() OVER (PARTITION BY id_a ORDER BY n_shared DESC, id_b) = 1
"""
