import numpy as np
import pytest

from strayscan.operators import quantiles
from strayscan.operators.quantiles import estimate_quantiles

FRACTIONS = [0.0, 0.01, 0.3, 0.5, 0.95, 1.0]


@pytest.mark.parametrize("tasks_per_bundle", [1, 5, 1000])
def test_quantiles_stay_within_error_bound_for_skewed_sorted_partitions(
    spark, monkeypatch, tasks_per_bundle
):
    monkeypatch.setattr(quantiles, "TASKS_PER_BUNDLE", tasks_per_bundle)
    ids = spark.range(0, 60_000, numPartitions=12).filter("id < 20000 OR id % 100 = 0")
    df = ids.selectExpr(
        "double(id) AS up", "double(-id) AS down", "id < 7000 AS n_early"
    )
    (result,) = estimate_quantiles(
        df, (), ["up", "down"], FRACTIONS, 200, ["n_early"]
    ).collect()

    ascending = np.append(np.arange(20_000), np.arange(20_000, 60_000, 100))
    assert (result.n_values, result.n_early) == (len(ascending), 7000)
    for name, values in {"up": ascending, "down": -ascending[::-1]}.items():
        assert (result[f"{name}_min"], result[f"{name}_max"]) == (values[0], values[-1])
        relative_ranks = values.searchsorted(result[f"{name}_quantiles"]) / len(values)
        assert relative_ranks == pytest.approx(FRACTIONS, abs=1 / 200)


def test_quantiles_are_exact_for_small_groups_and_ignore_null_values(spark):
    rows = [(1, 5.0), (1, 1.0), (1, 9.0), (1, None), (None, 2.0), (3, None)]
    df = spark.createDataFrame(rows, "key int, value double")
    result = estimate_quantiles(df, ["key"], ["value"], [0.1, 0.5, 0.9], 100).collect()
    assert {row.key: (row.n_values, row.value_quantiles) for row in result} == {
        1: (3, [1, 5, 9]),
        None: (1, [2, 2, 2]),
        3: (0, None),
    }


def test_plan_preserves_scan_parallelism_and_shuffles_by_bundle(spark, capsys):
    df = spark.range(0, 10**9, numPartitions=50_000).selectExpr("double(id) AS value")
    estimate_quantiles(df, (), ["value"], [0.5], 100).explain()
    plan = capsys.readouterr().out
    assert "Coalesce" not in plan and "hashpartitioning(_bundle" in plan
