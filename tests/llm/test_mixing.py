import random

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit, xxhash64

from strayscan.llm import queries
from strayscan.llm.mixing import SEED, cyclic_weights, mix_sources, plan_mix
from tests.llm import made_up, plain
from tests.support.compare import collect_sorted_rows

SCHEMA = "doc_id bigint, text string, source string"


def _make_docs_df(spark, sizes_by_source):
    doc_sizes = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    rows = [
        (doc_id, "w " * size, source) for doc_id, (source, size) in enumerate(doc_sizes)
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(3)


def _make_weights_df(spark, **weights):
    return spark.createDataFrame(list(weights.items()), "source string, weight double")


def _assert_near_targets(plan):
    for _, source_plan in plan.groupby("source", dropna=False):
        assert source_plan.source_size.iloc[0] == source_plan["size"].sum()
        assert (
            abs(source_plan.taken.sum() - source_plan.target.iloc[0])
            <= source_plan["size"].max() / 2 + 1e-6
        )
        assert (source_plan.taken <= 2 * source_plan["size"]).all()


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["B", "a", "src10", "src2", "é", "\uffee", "😀", None]
    docs = spark.createDataFrame([(name,) for name in names[::-1] * 2], "source string")
    assert dict(cyclic_weights(docs).collect()) == dict(zip(names, [5, 2, 1] * 3))


def test_excess_budget_of_capped_sources_is_redistributed_iteratively(spark):
    docs = _make_docs_df(spark, {"a": [10] * 10, "b": [10] * 30, "c": [10] * 60})
    plan = plan_mix(docs, cyclic_weights(docs)).groupBy("source", "target").sum("taken")
    assert collect_sorted_rows(plan, "*") == [
        ("a", 200, 200),
        ("b", 600, 600),
        ("c", 700, 700),
    ]


def test_sample_is_prefix_of_pareto_order_regardless_of_partitioning(spark):
    rng = random.Random(1)
    docs = _make_docs_df(
        spark, {"a": [rng.randint(1, 40) for _ in range(2000)] + [300]}
    )
    hashes = (
        docs.select(xxhash64(lit(SEED), "doc_id", "text"))
        .toPandas()
        .iloc[:, 0]
        .to_numpy()
    )
    draws = ((hashes.view(np.uint64) >> np.uint64(12)) + 0.5) / 2**52
    plan = plan_mix(
        docs.repartition(5), _make_weights_df(spark, a=1.0), budget=1.3
    ).toPandas()
    plan = plan.sort_values("doc_id")
    sizes = plan["size"].to_numpy()
    target_size = 0.3 * sizes.sum()
    inclusion_probs = np.minimum(1, target_size * sizes / (sizes @ sizes))
    order = np.argsort(draws / (1 - draws) * (1 - inclusion_probs) / inclusion_probs)
    sampled = order[np.cumsum(sizes[order]) - sizes[order] / 2 <= target_size]
    assert plan.n_copies.tolist() == (1 + np.isin(plan.doc_id, sampled)).tolist()
    assert plan.n_copies.iloc[-1] == 2
    for size_mask in (sizes <= 10, (sizes > 30) & (sizes <= 40)):
        assert plan.n_copies[size_mask].mean() - 1 == pytest.approx(
            inclusion_probs[size_mask].mean(), abs=0.05
        )


def test_priority_biases_sampling_and_unweighted_sources_are_excluded(spark):
    docs = _make_docs_df(spark, {"a": [5] * 600, "b": [5] * 100, "c": [5] * 100})
    priority = expr("CASE doc_id % 3 WHEN 0 THEN 3.0D WHEN 1 THEN 1.0D END")
    plan = plan_mix(
        docs, _make_weights_df(spark, a=1.0, b=0.0), budget=0.25, priority=priority
    ).toPandas()
    _assert_near_targets(plan)
    assert plan.groupby("source").taken.sum().tolist() == [1000, 0, 0]
    sampling_rates = plan[plan.source == "a"].groupby(plan.doc_id % 3).n_copies.mean()
    assert sampling_rates.tolist() == pytest.approx([0.75, 0.25, 0], abs=0.07)


def test_handles_nulls_duplicates_and_column_name_conflicts(spark):
    rows = [(doc_id, "w " * 10, None, "mine", 7) for doc_id in range(40)]
    rows += [(None, "x y", None, "mine", 7)] * 2
    rows += [(90, None, "a", "mine", 7), (91, " ", "a", None, 7)]
    docs = spark.createDataFrame(rows, f"{SCHEMA}, size string, weight int").coalesce(2)
    plan = plan_mix(docs, cyclic_weights(docs)).toPandas()
    _assert_near_targets(plan)
    assert len(plan) == 44 and plan[plan.doc_id.isna()].n_copies.nunique() == 1
    assert not plan[plan.source == "a"][["size", "target", "n_copies"]].to_numpy().any()

    mixed = mix_sources(docs, cyclic_weights(docs)).toPandas()
    assert list(mixed.columns) == [*docs.columns, "copy_no"] and set(mixed["size"]) == {
        "mine"
    }
    assert mixed.copy_no.value_counts().to_dict() == {
        1: 42,
        2: (plan.n_copies == 2).sum(),
    }


def test_empty_input_returns_no_rows(spark):
    docs = _make_docs_df(spark, {})
    assert plan_mix(docs, cyclic_weights(docs)).collect() == []


def test_sample_corpus_meets_targets_within_tolerance(spark, sample_dir):
    result = queries.source_mix(spark, sample_dir)
    assert "Python" not in made_up.get_executed_plan(result)
    plan = result.toPandas()
    _assert_near_targets(plan)
    texts = made_up.read_id_text_pairs(sample_dir, "documents")
    sizes = {doc_id: len(plain.WORD_PATTERN.findall(text)) for doc_id, text in texts}
    assert dict(zip(plan.doc_id, plan["size"])) == sizes
    assert plan.groupby("source").target.max().sum() == pytest.approx(
        1.5 * plan["size"].sum()
    )
