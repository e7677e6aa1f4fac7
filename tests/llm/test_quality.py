import random

import numpy as np
import pandas as pd
import pytest

from strayscan.llm import queries
from strayscan.llm.label_model import fit_label_model
from strayscan.llm.quality import MEASURES, drop_low_quality, score_quality
from tests.llm import made_up, plain

BASE_METRICS = list(MEASURES[:5])


def _collect_by_id(scored_df):
    return {row.doc_id: row for row in scored_df.collect()}


def test_base_metrics_on_edge_case_texts(spark):
    texts = {
        1: "a b c a b c d",
        2: "x x x x",
        3: "one\n \none\n \none \r\n<#>",
        4: "é\u00a0é\u2003😀\x0b😀\x1c",
        5: None,
        6: "",
        7: " \t\n",
        8: "ab c d a bc d",
        9: "y" * 300_000,
        10: " ".join(made_up.generate_words(random.Random(1), 30_000) * 2),
    }
    rows_by_id = _collect_by_id(score_quality(made_up.make_texts_df(spark, texts)))
    assert [rows_by_id[1][name] for name in BASE_METRICS] == [7, 7, 0, 0, 6]
    assert [rows_by_id[3][name] for name in BASE_METRICS] == [4, 12, 3, 1, 0]
    for doc_id, text in texts.items():
        assert tuple(
            rows_by_id[doc_id][name] for name in BASE_METRICS
        ) == plain.compute_base_metrics(text)
        assert rows_by_id[doc_id].base_failed and not rows_by_id[doc_id].kept


def test_base_rules_fail_only_beyond_thresholds(spark):
    unique_words = [f"w{i}" for i in range(60)]
    texts = {
        1: unique_words[:49],
        2: unique_words[:50],
        3: unique_words[:30] + ["x"] * 30,
        4: unique_words[:30] + ["x"] * 31,
    }
    docs = made_up.make_texts_df(
        spark, {doc_id: " ".join(words) for doc_id, words in texts.items()}
    )
    failed = {
        doc_id: row.base_failed
        for doc_id, row in _collect_by_id(score_quality(docs)).items()
    }
    assert failed == {1: True, 2: False, 3: False, 4: True}


def test_accuracies_are_recovered_without_labels(spark):
    rng = np.random.default_rng(2)
    accuracy_on_good = np.array([0.95, 0.9, 0.7, 0.97, 0.8])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.4, 0.7])
    is_good = rng.random((30_000, 1)) < 0.7
    is_correct = rng.random((30_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((30_000, 5)) < 0.85)
    model = fit_label_model(
        spark.createDataFrame(pd.DataFrame({"votes": votes.tolist()})), 5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.04)
    assert model.accuracy_on_good == pytest.approx(accuracy_on_good, abs=0.03)
    assert model.accuracy_on_bad == pytest.approx(accuracy_on_bad, abs=0.09)


def test_keeps_document_with_one_negative_vote_and_drops_low_quality_text(spark):
    rng = random.Random(3)
    texts = {doc_id: made_up.generate_prose(rng) for doc_id in range(60)}
    texts[100] = made_up.generate_prose(rng, 30) + "\nOk" * 15
    texts[101] = " | ".join(made_up.generate_words(rng, 200))
    texts[102] = "!! ".join(made_up.generate_words(rng, 200)).upper()
    texts[103] = "### ".join(made_up.generate_words(rng, 200))
    rows_by_id = _collect_by_id(score_quality(made_up.make_texts_df(spark, texts)))
    assert rows_by_id[100].votes.count(-1) == 1
    assert {doc_id for doc_id, row in rows_by_id.items() if not row.kept} == {
        101,
        102,
        103,
    }
    assert not any(row.base_failed for row in rows_by_id.values())


def test_clean_corpus_is_preserved_including_duplicates_and_extra_columns(spark):
    rng = random.Random(4)
    rows = [
        (i or None, made_up.generate_prose(rng), "mine", i, None) for i in range(20)
    ]
    schema = "doc_id bigint, text string, kept string, `row` int, `n.words` int"
    docs = spark.createDataFrame(rows + rows[:3], schema)
    filtered_df = drop_low_quality(docs)
    assert filtered_df.columns == docs.columns
    assert sorted(filtered_df.collect(), key=str) == sorted(docs.collect(), key=str)
    assert dict(score_quality(docs).dtypes)["kept"] == "boolean"


def test_empty_input_returns_no_rows(spark):
    assert score_quality(made_up.make_texts_df(spark, [])).collect() == []


def test_sample_corpus_matches_reference_metrics_and_human_labels(spark, sample_dir):
    result = queries.document_quality(spark, sample_dir)
    assert "Python" not in made_up.get_executed_plan(result)
    rows_by_id = _collect_by_id(result)
    for doc_id, text in made_up.read_id_text_pairs(sample_dir, "documents"):
        assert tuple(
            rows_by_id[doc_id][name] for name in BASE_METRICS
        ) == plain.compute_base_metrics(text)
    labels = pd.read_parquet(f"{sample_dir}/labels.parquet").itertuples()
    labeled_rows = [(rows_by_id[row.doc_id], row.quality) for row in labels]
    assert (
        np.mean(
            [row.kept == label for row, label in labeled_rows if not row.base_failed]
        )
        > 0.98
    )
