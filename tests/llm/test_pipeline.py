import random

import pytest

import corpus_pipeline
from tests.llm import made_up

FOOTER = "All the rights of this site are reserved."
CONFLICTING_COLUMNS = ["kept", "site", "row", "component_id", "n_hit", "size"]


@pytest.fixture(scope="module")
def question():
    return " ".join(made_up.generate_words(random.Random(0), 14))


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, question):
    return made_up.write_benchmark(tmp_path_factory.mktemp("corpus"), [question])


def _stage_outputs(spark, docs, data_dir, output_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, data_dir).write.parquet(str(output_dir / name))
        stage_df = spark.read.parquet(str(output_dir / name))
        assert stage_df.drop("copy_no").dtypes == docs.dtypes
        docs, outputs[name] = stage_df, stage_df.collect()
    return outputs


def test_each_stage_transforms_previous_stage_output(
    spark, data_dir, question, tmp_path
):
    rng = random.Random(1)
    bodies = {doc_id: made_up.generate_prose(rng) for doc_id in range(40)}
    bodies |= {50: bodies[3], 51: bodies[4].replace(".", " too.", 1)}
    bodies |= {
        60: f"{made_up.generate_prose(rng)} {question}",
        None: made_up.generate_prose(rng),
    }
    texts = {doc_id: f"{body}\n{FOOTER}" for doc_id, body in bodies.items()}
    texts |= {70: " | ".join(made_up.generate_words(rng, 99)), 71: None, 72: ""}
    rows = [
        (doc_id, text, None, ["a", None][(doc_id or 0) % 2], None)
        for doc_id, text in texts.items()
    ]
    docs = made_up.make_table_df(spark, "documents", rows + rows[:2])
    docs = docs.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )

    outputs = _stage_outputs(spark, docs, data_dir, tmp_path)
    dropped_ids = {
        name: set(texts) - {row.doc_id for row in stage_rows}
        for name, stage_rows in outputs.items()
    }
    assert dropped_ids["quality_rules"] == dropped_ids["line_dedup"] == {70, 71, 72}
    assert dropped_ids["near_duplicates"] == {70, 71, 72, 50, 51}
    assert dropped_ids["decontamination"] == {70, 71, 72, 50, 51, 60}
    assert len(outputs["decontamination"]) == 41
    assert len(outputs["source_mix"]) == pytest.approx(1.5 * 41, abs=1)
    for row in outputs["source_mix"]:
        assert (row.text, row.n_chars) == (bodies[row.doc_id], len(bodies[row.doc_id]))
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_downstream_stages_handle_rows_the_first_stage_would_drop(spark, data_dir):
    rows = [
        (1, None, None, None, None),
        (2, "", "en", "a", 0),
        (None, None, None, None, None),
    ]
    docs = made_up.make_table_df(
        spark, "documents", [*rows, (3, "word " * 200_000, "en", "a", 1)]
    )
    counts = {
        name: stage(spark, docs, data_dir).count()
        for name, stage in corpus_pipeline.STAGES
    }
    assert list(counts.values()) == [0, 4, 4, 4, 2]


def test_empty_input_returns_empty_mix(spark, data_dir):
    made_up.make_table_df(spark, "documents", []).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    assert corpus_pipeline.run(spark, data_dir).collect() == []


def test_failed_run_resumes_from_first_incomplete_stage(spark, tmp_path, monkeypatch):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    calls = []
    spark.range(6).toDF("doc_id").write.parquet(f"{data_dir}/documents.parquet")

    def make_filter_stage(condition):
        def stage(_spark, docs, _data_dir):
            calls.append(condition)
            return docs.filter(condition)

        return stage

    first_stage = ("first", make_filter_stage("doc_id > 1"))
    failing_expr = "assert_true(doc_id < 5, 'stop') IS NULL"
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage(failing_expr))],
    )
    with pytest.raises(Exception, match="stop"):
        corpus_pipeline.run_resumably(spark, data_dir, output_dir)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, ("second", make_filter_stage("doc_id != 3"))],
    )
    for _ in range(2):
        outputs = corpus_pipeline.run_resumably(spark, data_dir, output_dir)
        ids = {
            name: sorted(row.doc_id for row in stage_df.collect())
            for name, stage_df in outputs.items()
        }
        assert ids == {"first": [2, 3, 4, 5], "second": [2, 4, 5]}
    assert calls == ["doc_id > 1", failing_expr, "doc_id != 3"]
    with pytest.raises(ValueError, match="holds the stages of"):
        corpus_pipeline.run_resumably(spark, str(tmp_path / "other"), output_dir)
