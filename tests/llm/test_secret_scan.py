"""Tests for secret scanning. All credentials here are randomly generated; none are real."""

import random
import string

import pytest
from pyspark.sql.functions import col, lit

from strayscan.llm.secret_scan import (
    build_dictionary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
)
from tests.llm import made_up
from tests.support.compare import collect_sorted_rows

PLACEHOLDER_WORDS = (
    "your example value here change this later please insert sample".split()
)
FINDINGS_SCHEMA = (
    "candidate string, before string, after string, path string, is_secret boolean"
)


def _random_key(rng):
    return "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )


def _generate_findings(seed, n):
    """Generate labeled secrets, plus false positives that each differ from them in one feature type."""
    rng, rows = random.Random(seed), []
    for _ in range(n):
        prefix = rng.choice(PLACEHOLDER_WORDS)
        assignment = rng.choice(['token = "', "password: "])
        rows += [
            (_random_key(rng), f"{prefix} {assignment}", " end", "src/app.py", True),
            (_random_key(rng), f"{prefix} {assignment}", " end", None, True),
            (_random_key(rng), f"{prefix} {assignment}", " end", "tests/app.py", False),
            (_random_key(rng), f'{prefix} checksum = "', " end", "src/app.py", False),
            (
                "".join(map(str.title, rng.sample(PLACEHOLDER_WORDS, 5))),
                assignment,
                " end",
                "src/app.py",
                False,
            ),
        ]
    return rows


@pytest.fixture(scope="module")
def dictionary(spark):
    return spark.createDataFrame(
        [(word,) for word in PLACEHOLDER_WORDS], "word string"
    ).coalesce(1)


@pytest.fixture(scope="module")
def model(spark, dictionary):
    rows = _generate_findings(1, 150) + [
        (None, None, None, None, True),
        ("x" * 20, None, None, None, None),
    ]
    return fit_secret_model(
        spark.createDataFrame(rows, FINDINGS_SCHEMA), dictionary, max_rows=600
    )


def test_held_out_findings_are_classified_correctly(spark, model):
    scored = model.score(
        spark.createDataFrame(_generate_findings(2, 60), FINDINGS_SCHEMA)
    ).toPandas()
    assert (
        len(scored) == 300
        and ((scored.p_secret >= 0.5) == scored.is_secret).mean() >= 0.98
    )


def test_candidate_offsets_are_in_code_points(spark):
    text = "😀 pw='p@ss-w0rd' or \"not assigned\" key=QUJDREVGR0hJSktMTU5PUA== a short_name"
    candidates = find_candidates(
        made_up.make_texts_df(spark, {1: text}), lit("a")
    ).collect()
    assert sorted(row.candidate for row in candidates) == [
        "QUJDREVGR0hJSktMTU5PUA==",
        "p@ss-w0rd",
    ]
    for row in candidates:
        assert text[row.start : row.end] == row.candidate
        assert text[: row.start].endswith(row.before) and text[row.end :].startswith(
            row.after
        )


def test_scan_flags_secrets_without_false_positives_on_edge_case_rows(spark, model):
    key = _random_key(random.Random(3))
    filler = "some words " * 100_000
    rows = [
        (1, f'{filler}token = "{key}" end, checksum = "{key}" end', "src/app.py"),
        (2, f'token = "{key}" end', "tests/app.py"),
        (3, 'token = "YourExampleValueHere" end', "src/app.py"),
        *[(None, f'token = "{key}" end', None)] * 2,
        (4, None, None),
        (5, "", "src"),
    ]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, text string, candidate string"
    ).coalesce(2)
    findings_df = scan_secrets(docs.withColumn("path", lit(1)), col("candidate"), model)
    assert "Python" not in made_up.get_executed_plan(findings_df)
    findings = findings_df.collect()
    assert len(findings) == 5 and key not in str(findings)
    assert {row[:2] for row in findings if row.is_secret} == {
        (1, len(filler) + 9),
        (None, 9),
    }


def test_empty_input_returns_no_rows(spark, model):
    assert (
        scan_secrets(made_up.make_texts_df(spark, []), lit(""), model).collect() == []
    )


def test_rejects_single_class_training_data(spark, dictionary):
    secrets = spark.createDataFrame(_generate_findings(4, 2), FINDINGS_SCHEMA).where(
        "is_secret"
    )
    with pytest.raises(ValueError, match="secrets and false alarms"):
        fit_secret_model(secrets, dictionary)


def test_dictionary_contains_most_frequent_alphabetic_words(spark):
    texts = {1: "über\nüber bee bee bee a1b a1b to to once", 2: None, 3: "zoo zoo über"}
    docs = made_up.make_texts_df(spark, texts)
    assert collect_sorted_rows(build_dictionary(docs, min_share=3 / 8), "*") == [
        ("bee",),
        ("über",),
    ]
    assert collect_sorted_rows(build_dictionary(docs), "*") == [
        ("bee",),
        ("zoo",),
        ("über",),
    ]
    assert build_dictionary(docs.where("text IS NULL")).collect() == []
