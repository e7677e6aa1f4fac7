import hashlib
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strayscan.llm import decontamination, frames, queries
from strayscan.llm.decontamination import drop_contaminated, find_contamination, winnow
from strayscan.llm.hashing import WordHashes
from strayscan.operators import grouping
from tests.llm import made_up, plain
from tests.support.compare import collect_sorted_rows

BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


def _collect_contamination(spark, texts, items):
    docs_df = made_up.make_texts_df(spark, texts)
    benchmark_df = made_up.make_table_df(spark, "benchmark", items)
    rows = find_contamination(docs_df, benchmark_df).collect()
    for row in rows:
        assert row.n_hit == sum(end - start for start, end in row.spans)
        assert row.contaminated == (row.n_hit > 0)
    assert len(rows) == len({row.doc_id for row in rows})
    return {
        row.doc_id: (row.n_words, list(map(tuple, row.spans)), row.item_ids)
        for row in rows
    }


@settings(deadline=None)
@given(st.lists(st.text("aAb9 .\n\0é", max_size=40), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    for pattern in (plain.WORD_PATTERN, plain.ALPHANUMERIC_WORD_PATTERN):
        actual = WordHashes.of(
            pa.array(["skipped", *texts], pa.string())[1:], pattern.pattern
        )
        expected = [plain.tokenize_lowercase(text, pattern) for text in texts]
        assert actual.counts.tolist() == [len(tokens) for tokens in expected]
        words = sum(expected, ())
        hashes = actual.hashes.tolist()
        assert len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes)))


def test_winnowing_selects_one_third_of_ngrams_and_covers_every_window():
    word_hashes = WordHashes.of(
        pa.array([" ".join(made_up.generate_words(random.Random(1), 9000))]),
        frames.WORD,
    )
    positions, _ = winnow(word_hashes, 10)
    assert len(positions) == pytest.approx(3000, rel=0.05)
    assert max(positions[1:] - positions[:-1]) <= 5


def test_handles_ngram_matches_short_items_and_edge_cases(spark):
    texts = [
        (1, f"so, {BENCHMARK_ITEM.upper().replace(' ', '_')}!"),
        (
            2,
            "one two three four five six seven eight nine x three four five six seven eight",
        ),
        (3, "É short ITEM, é short item"),
        (3, "É short ITEM, é short item"),
        (4, None),
        (5, ""),
        (None, "nameless"),
    ]
    items = [
        (10, BENCHMARK_ITEM),
        (9, BENCHMARK_ITEM),
        (9, "é short item"),
        (8, None),
        (7, "?!"),
        (None, "nameless"),
    ]
    assert _collect_contamination(spark, texts, items) == {
        1: (13, [(1, 13)], [9, 10]),
        2: (16, [], []),
        3: (6, [(3, 6)], [9]),
        4: (0, [], []),
        5: (0, [], []),
        None: (1, [(0, 1)], []),
    }


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["broadcast", "salted_and_unfiltered"]
)
def test_matches_reference_with_small_vocabulary_and_hash_ties(
    spark, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(grouping, "ROWS_PER_SALT", 100)
        monkeypatch.setattr(decontamination, "MAX_BITMAP_BITS", 64)
    rng = random.Random(2)

    def generate_text(n_words):
        return " ".join(rng.choices("aab", k=n_words))

    items = list(enumerate(map(generate_text, [7, 8, 9, 10, 11, 14, 25]))) + [
        (20, "c " * 30)
    ]
    texts = {doc_id: generate_text(rng.randrange(60)) for doc_id in range(150)}
    texts |= {200: generate_text(20_000), 201: "c " * 9, 202: "c " * 500}
    assert _collect_contamination(spark, texts, items) == plain.contamination(
        texts, items
    )


def test_handles_empty_tables(spark):
    assert _collect_contamination(spark, [], [(1, BENCHMARK_ITEM)]) == {}
    assert _collect_contamination(spark, {1: BENCHMARK_ITEM}, []) == {1: (12, [], [])}


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (1, BENCHMARK_ITEM, 0),
        (1, "clean", 1),
        (1, "clean", 1),
        (None, BENCHMARK_ITEM, 2),
        (None, None, 3),
    ]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text string, text_hash int")
    clean_df = drop_contaminated(
        docs_df, made_up.make_table_df(spark, "benchmark", [(1, BENCHMARK_ITEM)])
    )
    assert clean_df.columns == docs_df.columns and collect_sorted_rows(
        clean_df, "text_hash"
    ) == [(1,), (1,), (3,)]


def test_matches_reference_on_sample_data(spark, sample_dir):
    texts, items = (
        made_up.read_id_text_pairs(sample_dir, name)
        for name in ("documents", "benchmark")
    )
    expected = []
    for doc_id, (n_words, spans, item_ids) in sorted(
        plain.contamination(dict(texts), items).items()
    ):
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        n_hit = sum(end - start for start, end in spans)
        expected.append((doc_id, n_words, n_hit, len(item_ids), digest, n_hit > 0))
    assert (
        collect_sorted_rows(queries.benchmark_contamination(spark, sample_dir), "*")
        == expected
    )
    assert any(row[-1] for row in expected)
