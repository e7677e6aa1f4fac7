import random
from itertools import combinations

import pytest

from strayscan.llm import frames, overlaps, queries, singletons
from strayscan.llm.components import find_connected_components
from strayscan.llm.near_duplicates import (
    drop_near_duplicates,
    jaccard_join,
    near_duplicate_groups,
)
from strayscan.operators import grouping
from strayscan.sources.scratch import ScratchTables
from tests.llm import made_up, plain
from tests.support.compare import collect_sorted_rows


def _as_dict(groups):
    return {row.doc_id: (row.n_shingles, row.component_id) for row in groups.collect()}


def _collect_duplicate_groups(spark, texts, *args):
    return _as_dict(near_duplicate_groups(made_up.make_texts_df(spark, texts), *args))


def _assign_doc_ids(rng, word_lists):
    ids = rng.sample(range(-500, 5000), len(word_lists))
    return {doc_id: " ".join(words) for doc_id, words in zip(ids, word_lists)}


def test_handles_threshold_transitive_matches_short_texts_and_edge_cases(spark):
    def make_text(n, prefix="w"):
        return " ".join(f"{prefix}{i}" for i in range(n))

    texts = [(3, make_text(13)), (2, make_text(16)), (1, make_text(20))]
    texts += [(4, make_text(15, "v")), (5, make_text(19, "v"))]
    texts += [
        (6, "Two Words"),
        (7, "two\twords\n"),
        (8, "two words more"),
        (9, "É"),
        (10, "é"),
    ]
    texts += [
        (11, None),
        (12, ""),
        (13, " "),
        (14, "x " * 9),
        (15, "x " * 5),
        (16, "x " * 4),
    ]
    texts += [(None, "two words"), (17, "a"), (17, "two words"), (17, "two words")]
    assert _collect_duplicate_groups(spark, texts) == {
        **{1: (16, 1), 2: (12, 1), 3: (9, 1), 4: (11, 4), 5: (15, 5)},
        **{6: (1, 6), 7: (1, 6), 8: (1, 8), 9: (1, 9), 10: (1, 10)},
        **{
            11: (0, 11),
            12: (0, 12),
            13: (0, 13),
            14: (1, 14),
            15: (1, 14),
            16: (1, 16),
        },
        17: (1, 6),
    }


@pytest.mark.parametrize("max_sparse", [1, 16], ids=["all_dense_and_salted", "mixed"])
def test_groups_near_threshold_match_brute_force(spark, monkeypatch, max_sparse):
    monkeypatch.setattr(overlaps, "MAX_SPARSE_ENTRIES", max_sparse)
    if max_sparse == 1:
        monkeypatch.setattr(overlaps, "TILE_ROWS", 20)
        monkeypatch.setattr(singletons, "POSTINGS_PER_BLOCK", 5000)
        monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(grouping, "ROWS_PER_SALT", 10)
    rng, docs = random.Random(max_sparse), []
    passages = [made_up.generate_words(rng, 25) for _ in range(7)]
    for size in (2, 5, 18, 90):
        base = made_up.generate_words(rng, 70) + passages[0]
        docs += [
            made_up.replace_random_words(rng, base, rng.randrange(5))
            for _ in range(size)
        ]
    docs += [
        sum(sorted(rng.sample(passages, 4)), made_up.generate_words(rng, i % 20))
        for i in range(120)
    ]
    window_source = made_up.generate_words(rng, 600)
    docs += [window_source[start : start + 80] for start in range(0, 500, 9)]
    long_doc = made_up.generate_words(rng, 20_000)
    texts = _assign_doc_ids(
        rng, [*docs, long_doc, made_up.replace_random_words(rng, long_doc, 500)]
    )
    expected = plain.near_duplicates(texts)
    assert _collect_duplicate_groups(spark, texts) == expected
    assert 20 < len({group for _, group in expected.values()}) < 200


def test_jaccard_join_finds_all_pairs_with_small_vocabulary(spark):
    rng = random.Random(3)
    texts = _assign_doc_ids(
        rng, [rng.choices("aabbcdefg", k=rng.randrange(1, 14)) for _ in range(300)]
    )
    sets = plain.build_shingle_sets(texts, 2)
    canonical_ids = {
        key: min(other for other in sets if sets[other] == shingles)
        for key, shingles in sets.items()
    }
    pairs = combinations(sorted(set(canonical_ids.values())), 2)
    scored_pairs = [
        (a, b, len(sets[a] & sets[b]) / len(sets[a] | sets[b])) for a, b in pairs
    ]

    joined = jaccard_join(made_up.make_texts_df(spark, texts), n_words=2, percent=50)
    assert (
        collect_sorted_rows(joined.links, "*")
        == [pair for pair in scored_pairs if pair[2] >= 0.5]
        != []
    )
    assert collect_sorted_rows(joined.members, "doc_id", "first_id") == sorted(
        canonical_ids.items()
    )


def test_large_near_duplicate_group_avoids_all_pairs_expansion(spark, monkeypatch):
    original_completed = overlaps.OverlapProduct._completed
    pair_counts = []

    def completed_spy(product, pairs):
        pair_counts.append(pairs.count())
        return original_completed(product, pairs)

    monkeypatch.setattr(overlaps.OverlapProduct, "_completed", completed_spy)
    rng = random.Random(4)
    base = made_up.generate_words(rng, 200)
    texts = {
        doc_id: " ".join(made_up.replace_random_words(rng, base, 2))
        for doc_id in range(1, 1500)
    }
    groups = _collect_duplicate_groups(spark, {**texts, 0: " ".join(base[:100])})
    assert {group for _, group in groups.values()} == {0, 1}
    assert sum(pair_counts) < 4 * len(texts)


def _make_uneven_near_duplicates(n_copies):
    """Generate near duplicates, omitting the original. Two-edit copies match few others, three-edit ones hardly any."""
    rng = random.Random(6)
    base, texts = made_up.generate_words(rng, 100), {}
    for doc_id in range(n_copies):
        edit_positions = rng.sample(range(4, 96), 1 + doc_id % 3)
        texts[doc_id] = " ".join(
            f"w{doc_id}" if i in edit_positions else word for i, word in enumerate(base)
        )
    return texts


def test_pair_count_scales_linearly_when_members_do_not_match_group_representatives(
    spark, monkeypatch
):
    original_dense_pairs = overlaps.OverlapProduct._dense_pairs
    pair_counts = []

    def dense_pairs_spy(*args):
        pairs = original_dense_pairs(*args)
        pair_counts[-1] += pairs.count()
        return pairs

    def collect_groups_and_count_pairs(texts):
        pair_counts.append(0)
        return _collect_duplicate_groups(spark, texts)

    monkeypatch.setattr(overlaps.OverlapProduct, "_dense_pairs", dense_pairs_spy)
    texts = _make_uneven_near_duplicates(600)
    assert collect_groups_and_count_pairs(texts) == plain.near_duplicates(texts)
    collect_groups_and_count_pairs(_make_uneven_near_duplicates(2400))
    assert 0 < pair_counts[1] < 5 * pair_counts[0]


@pytest.fixture
def unmerged_partitions(spark):
    """Disable AQE coalescing, which would reduce small shuffle partitions to the machine's core count."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.usefixtures("unmerged_partitions")
def test_hot_key_is_salted_across_tasks_when_table_cannot_be_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(grouping, "ROWS_PER_SALT", 10_000)
    df = spark.range(900_000).selectExpr(
        "xxhash64(id) AS noise", "IF(id % 3 = 0, 0, id) AS id"
    )
    joined_df = frames.broadcast_or_salted_join(
        df, spark.range(2).selectExpr("id", "true AS known"), "id", "left"
    )
    result = joined_df.selectExpr("*", "spark_partition_id() AS task").toPandas()
    assert len(result) == 900_000 and result.known.count() == 300_001
    assert result.task[result.id == 0].value_counts().max() < 150_000


def test_connected_components_of_long_chain_and_star_graph(spark):
    chain = random.Random(5).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 1200)),
        (7000, 7000),
    ]
    with ScratchTables() as scratch:
        roots = find_connected_components(
            spark.createDataFrame(edges, "a bigint, b bigint"), scratch
        )
        expected = dict.fromkeys(range(1, 300), 0) | dict.fromkeys(
            [*range(1001, 1200), 2000], 1000
        )
        assert collect_sorted_rows(roots, "*") == sorted(expected.items())


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(2, "same", 0), (1, "same", 1), (1, "same", 1), (3, None, 2), (4, None, 3)]
    rows += [(None, "same", 4)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, component_id int")
    deduplicated_df = drop_near_duplicates(docs.coalesce(2))
    assert deduplicated_df.columns == docs.columns
    assert collect_sorted_rows(deduplicated_df, "component_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    expected = plain.near_duplicates(
        dict(made_up.read_id_text_pairs(sample_dir, "documents"))
    )
    assert _as_dict(queries.near_duplicates(spark, sample_dir)) == expected
