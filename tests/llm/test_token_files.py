import base64

import numpy as np
import pytest

from strayscan.llm.token_files import TokenFormat, count_tokens, write_token_files
from tests.llm import made_up
from tests.support.compare import collect_sorted_rows


@pytest.fixture
def vocabulary(tmp_path):
    """Write a synthetic vocabulary with one token per byte and return its path."""
    lines = (
        f"{base64.b64encode(bytes([byte])).decode()} {byte}\n" for byte in range(256)
    )
    (tmp_path / "bytes.tiktoken").write_text("".join(lines))
    return str(tmp_path / "bytes.tiktoken")


def test_counts_documents_across_blocks_and_flags_truncated_files(spark, tmp_path):
    # The separator's bytes (0x0102) also appear unaligned across the first two token IDs.
    np.array([0x0200, 0x0001, 258, 258, *[7] * 9, 258], "<u2").tofile(
        tmp_path / "a b%20.bin"
    )
    np.array([258, 5, 5, 5, 5], "<u2").tofile(tmp_path / "open.bin")
    (tmp_path / "torn.bin").write_bytes(b"\x02\x01\x09")
    (tmp_path / "empty.bin").touch()
    (tmp_path / "notes.txt").write_text("not tokens")
    assert collect_sorted_rows(
        count_tokens(spark, str(tmp_path), TokenFormat(258), block_tokens=3), "*"
    ) == [
        ("a b%20.bin", 0, 0, 2, True),
        ("a b%20.bin", 1, 3, 0, True),
        ("a b%20.bin", 2, 4, 9, True),
        ("open.bin", 0, 0, 0, True),
        ("open.bin", 1, 1, 4, False),
        ("torn.bin", 0, 0, 0, True),
        ("torn.bin", 1, 1, 0, False),
    ]


@pytest.mark.parametrize("block_tokens", [50, 10**6])
def test_counts_with_32_bit_ids_are_independent_of_block_size(
    spark, tmp_path, block_tokens
):
    lengths = np.random.default_rng(1).geometric(0.02, 500) - 1
    np.concatenate([[1] * n + [100_000] for n in lengths]).astype("<u4").tofile(
        tmp_path / "x.bin"
    )
    counts_df = count_tokens(
        spark, str(tmp_path), TokenFormat(100_000, 4), block_tokens=block_tokens
    )
    assert collect_sorted_rows(counts_df, "doc_no", "n_tokens") == list(
        enumerate(lengths)
    )


def test_written_files_decode_to_original_texts_at_reported_offsets(
    spark, tmp_path, vocabulary
):
    texts = [
        "héllo",
        None,
        "",
        "héllo",
        "<|endoftext|>",
        "long " * 100_000,
        " " * 2_000_000,
    ]
    docs = made_up.make_texts_df(spark, [(None, text) for text in texts])
    output_dir = tmp_path / "out"
    write_token_files(docs, str(output_dir), vocabulary)
    decoded = [
        bytes(
            np.fromfile(output_dir / row.file, "<u2")[row.first_token :][
                : row.n_tokens
            ].tolist()
        )
        for row in count_tokens(spark, str(output_dir), block_tokens=100_000).collect()
    ]
    assert sorted(decoded) == sorted((text or "").encode() for text in texts)
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(output_dir), vocabulary)


def test_empty_input_returns_no_counts_and_incomplete_output_is_rejected(
    spark, tmp_path, vocabulary
):
    output_dir = tmp_path / "out"
    write_token_files(made_up.make_texts_df(spark, []), str(output_dir), vocabulary)
    assert count_tokens(spark, str(output_dir)).collect() == []
    (tmp_path / "_STATUS").write_text("writing\n")
    with pytest.raises(OSError, match="not written to its end"):
        count_tokens(spark, str(tmp_path))


def test_rejects_separator_that_collides_with_vocabulary_token(
    spark, tmp_path, vocabulary
):
    docs = made_up.make_texts_df(spark, [])
    with pytest.raises(ValueError, match="separator"):
        write_token_files(docs, f"{tmp_path}/out", vocabulary, TokenFormat(10))


def test_files_with_same_name_in_different_subdirectories_are_counted_separately(
    spark, tmp_path
):
    for language, ids in {"de": [5, 258], "en": [5, 5, 5, 258, 258]}.items():
        (tmp_path / f"lang={language}").mkdir()
        np.array(ids, "<u2").tofile(tmp_path / f"lang={language}" / "shard.bin")
    counts_df = count_tokens(spark, str(tmp_path), TokenFormat(258), block_tokens=2)
    assert collect_sorted_rows(counts_df, "file", "doc_no", "n_tokens") == [
        ("lang=de/shard.bin", 0, 1),
        ("lang=en/shard.bin", 0, 3),
        ("lang=en/shard.bin", 1, 0),
    ]
