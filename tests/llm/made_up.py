"""Helpers for building small test corpora. All text is synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq

from strayscan.llm.tables import SCHEMAS

SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu".split()
STOP_WORDS = "the of and to in is".split()


def generate_words(rng, n_words):
    """Generate random words in which repeated 5-grams are very unlikely."""
    return ["".join(rng.choices(SYLLABLES, k=3)) for _ in range(n_words)]


def generate_prose(rng, n_sentences=12):
    """Generate one sentence per line, alternating stop words and random words."""
    sentences = (
        " ".join(f"{rng.choice(STOP_WORDS)} {word}" for word in generate_words(rng, 6))
        for _ in range(n_sentences)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_random_words(rng, words, n_edits):
    """Return a copy of `words` with `n_edits` randomly chosen words replaced."""
    edited_words = list(words)
    for i in rng.sample(range(len(edited_words)), n_edits):
        edited_words[i] = generate_words(rng, 1)[0]
    return edited_words


def make_texts_df(spark, texts, n_partitions=3):
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(
        n_partitions
    )


def make_table_df(spark, table_name, rows):
    return spark.createDataFrame(rows, SCHEMAS[table_name]).coalesce(2)


def read_id_text_pairs(data_dir, table_name):
    """Read a Parquet table as a list of (id, text) pairs."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(table.column(0).to_pylist(), table["text"].to_pylist()))


def write_benchmark(data_dir, texts):
    table = pa.table({"item_id": list(range(len(texts))), "text": texts})
    pq.write_table(table, data_dir / "benchmark.parquet")
    return str(data_dir)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
