"""SQL fragments shared by the DuckDB versions of the text queries."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase


def word_list_sql(pattern: str) -> str:
    """Build a SQL expression that lists the words in `text`, lowercasing ASCII letters only."""
    lowercased = (
        f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
    )
    return f"regexp_extract_all({lowercased}, '{pattern}')"


def word_ngrams_sql(table: str, key: str, pattern: str, ngram_size: int) -> str:
    """Build a query returning the key, `n_words`, position (`place`) and n-gram (`run`) per word."""
    return f"""
    SELECT {key}, n_words, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM (
        SELECT {key}, row_no, len(words) AS n_words,
            unnest(words) AS word, unnest(range(len(words))) AS place
        FROM (SELECT {key}, row_number() OVER () AS row_no, {word_list_sql(pattern)} AS words
              FROM {table})
    )"""
