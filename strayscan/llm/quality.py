"""Quality filtering with voting rules, so that a single outlier measure does not drop a document.

Measures are computed once per text, with built-in functions and without a shuffle. Rules convert
them to votes, `label_model` estimates each rule's accuracy from all documents, and documents are
filtered on their posterior probability of being high quality.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    greatest,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
)

from strayscan.llm.frames import (
    WORD,
    nest_columns,
    extract_matches,
    text_or_empty,
    unnest_columns,
)
from strayscan.llm.label_model import fit_label_model
from strayscan.sources.scratch import materialize

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
MIN_PROBABILITY = 0.5

SYMBOL = r"[#*$%&|<>]"
# The most common function words in English, German, French and Spanish.
FUNCTION_WORDS = """
    a and are as be by for in is it of that the this to was with
    das den der die ein ist mit nicht und von zu
    dans de des du est et la le les pour que un une
    con del el en es las los para por se y
""".split()

MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_marks",
    "n_sentences",
    "n_function_words",
)


@dataclass(frozen=True)
class Rule:
    """A labeling rule with two SQL predicates on the measures. Abstains if neither is true."""

    name: str
    bad: str
    good: str

    def vote(self) -> Column:
        return expr(f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END")


RULES = (
    Rule("symbols", bad="n_symbols > 0.1 * n_words", good="n_symbols < 0.02 * n_words"),
    Rule(
        "marks", bad="n_marks > 0.12 * word_chars", good="n_marks < 0.08 * word_chars"
    ),
    Rule(
        "capitals",
        bad="n_capitals > 0.3 * word_chars",
        good="n_capitals < 0.1 * word_chars",
    ),
    Rule(
        "repeated_lines",
        bad="n_dup_lines > 0.3 * n_lines",
        good="n_dup_lines < 0.1 * n_lines",
    ),
    Rule(
        "repeated_words",
        bad="n_repeat_words > 0.3 * n_words",
        good="n_repeat_words < 0.1 * n_words",
    ),
    Rule(
        "word_length",
        bad="word_chars < 3 * n_words OR word_chars > 12 * n_words",
        good="word_chars > 3.5 * n_words AND word_chars < 9 * n_words",
    ),
    Rule(
        "sentence_length",
        bad="n_words > 80 * n_sentences OR n_words < 3 * n_sentences",
        good="n_words < 40 * n_sentences AND n_words > 5 * n_sentences",
    ),
    Rule(
        "function_words",
        bad="n_function_words < 0.04 * n_words OR n_function_words > 0.7 * n_words",
        good="n_function_words > 0.1 * n_words",
    ),
)


def score_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Compute quality measures and a quality score for the `text` of every row.

    Returns the `carry` columns (all by default), the `MEASURES`, the rules' `votes`, `p_quality`,
    `base_failed` (under 50 words, or over half of them in repeated trigrams) and `kept`, which is
    true if the base checks pass and the probability is at least `min_probability`.

    Null text is treated as empty and fails the base checks. Each input row yields one output row,
    so duplicate rows and null ids are preserved. Texts are not truncated, empty input yields empty
    output, and the added columns overwrite existing columns of the same name.
    """
    scored = _score_documents(docs, carry or docs.columns, rules, min_probability)
    return unnest_columns(
        scored, *MEASURES, "votes", "p_quality", "base_failed", "kept"
    )


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return the rows that `score_quality` marks as `kept`, with all input columns unchanged."""
    return unnest_columns(
        _score_documents(docs, docs.columns, rules, min_probability).filter("kept")
    )


def _score_documents(
    docs: DataFrame, carry: Sequence[str], rules: Sequence[Rule], min_probability: float
) -> DataFrame:
    measures = materialize(
        _compute_measures(
            docs.select(nest_columns(carry), text_or_empty().alias("text"))
        )
    )
    with_votes = measures.withColumn("votes", array(*(rule.vote() for rule in rules)))
    probability = fit_label_model(with_votes, len(rules)).probability(col("votes"))
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEATED_PERCENT * col("n_words")
    scored = with_votes.withColumns(
        {
            "p_quality": probability,
            "base_failed": (col("n_words") < MIN_WORDS) | too_repetitive,
        }
    )
    return scored.withColumn(
        "kept", ~scored.base_failed & (scored.p_quality >= min_probability)
    )


def _compute_measures(texts: DataFrame) -> DataFrame:
    text = col("text")
    words = col("words")
    lines = col("lines")
    tokenized = texts.withColumns(
        {
            "words": extract_matches(text, WORD),
            "lines": F.filter(split(text, "\n"), lambda line: line.rlike(WORD)),
        }
    )
    measures = {
        "n_words": size(words),
        "word_chars": length(array_join(words, "")),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(col("windows")),
        "n_lines": size(lines),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_marks": regexp_count(text, lit(r"\p{Punct}")),
        "n_sentences": regexp_count(text, lit(r"[.!?](?<![.!?]{2})(?!\S)")),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(FUNCTION_WORDS))
        ),
    }
    windowed = tokenized.withColumn("windows", _sorted_windows(words))
    return windowed.select(
        "row", *(measures[name].cast("bigint").alias(name) for name in MEASURES)
    )


def _sorted_windows(words: Column) -> Column:
    """Return all word trigrams with their positions, sorted so that duplicates are adjacent."""

    def build_window(word: Column, position: Column) -> Column:
        phrase = concat_ws(" ", word, words[position + 1], words[position + 2])
        return struct(phrase.alias("phrase"), position.alias("at"))

    first_words = F.slice(words, 1, greatest(size(words) - 2, lit(0)))
    return sort_array(transform(first_words, build_window))


def _count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a repeated trigram. `windows` must be sorted."""

    def is_repeated(window: Column, index: Column) -> Column:
        prev_window = get(windows, index - 1)
        next_window = get(windows, index + 1)
        return (window.phrase == prev_window.phrase) | (
            window.phrase == next_window.phrase
        )

    positions = transform(
        F.filter(windows, is_repeated).at, lambda pos: sequence(pos, pos + 2)
    )
    return size(array_distinct(flatten(positions)))
