"""Secret detection: a high-recall regex finds candidates and a random forest drops false positives.

A regex cannot distinguish keys from checksums, ids and long words. The classifier is trained on
labeled findings, using each candidate's length, character class transitions, share of dictionary
words, file path and neighboring words as features.

Everything runs in the JVM. Only candidates and a few characters of context are shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    explode_outer,
    greatest,
    inline_outer,
    left,
    lit,
    lower,
    regexp_count,
    replace,
    reverse,
    right,
    size,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from strayscan.llm.frames import (
    broadcast_or_salted_join,
    extract_matches,
    text_or_empty,
)
from strayscan.sources.scratch import ScratchTables, materialize

# Matches a quoted value in an assignment, or any long run of characters typical of keys.
CANDIDATE = (
    r"""(?<![\w+/-])(?:(?<=["'])(?<=[=:] ?.)[^\s"']{8,}+(?=["'])|[\w+/-]{16,}+={0,2})"""
)
CONTEXT_CHARS = 48
NEIGHBOR_WORDS = 2

# Maximum number of labeled findings used for training, sampled by hash.
MAX_TRAINING_ROWS = 20_000
# Minimum relative frequency among plain words, which caps the dictionary at one million entries.
MIN_WORD_SHARE = 1e-6
N_CUES = 64
N_TREES = 40
MAX_DEPTH = 12
MIN_PROBABILITY = 0.5
SEED = 22

_FINDING_COLUMNS = ["candidate", "before", "after", "path"]
_SHAPE_FEATURES = ["length", "transition_rate", "digit_share", "dictionary_share"]
_WORD_PIECE = r"\p{Lu}?\p{Ll}+|\p{Lu}+(?!\p{Ll})|[0-9]+"


@dataclass(frozen=True, eq=False)
class SecretModel:
    """A fitted random forest and the dictionary (a single `word` column) used for its features."""

    forest: PipelineModel
    dictionary: DataFrame

    def score(self, findings: DataFrame) -> DataFrame:
        """Add `p_secret` to each distinct row with a `candidate`, `before`, `after` and `path`."""
        scored = self.forest.transform(_with_features(findings, self.dictionary))
        return scored.select(
            *findings.columns, vector_to_array("probability")[1].alias("p_secret")
        )


def build_dictionary(docs: DataFrame, min_share: float = MIN_WORD_SHARE) -> DataFrame:
    """Build a dictionary of words that each make up at least `min_share` of plain words in `text`.

    A plain word consists only of three or more lowercase letters and occurs at least twice.
    """
    words = docs.select(explode(split(replace("text", lit("\n"), lit(" ")), " ")))
    counts = (
        words.toDF("word")
        .filter("octet_length(word) BETWEEN 3 AND 40")
        .groupBy("word")
        .count()
    )
    plain_words = counts.filter(
        when(col("count") > 1, col("word").rlike(r"^\p{Ll}{3,}\z"))
    )
    with ScratchTables() as scratch:
        plain_words = scratch.store(plain_words)
        n_words = plain_words.agg(F.sum("count")).first()[0] or 0
        return materialize(
            plain_words.filter(col("count") >= min_share * n_words).select("word")
        )


def fit_secret_model(
    labeled: DataFrame,
    dictionary: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    seed: int = SEED,
) -> SecretModel:
    """Fit on up to `max_rows` distinct findings with the `score` input columns and `is_secret`.

    Findings without a label or candidate are ignored. Raises `ValueError` unless both labels occur.
    """
    findings = labeled.select(
        *_FINDING_COLUMNS, col("is_secret").cast("double").alias("label")
    )
    findings = findings.dropna(subset=["candidate", "label"]).distinct()
    sort_keys = [xxhash64(lit(seed), *findings.columns), *findings.columns]
    with ScratchTables() as scratch:
        featurized = _with_features(
            findings.orderBy(*sort_keys).limit(max_rows), dictionary
        )
        # A single partition in a fixed order makes training deterministic across clusters.
        sample = scratch.store(featurized.orderBy(*sort_keys).limit(max_rows)).coalesce(
            1
        )
        if sample.select("label").distinct().count() < 2:
            raise ValueError(
                "the labelled findings must include secrets and false alarms"
            )
        cue_counts = sample.select(explode("cues").alias("cue")).groupBy("cue").count()
        vocab = [
            row.cue for row in cue_counts.orderBy(desc("count"), "cue").take(N_CUES)
        ]
        stages = [
            CountVectorizerModel.from_vocabulary(
                vocab or [""], "cues", "cue_flags", binary=True
            ),
            VectorAssembler(
                inputCols=[*_SHAPE_FEATURES, "cue_flags"], outputCol="features"
            ),
            RandomForestClassifier(
                numTrees=N_TREES,
                maxDepth=MAX_DEPTH,
                featureSubsetStrategy="onethird",
                seed=seed,
            ),
        ]
        return SecretModel(Pipeline(stages=stages).fit(sample), dictionary)


def scan_secrets(
    docs: DataFrame,
    path: Column,
    model: SecretModel,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Classify every candidate in the full `text` of each document.

    Returns `doc_id`, the candidate's zero-based `start` and exclusive `end` in code points,
    `p_secret` and `is_secret`. The candidate itself is omitted to avoid leaking secrets.

    Null or empty text has no candidates, a null path has no tokens, and null is a valid id. Rows
    with the same id, text and path are reported once. The `min_probability` threshold is inclusive.
    Other columns are ignored, and empty input yields empty output.
    """
    scored = model.score(find_candidates(docs, path))
    is_secret = (col("p_secret") >= min_probability).alias("is_secret")
    return scored.select("doc_id", "start", "end", "p_secret", is_secret)


def find_candidates(docs: DataFrame, path: Column) -> DataFrame:
    """Return every `CANDIDATE` match with its offsets and context, for labeling or scoring."""
    text = text_or_empty()
    matches = docs.select(
        "doc_id",
        path.cast("string").alias("path"),
        "text",
        extract_matches(text, CANDIDATE).alias("found"),
    )
    gaps = when(size("found") > 0, split(text, CANDIDATE))
    matches = matches.withColumns({"gaps": gaps, "text_hash": xxhash64("text")})

    def add_context(candidate: Column, index: Column) -> Column:
        gap = col("gaps")[index]
        return struct(
            index.alias("index"),
            (F.length(gap) + F.length(candidate)).alias("step"),
            candidate.alias("candidate"),
            right(gap, lit(CONTEXT_CHARS)).alias("before"),
            left(col("gaps")[index + 1], lit(CONTEXT_CHARS)).alias("after"),
        )

    doc_keys = ["doc_id", "text_hash", "path"]
    nested = matches.select(
        *doc_keys, transform("found", add_context).alias("candidates")
    )
    candidates = nested.select(*doc_keys, inline_outer("candidates"))
    candidates = materialize(candidates).filter("index IS NOT NULL").distinct()
    end = F.sum("step").over(Window.partitionBy(*doc_keys).orderBy("index"))
    with_offsets = candidates.withColumns(
        {"start": end - F.length("candidate"), "end": end}
    )
    return with_offsets.select("doc_id", "text_hash", "start", "end", *_FINDING_COLUMNS)


def _with_features(findings: DataFrame, dictionary: DataFrame) -> DataFrame:
    candidate = col("candidate")
    length = F.length("candidate")
    tokens = findings.withColumn("piece", explode_outer(_tokenize(candidate)))
    lookup = dictionary.select(
        lower("word").alias("piece"), lit(1).alias("known")
    ).distinct()
    coverage = try_divide(
        F.sum(F.length("piece") * col("known")), F.sum(F.length("piece"))
    )
    by_finding = broadcast_or_salted_join(tokens, lookup, "piece", "left").groupBy(
        *findings.columns
    )

    def match_rate(pattern: str, subtract: int = 0) -> Column:
        return (regexp_count(candidate, lit(pattern)) - subtract) / greatest(
            length, lit(1)
        )

    def add_prefix(prefix: str, words: Column) -> Column:
        return transform(words, lambda word: concat(lit(f"{prefix}:"), word))

    def take_nearest(words: Column) -> Column:
        return F.slice(words, 1, NEIGHBOR_WORDS)

    before = text_or_empty("before")
    after = text_or_empty("after")
    cues = concat(
        add_prefix("path", _tokenize(text_or_empty("path"))),
        add_prefix("before", take_nearest(reverse(_tokenize(before)))),
        add_prefix("after", take_nearest(_tokenize(after))),
        add_prefix("sign", extract_matches(before, r"""[=:](?= ?["']?\z)""")),
    )
    features = {
        "length": length,
        "transition_rate": match_rate(
            r"[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+", subtract=1
        ),
        "digit_share": match_rate("[0-9]"),
        "cues": array_distinct(cues),
    }
    return by_finding.agg(
        coalesce(coverage, lit(0.0)).alias("dictionary_share")
    ).withColumns(features)


def _tokenize(text: Column) -> Column:
    """Tokenize text into lowercase words and numbers, splitting on camelCase boundaries."""
    return transform(extract_matches(text, _WORD_PIECE), lambda word: lower(word))
