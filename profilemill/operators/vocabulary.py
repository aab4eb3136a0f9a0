"""Parse word vector files and look up vectors by word."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.functions.json_text import evaluate_once
from profilemill.functions.text import normalize_text
from profilemill.operators.skew import lookup_join, prefilter_by_keys
from profilemill.runtime import PARSE_TASK_BYTES, materialize, repartition_small_input

DIMENSION = 25

# Restrict the allowed characters because Spark's cast also accepts `1f`, `0x1p3`, `NaN` and surrounding whitespace.
_VECTOR_LINE_PATTERN = r"\A[^ ]*+[ 0-9eE+.-]*+\z"


def parse_vector_lines(lines: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Parse the numbered lines of a word vector file, adding `word`, `n_values`, `vector` and `reason`.

    `reason` is null for a valid line, and otherwise `no_word`, `wrong_length` or `bad_number`.
    """
    text = F.rtrim("line_text", F.lit(" \t\r"))
    tokenized = repartition_small_input(lines, PARSE_TASK_BYTES).withColumn(
        "_pieces", evaluate_once(F.split(text, " "))
    )
    parsed = tokenized.select(
        *lines.columns,
        F.get("_pieces", 0).alias("word"),
        (F.size("_pieces") - 1).alias("n_values"),
        evaluate_once(F.slice("_pieces", 2, dimension).try_cast("array<float>")).alias(
            "vector"
        ),
    )
    # A token that fails the cast becomes null, which makes the infinity check return null too.
    is_finite = F.expr(
        "NOT (array_contains(vector, float('inf')) OR array_contains(vector, float('-inf')))"
    )
    reason = (
        F.when(F.col("word") == "", "no_word")
        .when(F.col("n_values") != dimension, "wrong_length")
        .when(is_finite & text.rlike(_VECTOR_LINE_PATTERN), None)
        .otherwise("bad_number")
    )
    return parsed.withColumn("reason", reason)


def deduplicate_word_vectors(parsed: DataFrame) -> DataFrame:
    """Return `word, line_no, vector` from the first valid line for each word."""
    grouped = parsed.filter("reason IS NULL").groupBy("word")
    return grouped.agg(
        F.min("line_no").alias("line_no"), F.min_by("vector", "line_no").alias("vector")
    )


def read_vocabulary(lines: DataFrame, dimension: int = DIMENSION) -> DataFrame:
    """Parse numbered lines into a deduplicated vocabulary."""
    return deduplicate_word_vectors(parse_vector_lines(lines, dimension))


def select_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines excluded from the vocabulary. Valid duplicates get the reason `repeated_word`."""
    lines = materialize(parsed.select("line_no", "word", "n_values", "reason"))
    first_occurrences = (
        lines.filter("reason IS NULL")
        .groupBy("word")
        .agg(F.min("line_no").alias("line_no"))
    )
    rejected = lines.join(first_occurrences, "line_no", "left_anti")
    return rejected.selectExpr(
        "line_no", "word", "n_values", "coalesce(reason, 'repeated_word') AS reason"
    )


def filter_nonzero_vectors(vocabulary: DataFrame) -> DataFrame:
    """Return `word, vector`, excluding zero vectors because their cosine similarity is undefined."""
    return vocabulary.filter("array_max(vector) > 0 OR array_min(vector) < 0").select(
        "word", "vector"
    )


def attach_vectors(
    df: DataFrame, vocabulary: DataFrame, row_key: str, word_col: str = "word"
) -> DataFrame:
    """Look up `word_col` in the vocabulary by exact match, adding `found` and `vector`."""
    vectors = prefilter_by_keys(
        vocabulary.select(F.col("word").alias(word_col), "vector"), df.select(word_col)
    )
    joined = lookup_join(df, vectors, [word_col], row_key)
    return joined.select(*df.columns, F.isnotnull("vector").alias("found"), "vector")


def attach_name_vectors(profiles: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add `name`, the trimmed and lowercased first name, with its `found` flag and `vector`."""
    return attach_vectors(
        profiles.withColumn("name", normalize_text("firstname")),
        vocabulary,
        "id",
        "name",
    )


def filter_vocabulary(vocabulary: DataFrame, words: DataFrame) -> DataFrame:
    """Return the vocabulary entries that appear at least once in the `word` column of `words`."""
    return vocabulary.join(words.select("word").distinct(), "word", "left_semi")
