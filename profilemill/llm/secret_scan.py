"""Finding and redacting credentials, in SQL functions only.

A broad pattern finds candidates, and a random forest that is trained on labelled findings removes the false
ones. The forest becomes one SQL expression, so a scan is a single pass over the texts without a shuffle.
"""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from profilemill.llm.batches import sanitize_text
from profilemill.runtime import materialize, make_unique_column_name

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
REDACTION = "[SECRET]"

# How the names of settings that hold credentials end.
_CREDENTIAL_KEYWORDS = "password|passwd|passphrase|pwd|secret|token|key|credentials?|bearer|authorization(?:: basic)?"
# Words that introduce random-looking strings which are public.
_NON_SECRET_KEYWORDS = "commit|revision|sha[0-9]*|md5|hash|checksum|digest|etag|integrity|uuid|id|public|base64"
# How the credentials of widely used services, web tokens and private keys start.
_PROVIDER_PREFIXES = r"A[KS]IA[A-Z0-9]{16}|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-[\w-]{20}|AIza|eyJ|-----BEGIN"

_KEY_LABEL = "[A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"
_BASE64 = "[A-Za-z0-9+/]"
# Everything up to the end line, since a key may have headers, and its lines may be escaped or quoted.
_COMPLETE_KEY_BODY = rf"(?:[^-]++|-(?!----))*+-----END {_KEY_LABEL}"
_TRUNCATED_KEY_BODY = (
    rf"""(?:(?:\\[rn]|[\s>#"',])*+(?:{_BASE64}{{16,}}+=*+|{_BASE64}++=++))*+"""
)
# The look ahead spares prose that merely mentions both marker lines.
_PRIVATE_KEY = rf"-----BEGIN {_KEY_LABEL}(?:(?=[\s\S]{{0,200}}?{_BASE64}{{16}})(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY}))?"

_BEFORE_VALUE = r"""[=:>][ \t]{0,2}["']?"""
_ASSIGNMENT = rf"""(?i:{_CREDENTIAL_KEYWORDS})["']?[ \t]{{0,16}}[=:]?{_BEFORE_VALUE}"""
_WORD_CANDIDATES = "|".join(
    [
        r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
        # A value that is assigned to a credential, up to the next URL parameter or closing tag. The first look
        # behind only spares most places the second.
        rf"""(?<={_BEFORE_VALUE})(?<={_ASSIGNMENT})(?![=>])(?:(?!&\w++=|</)[^\s"',;]){{6,}}+""",
        # The password in a URL.
        r"(?<=:)(?<=://[^\s/:@]{0,40}:)[^\s/@]{4,}+(?=@)",
        # Any long run of key characters that is not a plain word.
        r"(?=[\w+/-]{16})(?![A-Z]?[a-z]++(?![\w+/-]))[\w+/-]++={0,2}",
    ]
)
_CANDIDATE = rf"{_PRIVATE_KEY}|(?<![\w+/-])(?:{_WORD_CANDIDATES})"
_CONTEXT_CHARS = 48
_OFFSETS_PER_BLOCK = 256


@dataclass(frozen=True)
class ForestSettings:
    """`sample_rows` bounds the labelled findings that the forest learns from."""

    trees: int = 21
    depth: int = 9
    sample_rows: int = 50_000
    seed: int = 0


@dataclass(frozen=True)
class SecretScanner:
    """`votes` is SQL for the share of trees that take a candidate with the features `f` for a secret."""

    dictionary: Sequence[str]
    votes: str

    def score_findings(self, findings: DataFrame) -> DataFrame:
        """Add `score` to rows of `value, before, after, path`, for instance to evaluate the forest."""
        parts = (
            f"coalesce({name}, '')" for name in ("value", "before", "after", "path")
        )
        return findings.withColumn(
            "score",
            F.expr(_let_sql("f", _features_sql(*parts, self.dictionary), self.votes)),
        )

    def scan(
        self,
        docs: DataFrame,
        text: str = "text",
        path: str | None = None,
        prefix: str = "",
    ) -> DataFrame:
        """Add `findings` and `redacted`, the text with every secret replaced.

        A finding has `start` (from 0, in characters), `length`, `score` and `is_secret` (a score over one half).
        `path` names a column with the file or source of the text. Every row is scanned whole, repeated ones too.
        A null text has no findings and stays null. The new names start with `prefix` and replace their namesakes.
        """
        values, gaps, scores = (
            make_unique_column_name(docs, name)
            for name in ("candidates", "gaps", "scores")
        )
        pattern = _sql_string_literal(_CANDIDATE)
        where = f"coalesce(string(`{path}`), '')" if path else "''"
        before = f"right(concat(coalesce(get({values}, i - 1), ''), {gaps}[i]), {_CONTEXT_CHARS})"
        features = _features_sql(
            f"{values}[i]",
            before,
            f"left({gaps}[i + 1], {_CONTEXT_CHARS})",
            "place",
            self.dictionary,
        )
        scored = _let_sql(
            "place",
            where,
            f"transform({values}, (unused, i) -> {_let_sql('f', features, self.votes)})",
        )
        kept = (
            f"IF(get({scores}, i) > 0.5, '{REDACTION}', coalesce(get({values}, i), ''))"
        )
        redacted = f"array_join(transform({gaps}, (gap, i) -> concat(gap, {kept})), '')"
        steps = {
            values: f"regexp_extract_all(coalesce(`{text}`, ''), {pattern}, 0)",
            gaps: f"IF(size({values}) = 0, array(), split(`{text}`, {pattern}, -1))",
            scores: scored,
        }
        for name, sql in steps.items():
            # A generator computes its value once per row, whereas a projection may be inlined into a loop.
            docs = docs.selectExpr("*", f"explode_outer(array({sql})) AS {name}")
        results = {
            f"{prefix}findings": F.expr(_findings_sql(values, gaps, scores)),
            f"{prefix}redacted": F.expr(
                f"IF(array_max({scores}) > 0.5, {redacted}, `{text}`)"
            ),
        }
        return docs.withColumns(results).drop(*steps)


def frequent_words(docs: DataFrame, text: str = "text", size: int = 4000) -> list[str]:
    """A dictionary: the `size` words of 3 to 15 letters a-z that occur in most documents, counted over all."""
    words = F.regexp_extract_all(
        sanitize_text(text), F.lit(r"(?<!\S)[a-z]{3,15}+(?!\S)"), 0
    )
    counts = (
        docs.select(F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word")
        .count()
    )
    # Stored first, so that the best words of all partitions meet in a task and only the winners are collected.
    return [
        row.word
        for row in materialize(
            counts.orderBy(F.desc("count"), "word").limit(size)
        ).collect()
    ]


def train_scanner(
    findings: DataFrame,
    dictionary: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> SecretScanner:
    """Fit the forest to labelled findings: a `value`, the text `before` and `after` it, its `path` and `is_secret`.

    Rows without a value or label are left out, and other nulls are empty. Without examples of false findings
    there is nothing to remove, so every candidate is a secret.
    """
    known = findings.select("value", "before", "after", "path", "is_secret").dropna(
        subset=["value", "is_secret"]
    )
    sample = (
        known.fillna("").orderBy(F.xxhash64(*known.columns)).limit(settings.sample_rows)
    )
    features = _features_sql("value", "before", "after", "path", dictionary)
    examples = materialize(
        sample.selectExpr(f"{features} AS features", "double(is_secret) AS label")
    )
    if examples.filter("label = 0").isEmpty():
        return SecretScanner(dictionary, "1d")
    forest = RandomForestClassifier(
        numTrees=settings.trees,
        maxDepth=settings.depth,
        featureSubsetStrategy="0.5",
        seed=settings.seed,
    )
    trees = forest.fit(
        examples.withColumn("features", array_to_vector(F.col("features")))
    ).trees
    return SecretScanner(
        dictionary,
        _forest_votes_sql([tree.toDebugString for tree in trees], settings.depth),
    )


def _features_sql(
    value: str, before: str, after: str, path: str, dictionary: Sequence[str]
) -> str:
    """SQL for the array of a candidate's features, from SQL for the candidate and its surroundings."""

    def share(pattern: str) -> str:
        return f"regexp_count(c.value, {_sql_string_literal(pattern)}) / c.size"

    def has(part: str, pattern: str) -> str:
        return f"double(c.{part} RLIKE {_sql_string_literal(pattern)})"

    words = f"regexp_extract_all(c.value, {_sql_string_literal('[A-Z]?[a-z]++|[A-Z]+(?![a-z])')}, 0)"
    known = _is_in_sql("lower(word)", dictionary)
    named = rf"{_CREDENTIAL_KEYWORDS}|(?:secret|password)_\w+"
    features = {
        "length": "double(c.size)",
        "transitions between kinds of characters": share(
            "[a-z]++|[A-Z]++|[0-9]++|[^A-Za-z0-9]++"
        ),
        "transitions between letters and digits": share(
            "[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"
        ),
        "transitions to the same character": share(r"(.)(?=\1)"),
        "digits": share("[0-9]"),
        "capitals": share("[A-Z]"),
        "separators and brackets": share(r"[-_./<>{}()\[\]]"),
        "dictionary coverage": f"aggregate({words}, 0, (sum, word) -> sum + IF({known}, length(word), 0)) / c.size",
        "starts as an issuer's do": has("value", f"(?:^|/)(?:{_PROVIDER_PREFIXES})"),
        "path of tests or documentation": has(
            "path", "(?i)(?<![a-z])(?:test|example|sample|fixture|doc)s?(?![a-z])"
        ),
        "path of settings": has(
            "path", r"(?i)config|settings|deploy|\.(?:env|ini|ya?ml|properties)\b"
        ),
        "follows the name of a credential": has(
            "before", rf"(?i)(?:{named})(?: is)?\W*$|://[^\s/:@]*:$"
        ),
        "follows the name of something public": has(
            "before", rf"(?i)(?<![a-z])(?:{_NON_SECRET_KEYWORDS})(?:[ _]key)?\W*$"
        ),
        "is called an example": has(
            "after", r"(?i)^\W*(?:\w+\W+){0,2}(?:example|placeholder|dummy)"
        ),
    }
    parts = {
        "value": value,
        "size": f"greatest(1, length({value}))",
        "before": before,
        "after": after,
        "path": path,
    }
    candidate = ", ".join(f"'{name}', {sql}" for name, sql in parts.items())
    return _let_sql(
        "c", f"named_struct({candidate})", f"array({', '.join(features.values())})"
    )


def _findings_sql(values: str, gaps: str, scores: str) -> str:
    """SQL for the findings. Their ends are running sums, taken in blocks so that long lists stay cheap."""
    block = _OFFSETS_PER_BLOCK

    def total(numbers: str, skip: str, count: str) -> str:
        return f"aggregate(slice({numbers}, {skip} + 1, {count}), 0, (sum, number) -> sum + number)"

    end = f"{total('blocks', '0', f'int(i DIV {block})')} + {total('steps', f'i - i % {block}', f'i % {block} + 1')}"
    finding = (
        f"named_struct('start', {end} - length(value), 'length', length(value), "
        f"'score', {scores}[i], 'is_secret', {scores}[i] > 0.5)"
    )
    steps = f"transform({values}, (value, i) -> length({gaps}[i]) + length(value))"
    blocks = f"transform(sequence(0, size(steps), {block}), skip -> {total('steps', 'skip', str(block))})"
    return _let_sql(
        "steps",
        steps,
        _let_sql("blocks", blocks, f"transform({values}, (value, i) -> {finding})"),
    )


def _forest_votes_sql(descriptions: Sequence[str], depth: int) -> str:
    """SQL that walks the features `f` down the trees that MLlib describes, and averages their votes."""
    nodes: list[dict] = []

    def add(lines: Iterator[str]) -> int:
        number, line = len(nodes), next(lines).strip()
        # A leaf leads to itself, so all walks can take the same number of steps.
        nodes.append(
            node := {"feature": 0, "threshold": 0, "low": number, "high": number}
        )
        if split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line):
            node.update(
                feature=int(split[1]), threshold=float(split[2]), low=add(lines)
            )
            next(lines)
            node.update(high=add(lines))
        else:
            node.update(vote=float(line.removeprefix("Predict: ")))
        return number

    roots = [add(iter(description.splitlines()[1:])) for description in descriptions]
    table = _constant_sql(
        nodes,
        "array<struct<feature: int, threshold: double, low: int, high: int, vote: double>>",
    )
    step = "nodes[IF(f[node.feature] <= node.threshold, node.low, node.high)]"
    leaf = f"aggregate(sequence(1, {depth}), nodes[root], (node, level) -> {step})"
    total = f"aggregate({_constant_sql(roots, 'array<int>')}, 0d, (votes, root) -> votes + {leaf}.vote)"
    return _let_sql("nodes", table, f"{total} / {len(roots)}")


def _is_in_sql(word: str, words: Sequence[str]) -> str:
    """SQL that looks a word up in a hash table of `words`."""
    buckets: list[list[str]] = [[] for _ in range(1 + len(words) // 8)]
    for known in words:
        buckets[zlib.crc32(known.encode()) % len(buckets)].append(known)
    bucket = f"int(crc32(binary({word})) % {len(buckets)})"
    return f"array_contains({_constant_sql(buckets, 'array<array<string>>')}[{bucket}], {word})"


def _constant_sql(value: object, sql_type: str) -> str:
    """SQL for a large value. It is one node of the plan, which the optimizer evaluates once."""
    return f"CAST(parse_json({_sql_string_literal(json.dumps(value))}) AS {sql_type})"


def _let_sql(name: str, value: str, body: str) -> str:
    """SQL that computes `value` once and gives `body`, in which it is called `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _sql_string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
