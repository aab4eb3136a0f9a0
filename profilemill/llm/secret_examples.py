"""Synthetic training data to bootstrap the secret scanner until a team has its own labelled findings.

All values are generated from a seed. The examples combine common credential formats and likely false
positives with typical surrounding text.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilemill.llm.secret_scan import SecretScanner, frequent_words, train_scanner
from profilemill.runtime import create_small_dataframe
from profilemill.schemas import build_string_schema

# Words common in placeholders and variable names, regardless of the corpus language.
PLACEHOLDER_WORDS = (
    *(
        "your",
        "the",
        "here",
        "insert",
        "change",
        "changeme",
        "example",
        "sample",
        "dummy",
        "placeholder",
    ),
    *(
        "redacted",
        "api",
        "access",
        "auth",
        "key",
        "token",
        "secret",
        "password",
        "user",
        "name",
        "value",
    ),
    *(
        "get",
        "read",
        "from",
        "env",
        "config",
        "settings",
        "string",
        "required",
        "default",
    ),
)

# SQL expression for each value format. The inputs are the random columns `hex`, `letters` (alphanumeric),
# `base64` and `digits`, the words `w1` to `w3`, and an integer `n` from 0 to 99.
_VALUE_SQL_TEMPLATES = {
    "issued": """elt(1 + n % 9,
        concat('AKIA', upper(left(letters, 16))), concat('ASIA', upper(left(translate(letters, '0123456789', ''), 16))),
        concat('ghp_', left(letters, 36)), concat('glpat-', left(letters, 20)), concat('sk_live_', left(letters, 24)),
        concat('xoxb-', left(digits, 12), '-', left(letters, 24)), concat('AIza', left(letters, 35)),
        concat('eyJ', left(letters, 30), '.eyJ', right(letters, 40), '.', reverse(left(letters, 43))),
        concat('-----BEGIN PRIVATE KEY-----', char(10), base64, char(10), '-----END PRIVATE KEY-----'))""",
    "hex": "IF(n % 5 = 0, upper(left(hex, 12 + n % 53)), left(hex, 12 + n % 53))",
    "random": "left(IF(n % 2 = 0, letters, base64), 12 + n % 49)",
    "weak password": "concat(IF(n % 2 = 0, initcap(w1), w1), left(digits, 1 + n % 5), repeat('!', n % 3))",
    "word": "w1",
    "name": """elt(1 + n % 7,
        concat_ws('_', w1, w2, w3), concat_ws('-', w1, w2, w3), upper(concat_ws('_', w1, w2, w3)),
        concat(w1, initcap(w2), initcap(w3)), upper(concat(w1, w2, w3)), concat(w1, w2, w3),
        concat('/', concat_ws('/', w1, w2, w3)))""",
    "placeholder": """elt(1 + n % 7,
        repeat('x', 8 + n % 30), repeat('*', 6 + n % 10), concat('<', w1, '-', w2, '>'), concat('[', upper(w1), ']'),
        concat('$', '{', upper(w1), '_', upper(w2), '}'), concat('your_', w1, '_here'),
        concat(w1, '.', w2, '(', w3, ')'))""",
    "number": "IF(n % 3 = 0, regexp_replace(left(digits, 16), '(....)(?=.)', '$1-'), left(digits, 16 + n % 4))",
    "uuid": "regexp_replace(left(hex, 32), '^(.{8})(....)(....)(....)', '$1-$2-$3-$4-')",
}

# Text that precedes a value, by context type.
_CONTEXT_PREFIXES = {
    "credential": [
        "password=",
        'token = "',
        "api_key: ",
        "SECRET='",
        "Authorization: Bearer ",
        "db://user:",
    ],
    "public": [
        "commit ",
        "sha256: ",
        "checksum=",
        'etag: "',
        "request id ",
        "public key: ",
    ],
    "prose": ["", '"', "(", "see "],
}

_PATHS = {
    "live": ["", "src/app.py", "web", "config/prod.yaml", ".env", "notes.txt"],
    "teaching": ["tests/test_login.py", "docs/setup.md", "examples/config.ini"],
}

# Training cases as (value formats, context types, path types, is_secret).
_LABELLED_CASES = [
    (["issued"], ["credential", "public", "prose"], ["live", "teaching"], True),
    (["hex", "random"], ["credential"], ["live", "teaching"], True),
    (["weak password"], ["credential"], ["live"], True),
    (["weak password"], ["credential"], ["teaching"], False),
    (
        ["word", "name", "placeholder"],
        ["credential", "prose"],
        ["live", "teaching"],
        False,
    ),
    (
        ["hex", "random", "number", "uuid"],
        ["public", "prose"],
        ["live", "teaching"],
        False,
    ),
]


def train_default_scanner(docs: DataFrame, text_column: str = "text") -> SecretScanner:
    """Train a scanner on synthetic findings, using a dictionary built from `docs`."""
    dictionary = sorted({*frequent_words(docs, text_column), *PLACEHOLDER_WORDS})
    return train_scanner(
        generate_synthetic_findings(docs.sparkSession, dictionary), dictionary
    )


def generate_synthetic_findings(
    spark: SparkSession, words: Sequence[str], num_variants: int = 6, seed: int = 0
) -> DataFrame:
    """Generate labelled findings with the columns `value, before, after, path, is_secret`.

    Each combination of format, prefix and path gets `num_variants` values. Names and surrounding text are
    sampled from `words`.
    """
    rng = random.Random(seed)
    rows = [
        (
            value_format,
            prefix,
            path,
            is_secret,
            rng.randbytes(64).hex(),
            *rng.choices(words, k=5),
        )
        for value_formats, context_types, path_types, is_secret in _LABELLED_CASES
        for value_format in value_formats
        for prefix in (
            prefix
            for context_type in context_types
            for prefix in _CONTEXT_PREFIXES[context_type]
        )
        for path in (path for path_type in path_types for path in _PATHS[path_type])
        for _ in range(num_variants)
    ]
    random_fields_ddl = build_string_schema(("hex", "w0", "w1", "w2", "w3", "w4"))
    df = create_small_dataframe(
        spark,
        rows,
        f"shape string, lead string, path string, is_secret boolean, {random_fields_ddl}",
    )
    template_inputs = {
        "base64": F.expr("regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9+/]', '')"),
        "letters": F.expr("regexp_replace(base64(unhex(hex)), '[^A-Za-z0-9]', '')"),
        "digits": F.expr("translate(hex, 'abcdef', '')"),
        "n": F.expr("pmod(hash(hex), 100)"),
    }
    when_clauses = " ".join(
        f"WHEN '{value_format}' THEN {sql}"
        for value_format, sql in _VALUE_SQL_TEMPLATES.items()
    )
    after_sql = "IF(shape = 'placeholder' AND n % 3 = 0, ' # example', concat(' ', w4))"
    return df.withColumns(template_inputs).selectExpr(
        f"CASE shape {when_clauses} END AS value",
        "concat(w0, ' ', lead) AS before",
        f"{after_sql} AS after",
        "path",
        "is_secret",
    )
