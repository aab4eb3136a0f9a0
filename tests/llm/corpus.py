"""Small test corpora. All texts, insults and credentials in these tests are synthetic."""

import os
import random
from functools import cache

from tokenizers import Tokenizer

from tests.support.rows import create_dataframe

# The standard columns, plus some whose names collide with the operators' internal columns.
DOC_SCHEMA = (
    "doc_id long, text string, source string, n_chars long, score string, grade int, fingerprint string, "
    "ids array<string>, length int, row_key int, copy int, gaps int, measured map<string,int>, toxicity_grade int"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "Two WORDS",
    "it's  they'll   spaced \n\n out  ",
    " é\u00a0 \u2003x \u3000 日本語 \u0085 İ ß 👩‍👩‍👧 ٣٤ \x00\x1c \x1f",
    "<|endoftext|> is plain text here",
    # Letters and digits that are missing from older Unicode versions.
    "a\u088fb 1\U00011de02 '\u0c5cs",
    "x" * 30_000 + " " + "ab" * 9_000 + " " * 20_000 + "!",
]


def prose(seed, num_words):
    rng = random.Random(seed)
    syllables = "ka lo mi ne ru sa ti vo be da".split()
    stop_words = ["the", "of", "and", "to"]
    return " ".join(
        (
            rng.choice(stop_words)
            if rng.random() < 0.3
            else "".join(rng.choices(syllables, k=rng.randint(1, 3)))
        )
        for _ in range(num_words)
    )


def make_edge_case_rows():
    """Return `doc_id, text` rows with edge-case, long and duplicate texts, and null and duplicate ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        prose(0, 40_000),
        *(prose(seed % 40, 1 + seed % 40 * 9) for seed in range(50)),
    ]
    return [
        *enumerate(texts),
        (20, texts[20]),
        (21, "another text"),
        (None, "no id"),
        (None, None),
        (-5, "below"),
    ]


def documents(spark, rows):
    records = (
        {"doc_id": doc_id, "text": text, "n_chars": len(text or ""), "score": "own"}
        for doc_id, text in rows
    )
    return create_dataframe(spark, DOC_SCHEMA, records)


@cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 2]
