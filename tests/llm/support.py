"""Small synthetic corpora and reference implementations for computing expected results."""

from __future__ import annotations

import random
import struct
from functools import cache

from tokenizers import Tokenizer

from touchline.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from touchline.llm.vocabulary import tokenizer_path

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BYTE_FILE, WORD_FILE = map(tokenizer_path, (BYTE_TOKENIZER, WORD_TOKENIZER))
SYLLABLES = {
    "aa": ["ka", "ri", "to", "mu", "ne", "shi", "wa", "yo"],
    "bb": ["sch", "ung", "ei", "über", "pf", "keit", "ß", "ach"],
    "cc": ["да", "но", "ски", "при", "ве", "ёт", "жи", "лу"],
}

# Synthetic texts that deliberately exercise edge cases.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  words",
    "it's  they'll 'S  don't'''t",
    "a<|endoftext|>b <|startoftext|> <|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "Éa e\u0301 İstanbul ΟΔΟΣ ǅ ẞ ﬁ \u212b",
    "x\u00a0 y \u00a0z\u2028 \u3000\x85 \x1c a\x1f b",
    "日本語のテキスト、そして。😀👩‍👩‍👧 \x00 nul",
    "1234567 3.14 ½ x² a1b2,c3;d4",
    "trailing  \n\n  \r\nleading\n",
    "a" * 3001,
    "ab " * 900,
]


def generate_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate text made of random words of one to four syllables."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from texts or `(doc_id, text[, lang[, source]])` tuples."""
    records = []
    for index, row in enumerate(rows):
        fields = row if isinstance(row, tuple) else (index, row)
        doc_id, text, lang, source = (
            *fields,
            *(None, None, "aa", "site")[len(fields) :],
        )
        records.append(
            (doc_id, text, lang, source, None if text is None else len(text))
        )
    return spark.createDataFrame(records, DOCUMENTS_SCHEMA).coalesce(2)


def edge_case_rows():
    """Return the edge-case texts as rows, plus a duplicate row, a duplicate ID and two null IDs."""
    extra_rows = [
        (90, "same row"),
        (90, "same row"),
        (90, "same id"),
        (None, "no id"),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


@cache
def library(path: str) -> Tokenizer:
    return Tokenizer.from_file(path)


def reference_token_ids(path: str, text: str | None) -> list[int]:
    return library(path).encode(text or "", add_special_tokens=False).ids


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)
