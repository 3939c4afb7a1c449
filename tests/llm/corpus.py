"""Helpers for building small test corpora. All text is synthetic."""

import random

from rxreach.operators.joins import create_local_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Column names that collide with the operators' internal columns.
CLASHING_COLUMNS = [
    "variant",
    "row",
    "count",
    "word",
    "ids",
    "size",
    "start",
    "node",
    "digest",
    "score",
    "times",
    "a.b",
]

SYLLABLES = {
    "en": ["th", "er", "ing", "ed", "ly", "wh", "sh", "ea"],
    "de": ["sch", "ung", "ein", "zu", "ü", "keit", "pf", "ß"],
    "fr": ["eau", "é", "oi", "que", "ç", "ment", "aux", "è"],
}


def generate_words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3))) for _ in range(count)
    ]


def generate_text(rng: random.Random, num_sentences: int, lang: str = "en") -> str:
    sentences = (
        generate_words(rng, rng.randint(6, 12), lang) for _ in range(num_sentences)
    )
    return " ".join(" ".join(words).capitalize() + "." for words in sentences)


def documents(spark, rows, num_partitions=3):
    """Create a DataFrame of ``(doc_id, text, lang, source)`` plus ``CLASHING_COLUMNS``; pad short rows with nulls."""
    df = create_local_table(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )
    return df.selectExpr(
        "*", *[f"'extra' AS `{name}`" for name in CLASHING_COLUMNS]
    ).repartition(num_partitions)


def make_edge_case_rows(first_id=1000):
    """Return rows with null, empty, blank and very long texts, a duplicate row, an ID with two texts and a null ID."""
    rng = random.Random(first_id)
    duplicate_text = generate_text(rng, 6)
    texts = [
        None,
        "",
        " \t\r\n",
        "123 -- 456",
        "x" * 3000,
        "日本語の文です。" * 20 + "🙂",
        generate_text(rng, 2500),
        duplicate_text,
    ]
    rows = [(first_id + index, text, "en", "odd") for index, text in enumerate(texts)]
    extreme_id_rows = [
        (-(2**63), generate_text(rng, 5)),
        (2**63 - 1, generate_text(rng, 5)),
        (2**63 - 1, generate_text(rng, 7)),
    ]
    return [*rows, rows[-1], *extreme_id_rows, (None, "Lost.")]


def get_id_text_pairs(rows):
    """Return ``(doc_id, text)`` for rows with a non-null ID, replacing null text with an empty string."""
    return [(row[0], row[1] or "") for row in rows if row[0] is not None]
