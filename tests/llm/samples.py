"""Sample documents for the corpus tests. All text is synthetic."""

from __future__ import annotations

import random

from genelean.llm.plans import corpus_table
from tests.helpers import collect_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Names of the operators' intermediate and output columns.
CLASHING_NAMES = (
    *(
        "key",
        "row",
        "group",
        "size",
        "draw",
        "copies",
        "count",
        "score",
        "kept",
        "fingerprint",
    ),
    *("ids", "findings", "digest", "host", "rule", "chars", "id", "vector", "odd.name"),
)

_SYLLABLES = "an ber co di el fa gor hi in ka lo mu ne or pa ri sto tu ver wa".split()


def generate_text(seed: int, num_words: int = 200) -> str:
    """Generate sentences of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    pseudo_words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    separators = [" ", ", ", ". ", ".\n"]
    return "".join(
        word + rng.choices(separators, [40, 3, 2, 1])[0] for word in pseudo_words
    )


def document(doc_id, text, lang="en", source="web") -> tuple:
    """Build a row matching ``DOCUMENTS_SCHEMA``."""
    return doc_id, text, lang, source, None if text is None else len(text)


def edge_case_documents() -> list[tuple]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and a duplicate ID."""
    return [
        document(1, None),
        document(2, ""),
        document(3, " \t\r\n\x0b\x0c"),
        document(4, "One"),
        document(5, generate_text(5, 60_000)),
        document(6, "x" * 50_000),
        document(7, generate_text(7), None, None),
        document(8, generate_text(8)),
        document(8, generate_text(8)),
        document(9, generate_text(9)),
        document(9, generate_text(10)),
        document(None, generate_text(11)),
        document(
            -(2**63),
            "Ünï\xa0é 世界 \U0001f600 ΟΔΟΣ\x00\x1c <|endoftext|>\nb\n \n \nb\nb\r",
        ),
        (None, None, None, None, None),
    ]


def with_clashing_columns(df):
    """Add columns whose names collide with the operators' intermediate and output columns."""
    return df.selectExpr("*", *(f"map('k', 1) AS `{name}`" for name in CLASHING_NAMES))


def texts_by_id(spark, data_dir: str) -> dict[int, str]:
    """Load the documents table as a mapping from ``doc_id`` to text."""
    return dict(
        collect_tuples(
            corpus_table(spark, data_dir, "documents").select("doc_id", "text")
        )
    )
