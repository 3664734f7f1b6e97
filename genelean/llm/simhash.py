"""Near-duplicate document detection with SimHash (Charikar 2002).

Text is split on ASCII whitespace, and only A-Z is lower-cased. A text shorter than the shingle size
forms a single shingle. Null, empty or blank text has fingerprint zero and is matched as usual.
Texts are never truncated. Only ``doc_id`` and ``text`` affect grouping, and empty input gives empty
output.
"""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr
from xxhash import xxh64_intdigest

from genelean.llm.components import component_roots
from genelean.llm.hamming import BITS, hamming_links
from genelean.llm.rows import remove_rows, row_key
from genelean.llm.texts import map_texts, sanitize_text
from genelean.operators.joins import lookup
from genelean.workspace import checkpoint

_SEED = 42
_HASH_BATCH_SIZE = 1 << 16


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Return ``(doc_id, fingerprint, component_id)`` for every row, including duplicates.

    Fingerprints are signed longs, linked when their Hamming distance is at most ``distance``.
    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    """
    return _assign_representatives(docs, shingle_words, distance).selectExpr(
        "key.doc_id", "fingerprint", "coalesce(leader, key).doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group, by smallest id (nulls last), preserving all columns.

    Ties on id are broken by a hash of the row's columns.
    """
    duplicates = _assign_representatives(docs, shingle_words, distance).where(
        "leader IS NOT NULL"
    )
    key_counts = duplicates.groupBy("key", expr("key = leader AS keep_one")).count()
    return remove_rows(
        docs, key_counts.where("NOT keep_one OR count > 1").drop("count")
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes."""
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "<u8"
    )
    bit_counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, BITS).sum(axis=0, dtype=np.int32)
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def _assign_representatives(
    docs: DataFrame, shingle_words: int, distance: int
) -> DataFrame:
    """Return ``(key, fingerprint, leader)`` for every row.

    ``leader`` is the smallest key in the row's group, or null for a single-row group.
    """
    if shingle_words < 1:
        raise ValueError(f"A shingle needs at least one word, not {shingle_words}")

    def compute_fingerprints(texts: pa.Array):
        text_bytes = texts.cast(pa.binary()).to_pylist()
        return {
            "fingerprint": [fingerprint(text, shingle_words) for text in text_bytes]
        }

    keyed = docs.select(row_key(docs), sanitize_text())
    rows = checkpoint(map_texts(keyed, compute_fingerprints, "fingerprint long"))
    # Collapse rows with the same fingerprint into a single graph node.
    nodes = checkpoint(
        rows.groupBy(col("fingerprint").alias("node")).agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    roots = component_roots(hamming_links(nodes.select("node"), distance))
    members = roots.selectExpr(
        "stack(2, node, root, root, root) AS (node, root)"
    ).distinct()
    duplicates = checkpoint(
        lookup(nodes, members, "node")
        .where("root IS NOT NULL OR rows > 1")
        .selectExpr("node AS fingerprint", "coalesce(root, node) AS root", "first")
    )
    representatives = lookup(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("leader")),
        "root",
    )
    return lookup(rows, representatives.select("fingerprint", "leader"), "fingerprint")
