"""Entry points that run the corpus operators on a data directory with production settings.

The directory contains ``documents``, ``labels``, ``embeddings``, ``pages`` and ``conversations`` as
``<name>.parquet``. Where a result can be expressed in plain SQL, a DuckDB reference query is
defined next to the function, and the tests compare the two.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad

from genelean.llm import bpe, chat, licenses, simhash, warc
from genelean.llm.mixing import SourceMix, cyclic_weights
from genelean.llm.quality_model import QualityModel
from genelean.llm.quality_rules import QualityRules
from genelean.llm.texts import vocabulary_path
from genelean.llm.url_filter import Rule
from genelean.llm.vector_search import VectorIndex
from genelean.sources.tables import read_table
from genelean.workspace import new_scratch_path

QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 2
SOURCE_MIX = SourceMix(cyclic_weights([5, 2, 1]), budget_share=1.0, max_repeats=3)
SITE_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)


def corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return read_table(spark, f"{data_dir}/{table_name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbors of every 50th embedding, excluding self-matches."""
    embeddings = corpus_table(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings, k=5).search(
        embeddings.where("vec_id % 50 = 0")
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sampled word count for each document, with its source's size and target."""
    return SOURCE_MIX.allocate(corpus_table(spark, data_dir, "documents"))


def is_held_out() -> Column:
    """Return a predicate for the 20% of document ids held out from training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def fit_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train the quality classifier on labeled documents, excluding the holdout set."""
    labels = corpus_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "quality AS label"
    )
    documents = corpus_table(spark, data_dir, "documents")
    return QualityModel.fit(
        documents, labels.where(~is_held_out()), metadata=["n_chars"]
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label. Null ids count as held out."""
    scores = fit_quality_model(spark, data_dir).score(
        corpus_table(spark, data_dir, "documents")
    )
    held_out = coalesce(is_held_out(), lit(True)).alias("held_out")
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select("doc_id", held_out, "score", predicted)


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC files, then read them back and return each record's metadata."""
    archive_dir = output_dir or new_scratch_path(spark, "archives")
    warc.write_archives(
        corpus_table(spark, data_dir, "pages"), archive_dir, min_revisit_bytes=1000
    )
    records = warc.read_archives(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVE_PAGES_SQL = """
WITH payloads AS (SELECT page_id, coalesce(html, '') AS payload FROM pages),
originals AS (
    SELECT *, CASE WHEN strlen(payload) >= 1000
                   THEN nullif(max(page_id) OVER (PARTITION BY payload), page_id) END AS refers_to
    FROM payloads)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to
FROM originals
"""


def render_chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation once per participant, with the spans used for the training loss."""
    return chat.render_perspectives(corpus_table(spark, data_dir, "conversations"))


def scan_document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document."""
    return licenses.scan_licenses(corpus_table(spark, data_dir, "documents"))


def tokenizer_file(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the vocabulary used to encode the corpus."""
    return vocabulary_path("word_bpe_49k.json", tokenizer_dir)


def encode_and_decode(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    documents = corpus_table(spark, data_dir, "documents")
    return bpe.encode_documents(
        documents, tokenizer_file(tokenizer_dir), decode=True
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(cast(ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = corpus_table(spark, data_dir, "documents")
    groups = simhash.near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def quality_rules(tokenizer_dir: str | None = None) -> QualityRules:
    """Build the quality rules with a byte-fallback vocabulary and a multilingual vocabulary."""
    vocab_files = "piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"
    return QualityRules([vocabulary_path(name, tokenizer_dir) for name in vocab_files])


def apply_quality_rules(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's counts, tokenizer fertility metrics and quality check result."""
    return quality_rules(tokenizer_dir).judge(
        corpus_table(spark, data_dir, "documents")
    )


BASE_QUALITY_COUNTS_SQL = r"""
WITH texts AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
windows AS (
    SELECT row_no, place, list(word) OVER (
        PARTITION BY row_no ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS five
    FROM placed QUALIFY len(five) = 5),
repeated AS (FROM windows QUALIFY count(*) OVER (PARTITION BY row_no, five) > 1),
covered AS (
    SELECT row_no, count(DISTINCT place + step) AS n FROM repeated, range(5) steps(step) GROUP BY 1)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (row_no)
"""
