"""Pipeline that filters, deduplicates, resamples and tokenises documents into a training corpus.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All
stages except the last preserve the input columns, including any extra ones.

The first stage drops null and blank texts; later stages treat them as empty strings. Other nulls
are preserved. Deduplication keeps one row per set of duplicates, which source mixing may then
upsample. Texts are never truncated, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genelean.llm import bpe, plans, simhash
from genelean.workspace import new_scratch_path


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out texts that are short, repetitive or tokenise atypically for their language."""
    return plans.quality_rules().keep(docs)


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents rejected by the quality classifier.

    Train on the unfiltered corpus, since rule filtering leaves few negative examples in ``docs``.
    """
    return plans.fit_quality_model(spark, sf_dir).keep(docs, plans.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest document id in each group."""
    return simhash.drop_near_duplicates(
        docs, plans.SHINGLE_WORDS, plans.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return plans.SOURCE_MIX.resample(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row as ``(doc_id, n_tokens, ids)``, preserving duplicate rows."""
    return bpe.encode_documents(docs, plans.tokenizer_file())


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mix_sources", mix_sources),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result under its stage name.

    ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = plans.corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{base_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{base_dir}/{name}")
    return docs
