"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate, mask PII and tokenise raw documents.

Each stage consumes the full output of the previous one and is materialized as Parquet before the next starts.
All stages except the last return exactly the `documents` columns, with `n_chars` recomputed if the text changed.
The first stage drops null, empty and too-short texts; the second drops duplicate rows and rows with a null
`doc_id`. Texts are never truncated, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from quarterbook.llm.corpus import read_corpus
from quarterbook.llm.decontamination import drop_contaminated_documents
from quarterbook.llm.line_quality import evaluate_quality
from quarterbook.llm.near_duplicates import drop_near_duplicates
from quarterbook.llm.personal_data import sanitise_documents
from quarterbook.llm.pieces import encode_pieces, with_digests
from quarterbook.operators.sizing import materialize

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def _replace_document_text(processed_docs: DataFrame) -> DataFrame:
    """Flatten the `document` struct using the updated `text`, recomputing `n_chars` if the text changed."""
    is_unchanged = col("text").eqNullSafe(col("document.text"))
    n_chars = (
        when(is_unchanged, col("document.n_chars"))
        .otherwise(length("text"))
        .alias("n_chars")
    )
    return processed_docs.select(
        "document.doc_id", "text", "document.lang", "document.source", n_chars
    )


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Strip per-source boilerplate lines and drop documents that are short, repetitive or lose too much text."""
    return _replace_document_text(evaluate_quality(docs.select(COLUMNS)).filter("kept"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark in `sf_dir`."""
    return drop_contaminated_documents(
        docs.select(COLUMNS), read_corpus(spark, sf_dir, "benchmark")
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and the terms that disclose it. No documents are dropped."""
    return _replace_document_text(sanitise_documents(docs.select(COLUMNS)))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as SentencePiece `ids`, with digests of the ids and of the decoded text."""
    return with_digests(encode_pieces(docs, round_trip=True))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("pii", mask_personal_data),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
