"""Build training sequences from raw documents: language and toxicity filtering, deduplication, redaction and packing.

Each stage takes the session, the previous stage's output, and the input folder. Every stage except the last
preserves its input schema, including extra columns with arbitrary names. Empty input produces empty output.

Usage: ``spark-submit corpus_pipeline.py <input folder> <new output folder>``
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from quotemill.llm.byte_bpe import ByteBpe
from quotemill.llm.jaccard import drop_near_duplicates
from quotemill.llm.language import fit_language_models, identify_language
from quotemill.llm.packing import pack_documents
from quotemill.llm.queries import (
    END_OF_DOCUMENT,
    SEQUENCE_TOKENS,
    read_table,
    resolve_tokenizer_path,
)
from quotemill.llm.secret_scan import redacted, scan_secrets
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.session import build_session, new_scratch_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the corpus's labelled languages.

    Unlabelled documents are classified like any other, and duplicate rows are all kept or all dropped.
    """
    return (
        identify_language(_wrap_documents(docs), fit_language_models(docs))
        .filter("NOT rejected")
        .select("document.*")
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents that score 0.5 or higher.

    Null and empty texts are treated as having no toxic words. If there are no toxic examples, nothing is dropped.
    """
    model = fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(_wrap_documents(docs), model)
        .filter("toxicity < 0.5")
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates (at least 80% five-word shingle overlap), keeping the smallest id per group.

    Null ids sort last. Texts that are null or have no words never match and are always kept.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. No rows are dropped, and rows without secrets or text are unchanged."""
    scanned = scan_secrets(_wrap_documents(docs)).withColumn(
        "text", redacted(col("text"), col("secrets"))
    )
    n_chars = when(size("secrets") > 0, length("text")).otherwise(
        col("document.n_chars")
    )
    redacted_doc = (
        col("document").withField("text", col("text")).withField("n_chars", n_chars)
    )
    return scanned.select(redacted_doc.alias("document")).select("document.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequence segments. Null or empty text yields only the end-of-document token."""
    return pack_documents(
        docs,
        ByteBpe(resolve_tokenizer_path("byte_bpe_50k.json")),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input documents, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_path = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_path}/{name}")
        docs = spark.read.parquet(f"{scratch_path}/{name}")
    return docs


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the full row in a ``document`` struct so operators cannot overwrite input columns."""
    return docs.select("text", struct("*").alias("document"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "inputs", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="new folder for the pieces of the sequences, as Parquet"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.inputs).write.parquet(arguments.output)
