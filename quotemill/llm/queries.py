"""Predefined queries. Each applies one operator with production settings to a full table in an input directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    exists,
    length,
    posexplode_outer,
    sha2,
    size,
    transform,
)

from quotemill.llm.byte_bpe import ByteBpe
from quotemill.llm.jaccard import jaccard_components
from quotemill.llm.kd_search import exact_top_k
from quotemill.llm.language import fit_language_models, identify_language
from quotemill.llm.main_text import extract_main_text
from quotemill.llm.multiprobe import approximate_neighbours, tune_family
from quotemill.llm.packing import pack_documents
from quotemill.llm.piece_lattice import PieceVocabulary
from quotemill.llm.piece_sampling import sample_segmentations
from quotemill.llm.secret_scan import KINDS, scan_secrets
from quotemill.llm.toxicity import fit_toxicity, score_toxicity
from quotemill.llm.vector_tiles import select_valid_vectors

log = logging.getLogger(__name__)

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 0

TOP_INNER_PRODUCTS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0 AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
),
scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors AS query
    JOIN vectors AS other ON query.vec_id <> other.vec_id AND len(query.vector) = len(other.vector)
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored
QUALIFY rank <= 20
"""


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return a vocabulary file's path in ``tokenizer_dir`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _in_fold(num_folds: int, fold: int) -> Column:
    """Return whether a document's id hashes to ``fold``. Folds are deterministic; a null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language. 25% of documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(4, 2).alias("held_out")
    )
    models = fit_language_models(docs.filter("NOT held_out"))
    return identify_language(docs.drop("lang"), models).drop("text")


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (Jaccard threshold 0.9 on three-word shingles)."""
    return jaccard_components(
        read_table(spark, sf_dir, "documents"), width=3, threshold=0.9
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page and add its length in code points."""
    articles = extract_main_text(read_table(spark, sf_dir, "pages"))
    return articles.withColumn("n_chars", length("text").cast("long"))


def top_inner_products(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 20th embedding, find the top 20 others by inner product after quantizing with ``floor(64 * x)``."""
    vectors = select_valid_vectors(
        read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding"
    ).selectExpr(
        "id AS vec_id", "transform(vector, x -> floor(64 * double(x))) AS embedding"
    )
    neighbours = exact_top_k(
        vectors, vectors.filter("vec_id % 20 = 0"), 20, "inner_product"
    )
    return neighbours.withColumn("score", col("score").try_cast("long"))


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every 100th embedding, find 10 approximate nearest neighbours using LSH. Zero vectors are excluded."""
    vectors = read_table(spark, sf_dir, "embeddings").filter(
        exists("embedding", lambda x: x != 0)
    )
    queries = vectors.filter("vec_id % 100 = 0")
    family, recall = tune_family(vectors, queries, 10)
    log.info(
        "Buckets of width %.3g find %.1f%% of the pilot queries' true neighbours",
        family.width,
        100 * recall,
    )
    return approximate_neighbours(vectors, queries, 10, family)


def packed_sequences(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences, replacing its ids with a checksum."""
    tokenizer = ByteBpe(resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir))
    chunks = pack_documents(
        read_table(spark, sf_dir, "documents"),
        tokenizer,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )
    return chunks.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts by kind, and a hash of the pattern-matched spans."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS
    ]
    return scan_secrets(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *counts[:-1],
        sha2(format_spans(filter_by_kind(*KINDS[:-1])), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        counts[-1],
    )


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity. 20% of documents are ``held_out`` from training to measure accuracy."""
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", "text", _in_fold(5, 0).alias("held_out")
    )
    model = fit_toxicity(
        docs.filter("NOT held_out"), read_table(spark, sf_dir, "labels")
    )
    scored = score_toxicity(docs, model)
    return scored.selectExpr(
        "doc_id", "held_out", "toxicity AS score", "int(toxicity >= 0.5) AS predicted"
    )


def sampled_pieces(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Sample two distinct SentencePiece encodings of each document for consistency training."""
    vocabulary = PieceVocabulary(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    segmented = sample_segmentations(
        read_table(spark, sf_dir, "documents"), vocabulary, k=2
    )
    samples = segmented.select(
        "doc_id", posexplode_outer("segmentations").alias("draw", "sample")
    )
    return samples.select("doc_id", (col("draw") + 1).alias("rank"), "sample.*")
