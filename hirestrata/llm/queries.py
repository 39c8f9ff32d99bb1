"""Queries that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirestrata.llm.domains import DomainClassifier, fit_domain_classifier
from hirestrata.llm.exact_copies import find_exact_duplicates
from hirestrata.llm.main_text import with_main_text
from hirestrata.llm.mixing import fit_mixture
from hirestrata.llm.near_copies import find_near_duplicates
from hirestrata.llm.packing import pack_sequences
from hirestrata.llm.repeated_passages import remove_repeated_passages
from hirestrata.llm.sharding import assign_shards
from hirestrata.llm.top_products import top_inner_products
from hirestrata.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    fit_toxicity,
    with_toxicity,
)
from hirestrata.sources.inputs import input_path

TABLES = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "embeddings": "vec_id long, embedding array<float>",
    "pages": "page_id long, url string, html string",
}
DOMAIN_WEIGHTS = {"en": 0.5, "de": 0.18, "fr": 0.18, "es": 0.12, "low_quality": 0.02}
TOKENIZER_FILE = "byte_bpe_50k.json"
END_OF_DOCUMENT_ID = 1
NUM_SHARDS = 40
ROW_OVERHEAD_BYTES = 16
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20
QUANTISATION = 64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its schema from `TABLES`."""
    return spark.read.schema(TABLES[name]).parquet(input_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if the scan has too few partitions to use all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def held_out() -> Column:
    """Return a predicate for the 20% holdout split, whose labels must not be used in training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model, excluding held-out labels."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def train_domain_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train the classifier for `DOMAIN_WEIGHTS`. A labelled document's class is its language or `low_quality`."""
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    labels = labels.join(documents.select("doc_id", "lang").distinct(), "doc_id")
    domain_expr = (
        "CASE quality WHEN 1 THEN lang WHEN 0 THEN 'low_quality' END AS domain"
    )
    return fit_domain_classifier(documents, labels.selectExpr("doc_id", domain_expr))


def build_training_sequences(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the production tokenizer. Each chunk fills a sequence, so its `offset` is always 0."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    chunks = pack_sequences(repartition_small_scan(documents), path, END_OF_DOCUMENT_ID)
    return chunks.selectExpr(
        "* EXCEPT (batch, token_ids)", "0L AS offset", "batch", "token_ids"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and holdout flag."""
    documents = read_table(spark, data_dir, "documents")
    scored = with_toxicity(
        repartition_small_scan(documents),
        train_toxicity_model(spark, data_dir),
        "score",
    )
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document among its exact duplicates."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding, ranked by inner product after quantisation."""
    quantised = f"transform(embedding, x -> IF(abs(x) < float('inf'), floor({QUANTISATION} * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantised} AS vector"
    )
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        vectors,
        NUM_NEIGHBOURS,
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's substring deduplication statistics and the SHA-256 of its remaining bytes."""
    return remove_repeated_passages(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_near_duplicates(
        repartition_small_scan(read_table(spark, data_dir, "documents"))
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = with_main_text(repartition_small_scan(read_table(spark, data_dir, "pages")))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and the checksum of its token ids."""
    return build_training_sequences(read_table(spark, data_dir, "documents")).drop(
        "token_ids"
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain posteriors, sampling rate and copy count for a same-size corpus with the target mix."""
    mixture = fit_mixture(
        read_table(spark, data_dir, "documents"),
        train_domain_classifier(spark, data_dir),
        DOMAIN_WEIGHTS,
    )
    posteriors = F.map_from_arrays(
        F.lit(list(mixture.target)).cast("array<string>"), "posteriors"
    )
    rates = mixture.rates.selectExpr("*", "explode(sequence(1, rows))")
    return rates.select(
        "doc_id", "n_tokens", posteriors.alias("posteriors"), "rate", "copies"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to shards of equal byte size, clustered by source, language and length."""
    documents = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        f"nvl(octet_length(text), 0) + {ROW_OVERHEAD_BYTES}L AS size",
        "crc32(nvl(text, '')) AS text_crc32",
        "source",
        "lang",
        "n_chars",
    )
    dimensions = ["source", "lang", "n_chars"]
    sharded = assign_shards(documents, dimensions, NUM_SHARDS, F.col("size"))
    shard_exprs = "'bytes' AS law", "shard", "slot", "int(NULL) AS grown_shard"
    return sharded.selectExpr(
        "doc_id", "size", "text_crc32", *shard_exprs, "curve_index", *dimensions
    )
