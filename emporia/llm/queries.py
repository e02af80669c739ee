"""The corpus operators applied to the tables of a data folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from emporia.llm import bpe, hashed_bpe, lexical, licenses, mixture, negatives, outliers, pages, quality, repeats, simhash, topk, toxicity
from emporia.sources.tables import read_table

#: Target weights of the training mixture; sources of a domain and language share alike.
MIXTURE_LEVELS = ("domain", "lang", "source")
MIXTURE_WEIGHTS = {
    "domain": {"crawl": 0.3, "reference": 0.4, "forum": 0.3},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}


def tokenizer_path() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ranks_path() -> str:
    """The same vocabulary as tokens with their ranks."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fold(folds: int) -> Column:
    """The fold of a document: its id's checksum modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def source_domain() -> Column:
    """The domain of a source: ``src0`` is the open crawl, ``src1`` to ``src9`` are reference works, others forums."""
    number = F.regexp_extract("source", r"^src(\d+)$", 1)
    return F.when(number == "0", "crawl").when(F.length(number) == 1, "reference").otherwise("forum")


def outlier_rules(spark: SparkSession, base: str) -> DataFrame:
    """Statistics of every document and whether it passes the base rules and fits its language and source."""
    return outliers.apply_rules(read_table(spark, base, "documents"))


def simhash_groups(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest id among its near duplicates."""
    return simhash.document_groups(read_table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document by a model that has not seen the labels of the held-out fold."""
    docs, held_out = read_table(spark, base, "documents"), fold(3) == 1
    model = quality.fit(docs, read_table(spark, base, "labels").where(~held_out))
    scored = quality.score(docs.select("doc_id", "text"), model, drop=("text",))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_labels(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 50-byte strings that earlier documents hold."""
    return repeats.kept_digests(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return pages.main_texts(read_table(spark, base, "pages"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """The documents, repeated up to four times, that fill a budget as large as the corpus at the target weights."""
    docs = read_table(spark, base, "documents").withColumn("domain", source_domain())
    mixed = mixture.mix(docs, MIXTURE_LEVELS, MIXTURE_WEIGHTS, share=1.0, max_epochs=4)
    return mixed.select("doc_id", "domain", "lang", "source", "n_tokens", "epoch")


def nearest_vectors(spark: SparkSession, base: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all others."""
    return topk.top_k(read_table(spark, base, "embeddings"), F.col("vec_id") % 100 == 0)


def token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the BPE ids, and of the text decoded from them, per document."""
    return bpe.round_trip_digests(read_table(spark, base, "documents"), tokenizer_path())


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity of every document by a model that has not seen the labels of the held-out fold."""
    docs, held_out = read_table(spark, base, "documents"), fold(4) == 2
    model = toxicity.fit(docs, read_table(spark, base, "labels").where(~held_out))
    scored = toxicity.score(docs.select("doc_id", "text"), model, drop=("text",))
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_FROM).cast("int").alias("predicted"))


def hard_negatives(spark: SparkSession, base: str) -> DataFrame:
    """Hard negatives of every hundredth vector.

    One label in seven is moved on to the next class, as labels from a weak
    source would be, so that anchors also meet rows of their own kind as negatives.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.mine_negatives(read_table(spark, base, "embeddings").withColumn("label", moved), F.col("vec_id") % 100 == 0)


def benchmark_matches(spark: SparkSession, base: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return lexical.rank_documents(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def rank_token_digests(spark: SparkSession, base: str) -> DataFrame:
    """Token count and digests of the ids by the ranked vocabulary, and of the bytes decoded from them, per document."""
    return hashed_bpe.round_trip_digests(read_table(spark, base, "documents"), ranks_path())
