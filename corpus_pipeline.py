"""From raw documents to token ids: filter, deduplicate, mix and encode a training corpus.

Each stage takes all that the stage before it kept and writes its result as
Parquet. A ledger lists the finished stages, so a run that stopped goes on from
the last of them when it is started again in the same folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from emporia.ledger import Ledger, inputs_digest
from emporia.llm import bpe, mixture, repeats, simhash, toxicity
from emporia.llm.queries import MIXTURE_LEVELS, MIXTURE_WEIGHTS, fold, source_domain, tokenizer_path
from emporia.session import new_run_dir
from emporia.sources.tables import read_table

#: Share of the corpus that the mixture keeps; the rest comes from sources above their weight.
MIXTURE_SHARE = 0.9


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose restored text does not score as toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels").where(fold(4) != 2))
    return toxicity.score(docs, model).where(F.col("score") < toxicity.TOXIC_FROM).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each SimHash group."""
    return simhash.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that earlier documents hold; ``n_chars`` counts what is left."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that fill the target weights, each at most once."""
    mixed = mixture.mix(docs.withColumn("domain", source_domain()), MIXTURE_LEVELS, MIXTURE_WEIGHTS, share=MIXTURE_SHARE)
    return mixed.select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their packed token ids instead of their text."""
    encoded = bpe.encode(docs, tokenizer_path(), drop=("text",))
    return encoded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("source mixture", mix_sources),
    ("token ids", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, root: str | None = None) -> DataFrame:
    """All stages over the documents of a data folder; ``root`` keeps their results, by default in a new folder."""
    ledger, made_from = Ledger(spark, root or new_run_dir(spark, "corpus")), inputs_digest(spark, sf_dir, ("documents", "labels"))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = ledger.output(name.replace(" ", "-"), made_from, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir))
    return docs
