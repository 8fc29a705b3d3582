"""From raw documents to token files of a training corpus, in five stages.

Each stage takes what the one before it kept, and all but the last return the columns of documents.
`run` writes the result of each stage to the shared checkpoint folder and reads it again for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nomina.llm import decontamination, jobs, mixing, near_duplicates, quality_model, token_files
from nomina.llm.encode import default_tokenizer
from nomina.llm.storage import Scratch, broadcast_keys

LEAST_SOUND = 0.5  # chance of being at least a sound text
MIX_SHARE = 0.9  # of the words that reach the mix


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`docs` without the rows whose doc_id is in `ids`."""
    ids = Scratch(docs.sparkSession, "left-out").save(ids.select("doc_id").distinct(), "ids")
    return docs.join(broadcast_keys(ids), "doc_id", "left_anti").select(*docs.columns)


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that are more likely poor than sound."""
    model = quality_model.fit_grades(docs, jobs.quality_ratings(spark.read.parquet(f"{sf_dir}/labels.parquet")))
    chance = F.try_element_at("tail_chances", F.lit(1))
    return _without(docs, quality_model.grade_texts(docs, model).where(chance < LEAST_SOUND))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return _without(docs, near_duplicates.near_duplicate_components(docs).where("NOT kept"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reject documents that hold test items."""
    return _without(docs, decontamination.find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Choose documents so that domains, languages and sources meet their weights, each at most once."""
    chosen = mixing.mix_sources(jobs.with_domain(docs), jobs.MIX_WEIGHTS, budget_share=MIX_SHARE)
    chosen = Scratch(spark, "mix").save(chosen.select("doc_id"), "ids")
    return docs.join(broadcast_keys(chosen), "doc_id", "left_semi").select(*docs.columns)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place in them."""
    folder, shards = token_files.write_token_files(docs, default_tokenizer())
    return token_files.find_documents(folder, shards, docs)


STAGES = [
    ("quality", drop_poor_texts),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of `sf_dir`."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    scratch = Scratch(spark, "corpus")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, sf_dir), name)
    return docs
