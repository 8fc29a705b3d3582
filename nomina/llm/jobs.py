"""Corpus jobs: one function of (spark, base_dir) for each operator, over whole tables.

`base_dir` holds documents.parquet (doc_id, text, lang, source), labels.parquet (doc_id, quality,
toxic) and benchmark.parquet (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nomina.llm import byte_shards, decontamination, line_templates, mixing, near_duplicates, outliers, quality_model, token_files, toxicity, whitening
from nomina.llm.encode import default_tokenizer

# Shares of the training mix. Sources that are not named are curated ones.
SOURCE_DOMAINS = {"src0": "crawl"}
MIX_WEIGHTS = {"domain": {"crawl": 0.3, "curated": 0.7}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}
MIX_EPOCHS = 4
SHARDS = 40


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def with_domain(docs: DataFrame) -> DataFrame:
    """Add the domain of each document's source."""
    named = F.create_map(*[F.lit(x) for pair in SOURCE_DOMAINS.items() for x in pair])
    return docs.withColumn("domain", F.coalesce(named[F.col("source")], F.lit("curated")))


def quality_ratings(labels: DataFrame) -> DataFrame:
    """Grades from labels: 0 for poor texts, 1 for sound but toxic ones, 2 for good ones; null where a label is missing."""
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).when((F.col("quality") == 1) & (F.col("toxic") == 0), 2)
    return labels.select("doc_id", grade.alias("grade"))


def line_deduplication(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines of each document, those dropped as boilerplate, and a hash of the text that is left."""
    cleaned = line_templates.drop_recurring_lines(_table(spark, base_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.xxhash64("text").alias("text_hash"))


def quality_grades(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected quality grade of each document, and its chances of being at least sound and good."""
    docs = _table(spark, base_dir, "documents")
    model = quality_model.fit_grades(docs, quality_ratings(_table(spark, base_dir, "labels")))
    return quality_model.grade_texts(docs, model)


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates.near_duplicate_components(_table(spark, base_dir, "documents"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents of a training mix as large as the corpus, with a row for each use."""
    return mixing.mix_sources(with_domain(_table(spark, base_dir, "documents")), MIX_WEIGHTS, most_epochs=MIX_EPOCHS)


def toxic_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document, by a lexicon learned from two thirds of the labels."""
    docs = _table(spark, base_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    terms, fine = toxicity.learn_terms(docs, _table(spark, base_dir, "labels").where(~held_out))
    scores = toxicity.toxicity_scores(docs, terms, fine)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.TOXIC_SCORE).cast("int").alias("predicted"), "n_terms")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold items of the benchmark."""
    return decontamination.find_leaks(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def quality_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of each document, and whether the rules and the outlier test keep it."""
    return outliers.quality_verdicts(_table(spark, base_dir, "documents"))


def tokenized_documents(spark: SparkSession, base_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all documents as token files, look each up by its key, and give its place and checksum."""
    docs = _table(spark, base_dir, "documents")
    folder, shards = token_files.write_token_files(docs, tokenizer or default_tokenizer())
    return token_files.find_documents(folder, shards, docs)


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deal all documents into shards of near equal bytes, and give each one's size, checksum, shard and place."""
    dealt = byte_shards.shard_by_bytes(_table(spark, base_dir, "documents").select("doc_id", "text"), SHARDS)
    checksum = F.crc32(F.coalesce("text", F.lit("")))
    return dealt.select("doc_id", byte_shards.document_size().alias("size"), checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The leading whitened components of each embedding, a row for each, and how well they were fitted."""
    vectors = whitening.on_grid(_table(spark, base_dir, "embeddings"))
    model = whitening.fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    parts = whitening.whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.get(F.array(*[F.lit(float(x)) for x in model.explained]), F.col("place"))
    return parts.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                        explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
