"""Raw documents to token ids, in stages that are each written before the next.

``run(spark, folder)`` reads ``<folder>/documents.parquet``, applies
``STAGES`` and returns the last stage's rows. Every stage takes what its
predecessor kept; all but the last return the columns of the documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqflow.llm import bpe, decontaminate, language, minhash, sanitise
from seqflow.session import ensure_checkpoint_dir
from seqflow.sources.sinks import job_folder

SURE_ENOUGH = 0.5
SHARED_SHINGLES = (80, 100)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language is in doubt."""
    model = language.train(docs)
    found = docs.select(F.struct("*").alias("row"), language.detect(F.col("text"), model, spark).alias("found"))
    known = (F.col("found.language") != language.UNKNOWN) & (F.col("found.score") >= SURE_ENOUGH)
    return found.filter(known).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of every group of near copies.
    Repeated rows become one; documents without an id are no one's copies."""
    kept = minhash.near_duplicates(docs, SHARED_SHINGLES).filter("kept").select("doc_id").distinct()
    return (docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
            .unionByName(docs.filter(F.col("doc_id").isNull())))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table. Those without an id
    are known by their text."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    name = F.coalesce(F.col("doc_id").cast("string"), F.concat(F.lit("text "), F.sha2("text", 256)))
    named = docs.select(F.struct("*").alias("row"), "text", name.alias("name"))
    leaks = decontaminate.contaminated(named.select("name", "text"), benchmark, key="name")
    return named.join(leaks, "name", "left_anti").select("row.*")


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data in the texts by placeholders."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    found = sanitise.find_personal_data(docs.select(others.alias("row"), "text"))
    clean = found.select("row", sanitise.redact(F.col("text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    columns = [(changed[c] if c in changed else F.col("row")[c]).alias(c) for c in docs.columns]
    return clean.select(F.struct(*columns).alias("row")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, packed as little-endian 32-bit integers."""
    tokenizer = bpe.share_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = docs.select("doc_id", "lang", "source", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("tokens", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = job_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
