"""The text operators applied to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seqflow.llm import (bpe, decontaminate, language, minhash, mixing, passages, phrases, sanitise, sharding, suffixes, token_files,
                         vectors)
from seqflow.session import ensure_checkpoint_dir
from seqflow.sources.sinks import job_folder

END_OF_DOCUMENT = 2
SOURCE_WEIGHTS = (3, 1, 2)
GOOD_QUALITY = 2.0
SHARDS = [f"shard-{i:03d}" for i in range(128)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(spark: SparkSession):
    return bpe.share_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    tokenizer = _tokenizer(spark)
    ids = _table(spark, folder, "documents").select("doc_id", bpe.encode(F.col("text"), tokenizer).alias("ids"))
    return ids.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                      F.sha2(bpe.decode(F.col("ids"), tokenizer).cast("binary"), 256).alias("decoded_sha256"))


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and list every document as read back."""
    path = job_folder(spark, "token_files")
    token_files.write_token_files(_table(spark, folder, "documents"), path, _tokenizer(spark), END_OF_DOCUMENT)
    return token_files.read_token_files(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from three quarters of the labelled ones."""
    documents = _table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language.train(documents.filter(~held_out))
    found = documents.select("doc_id", held_out.alias("held_out"), language.detect(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Training shard of every document."""
    documents = _table(spark, folder, "documents").select("doc_id")
    return sharding.assign_shards(documents, ["doc_id"], SHARDS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return decontaminate.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data found in every document, as counts and places."""
    found = sanitise.find_personal_data(_table(spark, folder, "documents").select("doc_id", "text"))
    base = F.filter("spans", lambda s: s["rank"] < len(sanitise.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, sanitise.KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of embeddings of the same label with cosine 0.98 or more."""
    return vectors.near_duplicates(_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their 5-word shingles."""
    return minhash.near_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that recur."""
    kept = passages.remove_repeated_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes seen earlier."""
    kept = suffixes.remove_repeated_strings(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes.
    Sources weigh 3, 1 and 2 in turn; documents labelled as good tend to come first."""
    def weigh(sources: DataFrame) -> DataFrame:
        rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
        return sources.withColumn("weight", F.get(F.array(*map(F.lit, SOURCE_WEIGHTS)), rank % len(SOURCE_WEIGHTS)))

    good = _table(spark, folder, "labels").filter("quality = 1").select("doc_id", F.lit(GOOD_QUALITY).alias("quality"))
    return mixing.mix(_table(spark, folder, "documents"), weigh, good).select("doc_id", "size", "source_size", "target", "taken")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 best phrases of two and three words in every language."""
    return phrases.collocations(_table(spark, folder, "documents"))
