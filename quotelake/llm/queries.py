"""Named queries over the corpus tables, each a thin application of one operator.

Every function takes the session and the folder of the tables, and returns one row
per document, page or neighbour.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import archives, byte_bpe, decontaminate, exact_dedup, language, near_dedup, neighbours, pseudonyms, quality, token_count, toxicity
from quotelake.plans.checkpoints import shared_checkpoint_dir

#: The capture time of pages that come without one.
UNDATED = datetime.datetime(2000, 1, 1)
#: Key of the pseudonyms in the query; a real corpus takes its own, from a secret store.
EXAMPLE_KEY = b"example key"


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def _part(parts: int) -> Column:
    """The part of a document under a fixed division into parts that hold similar documents alike."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(parts))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 hundredths of their three-word shingles."""
    return near_dedup.near_duplicates(_documents(spark, tables_dir), shingle_words=3, percent=85)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives hold of each page after all pages were written to them, in the order of the merged index."""
    folder = f"{shared_checkpoint_dir(spark)}/archives-{uuid.uuid4().hex}"
    archives.write_archives(spark.read.parquet(f"{tables_dir}/pages.parquet"), folder, UNDATED)
    index = archives.merge_index(archives.read_archives(spark, folder))
    return index.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, by a model that never saw a quarter of them."""
    docs = _documents(spark, tables_dir).withColumn("held_out", _part(4) == 2)
    model = language.fit_language_model(docs.where("not held_out"))
    found = language.identify_languages(docs, model)
    return found.select("doc_id", (_part(4) == 2).alias("held_out"), "lang_pred", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return neighbours.nearest_neighbours(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0, 20)


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unigram tokens of every document."""
    return token_count.count_tokens(_documents(spark, tables_dir))


def pseudonymous_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with pseudonyms for personal data."""
    return pseudonyms.pseudonymize_documents(_documents(spark, tables_dir), EXAMPLE_KEY)


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    coded = byte_bpe.encode_and_decode(_documents(spark, tables_dir))
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def _known_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labels of all documents outside the fifth that is held out."""
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(_part(5) != 0)


def _predicted(scores: DataFrame, threshold: float) -> DataFrame:
    return scores.select("doc_id", (_part(5) == 0).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the labels of a fifth of them."""
    docs = _documents(spark, tables_dir)
    return _predicted(toxicity.score_toxicity(docs, toxicity.fit_toxicity_model(docs, _known_labels(spark, tables_dir))), 0.5)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is good, by a model that never saw the labels of a fifth of them."""
    docs = _documents(spark, tables_dir)
    return _predicted(quality.score_quality(docs, quality.fit_quality_model(docs, _known_labels(spark, tables_dir))), 0.3)


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark."""
    found = decontaminate.benchmark_hits(_documents(spark, tables_dir), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated")
    )


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in white space at most."""
    return exact_dedup.exact_duplicates(_documents(spark, tables_dir))
