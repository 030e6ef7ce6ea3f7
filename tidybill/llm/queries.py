"""Jobs over a folder of corpus tables: each reads whole tables and returns one row per document or page."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill.llm.language import predict_languages
from tidybill.llm.mixture import mix_sources
from tidybill.llm.packing import token_batches
from tidybill.llm.passages import remove_repeated_passages
from tidybill.llm.repetition import quality_rules
from tidybill.llm.sharding import byte_shards
from tidybill.llm.signatures import compare_with_edits
from tidybill.llm.simhash import simhash_groups
from tidybill.llm.suffix_index import remove_repeated_bytes
from tidybill.llm.warc import read_records, write_archives
from tidybill.llm.whitening import whiten
from tidybill.session import work_dir


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are linked by at most two differing bits."""
    groups = simhash_groups(_documents(spark, folder), shingle=3, max_bits=2)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mixture of weighted sources."""
    return mix_sources(_documents(spark, folder), weights=(3, 1, 2), share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", "taken")


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 50-byte strings known from earlier documents."""
    left = remove_repeated_bytes(_documents(spark, folder).select("doc_id", "text"), length=50)
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 20-word passages that start earlier in the corpus."""
    left = remove_repeated_passages(_documents(spark, folder).select("doc_id", "text"), window=20)
    return left.select("row.doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition counts of each document, and whether it is kept."""
    return quality_rules(_documents(spark, folder).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "longest_repeat", "n_covered")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen shards of nearly equal byte size."""
    return byte_shards(_documents(spark, folder), shards=16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Batches of at most 65,536 padded tokens in sixteen length buckets."""
    return token_batches(_documents(spark, folder), buckets=16, token_budget=65_536)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to WARC archives and reads them back through the index."""
    out = work_dir(spark, "warc")
    index = write_archives(spark.read.parquet(f"{folder}/pages.parquet"), out, min_bytes=0)
    # Stored, so that the archives are read once.
    records = read_records(index, out).select("page_id", "record_type", "refers_to", "payload_digest", F.octet_length("payload").cast("bigint").alias("own_bytes")).checkpoint()
    stored = records.where("own_bytes is not null").groupBy(F.col("payload_digest").alias("_digest")).agg(F.first("own_bytes").alias("stored_bytes"))
    return records.join(stored, F.col("payload_digest") == F.col("_digest")).select(
        "page_id", F.col("stored_bytes").alias("payload_bytes"), "payload_digest", "record_type", "refers_to")


def edited_copies(spark: SparkSession, folder: str) -> DataFrame:
    """How far signatures tell an edited copy of each document from an unrelated document."""
    return compare_with_edits(_documents(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = predict_languages(docs, docs.where(~held_out))
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding on the sixteen largest principal components, scaled to variance one."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"), components=16, scale=64)
