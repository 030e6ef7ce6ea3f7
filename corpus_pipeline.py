"""Prepares a text corpus for training: quality rules, near copies, repeated passages, source mixture, packing.

Each stage takes (spark, docs, folder) and returns a DataFrame. All but the last return the columns of the documents, whatever their names.
Texts may have any length; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidybill.llm.mixture import mix_sources
from tidybill.llm.packing import token_batches
from tidybill.llm.passages import remove_repeated_passages
from tidybill.llm.repetition import quality_rules
from tidybill.llm.simhash import simhash_groups
from tidybill.session import checkpoint_root, work_dir


def _with_row_keys(docs: DataFrame, *columns: str) -> DataFrame:
    """Each row of ``docs`` as a struct ``doc``, with ``columns`` of it and ``row_key`` beside.

    The key is unique and the same at each reading; ids may be missing or repeated. Frames that are no plain file read are stored.
    """
    own = [F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), *columns]
    if docs._jdf.queryExecution().analyzed().children().isEmpty():
        try:
            return docs.select(*own, F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_key"))
        except AnalysisException:
            pass
    checkpoint_root(docs.sparkSession)
    return docs.select(*own, F.monotonically_increasing_id().alias("row_key")).checkpoint()


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules. Null and empty texts have too few words and go."""
    return quality_rules(docs).where("kept").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near copies: that of smallest id. A row of null id stays only in a group without any id."""
    keyed = _with_row_keys(docs, "doc_id", "text")
    rank = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "fingerprint", "row_key")
    stay = simhash_groups(keyed, shingle=3, max_bits=2, keep=("row_key",)).groupBy("root").agg(F.min(rank).alias("best")).select("best.row_key")
    return keyed.join(stay, "row_key", "left_semi").select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document without passages of 20 words or more that start earlier. A text may end up empty."""
    left = remove_repeated_passages(docs, window=20, keep_layout=True)
    row = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("bigint")}
    return left.select(*[row[c].alias(c) if c in row else F.col(f"row.`{c}`") for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mixture takes it: up to twice, or not at all."""
    keyed = _with_row_keys(docs, "doc_id", "text", "source")
    copies = mix_sources(keyed, keep=("row_key",)).select("row_key", "copies").where("copies > 0")
    taken = keyed.join(copies, "row_key").select("doc", F.explode(F.sequence(F.lit(1), "copies")))
    return taken.select("doc.*")


def packed_batches(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The batch and slot of each document that the mixture took."""
    return token_batches(docs, buckets=16, token_budget=65_536)


STAGES = [
    ("quality rules", good_documents),
    ("near copies", one_of_near_copies),
    ("repeated passages", without_repeated_passages),
    ("source mixture", mixed_sources),
    ("packing", packed_batches),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Runs all stages over the folder's documents; each result is written to the shared work folder and read again."""
    docs, out = spark.read.parquet(f"{folder}/documents.parquet"), work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{out}/{i}")
        docs = spark.read.parquet(f"{out}/{i}")
    return docs
