"""Contiguous shards of nearly equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.running import with_running_totals


def byte_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for each row of ``docs``.

    Rows are ordered by a hash of the text, then by id, which mixes sources and puts equal texts side by side. The
    order is cut between groups of equal texts, where the running byte size comes closest to equal targets. Equal texts always share a shard: a
    group larger than an equal part has a shard for itself, and the others share the rest. ``size`` is the UTF-8 size plus one.
    ``slot`` counts from 0 in each shard, without gaps. Null texts are empty, texts may have any length; null ids come first in their
    group; repeated rows each get a slot. An empty table gives an empty one.
    """
    text = F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))
    rows = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"), F.lit(1).cast("bigint").alias("one"))
    groups = rows.groupBy("text_hash").agg(F.sum("size").alias("size"))
    left, shared, alone = groups.agg(F.sum("size")).first()[0] or 1, shards, []
    # No more groups than shards can be larger than an equal part.
    for text_hash, size in groups.orderBy(F.desc("size"), "text_hash").limit(shards).collect():
        if shared == 1 or size * shared <= left:
            break
        alone.append(text_hash)
        left, shared = left - size, shared - 1
    own = F.coalesce(*[F.when(F.col("text_hash") == text_hash, shared + i) for i, text_hash in enumerate(alone)], F.lit(-1))
    placed = with_running_totals(rows.withColumn("own", own), ["own", "text_hash", "doc_id"], {"bytes_before": "size", "rows_before": "one"})
    part = lambda at: F.least(F.floor(at * shared / left), F.lit(shared - 1)).cast("int")
    cut = placed.withColumns({"first": part(F.col("bytes_before")), "last": part(F.col("bytes_before") + F.col("size"))})
    # At most shards - 1 groups lie on a cut; each goes where its middle lies.
    divided = cut.where("own < 0").groupBy("text_hash").agg(
        F.min("first").alias("a"), F.max("last").alias("b"), F.min("bytes_before").alias("start"), F.sum("size").alias("group_size")).where("a < b").select(
        "text_hash", part(F.col("start") + F.col("group_size") / 2).alias("whole"))
    dealt = cut.join(F.broadcast(divided), "text_hash", "left").withColumn(
        "shard", F.when(F.col("own") >= 0, F.col("own")).otherwise(F.coalesce("whole", "first")))
    starts = dealt.groupBy("shard").agg(F.min("rows_before").alias("start"))
    return dealt.join(F.broadcast(starts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("rows_before") - F.col("start")).alias("slot"))
