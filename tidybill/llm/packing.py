"""Length buckets with the least padding, and batches of a fixed token budget inside them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.running import with_running_totals

WORD = r"[^\x20\x09-\x0D]+"


def best_bounds(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> np.ndarray:
    """Upper bounds of at most ``buckets`` length ranges that pad all documents by the fewest tokens.

    ``lengths`` ascend. Fills the table of best costs one bucket at a time; as the best cut never moves
    back when lengths are added, each row of it is filled by halving.
    """
    n = len(lengths)
    docs, lengths = np.r_[0, np.cumsum(counts)].astype(np.float64), np.asarray(lengths, np.float64)
    cost = np.r_[0.0, np.full(n, np.inf)]
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = np.full(n + 1, np.inf), np.zeros(n + 1, np.int64)
        new[0] = 0
        todo = [(1, n, 0, n - 1)]
        while todo:
            lo, hi, least, most = todo.pop()
            if lo > hi:
                continue
            end = (lo + hi) // 2
            start = np.arange(least, min(end - 1, most) + 1)
            # Tokens with padding; the unpadded sum is the same for every choice.
            tokens = cost[start] + (docs[end] - docs[start]) * lengths[end - 1]
            best = int(np.argmin(tokens))
            new[end], cut[end] = tokens[best], start[best]
            todo += [(lo, end - 1, least, start[best]), (end + 1, hi, start[best], most)]
        cost = new
        cuts.append(cut)
    end, bounds = n, []
    for cut in reversed(cuts):
        if end:
            bounds.append(int(lengths[end - 1]))
            end = int(cut[end])
    return np.array(bounds[::-1], np.int64)


def token_batches(docs: DataFrame, buckets: int = 16, token_budget: int = 65_536, seed: int = 0,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_tokens``, ``bucket``, ``padded_to``, ``batch`` and ``slot`` for each row of ``docs``.

    Tokens are the words of the whole text. ``padded_to``, the upper length of the bucket, holds for each of its
    batches; a batch has as many rows as fit ``token_budget`` when padded, one if a single row is longer. Batches are
    numbered from 0 in each bucket and filled in a seeded order. Null and wordless texts have length 0 and share a
    bucket with the shortest. Repeated rows are packed as often as they come. An empty table gives an empty one.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("n_tokens"),
                       F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"), F.lit(1).cast("bigint").alias("one"))
    placed = with_running_totals(rows, ["n_tokens", "draw", "doc_id"], {"rows_before": "one"})

    def bounds(lengths: pd.DataFrame) -> pd.DataFrame:
        lengths = lengths.sort_values("n_tokens")
        upper = best_bounds(lengths["n_tokens"].to_numpy(), lengths["count"].to_numpy(), buckets)
        bucket = np.searchsorted(upper, lengths["n_tokens"])
        return pd.DataFrame({"n_tokens": lengths["n_tokens"], "bucket": bucket, "padded_to": upper[bucket]})

    # One row for each distinct length, however many documents there are.
    ranges = placed.groupBy("n_tokens").count().groupBy().applyInPandas(bounds, "n_tokens bigint, bucket int, padded_to bigint")
    dealt = placed.join(ranges, "n_tokens")
    starts = dealt.groupBy("bucket").agg(F.min("rows_before").alias("start"))
    place = F.col("rows_before") - F.col("start")
    each = F.greatest(F.floor(F.lit(token_budget) / F.greatest("padded_to", F.lit(1))), F.lit(1))
    return dealt.join(F.broadcast(starts), "bucket").select(
        "doc_id", "n_tokens", "bucket", "padded_to", F.floor(place / each).alias("batch"), (place % each).alias("slot"))
