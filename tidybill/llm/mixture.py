"""Mixes sources to target weights by fitting subset sums of document lengths."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidybill.llm.packing import WORD
from tidybill.session import checkpoint_root

#: Budget, in words, that is fitted exactly.
FITTED = 20_000
#: Parts into which the documents of one source and length are dealt for selection.
DRAWS = 1024


def shared_targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Splits ``share`` of all sizes by weight; no target exceeds ``most`` times its size, and the excess is shared anew."""
    caps, targets = most * sizes, np.zeros(len(sizes))
    left, open_ = share * sizes.sum(), np.ones(len(sizes), bool)
    while open_.any():
        targets[open_] = left * weights[open_] / weights[open_].sum()
        over = open_ & (targets > caps)
        if not over.any():
            break
        targets[over] = caps[over]
        left -= caps[over].sum()
        open_ &= ~over
    return targets


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: float) -> np.ndarray:
    """How many documents of each length to take so that their lengths sum to ``budget`` or just below.

    Takes an even share of each length, then whole documents from the longest down, and settles the last
    ``FITTED`` words with a bounded knapsack over the counts that are left.
    """
    budget = int(round(budget))
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    taken = np.floor(counts * (budget / total)).astype(np.int64)
    left = budget - int((taken * lengths).sum())
    for i in np.argsort(-lengths):
        if lengths[i] and left > FITTED:
            more = min(int(counts[i] - taken[i]), (left - FITTED) // int(lengths[i]))
            taken[i] += more
            left -= more * int(lengths[i])
    reached, steps, mask = 1, [], (1 << (left + 1)) - 1
    for i in np.flatnonzero((lengths > 0) & (lengths <= left) & (counts > taken)):
        spare, size = min(int(counts[i] - taken[i]), left // int(lengths[i])), 1
        while spare and not reached >> left & 1:
            size = min(size, spare)
            steps.append((i, size, reached))
            reached |= reached << (size * int(lengths[i])) & mask
            spare, size = spare - size, 2 * size
    place = reached.bit_length() - 1
    for i, size, before in reversed(steps):
        if not before >> place & 1:
            taken[i] += size
            place -= size * int(lengths[i])
    return taken


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` and the columns ``keep`` for each row of ``docs``.

    Sources get ``weights`` in turn, by code point, null last, and share ``share`` times all words; see
    ``shared_targets``. A document is taken whole 0 to ``most`` times: each as often as fits the target, and some once
    more, chosen by a seeded hash of the id among documents of one length as ``fit_lengths`` says. ``taken`` is its words
    times its copies. Null and wordless texts have size 0 and are taken like others. Repeated rows are chosen one
    by one. A source without words has target 0. An empty table gives an empty one.
    """
    checkpoint_root(docs.sparkSession)
    draw = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), draw.alias("draw"), *keep,
                       F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")).withColumn(
        "part", F.pmod("draw", F.lit(DRAWS)).cast("int")).checkpoint()
    lengths = rows.groupBy("source", "size", "part").agg(F.count("*").alias("count"))

    def targets(sources: pd.DataFrame) -> pd.DataFrame:
        order = sorted(range(len(sources)), key=lambda i: (sources["source"].isna()[i], (sources["source"][i] or "").encode("utf-8", "surrogatepass")))
        sources = sources.iloc[order].reset_index(drop=True)
        weight = np.resize(np.array(weights, float), len(sources))
        return sources.assign(target=shared_targets(sources["source_size"].to_numpy().astype(float), weight, share, most))

    # One row for each source.
    planned = lengths.groupBy("source").agg(F.sum(F.col("size") * F.col("count")).alias("source_size")) \
        .groupBy().applyInPandas(targets, "source string, source_size bigint, target double")

    def fit(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("size")
        whole, size = own["source_size"].iloc[0], own["size"].to_numpy()
        base = int(own["target"].iloc[0] // whole) if whole else 0
        more = fit_lengths(size, own["count"].to_numpy(), own["target"].iloc[0] - base * whole)
        return own[["source", "size", "source_size", "target"]].assign(base=base, more=more)

    same = F.col("l.source").eqNullSafe(F.col("p.source"))
    fitted = lengths.groupBy("source", "size").agg(F.sum("count").alias("count")).alias("l").join(planned.alias("p"), same) \
        .select("l.source", "size", "count", "source_size", "target").groupBy("source") \
        .applyInPandas(fit, "source string, size bigint, source_size bigint, target double, base int, more bigint")
    earlier = Window.partitionBy("source", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    cells = lengths.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).alias("c").join(
        fitted.alias("f"), F.col("c.source").eqNullSafe(F.col("f.source")) & (F.col("c.size") == F.col("f.size"))) \
        .select("c.source", "c.size", "part", "before", "source_size", "target", "base", "more")
    number = F.row_number().over(Window.partitionBy("source", "size", "part").orderBy("draw", "doc_id"))
    copies = F.col("base") + F.when(F.col("before") + F.col("number") <= F.col("more"), 1).otherwise(0)
    return rows.withColumn("number", number).alias("r").join(
        cells.alias("k"), F.col("r.source").eqNullSafe(F.col("k.source")) & (F.col("r.size") == F.col("k.size")) & (F.col("r.part") == F.col("k.part"))) \
        .select("doc_id", "r.size", "source_size", "target", copies.alias("copies"), (copies * F.col("r.size")).alias("taken"), *keep)
