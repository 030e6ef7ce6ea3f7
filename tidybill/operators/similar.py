"""Pairs of strings within a few edits of each other, found through an index of their pieces."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def similar_pairs(strings: DataFrame, value: str, block: str, max_edits: int = 2) -> DataFrame:
    """Each pair (a, b), a < b, of distinct values of one ``block`` whose Levenshtein distance is ``max_edits`` or less.

    Cut a string into one piece more than there are edits: at least one piece is untouched and stands in the other
    string, moved by at most that many places. So every string is indexed by its length and pieces, and looked up under the
    lengths that its partners may have. No pair is missed, and no block is compared pair by pair.
    """
    size, pieces = F.length("value"), max_edits + 1
    known = strings.select(F.col(value).alias("value"), F.col(block).alias("block")).distinct()

    def start(length: Column, piece: Column) -> Column:
        return F.floor(length * piece / pieces).cast("int")

    def entry(length: Column, piece: Column, moved: Column | int) -> Column:
        at = start(length, piece)
        width = start(length, piece + 1) - at
        found = F.substr("value", at + moved + 1, width)
        return F.when((at + moved >= 0) & (at + moved + width <= size), F.struct(length.alias("length"), piece.alias("piece"), found.alias("text")))

    numbers = lambda low, high: F.array(*[F.lit(i) for i in range(low, high + 1)])
    own = F.transform(numbers(0, max_edits), lambda piece: entry(size, piece, 0))
    # A partner is as long or longer; the shorter string looks it up.
    sought = F.flatten(F.transform(numbers(0, max_edits), lambda longer: F.flatten(F.transform(
        numbers(0, max_edits), lambda piece: F.transform(numbers(-max_edits, max_edits), lambda moved: entry(size + longer, piece, moved))))))
    index = known.select("block", F.col("value").alias("a"), F.explode(own).alias("entry"))
    lookups = known.select("block", F.col("value").alias("b"), F.explode(F.array_distinct(F.array_compact(sought))).alias("entry"))
    met = index.join(lookups, ["block", "entry"]).where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    return met.where(F.levenshtein("a", "b", max_edits) >= 0)
