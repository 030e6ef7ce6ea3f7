"""Quality rules on repetition inside a text, found with a suffix array of its words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.exchange import gather
from tidybill.llm.suffixes import longest_repeats, pair_ranks
from tidybill.llm.text import Texts, cover

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "longest_repeat", "n_covered")


def repetition_counts(docs: DataFrame, min_repeat: int = 10, text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as the struct ``row`` with counts over its whole text.

    ``n_words``; ``word_chars``, characters in words; ``n_symbols``, characters of ``#*$%&|<>``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``, words in 3-word windows found twice or more;
    ``longest_repeat``, words of the longest run that starts at two places; ``n_covered``, words covered by repeated
    runs of ``min_repeat`` words or more. Null and empty texts give zeros. Rows are judged one by one.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in Texts.of(batch["text"]).slices(1 << 20):
                counts = _counts(texts, min_repeat)
                yield pa.record_batch({"row": batch["row"].slice(lo, len(texts)), **dict(zip(COUNTS, counts, strict=True))})

    rows = docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
    schema = rows.select("row", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS]).schema
    return rows.mapInArrow(count, schema)


def quality_rules(docs: DataFrame, min_words: int = 50, max_repeat_words: float = 0.5, max_covered: float = 0.3,
                  max_longest: int = 150, text_col: str = "text") -> DataFrame:
    """``repetition_counts`` with the verdicts ``base_failed`` and ``kept``.

    ``base_failed``: under ``min_words`` words, or more than ``max_repeat_words`` of them in repeated 3-word windows.
    ``kept``: not that, at most ``max_covered`` of the words lie in long repeated runs, and no run of more than
    ``max_longest`` words occurs twice.
    """
    counted = repetition_counts(docs, text_col=text_col)
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_words * F.col("n_words"))
    kept = ~failed & (F.col("n_covered") <= max_covered * F.col("n_words")) & (F.col("longest_repeat") <= max_longest)
    return counted.withColumns({"base_failed": failed, "kept": kept})


def _counts(texts: Texts, min_repeat: int) -> list[np.ndarray]:
    def each(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.diff(np.r_[0, np.cumsum(flags)][offsets]).astype(np.int64)

    offsets, data = texts.word_offsets, texts.data
    characters = (data & 0xC0) != 0x80
    in_words = np.r_[0, np.cumsum(characters)]
    letters = np.r_[0, np.cumsum(in_words[texts.ends] - in_words[texts.starts])][offsets]
    doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
    repeats = longest_repeats(pair_ranks(doc, texts.words.indices.to_numpy()))
    place = np.arange(len(repeats))

    def covered(least: int, length: np.ndarray) -> np.ndarray:
        at = np.flatnonzero(repeats >= least)
        return each(cover(len(repeats), at, at + length[at]), offsets)

    longest = np.zeros(len(texts), np.int64)
    full = np.diff(offsets) > 0
    if full.any():
        longest[full] = np.maximum.reduceat(repeats, offsets[:-1][full])
    return [np.diff(offsets).astype(np.int64), np.diff(letters), each(SYMBOLS[data], texts.offsets), _repeated_lines(texts),
            covered(3, np.full(len(place), 3)), longest, covered(min_repeat, repeats)]


def _repeated_lines(texts: Texts) -> np.ndarray:
    """For each text, its lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(texts.data == 10)
    starts = np.unique(np.r_[texts.offsets[:-1], breaks + 1])
    starts = starts[starts < len(texts.data)]
    ends = np.r_[starts[1:], len(texts.data)]
    ends = np.where((ends > starts) & (texts.data[ends - 1] == 10), ends - 1, ends) if len(starts) else ends
    words = np.searchsorted(texts.starts, ends) > np.searchsorted(texts.starts, starts)
    starts, ends = starts[words], ends[words]
    line = gather(texts.data, starts, ends).dictionary_encode().indices.to_numpy()
    doc = np.searchsorted(texts.offsets, starts, "right") - 1
    key = pair_ranks(doc, line) if len(line) else line
    again = np.ones(len(key), bool)
    again[np.unique(key, return_index=True)[1]] = False
    return np.bincount(doc[again], minlength=len(texts)).astype(np.int64)
