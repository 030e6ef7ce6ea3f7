"""Removes byte strings that occur in earlier documents, with a logarithmic family of suffix arrays.

Text that may repeat arrives by ascending document. Suffixes, cut at the match length, whose hash only one document
holds are left out; the others come in batches. Each batch gets a sorted array of its suffixes; a scan of the
older levels finds those known from an earlier document; then the batch becomes a level, and levels of equal
rank merge, so a suffix is merged a logarithmic number of times.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.exchange import Windows, first_of, gather, in_parts, known_spans, ordered, repeated_of, repeated_spans, spans
from tidybill.llm.text import HASH_BYTES, Texts, byte_units, cover, hash_runs

#: Text whose suffixes are sorted at once.
BATCH_BYTES = 1 << 20


class SuffixFamily:
    """Sorted arrays of distinct suffixes, each with the smallest document that holds it."""

    def __init__(self) -> None:
        self.levels: list[tuple[int, np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> np.ndarray:
        """Takes in a batch and tells for each suffix the smallest document, old or new, that holds it."""
        order = np.argsort(suffixes, kind="stable")
        new = np.r_[True, suffixes[order][1:] != suffixes[order][:-1]][:len(order)]
        at = np.flatnonzero(new)
        level, least = suffixes[order[at]], np.minimum.reduceat(docs[order], at) if len(at) else docs
        first = least.copy()
        for _, old, held in self.levels:
            place = np.minimum(np.searchsorted(old, level), len(old) - 1)
            first = np.where(old[place] == level, np.minimum(first, held[place]), first)
        rank = 0
        if len(level):
            while self.levels and self.levels[-1][0] == rank:
                _, old, held = self.levels.pop()
                level, least = _merge(old, held, level, least)
                rank += 1
            self.levels.append((rank, level, least))
        out = np.empty(len(order), np.int64)
        out[order] = first[np.cumsum(new) - 1]
        return out


def _merge(old: np.ndarray, held: np.ndarray, level: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    both, docs = np.concatenate([old, level]), np.concatenate([held, least])
    order = np.argsort(both, kind="stable")
    both, docs = both[order], docs[order]
    at = np.flatnonzero(np.r_[True, both[1:] != both[:-1]])
    return both[at], np.minimum.reduceat(docs, at)


def _suffixes(texts: Texts, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Text and place in it of every string of ``length`` bytes."""
    counts = np.diff(texts.offsets) - length + 1
    row = np.repeat(np.arange(len(counts)), counts)
    return row, np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)


def held_by_several(texts: Texts, docs: np.ndarray, length: int) -> np.ndarray:
    """Which strings of ``length`` bytes have a hash that several documents hold; no other can be known from an earlier document."""
    hashes, rows = [], []
    for lo, x in texts.slices(HASH_BYTES):
        row, inside = _suffixes(x, length)
        hashes.append(hash_runs(byte_units(x.data), length)[x.offsets[row] + inside])
        rows.append((lo + row).astype(np.int32))
    values = np.concatenate(hashes)
    order = np.argsort(values)
    values, owner = values[order], docs[np.concatenate(rows)[order]]
    same = values[1:] == values[:-1]
    at = np.flatnonzero(np.r_[True, ~same])
    several = np.logical_or.reduceat(np.r_[False, same & (owner[1:] != owner[:-1])], at)
    out = np.empty(len(order), bool)
    out[order] = np.repeat(several, np.diff(np.r_[at, len(order)]))
    return out


def remove_repeated_bytes(docs: DataFrame, length: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with its bytes left after removing every string of ``length`` bytes known from a smaller id.

    Texts are read as UTF-8 bytes, and strings are judged on the input. Returns the struct ``row`` (the input's
    columns but the text), ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept`` (binary: a
    cut may fall inside a character). Null texts are empty. Null ids come first; rows of equal id count as one
    document, so they do not remove each other's text. An empty table gives an empty one.
    """
    windows = Windows(length, max(1, length * 2 // 5), words=False)
    parts, number = in_parts(docs, id_col, text_col)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        left = []
        for batch in batches:
            settled, rows = known_spans(batch)
            yield settled
            left.append(rows)
        if not sum(x.num_rows for x in left):
            return
        rows = pa.Table.from_batches(left).combine_chunks()
        left.clear()
        doc, place = rows["doc"].to_numpy(), rows["place"].to_numpy()
        whole = first_of(rows["packed"], doc) < doc  # the run as a whole is known, so all its suffixes are
        yield spans(rows["part"].to_numpy()[whole], place[whole], place[whole] + rows["size"].to_numpy()[whole] - 1 + length)
        rows, doc = rows.filter(pa.array(~whole)), doc[~whole]
        texts = Texts.of(rows["packed"])
        shared, done, family = held_by_several(texts, doc, length), 0, SuffixFamily()
        for lo, x in texts.slices(BATCH_BYTES):
            row, inside = _suffixes(x, length)
            take = shared[done:done + len(row)]
            done += len(row)
            row, inside = row[take], inside[take]
            strings = np.lib.stride_tricks.sliding_window_view(x.data, length)[x.offsets[row] + inside]
            owner = doc[lo + row]
            again = np.flatnonzero(family.add(np.ascontiguousarray(strings).view(f"S{length}").ravel(), owner) < owner)
            yield repeated_of(rows, lo + row[again], inside[again], length)

    found = repeated_spans(parts, number, windows, match, "doc", within=False)

    def remove(part: pa.Table, span: pa.Table) -> pa.Table:
        part = ordered(part)
        texts = Texts.of(part["text"])
        gone = cover(len(texts.data), span["first"].to_numpy(), span["last"].to_numpy())
        offsets = texts.offsets
        opened = gone & ~np.r_[False, gone[:-1]]
        opened[offsets[:-1][np.diff(offsets) > 0]] = gone[offsets[:-1][np.diff(offsets) > 0]]
        removed, runs = (np.diff(np.r_[0, np.cumsum(x)][offsets]) for x in (gone, opened))
        left = np.r_[0, np.cumsum(~gone)][offsets]
        kept = gather(texts.data[~gone], left[:-1], left[1:]).cast(pa.binary())
        return pa.table({"row": part["row"], "n_bytes": np.diff(offsets), "n_removed": removed, "n_spans": runs, "kept": kept})

    schema = parts.select("row", *[F.lit(0).cast("bigint").alias(c) for c in ("n_bytes", "n_removed", "n_spans")],
                          F.lit(b"").alias("kept")).schema
    return parts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(remove, schema)
