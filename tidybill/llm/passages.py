"""Removes word passages that occurred earlier in the corpus.

Runs of neighbouring 20-word windows that share a minimiser travel as one packed string to the task
of that minimiser, where sorting the windows finds their first places exactly (words are compared, not hashes).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.exchange import Windows, gather, in_parts, known_spans, ordered, repeated_of, repeated_spans
from tidybill.llm.suffixes import run_ranks
from tidybill.llm.text import Texts, cover

#: Packed text sorted at once.
SORT_BYTES = 3 << 20


def remove_repeated_passages(docs: DataFrame, window: int = 20, keep_layout: bool = False, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` with its words left after removing every window of words that starts earlier.

    Earlier means in a document of smaller id, or at an earlier start in the same one. Windows are judged
    on the input. Returns the struct ``row`` (the input's columns but the text), ``n_words``, ``n_removed`` and ``kept_text``
    (kept words joined by one space, or with ``keep_layout`` by the white space that stood before the next word). Null and wordless texts have no words and keep the empty text. Null ids
    come first; rows of equal id are read as one document in the order of their texts, so of repeated rows
    one stays. An empty table gives an empty one.
    """
    windows = Windows(window, max(1, window // 5), words=True)
    parts, number = in_parts(docs, id_col, text_col)

    def sort_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _key_groups(batches, SORT_BYTES):
            settled, rows = known_spans(table)
            yield settled
            texts = Texts.of(rows["packed"])
            offsets = texts.word_offsets
            ranks = run_ranks(texts.words.indices.to_numpy().astype(np.int64), window)
            counts = np.maximum(np.diff(offsets) - window + 1, 0)
            row = np.repeat(np.arange(len(counts)), counts)
            inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
            rank = ranks[offsets[row] + inside]
            place = rows["place"].to_numpy()[row] + inside
            order = np.lexsort((place, rows["doc"].to_numpy()[row], rank))
            again = np.sort(order[np.r_[False, rank[order][1:] == rank[order][:-1]][:len(order)]])
            yield repeated_of(rows, row[again], inside[again], window)

    found = repeated_spans(parts, number, windows, sort_windows, "key", within=True)

    def remove(part: pa.Table, span: pa.Table) -> pa.Table:
        part = ordered(part)
        unit, made = 0, []
        first, last = span["first"].to_numpy(), span["last"].to_numpy()
        slices = [x for _, x in Texts.of(part["text"]).slices()]
        gone = cover(sum(len(x.starts) for x in slices), first, last)
        for x in slices:
            n = len(x.starts)
            drop, offsets = gone[unit:unit + n], x.word_offsets
            unit += n
            removed = np.diff(np.r_[0, np.cumsum(drop)][offsets])
            made.append((np.diff(offsets), removed, _cut(x, drop) if keep_layout else _join(x, ~drop)))
        columns = [np.concatenate([m[i] for m in made]) if made else np.zeros(0, np.int64) for i in (0, 1)]
        kept = pa.concat_arrays([m[2] for m in made]) if made else pa.array([], pa.string())
        return pa.table({"row": part["row"], "n_words": columns[0].astype(np.int64), "n_removed": columns[1].astype(np.int64), "kept_text": kept})

    schema = parts.select("row", F.lit(0).cast("bigint").alias("n_words"), F.lit(0).cast("bigint").alias("n_removed"),
                          F.lit("").alias("kept_text")).schema
    return parts.groupBy("part").cogroup(found.groupBy("part")).applyInArrow(remove, schema)


def _join(texts: Texts, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    starts, ends, offsets = texts.starts[keep], texts.ends[keep], np.r_[0, np.cumsum(keep)][texts.word_offsets]
    words = gather(np.r_[texts.data, np.uint8(32)], starts, ends + 1)
    at = np.r_[0, np.cumsum(ends + 1 - starts)]
    data = np.frombuffer(words.buffers()[2], np.uint8).copy() if len(starts) else np.zeros(0, np.uint8)
    data[at[1:] - 1] = 32
    last = at[offsets[1:]][np.diff(offsets) > 0] - 1
    inner = np.ones(len(data), bool)
    inner[last] = False
    cut = np.r_[0, np.cumsum(np.diff(at[offsets]) - (np.diff(offsets) > 0))].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(cut), pa.py_buffer(data[inner])])


def _cut(texts: Texts, drop: np.ndarray) -> pa.Array:
    """Each text without the dropped words and the white space after them."""
    after = np.minimum(np.r_[texts.starts[1:], len(texts.data)][:len(drop)], texts.offsets[np.searchsorted(texts.offsets, texts.starts, "right")])
    keep = ~cover(len(texts.data), texts.starts[drop], after[drop])
    at = np.r_[0, np.cumsum(keep)][texts.offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at), pa.py_buffer(texts.data[keep])])


def _key_groups(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` bytes that hold all rows of their keys; the input is sorted by key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= size:
            table = pa.Table.from_batches(held)
            keys = table["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            yield table.slice(0, cut)
            held = table.slice(cut).to_batches()
    if held:
        yield pa.Table.from_batches(held)
