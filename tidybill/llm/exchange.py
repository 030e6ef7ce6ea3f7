"""Which windows of a corpus may occur twice, and the text around them, sent where copies meet.

A window is a fixed number of neighbouring units (words or bytes) of one document. Neighbouring
windows that share a minimiser, the least hash of a shorter run inside the window, travel together,
and equal windows have equal minimisers. Two passes keep the traffic small:

1. every part of the corpus names its distinct minimisers once, so a passage that a third of all
   documents share costs a row for each part, not for each document;
2. only runs whose minimiser was seen twice send their text, each distinct text once for each part.

Rows whose whole text an earlier document has are known to repeat in full, and send nothing in the second pass.

Parts are sets of documents of about ``PART_BYTES`` of text, dealt by the hash of the id. Places are
unit numbers counted through a part, in the order of (id, text); the order is the same in each pass.
Null ids come first and count as one document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.text import HASH_BYTES, SLICE_BYTES, Texts, byte_units, cover, hash_runs, sliding_min, spans_of

PART_BYTES = 8 << 20
NO_ID = -(2**63)
#: Keys have 48 bits; keys that meet by chance only send text that turns out not to repeat.
KEY_SHIFT = np.uint64(16)
#: Bits of a key that deal out text.
DEAL_BITS = 2**24 - 1
RUN_SCHEMA = "key bigint, packed binary, part int, doc bigint, place bigint, size bigint"
SPAN_SCHEMA = "part int, first bigint, last bigint"


@dataclass(frozen=True)
class Windows:
    """Windows of ``length`` units; ``core`` units make a minimiser."""

    length: int
    core: int
    words: bool

    def offsets(self, texts: Texts) -> np.ndarray:
        return texts.word_offsets if self.words else texts.offsets

    def slices(self, texts: Texts) -> Iterator[tuple[int, Texts]]:
        """The texts in runs that are hashed at once. Longer runs pay for words, whose distinct ones are hashed once."""
        return texts.slices(SLICE_BYTES if self.words else HASH_BYTES)

    def runs(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Minimiser, first and last window of each run of neighbouring windows, and whether it may repeat in itself."""
        offsets = self.offsets(texts)
        hashes = hash_runs(texts.word_hashes if self.words else byte_units(texts.data), self.core)
        # The low bits hold the place, so the leftmost of equal hashes wins; texts are shorter than 2**31.
        low = np.uint64(2**31 - 1)
        place = sliding_min((hashes & ~low) | np.arange(len(hashes), dtype=np.uint64), self.length - self.core + 1) & low
        least = (hashes[place] >> KEY_SHIFT).view(np.int64)
        whole = np.repeat(offsets[1:], np.diff(offsets))[:len(least)] - np.arange(len(least)) >= self.length
        first = np.flatnonzero(np.r_[True, (least[1:] != least[:-1]) | (whole[1:] != whole[:-1])][:len(least)])
        last = np.r_[first[1:], len(least)][:len(first)] - 1
        first, last = first[whole[first]], last[whole[first]]
        return least[first], first, last, place[first] != place[last]

    def pack(self, texts: Texts, first: np.ndarray, last: np.ndarray) -> pa.Array:
        """The text of each run of windows."""
        if self.words:
            return gather(texts.data, texts.starts[first], texts.ends[last + self.length - 1])
        return gather(texts.data, first, last + self.length)


def gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """data[starts[i]:ends[i]] for each i, as a binary array."""
    sizes = ends - starts
    at = np.r_[0, np.cumsum(sizes)].astype(np.int64)
    taken = data[np.arange(at[-1]) + np.repeat(starts - at[:-1], sizes)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), [None, pa.py_buffer(at), pa.py_buffer(taken)])


def first_of(packed: pa.Array | pa.ChunkedArray, values: np.ndarray) -> np.ndarray:
    """For each text, the value that belongs to the first text equal to it."""
    if isinstance(packed, pa.ChunkedArray):
        packed = packed.combine_chunks()
    number = packed.dictionary_encode().indices.to_numpy()
    first = np.empty(int(number.max(initial=-1)) + 1, values.dtype)
    first[number[::-1]] = values[::-1]  # of several values for one place, the last stays
    return first[number]


def in_parts(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Columns part, doc, text and row (the input's other columns and its id), with parts of an even size; and the number of parts."""
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("binary")))).first()[0] or 0
    parts = int(size) // PART_BYTES + 1
    return docs.select(
        F.pmod(F.xxhash64(F.col(id_col).cast("bigint")), F.lit(parts)).cast("int").alias("part"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("doc"),
        F.col(text_col).alias("text"), F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text_col]).alias("row")), parts


def ordered(part: pa.Table) -> pa.Table:
    return part.take(pc.sort_indices(part.select(["doc", "text"]), [("doc", "ascending"), ("text", "ascending")]))


def repeated_spans(parts: DataFrame, number: int, windows: Windows, compare: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
                   order: str, within: bool) -> DataFrame:
    """Spans (part, first unit, unit after the last) of windows that occur earlier.

    ``compare`` gets the runs that share a minimiser in one task, sorted by the column ``order``, and
    gives the spans of those that occur earlier. ``within``: an earlier place in the same document counts. There is a task for every
    two parts (``number``), so what a task holds does not grow with the corpus; smaller tasks would compress the text worse on its way.
    """

    def minimisers(part: pa.Table) -> pa.Table:
        texts = Texts.of(ordered(part)["text"])
        keys = np.sort(np.concatenate([np.zeros(0, np.int64), *(windows.runs(x)[0] for _, x in windows.slices(texts))]))
        keys = keys[np.r_[True, keys[1:] != keys[:-1]][:len(keys)]]
        return pa.table({"key": keys, "part": np.full(len(keys), part["part"][0].as_py(), np.int32)})

    def shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b["key"].to_numpy(), b["part"].to_numpy()) for b in batches]
        if got:
            keys, parts_ = (np.concatenate(x) for x in zip(*got, strict=True))
            by_key = np.argsort(keys, kind="stable")
            keys, parts_ = keys[by_key], parts_[by_key]
            same = np.r_[False, keys[1:] == keys[:-1], False]
            twice = same[1:] | same[:-1]
            yield pa.record_batch({"part": parts_[twice], "key": keys[twice]})

    def runs(part: pa.Table, known: pa.Table) -> pa.Table:
        if not part.num_rows:
            return pa.table({"key": [], "packed": [], "part": [], "doc": [], "place": [], "size": []}, schema=RUN_ARROW)
        copies = known.filter(pc.is_valid(known["copy"]))
        known = np.sort(known["key"].drop_null().to_numpy())
        part = ordered(part)
        texts, docs = Texts.of(part["text"]), part["doc"].to_numpy()
        copied_row = _copied_rows(texts, docs, copies["copy"].to_numpy(), copies["digest"].to_pylist())
        unit, found = 0, []
        for lo, x in windows.slices(texts):
            run = windows.runs(x)
            found.append((x, unit, run, lo + np.searchsorted(windows.offsets(x), run[1], "right") - 1))
            unit += int(windows.offsets(x)[-1])
        keys = np.concatenate([f[2][0] for f in found])
        order = np.argsort(keys)
        distinct, holder = keys[order], docs[np.concatenate([f[3] for f in found])[order]]
        # Without ``within``, what only one document holds need not meet anything.
        same = distinct[1:] == distinct[:-1]
        at = np.flatnonzero(np.r_[True, ~same][:len(keys)])
        met = np.r_[False, same if within else same & (holder[1:] != holder[:-1])][:len(keys)]
        wanted = np.empty(len(keys), bool)
        wanted[order] = np.repeat((np.logical_or.reduceat(met, at) if len(at) else met) | _isin_sorted(distinct[at], known), np.diff(np.r_[at, len(keys)]))
        if within:
            wanted |= np.concatenate([f[2][3] for f in found])
        done, rows, copied = 0, [], []
        for x, unit, (key, first, last, _), row in found:
            doc, copy = docs[row], copied_row[row]
            copied.append((first[copy] + unit, last[copy] + unit + windows.length))
            take = wanted[done:done + len(key)] & ~copy
            done += len(key)
            key, first, last, doc = key[take], first[take], last[take], doc[take]
            rows.append((key, windows.pack(x, first, last), doc, first + unit, last - first + 1))
        key, doc, place, size = (np.concatenate([r[i] for r in rows]) for i in (0, 2, 3, 4))
        packed = pa.concat_arrays([r[1] for r in rows])
        earlier = first_of(packed, np.arange(len(doc))) < np.arange(len(doc)) if within else first_of(packed, doc) < doc
        # A copy of an earlier run of this part is known to repeat: only its span goes on, to any task.
        copied.append((place[earlier], place[earlier] + size[earlier] - 1 + windows.length))
        starts, ends = (np.concatenate([c[i] for c in copied]) for i in (0, 1))
        start, end = spans_of(cover(int(ends.max(initial=0)), starts, ends))
        n, here = len(start), part["part"][0].as_py()
        rest = np.flatnonzero(~earlier)
        return pa.table({
            "key": np.r_[key[rest], start * 1_000_003 + here] & DEAL_BITS, "packed": pa.concat_arrays([packed.take(pa.array(rest)), pa.nulls(n, pa.large_binary())]).cast(pa.binary()),
            "part": np.full(len(rest) + n, here, np.int32), "doc": np.r_[doc[rest], np.zeros(n, np.int64)],
            "place": np.r_[place[rest], start], "size": np.r_[size[rest], end - start]}, schema=RUN_ARROW)

    twice = parts.groupBy("part").applyInArrow(minimisers, "key bigint, part int").repartition(number // 2 + 1, "key").mapInArrow(shared, "part int, key bigint")
    whole = parts.select("part", "doc", F.md5(F.col("text").cast("binary")).alias("digest"))
    first = whole.groupBy("digest").agg(F.min("doc").alias("first"), F.max("doc").alias("last")).where("first < last").drop("last")
    copies = whole.join(first, "digest").where("doc > first").select(
        "part", F.lit(None).cast("bigint").alias("key"), F.col("doc").alias("copy"), F.unhex("digest").alias("digest"))
    known = twice.unionByName(copies, allowMissingColumns=True)
    sent = parts.groupBy("part").cogroup(known.groupBy("part")).applyInArrow(runs, RUN_SCHEMA)
    return sent.repartition(number // 2 + 1, "key").sortWithinPartitions(order).mapInArrow(compare, SPAN_SCHEMA)


RUN_ARROW = pa.schema([("key", pa.int64()), ("packed", pa.binary()), ("part", pa.int32()), ("doc", pa.int64()), ("place", pa.int64()), ("size", pa.int64())])
SPAN_ARROW = pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64())])


def _copied_rows(texts: Texts, docs: np.ndarray, copies: np.ndarray, digests: list[bytes]) -> np.ndarray:
    """Which rows are known copies, by id and text: rows of one id may differ in their texts."""
    out, known, data = np.zeros(len(docs), bool), set(zip(copies.tolist(), digests, strict=True)), memoryview(texts.data)
    for i in np.flatnonzero(_isin_sorted(docs, np.sort(copies))).tolist():
        digest = hashlib.md5(data[texts.offsets[i]:texts.offsets[i + 1]], usedforsecurity=False).digest()
        out[i] = (int(docs[i]), digest) in known
    return out


def _isin_sorted(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    at = np.searchsorted(known, values)
    return (at < len(known)) & (known[np.minimum(at, len(known) - 1)] == values) if len(known) else np.zeros(len(values), bool)


def known_spans(batch: pa.RecordBatch | pa.Table) -> tuple[pa.RecordBatch, pa.RecordBatch | pa.Table]:
    """The spans that a part settled by itself, and the rows that are left to compare."""
    settled = pc.is_null(batch["packed"])
    x = batch.filter(settled)
    return spans(x["part"].to_numpy(), x["place"].to_numpy(), x["place"].to_numpy() + x["size"].to_numpy()), batch.filter(pc.invert(settled))


def spans(part: np.ndarray, first: np.ndarray, last: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch({"part": part.astype(np.int32), "first": first.astype(np.int64), "last": last.astype(np.int64)}, schema=SPAN_ARROW)


def repeated_of(rows: pa.RecordBatch | pa.Table, row: np.ndarray, offset: np.ndarray, length: int) -> pa.RecordBatch:
    """Spans of repeated windows, given as row and window number in it, both ascending; neighbours join."""
    if not len(row):
        return spans(row, row, row)
    new = np.r_[True, (row[1:] != row[:-1]) | (offset[1:] != offset[:-1] + 1)]
    at = np.flatnonzero(new)
    end = np.r_[at[1:], len(row)] - 1
    place = rows["place"].to_numpy()[row[at]]
    return spans(rows["part"].to_numpy()[row[at]], place + offset[at], place + offset[end] + length)
