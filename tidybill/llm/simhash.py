"""SimHash fingerprints of whole texts, and the groups that few differing bits link."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidybill.llm.exchange import gather
from tidybill.llm.gray_index import GrayIndex, leaders
from tidybill.llm.text import Texts
from tidybill.operators.components import components
from tidybill.session import checkpoint_root

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
SEED = 42
#: Codes that one task searches, about.
TASK_CODES = 100_000


def fingerprints(texts: Texts, shingle: int) -> np.ndarray:
    """A bit is set if it is set in over half of the XXH64 hashes of the text's word shingles."""
    texts = Texts(LOWER[texts.data], texts.offsets)
    sizes = texts.ends - texts.starts + 1
    at = np.r_[0, np.cumsum(sizes)]
    words = np.frombuffer(gather(np.r_[texts.data, np.uint8(32)], texts.starts, texts.ends + 1).buffers()[2] or b"", np.uint8).copy()
    words[at[1:] - 1] = 32
    counts = np.diff(texts.word_offsets)
    shingles = np.where(counts > 0, np.maximum(counts - shingle + 1, 1), 0)
    doc = np.repeat(np.arange(len(texts)), shingles)
    first = texts.word_offsets[doc] + np.arange(len(doc)) - np.repeat(np.cumsum(shingles) - shingles, shingles)
    last = np.minimum(first + shingle, texts.word_offsets[doc + 1])
    data, digest = words.tobytes(), xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(data[a:b], SEED) for a, b in zip(at[first].tolist(), (at[last] - 1).tolist(), strict=True)), np.uint64, len(doc))
    out, full = np.zeros(len(texts), np.uint64), np.flatnonzero(shingles)
    if len(full):
        heads = (np.cumsum(shingles) - shingles)[full]
        for bit in range(64):
            ones = np.add.reduceat(((hashes >> np.uint64(bit)) & np.uint64(1)).astype(np.int32), heads)
            out[full] |= (2 * ones > shingles[full]).astype(np.uint64) << np.uint64(bit)
    return out


def simhash_groups(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id``, ``fingerprint`` (bigint), ``component_id``, ``root`` and the columns ``keep`` for each row of ``docs``.

    Rows whose fingerprints differ in at most ``max_bits`` bits are linked; ``component_id`` is the smallest id
    reachable through links. Wordless and null texts have fingerprint zero and link like any other. Rows of null id
    take part in links and get the smallest non-null id, null if there is none; ``root``, a fingerprint, tells also groups without ids apart. Repeated rows come out repeated.

    Codes within k differing bits agree on at least one choice of blocks out of k + 2, so distinct fingerprints are
    dealt by each such choice, the fixed top nodes of the index. Each task searches its codes with a Gray-order
    index and passes on one link for each code, not all pairs.
    """
    checkpoint_root(docs.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in Texts.of(batch["text"]).slices():
                yield pa.record_batch({"id": batch["id"].slice(lo, len(texts)), "code": fingerprints(texts, shingle).view(np.int64),
                                       **{c: batch[c].slice(lo, len(texts)) for c in keep}})

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"), *keep)
    prints = rows.mapInArrow(read, rows.select("id", F.lit(0).cast("bigint").alias("code"), *keep).schema).checkpoint()
    codes = prints.groupBy("code").agg(F.min("id").alias("first"))
    groups = components(_links(codes.select("code"), max_bits))
    rooted = codes.join(groups, codes["code"] == groups["node"], "left").select("code", "first", F.coalesce("root", "code").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(smallest, "root").select("code", "component_id", "root")
    return prints.join(named, "code").select(F.col("id").alias("doc_id"), F.col("code").alias("fingerprint"), "component_id", "root", *keep)


def _links(codes: DataFrame, max_bits: int) -> DataFrame:
    edges = np.linspace(0, 64, max_bits + 3).astype(int)
    blocks = [((1 << int(b - a)) - 1) << int(a) for a, b in zip(edges[:-1], edges[1:], strict=True)]
    masks = [np.uint64(x | y).astype(np.int64) for x, y in combinations(blocks, 2)]
    dealt = codes.select("code", F.posexplode(F.array(*[F.col("code").bitwiseAND(F.lit(int(m))) for m in masks])).alias("table", "bits"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b["table"].to_numpy(), b["bits"].to_numpy(), b["code"].to_numpy()) for b in batches]
        if not held:
            return
        table, bits, code = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.lexsort((bits, table))
        table, bits, code = table[order], bits[order], code[order]
        group = np.cumsum(np.r_[0, (bits[1:] != bits[:-1]) | (table[1:] != table[:-1])])
        several = np.bincount(group)[group] > 1
        code, group = code[several], group[several]
        if len(code):
            lead = leaders(len(code), *GrayIndex.build(group, code.view(np.uint64)).pairs(max_bits))
            linked = lead != np.arange(len(lead))
            yield pa.record_batch({"a": code[linked], "b": code[lead[linked]]})

    # A task holds the codes dealt to it, so there are as many tasks as their number calls for.
    return dealt.repartition(codes.count() * len(masks) // TASK_CODES + 1, "table", "bits").mapInArrow(search, "a bigint, b bigint")
