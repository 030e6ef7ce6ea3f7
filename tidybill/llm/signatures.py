"""SpotSigs fingerprints: sets of short chains of content words that follow common words.

Common words are spread evenly through prose and rare in menus, tables and junk, so the chains mark the running text.
Long stretches without common words, as in tables, lists and other languages, are marked by their runs of three words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidybill.llm.exchange import PART_BYTES, gather
from tidybill.llm.text import Texts, hash_texts, mixed

#: Frequent function words of English, German, French and Spanish.
COMMON_WORDS = tuple(
    "the of and to a in is that for it was with on by as be this are at from "
    "der die und den von zu das sich mit auf des für ist nicht im dem ein eine als "
    "de la le et les en un du une que est pour par dans qui sur au pas avec "
    "el y los las se del por con no una su para es al lo".split())

#: Words after a common word that its chain speaks for; runs of three words mark what follows.
REACH = 8

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[list(b".,;:!?()[]{}\"'|#*$%&<>=-_/\\")] = 32
_ONE, _TWO = np.uint64(0xD6E8FEB86659FD93), np.uint64(0xA0761D6478BD642F)


class SignatureSets:
    """The distinct signatures of texts: those of text i are codes[offsets[i]:offsets[i + 1]], ascending."""

    def __init__(self, texts: Texts, common: tuple[str, ...] = COMMON_WORDS) -> None:
        folded = Texts(_FOLD[texts.data], texts.offsets)
        words, hashes, offsets = folded.words, folded.word_hashes, folded.word_offsets
        anchors = np.isin(np.array(words.dictionary.to_pylist(), object), [w.encode() for w in common]) if len(words) else np.zeros(0, bool)
        anchor = anchors[words.indices.to_numpy()] if len(words) else np.zeros(0, bool)
        content, place = np.flatnonzero(~anchor), np.flatnonzero(anchor)
        doc = np.repeat(np.arange(len(texts)), np.diff(offsets))
        first = np.searchsorted(content, place)
        place, first = place[first + 1 < len(content)], first[first + 1 < len(content)]
        same = doc[content[first + 1]] == doc[place]
        place, first = place[same], first[same]
        codes = mixed(hashes[place] * _ONE + mixed(hashes[content[first]] * _TWO + hashes[content[first + 1]]))
        owner = doc[place]
        # Whether a run counts depends only on the words just before it, so unchanged parts of two texts give the same runs.
        place = np.arange(max(len(doc) - 2, 0))
        place = place[doc[place + 2] == doc[place]]
        seen = np.r_[0, np.cumsum(anchor)]
        near = seen[place + 3] - seen[np.maximum(place - REACH, offsets[doc[place]])]
        # Long stretches of nothing but common words have no chain of their own either.
        place = place[(near == 0) | (near == REACH + 3)]
        codes = np.r_[codes, mixed(hashes[place] * _TWO + mixed(hashes[place + 1] * _ONE + hashes[place + 2]))]
        owner = np.r_[owner, doc[place]]
        # Texts with neither are marked as a whole.
        bare = np.flatnonzero(np.bincount(owner, minlength=len(texts)) == 0)
        codes, owner = np.r_[codes, hash_texts(texts)[bare]], np.r_[owner, bare]
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        new = np.r_[True, (codes[1:] != codes[:-1]) | (owner[1:] != owner[:-1])][:len(codes)]
        self.codes, self.owner = codes[new], owner[new]
        self.offsets = np.searchsorted(self.owner, np.arange(len(texts) + 1))

    def shifted(self) -> SignatureSets:
        """The sets moved one text forward, so that set i is that of text i + 1; the last is empty."""
        out = object.__new__(SignatureSets)
        out.codes, out.owner = self.codes[self.offsets[1]:], self.owner[self.offsets[1]:] - 1
        out.offsets = np.r_[self.offsets[1:], self.offsets[-1]] - self.offsets[1]
        return out

    def fingerprints(self) -> list[str]:
        """A digest of each set; equal sets have equal ones."""
        data = self.codes.tobytes()
        return [hashlib.blake2b(data[8 * a:8 * b], digest_size=16).hexdigest() for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True)]

    def likeness(self, other: SignatureSets, least: float = 0.0) -> np.ndarray:
        """Jaccard similarity of set i here and there; 0 where the set lengths alone rule out ``least``."""
        here, there = np.diff(self.offsets), np.diff(other.offsets)
        possible = np.minimum(here, there) >= least * np.maximum(here, there)
        mine, theirs = possible[self.owner], possible[other.owner]
        codes, owner = np.r_[self.codes[mine], other.codes[theirs]], np.r_[self.owner[mine], other.owner[theirs]]
        order = np.lexsort((codes, owner))
        codes, owner = codes[order], owner[order]
        both = np.bincount(owner[1:][(codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])], minlength=len(here))
        found = both / (here + there - both)
        return np.where(found >= least, found, 0.0)


def edited(texts: Texts, after: np.ndarray) -> tuple[Texts, np.ndarray]:
    """Each text with its last quarter replaced by as many characters from the start of text ``after[i]``; and its length."""
    chars = np.flatnonzero((texts.data & 0xC0) != 0x80)
    at = np.searchsorted(chars, texts.offsets)
    place, count = np.r_[chars, len(texts.data)], np.diff(at)
    moved = count // 4
    starts = np.stack([texts.offsets[:-1], texts.offsets[after]], 1).ravel()
    ends = np.stack([place[at[1:] - moved], place[at[after] + np.minimum(moved, count[after])]], 1).ravel()
    ends[0::2] = np.where(moved, ends[0::2], texts.offsets[1:])
    ends[1::2] = np.where(np.minimum(moved, count[after]), ends[1::2], starts[1::2])
    made = gather(texts.data, starts, ends)
    return Texts(np.frombuffer(made.buffers()[2] or b"", np.uint8), np.frombuffer(made.buffers()[1], np.int64)[::2]), count


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited copy, with the likeness of text and copy and of text and next text.

    The copy's last quarter is the start of the next document by id; the last document is followed by the first. Returns
    ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``, ``edited_fingerprint``, ``near_edited``, ``near_next`` and
    ``n_signatures``. Null texts are empty; empty texts are alike. Null ids count as the smallest, and rows of equal id
    follow each other in the order of their texts. An empty table gives an empty one.

    Documents are dealt into ranges of ids with about the same text. The first document of each range also goes to the
    range before it.
    """
    rows = docs.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63))).alias("doc"), F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = int(size) // PART_BYTES + 1
    cuts = sorted(set(rows.stat.approxQuantile("doc", [i / parts for i in range(1, parts)], 0.1 / parts))) if parts > 1 else []
    ranges = Bucketizer(splits=[-float("inf"), *cuts, float("inf")], inputCol="doc", outputCol="part") if cuts else None
    dealt = ranges.transform(rows) if ranges else rows.withColumn("part", F.lit(0.0))
    # One row for each range of PART_BYTES of text.
    heads = dealt.groupBy("part").agg(F.min("doc").alias("doc"))
    order = Window.orderBy("part")
    heads = heads.select("doc", F.coalesce(F.lag("part").over(order), F.max("part").over(Window.partitionBy())).alias("before"))
    guests = dealt.join(F.broadcast(heads), "doc").select("doc", "doc_id", "text", F.col("before").alias("part"), F.lit(True).alias("guest"))
    both = dealt.select("doc", "doc_id", "text", "part", F.lit(False).alias("guest")).unionByName(guests)

    def compare(part: pa.Table) -> pa.Table:
        part = part.sort_by([("guest", "ascending"), ("doc", "ascending"), ("text", "ascending")])
        own = part.num_rows - int(np.count_nonzero(part["guest"].to_numpy()))
        # The first guest follows the last own document.
        texts, made = Texts.of(part["text"].slice(0, own + 1)), []
        for lo, hi in _runs(texts.offsets, own):
            x = Texts(texts.data[texts.offsets[lo]:texts.offsets[hi + 1]], texts.offsets[lo:hi + 2] - texts.offsets[lo])
            after = np.minimum(np.arange(len(x)) + 1, len(x) - 1)
            copies, count = edited(x, after)
            mine, theirs = SignatureSets(x), SignatureSets(copies)
            data, at = copies.data.tobytes(), copies.offsets.tolist()
            made.append(pa.table({
                "doc_id": part["doc_id"].slice(lo, hi - lo).cast(pa.int64()), "n_chars": count[:-1],
                "edited_sha256": [hashlib.sha256(data[a:b]).hexdigest() for a, b in zip(at[:-2], at[1:-1], strict=True)],
                "fingerprint": mine.fingerprints()[:-1], "edited_fingerprint": theirs.fingerprints()[:-1],
                "near_edited": mine.likeness(theirs)[:-1], "near_next": mine.likeness(mine.shifted())[:-1], "n_signatures": np.diff(mine.offsets)[:-1]}))
        return pa.concat_tables(made)

    return both.groupBy("part").applyInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                             "edited_fingerprint string, near_edited double, near_next double, n_signatures bigint")


def _runs(offsets: np.ndarray, own: int, size: int = 1 << 20) -> list[tuple[int, int]]:
    """Runs of about ``size`` bytes of the first ``own`` texts; the text after each run is there too."""
    runs, lo = [], 0
    while lo < own:
        hi = min(own, max(lo + 1, int(np.searchsorted(offsets, offsets[lo] + size, "right")) - 1))
        runs.append((lo, hi))
        lo = hi
    return runs
