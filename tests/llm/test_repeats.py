"""Removal of repeated passages and bytes, and repetition counts, against plain loops over the texts."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from tidybill.llm import exchange
from tidybill.llm.passages import remove_repeated_passages
from tidybill.llm.repetition import COUNTS, quality_rules
from tidybill.llm.suffix_index import SuffixFamily, held_by_several, remove_repeated_bytes
from tidybill.llm.suffixes import longest_repeats
from tidybill.llm.text import Texts

WORD = r"[^\x20\x09-\x0D]+"


def test_passages_equal_brute_force(docs, rows):
    got = {r[0]: tuple(r[1:]) for r in remove_repeated_passages(docs).select("row.doc_id", "n_words", "n_removed", "kept_text").collect()}
    kept, counts = _passages([r[:2] for r in rows]), {r[0]: len(re.findall(WORD, r[1] or "")) for r in rows}
    assert got == {doc: (counts[doc], counts[doc] - len(text.split()), text) for doc, text in kept.items()}
    assert sum(r[1] for r in got.values()) > 300


def _passages(rows, window=20):
    seen, want = set(), {}
    for doc, text in rows:
        words = re.findall(WORD, text or "")
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            run = tuple(words[i:i + window])
            if run in seen:
                gone[i:i + window] = [True] * window
            seen.add(run)
        want[doc] = " ".join(w for w, g in zip(words, gone) if not g)
    return want


def test_many_parts_and_very_long_texts(spark, rows, monkeypatch):
    """Copies must meet across parts, and a text of several MB is read whole."""
    monkeypatch.setattr(exchange, "PART_BYTES", 1500)
    draw = np.random.default_rng(5)
    long = " ".join(f"w{x}" for x in draw.integers(0, 500, 700_000))
    texts = [(r[0], r[1]) for r in rows] + [(1000, long), (1001, "new start " + long[2_500_000:2_503_000] + " new end")]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert exchange.in_parts(docs.where("doc_id < 1000"), "doc_id", "text")[1] > 10
    monkeypatch.setattr(exchange, "PART_BYTES", 200_000)
    got = {r[0]: r[1] for r in remove_repeated_passages(docs).select("row.doc_id", "kept_text").collect()}
    assert got == _passages(texts) and len(got[1001].split()) < 30
    left = {r[0]: bytes(r[1]).decode() for r in remove_repeated_bytes(docs.where("doc_id >= 1000")).select("row.doc_id", "kept").collect()}
    assert left[1000] == long and left[1001].startswith("new start ") and len(left[1001]) < 150


def test_kept_layout_leaves_untouched_texts_as_they_are(docs, rows):
    left = remove_repeated_passages(docs, keep_layout=True).where("n_removed = 0").select("row.doc_id", "kept_text").collect()
    texts = {r[0]: r[1] or "" for r in rows}
    assert left and all(r["kept_text"] == texts[r["doc_id"]] for r in left)


def test_bytes_equal_brute_force(docs, rows):
    got = {r[0]: (*r[1:4], bytes(r[4])) for r in remove_repeated_bytes(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept").collect()}
    first, want = {}, {}
    for doc, text, *_ in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], doc) < doc:
                gone[i:i + 50] = b"\1" * 50
        want[doc] = (len(data), sum(gone), len(re.findall(b"\1+", bytes(gone))), bytes(b for b, g in zip(data, gone) if not g))
    assert got == want and sum(w[1] for w in want.values()) > 1000


def test_rows_of_one_id_keep_their_own_new_text(spark):
    """Made-up texts: of the rows of ids 5 and null, one is a copy of an earlier document and the others are partly new."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, d), (None, d + " " + c), (1, a), (5, a), (5, b), (5, a + " " + b), (7, b), (7, d), (7, "new " + c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rank = lambda r: (r[0] is not None, r[0] or 0, r[1].encode())
    seen, first, words_left, bytes_left = set(), {}, [], []
    for doc, text in sorted(rows, key=rank):
        words, data = text.split(), text.encode()
        gone, cut = [False] * len(words), bytearray(len(data))
        for i in range(len(words) - 19):
            if (window := tuple(words[i:i + 20])) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(window)
        for i in range(len(data) - 49):
            if first.setdefault(data[i:i + 50], doc) != doc:
                cut[i:i + 50] = b"\1" * 50
        words_left.append((str(doc), " ".join(w for w, g in zip(words, gone) if not g)))
        bytes_left.append((str(doc), bytes(x for x, g in zip(data, cut) if not g)))
    assert sorted((str(r[0]), r[1]) for r in remove_repeated_passages(docs).select("row.doc_id", "kept_text").collect()) == sorted(words_left)
    assert sorted((str(r[0]), bytes(r[1])) for r in remove_repeated_bytes(docs).select("row.doc_id", "kept").collect()) == sorted(bytes_left)


def test_repeated_rows_null_ids_and_empty_tables(odd_docs, no_docs):
    for remove in (remove_repeated_passages, remove_repeated_bytes):
        assert remove(odd_docs).count() == odd_docs.count()
        assert remove(no_docs).count() == 0
    assert quality_rules(odd_docs).count() == odd_docs.count() and quality_rules(no_docs).count() == 0


def test_suffix_levels_merge_and_know_the_smallest_document():
    family, seen, draw = SuffixFamily(), {}, np.random.default_rng(1)
    for doc in range(12):
        strings = np.array([bytes(draw.integers(97, 99, 6).tolist()) for _ in range(40)], "S6")
        for s in strings:
            seen.setdefault(bytes(s), doc)
        assert family.add(strings, np.full(40, doc)).tolist() == [seen[bytes(s)] for s in strings]
    assert [rank for rank, *_ in family.levels] == [3, 2]


def test_only_strings_that_several_documents_hold_are_sorted():
    draw = np.random.default_rng(4)
    texts = [bytes(draw.integers(97, 100, n).tolist()) for n in (12, 60, 190, 58)] + [b"xyz" * 22]
    texts.append(texts[2][20:120] + texts[4][:5])
    docs = np.array([1, 1, 2, 3, 4, 5])
    strings = [(doc, text[i:i + 12]) for doc, text in zip(docs.tolist(), texts) for i in range(len(text) - 11)]
    holders = {x: {d for d, y in strings if y == x} for _, x in strings}
    want = [len(holders[x]) > 1 for _, x in strings]
    assert held_by_several(Texts.of(pa.array(texts)), docs, 12).tolist() == want and 150 < sum(want) < len(want) - 150


def test_longest_repeats_equal_brute_force():
    draw = np.random.default_rng(2)
    for n in (0, 1, 2, 40, 90):
        ids = draw.integers(0, 3, n)
        common = lambda i, j: next((k for k in range(n) if max(i, j) + k >= n or ids[i + k] != ids[j + k]), 0)
        assert longest_repeats(ids).tolist() == [max((common(i, j) for j in range(n) if j != i), default=0) for i in range(n)]


def test_quality_counts_equal_brute_force(docs, rows):
    got = {r["doc_id"]: r for r in quality_rules(docs).select("row.doc_id", *COUNTS, "base_failed", "kept").collect()}
    for doc, text, *_ in rows:
        text, r = text or "", got[doc]
        words = re.findall(WORD, text)
        triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        often = Counter(triples)
        repeated = {i + k for i, t in enumerate(triples) if often[t] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert (r["n_words"], r["word_chars"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(repeated))
        assert r["n_symbols"] == sum(text.count(x) for x in "#*$%&|<>")
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        # Each word's longest run that also starts elsewhere in the text.
        starts, longest = {}, []
        for i, word in enumerate(words):
            starts.setdefault(word, []).append(i)
        for i, word in enumerate(words):
            runs = [next((k for k in range(len(words)) if max(i, j) + k >= len(words) or words[i + k] != words[j + k]), 0) for j in starts[word] if j != i]
            longest.append(max(runs, default=0))
        covered = {i + k for i, n in enumerate(longest) if n >= 10 for k in range(n)}
        assert (r["longest_repeat"], r["n_covered"]) == (max(longest, default=0), len(covered))
        assert r["kept"] == (not r["base_failed"] and len(covered) <= 0.3 * len(words) and r["longest_repeat"] <= 150)
