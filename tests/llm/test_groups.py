"""SimHash groups, signatures, language, archives, mixing, shards and batches on small documents."""

import hashlib
import random
from itertools import combinations_with_replacement

import numpy as np
import xxhash
from pyspark.sql import functions as F

from tidybill.llm import language
from tidybill.llm.gray_index import GrayIndex
from tidybill.llm.language import predict_languages, train
from tidybill.llm.mixture import fit_lengths, mix_sources, shared_targets
from tidybill.llm.packing import best_bounds, token_batches
from tidybill.llm.sharding import byte_shards
from tidybill.llm.signatures import compare_with_edits
from tidybill.llm.simhash import simhash_groups
from tidybill.llm.warc import payload_digest, read_records, write_archives


def test_gray_index_finds_the_pairs_of_brute_force():
    draw = np.random.default_rng(3)
    codes = draw.integers(0, 2**63, 300, dtype=np.uint64)
    codes = np.unique(np.r_[codes, codes ^ np.uint64(5), codes ^ np.uint64(1 << 60)])
    groups = draw.integers(0, 3, len(codes))
    got = {tuple(sorted(p)) for p in zip(*(x.tolist() for x in GrayIndex.build(groups, codes).pairs(2)))}
    near = (np.bitwise_count(codes[:, None] ^ codes[None]) <= 2) & (groups[:, None] == groups[None])
    assert got == {(i, j) for i, j in zip(*np.nonzero(near)) if i < j} and len(got) > 100


def test_simhash_groups(docs, rows, odd_docs, no_docs):
    got = {r["doc_id"]: r for r in simhash_groups(docs).collect()}
    codes = {}
    for doc, text, *_ in rows:
        words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
        codes[doc] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    label = {d: d for d in codes}
    for _ in codes:
        label = {d: min(label[e] for e in codes if (codes[d] ^ codes[e]).bit_count() <= 2) for d in codes}
    assert {d: r["fingerprint"] % 2**64 for d, r in got.items()} == codes
    assert {d: r["component_id"] for d, r in got.items()} == label
    assert simhash_groups(odd_docs).count() == odd_docs.count() and simhash_groups(no_docs).count() == 0


def test_edited_copies(docs, rows, odd_docs, no_docs):
    got = {r["doc_id"]: r for r in compare_with_edits(docs).collect()}
    for i, (doc, text, *_) in enumerate(rows):
        text, after = text or "", rows[(i + 1) % len(rows)][1] or ""
        quarter = len(text) // 4
        assert got[doc]["edited_sha256"] == hashlib.sha256((text[:len(text) - quarter] + after[:quarter]).encode()).hexdigest()
    assert all(0 <= r[c] <= 1 for r in got.values() for c in ("near_edited", "near_next"))
    assert compare_with_edits(odd_docs).count() == odd_docs.count() and compare_with_edits(no_docs).count() == 0


def test_edited_tables_and_lists_stay_like_their_originals(spark):
    """Made-up lists of 80 words: without a common word, with one in the last quarter, with one near the start, and of common words only."""
    lists = [[f"item{i}x{k}" for k in range(80)] for i in range(4)]
    lists[1][70], lists[2][3] = "the", "the"
    lists.append(["la", "de", "el", "y"] * 20)
    docs = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(lists)], "doc_id long, text string")
    got = sorted(compare_with_edits(docs).collect())
    assert all(r["near_edited"] > 0.5 for r in got[:4]) and got[4]["near_edited"] > 0.1
    assert all(r["near_next"] == 0 for r in got)


def test_languages_are_told_apart_on_held_out_texts(spark, no_docs):
    draw = random.Random(5)
    words = {"one": ["the", "and", "was", "with"], "two": ["der", "und", "nicht", "für"]}
    rows = [(i, " ".join(draw.choice(words[k]) for _ in range(40)), k) for i, k in enumerate(["one", "two"] * 60)] + [(900, None, "one"), (901, "12 34", "two")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = {r[0]: r[1] for r in predict_languages(docs, docs.where("doc_id < 80")).collect()}
    assert all(got[i] == k for i, _, k in rows[80:120]) and got[900] == got[901] == "und"
    assert predict_languages(no_docs, no_docs).count() == 0


def test_copies_do_not_fill_the_training_sample(spark, monkeypatch):
    rows = [(i, f"text {'abcdefgh'[i % 8]}" if i < 8 else "text a", "one") for i in range(60)]
    docs, seen = spark.createDataFrame(rows, "doc_id long, text string, lang string"), []
    monkeypatch.setattr(language, "train", lambda texts, *a, **b: seen.extend(texts) or train(texts, *a, **b))
    predict_languages(docs, docs, per_language=8)
    assert sorted(seen) == [f"text {x}" for x in "abcdefgh"]


def test_archives_come_back_whole(spark, tmp_path):
    pages = [(1, "http://a/\r\nx", "same"), (2, None, "same"), (3, "http://c", None), (4, "http://d", "é\r\n\r\n" * 50), (5, "u", ""), (None, "n", "same")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = write_archives(frame, f"file://{tmp_path}")
    got = {r["page_id"]: r for r in read_records(index, f"file://{tmp_path}").collect()}
    assert {k: (r["record_type"], r["refers_to"]) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("revisit", 5), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert all(r["payload_digest"] == payload_digest((p[2] or "").encode()) for p in pages for r in [got[p[0]]])
    assert bytes(got[4]["payload"]).decode() == pages[3][2]
    assert [r["page_id"] for r in read_records(index.where("page_id = 4"), f"file://{tmp_path}").collect()] == [4]
    assert write_archives(frame.limit(0), f"file://{tmp_path}").count() == 0


def test_no_payload_is_lost_when_pages_lack_or_share_ids(spark, tmp_path):
    draw = random.Random(9)
    pages = [(draw.choice([None, None, 1, 2, 3, 4]), "u", draw.choice(["a", "b", "c", "", None, "long " * 9])) for _ in range(60)] + [(None, "u", "alone"), (None, "u", "alone"), (9, "u", "x" * 3_000_000)]
    for least in (0, 2):
        folder = f"file://{tmp_path}/{least}"
        got = read_records(write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(4), folder, least), folder).collect()
        want = []
        for page, _, text in pages:
            same = [p for p, _, t in pages if (t or "") == (text or "")]
            largest = max((p for p in same if p is not None), default=None)
            refers = largest if len((text or "").encode()) >= least and page != largest else None
            want.append((page, payload_digest((text or "").encode()), refers))
        assert sorted(((r["page_id"], r["payload_digest"], r["refers_to"]) for r in got), key=repr) == sorted(want, key=repr)
        stored = {r["payload_digest"]: bytes(r["payload"]) for r in got if r["record_type"] == "response"}
        assert all(stored[payload_digest((t or "").encode())] == (t or "").encode() for _, _, t in pages)


def test_mixture_meets_its_targets(docs, odd_docs, no_docs):
    got = mix_sources(docs).collect()
    total = sum(r["size"] for r in got)
    targets = {(r["source_size"], r["target"]) for r in got}
    assert abs(sum(t for _, t in targets) - 1.5 * total) < 1e-6 and all(t <= 2 * s + 1e-9 for s, t in targets)
    for _, target in targets:
        assert abs(sum(r["taken"] for r in got if r["target"] == target) - target) <= 2
    assert all(r["copies"] in (0, 1, 2) for r in got) and sorted(got) == sorted(mix_sources(docs.repartition(5)).collect())
    assert mix_sources(odd_docs).count() == odd_docs.count() and mix_sources(no_docs).count() == 0
    assert shared_targets(np.array([10.0, 100, 0]), np.array([3.0, 1, 2]), 1.5, 2).tolist() == [20, 145, 0]
    lengths, counts = np.array([3, 7, 50]), np.array([4, 3, 9])
    taken = fit_lengths(lengths, counts, 216)
    assert (taken * lengths).sum() == 216 and (taken <= counts).all()


def test_shards_are_even_and_keep_equal_texts_together(spark, no_docs):
    draw = random.Random(6)
    texts = ["".join(draw.choice("ab ") for _ in range(draw.randint(0, 60))) for _ in range(3000)]
    docs = spark.createDataFrame(list(enumerate(texts + texts[:500])), "doc_id long, text string")
    got = byte_shards(docs, 4).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 4 and sizes.max() - sizes.min() < 0.02 * sizes.sum()
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    assert (got.merge(docs.toPandas(), on="doc_id").groupby("text")["shard"].nunique() == 1).all()
    assert byte_shards(no_docs, 4).count() == 0


def test_groups_larger_than_a_shard_have_one_for_themselves(spark):
    texts = ["hot " * 20] * 500 + ["warm " * 10] * 300 + [f"text {i} " * 3 for i in range(1000)] + [None] * 30
    got = byte_shards(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).toPandas()
    got["text"] = got["doc_id"].map(lambda i: texts[i])
    assert (got.groupby("text", dropna=False)["shard"].nunique() == 1).all() and len(got) == len(texts)
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard")["slot"])
    rest = got[~got["text"].isin(texts[:800])].groupby("shard")["size"].sum()
    assert set(rest.index) == set(range(6)) and rest.max() < 1.1 * rest.min()


def test_bounds_pad_least_and_batches_keep_their_budget(docs, odd_docs, no_docs):
    lengths, counts = np.array([1, 2, 5, 9, 10, 30]), np.array([5, 1, 7, 2, 2, 1])
    padding = lambda upper: sum(c * (min(u for u in upper if u >= n) - n) for n, c in zip(lengths, counts))
    best = min(padding([*cut, 30]) for cut in combinations_with_replacement(lengths.tolist(), 2))
    assert padding(best_bounds(lengths, counts, 3).tolist()) == best
    got = token_batches(docs, buckets=4, token_budget=500)
    full = got.groupBy("bucket", "batch").agg(F.count("*").alias("n"), F.max("padded_to").alias("p"), F.count_distinct("slot").alias("slots")).collect()
    assert all((r["n"] * r["p"] <= 500 or r["n"] == 1) and r["slots"] == r["n"] for r in full)
    assert got.where("n_tokens > padded_to").count() == 0 and got.count() == docs.count()
    assert token_batches(odd_docs).count() == odd_docs.count() and token_batches(no_docs).count() == 0
