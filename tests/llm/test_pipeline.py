"""Stages of the corpus pipeline on documents with missing and repeated ids."""

import pytest

import corpus_pipeline
from corpus_pipeline import STAGES, mixed_sources, one_of_near_copies
from tidybill.llm.mixture import mix_sources


@pytest.mark.parametrize("stored", [True, False])
def test_stages_decide_by_row(spark, tmp_path, stored):
    text = lambda k, n=40: " ".join(f"{k}{i}" for i in range(n))
    ids = {"a": [None, None], "b": [None, 7, 9], "c": [3, 3], "d": [None]}
    rows = [(i, text(k), "s") for k, own in ids.items() for i in own]
    mixed = [(i % 2 or None, text("w", 1 + i), "st"[i % 3 > 0]) for i in range(40)]
    frames = []
    for name, part in (("near", rows), ("mixed", mixed)):
        docs = spark.createDataFrame(part, "doc_id long, text string, source string")
        if stored:
            docs.write.parquet(f"{tmp_path}/{name}")
            docs = spark.read.parquet(f"{tmp_path}/{name}")
        frames.append(docs)
    near, docs = frames
    left = one_of_near_copies(spark, near, "").collect()
    assert sorted((r["text"][0], r["doc_id"]) for r in left) == [("a", None), ("b", 7), ("c", 3), ("d", None)]
    got, want = {}, {r["source_size"]: r["target"] for r in mix_sources(docs).collect()}
    for r in mixed_sources(spark, docs, "").collect():
        got[r["source"]] = got.get(r["source"], 0) + len(r["text"].split())
    sizes = {s: sum(len(t.split()) for _, t, x in mixed if x == s) for s in "st"}
    assert all(abs(got[s] - want[sizes[s]]) <= 2 for s in "st")


def _made_up(count):
    """Made-up documents: a passage that several share, near copies, junk, and columns named like those that stages add."""
    word = lambda k, n: [f"{k}{i}" for i in range(n)]
    shared = word("shared", 40)
    rows = []
    for i in range(count):
        words = word(f"d{i}w", 60 + i) + (shared if i % 4 == 0 else [])
        rows.append((i, " ".join(words if i % 7 else ["spam"] * 90), "ab"[i % 2]))
    rows += [(count, rows[1][1] + " end", "a"), (count + 1, None, None), (count + 2, "short", "b")]
    return [(*r, 7, 8, 9, 10, 11, 12, "p") for r in rows]


SCHEMA = "doc_id long, text string, source string, _row int, _copy int, _copies int, row_key int, doc int, row int, part string"


def test_every_stage_works_and_keeps_columns_of_any_name(spark, tmp_path):
    rows = _made_up(30)
    docs = spark.createDataFrame(rows, SCHEMA)
    docs.limit(0).write.parquet(f"{tmp_path}/empty")
    empty = spark.read.parquet(f"{tmp_path}/empty")
    left = {}
    for i, (name, stage) in enumerate(STAGES):
        assert stage(spark, empty, "").count() == 0
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        left[name] = docs.collect()
        if i < len(STAGES) - 1:
            assert docs.columns == spark.createDataFrame([], SCHEMA).columns
            assert {tuple(r)[3:] for r in left[name]} == {(7, 8, 9, 10, 11, 12, "p")}
    good = {r["doc_id"] for r in left["quality rules"]}
    assert good == {r[0] for r in rows if r[1] and len(set(r[1].split())) > 50}
    assert good - {r["doc_id"] for r in left["near copies"]} == {30}
    texts = {r["doc_id"]: r["text"].split() for r in left["repeated passages"]}
    assert [d for d, words in texts.items() if "shared5" in words] == [4] and texts[1] == rows[1][1].split()
    assert sorted(r["doc_id"] for r in left["source mixture"]) == sorted(r["doc_id"] for r in left["packing"])


def test_run_chains_the_stages(spark, tmp_path):
    spark.createDataFrame(_made_up(12), SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.count() > 0 and {"batch", "slot"} <= set(got.columns)
