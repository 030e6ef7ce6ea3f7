"""Language identification with a small convolutional network over bytes, trained and applied in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidybill.llm.text import Texts

#: Classes of bytes: padding, white space, digits, other ASCII, the letters a-z, and each byte beyond ASCII.
_CLASS = np.full(256, 3, np.int64)
_CLASS[[0, 9, 10, 11, 12, 13, 32]] = 1
_CLASS[48:58] = 2
_CLASS[65:91] = _CLASS[97:123] = np.arange(4, 30)
_CLASS[128:] = np.arange(30, 158)
CLASSES = 158
WIDTHS, FILTERS, WINDOW = (2, 3, 4), 8, 512


def windows_of(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Byte classes of each text in windows of ``WINDOW`` bytes, the last one padded, and the text of each window."""
    sizes = np.diff(texts.offsets)
    count = -(-sizes // WINDOW)
    doc = np.repeat(np.arange(len(texts)), count)
    start = texts.offsets[doc] + (np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count)) * WINDOW
    place = start[:, None] + np.arange(WINDOW)
    inside = place < texts.offsets[doc + 1][:, None]
    return np.where(inside, _CLASS[texts.data[np.minimum(place, max(len(texts.data) - 1, 0))]], 0) if len(doc) else np.zeros((0, WINDOW), np.int64), doc


@dataclass
class ByteNetwork:
    """Filters of several widths, each kept at its highest response in a window, and a softmax over them."""

    languages: list[str]
    filters: list[np.ndarray]
    weights: np.ndarray
    bias: np.ndarray

    def pooled(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The highest response of each filter in each window, and its place."""
        best, places = [], []
        for table in self.filters:
            width = len(table)
            heat = table[0][windows[:, :WINDOW - width + 1]]
            for i in range(1, width):
                heat += table[i][windows[:, i:WINDOW - width + 1 + i]]
            place = heat.argmax(1)
            best.append(np.take_along_axis(heat, place[:, None], 1)[:, 0])
            places.append(place)
        return np.concatenate(best, 1), np.concatenate(places, 1)

    def pairs(self) -> list[list[np.ndarray]]:
        """The filters as sums over pairs of neighbouring bytes, and a single byte where the width is odd."""
        joined = []
        for table in self.filters:
            steps = [(table[i][:, None] + table[i + 1][None]).reshape(-1, FILTERS) for i in range(0, len(table) - 1, 2)]
            joined.append(steps + [table[-1]] * (len(table) % 2))
        return joined

    def chances(self, pooled: np.ndarray) -> np.ndarray:
        score = np.tanh(pooled) @ self.weights + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)


def highest(pairs: list[list[np.ndarray]], windows: np.ndarray) -> np.ndarray:
    """The highest response of each filter in each window, as ``ByteNetwork.pooled`` finds it with the places."""
    single = np.ascontiguousarray(windows.T)
    double, best = single[:-1] * CLASSES + single[1:], []
    for tables, width in zip(pairs, WIDTHS, strict=True):
        places = WINDOW - width + 1
        heat = tables[0].take(double[:places], axis=0)
        for i, table in enumerate(tables[1:], 1):
            heat += table.take((double if len(table) > CLASSES else single)[2 * i:2 * i + places], axis=0)
        best.append(heat.max(0))
    return np.concatenate(best, 1)


def train(texts: list[str], languages: list[str], steps: int = 400, batch: int = 64, seed: int = 0) -> ByteNetwork:
    """Fits a network to labelled texts; each step draws windows evenly over the languages."""
    draw, names = np.random.default_rng(seed), sorted(set(languages))
    windows, doc = windows_of(Texts.of(pa.array(texts, pa.string())))
    label = np.searchsorted(names, languages)[doc] if names else np.zeros(0, np.int64)
    size = FILTERS * len(WIDTHS)
    net = ByteNetwork(names, [draw.normal(0, 0.3, (w, CLASSES, FILTERS)).astype(np.float32) for w in WIDTHS],
                      draw.normal(0, 0.1, (size, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    own = [np.flatnonzero(label == i) for i in range(len(names))]
    if len(names) < 2 or not all(map(len, own)):
        return net
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (*net.filters, net.weights, net.bias)]
    for step in range(1, steps + 1):
        target = draw.integers(0, len(names), batch)
        x = windows[[draw.choice(own[t]) for t in target]]
        pooled, places = net.pooled(x)
        hidden = np.tanh(pooled)
        error = net.chances(pooled)
        error[np.arange(batch), target] -= 1
        error /= batch
        back = (error @ net.weights.T) * (1 - hidden**2)
        grads = []
        for k, table in enumerate(net.filters):
            grad, part = np.zeros_like(table), slice(k * FILTERS, (k + 1) * FILTERS)
            for i in range(len(table)):
                np.add.at(grad[i], (x[np.arange(batch)[:, None], places[:, part] + i], np.arange(FILTERS)[None]), back[:, part])
            grads.append(grad)
        grads += [hidden.T @ error, error.sum(0)]
        rate = 0.02 * (1 - step / (steps + 1))
        for p, g, m in zip((*net.filters, net.weights, net.bias), grads, moments, strict=True):
            m[0] = 0.9 * m[0] + 0.1 * g
            m[1] = 0.99 * m[1] + 0.01 * g * g
            p -= (rate * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return net


def predict_languages(docs: DataFrame, labelled: DataFrame, per_language: int = 400, max_chars: int = 20_000, seed: int = 0,
                      id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` for each row of ``docs``, judged by its whole text.

    The network learns from the text and language of at most ``per_language`` distinct texts of ``labelled`` for each language, drawn
    by a seeded hash among those of at most ``max_chars`` characters. The score of a language is its mean chance over all
    windows of the text. Null texts and texts without a letter are ``und`` with score 1; so is every text, with
    score 0, if no labels are given. Equal texts get equal predictions. Repeated rows come out repeated.
    """
    # Each sixteenth of a language is cut down first, so no task ranks more than 16 * per_language texts of one.
    part = Window.partitionBy("lang", F.pmod("draw", F.lit(16))).orderBy("draw")
    order = Window.partitionBy("lang").orderBy("draw")
    usable = labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), F.xxhash64(F.lit(seed), text_col).alias("draw")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}") & (F.length("text") <= max_chars))
    # Copies are told by their hash, so that only the texts drawn are moved.
    first = usable.select("lang", "draw").distinct().withColumn("n", F.row_number().over(part)).where(F.col("n") <= per_language)
    drawn = first.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language).drop("n")
    sample = usable.join(F.broadcast(drawn), ["lang", "draw"]).select("text", "lang").distinct().collect()
    sample.sort()
    net = train([r["text"] for r in sample], [r["lang"] for r in sample], seed=seed)

    pairs = net.pairs()

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo, texts in Texts.of(batch["text"]).slices(1 << 18):
                windows, doc = windows_of(texts)
                chance = np.zeros((len(texts), max(1, len(net.languages))))
                if net.languages:
                    for at in range(0, len(doc), 32):
                        np.add.at(chance, doc[at:at + 32], net.chances(highest(pairs, windows[at:at + 32])))
                chance /= np.maximum(np.bincount(doc, minlength=len(texts)), 1)[:, None]
                letters = batch["letters"].slice(lo, len(texts)).to_numpy(zero_copy_only=False)
                names = np.array(net.languages or ["und"], object)[chance.argmax(1)]
                yield pa.record_batch({
                    "doc_id": batch["doc_id"].slice(lo, len(texts)), "lang_pred": pa.array(np.where(letters, names, "und"), pa.string()),
                    "score": np.where(letters, np.minimum(chance.max(1), 1.0), 1.0)})

    rows = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"),
                       F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False)).alias("letters"))
    return rows.mapInArrow(predict, "doc_id bigint, lang_pred string, score double")
