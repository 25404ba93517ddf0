"""Identify the language of texts with a small recurrent network over bytes.

A text is read in windows of bytes.  Within a window one gated recurrent layer
runs forwards and another backwards, so every byte is labelled from what
stands before and after it; the document's probabilities are the mean of those
of all its bytes.  Windows are independent, which lets numpy advance thousands
of them together and makes a very long text no slower per byte than a short
one.

Training happens on the driver with a sample of labelled rows whose size is a
parameter; prediction runs in Spark tasks over whole texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketlens.llm import text_bytes
from basketlens.sources.tables import table_path

#: Bytes of a window, units of each direction, windows advanced together.
WINDOW, UNITS, TOGETHER = 64, 8, 2048
#: Labelled rows a model learns from, and characters taken from each of them.
TRAINING_ROWS, TRAINING_CHARS = 500, 384
UNDETERMINED = "und"


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return np.tanh(x * np.float32(0.5)) * np.float32(0.5) + np.float32(0.5)


@dataclass
class ByteModel:
    """Weights of both directions and of the output layer, and the labels it tells apart.

    ``weights`` holds for each direction a row of gate inputs for every byte
    (update, reset, candidate; the last row is padding) and the recurrent
    matrices, then the output matrix and its offsets.
    """

    labels: list[str]
    weights: list[np.ndarray]

    def states(self, windows: np.ndarray, side: int, keep: bool = False) -> tuple[np.ndarray, list]:
        """Hidden states (position, window, unit) of one direction; ``keep`` also returns what training needs."""
        inputs, gates, candidate = self.weights[3 * side : 3 * side + 3]
        steps, count = windows.shape
        units = candidate.shape[0]
        hidden = np.zeros((count, units), np.float32)
        every, saved = np.empty((steps, count, units), np.float32), []
        for t in range(steps) if side == 0 else range(steps - 1, -1, -1):
            given = inputs[windows[t]]
            gate = _sigmoid(given[:, : 2 * units] + hidden @ gates)
            update, reset = gate[:, :units], gate[:, units:]
            fresh = np.tanh(given[:, 2 * units :] + (reset * hidden) @ candidate)
            after = hidden + update * (fresh - hidden)
            if keep:
                saved.append((t, hidden, update, reset, fresh))
            every[t] = hidden = after
        return every, saved

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Label probabilities of every byte of ``windows`` (position, window)."""
        both = np.concatenate([self.states(windows, 0)[0], self.states(windows, 1)[0]], axis=2)
        return _softmax(both @ self.weights[6] + self.weights[7])


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return scores / scores.sum(axis=-1, keepdims=True)


def _windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bytes as (position, window), padded with 256, and the row of each window."""
    sizes = np.diff(offsets)
    counts = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(sizes)), counts)
    begin = np.repeat(offsets[:-1] - WINDOW * (np.cumsum(counts) - counts), counts) + WINDOW * np.arange(len(rows))
    places = begin[None, :] + np.arange(WINDOW)[:, None]
    padded = np.concatenate([data, np.zeros(WINDOW, np.uint8)]).astype(np.int16)
    return np.where(places < offsets[1:][rows][None, :], padded[places], np.int16(256)), rows


def train(texts: list[str], labels: list[str], epochs: int = 8, batch: int = 512, rate: float = 0.03, seed: int = 5) -> ByteModel:
    """Learn to label every byte of ``texts`` by backpropagation through time."""
    names = sorted(set(labels))
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0] if shape[0] < 257 else UNITS)).astype(np.float32)
    weights = [x for _ in range(2) for x in (draw(257, 3 * UNITS), draw(UNITS, 2 * UNITS), draw(UNITS, UNITS))]
    model = ByteModel(names, [*weights, draw(2 * UNITS, len(names)), np.zeros(len(names), np.float32)])
    if len(names) < 2:
        return model
    windows, rows = _windows(*text_bytes.column_bytes(pa.array(texts, pa.string())))
    target = np.array([names.index(x) for x in labels])[rows]
    # Every label weighs the same, however many rows it has.
    weight = (1 / np.bincount(target, minlength=len(names)).clip(1))[target] * len(target) / len(names)
    moments = [[np.zeros_like(w), np.zeros_like(w)] for w in model.weights]
    step, total = 0, epochs * -(-len(rows) // batch)
    for _ in range(epochs):
        order = rng.permutation(len(rows))
        for k in range(0, len(order), batch):
            chosen = order[k : k + batch]
            grads = _gradients(model, windows[:, chosen], target[chosen], weight[chosen].astype(np.float32))
            step += 1
            now = rate * (1 - step / (total + 1))
            for w, g, m in zip(model.weights, grads, moments):
                m[0] += 0.1 * (g - m[0])
                m[1] += 0.01 * (g * g - m[1])
                w -= (now * (m[0] / (1 - 0.9**step)) / (np.sqrt(m[1] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return model


def _gradients(model: ByteModel, windows: np.ndarray, target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    passes = [model.states(windows, side, keep=True) for side in (0, 1)]
    both = np.concatenate([p[0] for p in passes], axis=2)
    error = _softmax(both @ model.weights[6] + model.weights[7])
    error[:, np.arange(len(target)), target] -= 1
    error *= (weight * (windows != 256) / max(1, (windows != 256).sum()))[:, :, None].astype(np.float32)
    flat = error.reshape(-1, error.shape[2])
    grads = []
    for side, (_, saved) in enumerate(passes):
        _, gates, candidate = model.weights[3 * side : 3 * side + 3]
        units = candidate.shape[0]
        from_output = error @ model.weights[6][side * units : (side + 1) * units].T
        d_steps, d_gates, d_candidate = np.empty((*windows.shape, 3 * units), np.float32), np.zeros_like(gates), np.zeros_like(candidate)
        carried = np.zeros((len(target), units), np.float32)
        for t, before, update, reset, fresh in reversed(saved):
            carried = carried + from_output[t]
            d_fresh = carried * update * (1 - fresh * fresh)
            d_mixed = d_fresh @ candidate.T
            d_gate = np.concatenate([carried * (fresh - before) * update * (1 - update), d_mixed * before * reset * (1 - reset)], axis=1)
            d_candidate += (reset * before).T @ d_fresh
            d_gates += before.T @ d_gate
            d_steps[t] = np.concatenate([d_gate, d_fresh], axis=1)
            carried = carried * (1 - update) + d_mixed * reset + d_gate @ gates.T
        d_inputs = [np.bincount(windows.ravel(), column, minlength=257) for column in d_steps.reshape(-1, 3 * units).T]
        grads += [np.stack(d_inputs, axis=1), d_gates, d_candidate]
    return [*grads, both.reshape(-1, both.shape[2]).T @ flat, flat.sum(axis=0)]


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", rows: int = TRAINING_ROWS, chars: int = TRAINING_CHARS) -> ByteModel:
    """Train on at most ``rows`` labelled rows, the same share of each label where possible.

    Rows are drawn by a hash of their text, so a run can be repeated.  Rows
    without a label or text are left out; without any, the model has no labels.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    sizes = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not sizes:
        return ByteModel([], [])
    # Twice the wanted share, since a hash only meets it on average.
    share = F.lit(0.0)
    for lang, count in sizes.items():
        share = F.when(F.col("lang") == lang, F.lit(2 * rows / len(sizes) / count)).otherwise(share)
    drawn = usable.withColumn("draw", F.pmod(F.xxhash64("text"), F.lit(1_000_000)) / 1_000_000).where(F.col("draw") < share)
    start = F.greatest(F.lit(1), ((F.length("text") - chars) * F.pmod(F.hash("text"), F.lit(1000)) / 1000).cast("int"))
    sample = drawn.orderBy("draw", "lang").limit(2 * rows).select("lang", F.substring("text", start, F.lit(chars)).alias("text")).collect()
    return train([r.text for r in sample], [r.lang for r in sample])


def identify(docs: DataFrame, model: ByteModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability of that label over all bytes.

    Columns of those names are replaced.  A text that is null or has no letter
    gets ``und`` with a score of 0, as does every text if the model has no labels.
    """
    docs = docs.drop("lang_pred", "score")
    columns = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            labels, scores = [], []
            lettered = batch.column(len(columns)).to_pylist()
            for first, data, offsets in text_bytes.runs(batch.column(columns.index(text_col))):
                sums = np.zeros((len(offsets) - 1, max(1, len(model.labels))))
                windows, rows = _windows(data, offsets)
                for k in range(0, len(rows) if model.labels else 0, TOGETHER):
                    part = windows[:, k : k + TOGETHER]
                    pooled = (model.probabilities(part) * (part != 256)[:, :, None]).sum(axis=0)
                    np.add.at(sums, rows[k : k + TOGETHER], pooled)
                best = sums.argmax(axis=1)
                means = sums.max(axis=1) / np.maximum(1, np.diff(offsets))
                for row in range(len(best)):
                    known = bool(model.labels) and lettered[first + row]
                    labels.append(model.labels[best[row]] if known else UNDETERMINED)
                    scores.append(min(1.0, float(means[row])) if known else 0.0)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(labels, pa.string()), pa.array(scores, pa.float64())], [*columns, "lang_pred", "score"])

    lettered = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    added = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return docs.withColumn("__lettered", lettered).mapInArrow(predict, T.StructType([*docs.schema.fields, *added]))


def held_out_part() -> F.Column:
    """True for the quarter of documents that is never learnt from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learnt from the labels of three quarters of them."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit(docs.where(~held_out_part()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out_part().alias("held_out"), "lang_pred", "score")
