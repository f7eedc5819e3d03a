"""Language identification by a recurrent network over bytes.

Two gated recurrent layers, one from each side, read a text's UTF-8 bytes in
windows and label every position; a document's probabilities are the mean over
all its positions. The network is trained here, in numpy, by backpropagation
through time on excerpts of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tunelake.llm import text_arrays as ta
from tunelake.session import ship_package

WINDOW = 64
UNKNOWN = "und"


@dataclass
class LanguageModel:
    """Weights by name and the languages that the outputs stand for."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _initial_weights(rng: np.random.Generator, hidden: int, languages: int) -> dict[str, np.ndarray]:
    weights = {}
    for side in "fb":
        weights[f"bytes_{side}"] = rng.normal(0, 0.3, (256, 3 * hidden))
        weights[f"state_{side}"] = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden))
        weights[f"out_{side}"] = rng.normal(0, hidden**-0.5, (hidden, languages))
    weights["bias"] = np.zeros(languages)
    return {name: w.astype(np.float32) for name, w in weights.items()}


def _run_side(codes: np.ndarray, alive: np.ndarray | None, weights: dict, side: str, steps: list | None) -> np.ndarray:
    """States at every position of one layer. ``codes`` is (position, window); the layer
    ``b`` reads from the end. What training needs of each step is appended to ``steps``."""
    by_byte, by_state = weights[f"bytes_{side}"], weights[f"state_{side}"]
    hidden = by_state.shape[0]
    states = np.empty((*codes.shape, hidden), np.float32)
    state = np.zeros((codes.shape[1], hidden), np.float32)
    order = range(len(codes)) if side == "f" else range(len(codes) - 1, -1, -1)
    for t in order:
        own, past = by_byte[codes[t]], state @ by_state
        # Gates are logistic functions, written with the faster tanh.
        gates = np.tanh((own[:, : 2 * hidden] + past[:, : 2 * hidden]) * np.float32(0.5))
        gates += np.float32(1)
        gates *= np.float32(0.5)
        keep, reset = gates[:, :hidden], gates[:, hidden:]
        new = np.tanh(own[:, 2 * hidden :] + reset * past[:, 2 * hidden :])
        if steps is not None:
            steps.append((t, state, keep, reset, new, past[:, 2 * hidden :]))
        state = new + keep * (state - new)
        if alive is not None and side == "b":
            state *= alive[t][:, None]
        states[t] = state
    return states


def _probabilities(states: dict[str, np.ndarray], weights: dict) -> np.ndarray:
    scores = states["f"] @ weights["out_f"] + states["b"] @ weights["out_b"] + weights["bias"]
    scores -= scores.max(axis=-1, keepdims=True)
    np.exp(scores, out=scores)
    return scores / scores.sum(axis=-1, keepdims=True)


def gradients(codes: np.ndarray, labels: np.ndarray, weights: dict) -> tuple[float, dict[str, np.ndarray]]:
    """Mean cross-entropy over all positions and its gradient, back through every step."""
    steps: dict[str, list] = {"f": [], "b": []}
    states = {side: _run_side(codes, None, weights, side, steps[side]) for side in "fb"}
    probs = _probabilities(states, weights)
    places = np.arange(len(labels))
    loss = float(-np.log(probs[:, places, labels] + 1e-12).mean())
    error = probs
    error[:, places, labels] -= 1
    error /= codes.size
    found = {"bias": error.sum(axis=(0, 1))}
    for side in "fb":
        by_state = weights[f"state_{side}"]
        hidden = by_state.shape[0]
        found[f"out_{side}"] = np.einsum("tnh,tnl->hl", states[side], error)
        from_out = error @ weights[f"out_{side}"].T
        of_state, of_bytes = np.zeros_like(by_state), np.zeros_like(weights[f"bytes_{side}"])
        later = np.zeros((codes.shape[1], hidden), np.float32)
        for t, before, keep, reset, new, past_new in reversed(steps[side]):
            total = later + from_out[t]
            d_new = total * (1 - keep) * (1 - new * new)
            d_keep = total * (before - new) * keep * (1 - keep)
            d_reset = d_new * past_new * reset * (1 - reset)
            d_own = np.concatenate([d_keep, d_reset, d_new], axis=1)
            d_past = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
            np.add.at(of_bytes, codes[t], d_own)
            of_state += before.T @ d_past
            later = total * keep + d_past @ by_state.T
        found[f"state_{side}"], found[f"bytes_{side}"] = of_state, of_bytes
    return loss, found


def fit(codes: np.ndarray, labels: np.ndarray, languages: list[str], hidden: int = 8, epochs: int = 8, batch: int = 128, rate: float = 0.02, seed: int = 7) -> LanguageModel:
    """Train on windows of bytes (window, position) with Adam."""
    rng = np.random.default_rng(seed)
    weights = _initial_weights(rng, hidden, len(languages))
    mean = {name: np.zeros_like(w) for name, w in weights.items()}
    square = {name: np.zeros_like(w) for name, w in weights.items()}
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(codes))
        for start in range(0, len(codes), batch):
            rows = order[start : start + batch]
            _, slopes = gradients(np.ascontiguousarray(codes[rows].T), labels[rows], weights)
            step += 1
            pace = rate * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.999 * square[name] + 0.001 * slope * slope
                weights[name] = (weights[name] - pace * mean[name] / (np.sqrt(square[name]) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, weights)


def train_language_model(
    labelled: DataFrame, id_col: str = "doc_id", docs_per_language: int = 400, excerpts_per_doc: int = 4, seed: int = 7
) -> LanguageModel:
    """Fit a model on documents with a non-NULL ``lang`` and ``text``.

    The training sample is bounded: for each language the ``docs_per_language``
    documents with the lowest seeded hash, and from each ``excerpts_per_doc``
    excerpts that start anywhere in the text. A text shorter than an excerpt is
    repeated to its length; texts without a letter are not used. Only the excerpts reach
    the Spark driver. Without usable rows the model knows no language.
    """
    places = [
        F.substring(
            "text",
            F.pmod(F.xxhash64(F.lit(seed + k), F.col(id_col), F.length("text")), F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1,
            F.lit(WINDOW),
        )
        for k in range(excerpts_per_doc)
    ]
    drawn = labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select(
        "lang", F.xxhash64(F.lit(seed), F.col(id_col)).alias("draw"), F.array(*places).alias("excerpts"), F.pmod(F.spark_partition_id(), F.lit(64)).alias("part")
    )
    # In two steps, so that no task reads what every part of a large table offers for a language.
    for by in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*by).orderBy("draw", "excerpts"))
        drawn = drawn.withColumn("place", place).where(F.col("place") <= docs_per_language).drop("place")
    drawn = drawn.drop("part").collect()
    drawn.sort(key=lambda row: (row.lang, row.draw, row.excerpts))
    languages = sorted({row.lang for row in drawn})
    codes, labels = [], []
    for row in drawn:
        for excerpt in row.excerpts:
            window = excerpt.encode()
            window = (window + b" ") * (WINDOW // (len(window) + 1) + 1) if len(window) < WINDOW else window
            codes.append(np.frombuffer(window[:WINDOW], np.uint8))
            labels.append(languages.index(row.lang))
    if not codes:
        return LanguageModel([], {})
    return fit(np.stack(codes), np.array(labels), languages, seed=seed)


def label_positions(data: np.ndarray, offsets: np.ndarray, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text: the sum of its positions' probabilities, and its positions by most likely language."""
    texts, languages = len(offsets) - 1, len(model.languages)
    per = -(-np.diff(offsets) // WINDOW)
    owner = np.repeat(np.arange(texts), per)
    start = offsets[owner] + WINDOW * (np.arange(len(owner)) - np.repeat(np.cumsum(per) - per, per))
    sums, counts = np.zeros((texts, languages)), np.zeros((texts, languages), np.int64)
    for first in range(0, len(owner), 2048):
        own, at = owner[first : first + 2048], start[first : first + 2048]
        place = at + np.arange(WINDOW)[:, None]
        alive = place < offsets[own + 1]
        codes = data[np.minimum(place, len(data) - 1)]
        mask = None if alive.all() else alive.astype(np.float32)
        probs = _probabilities({side: _run_side(codes, mask, model.weights, side, None) for side in "fb"}, model.weights)
        if mask is not None:
            probs *= mask[:, :, None]
        best = (probs == probs.max(axis=-1, keepdims=True)) & alive[:, :, None]
        np.add.at(sums, own, probs.sum(axis=0))
        np.add.at(counts, own, best.sum(axis=0))
    return sums, counts


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", with_record: bool = False) -> DataFrame:
    """One row per document: ``lang_pred``, its probability ``score``, and ``positions``,
    the number of bytes labelled with each language.

    Every byte of every text is read. A text that is NULL or has no letter gets
    ``und`` with score 0, as does every text if the model knows no language.
    Only the id and the text are used. ``with_record`` adds the whole input row as ``record``.
    """
    ship_package(docs.sparkSession)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in ta.slices(batches):
            data, offsets = ta.text_bytes(batch.column("text"))
            judged = batch.column("has_letter").to_numpy(zero_copy_only=False).astype(bool) & bool(model.languages)
            names, scores, places = [UNKNOWN] * len(judged), np.zeros(len(judged)), [[] for _ in judged]
            if judged.any():
                sums, counts = label_positions(data, offsets, model)
                means = sums / np.maximum(np.diff(offsets), 1)[:, None]
                for row in np.flatnonzero(judged):
                    best = int(means[row].argmax())
                    names[row], scores[row] = model.languages[best], min(1.0, means[row, best])
                    places[row] = [(x, int(n)) for x, n in zip(model.languages, counts[row]) if n]
            found = {
                id_col: batch.column(id_col),
                "lang_pred": names,
                "score": scores,
                "positions": pa.array(places, pa.map_(pa.string(), pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(found | ({"record": batch.column("record")} if with_record else {}))

    kind = docs.schema[id_col].dataType.simpleString()
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = f"`{id_col}` {kind}, lang_pred string, score double, positions map<string, long>"
    columns = [F.col(id_col), F.col("text"), has_letter]
    if with_record:
        columns.append(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("record"))
        schema += f", record {docs.select(columns[-1]).schema['record'].dataType.simpleString()}"
    return docs.select(*columns).mapInArrow(predict, schema)
