"""Identify the language of whole texts with a small recurrent network over bytes.

Two gated recurrent layers read a text's UTF-8 bytes, one forwards and one backwards, in
windows of fixed length. Together they give every byte a probability for each language;
a document's probabilities are the means over all its bytes. The network is trained in
numpy by backpropagation through time on a bounded sample of labelled texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.batches import map_slices
from lakeshore.llm.splits import held_out
from lakeshore.sources.tables import read_table

UNKNOWN = "und"
HIDDEN = 8  # units of each direction
WINDOW = 128  # bytes read from a fresh state
ROWS = 4096  # windows computed at once


def sigmoid(x: np.ndarray) -> np.ndarray:
    x *= 0.5
    np.tanh(x, out=x)
    x *= 0.5
    x += 0.5
    return x


def new_layer(rng: np.random.Generator, hidden: int) -> dict[str, np.ndarray]:
    """Weights of one direction: tables of each byte's input to the two gates and to the
    candidate state, and the matrices that the previous state goes through."""
    shapes = {"gate_in": (256, 2 * hidden), "state_in": (256, hidden),
              "gate_back": (hidden, 2 * hidden), "state_back": (hidden, hidden)}
    return {k: (rng.standard_normal(s) * (0.1 if s[0] == 256 else hidden ** -0.5)).astype(np.float32)
            for k, s in shapes.items()}


def run_layer(layer: dict[str, np.ndarray], steps: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States after each byte. ``steps`` is (time, windows); the result (time, windows, hidden)."""
    hidden = layer["state_back"].shape[0]
    state = np.zeros((steps.shape[1], hidden), np.float32)
    out = np.empty((*steps.shape, hidden), np.float32)
    for t, at in enumerate(steps):
        gates = layer["gate_in"].take(at, axis=0)
        gates += state @ layer["gate_back"]
        sigmoid(gates)
        keep, use = gates[:, :hidden], gates[:, hidden:]
        back = state @ layer["state_back"]
        new = use * back
        new += layer["state_in"].take(at, axis=0)
        np.tanh(new, out=new)
        if trace is not None:
            trace.append((state, gates, back, new))
        np.subtract(state, new, out=out[t])
        out[t] *= keep
        out[t] += new
        state = out[t]
    return out


def layer_gradients(layer: dict[str, np.ndarray], steps: np.ndarray, trace: list, d_out: np.ndarray) -> dict:
    """Gradients of one direction from those of its states, back through time."""
    hidden = layer["state_back"].shape[0]
    grads = {k: np.zeros_like(v) for k, v in layer.items()}
    d_gates, d_new = np.empty((*steps.shape, 2 * hidden), np.float32), np.empty((*steps.shape, hidden), np.float32)
    d_state = np.zeros_like(d_out[0])
    for t in range(len(steps) - 1, -1, -1):
        state, gates, back, new = trace[t]
        keep, use = gates[:, :hidden], gates[:, hidden:]
        d_state = d_state + d_out[t]
        d_new[t] = d_state * (1 - keep) * (1 - new * new)
        d_gates[t, :, :hidden] = d_state * (state - new)
        d_gates[t, :, hidden:] = d_new[t] * back
        d_gates[t] *= gates * (1 - gates)
        d_back = d_new[t] * use
        grads["state_back"] += state.T @ d_back
        grads["gate_back"] += state.T @ d_gates[t]
        d_state = d_state * keep + d_back @ layer["state_back"].T + d_gates[t] @ layer["gate_back"].T
    seen = np.zeros((steps.size, 256), np.float32)
    seen[np.arange(steps.size), steps.ravel()] = 1
    grads["gate_in"] = seen.T @ d_gates.reshape(steps.size, -1)
    grads["state_in"] = seen.T @ d_new.reshape(steps.size, -1)
    return grads


def position_probabilities(model: dict, steps: np.ndarray) -> np.ndarray:
    """(time, windows, languages) for bytes given as (time, windows)."""
    hidden = model["forward"]["state_back"].shape[0]
    out = run_layer(model["forward"], steps) @ model["head"]["weight"][:hidden]
    out += run_layer(model["backward"], steps[::-1])[::-1] @ model["head"]["weight"][hidden:]
    out += model["head"]["bias"]
    out -= out.max(axis=2, keepdims=True)
    np.exp(out, out=out)
    out /= out.sum(axis=2, keepdims=True)
    return out


def train(texts: list[bytes], labels: np.ndarray, classes: int, hidden: int = HIDDEN, rounds: int = 260,
          length: int = 40, batch: int = 192, rate: float = 0.02, seed: int = 7) -> dict:
    """Fit the network to texts of at least one byte, each position labelled as its text."""
    rng = np.random.default_rng(seed)
    head = {"weight": np.zeros((2 * hidden, classes), np.float32), "bias": np.zeros(classes, np.float32)}
    model = {"forward": new_layer(rng, hidden), "backward": new_layer(rng, hidden), "head": head}
    moments = {(p, k): (np.zeros_like(v), np.zeros_like(v)) for p, part in model.items() for k, v in part.items()}
    by_class = [np.flatnonzero(labels == c) for c in range(classes)]
    for step in range(1, rounds + 1):
        picked = np.array([rng.choice(by_class[c]) for c in rng.integers(0, classes, batch)])
        windows = []
        for i in picked:
            start = rng.integers(0, max(1, len(texts[i]) - length + 1))
            windows.append(np.frombuffer(texts[i][start:start + length].ljust(length), np.uint8))
        steps = np.stack(windows, axis=1)
        ahead, behind = [], []
        states = np.concatenate([run_layer(model["forward"], steps, ahead),
                                 run_layer(model["backward"], steps[::-1], behind)[::-1]], axis=2)
        scores = states @ head["weight"] + head["bias"]
        scores = np.exp(scores - scores.max(axis=2, keepdims=True))
        error = scores / scores.sum(axis=2, keepdims=True)
        error[:, np.arange(batch), labels[picked]] -= 1
        error /= steps.size
        d_states = error @ head["weight"].T
        grads = {"forward": layer_gradients(model["forward"], steps, ahead, d_states[:, :, :hidden]),
                 "backward": layer_gradients(model["backward"], steps[::-1], behind, d_states[::-1, :, hidden:]),
                 "head": {"weight": states.reshape(steps.size, -1).T @ error.reshape(steps.size, -1),
                          "bias": error.sum(axis=(0, 1))}}
        for (part, name), (mean, square) in moments.items():
            g = grads[part][name]
            mean += 0.1 * (g - mean)
            square += 0.01 * (g * g - square)
            model[part][name] -= rate * (1 - step / (rounds + 1)) * (mean / (1 - 0.9 ** step)) / (
                np.sqrt(square / (1 - 0.99 ** step)) + 1e-7)
    return model


def document_probabilities(model: dict, texts: list[bytes]) -> np.ndarray:
    """(texts, languages): means over all bytes of each text, which must not be empty."""
    sizes = np.array([len(t) for t in texts])
    counts = -(-sizes // WINDOW)
    padded = np.frombuffer(b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts)), np.uint8).reshape(-1, WINDOW)
    owner = np.repeat(np.arange(len(texts)), counts)
    used = np.full(len(padded), WINDOW)
    used[np.cumsum(counts) - 1] = sizes - (counts - 1) * WINDOW
    sums = np.zeros((len(texts), len(model["head"]["bias"])))
    for start in range(0, len(padded), ROWS):
        part = slice(start, start + ROWS)
        found = position_probabilities(model, np.ascontiguousarray(padded[part].T))
        found *= (np.arange(WINDOW)[:, None] < used[part])[:, :, None]
        np.add.at(sums, owner[part], found.sum(axis=0))
    return sums / sizes[:, None]


def labelled_sample(labelled: DataFrame, per_language: int, pieces: int = 4, chars: int = 200) -> tuple[list, list]:
    """About ``per_language`` texts of each language, chosen by a hash of the row's id, as
    short pieces from random places, so that what reaches the driver is bounded."""
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return [], []
    share = F.create_map(*(F.lit(x) for k, n in counts.items() for x in (k, min(1.0, per_language / n))))
    draw = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.lit(1_000_003)) / 1_000_003
    start = lambda i: (draw(i) * F.greatest(F.length("text") - chars, F.lit(0))).cast("int") + 1
    rows = labelled.filter(draw(-1) < share[F.col("lang")]).select(
        "lang", F.array(*(F.substring("text", start(i), F.lit(chars)) for i in range(pieces))).alias("parts")).collect()
    pairs = sorted((r["lang"], p) for r in rows for p in r["parts"] if p)
    return [p for _, p in pairs], [lang for lang, _ in pairs]


def fit_languages(labelled: DataFrame, per_language: int = 300, **options) -> dict | None:
    """Train on rows of (doc_id, text, lang). At most about ``per_language`` texts of each
    language are used. Null texts and languages are left out; None if nothing remains."""
    texts, langs = labelled_sample(labelled.filter("text IS NOT NULL AND text <> '' AND lang IS NOT NULL"), per_language)
    if not texts:
        return None
    names = sorted(set(langs))
    labels = np.array([names.index(x) for x in langs])
    return train([t.encode("utf-8") for t in texts], labels, len(names), **options) | {"languages": names}


def identify_languages(docs: DataFrame, model: dict | None, keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to ``keep`` (default ``doc_id``) for every row.

    Only ``text`` is read for the prediction, all of it. The score is the mean probability
    of the predicted language. Texts that are null or without a letter are ``und`` with
    score 0, as is every text when there is no model.
    """
    keep = keep or ["doc_id"]
    fields = [docs.schema[c] for c in keep]
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def make():
        net = shared.value

        def work(batch: pa.RecordBatch) -> dict:
            texts = batch.column(len(keep)).to_pylist()
            known = [i for i, t in enumerate(texts) if net and t and any(map(str.isalpha, t))]
            names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
            if known:
                found = document_probabilities(net, [texts[i].encode("utf-8") for i in known])
                for i, best, row in zip(known, found.argmax(axis=1), found):
                    names[i], scores[i] = net["languages"][best], min(1.0, float(row[best]))
            return {**{c: batch.column(i) for i, c in enumerate(keep)}, "lang_pred": names, "score": scores}
        return work

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)
    return map_slices(docs.select(*keep, F.col("text").alias("_text")),
                      f"{schema}, lang_pred string, score double", make)


def document_languages(docs: DataFrame) -> DataFrame:
    """Predicted language of every document, learned from the rows that are not held out."""
    model = fit_languages(docs.filter(~held_out("doc_id")))
    return identify_languages(docs, model).select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")


def document_languages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return document_languages(read_table(spark, data_dir, "documents"))
