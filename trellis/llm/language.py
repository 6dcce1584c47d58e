"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are read as UTF-8 bytes in windows of `WINDOW`. One recurrent layer reads
each window forwards, another backwards; together they give a language
probability at every byte, and the probabilities of a text's letters are averaged
over all its windows. Training is backpropagation through time in numpy over a
bounded sample of labelled texts; prediction runs in Arrow batches inside tasks.

NULL texts and texts without a letter are `und` with score 0. Every row gives one
row. With no labelled text every prediction is `und`.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN = "und"
WINDOW = 64
UNITS = 6
#: Training sample: texts per language and windows per text, at most.
TEXTS_PER_LANGUAGE = 400
WINDOWS_PER_TEXT = 6
STEPS = 300
BATCH = 256
RATE = 0.01
#: Windows that a task runs through the network at a time.
BLOCK = 1024


def _letters(codes: np.ndarray) -> np.ndarray:
    """Bytes that belong to a letter: a-z, A-Z and all of a longer UTF-8 sequence."""
    return (codes >= 128) | ((codes | 32) - np.uint8(97) < 26)


def _squash(x: np.ndarray) -> np.ndarray:
    """x / (1 + |x|): the shape of a hyperbolic tangent from plain arithmetic."""
    below = np.abs(x)
    below += 1
    return x / below


def _squash_slope(y: np.ndarray) -> np.ndarray:
    return (1 - np.abs(y)) ** 2


def _gate(x: np.ndarray) -> np.ndarray:
    """A gate between 0 and 1."""
    y = _squash(x)
    y += 1
    y *= 0.5
    return y


def _gate_slope(y: np.ndarray) -> np.ndarray:
    return 0.5 * _squash_slope(2 * y - 1)


@dataclass
class Network:
    """Weights: input rows per byte, recurrent weights and biases per direction, and the output layer."""

    languages: list[str]
    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, languages: list[str]) -> Network:
        r = np.random.default_rng(5)
        w = {}
        for way in "fb":
            w[f"in_{way}"] = r.normal(0, 0.3, (256, 3 * UNITS))
            w[f"re_{way}"] = r.normal(0, 0.3, (UNITS, 3 * UNITS))
        w["out"] = r.normal(0, 0.3, (2 * UNITS, len(languages)))
        w["bias"] = np.zeros(len(languages))
        return cls(languages, {k: v.astype(np.float32) for k, v in w.items()})

    def _run(self, codes: np.ndarray, way: str, trace: list | None = None) -> np.ndarray:
        """States (steps, units, windows) of one direction; `trace` receives what training needs."""
        inputs, recurrent = np.ascontiguousarray(self.weights[f"in_{way}"].T), np.ascontiguousarray(self.weights[f"re_{way}"].T)
        steps, two = codes.shape[1], 2 * UNITS
        columns = np.ascontiguousarray(codes.T)
        state = np.zeros((UNITS, len(codes)), inputs.dtype)
        states = np.empty((steps, *state.shape), inputs.dtype)
        for t in range(steps) if way == "f" else range(steps - 1, -1, -1):
            x, h = inputs.take(columns[t], axis=1), recurrent @ state
            gates = _gate(x[:two] + h[:two])
            update, reset = gates[:UNITS], gates[UNITS:]
            fresh = _squash(x[two:] + reset * h[two:])
            new = fresh - state
            new *= update
            new += state
            if trace is not None:
                trace.append((t, state, h[two:], update, reset, fresh))
            state = states[t] = new
        return states

    def probabilities(self, codes: np.ndarray, traces: dict | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Language probabilities at every byte, (steps, languages, windows), and the states they come from."""
        both = np.concatenate([self._run(codes, way, None if traces is None else traces.setdefault(way, [])) for way in "fb"], axis=1)
        scores = self.weights["out"].T @ both + self.weights["bias"][:, None]
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True)
        return scores, both

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy over all letters, back through time."""
        traces: dict = {}
        wrong, both = self.probabilities(codes, traces)
        wrong[:, labels, np.arange(len(labels))] -= 1
        mask = _letters(codes).T[:, None, :]
        wrong = wrong * (mask / max(1, mask.sum())).astype(wrong.dtype)
        grads = {"out": (both @ wrong.transpose(0, 2, 1)).sum(axis=0), "bias": wrong.sum(axis=(0, 2))}
        back = self.weights["out"] @ wrong
        for way, own in (("f", back[:, :UNITS]), ("b", back[:, UNITS:])):
            recurrent = self.weights[f"re_{way}"]
            into_x, g_re = [], np.zeros_like(recurrent)
            carried = np.zeros((UNITS, len(codes)), wrong.dtype)
            for t, state, h_fresh, update, reset, fresh in reversed(traces[way]):
                g = carried + own[t]
                g_fresh = g * update * _squash_slope(fresh)
                g_gates = np.concatenate([g * (fresh - state), g_fresh * h_fresh]) * _gate_slope(np.concatenate([update, reset]))
                into_h = np.concatenate([g_gates, g_fresh * reset])
                into_x.append((codes[:, t], np.concatenate([g_gates, g_fresh]).T))
                g_re += state @ into_h.T
                carried = g * (1 - update) + recurrent @ into_h
            # Sum the rows of each byte value with one product.
            seen = np.concatenate([c for c, _ in into_x])
            order = np.argsort(seen, kind="stable")
            values, begins = np.unique(seen[order], return_index=True)
            g_in = np.zeros_like(self.weights[f"in_{way}"])
            g_in[values] = np.add.reduceat(np.concatenate([x for _, x in into_x])[order], begins, axis=0)
            grads[f"in_{way}"], grads[f"re_{way}"] = g_in, g_re
        return grads


def fit(codes: np.ndarray, labels: np.ndarray, languages: list[str]) -> Network:
    """Train on byte windows with Adam steps over random batches, languages equally often."""
    net, random = Network.fresh(languages), np.random.default_rng(6)
    first = {k: np.zeros_like(v) for k, v in net.weights.items()}
    second = {k: np.zeros_like(v) for k, v in net.weights.items()}
    by_language = [np.flatnonzero(labels == i) for i in range(len(languages))]
    for step in range(1, STEPS + 1):
        chosen = np.array([random.choice(by_language[i]) for i in random.integers(len(languages), size=BATCH)])
        rate = RATE * (1 - step / (STEPS + 1)) ** 0.5
        for k, g in net.gradients(codes[chosen], labels[chosen]).items():
            first[k] += 0.1 * (g - first[k])
            second[k] += 0.01 * (g * g - second[k])
            net.weights[k] -= (rate * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return net


def sample_windows(labelled: DataFrame) -> DataFrame:
    """(lang, bytes) windows spread over a sample of the labelled texts, picked by a hash of the text."""
    rows = labelled.select("lang", "text").where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    # A share of each language slightly above what is needed, then the exact number.
    shares = rows.groupBy("lang").agg((F.lit(4.0 * TEXTS_PER_LANGUAGE) / F.count("*")).alias("share"))
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    near = rows.join(F.broadcast(shares), "lang").where(chance < F.col("share"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("text"), "text"))
    chosen = near.withColumn("turn", turn).where(F.col("turn") <= TEXTS_PER_LANGUAGE)
    start = F.col("k") * F.length("text") / WINDOWS_PER_TEXT + 1
    return chosen.select("lang", "text", F.explode(F.sequence(F.lit(0), F.lit(WINDOWS_PER_TEXT - 1))).alias("k")).select(
        "lang", F.encode(F.substring("text", start.cast("int"), F.lit(WINDOW)), "UTF-8").alias("bytes")
    )


def train(labelled: DataFrame) -> Network | None:
    """A network for the languages in `lang`, or None without labelled texts."""
    rows = sorted((r.lang, bytes(r.bytes)) for r in sample_windows(labelled).collect())
    if not rows:
        return None
    languages = sorted({lang for lang, _ in rows})
    codes = np.frombuffer(b"".join(b[:WINDOW].ljust(WINDOW) for _, b in rows), np.uint8).reshape(-1, WINDOW)
    return fit(codes, np.array([languages.index(lang) for lang, _ in rows]), languages)


def classify(texts: list[bytes], net: Network) -> np.ndarray:
    """Mean letter probabilities of each text, (texts, languages)."""
    counts = np.array([-(-len(t) // WINDOW) for t in texts])
    codes = np.frombuffer(b"".join(t.ljust(n * WINDOW) for t, n in zip(texts, counts.tolist())), np.uint8).reshape(-1, WINDOW)
    sums, letters = np.zeros((len(codes), len(net.languages))), np.zeros(len(codes))
    for a in range(0, len(codes), BLOCK):
        part = codes[a : a + BLOCK]
        mask = _letters(part)
        found, _ = net.probabilities(part)
        sums[a : a + BLOCK] = np.einsum("tkb,bt->bk", found, mask.astype(np.float32))
        letters[a : a + BLOCK] = mask.sum(axis=1)
    owner = np.repeat(np.arange(len(texts)), counts)
    total = np.zeros((len(texts), len(net.languages)))
    np.add.at(total, owner, sums)
    return total / np.maximum(1, np.bincount(owner, letters, len(texts)))[:, None]


def predict(docs: DataFrame, net: Network | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The `keep` columns, `lang_pred` and `score`, the probability of that language."""
    read = docs.select(F.struct(*keep).alias("row"), F.when(F.col("text").rlike(r"\p{L}"), F.col("text")).alias("text"))
    if net is None:
        return read.select("row.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    def label(batches):
        for batch in batches:
            names, scores = [UNKNOWN] * batch.num_rows, [0.0] * batch.num_rows
            texts = [(i, t.as_buffer().to_pybytes()) for i, t in enumerate(batch.column("text")) if t.is_valid]
            start = 0
            while start < len(texts):
                # A few megabytes of text at a time, whatever the batch holds.
                end, held = start, 0
                while end < len(texts) and (held < 1 << 22 or end == start):
                    held += len(texts[end][1])
                    end += 1
                found = classify([t for _, t in texts[start:end]], net)
                for (i, _), own in zip(texts[start:end], found):
                    best = int(own.argmax())
                    names[i], scores[i] = net.languages[best], float(min(1.0, own[best]))
                start = end
            yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(names), pa.array(scores)], ["row", "lang_pred", "score"])

    kind = read.schema["row"].dataType.simpleString()
    return read.mapInArrow(label, f"row {kind}, lang_pred string, score double").select("row.*", "lang_pred", "score")
