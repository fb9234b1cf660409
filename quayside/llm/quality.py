"""Score text quality by attention-based multiple-instance learning.

Only whole documents have labels, but what makes one good or bad can sit in a
few passages. Every passage is encoded; gated attention learns from the
documents' labels how much each passage counts; the weighted sum of the
passages' encodings is what gets scored.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

# The model is fitted on at most this many labelled documents.
TRAINING_DOCUMENTS = 4000
PASSAGE_BYTES = 1000
CHARACTERS = 97
ENCODED, ATTENTION = 24, 12
ROUNDS, BATCH, RATE, DECAY = 40, 200, 0.01, 1e-4


def passage_features(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Features of every passage of the whole texts, and each text's number of
    passages (at least one). They are the shares of the printable characters,
    of line ends and of all others, and how often words repeat or are long."""
    passages, counts = [], []
    for text in texts:
        text = text or b""
        cut = [text[i:i + PASSAGE_BYTES] for i in range(0, len(text), PASSAGE_BYTES)] or [b""]
        passages += cut
        counts.append(len(cut))
    sizes = np.fromiter(map(len, passages), np.int64, len(passages))
    code = np.full(256, 96)
    code[32:127], code[10] = np.arange(95), 95
    kinds = code[np.frombuffer(b"".join(passages), np.uint8)] + np.repeat(np.arange(len(passages)) * CHARACTERS, sizes)
    shares = np.bincount(kinds, minlength=len(passages) * CHARACTERS).reshape(-1, CHARACTERS)
    shares = np.sqrt(shares / np.maximum(sizes, 1)[:, None])
    words = [p.split() for p in passages]
    total = np.fromiter(map(len, words), np.int64, len(words))
    distinct = np.fromiter((len(set(w)) for w in words), np.int64, len(words))
    full = np.maximum(total, 1)
    rest = np.stack([distinct / full, np.sqrt(sizes / full) / 4, np.log1p(total) / 5], axis=1)
    return np.concatenate([shares, rest], axis=1), np.array(counts, np.int64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class QualityModel:
    """Passage encoder, gated attention and document classifier."""
    weights: dict[str, np.ndarray]

    def _forward(self, features: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(counts) - counts
        owner = np.repeat(np.arange(len(counts)), counts)
        h = np.tanh((features - w["mean"]) / w["spread"] @ w["encode"] + w["shift"])
        t, g = np.tanh(h @ w["signal"]), _sigmoid(h @ w["gate"])
        raw = t * g @ w["attend"]
        weight = np.exp(raw - np.maximum.reduceat(raw, first)[owner])
        weight /= np.add.reduceat(weight, first)[owner]
        z = np.add.reduceat(h * weight[:, None], first)
        return {"owner": owner, "first": first, "h": h, "t": t, "g": g, "weight": weight, "z": z,
                "score": _sigmoid(z @ w["classify"] + w["bias"])}

    def score(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        return self._forward(features, counts)["score"]

    def gradients(self, features: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean log loss, for each weight that is learned."""
        w, f = self.weights, self._forward(features, counts)
        owner, h, t, g, weight = (f[k] for k in ("owner", "h", "t", "g", "weight"))
        error = (f["score"] - labels) / len(labels)
        dz = error[:, None] * w["classify"]
        along = (h * dz[owner]).sum(axis=1)
        draw = weight * (along - np.add.reduceat(weight * along, f["first"])[owner])
        dt = draw[:, None] * w["attend"] * g * (1 - t ** 2)
        dg = draw[:, None] * w["attend"] * t * g * (1 - g)
        dh = (weight[:, None] * dz[owner] + dt @ w["signal"].T + dg @ w["gate"].T) * (1 - h ** 2)
        return {"encode": ((features - w["mean"]) / w["spread"]).T @ dh, "shift": dh.sum(axis=0),
                "signal": h.T @ dt, "gate": h.T @ dg, "attend": (t * g).T @ draw,
                "classify": f["z"].T @ error, "bias": error.sum()}


def fit(features: list[np.ndarray], labels: np.ndarray) -> QualityModel:
    """A model from each document's passage features and its label, by Adam."""
    draw, every = np.random.default_rng(0), np.concatenate(features)
    width = every.shape[1]
    start = {"encode": (width, ENCODED), "signal": (ENCODED, ATTENTION), "gate": (ENCODED, ATTENTION),
             "attend": (ATTENTION,), "classify": (ENCODED,)}
    model = QualityModel({k: draw.normal(0, shape[0] ** -0.5, shape) for k, shape in start.items()} | {
        "shift": np.zeros(ENCODED), "bias": np.zeros(()), "mean": every.mean(axis=0),
        "spread": every.std(axis=0) + 0.02})
    slow, square, step = {}, {}, 0
    for _ in range(ROUNDS):
        order = draw.permutation(len(labels))
        for lo in range(0, len(order), BATCH):
            chosen, step = order[lo:lo + BATCH], step + 1
            counts = np.array([len(features[i]) for i in chosen])
            for k, d in model.gradients(np.concatenate([features[i] for i in chosen]), counts, labels[chosen]).items():
                d = d + DECAY * model.weights[k]
                slow[k] = 0.9 * slow.get(k, 0) + 0.1 * d
                square[k] = 0.999 * square.get(k, 0) + 0.001 * d ** 2
                model.weights[k] = model.weights[k] - RATE * (slow[k] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality") -> QualityModel | None:
    """A model from labelled documents (1 good, 0 bad), at most
    TRAINING_DOCUMENTS of them, chosen by a hash of the id. Rows with a null id
    or label teach nothing; without any labelled document there is no model."""
    sample = (labels.select(F.col(id_column).alias("id"), F.col(label_column).cast("double").alias("label"))
              .where("id is not null and label is not null").orderBy(F.xxhash64("id"), "id", "label")
              .limit(TRAINING_DOCUMENTS))

    def features(batches):
        for batch in batches:
            rows, counts = passage_features(batch.column("text").cast(pa.binary()).to_pylist())
            parts = np.split(rows.astype(np.float32), np.cumsum(counts)[:-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("label"), pa.array([p.tobytes() for p in parts], pa.binary())],
                ["id", "label", "features"])

    kind = docs.schema[id_column].dataType.simpleString()
    # The sample's size has a fixed bound, so it can go to every task.
    rows = (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
            .join(F.broadcast(sample), "id").select("id", "label", "text")
            .mapInArrow(features, f"id {kind}, label double, features binary").orderBy("id", "label").collect())
    if not rows:
        return None
    width = CHARACTERS + 3
    return fit([np.frombuffer(r["features"], np.float32).reshape(-1, width).astype(float) for r in rows],
               np.array([r["label"] for r in rows]))


def quality_score(text: Column, model: QualityModel | None) -> Column:
    """The probability that a text is good, from 0 to 1. A null text counts as
    an empty one. Without a model every score is 0.5."""
    def scores(texts: pd.Series) -> pd.Series:
        if model is None:
            return pd.Series(np.full(len(texts), 0.5))
        parts = []
        for lo in range(0, len(texts), 500):
            raw = [t.encode() if t else b"" for t in texts[lo:lo + 500]]
            parts.append(model.score(*passage_features(raw)))
        return pd.Series(np.concatenate(parts) if parts else np.zeros(0))
    return F.pandas_udf(scores, "double")(text)


def score_quality(docs: DataFrame, model: QualityModel | None, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """One row per document: its id and ``score``. Only the id and the text
    are read. Repeated rows give repeated rows."""
    return docs.select(F.col(id_column), quality_score(F.col(text_column), model).alias("score"))
