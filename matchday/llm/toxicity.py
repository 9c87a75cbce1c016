"""Toxicity from confirmed examples and unlabelled text.

Only some toxic documents are confirmed as such, and nothing is known of the
rest. A linear model over words and their beginnings is trained by the non-negative
positive-unlabelled risk: unlabelled text counts as clean, minus the share of
it that the class prior says is toxic, and where that difference turns negative
the step goes back instead of on.

Every text of the corpus serves as unlabelled text. Its words are counted across the
cluster, and each slice of it trains weights of its own; their mean, by the number of
texts, is the model. So neither the driver nor a task holds more than one slice.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.labelled import TRAINING_BYTES, sampled
from matchday.llm.ragged import text_slices
from matchday.llm.text_features import distinct_words, hashed, row_bounds

#: Bits of the table of weights.
BITS = 18
#: Bytes of a word's beginning that make a feature each; the whole word makes one more.
BEGINNINGS = (4, 5, 6)
#: Unlabelled texts that weights are trained on together.
SLICE_TEXTS = 8000
SLICE_BYTES = 4_000_000
_MULTIPLIERS = [0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93]


def word_beginnings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Features of each text's distinct words, one row a word, and the offsets between texts."""
    words = distinct_words(texts)
    keys = [(words.head & np.uint64((1 << 8 * size) - 1)) ^ np.uint64(size * 0x1E8FEB86659FD93) for size in BEGINNINGS]
    return np.column_stack([hashed(key, BITS) for key in [*keys, words.word]]), row_bounds(words.row, len(texts))


@dataclass
class ToxicityModel:
    """Weights of word beginnings; a text's strength is the damped sum over its distinct words."""

    weights: np.ndarray
    bias: float

    def strength(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log-odds of toxicity of each text."""
        each = self.weights[features].sum(axis=1)
        sums = np.concatenate([[0.0], np.cumsum(each, dtype=np.float64)])
        return self.bias + sums[bounds[1:]] - sums[bounds[:-1]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -60, 60)))


def texts_with(texts: list[np.ndarray]) -> np.ndarray:
    """In how many texts each feature occurs."""
    return np.bincount(np.concatenate([np.unique(t) for t in texts]), minlength=1 << BITS)


def without_copies(texts: list[np.ndarray], usual: np.ndarray) -> list[np.ndarray]:
    """One of each group of near copies, so that a text copied a hundred times teaches its words once.

    Copies share the smallest hash of their unusual words (those in under 1 % of
    texts by ``usual``) under one of four hash functions.
    """
    seen: set[tuple[int, int]] = set()
    kept = []
    for text in texts:
        words = text[:, -1]
        unusual = words[usual[words] < 0.01].astype(np.uint64)
        marks = {(i, int(((unusual + np.uint64(1)) * np.uint64(m) >> np.uint64(20)).min())) for i, m in enumerate(_MULTIPLIERS)} if len(unusual) else set()
        if not marks & seen:
            kept.append(text)
        seen |= marks
    return kept


def telling_features(toxic: list[np.ndarray], usual: np.ndarray, most: int = 1000) -> np.ndarray:
    """The ``most`` features whose greater share among toxic than among all texts (``usual``) is least like chance.

    They are ranked by the likelihood ratio of the two shares. All others keep the
    weight 0, so the many harmless words of a long text add nothing.
    """
    share = np.clip(texts_with(toxic) / len(toxic), 1e-9, 1 - 1e-9)
    ratio = 2 * len(toxic) * (share * np.log(share / usual) + (1 - share) * np.log((1 - share) / (1 - usual)))
    ratio[(share < 2 * usual) | (ratio < 15)] = 0
    best = np.argsort(-ratio, kind="stable")[:most]
    return best[ratio[best] > 0]


def chosen_counts(texts: list[np.ndarray], chosen: np.ndarray) -> np.ndarray:
    """How many words of each text have each chosen feature, and a 1 for the bias."""
    place = np.full(1 << BITS, len(chosen))
    place[chosen] = np.arange(len(chosen))
    table = np.ones((len(texts), len(chosen) + 1), np.float32)
    for row, text in enumerate(texts):
        table[row, :-1] = np.bincount(place[text].ravel(), minlength=len(chosen) + 1)[:-1]
    return table


def risk(strong: np.ndarray, rest: np.ndarray, prior: float) -> tuple[float, float]:
    """The two parts of the risk at the log-odds of toxic and of unlabelled texts.

    The first is the cost of toxic texts taken for clean. The second is what unlabelled
    texts cost as clean ones, less what the toxic ones among them would; on few texts it
    can fall below 0, which no true risk does.
    """
    return prior * float(np.logaddexp(0, -strong).mean()), float(np.logaddexp(0, rest).mean() - prior * np.logaddexp(0, strong).mean())


def risk_step(weights: np.ndarray, toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> np.ndarray:
    """The gradient of the whole risk, or away from its second part alone where that is negative."""
    strong, rest = toxic @ weights, unlabelled @ weights
    taken = sigmoid(strong)
    false_alarms = unlabelled.T @ sigmoid(rest) / len(unlabelled) - prior * (toxic.T @ taken) / len(toxic)
    if risk(strong, rest, prior)[1] < 0:
        return -false_alarms
    return prior * (toxic.T @ (taken - 1)) / len(toxic) + false_alarms


def fit_non_negative(toxic: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 400, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights that minimise the non-negative risk with the logistic loss, found by Adam.

    Each text is a row of ``chosen_counts``, and ``prior`` is the share of toxic
    texts among the unlabelled ones.
    """
    weights = np.zeros(toxic.shape[1], np.float32)
    weights[-1] = np.log(prior / (1 - prior))
    moment, spread = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, steps + 1):
        gradient = risk_step(weights, toxic, unlabelled, prior)
        gradient[:-1] += decay * weights[:-1]
        moment += 0.1 * (gradient - moment)
        spread += 0.01 * (gradient**2 - spread)
        weights -= rate * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
    return weights


def shares_of_texts(docs: DataFrame, text_col: str) -> np.ndarray:
    """In what share of all texts each feature occurs, a little above 0 and below 1.

    Each task sends one count a feature, so the table has at most 2 ** ``BITS`` rows.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, found, last = 0, np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                features, bounds = word_beginnings(part.column(text_col))
                for start, end in itertools.pairwise(bounds):
                    text = features[start:end].ravel()
                    place = np.arange(len(text))
                    last[text] = place
                    found[text[last[text] == place]] += 1  # each feature once, where it stands last
                texts += part.num_rows
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(found[used], texts))], ["feature", "n"])

    counts = docs.select(text_col).mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    feature, n = (counts[c].to_numpy() for c in ("feature", "n"))
    usual = np.ones(1 << BITS)
    usual[feature[feature >= 0]] += n[feature >= 0]
    return usual / (n[feature < 0].sum() + 2)


def toxic_examples(docs: DataFrame, confirmed: DataFrame, most: int, id_col: str, text_col: str) -> list[np.ndarray]:
    """Feature rows of at most ``most`` confirmed toxic texts, made where the texts are and in a fixed order."""
    ids = docs.select(id_col).distinct()
    chosen = sampled(confirmed.select(id_col).dropna().distinct().join(ids, id_col, "left_semi"), id_col, most)
    rows = docs.select(id_col, text_col).join(F.broadcast(chosen), id_col).select(F.col(text_col).alias("text"), F.xxhash64(id_col, text_col).alias("place"))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text", TRAINING_BYTES):
                found, bounds = word_beginnings(part.column("text"))
                lists = pa.ListArray.from_arrays(pa.array(bounds * found.shape[1], pa.int32()), pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([part.column("place"), lists], ["place", "features"])

    found = rows.mapInArrow(features, "place long, features array<int>").toArrow().sort_by("place")
    return [text.values.to_numpy().reshape(-1, len(BEGINNINGS) + 1) for text in found["features"]]


def train_toxicity(docs: DataFrame, confirmed: DataFrame, prior: float, most: int = 8000, id_col: str = "doc_id", text_col: str = "text") -> ToxicityModel:
    """Train from the texts of ``confirmed`` toxic ids and, as unlabelled ones, all texts of ``docs``.

    At most ``most`` confirmed texts are used, chosen by a hash of their ids. Without
    any, every text gets the ``prior``, which is the share of toxic texts in ``docs``.
    """
    model = ToxicityModel(np.zeros(1 << BITS), float(np.log(prior / (1 - prior))))
    toxic = toxic_examples(docs, confirmed, most, id_col, text_col)
    if not toxic:
        return model
    usual = shares_of_texts(docs, text_col)
    # Copies stand among all texts as well, so only the choice of features leaves them out.
    chosen = telling_features(without_copies(toxic, usual), usual)
    shared = docs.sparkSession.sparkContext.broadcast((chosen, chosen_counts(toxic, chosen)))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen, known = shared.value
        waiting: list[np.ndarray] = []

        def trained() -> pa.RecordBatch:
            weights = fit_non_negative(known, np.concatenate(waiting), prior).astype(float)
            texts = sum(map(len, waiting))
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(np.arange(len(weights))), pa.array(weights * texts), pa.array([texts] * len(weights))], ["place", "weight", "texts"])

        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                features, bounds = word_beginnings(part.column(text_col))
                waiting.append(chosen_counts([features[i:j] for i, j in itertools.pairwise(bounds)], chosen))
                if sum(map(len, waiting)) >= SLICE_TEXTS:
                    yield trained()
        if waiting:
            yield trained()

    slices = docs.select(text_col).mapInArrow(fit, "place long, weight double, texts long")
    mean = slices.groupBy("place").agg((F.sum("weight") / F.sum("texts")).alias("weight")).toArrow().sort_by("place")["weight"].to_numpy()
    model.weights[chosen], model.bias = mean[:-1], float(mean[-1])
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is toxic, from 0 to 1.

    A null or empty text scores as one without any telling word. All rows and
    columns are kept; a column named ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                odds = sigmoid(shared.value.strength(*word_beginnings(part.column(text_col))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(odds)], schema.names)

    return docs.mapInArrow(score, schema)
