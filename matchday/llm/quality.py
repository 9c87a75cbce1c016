"""Text quality by a factorisation machine.

A text's inputs are its words (hashed), bands of statistics about its structure
and bands of metadata columns. Besides a weight, each input has a short vector,
and the product of two vectors says how the two inputs act together. The sum
over all pairs equals half of (square of the sum - sum of the squares) in each
dimension, so scoring takes time linear in the number of inputs.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from matchday.llm.labelled import TRAINING_BYTES, sampled
from matchday.llm.ragged import run_starts, text_slices
from matchday.llm.text_features import distinct_words, hashed, row_bounds, structure

#: Bits of the table of words, dimensions of an input's vector, and bands of each statistic.
BITS, RANK, BANDS = 16, 4, 24
SLICE_BYTES = 4_000_000


@dataclass
class Inputs:
    """Inputs of a number of texts: places in the table, values, and offsets between texts."""

    place: np.ndarray
    value: np.ndarray
    bounds: np.ndarray

    def rows(self, chosen: np.ndarray) -> Inputs:
        lengths = np.diff(self.bounds)[chosen]
        bounds = np.concatenate([[0], np.cumsum(lengths)])
        at = np.repeat(self.bounds[:-1][chosen] - bounds[:-1], lengths) + np.arange(bounds[-1])
        return Inputs(self.place[at], self.value[at], bounds)


@dataclass
class QualityModel:
    """A factorisation machine and the band edges of its statistics."""

    edges: np.ndarray  #: one row a statistic, ascending
    metadata: tuple[str, ...]
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def inputs(self, texts: pa.Array, metadata: np.ndarray) -> Inputs:
        """Inputs of whole texts; each text has one band of each statistic, so none is without inputs."""
        return banded(*measured(texts, metadata), self.edges)

    def odds(self, inputs: Inputs) -> np.ndarray:
        """Log-odds that each text is good."""
        return self.parts(inputs)[0]

    def parts(self, inputs: Inputs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log-odds, each text's sum of vectors, and the vectors times their values."""
        starts = inputs.bounds[:-1]
        scaled = self.vectors[inputs.place] * inputs.value[:, None]
        sums = np.add.reduceat(scaled, starts)
        squares = np.add.reduceat(scaled**2, starts)
        linear = np.add.reduceat(self.weights[inputs.place] * inputs.value, starts)
        return self.bias + linear + 0.5 * (sums**2 - squares).sum(axis=1), sums, scaled


def measured(texts: pa.Array, metadata: np.ndarray) -> tuple[Inputs, np.ndarray]:
    """The hashed words of each text, scaled to length 1, and its statistics with the metadata."""
    words = distinct_words(texts)
    size = np.sqrt(np.bincount(words.row, words.count.astype(float) ** 2, len(texts)))
    inputs = Inputs(hashed(words.word, BITS), words.count / size[words.row], row_bounds(words.row, len(texts)))
    return inputs, np.column_stack([structure(texts, words), metadata])


def banded(words: Inputs, statistics: np.ndarray, edges: np.ndarray) -> Inputs:
    """Add to the words of each text the band that each of its statistics lies in (missing: a band of its own)."""
    rows, width = statistics.shape
    bands = np.column_stack([np.searchsorted(edge, column, "right") for edge, column in zip(edges, statistics.T, strict=True)])
    bands[np.isnan(statistics)] = BANDS
    places = (1 << BITS) + np.arange(width) * (BANDS + 1) + bands
    at = np.repeat(words.bounds[1:], width)
    return Inputs(np.insert(words.place, at, places.ravel()), np.insert(words.value, at, 1.0), words.bounds + width * np.arange(rows + 1))


def fit_factorisation_machine(
    words: Inputs, statistics: np.ndarray, labels: np.ndarray, metadata: Sequence[str] = (), epochs: int = 12, rate: float = 0.1, decay: float = 1e-4
) -> QualityModel:
    """Fit to 0/1 labels with the logistic loss by AdaGrad in small batches."""
    grid = np.linspace(0, 1, BANDS + 1)[1:-1]
    edges = np.nan_to_num(np.stack([np.nanquantile(np.append(column, 0.0), grid) for column in statistics.T]))
    inputs = banded(words, statistics, edges)
    size, random = (1 << BITS) + len(edges) * (BANDS + 1), np.random.default_rng(0)
    share = np.clip(labels.mean(), 0.01, 0.99) if len(labels) else 0.5
    model = QualityModel(edges, tuple(metadata), float(np.log(share / (1 - share))), np.zeros(size), random.normal(0, 0.01, (size, RANK)))
    past, past_vectors = np.full(size, 1e-4), np.full((size, RANK), 1e-4)
    for _ in range(epochs):
        for chosen in np.array_split(random.permutation(len(labels)), max(1, len(labels) // 128)):
            if not len(chosen):
                continue
            part = inputs.rows(chosen)
            odds, sums, scaled = model.parts(part)
            error = np.repeat((1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels[chosen]) / len(chosen), np.diff(part.bounds))
            used, at = np.unique(part.place, return_inverse=True)
            slope = error * part.value
            gradient = np.bincount(at, slope, len(used)) + decay * model.weights[used]
            pull = slope[:, None] * (np.repeat(sums, np.diff(part.bounds), axis=0) - scaled)
            gradients = np.column_stack([np.bincount(at, column, len(used)) for column in pull.T]) + decay * model.vectors[used]
            past[used] += gradient**2
            past_vectors[used] += gradients**2
            model.weights[used] -= rate * gradient / np.sqrt(past[used])
            model.vectors[used] -= rate * 0.3 * gradients / np.sqrt(past_vectors[used])
    return model


def _metadata(batch: pa.RecordBatch, columns: Sequence[str]) -> np.ndarray:
    values = [batch.column(c).cast(pa.float64()).to_numpy(zero_copy_only=False) for c in columns]
    return np.column_stack(values) if values else np.zeros((batch.num_rows, 0))


def train_quality(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str] = (), most: int = 12_000, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality"
) -> QualityModel:
    """Train from labelled documents, at most ``most`` of them, chosen by a hash of their ids.

    Null labels and ids are ignored; of several labels for an id the highest counts.
    ``metadata`` names numeric columns of ``docs`` to use besides the text.
    """
    known = labels.groupBy(id_col).agg(F.max(label_col).cast("double").alias("_label")).dropna()
    chosen = F.broadcast(sampled(known, id_col, most))
    columns = [F.col(text_col).alias("_text"), *(F.col(c).cast("double").alias(f"_m{i}") for i, c in enumerate(metadata))]
    rows = docs.select(id_col, *columns).join(chosen, id_col).withColumn("_place", F.xxhash64(id_col, "_text")).drop(id_col)
    names = [f"_m{i}" for i in range(len(metadata))]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "_text", TRAINING_BYTES):
                words, form = measured(part.column("_text"), _metadata(part, names))
                bounds = pa.array(words.bounds, pa.int32())
                statistics = pa.ListArray.from_arrays(pa.array(np.arange(len(form) + 1) * form.shape[1], pa.int32()), pa.array(form.ravel()))
                lists = [pa.ListArray.from_arrays(bounds, pa.array(a)) for a in (words.place, words.value)]
                yield pa.RecordBatch.from_arrays([part.column("_place"), part.column("_label"), *lists, statistics], ["_place", "_label", "place", "value", "form"])

    # Words are hashed where the texts are, so the driver holds no text, however long.
    found = rows.mapInArrow(measure, "_place long, _label double, place array<int>, value array<double>, form array<double>").toArrow()
    found = found.sort_by("_place").combine_chunks()
    if not len(found):
        words, form = measured(pa.array([], pa.string()), np.zeros((0, len(metadata))))
        return fit_factorisation_machine(words, form, np.zeros(0), metadata)
    lengths = pc.list_value_length(found["place"]).to_numpy()
    place, value, form = (pc.list_flatten(found[c]).to_numpy() for c in ("place", "value", "form"))
    return fit_factorisation_machine(Inputs(place, value, run_starts(lengths)), form.reshape(len(found), -1), found["_label"].to_numpy(), metadata)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the probability that each whole text is good, from 0 to 1.

    A null or empty text is scored by its structure alone, and missing metadata by
    a band of their own. All rows and columns are kept; a column named
    ``score_col`` is replaced.
    """
    docs = docs.drop(score_col)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField(score_col, T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            for part in text_slices(batch, text_col, SLICE_BYTES):
                odds = model.odds(model.inputs(part.column(text_col), _metadata(part, model.metadata)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(1 / (1 + np.exp(-np.clip(odds, -60, 60))))], schema.names)

    return docs.mapInArrow(score, schema)
