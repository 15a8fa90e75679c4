"""Learned quality score: a factorisation machine over hashed words, text structure and metadata.

Every pair of features interacts through the product of two low-rank vectors. By the sum-of-squares identity all pairs
together cost one pass over the features: half of (squared sum - sum of squares), per factor.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.sampling import bounded_sample
from retention.llm.words import WordHashes, grams, text_bytes, text_slices, with_texts

WORD_SLOTS = 1 << 14
#: Structure and metadata, in the order that ``structure`` gives them.
STRUCTURE = ("characters", "words", "word_length", "symbols", "capitals", "digits", "marks", "lines", "distinct_words", "repeated_neighbours", "distinct_runs", "repeated_lines")
_CLASS = np.zeros(256, np.uint8)
_CLASS[[ord(c) for c in "#*$%&|<>"]] = 1
_CLASS[65:91] = 2
_CLASS[48:58] = 3
_CLASS[[ord(c) for c in "!?"]] = 4
_CLASS[10] = 5


def structure(text: bytes, hashes: np.ndarray) -> list[float]:
    """Shares and sizes that describe a text's form; all 0 for an empty one."""
    if not len(hashes):
        return [0.0] * len(STRUCTURE)
    words, kinds = len(hashes), np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=6)
    runs, lines = grams(hashes, min(3, words)), [line for line in text.split(b"\n") if line.strip()]
    return [
        np.log1p(len(text)), np.log1p(words), min(len(text) / words, 40), kinds[1] / words, kinds[2] / len(text), kinds[3] / len(text),
        kinds[4] / words, kinds[5] / words, len(np.unique(hashes)) / words, (hashes[1:] == hashes[:-1]).mean() if words > 1 else 0.0,
        len(np.unique(runs)) / len(runs), 1 - len(set(lines)) / len(lines),
    ]


class FactorisationMachine:
    """Weights of a second-order factorisation machine with a logistic output."""

    def __init__(self, factors: int = 8, seed: int = 0):
        rng, size = np.random.default_rng(seed), WORD_SLOTS + len(STRUCTURE)
        self.bias, self.linear = 0.0, np.zeros(size)
        self.factors = rng.normal(0, 0.05, (size, factors))
        self.mean, self.spread = np.zeros(len(STRUCTURE)), np.ones(len(STRUCTURE))

    def features(self, slots: np.ndarray, counts: np.ndarray, form: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Feature numbers and values: word counts scaled to length 1, and standardised structure within 4 deviations."""
        form = np.clip((form - self.mean) / self.spread, -4, 4) / 2
        words = counts / max(1.0, np.sqrt((counts**2).sum()))
        return np.concatenate((slots, WORD_SLOTS + np.arange(len(form)))), np.concatenate((words, form))

    def score(self, numbers: np.ndarray, values: np.ndarray) -> tuple[float, np.ndarray]:
        """Probability of the label 1, and the factor sums that a learning step needs."""
        vectors = self.factors[numbers] * values[:, None]
        sums = vectors.sum(axis=0)
        pairs = 0.5 * ((sums**2).sum() - (vectors**2).sum())
        total = self.bias + self.linear[numbers] @ values + pairs
        return float(1 / (1 + np.exp(-np.clip(total, -30, 30)))), sums

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, passes: int = 6, rate: float = 0.1, shrink: float = 1e-5) -> None:
        """Stochastic gradient steps scaled per weight (Adagrad), in seeded order."""
        forms = np.array([form for _, _, form in rows])
        self.mean, self.spread = forms.mean(axis=0), forms.std(axis=0) + 1e-6
        ready = [self.features(*row) for row in rows]
        linear, factors, bias = np.full(self.linear.shape, 1e-2), np.full(self.factors.shape, 1e-2), 1e-2
        rng = np.random.default_rng(1)
        for _ in range(passes):
            for row in rng.permutation(len(ready)):
                numbers, values = ready[row]
                chance, sums = self.score(numbers, values)
                slope = chance - labels[row]
                own = self.factors[numbers]
                step = slope * values
                by_factor = step[:, None] * (sums - own * values[:, None]) + shrink * own
                linear[numbers] += step**2
                factors[numbers] += by_factor**2
                bias += slope**2
                self.linear[numbers] -= rate * (step / np.sqrt(linear[numbers]) + shrink * self.linear[numbers])
                self.factors[numbers] -= 0.3 * rate * by_factor / np.sqrt(factors[numbers])
                self.bias -= rate * slope / np.sqrt(bias)


def _raw_features(text: bytes, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words = hashes.of(text.split())
    slots, counts = np.unique(words % np.uint64(WORD_SLOTS), return_counts=True)
    return slots.astype(np.int64), counts.astype(np.float64), np.array(structure(text, words), np.float64)


def train_quality_model(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality", most_documents: int = 4000
) -> FactorisationMachine:
    """Fit on at most ``most_documents`` rows with a label of 0 or 1, chosen by a hash of the id. Features are made where
    the texts are; only they come to the driver. A null text counts as empty. Without a labelled row nothing is learned, and every text scores 0.5."""
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label")
    )

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            found = [_raw_features(text, hashes) for text in text_bytes(batch.column("text"))]
            columns = [pa.array(list(column), pa.list_(pa.float64())) for column in ([a.astype(float) for a, _, _ in found], [b for _, b, _ in found], [c for _, _, c in found])]
            yield pa.record_batch([batch.column("id"), batch.column("label"), *columns], ["id", "label", "slots", "counts", "form"])

    schema = T.StructType(
        [rows.schema["id"], rows.schema["label"], *[T.StructField(name, T.ArrayType(T.DoubleType())) for name in ("slots", "counts", "form")]]
    )
    found = sorted(bounded_sample(rows, "id", most_documents).mapInArrow(extract, schema).collect())
    model = FactorisationMachine()
    if not found:
        model.factors[:] = 0
        return model
    model.fit([(np.array(row.slots, np.int64), np.array(row.counts), np.array(row.form)) for row in found], np.array([row.label for row in found]))
    return model


def score_quality(docs: DataFrame, model: FactorisationMachine, text_column: str = "text", least: float = 0.7) -> DataFrame:
    """Add ``score`` (0 to 1, higher for better texts) of every whole text and ``predicted``, 1 from ``least`` on. Null
    texts are scored as empty ones. Columns of these names are replaced."""
    names = [name for name in docs.columns if name not in ("score", "predicted")]
    packed = docs.select(F.struct(*names).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField("score", T.DoubleType())])
    hashes = WordHashes()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(with_texts(batch, text_column), "text"):
                scores = [model.score(*model.features(*_raw_features(text, hashes)))[0] for text in text_bytes(part.column("text"))]
                yield pa.record_batch({"row": part.column("row"), "score": np.array(scores)})

    return packed.mapInArrow(score, schema).select("row.*", "score", (F.col("score") >= least).cast("int").alias("predicted"))
