"""Language identification with a bidirectional gated recurrent network over bytes, trained in numpy.

The network reads the bytes of a word from both sides and gives every position a probability for each language. A
document's probabilities are the mean over all its positions. Words are read on their own, so equal words of many
documents are read once.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retention.llm.sampling import sample_per_label
from retention.llm.words import SPACE_PATTERN, bound_batches, text_slices, with_texts

UNDETERMINED = "und"
LONGEST = 24
#: Words whose probabilities a worker remembers; when there are more, it starts over.
REMEMBERED_WORDS = 600_000
_LETTER = re.compile(r"[^\W\d_]")


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class GatedReader:
    """One direction of the network: a gated recurrent unit with a table of input terms per byte."""

    def __init__(self, hidden: int, rng: np.random.Generator):
        self.size = hidden
        self.table = rng.normal(0, 0.3, (256, 3 * hidden)).astype(np.float32)
        self.inner = rng.normal(0, hidden**-0.5, (hidden, 3 * hidden)).astype(np.float32)

    def read(self, codes: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
        """States after every byte of ``codes`` (words x length), and what the backward pass needs."""
        size, state, steps = self.size, np.zeros((len(codes), self.size), np.float32), []
        states = np.empty((codes.shape[1], len(codes), size), np.float32)
        for place in range(codes.shape[1]):
            given, inner = self.table[codes[:, place]], state @ self.inner
            gates = _sigmoid(given[:, : 2 * size] + inner[:, : 2 * size])
            stay, reset = gates[:, :size], gates[:, size:]
            new = np.tanh(given[:, 2 * size :] + reset * inner[:, 2 * size :])
            if keep:
                steps.append((state, stay, reset, new, inner[:, 2 * size :]))
            state = states[place] = new + stay * (state - new)
        return states, steps

    def learn(self, codes: np.ndarray, steps: list, slopes: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time: gradients of the table and the inner weights from those of the states."""
        table, inner = np.zeros_like(self.table), np.zeros_like(self.inner)
        later = np.zeros_like(slopes[0])
        for place in range(len(steps) - 1, -1, -1):
            before, stay, reset, new, term = steps[place]
            slope = slopes[place] + later
            by_new = slope * (1 - stay) * (1 - new**2)
            by_stay = slope * (before - new) * stay * (1 - stay)
            by_reset = by_new * term * reset * (1 - reset)
            given = np.concatenate((by_stay, by_reset, by_new), axis=1)
            within = np.concatenate((by_stay, by_reset, by_new * reset), axis=1)
            np.add.at(table, codes[:, place], given)
            inner += before.T @ within
            later = slope * stay + within @ self.inner.T
        return [table, inner]


def pack(words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte matrix of words of at most ``LONGEST`` bytes, and their lengths."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    return np.array(words, f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST), lengths


class ByteLabeller:
    """Both readers and the output layer."""

    def __init__(self, labels: list[str], hidden: int = 12, seed: int = 0):
        rng = np.random.default_rng(seed)
        self.labels = labels
        self.readers = [GatedReader(hidden, rng), GatedReader(hidden, rng)]
        self.out = rng.normal(0, 0.1, (2 * hidden + 1, len(labels))).astype(np.float32)
        self._forget()

    def _forget(self) -> None:
        self.known: dict[bytes, int] = {}
        self.chances = np.zeros((0, len(self.labels)), np.float32)

    def _label(self, codes: np.ndarray, lengths: np.ndarray, keep: bool = False) -> tuple:
        """Probabilities (length x words x labels), 0 behind a word's end."""
        places = np.arange(codes.shape[1])[:, None]
        mirror = np.maximum(lengths - 1 - places, 0)
        columns = np.arange(len(codes))
        turned = codes[columns, mirror].T
        (ahead, steps), (back, back_steps) = self.readers[0].read(codes, keep), self.readers[1].read(turned, keep)
        both = np.concatenate((ahead, back[mirror, columns], np.ones((*ahead.shape[:2], 1), np.float32)), axis=2)
        scores = both @ self.out
        chances = np.exp(scores - scores.max(axis=2, keepdims=True))
        chances *= ((places < lengths) / chances.sum(axis=2))[:, :, None]
        return chances.astype(np.float32), both, turned, mirror, steps, back_steps

    def fit(self, words: list[bytes], targets: np.ndarray, batch: int = 1024, rate: float = 0.01, seed: int = 0) -> None:
        """One pass over the words with Adam, in seeded order."""
        codes, lengths = pack(words)
        weights = [self.readers[0].table, self.readers[0].inner, self.readers[1].table, self.readers[1].inner, self.out]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        order, size = np.random.default_rng(seed).permutation(len(words)), self.readers[0].size
        rounds = max(1, len(words) // batch)
        for step, chosen in enumerate(np.array_split(order, rounds), 1):
            longest = lengths[chosen].max()
            part, columns = codes[chosen, :longest], np.arange(len(chosen))
            chances, both, turned, mirror, steps, back_steps = self._label(part, lengths[chosen], keep=True)
            inside = np.arange(longest)[:, None] < lengths[chosen]
            error = chances
            error[:, columns, targets[chosen]] -= inside
            error /= inside.sum()
            slopes = error @ self.out.T
            back = np.zeros_like(slopes[:, :, size : 2 * size])
            np.add.at(back, (mirror, columns), slopes[:, :, size : 2 * size])
            gradients = [
                *self.readers[0].learn(part, steps, slopes[:, :, :size]),
                *self.readers[1].learn(turned, back_steps, back),
                np.einsum("twh,twl->hl", both, error),
            ]
            pace = rate * min(1.0, 2 * (1 - (step - 1) / rounds))
            for weight, mean, square, gradient in zip(weights, means, squares, gradients, strict=True):
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient**2 - square)
                weight -= pace * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)

    def word_chances(self, words: list[bytes], batch: int = 4096) -> np.ndarray:
        """Sum of the position probabilities of every word (words x labels); longer words are read in parts."""
        owners = [k for k, word in enumerate(words) for _ in range(0, len(word), LONGEST)]
        parts = [word[start : start + LONGEST] for word in words for start in range(0, len(word), LONGEST)]
        total = np.zeros((len(words), len(self.labels)), np.float32)
        codes, lengths = pack(parts)
        order = np.argsort(lengths, kind="stable")
        sums = np.empty((len(parts), len(self.labels)), np.float32)
        for start in range(0, len(parts), batch):
            chosen = order[start : start + batch]
            sums[chosen] = self._label(codes[chosen, : lengths[chosen[-1]]], lengths[chosen])[0].sum(axis=0)
        np.add.at(total, owners, sums)
        return total

    def documents(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Label and its probability for every text; a text without a letter is undetermined, and so is any text if the model
        knows no language."""
        if not self.labels:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        index, before = self.known, len(self.known)
        words = [(text.lower().encode().split() if text and _LETTER.search(text) else []) for text in texts]
        places = [np.fromiter((index.setdefault(word, len(index)) for word in found), np.int64, len(found)) for found in words]
        if len(index) > before:
            self.chances = np.concatenate((self.chances, self.word_chances(list(islice(index, before, None)))))
        chances = self.chances
        labels, scores = [], np.zeros(len(texts))
        for row, own in enumerate(places):
            total = chances[own].sum(axis=0, dtype=np.float64)
            best = int(total.argmax())
            labels.append(self.labels[best] if len(own) else UNDETERMINED)
            scores[row] = min(1.0, total[best] / total.sum()) if len(own) else 0.0
        return labels, scores


def train_language_model(
    labelled: DataFrame, id_column: str = "doc_id", text_column: str = "text", label_column: str = "lang", most_documents: int = 1500,
    most_words: int = 80_000, words_each: int = 2000,
) -> ByteLabeller:
    """Fit on words of about ``most_documents`` labelled documents at most. Every language gives the same number of documents,
    or all it has, and at least one; they are chosen by a hash. A document gives at most ``words_each`` words, drawn by hash from
    its whole text, so that long texts don't fill the driver. Every language also gives the same number of words,
    ``most_words`` in all; rarer ones repeat theirs. Rows without a label or a word are left out. Without any labelled text
    the model knows no language."""
    worded = F.ltrim(F.col(text_column), F.lit(" \t\n\v\f\r")) != ""
    rows = labelled.where(worded & F.col(label_column).isNotNull()).select(
        F.col(label_column).alias("label"), F.col(text_column).alias("text"), F.xxhash64(id_column, text_column).alias("rank")
    )
    by_label: dict[str, list[bytes]] = {}
    ranked = F.transform(F.split(F.lower("text"), SPACE_PATTERN), lambda word, place: F.struct(F.xxhash64(word, place).alias("rank"), word.alias("word")))
    drawn = F.slice(F.array_sort(F.filter(ranked, lambda one: one["word"] != "")), 1, words_each)["word"]
    for row in sorted(sample_per_label(rows, most_documents).select("label", drawn.alias("words")).collect()):
        by_label.setdefault(row.label, []).extend(word.encode()[:LONGEST] for word in row.words)
    labels = sorted(by_label)
    if not labels:
        return ByteLabeller([])
    rng, each = np.random.default_rng(0), max(1, most_words // len(labels))
    words = [by_label[label][k] for label in labels for k in rng.integers(0, len(by_label[label]), each)]
    model = ByteLabeller(labels)
    model.fit(words, np.repeat(np.arange(len(labels)), each))
    return model


def identify_languages(docs: DataFrame, model: ByteLabeller, text_column: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1), judged from the whole text. A text that is null or has no letter gets
    ``und`` and 0. Columns of these names are replaced."""
    names = [name for name in docs.columns if name not in ("lang_pred", "score")]
    bound_batches(docs.sparkSession)
    packed = docs.select(F.struct(*names).alias("row"))
    schema = T.StructType([packed.schema["row"], T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(with_texts(batch, text_column), "text", 1 << 20):
                labels, scores = model.documents(part.column("text").to_pylist())
                yield pa.record_batch({"row": part.column("row"), "lang_pred": pa.array(labels, pa.string()), "score": scores})

    return packed.mapInArrow(label, schema).select("row.*", "lang_pred", "score")
