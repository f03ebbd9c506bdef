"""Document quality from random-indexing word vectors and a small network.

Every word form has a fixed sparse random index vector. A word's vector is the
sum of the index vectors of its neighbours over the whole corpus, so words
used alike get alike vectors, without training. Word forms are hashed to a
fixed number of rows, which bounds the table at any corpus size. A document is
the mean and the spread of its words' vectors; a two-layer network turns that
into a probability, sharpened or softened by one temperature on rows that the
network did not learn from.

Null and empty texts are documents without words and get a score as well.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import WordCache, labelled_sample, slices, whole_text, worker_state

#: Rows of the word table, length of a vector, its entries that are not zero, and neighbours on each side.
ROWS, SIZE, ENTRIES, REACH = 1 << 14, 32, 2, 2
#: Stands for a word that repeats one of the few before it.
REPEAT = 0
_random = np.random.default_rng(11)
PLACES = _random.integers(0, SIZE, (ROWS, ENTRIES))
SIGNS = _random.choice([-1.0, 1.0], (ROWS, ENTRIES))


def form(word: str) -> int:
    """Row of a word: by its letters if written plainly, else by its marks and case alone."""
    core = word.strip(".,;:()\"'")
    if not core or not core.isalpha() or not (core.islower() or core[1:].islower() or len(core) == 1):
        core = re.sub(r"(.)\1+", r"\1", re.sub(r"[^\W\d_]", lambda m: "X" if m[0].isupper() else "x", word))
    return 1 + xxhash.xxh3_64_intdigest(core.lower() if core.isalpha() and core.islower() else core) % (ROWS - 1)


class Words:
    """Turns texts into rows of the word table."""

    def __init__(self):
        self.forms = WordCache(form)

    def rows(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all words in order, and where each text starts, with the end."""
        split = [text.split() for text in texts]
        starts = np.concatenate([[0], np.cumsum([len(words) for words in split], dtype=np.int64)])
        rows = np.fromiter((self.forms[w] for words in split for w in words), np.int64, int(starts[-1]))
        repeats = np.zeros(len(rows), bool)
        for back in (1, 2):
            repeats[back:] |= rows[back:] == rows[:-back]
        return np.where(repeats, REPEAT, rows), starts


def _words() -> Words:
    return worker_state(Words)


def _context_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's sums of neighbours' index vectors, for each row of the table that it met."""
    sums = np.zeros(ROWS * SIZE)
    for batch in batches:
        for _, run in slices(batch.column(0)):
            rows, starts = _words().rows(run)
            text = np.repeat(np.arange(len(run)), np.diff(starts))
            for reach in range(1, REACH + 1):
                near = text[reach:] == text[:-reach]
                left, right = rows[:-reach][near], rows[reach:][near]
                for word, other in ((left, right), (right, left)):
                    for entry in range(ENTRIES):
                        cells = word * SIZE + PLACES[other, entry]
                        sums += np.bincount(cells, SIGNS[other, entry], ROWS * SIZE)
    sums = sums.reshape(ROWS, SIZE)
    met = np.flatnonzero(sums.any(axis=1))
    columns = [pa.array(met), *(pa.array(sums[met, k].astype(np.int64)) for k in range(SIZE))]
    yield pa.RecordBatch.from_arrays(columns, ["word", *(f"v{k}" for k in range(SIZE))])


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Unit vectors of all rows of the word table, from every text."""
    names = [f"v{k}" for k in range(SIZE)]
    sums = docs.select(whole_text().alias("text")).mapInArrow(
        _context_sums, ", ".join(["word long", *(f"{n} long" for n in names)])
    )
    vectors = np.zeros((ROWS, SIZE))
    # At most ROWS short rows, whatever the size of the corpus.
    for word, *values in sums.groupBy("word").agg(*(F.sum(n) for n in names)).collect():
        vectors[word] = values
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pooled(texts: list[str], vectors: np.ndarray) -> np.ndarray:
    """Mean and spread of each text's word vectors, the mean's length, and the text's."""
    rows, starts = _words().rows(texts)
    count = np.diff(starts)
    sums = np.zeros((2, len(texts), SIZE), np.float32)
    full = np.flatnonzero(count)
    if len(full):
        found = vectors[rows]
        sums[0, full] = np.add.reduceat(found, starts[full], axis=0)
        sums[1, full] = np.add.reduceat(found * found, starts[full], axis=0)
    mean, square = sums / np.maximum(count, 1)[:, None]
    spread = np.sqrt(np.maximum(square - mean * mean, 0))
    repeats = np.bincount(np.repeat(np.arange(len(texts)), count), rows == REPEAT, len(texts)) / np.maximum(count, 1)
    return np.column_stack([mean, spread, (mean * mean).sum(axis=1), repeats, np.log1p(count)])


class Network:
    """Two layers, trained by gradient descent with momentum terms (Adam) on standardised inputs."""

    def __init__(self, x: np.ndarray, y: np.ndarray, hidden: int = 32, epochs: int = 60, seed: int = 3):
        random = np.random.default_rng(seed)
        self.center, self.width = x.mean(axis=0), x.std(axis=0) + 1e-6
        self.temperature = 1.0
        order = random.permutation(len(x))
        held, used = order[: len(x) // 5], order[len(x) // 5 :]
        shape = x.shape[1]
        self.weights = [
            random.normal(0, shape**-0.5, (shape, hidden)), np.zeros(hidden),
            random.normal(0, hidden**-0.5, hidden), np.zeros(1),
        ]
        first, second, step = [0.0] * 4, [0.0] * 4, 0
        inputs = self._standard(x)
        for _ in range(epochs):
            random.shuffle(used)
            for rows in np.array_split(used, max(1, len(used) // 128)):
                step += 1
                for k, slope in enumerate(self._slopes(inputs[rows], y[rows])):
                    first[k] = 0.9 * first[k] + 0.1 * slope
                    second[k] = 0.999 * second[k] + 0.001 * slope * slope
                    move = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
                    self.weights[k] = self.weights[k] - 0.003 * move
        if len(held):
            logits = self._logits(inputs[held])
            choices = np.geomspace(0.25, 8, 41)
            losses = [np.mean(np.logaddexp(0, np.where(y[held] == 1, -1, 1) * logits / t)) for t in choices]
            self.temperature = float(choices[np.argmin(losses)])

    def _standard(self, x: np.ndarray) -> np.ndarray:
        return np.clip((x - self.center) / self.width, -8, 8)

    def _logits(self, inputs: np.ndarray) -> np.ndarray:
        into, bias, out, offset = self.weights
        return np.tanh(inputs @ into + bias) @ out + offset

    def _slopes(self, inputs: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        into, bias, out, offset = self.weights
        inner = np.tanh(inputs @ into + bias)
        error = (1 / (1 + np.exp(-(inner @ out + offset))) - y) / len(y)
        back = np.outer(error, out) * (1 - inner * inner)
        return [inputs.T @ back + 1e-4 * into, back.sum(axis=0), inner.T @ error + 1e-4 * out, error.sum(keepdims=True)]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._logits(self._standard(x)) / self.temperature))


class QualityModel:
    """Word vectors of a corpus and the network that judges pooled documents."""

    def __init__(self, vectors: np.ndarray, network: Network | None):
        self.vectors, self.network = vectors, network

    def scores(self, texts: list[str]) -> np.ndarray:
        if self.network is None:
            return np.full(len(texts), 0.5)
        return self.network.probability(pooled(texts, self.vectors))


def score(text: Column | str, model: QualityModel) -> Column:
    """Quality of each text, 0 to 1."""

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(np.concatenate([[], *(model.scores(run) for _, run in slices(texts))]))

    return scored.asNondeterministic()(whole_text(text))


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> QualityModel:
    """Word vectors from all texts, and a network from at most ``rows`` labelled ones (``labels``: doc_id, quality).

    Without labelled texts of both kinds every score is one half.
    """
    vectors = word_vectors(docs)

    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = pooled(batch.column(0).to_pylist(), vectors)
            yield pa.RecordBatch.from_pydict({"x": pa.array(list(x), pa.list_(pa.float64())), "y": batch.column(1)})

    sample = labelled_sample(docs, labels, "quality", rows).mapInArrow(inputs, "x array<double>, y int").toPandas()
    x, y = np.array(sample.x.tolist()), sample.y.to_numpy(float)
    if len(set(y)) < 2:
        return QualityModel(vectors, None)
    order = np.lexsort(x.T)  # the rows' order, and so the network, does not depend on how they arrived
    return QualityModel(vectors, Network(x[order], y[order]))
