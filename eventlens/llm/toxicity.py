"""Toxic passages: the highest-scoring runs of words, and a document's score from them.

The lexicon holds words and word beginnings that are clearly more frequent in
toxic texts: log-odds under a Dirichlet prior taken from all labelled texts,
kept where they stand well above their own uncertainty. Every other word
scores slightly below zero, so a run of words scores high only where toxic
words lie close together. One pass over a text finds all such runs
(Ruzzo and Tompa's maximal segments).

How high chance alone carries a run follows an extreme-value law in the
text's length. Its parameters come from clean texts, and what each run scores
beyond it is added up and turned into a probability.

Null and empty texts have no passages and get the score of a text without any.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.llm.texts import WordCache, labelled_sample, slices, whole_text, worker_state

#: Lengths of the word beginnings that count beside whole words, for inflected forms.
STEMS = (4, 5)
PASSAGES = "array<struct<start:int,end:int,score:double>>"


def features(word: str) -> list[str]:
    """A word without marks around it, in lower case, and its beginnings."""
    core = re.sub(r"^\W+|\W+$", "", word.lower())
    return [core, *(core[:n] + "-" for n in STEMS if len(core) > n)] if core else []


@dataclass(frozen=True)
class ToxicityModel:
    """What scoring needs; ``lexicon`` holds (feature, log-odds)."""

    lexicon: tuple[tuple[str, float], ...]
    drift: float = 0.3
    scale: float = 1.0
    density: float = 1.0
    slope: float = 1.0
    offset: float = -3.0

    def evidence(self, words: int, scores: list[float]) -> float:
        """What the runs of a text of so many words score beyond chance, in nats."""
        chance = math.log(max(self.density * words, 1.0))
        return sum(max(0.0, self.scale * score - chance) for score in scores)

    def probability(self, evidence: float) -> float:
        return 1 / (1 + math.exp(-max(-500.0, self.slope * math.log1p(evidence) + self.offset)))


def segments(hits: list[tuple[int, float]], drift: float) -> list[tuple[int, int, float]]:
    """All maximal runs (first word, last word, score), given the words with positive scores.

    Words between hits score ``-drift`` each. Linear in the number of hits.
    """
    # Each candidate: first, last, total before it, total at its end. Its link is the
    # nearest earlier candidate that starts lower; those between end for good.
    runs: list[tuple[int, int, float, float]] = []
    links: list[int] = []
    total, previous = 0.0, 0
    for position, score in hits:
        total -= drift * (position - previous)
        previous = position + 1
        run = (position, position, total, total + score)
        total += score
        lower = len(runs) - 1
        while True:
            while lower >= 0 and runs[lower][2] >= run[2]:
                lower = links[lower]
            if lower < 0 or runs[lower][3] >= run[3]:
                runs.append(run)
                links.append(lower)
                break
            joined, lower = lower, links[lower]
            run = (runs[joined][0], run[1], runs[joined][2], run[3])
            del runs[joined:], links[joined:]
    return [(first, last, end - start) for first, last, start, end in runs]


class PassageFinder:
    """Finds the toxic runs of texts under one model."""

    def __init__(self, model: ToxicityModel):
        self.model = model
        self.lexicon = dict(model.lexicon)
        self.scores = WordCache(lambda word: max((self.lexicon.get(f, 0.0) for f in features(word)), default=0.0))

    def runs(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal runs by word position."""
        scores = list(map(self.scores.__getitem__, text.split()))
        if not any(scores):
            return len(scores), []
        return len(scores), segments([(i, s) for i, s in enumerate(scores) if s], self.model.drift)

    def score(self, text: str) -> dict:
        words, runs = self.runs(text)
        found = []
        if runs:
            spans = [m.span() for m in re.finditer(r"\S+", text)] if words else []
            spans = spans if len(spans) == words else _spans(text)
            chance = math.log(max(self.model.density * words, 1.0))
            found = [
                {"start": spans[a][0], "end": spans[b][1], "score": s}
                for a, b, s in runs if self.model.scale * s > chance
            ]
        return {"score": self.model.probability(self.model.evidence(words, [s for _, _, s in runs])), "passages": found}


def _spans(text: str) -> list[tuple[int, int]]:
    """Character spans of the words of ``text.split()``."""
    spans, end = [], 0
    for word in text.split():
        start = text.index(word, end)
        end = start + len(word)
        spans.append((start, end))
    return spans


def score(text: Column | str, model: ToxicityModel) -> Column:
    """Struct of each text's score (0 to 1) and its significant passages by character position."""

    @F.arrow_udf(f"struct<score:double,passages:{PASSAGES}>")
    def scored(texts: pa.Array) -> pa.Array:
        finder = worker_state(PassageFinder, model)
        kind = pa.struct([
            ("score", pa.float64()),
            ("passages", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))),
        ])
        return pa.array([finder.score(text) for _, run in slices(texts) for text in run], kind)

    return scored.asNondeterministic()(whole_text(text))


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of either label that hold each feature, by task."""
    counts: tuple[Counter, Counter] = (Counter(), Counter())
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[label].update({f for word in set(text.split()) for f in features(word)})
    names = list(counts[0].keys() | counts[1].keys())
    for i in range(0, len(names), 100_000):
        part = names[i : i + 100_000]
        yield pa.RecordBatch.from_pydict({
            "feature": part, "clean": [counts[0][f] for f in part], "toxic": [counts[1][f] for f in part]
        })


def log_odds(sample: DataFrame, prior: float = 0.05, least_z: float = 4.0) -> list[tuple[str, float]]:
    """Features clearly more frequent in toxic texts, and their log-odds.

    The Dirichlet prior of a feature is ``prior`` of its count over both labels.
    """
    counts = (
        sample.select("text", "label").mapInArrow(_feature_counts, "feature string, clean long, toxic long")
        .groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ).checkpoint()
    clean, toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    if not clean or not toxic:
        return []
    # A share of the feature's mean rate, spread over each label in proportion to its size.
    pseudo = prior * (F.col("clean") + F.col("toxic")) + 0.01
    share = toxic / (clean + toxic)
    with_prior = (F.col("toxic") + pseudo * share) / toxic, (F.col("clean") + pseudo * (1 - share)) / clean
    odds = F.log(with_prior[0] / with_prior[1])
    spread = F.sqrt(1 / (F.col("toxic") + pseudo) + 1 / (F.col("clean") + pseudo))
    rows = counts.select("feature", "toxic", odds.alias("odds")).filter((odds / spread > least_z) & (F.col("toxic") >= 5))
    found = {feature: (toxic, round(odds, 4)) for feature, toxic, odds in rows.collect()}

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [{f for w in set(text.split()) for f in features(w)} & found.keys() for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({"feature": [max(h, key=lambda f: (found[f], f)) for h in held if h]})

    # Copies of one toxic text make all of its words look toxic. Each text vouches only for its most
    # widespread feature, so the others drop out.
    leads = sample.filter("label = 1").select("text").mapInArrow(leading, "feature string")
    kept = leads.groupBy("feature").count().filter("count >= 3").collect()
    return sorted((feature, found[feature][1]) for feature, _ in kept)


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> ToxicityModel:
    """Learn a model from at most ``rows`` labelled documents (``labels``: doc_id, toxic)."""
    sample = labelled_sample(docs, labels, "toxic", rows).checkpoint()
    model = ToxicityModel(tuple(log_odds(sample)))
    if not model.lexicon:
        return model

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = worker_state(PassageFinder, model)
        for batch in batches:
            found = [finder.runs(text) for text in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "label": batch.column(1), "words": pa.array([n for n, _ in found], pa.int32()),
                "runs": pa.array([[s for _, _, s in r] for _, r in found], pa.list_(pa.float64())),
            })

    # One short row for each of the sampled texts.
    texts = sample.select("text", "label").mapInArrow(measured, "label int, words int, runs array<double>").collect()
    clean = [(n, max(runs, default=0.0)) for label, n, runs in texts if label == 0 and n]
    # A clean text's highest run exceeds x with a chance of about density * words * exp(-scale * x).
    hits = sum(s > 0 for _, s in clean) + 1
    rate = hits / (sum(n for n, _ in clean) + 1)
    typical = float(np.median([s for _, s in model.lexicon]))
    scale = max(0.1, math.log(1 + model.drift / (rate * typical)) / typical) if rate * typical < model.drift else 0.1
    density = len(clean) / sum(n * math.exp(-scale * s) for n, s in clean)
    model = replace(model, scale=scale, density=density)
    x = np.array([math.log1p(model.evidence(n, runs)) for _, n, runs in texts])
    slope, offset = _logistic(x, np.array([label for label, _, _ in texts], float))
    return replace(model, slope=slope, offset=offset)


def _logistic(x: np.ndarray, y: np.ndarray, steps: int = 50, ridge: float = 1.0) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton's method with a small penalty on both."""
    design = np.stack([x, np.ones_like(x)], axis=1)
    weights = np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-design @ weights))
        slope = design.T @ (y - p) - ridge * weights
        weights += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + ridge * np.eye(2), slope)
    return float(weights[0]), float(weights[1])
