"""Grades how toxic a text is with a cumulative-link ordinal regression.

Features are words and runs of five to seven letters inside words, present or
absent. All thresholds between grades share one weight per feature, so a
feature that speaks for "toxic" speaks for "severely toxic" as well. The result
is the expected grade: the sum of the probabilities of passing each threshold.

Labels only tell toxic from clean. Toxic training texts are split into grades 1
and 2 at the median number of different words with a toxic feature.

NULL and empty texts have no features and get the grade of an unremarkable
text. Without toxic labels every text gets grade 0.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import labelled_sample, read_table

TRAINING_ROWS = 6000
FEATURES = 400
MIN_TEXTS = 5
MIN_ASSOCIATION = 5.0
PULL = 0.05
TOXIC_FROM = 0.25  # one word that only toxic texts use is enough
RUN_LENGTHS = (5, 6, 7)
CACHED_WORDS = 500_000

LETTERS = re.compile(r"[^\W\d_]+")


def word_features(word: str) -> set[str]:
    """The lower-case letters of a word and the runs inside it, marked apart from whole words."""
    letters = "".join(LETTERS.findall(word.lower()))
    runs = {"~" + letters[i : i + n] for n in RUN_LENGTHS for i in range(len(letters) - n + 1)}
    return runs | {letters} if letters else runs


@dataclass
class SeverityModel:
    """Weight per feature and a rising threshold per grade above 0."""

    weights: dict[str, float]
    thresholds: list[float]
    known: dict[bytes, tuple[str, ...]] = field(default_factory=dict, repr=False)

    def features(self, text: str) -> tuple[set[str], int]:
        """The text's weighted features and how many different words have one."""
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        words = set(text.encode().lower().split())
        for word in filterfalse(self.known.__contains__, words):
            self.known[word] = tuple(word_features(word.decode()) & self.weights.keys())
        telling = [names for names in map(self.known.__getitem__, words) if names]
        return set().union(*telling), len(telling)

    def passing(self, texts: Iterator[str]) -> np.ndarray:
        """A row per text with the probability of passing each threshold."""
        total = np.array([sum(map(self.weights.get, self.features(text)[0])) for text in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(total[:, None] - np.array(self.thresholds), -30, 30)))


def _telling_features(sample: list[tuple[str, int]]) -> list[str]:
    """Features far more frequent in toxic than in clean texts, strongest first."""
    toxic, clean, sizes = Counter(), Counter(), Counter(label for _, label in sample)
    for text, label in sample:
        if label:
            toxic.update(set().union(*map(word_features, set(text.split()))))
    frequent = {name for name, count in toxic.items() if count >= MIN_TEXTS}
    known = cache(lambda word: word_features(word) & frequent)
    for text, label in sample:
        if not label:
            clean.update(set().union(*map(known, set(text.split()))))

    def association(name: str) -> float:
        rate = (toxic[name] + clean[name]) / len(sample)
        excess = toxic[name] / sizes[1] - clean[name] / max(sizes[0], 1)
        return excess / np.sqrt(rate * (1 / sizes[1] + 1 / max(sizes[0], 1)))

    ranked = sorted((-association(name), name) for name in frequent)
    return [name for strength, name in ranked[:FEATURES] if -strength >= MIN_ASSOCIATION]


def fit(sample: list[tuple[str, int]], steps: int = 600, rate: float = 0.05) -> SeverityModel:
    """A model from (text, 1 for toxic or 0 for clean) pairs, by gradient ascent on the ordinal likelihood."""
    if not any(label for _, label in sample):
        return SeverityModel({}, [30.0, 30.0])
    names = _telling_features(sample)
    model = SeverityModel(dict.fromkeys(names, 0.0), [0.0, 0.0])
    place = {name: k for k, name in enumerate(names)}
    x = np.zeros((len(sample), len(names)), dtype=float)
    variety = np.zeros(len(sample))
    for row, (text, _) in enumerate(sample):
        found, telling = model.features(text)
        x[row, [place[name] for name in found]] = 1
        variety[row] = telling
    labels = np.array([label for _, label in sample])
    grades = labels * (1 + (variety > np.median(variety[labels == 1])))
    above = np.stack([grades > 0, grades > 1], axis=1).astype(float)

    # Adjacent thresholds: log-likelihood of y in {0, 1, 2} under P(y > k) = s(w.x - t_k), t_1 = t_0 + exp(gap).
    weights, first, gap = np.zeros(len(names)), 2.0, 0.0
    moments = np.zeros((2, len(names) + 2))
    for step in range(1, steps + 1):
        total = x @ weights
        cuts = np.array([first, first + np.exp(gap)])
        p = 1 / (1 + np.exp(-np.clip(total[:, None] - cuts, -30, 30)))
        slope = p * (1 - p)
        chance = np.select([grades == 0, grades == 1], [1 - p[:, 0], p[:, 0] - p[:, 1]], p[:, 1]).clip(1e-9)
        by_cut = np.stack(
            [np.select([grades == 0, grades == 1], [-slope[:, 0], slope[:, 0]], 0.0),
             np.select([grades == 1, grades == 2], [-slope[:, 1], slope[:, 1]], 0.0)], axis=1
        ) / chance[:, None]
        rise = np.r_[
            x.T @ by_cut.sum(axis=1) - PULL * weights, -by_cut.sum(), -by_cut[:, 1].sum() * np.exp(gap)
        ] / len(sample)
        moments[0] = 0.9 * moments[0] + 0.1 * rise
        moments[1] = 0.999 * moments[1] + 0.001 * rise**2
        move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.999**step)) + 1e-8)
        weights, first, gap = weights + move[:-2], first + move[-2], gap + move[-1]
    return SeverityModel(dict(zip(names, weights.tolist())), [float(first), float(first + np.exp(gap))])


def grade_documents(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """(doc_id, severity from 0 to 2, score: the probability of any toxicity) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passing = model.passing(text.as_py() or "" for text in batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(passing.sum(axis=1)), pa.array(passing[:, 0])], ["doc_id", "severity", "score"]
            )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, severity double, score double")


def toxicity_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Expected severity of every document, and whether it is toxic at all."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    graded = grade_documents(docs, fit(labelled_sample(docs, labels, "toxic", TRAINING_ROWS)))
    return graded.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))
