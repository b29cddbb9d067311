"""Scores text quality by how well it compresses with good and with bad examples.

Two zstandard dictionaries are built, one from good and one from bad labelled
texts. A text is compressed block by block with each; text like the good
examples gets smaller with the good dictionary. The difference of the two sizes
over their sum is turned into a probability by a logistic curve, fitted on
labelled texts that are in neither dictionary.

NULL and empty texts compress to nothing and get the score of a text that is
equally like both. With no labels of one kind, or none at all, every text gets
the share of good labels (one half when there are none).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import id_remainder, labelled_sample, read_table

TRAINING_ROWS = 6000
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 2048
LEVEL = 3
GOOD_FROM = 0.3


def _blocks(text: str) -> list[bytes]:
    data = text.encode()
    return [data[start : start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A dictionary of the texts' common parts; the newest texts themselves when there are too few to train on."""
    blocks = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:]


@dataclass
class QualityModel:
    """Dictionaries and the logistic curve; without dictionaries the curve is constant."""

    good: bytes
    bad: bytes
    slope: float
    offset: float

    def differences(self, texts: Iterator[str]) -> np.ndarray:
        """(bad size - good size) / (bad size + good size) of each text."""
        compress = []
        for content in (self.good, self.bad):
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=LEVEL)
            compress.append(zstandard.ZstdCompressor(dict_data=known, write_content_size=False, write_dict_id=False).compress)
        found = []
        for text in texts:
            blocks = _blocks(text)
            good, bad = (sum(len(squeeze(block)) for block in blocks) for squeeze in compress)
            found.append((bad - good) / max(bad + good, 1))
        return np.array(found)

    def scores(self, texts: Iterator[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.differences(texts) + self.offset, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve of ``y`` over ``x``, by Newton steps with a weak pull to zero."""
    design, weights = np.c_[x, np.ones_like(x)], np.zeros(2)
    pull = np.diag([1e-3, 1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ weights, -30, 30)))
        slope = design.T @ (y - p) - pull @ weights
        step = np.linalg.solve(design.T @ (design * (p * (1 - p))[:, None]) + pull, slope)
        weights += np.clip(step, -10, 10)
    return float(weights[0]), float(weights[1])


def fit(sample: list[tuple[str, int]]) -> QualityModel:
    """A model from (text, 1 for good or 0 for bad) pairs: half of them for the dictionaries, half for the curve."""
    half, rest = sample[::2], sample[1::2]
    good, bad = ([text for text, label in half if label == kind] for kind in (1, 0))
    labels = np.array([label for _, label in rest], dtype=float)
    if not any(good) or not any(bad) or len(set(labels)) < 2:
        share = (sum(label for _, label in sample) + 1) / (len(sample) + 2)
        return QualityModel(b"good", b"bad", 0.0, float(np.log(share / (1 - share))))
    model = QualityModel(_dictionary(good), _dictionary(bad), 0.0, 0.0)
    model.slope, model.offset = _logistic(model.differences(text for text, _ in rest), labels)
    return model


def score_documents(docs: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = model.scores(text.as_py() or "" for text in batch.column(1))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by id, is never learned from."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    learned = labels.filter(id_remainder(F.col("doc_id"), 5) != 0)
    scored = score_documents(docs, fit(labelled_sample(docs, learned, "quality", TRAINING_ROWS)))
    return scored.select(
        "doc_id",
        (id_remainder(F.col("doc_id"), 5) == 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"),
    )
