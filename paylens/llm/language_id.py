"""Labels the languages of a text word by word, also where it switches between them.

The script of a word's first letter leaves only the languages that use that
script. Each of them scores the word by the likelihood of its letter triples.
The Viterbi algorithm then finds the best language for every word when each
switch costs a fixed penalty, which gives spans of one language each. A text's
language is the one with most letters; the score is its share of them.

NULL texts and texts without a letter are "und" with score 0, and so is every
text when there is nothing to learn from. Equal shares go to the language that
comes first in the alphabet.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import id_remainder, labelled_sample, read_table

TRAINING_ROWS = 4000
SWITCH_PENALTY = 12.0
FOREIGN_SCRIPT = -40.0
BLOCK_WORDS_PER_LABEL = 16
CACHED_WORDS = 400_000
UNKNOWN = "und"

LETTERS = re.compile(r"[^\W\d_]+")
# First code point of each range of letters, and its script.
SCRIPT_STARTS = {
    0x0: "Latin",
    0x370: "Greek",
    0x400: "Cyrillic",
    0x530: "Armenian",
    0x590: "Hebrew",
    0x600: "Arabic",
    0x900: "Indic",
    0xE00: "Thai",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x3040: "Kana",
    0x3100: "Han",
    0xAC00: "Hangul",
    0xF900: "Han",
    0xFB1D: "Hebrew",
    0xFB50: "Arabic",
    0x20000: "Han",
}
_STARTS, _SCRIPTS = list(SCRIPT_STARTS), list(SCRIPT_STARTS.values())


def script(letter: str) -> str:
    return _SCRIPTS[bisect_right(_STARTS, ord(letter)) - 1]


def letter_runs(text: str) -> list[str]:
    """The runs of letters in a text, in lower case; signs such as ½ or Ⅷ are none."""
    runs = LETTERS.findall(text.lower())
    if all(map(str.isalpha, runs)):
        return runs
    return [run for found in runs if (run := "".join(filter(str.isalpha, found)))]


def _triples(letters: str) -> list[str]:
    padded = f" {letters} "
    return [padded[i : i + 3] for i in range(len(letters))]


def best_path(scores: np.ndarray, lengths: np.ndarray, penalty: float) -> np.ndarray:
    """The best label of every word of several texts, laid end to end in ``scores`` (words x labels).

    Texts are cut into blocks. What a block adds is found side by side for every
    label that the word before may have, then the blocks are joined from first
    to last, and each is walked again with the label it was entered with. The
    result is the same as word by word. Blocks grow with the number of labels,
    so memory grows with words times labels.
    """
    labels = scores.shape[1]
    size = BLOCK_WORDS_PER_LABEL * labels
    blocks = -(-lengths // size)
    first_block = np.cumsum(blocks) - blocks
    inside = np.arange(len(scores)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    block, step = np.repeat(first_block, lengths) + inside // size, inside % size
    padded = np.zeros((size, blocks.sum(), labels))
    padded[step, block] = scores

    # best[b, s, e]: best total over block b that ends with label e after a word labelled s.
    entered_with = np.where(np.eye(labels, dtype=bool), 0.0, -np.inf)
    best = entered_with[None].repeat(blocks.sum(), axis=0)
    for k in range(size):
        best = np.maximum(best, best.max(axis=2, keepdims=True) - penalty) + padded[k][:, None, :]

    # Join blocks: totals[b, e] is the best total of the text up to block b's end; before[b, e] the label it entered with.
    before = np.zeros((blocks.sum(), labels), dtype=np.int64)
    ends = np.zeros(blocks.sum(), dtype=np.int64)
    totals = np.zeros((len(lengths), labels))
    for k in range(blocks.max(initial=0)):
        texts = np.flatnonzero(blocks > k)
        here = first_block[texts] + k
        joined = totals[texts][:, :, None] + best[here]
        before[here] = joined.argmax(axis=1)
        totals[texts] = joined.max(axis=1)
    last = totals.argmax(axis=1)
    for k in range(blocks.max(initial=0) - 1, -1, -1):
        texts = np.flatnonzero(blocks > k)
        here = first_block[texts] + k
        ends[here] = last[texts]
        last[texts] = before[here, last[texts]]

    rows = np.arange(blocks.sum())
    total = entered_with[before[rows, ends]]
    origin = np.empty((size, *total.shape), dtype=np.int16)
    for k in range(size):
        top = total.argmax(axis=1)
        switched = total[rows, top][:, None] - penalty
        stay = total >= switched
        origin[k] = np.where(stay, np.arange(labels), top[:, None])
        total = np.where(stay, total, switched) + padded[k]
    path, label = np.empty((size, len(rows)), dtype=np.int64), ends
    for k in range(size - 1, -1, -1):
        path[k] = label
        label = origin[k, rows, label]
    return path[step, block]


@dataclass
class LanguageModel:
    """Log-likelihood of letter triples per language (a row each, the last for unseen ones), and each script's users."""

    languages: list[str]
    triples: dict[str, int]
    likelihoods: np.ndarray
    scripts: dict[str, np.ndarray]
    places: dict[bytes, int] = field(default_factory=dict, repr=False)
    table: np.ndarray | None = field(default=None, repr=False)

    def score_words(self, words: list[str]) -> np.ndarray:
        """A row per word: its score per language, then its number of letters."""
        letters = ["".join(letter_runs(word)) for word in words]
        lengths = np.array([len(x) for x in letters], dtype=np.int64)
        scores = np.zeros((len(words), len(self.languages) + 1))
        scores[:, -1] = lengths
        written = np.flatnonzero(lengths)
        if len(written):
            unseen = len(self.likelihoods) - 1
            rows = [self.triples.get(t, unseen) for x in letters for t in _triples(x)]
            starts = (np.cumsum(lengths) - lengths)[written]
            total = np.add.reduceat(self.likelihoods[rows], starts)
            everyone = np.ones(len(self.languages), dtype=bool)
            users = np.array([self.scripts.get(script(letters[k][0]), everyone) for k in written.tolist()])
            scores[written, :-1] = np.where(users, total, total.max(axis=1, keepdims=True) + FOREIGN_SCRIPT)
        return scores

    def words(self, texts: list[list[bytes]]) -> np.ndarray:
        """The scores of all words of the texts, in order."""
        if len(self.places) > CACHED_WORDS:
            self.places.clear()
        unseen = list(filterfalse(self.places.__contains__, set().union(*texts)))
        new = self.score_words([word.decode() for word in unseen])
        start = len(self.places)
        self.places.update(zip(unseen, range(start, start + len(unseen))))
        if self.table is None or len(self.table) < len(self.places):
            grown = np.empty((2 * len(self.places) + 1000, len(self.languages) + 1))
            if self.table is not None and start:
                grown[:start] = self.table[:start]
            self.table = grown
        self.table[start : len(self.places)] = new
        rows = [place for text in texts for place in map(self.places.__getitem__, text)]
        return self.table[np.array(rows, dtype=np.int64)]

    def label(self, texts: list[str]) -> Iterator[tuple[str, float, list[dict]]]:
        """Language, score and spans of each text."""
        split = [text.encode().split() for text in texts]
        lengths = np.array([len(words) for words in split])
        scored = self.words(split)
        path = best_path(scored[:, :-1], lengths, SWITCH_PENALTY)
        letters, at = scored[:, -1], 0
        for length in lengths.tolist():
            labels, weights = path[at : at + length], letters[at : at + length]
            at += length
            shares = np.bincount(labels, weights, minlength=len(self.languages))
            if not shares.sum():
                yield UNKNOWN, 0.0, []
                continue
            starts = np.flatnonzero(np.r_[True, labels[1:] != labels[:-1]])
            ends = np.r_[starts[1:], length]
            spans = [
                {"lang": self.languages[labels[a]], "first_word": a, "n_words": b - a}
                for a, b in zip(starts.tolist(), ends.tolist())
            ]
            yield self.languages[int(shares.argmax())], float(shares.max() / shares.sum()), spans


def fit(sample: list[tuple[str, str]]) -> LanguageModel | None:
    """A model from (text, language) pairs; None when there is no text with a letter."""
    words: dict[str, Counter] = {}
    for text, language in sample:
        words.setdefault(language, Counter()).update(letter_runs(text))
    languages = sorted(language for language, seen in words.items() if seen)
    if not languages:
        return None
    counts: dict[str, np.ndarray] = {}
    scripts: dict[str, np.ndarray] = {}
    for k, language in enumerate(languages):
        for word, times in words[language].items():
            for triple in _triples(word):
                counts.setdefault(triple, np.zeros(len(languages)))[k] += times
            scripts.setdefault(script(word[0]), np.zeros(len(languages)))[k] += times
    total = sum(counts.values()) + 0.5 * (len(counts) + 1)
    letters = sum(scripts.values())
    # A language uses a script when at least one word in a thousand is written in it.
    users = {name: uses for name, seen in scripts.items() if (uses := seen >= letters / 1000).any()}
    likelihoods = np.log((np.array([*counts.values(), np.zeros(len(languages))]) + 0.5) / total)
    return LanguageModel(languages, dict(zip(counts, range(len(counts)))), likelihoods, users)


def label_languages(docs: DataFrame, model: LanguageModel | None, at_once: int = 200) -> DataFrame:
    """(doc_id, lang_pred, score, spans) of every row; a span has its language, first word (from 0) and length."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    spans = pa.list_(pa.struct([("lang", pa.string()), ("first_word", pa.int32()), ("n_words", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, at_once):
                part = batch.slice(first, at_once)
                texts = [text.as_py() or "" for text in part.column(1)]
                found = list(model.label(texts)) if model else [(UNKNOWN, 0.0, [])] * len(texts)
                columns = [pa.array(values, kind) for values, kind in zip(zip(*found), (pa.string(), pa.float64(), spans))]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], ["doc_id", "lang_pred", "score", "spans"])

    schema = (
        f"doc_id {id_type}, lang_pred string, score double,"
        " spans array<struct<lang: string, first_word: int, n_words: int>>"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language and language spans of every document; a third of the documents, by id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    learned = docs.filter(id_remainder(F.col("doc_id"), 3) != 1).select("doc_id", "lang")
    labelled = label_languages(docs, fit(labelled_sample(docs.select("doc_id", "text"), learned, "lang", TRAINING_ROWS)))
    return labelled.select(
        "doc_id", (id_remainder(F.col("doc_id"), 3) == 1).alias("held_out"), "lang_pred", "score", "spans"
    )
