"""Scores texts with a small causal self-attention language model.

The model reads subword ids and predicts the next one. It attends to earlier
positions; each offers the very id that followed there, and one more slot offers
the distribution of the next id after the current one, counted over the whole
training corpus. The prediction is the attention-weighted mixture, so it is
normalised without a softmax over the vocabulary. Every id of the corpus has
vectors of its own; only the counted distribution groups rare ids in a class.

Each text is spelled in ids once; counting, training and scoring read these ids.
Counts cover every training document and are gathered with a shuffle. Attention
weights are trained in numpy on every training text, by Spark tasks: each
partition trains its own copy, and the copies' changes are averaged after each
pass, which reads its own part of the texts. The driver holds the vocabulary's
arrays alone.

Long texts are scored in windows that overlap in their context: each position
is scored once and sees between CONTEXT and CONTEXT + BLOCK earlier ones.

Words are spelled so that no two have the same ids: an id inside a word that
starts a new part (as a comma does) differs from the one that starts a word,
capitals outside A-Z are marked, and what the tokenizer cannot tell apart is
spelled in bytes. The score is therefore a probability of the text's words.

For comparison every text also gets the score of a word-frequency model with
additive smoothing. The most frequent words are broadcast; all others are
joined to their counts, so the vocabulary may grow with the corpus. Words are
compared by 64-bit hash.

NULL and empty texts consist of the end of text alone. Rows are scored one by
one, so repeated rows and NULL ids keep their own results. Without training
texts every id is equally likely.
"""

from __future__ import annotations

import math
import unicodedata
from array import array
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.packing import encode_words, load_tokenizer, read_tokenizer
from paylens.llm.text import id_remainder, read_table
from paylens.sources.workspace import checkpoint_dir

CLASSES = 2048  # of the counted distribution
CONTEXT = BLOCK = 64
WIDTH = CONTEXT + BLOCK
# Distances, less one, of a block's positions from those of its context; positions see only what comes before them.
DISTANCES = np.arange(BLOCK)[:, None] + CONTEXT - np.arange(WIDTH) - 1
SEEN, DISTANCES = DISTANCES >= 0, np.maximum(DISTANCES, 0)
SIZE = 32
PASSES = 2  # over the training texts, each of which is learned from in one of them
BLOCKS_PER_STEP = 32
RATE = 0.05
FREQUENT_WORDS = 150_000
CACHED_WORDS = 250_000
CACHED_BYTES = 32 << 20
TEXT_BYTES_AT_ONCE = 1 << 20
COUNTED_AT_ONCE = 4_000_000
BLOCKS_AT_ONCE = 16  # their attention weights stay in the processor's cache
SMOOTHING = 0.1
CLOSING = b".,;:!?"

TOKENS = 1 << 16  # ids of the tokenizer lie below; ids that continue a word are shifted by this
END, FIRST_CAPITAL, ALL_CAPITALS, SPELLED = (2 * TOKENS + k for k in range(4))
BYTES = 2 * TOKENS + 4
IDS = BYTES + 256
BYTE_LETTERS = {k: k + 162 for k in range(128, 161)} | {173: 323}  # bytes that the vocabulary writes as other letters
STARTS_WORD = 1 << 20  # added to the first id of every word in spelled texts


def nearly_exp(x: np.ndarray) -> np.ndarray:
    """(1 + x / 64) ** 64 in place of ``x``: positive, close to exp for small scores and three times as fast."""
    x *= np.float32(1 / 64)
    x += np.float32(1)
    for _ in range(6):
        x *= x
    return x


def contexts(x: np.ndarray, blocks: int, by_column: bool = False) -> np.ndarray:
    """The rows (or columns) of ``x`` that each block sees, without a copy."""
    row, column = x.strides
    if by_column:
        return np.ndarray((blocks, len(x), WIDTH), x.dtype, x, strides=(BLOCK * column, row, column))
    return np.ndarray((blocks, WIDTH, x.shape[1]), x.dtype, x, strides=(BLOCK * row, row, column))


def word_hashes(ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """64-bit hashes of words by their ids; ``starts`` tells where each word begins."""
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(starts, append=len(ids)))
    x = (ids + (place << 20) + 1).astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x *= np.uint64(factor)
        x ^= x >> np.uint64(shift)
    return np.add.reduceat(x * np.uint64(0x9E3779B97F4A7C15), starts).view(np.int64)


class Speller(dict):
    """Numbers words in the order they appear and keeps each one's subword ids, as arrays by number.

    The end of a text is the empty word, with number 0.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)
        self.model = self.tokenizer.model
        self.ends = np.zeros(TOKENS, dtype=bool)
        self.ends[[k for token, k in self.tokenizer.get_vocab().items() if token.endswith("</w>")]] = True
        self.clear()

    def clear(self) -> None:
        super().clear()
        self[b""] = 0
        self.unseen: list[bytes] = []
        self.word_bytes = 0
        self.ids = np.array([END], dtype=np.int32)
        self.starts, self.sizes = np.array([0]), np.array([1])

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        self.unseen.append(word)
        return number

    def is_full(self) -> bool:
        return len(self) > CACHED_WORDS or self.word_bytes + self.ids.nbytes > CACHED_BYTES

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """Token ids of lower-case words; Latin letters alone need no normalising or splitting, only the merges."""
        plain = [text.isalpha() and max(text) < "\u0250" for text in texts]
        others = encode_words(self.tokenizer, [text for text, simple in zip(texts, plain) if not simple])
        for text, simple in zip(texts, plain):
            if simple:
                letters = text if text.isascii() else text.encode().decode("latin-1").translate(BYTE_LETTERS)
                yield array("i", [token.id for token in self.model.tokenize(letters)]).tobytes()
            else:
                yield next(others)

    def spell(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words, end to end, and how many each has."""
        texts = [word.decode() for word in words]
        spelled = []
        for word, text, ids in zip(words, texts, self.encode([text.lower() for text in texts])):
            if not word.isascii():
                low = text.lower()
                if not unicodedata.is_normalized("NFC", low) or len(low.split()) != 1:
                    ids = b""
                elif text != low:
                    if text == low[0].upper() + low[1:]:
                        ids = FIRST_CAPITAL.to_bytes(4, "little") + ids
                    elif text == "".join(c if c.isascii() else c.upper() for c in low):
                        ids = ALL_CAPITALS.to_bytes(4, "little") + ids
                    else:
                        ids = b""
            spelled.append(ids or np.r_[SPELLED, np.frombuffer(word, np.uint8) + np.int32(BYTES)].astype("<i4").tobytes())
        sizes = np.array([len(ids) // 4 for ids in spelled], dtype=np.int64)
        ids = np.frombuffer(b"".join(spelled), dtype="<i4")
        starts_part = np.r_[False, self.ends[np.minimum(ids[:-1], TOKENS - 1)] & (ids[:-1] < TOKENS)]
        starts_part[np.cumsum(sizes) - sizes] = False
        return ids + TOKENS * starts_part.astype(np.int32), sizes

    def read(self, texts: pa.Array) -> np.ndarray:
        """The numbers of all texts' words, end to end; every text ends with 0."""
        numbers = array("i")
        for text in texts:
            numbers.extend(map(self.__getitem__, (text.as_py() or "").encode().lower().split()))
            numbers.append(0)
        if self.unseen:
            self.learn()
        return np.frombuffer(numbers, dtype=np.int32)

    def learn(self) -> None:
        """Spells the unseen words; the tokenizer parts letters from punctuation, so a word before some is spelled once."""
        first = len(self.sizes)
        whole, joined = [], []
        for number, word in enumerate(self.unseen, first):  # grows by the parts met here
            stem = word.rstrip(CLOSING)
            if len(stem) < len(word) and stem[-1:].isalpha() and stem.isascii():
                joined.append((number, self[stem], self[word[len(stem) :]]))
            else:
                whole.append(number)
        self.starts, self.sizes = (np.r_[x, np.zeros(len(self.unseen), dtype=np.int64)] for x in (self.starts, self.sizes))
        self._keep(np.array(whole, dtype=np.int64), *self.spell([self.unseen[number - first] for number in whole]))
        if joined:
            number, *parts = np.array(joined).T
            parts = np.stack(parts, axis=1)
            sizes = self.sizes[parts]
            ids, _ = self.spelled(parts.ravel())
            ids[np.cumsum(sizes)[::2]] += TOKENS
            self._keep(number, ids, sizes.sum(axis=1))
        self.word_bytes += sum(map(len, self.unseen))
        self.unseen = []

    def _keep(self, numbers: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        self.starts[numbers] = len(self.ids) + np.cumsum(sizes) - sizes
        self.sizes[numbers] = sizes
        self.ids = np.r_[self.ids, ids]

    def spelled(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the numbered words, end to end, and how many each text has."""
        sizes = self.sizes[numbers]
        after = np.cumsum(sizes)
        places = np.repeat(self.starts[numbers] - after + sizes, sizes) + np.arange(after[-1])
        return self.ids[places], np.diff(after[numbers == 0], prepend=0)


@lru_cache(maxsize=1)
def speller(tokenizer_json: str) -> Speller:
    """One table per Python worker, kept from task to task."""
    return Speller(tokenizer_json)


@dataclass
class AttentionModel:
    """Vectors per id, distance weights, and the counted part.

    A row of ``weights`` holds an id's vectors as the current and as the previous id, first for queries, then for keys,
    and the score of the counted slot. Ids that training never met share the last row.
    """

    row_of: np.ndarray  # row of every id
    class_of: np.ndarray  # class of every id
    share: np.ndarray  # probability of every id within its class
    follows: np.ndarray  # [class, next class] probabilities
    weights: np.ndarray
    distance: np.ndarray  # score by distance, from 1

    def stream(self, ids: np.ndarray, lengths: np.ndarray) -> dict[str, np.ndarray]:
        """Per position the id to predict, the two before it, and where its text starts, padded to full blocks and a context."""
        total = len(ids)
        starts = np.repeat(np.cumsum(lengths) - lengths, lengths)
        first = np.arange(total) == starts
        current = np.where(first, END, np.r_[END, ids[:-1]])
        before = np.where(first, END, np.r_[END, current[:-1]])
        pad = lambda x, value: np.r_[np.full(CONTEXT, value, x.dtype), x, np.full(-total % BLOCK, value, x.dtype)]
        return {
            "current": pad(self.row_of[current], self.row_of[END]),
            "before": pad(self.row_of[before], self.row_of[END]),
            "class": pad(self.class_of[current], self.class_of[END]),
            "next": pad(ids, -1),
            "start": pad(starts, total) + CONTEXT,
        }

    def part(self, x: dict[str, np.ndarray], first: int, last: int) -> dict[str, np.ndarray]:
        """The blocks from ``first`` to ``last`` of a stream by themselves, with the weights of the rows they need.

        ``current`` and ``before`` then number these rows; ``of_current`` and ``of_before`` hold their parts of query and key.
        """
        x = {name: values[first * BLOCK : last * BLOCK + CONTEXT] for name, values in x.items()}
        met = np.zeros(len(self.weights), dtype=bool)
        met[x["current"]] = met[x["before"]] = True
        rows = np.flatnonzero(met)
        at = np.empty(len(met), dtype=np.int32)
        at[rows] = np.arange(len(rows))
        weights = self.weights[rows]
        vectors = weights[:, :-1].reshape(-1, 2, 2, SIZE)
        return x | {
            "rows": rows,
            "current": at[x["current"]],
            "before": at[x["before"]],
            "start": x["start"] - first * BLOCK,
            "of_current": vectors[:, :, 0].reshape(-1, 2 * SIZE),
            "of_before": vectors[:, :, 1].reshape(-1, 2 * SIZE),
            "counted": np.exp(weights[:, -1])[at[x["current"]]],
            "probable": self.follows.ravel().take(x["class"] * np.int32(CLASSES) + self.class_of[x["next"]])
            * self.share[x["next"]].astype(np.float32),
        }

    def matches(self, x: dict[str, np.ndarray], first: int, last: int) -> np.ndarray:
        """Where earlier positions offer the right id, as sorted places in the blocks' [position, context] table."""
        seen = slice(first * BLOCK, last * BLOCK + CONTEXT)
        length = seen.stop - seen.start
        bits = (length + WIDTH).bit_length()
        # Sorted by id and position: equal ids are neighbours, and near ones differ by less than WIDTH.
        order = np.sort((x["next"][seen].astype(np.int64) << bits) + np.arange(length))
        order = np.r_[np.int64(-1) << 62, order]
        place = order & ((1 << bits) - 1)
        later, found = np.arange(1, length + 1), []
        for lag in range(1, WIDTH):
            later = later[order[later] - order[later - lag] < WIDTH]
            if not len(later):
                break
            found.append((place[later], place[later - lag]))
        if not found:
            return np.zeros(0, dtype=np.int64)
        asking, offering = (np.concatenate(part) for part in zip(*found))
        context = (asking - CONTEXT) // BLOCK * BLOCK
        kept = (asking >= CONTEXT) & (offering >= np.maximum(context, x["start"][seen][asking] - seen.start))
        return np.sort(((asking - CONTEXT) * WIDTH + offering - context)[kept])

    def attend(self, x: dict[str, np.ndarray], first: int, last: int) -> tuple[np.ndarray, ...]:
        """Attention of the blocks from ``first`` to ``last`` over their contexts, before it is normalised.

        Returns the weight of every earlier position, the vectors of the queries and keys, the weight of the counted slot,
        and what that slot gives to the right id.
        """
        seen = slice(first * BLOCK, last * BLOCK + CONTEXT)
        asking = slice(seen.start + CONTEXT, seen.stop)
        vectors = x["of_current"].take(x["current"][seen], axis=0)
        vectors += x["of_before"].take(x["before"][seen], axis=0)
        query, key = vectors[CONTEXT:, :SIZE], vectors[:, SIZE:].copy()
        weight = query.reshape(-1, BLOCK, SIZE) @ contexts(np.ascontiguousarray(key.T), last - first, by_column=True)
        nearly_exp(weight)
        weight *= self.reach
        # Nothing is seen from before the text begins.
        for begin in (np.flatnonzero(x["start"][seen] == np.arange(seen.start, seen.stop)) - CONTEXT).tolist():
            block, place = divmod(begin, BLOCK)
            if block >= 0:
                weight[block, place:, : place + CONTEXT] = 0
            weight[block + 1 : block + 2, :, :place] = 0
        counted = x["counted"][asking]
        return weight, query, key, counted, counted * x["probable"][asking]

    def prepare(self) -> None:
        """Distance weights of a block's positions over its context, zero from the position itself on."""
        self.reach = np.where(SEEN, np.exp(self.distance)[DISTANCES], np.float32(0)).astype(np.float32)

    def log10(self, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """log10 probability of each text."""
        count = -(-len(ids) // BLOCK)
        x = self.part(self.stream(ids, lengths), 0, count)
        found = np.empty(count * BLOCK)
        ones = np.ones(WIDTH, dtype=np.float32)
        for first, last, right in self.runs(x, count):
            weight, _, _, counted, likelihood = self.attend(x, first, last)
            likelihood = likelihood + np.bincount(right // WIDTH, weight.ravel()[right], minlength=len(counted))
            found[first * BLOCK : last * BLOCK] = likelihood / (weight.reshape(-1, WIDTH) @ ones + counted)
        return np.add.reduceat(np.log10(found[: len(ids)]), np.cumsum(lengths) - lengths)

    def runs(self, x: dict[str, np.ndarray], count: int) -> Iterator[tuple[int, int, np.ndarray]]:
        """First and last block of runs of BLOCKS_AT_ONCE, and their matches, which are looked for in several runs at once."""
        for begin in range(0, count, 8 * BLOCKS_AT_ONCE):
            end = min(begin + 8 * BLOCKS_AT_ONCE, count)
            matches = self.matches(x, begin, end)
            firsts = np.arange(begin, end, BLOCKS_AT_ONCE)
            cuts = np.searchsorted(matches, (np.r_[firsts, end] - begin) * BLOCK * WIDTH)
            for first, low, high in zip(firsts.tolist(), cuts[:-1], cuts[1:]):
                yield first, min(first + BLOCKS_AT_ONCE, end), matches[low:high] - (first - begin) * BLOCK * WIDTH


class Trainer:
    """Trains a copy of a model's weights with Adagrad, touching only the rows of the ids it reads."""

    def __init__(self, model: AttentionModel):
        self.start = model
        self.model = replace(model, weights=model.weights.copy(), distance=model.distance.copy())
        self.squares, self.distance_squares = np.zeros_like(model.weights), np.zeros_like(model.distance)
        self.met = np.zeros(len(model.weights))

    def learn(self, ids: np.ndarray, lengths: np.ndarray) -> None:
        """One step for each run of blocks."""
        x = self.model.stream(ids, lengths)
        count = -(-len(ids) // BLOCK)
        for first in range(0, count, BLOCKS_PER_STEP):
            self.step(x, first, min(first + BLOCKS_PER_STEP, count))
        self.met += np.bincount(x["current"][x["next"] >= 0], minlength=len(self.met))

    def step(self, x: dict[str, np.ndarray], first: int, last: int) -> None:
        model = self.model
        model.prepare()
        rows, slope, by_distance = gradient(model, x, first, last)
        squares = self.squares[rows]
        squares += slope * slope
        self.squares[rows] = squares
        np.sqrt(squares, out=squares)
        squares += np.float32(1e-6)
        slope /= squares
        slope *= np.float32(RATE)
        model.weights[rows] += slope
        self.distance_squares += by_distance**2
        model.distance += RATE * by_distance / (np.sqrt(self.distance_squares) + 1e-6)

    def changes(self) -> Iterator[pa.RecordBatch]:
        """(row, times met, change) of every row met; row -1 is the distance weights'."""
        rows = np.flatnonzero(self.met)
        for some in np.array_split(rows, len(rows) // 10_000 + 1):
            change = self.model.weights[some] - self.start.weights[some]
            yield _changes(some, self.met[some], change)
        if len(rows):
            yield _changes(np.array([-1]), self.met.sum(keepdims=True), (self.model.distance - self.start.distance)[None])


def _changes(rows: np.ndarray, met: np.ndarray, change: np.ndarray) -> pa.RecordBatch:
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * change.shape[1]
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(change.ravel().astype(np.float32)))
    return pa.RecordBatch.from_arrays([pa.array(rows.astype(np.int32)), pa.array(met), lists], ["row", "met", "change"])


def gradient(model: AttentionModel, x: dict[str, np.ndarray], first: int, last: int) -> tuple[np.ndarray, ...]:
    """Rows of the weights and the slopes of the blocks' log-likelihood there, and those of the distance weights."""
    x = model.part(x, first, last)
    rows, current, before = x["rows"], x["current"], x["before"]
    ones = np.ones(WIDTH, dtype=np.float32)
    slopes = np.zeros((len(current) + 1, 2 * SIZE), dtype=np.float32)  # by the query and the key of every position
    by_key = np.zeros((last - first + 1, BLOCK * SIZE), dtype=np.float32)
    by_counts = np.zeros(len(current), dtype=np.float32)
    by_place = np.zeros(BLOCK * WIDTH, dtype=np.float32)
    for begin, end, right in model.runs(x, last - first):
        pull, query, key, counted, probable = model.attend(x, begin, end)
        flat = pull.reshape(-1)
        total = flat.reshape(-1, WIDTH) @ ones + counted
        position, offered = right // WIDTH, flat[right]
        likelihood = probable + np.bincount(position, offered, minlength=len(total))
        # Attention should move from its present share towards the share that explains the next id.
        pull *= (-1 / total).reshape(-1, BLOCK, 1)
        flat[right] += offered / likelihood[position]
        padding = x["next"][begin * BLOCK + CONTEXT : end * BLOCK + CONTEXT] < 0
        counts_pull = probable / likelihood - counted / total
        if padding[-1]:
            flat.reshape(-1, WIDTH)[padding] = counts_pull[padding] = 0
        here = slice(begin * BLOCK + CONTEXT, end * BLOCK + CONTEXT)
        by_counts[here] = counts_pull
        slopes[here, :SIZE] = (pull @ contexts(key, end - begin)).reshape(-1, SIZE)
        by_block = (pull.transpose(0, 2, 1) @ query.reshape(-1, BLOCK, SIZE)).reshape(-1, 2, BLOCK * SIZE)
        # Every position is in the context of one block and within the one before.
        by_key[begin:end] += by_block[:, 0]
        by_key[begin + 1 : end + 1] += by_block[:, 1]
        by_place += ones[: len(pull)] @ pull.reshape(len(pull), -1)
    slope = np.empty((len(rows), model.weights.shape[1]), dtype=np.float32)
    slopes[:-1, SIZE:] = by_key.reshape(-1, SIZE)
    # An id is the current one of its position and, unless a text begins, the previous one of the next.
    apart = np.flatnonzero(np.r_[True, before[1:] != current[:-1]])
    nowhere = len(current)  # a row of zeros
    own = np.r_[np.arange(nowhere), np.full(len(apart), nowhere)]
    following = np.r_[np.arange(1, nowhere + 1), apart]
    following[apart[1:] - 1] = nowhere
    sums = sum_by_row(slopes, np.c_[own, following], np.r_[current, before[apart]], len(rows))
    slope[:, :-1] = sums.reshape(-1, 2, 2, SIZE).transpose(0, 2, 1, 3).reshape(-1, 4 * SIZE)
    slope[:, -1] = np.bincount(current, by_counts, len(rows))
    by_distance = np.bincount(DISTANCES.ravel(), by_place, WIDTH).astype(np.float32)
    return rows, slope, by_distance


def sum_by_row(values: np.ndarray, places: np.ndarray, row: np.ndarray, count: int, group: int = 32) -> np.ndarray:
    """Sums of ``values[places]`` by ``row``, of which there are ``count``; the last of the values is zero."""
    order = np.argsort(row.astype(np.min_scalar_type(count)), kind="stable")
    more = -len(row) % group
    places = np.r_[places[order], np.full((more, places.shape[1]), len(values) - 1)]
    row = np.r_[row[order], np.full(more, row[order[-1]])]
    # Neighbours of the same row are added by a product with zeros and ones, in groups.
    new = np.r_[True, row[1:] != row[:-1]]
    new[::group] = True
    number = np.cumsum(new).reshape(-1, group)
    number -= number[:, :1]
    chosen = (number.astype(np.int8)[:, None] == np.arange(group, dtype=np.int8)[:, None]).astype(np.float32)
    sums = (chosen @ values.take(places.ravel(), axis=0).reshape(len(chosen), group, -1)).reshape(len(row), -1)
    first = np.flatnonzero(new)
    sums, row = sums.take(first // group * group + number.ravel()[first], axis=0), row[first]
    # What a row has in several groups is halved until one sum is left.
    sizes = np.bincount(row, minlength=count)
    begin = np.cumsum(sizes) - sizes
    into = np.arange(len(row))
    place = into - np.repeat(begin, sizes)
    left, step = np.repeat(sizes, sizes) - place, 1
    while len(into):
        kept = np.flatnonzero((place & step == 0) & (left > step))
        into, place, left = into[kept], place[kept], left[kept]
        sums[into] += sums.take(into + step, axis=0)
        step *= 2
    return np.where(sizes[:, None] > 0, sums.take(np.minimum(begin, len(sums) - 1), axis=0), np.float32(0))


def build_model(id_counts: dict[int, int], pairs: np.ndarray, class_of: np.ndarray) -> AttentionModel:
    """An untrained model from the corpus counts; equal neighbourhoods attract each other from the start."""
    counts = np.zeros(IDS)
    counts[list(id_counts)] = list(id_counts.values())
    within = np.bincount(class_of, counts + SMOOTHING, minlength=CLASSES)
    spread = (pairs.sum(axis=0) + SMOOTHING) * (within > 0)
    spread = (spread / spread.sum()).astype(np.float32)
    follows = (pairs + 20 * spread) / (pairs.sum(axis=1, keepdims=True) + 20)
    own = sorted({*id_counts, END})
    row_of = np.full(IDS, len(own), dtype=np.int32)
    row_of[own] = np.arange(len(own))
    vectors = np.random.default_rng(0).normal(size=(len(own) + 1, 2 * SIZE)) * math.sqrt(2.5 / SIZE)
    model = AttentionModel(
        row_of,
        class_of,
        (counts + SMOOTHING) / within[class_of],
        follows.astype(np.float32),
        np.c_[vectors, vectors, np.full(len(vectors), 7.0)].astype(np.float32),
        np.zeros(WIDTH, dtype=np.float32),
    )
    model.prepare()
    return model


def choose_classes(id_counts: dict[int, int]) -> np.ndarray:
    """A class for each of the most frequent ids, the last one for all others."""
    class_of = np.full(IDS, CLASSES - 1, dtype=np.int16)
    ranked = sorted(id_counts, key=lambda k: (-id_counts[k], k))[: CLASSES - 1]
    class_of[ranked] = np.arange(len(ranked))
    return class_of


def _parts(sizes: np.ndarray, at_once: int) -> Iterator[tuple[int, int]]:
    """First row and number of rows of runs of texts whose sizes add up to about ``at_once``."""
    if len(sizes):
        cuts = np.r_[0, np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // at_once)) + 1, len(sizes)]
        yield from zip(cuts[:-1].tolist(), np.diff(cuts).tolist())


def spell_texts(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """``texts`` with compressed ``ids``, their number and that of the text's bytes in place of ``text``.

    ``turn`` is the pass that trains on the text.

    Texts that are spelled already stay as they are, so one spelling serves counting, training and scoring.
    """
    if "ids" in texts.columns:
        return texts
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer_json)
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(PASSES)).cast("int").alias("turn")
    rows = texts.select("text", *(name for name in texts.columns if name != "text"), turn)
    schema = rows.drop("text").schema.add("n_bytes", "integer").add("n_ids", "integer").add("ids", "binary")
    names = schema.names

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, codec = speller(shared.value), pa.Codec("zstd", compression_level=1)
        for batch in batches:
            size = pc.fill_null(pc.binary_length(batch.column(0)), 0).to_numpy(zero_copy_only=False)
            for first, length in _parts(size, TEXT_BYTES_AT_ONCE):
                if table.is_full():
                    table.clear()
                part = batch.slice(first, length)
                numbers = table.read(part.column(0))
                ids, lengths = table.spelled(numbers)
                sizes = table.sizes[numbers]
                ids[np.cumsum(sizes) - sizes] += STARTS_WORD
                data, ends = memoryview(ids.astype("<i4").tobytes()), (4 * np.cumsum(lengths)).tolist()
                packed = [codec.compress(data[begin:end], asbytes=True) for begin, end in zip([0, *ends], ends)]
                counts = (pa.array(n.astype(np.int32)) for n in (size[first : first + length], lengths))
                columns = [*part.columns[1:], *counts, pa.array(packed, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names)

    return rows.mapInArrow(spell, schema)


def read_spelled(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of spelled texts, as ``spell_texts`` returns them: the rows, all ids, their number by text, word starts."""
    codec = pa.Codec("zstd")
    for batch in batches:
        for first, length in _parts(batch.column("n_bytes").to_numpy(), TEXT_BYTES_AT_ONCE):
            part = batch.slice(first, length)
            packed, lengths = part.column("ids"), part.column("n_ids").to_numpy().astype(np.int64)
            data = b"".join(codec.decompress(p.as_buffer(), 4 * n, asbytes=True) for p, n in zip(packed, lengths.tolist()))
            ids = np.frombuffer(data, dtype="<i4")
            yield part, ids & (STARTS_WORD - 1), lengths, np.flatnonzero(ids & STARTS_WORD)


def corpus_counts(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """(kind, item, n): how often each word (kind "word", by hash) and each pair of neighbouring ids ("pair") occurs.

    The end of a text counts as the empty word.
    """

    def counted(kind: str, items: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(items), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.repeat(kind, len(found)), pa.array(found), pa.array(n)], ["kind", "item", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {"word": [], "pair": []}
        for _, ids, _, starts in read_spelled(batches):
            waiting["word"].append(word_hashes(ids, starts))
            waiting["pair"].append(np.r_[END, ids[:-1]].astype(np.int64) * IDS + ids)
            for kind, items in waiting.items():
                if sum(map(len, items)) > COUNTED_AT_ONCE:
                    yield counted(kind, items)
                    items.clear()
        for kind, items in waiting.items():
            if items:
                yield counted(kind, items)

    return (
        spell_texts(texts, tokenizer_json)
        .select("n_bytes", "n_ids", "ids")
        .mapInArrow(count, "kind string, item bigint, n bigint")
        .groupBy("kind", "item")
        .agg(F.sum("n").alias("n"))
    )


def count_model(counts: DataFrame) -> AttentionModel:
    """The untrained model of corpus counts. What reaches the driver is bounded by the ids and classes there are."""
    pairs = counts.filter("kind = 'pair'")
    second = F.pmod("item", F.lit(IDS))
    id_counts = dict(pairs.groupBy(second.cast("int")).agg(F.sum("n")).toPandas().itertuples(index=False))
    class_of = choose_classes(id_counts)
    lookup = counts.sparkSession.createDataFrame(
        [(k, int(class_of[k])) for k in {*id_counts, END}], "id int, class int"
    )
    first = F.broadcast(lookup.toDF("id_a", "a"))
    folded = (
        pairs.select((F.col("item") / IDS).cast("int").alias("id_a"), second.cast("int").alias("id_b"), "n")
        .join(first, "id_a")
        .join(F.broadcast(lookup.toDF("id_b", "b")), "id_b")
        .groupBy("a", "b")
        .agg(F.sum("n").cast("float").alias("n"))
        .toArrow()
    )
    table = np.zeros((CLASSES, CLASSES), dtype=np.float32)
    table[folded["a"].to_numpy(), folded["b"].to_numpy()] = folded["n"].to_numpy()
    return build_model(id_counts, table, class_of)


def train(model: AttentionModel, texts: DataFrame, tokenizer_json: str) -> None:
    """Trains the attention weights on all texts, each in one of the passes."""
    context = texts.sparkSession.sparkContext
    spelled = spell_texts(texts, tokenizer_json)
    for turn in range(PASSES):
        shared = context.broadcast(model)

        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            trainer = Trainer(shared.value)
            for _, ids, lengths, _ in read_spelled(batches):
                trainer.learn(ids, lengths)
            yield from trainer.changes()

        mean = Summarizer.mean(array_to_vector(F.col("change")), F.col("met"))
        changes = (
            spelled.filter(F.col("turn") == turn)
            .select("n_bytes", "n_ids", "ids")
            .mapInArrow(learn, "row int, met double, change array<float>")
            .groupBy("row")
            .agg(mean.alias("change"))
            .select("row", vector_to_array("change", "float32").alias("change"))
            .toArrow()
        )
        of_ids = changes.filter(pc.field("row") >= 0)
        if of_ids.num_rows:
            change = of_ids["change"].combine_chunks().flatten().to_numpy()
            model.weights[of_ids["row"].to_numpy()] += change.reshape(-1, model.weights.shape[1])
            model.distance += changes.filter(pc.field("row") < 0)["change"].combine_chunks().flatten().to_numpy()
            model.prepare()


def score_texts(docs: DataFrame, trained_on: Column, tokenizer_json: str) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of every row.

    The model learns from the rows for which ``trained_on`` holds.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    spelled = spell_texts(docs.select("doc_id", "text", (~trained_on).alias("held_out")), tokenizer_json).checkpoint()
    training = spelled.filter("not held_out")
    counts = corpus_counts(training, tokenizer_json).checkpoint()
    words = counts.filter("kind = 'word'")
    tokens, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    model = count_model(counts)
    train(model, training, tokenizer_json)
    frequent = words.orderBy(F.desc("n"), "item").limit(FREQUENT_WORDS).select("item", "n").toArrow().sort_by("item")
    shared = spark.sparkContext.broadcast((model, frequent["item"].to_numpy(), frequent["n"].to_numpy()))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attention, items, times = shared.value
        for part, ids, lengths, starts in read_spelled(batches):
            words, at = np.unique(word_hashes(ids, starts), return_inverse=True)
            place = np.minimum(np.searchsorted(items, words), len(items) - 1)
            # How often training met each word, 0 if it is not among the frequent ones.
            n = (np.where(items[place] == words, times[place], 0) if len(items) else np.zeros(len(words), np.int64))[at]
            last = np.searchsorted(starts, np.cumsum(lengths)) - 1
            begin = np.r_[0, last[:-1] + 1]
            rare_until = np.r_[0, np.cumsum(n == 0)[last]].astype(np.int32)
            n_tokens = last + 1 - begin
            yield pa.RecordBatch.from_arrays(
                [
                    part.column(0),
                    part.column(1),
                    pa.array(n_tokens),
                    pa.array(n_tokens - np.diff(rare_until)),
                    pa.array(np.add.reduceat(np.where(n > 0, np.log10(n + SMOOTHING), 0), begin)),
                    pa.array(attention.log10(ids, lengths)),
                    pa.ListArray.from_arrays(pa.array(rare_until), pa.array(words[at[n == 0]])),
                ],
                ["doc_id", "held_out", "n_tokens", "found", "logs", "score", "rare"],
            )

    scored = (
        spelled.select("doc_id", "held_out", "n_bytes", "n_ids", "ids")
        .mapInArrow(
            score,
            f"doc_id {id_type}, held_out boolean, n_tokens bigint, found bigint, logs double, score double, rare array<bigint>",
        )
        .withColumn("row", F.monotonically_increasing_id())
        .checkpoint()
    )
    rare = (
        scored.select("row", F.explode("rare").alias("item"))
        .groupBy("row", "item")
        .agg(F.count("*").alias("times"))
        .join(words.select("item", "n"), "item")
        .groupBy("row")
        .agg(
            F.sum("times").alias("rare_found"),
            F.sum(F.col("times") * F.log10(F.col("n") + SMOOTHING)).alias("rare_logs"),
        )
    )
    # Every token adds the same denominator, unknown words the smoothing alone.
    denominator = math.log10(tokens + SMOOTHING * (kinds + 1))
    found = F.col("found") + F.coalesce("rare_found", F.lit(0))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        found.alias("n_known"),
        F.lit(tokens).cast("bigint").alias("train_tokens"),
        (logs + (F.col("n_tokens") - found) * math.log10(SMOOTHING) - F.col("n_tokens") * denominator).alias("base_score"),
        "score",
    )


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; a tenth of them, by id, is never learned from."""
    docs = read_table(spark, folder, "documents")
    return score_texts(docs, id_remainder(F.col("doc_id"), 10) != 0, read_tokenizer())
