"""Periodic runs of words: passages that repeat the same few words over and over.

A run is a stretch of consecutive words in which words ``period`` places apart
are equal, with the smallest such period, at least four periods and six words
long, and not extendable on either side.

Candidates lie on a harmonic grid: for every period, the words at its multiples
are compared, and a run of four periods covers at least four equal neighbouring
grid words. How far a candidate reaches is answered exactly by a run-length
grammar of the text, made by recompression: equal neighbouring symbols form
blocks, then pairs of symbols are replaced by new ones, again and again. Equal
symbols stand for equal passages, so a comparison climbs the levels and jumps
over whole passages and blocks at once.

Each task handles its own documents, many short ones or one long one together.
Memory grows with the longest document. NULL and white-space texts have no
words and no runs. Repeated rows and ids are handled row by row, and columns
besides ``doc_id`` and ``text`` are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

MIN_PERIODS = 4
MIN_WORDS = 6
WORDS_AT_ONCE = 400_000


def _block_sizes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many equal neighbours each symbol has in front of it and behind it, itself included in both."""
    firsts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
    sizes = np.diff(np.r_[firsts, len(symbols)])
    before = np.arange(len(symbols)) - np.repeat(firsts, sizes) + 1
    return before, np.repeat(sizes, sizes) - before + 1


def _numbered(first: np.ndarray, second: np.ndarray, from_: int) -> np.ndarray:
    """One new symbol per distinct pair."""
    low = second.min(initial=0)
    keys = first * (second.max(initial=0) - low + 1) + (second - low)
    return np.unique(keys, return_inverse=True)[1] + from_


class Grammar:
    """Run-length grammar of a word sequence, for comparing passages that start or end at two places.

    ``symbols`` are numbers from 0. Level k holds the text as ever fewer
    symbols; all levels lie behind each other in flat arrays.
    """

    def __init__(self, symbols: np.ndarray):
        random = np.random.default_rng(1)
        self.length = len(symbols)
        starts, names, levels = np.arange(self.length), int(symbols.max(initial=-1)) + 1, []
        while True:
            before, after = _block_sizes(symbols)
            levels.append((starts, symbols, np.diff(np.r_[starts, self.length]), before, after))
            heads = np.flatnonzero(before == 1)
            sizes = after[heads]
            blocks = symbols[heads]
            if (several := sizes > 1).any():
                blocks = blocks.copy()
                blocks[several] = _numbered(blocks[several], sizes[several], names)
                names = int(blocks.max()) + 1
            left = random.random(names) < 0.5
            paired = np.flatnonzero(left[blocks[:-1]] & ~left[blocks[1:]])
            if len(heads) == len(symbols) and len(paired) * 16 < len(symbols):
                break
            blocks = blocks.copy()
            if len(paired):
                blocks[paired] = _numbered(blocks[paired], blocks[paired + 1], names)
            keep = np.ones(len(blocks), dtype=bool)
            keep[paired + 1] = False
            starts, symbols = starts[heads[keep]], blocks[keep]
            _, symbols = np.unique(symbols, return_inverse=True)
            names = int(symbols.max(initial=-1)) + 1
        self.depth = len(levels)
        self.first = np.cumsum([0, *(len(level[0]) for level in levels)])
        self.keys = np.concatenate([level[0] + k * (self.length + 1) for k, level in enumerate(levels)])
        self.symbols, self.sizes, self.before, self.after = (
            np.concatenate([level[i] for level in levels]) for i in range(1, 5)
        )

    def _at(self, level: np.ndarray, place: np.ndarray, back: bool) -> tuple[np.ndarray, np.ndarray]:
        """The symbols that start (``back``: end) at the places, and whether there are any."""
        found = np.searchsorted(self.keys, level * (self.length + 1) + place)
        inside = found < self.first[level + 1]
        exact = inside & (self.keys[np.minimum(found, len(self.keys) - 1)] == level * (self.length + 1) + place)
        if back:
            # The text's end starts no symbol, but one ends there.
            return np.maximum(found - 1, 0), (exact | (place == self.length)) & (found > self.first[level])
        return np.minimum(found, len(self.keys) - 1), exact

    def common(self, a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
        """Length of the longest equal passages starting at ``a`` and ``b``, or with ``back`` ending before them."""
        a, b = a.copy(), b.copy()
        length = np.zeros(len(a), dtype=np.int64)
        level = np.zeros(len(a), dtype=np.int64)
        climbing = np.ones(len(a), dtype=bool)
        open_ = np.arange(len(a))
        limits = self.before if back else self.after
        while len(open_):
            at = level[open_]
            x, x_there = self._at(at, a[open_], back)
            y, y_there = self._at(at, b[open_], back)
            equal = x_there & y_there & (self.symbols[x] == self.symbols[y])
            # Climb while the symbols above are equal too; else jump over this one and its equal neighbours.
            up = equal & climbing[open_] & (at + 1 < self.depth)
            jump = equal & ~up
            step = np.where(jump, self.sizes[x] * np.minimum(limits[x], limits[y]), 0)
            length[open_] += step
            step = -step if back else step
            a[open_] += step
            b[open_] += step
            climbing[open_] = np.where(jump, True, up)
            level[open_] = at + np.where(up, 1, np.where(jump, 0, -1))
            open_ = open_[level[open_] >= 0]
        return length


def _candidates(symbols: np.ndarray, period: int) -> np.ndarray:
    """Multiples of ``period`` whose word comes again at the next ones, as often as the shortest run needs."""
    grid = symbols[::period]
    same = grid[1:] == grid[:-1]
    found = same[: 2 - MIN_PERIODS].copy()
    for k in range(1, MIN_PERIODS - 1):
        found &= same[k : len(found) + k]
    return np.flatnonzero(found) * period


def _extend(grammar: Grammar, places: np.ndarray, periods: np.ndarray) -> Iterator[np.ndarray]:
    """Rows (start, end, period) of the stretches around the candidates, which come in order of period and place."""
    while len(places):
        # One place of each row of neighbours; those inside the stretch it finds need no look of their own.
        first = np.r_[True, (np.diff(places) != periods[1:]) | (np.diff(periods) != 0)]
        heads, steps = places[first], periods[first]
        starts = heads - grammar.common(heads, heads + steps, back=True)
        ends = heads + steps + grammar.common(heads, heads + steps)
        yield np.stack([starts, ends, steps], axis=1)
        left = places + periods > ends[np.cumsum(first) - 1]
        places, periods = places[left], periods[left]


def find_runs(symbols: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Rows (start, end, period) of all runs, in order of start and period.

    ``symbols`` holds texts behind each other, longest first, each followed by a
    symbol found nowhere else; ``bounds`` are the texts' ends, those included.
    """
    grammar = Grammar(symbols)
    lengths = np.diff(np.r_[0, bounds]) - 1
    longest = int(lengths[0]) // MIN_PERIODS
    texts = np.searchsorted(-lengths, -MIN_PERIODS * np.arange(longest + 1), side="right")
    found, waiting, places_waiting = [np.empty((0, 3), dtype=np.int64)], [], 0
    for period in range(1, longest + 1):
        places = _candidates(symbols[: bounds[texts[period] - 1]], period)
        if len(places):
            waiting.append((places, np.full(len(places), period)))
            places_waiting += len(places)
        if waiting and (places_waiting > WORDS_AT_ONCE or period == longest):
            found += _extend(grammar, *map(np.concatenate, zip(*waiting)))
            waiting, places_waiting = [], 0
    runs = np.concatenate(found)
    runs = runs[runs[:, 1] - runs[:, 0] >= np.maximum(MIN_WORDS, MIN_PERIODS * runs[:, 2])]
    # A stretch with a period also keeps its multiples: the smallest comes first.
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    runs = runs[np.r_[True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1)][: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _describe(words: list[bytes], runs: np.ndarray) -> tuple:
    listed = "".join(f"{start},{end - start},{period}\n" for start, end, period in runs.tolist())
    best = (None,) * 4
    if len(runs):
        change = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        words = [word for word, keep in zip(words, kept.tolist()) if keep]
        start, end, period = min(runs.tolist(), key=lambda run: (-Fraction(run[1] - run[0], run[2]), run[0], run[2]))
        best = (start, end - start, period, 1000 * (end - start) // period)
    collapsed = b" ".join(words)
    return len(runs), *best, hashlib.sha256(listed.encode()).hexdigest(), collapsed.decode()


def describe_runs(texts: list[str | None]) -> list[tuple]:
    """For each text: number of runs, the most repetitive one, a hash of all, and the text with one period left of each."""
    split = [(text or "").encode().split() for text in texts]
    order = sorted(range(len(split)), key=lambda i: -len(split[i]))
    used = [i for i in order if len(split[i]) >= MIN_WORDS]
    runs = {i: np.empty((0, 3), dtype=np.int64) for i in order}
    if used:
        words = pa.array([word for i in used for word in (*split[i], b" ")], pa.binary())
        symbols = words.dictionary_encode().indices.to_numpy().astype(np.int64)
        bounds = np.cumsum([len(split[i]) + 1 for i in used])
        symbols[bounds - 1] = int(symbols.max()) + 1 + np.arange(len(used))
        found = find_runs(symbols, bounds)
        edges = np.searchsorted(found[:, 0], np.r_[0, bounds])
        for i, first, last, begin in zip(used, edges, edges[1:], np.r_[0, bounds]):
            runs[i] = found[first:last] - [begin, begin, 0]
    return [_describe(tokens, runs[i]) for i, tokens in enumerate(split)]


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: its runs, and its words with every run cut to its first period.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (thousandths of
    length by period) describe the run with most repetitions, the first of
    equals. ``runs_sha256`` hashes a line ``start,length,period`` per run.
    """
    fields = ["n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "text"]
    types = [pa.int64()] * 5 + [pa.string()] * 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1)
            # A word takes about six bytes.
            sizes = np.cumsum(pc.binary_length(texts.fill_null("")).to_numpy()) // (6 * WORDS_AT_ONCE)
            cuts = np.r_[0, np.flatnonzero(np.diff(sizes)) + 1, len(texts)].tolist()
            for first, last in zip(cuts, cuts[1:]):
                if first < last:
                    rows = zip(*describe_runs(texts.slice(first, last - first).to_pylist()))
                    columns = [pa.array(column, kind) for column, kind in zip(rows, types)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(first, last - first), *columns], ["doc_id", *fields]
                    )

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {', '.join(f'{name} bigint' for name in fields[:5])}, runs_sha256 string, text string"
    return docs.select("doc_id", "text").mapInArrow(run, schema)
