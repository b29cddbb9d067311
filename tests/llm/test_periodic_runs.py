"""Periodic runs against a word-by-word search; all texts are made up for the tests."""

import hashlib
from fractions import Fraction

import numpy as np

from paylens.llm.periodic_runs import Grammar, collapse_runs, describe_runs

COLUMNS = "doc_id bigint, text string, start string, n_runs int, period int"


def brute_force(text):
    words = (text or "").encode().split()
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end), period)
            start = max(start + 1, end - period + 1)
    rows = sorted((start, end - start, period) for (start, end), period in runs.items())
    best = min(rows, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    dropped = {i for start, length, period in rows for i in range(start + period, start + length)}
    return (
        len(rows),
        *best,
        1000 * best[1] // best[2] if rows else None,
        hashlib.sha256("".join("%d,%d,%d\n" % row for row in rows).encode()).hexdigest(),
        b" ".join(word for i, word in enumerate(words) if i not in dropped).decode(),
    )


def made_up_texts():
    random = np.random.default_rng(5)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a b  " * 9, "a a b " * 3 + "a a", "x " * 3000]
    for _ in range(300):
        parts = []
        for _ in range(random.integers(1, 6)):
            passage = random.choice(list("abcd")[: random.integers(1, 5)], random.integers(1, 12)).tolist()
            parts += (passage * random.integers(1, 9))[: random.integers(1, 60)]
        texts.append(" ".join(parts))
    nested = "a a a a a a b"
    for _ in range(4):
        nested = " ".join([nested] * 5) + " c"
    return [*texts, nested]


def test_runs_equal_word_by_word_search():
    texts = made_up_texts()
    assert describe_runs(texts) == [brute_force(text) for text in texts]


def test_grammar_compares_passages_exactly():
    random = np.random.default_rng(6)
    symbols = np.r_[np.tile(random.integers(0, 3, 30), 20), random.integers(0, 2, 300), np.zeros(200, dtype=np.int64)]
    a, b = random.integers(0, len(symbols) + 1, (2, 2000))
    a, b = np.minimum(a, b - 1).clip(0), np.maximum(b, 1)

    def common(x, y, step):
        n = 0
        while 0 <= min(x, y) and max(x, y) < len(symbols) and symbols[x] == symbols[y] and x != y:
            x, y, n = x + step, y + step, n + 1
        return n

    apart = a != b
    a, b = a[apart], b[apart]
    grammar = Grammar(symbols)
    assert grammar.common(a, b).tolist() == [common(x, y, 1) for x, y in zip(a, b)]
    assert grammar.common(a, b, back=True).tolist() == [common(x - 1, y - 1, -1) for x, y in zip(a, b)]


def test_rows_are_handled_one_by_one(spark):
    texts = made_up_texts()[:40] * 2
    frame = spark.createDataFrame([(i % 30 or None, text, "own", 1, 2) for i, text in enumerate(texts)], COLUMNS)
    got = sorted(map(repr, map(tuple, collapse_runs(frame).collect())))
    assert got == sorted(repr((i % 30 or None, *brute_force(text))) for i, text in enumerate(texts))
    assert collapse_runs(frame.limit(0)).count() == 0
