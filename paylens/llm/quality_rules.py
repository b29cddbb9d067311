"""Rule-based quality filter that runs its cheapest, most selective rules first.

Every rule is a condition on one text. A document is rejected when any rule
holds, so the order changes the cost of a run but never its result. The order
comes from a sample: each rule is timed on it and ranked by rejected documents
per second. The cascade is one CASE expression, which stops at the first rule
that holds.

NULL and empty texts have no words and fail the length rule. Rows are judged
one by one, so repeated rows, NULL ids and extra columns make no difference.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import WHITE_SPACE, let, read_table, windows, words
from paylens.sources.workspace import checkpoint_dir

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
SAMPLE_ROWS = 1000
SAMPLE_CHARACTERS = 2_000

Measure = Callable[[str], Column]


def _repeated_words(tokens: Column) -> Column:
    """Words inside runs of WINDOW words that occur at least twice in the text, the first occurrence included."""

    def covered(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def starts(ranked: Column) -> Column:
            same = lambda x, other: F.coalesce(F.get(ranked, other)["h"] == x["h"], F.lit(False))
            repeated = F.filter(ranked, lambda x, k: same(x, k - 1) | same(x, k + 1))
            return F.sort_array(F.transform(repeated, lambda x: x["i"]))

        def total(begins: Column) -> Column:
            reach = F.transform(
                begins, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(begins, k + 1) - p, F.lit(WINDOW)))
            )
            return F.aggregate(reach, F.lit(0), lambda a, b: a + b)

        return let(let(placed, starts), total)

    return let(
        windows(tokens, WINDOW),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(covered(h)),
    )


def _repeated_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "")
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def _only(text: Column, kept: str) -> Column:
    """How many characters of the regex class ``kept`` the text has."""
    return F.length(F.regexp_replace(text, f"[^{kept}]+", ""))


def _word_measures(tokens: Column) -> Column:
    return F.struct(
        F.size(tokens).cast("bigint").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("bigint").alias("word_chars"),
        _repeated_words(tokens).cast("bigint").alias("n_repeat_words"),
    )


def measure(text: Column, name: str) -> Column:
    """One measure of a text, on its own."""
    text = F.coalesce(text, F.lit(""))
    return {
        "n_words": lambda: F.size(words(text)),
        "n_repeat_words": lambda: let(words(text), _repeated_words),
        "n_symbols": lambda: _only(text, "#*$%&|<>"),
        "n_dup_lines": lambda: _repeated_lines(text),
        "n_lines": lambda: F.size(F.split(text, "\n")),
        "n_capitals": lambda: _only(text, r"\p{Lu}"),
        "n_letters": lambda: _only(text, r"\p{L}"),
    }[name]()


RULES: dict[str, Callable[[Measure], Column]] = {
    "too_few_words": lambda m: m("n_words") < MIN_WORDS,
    "repeated_passages": lambda m: m("n_repeat_words") * 100 > m("n_words") * MAX_REPEATED_PERCENT,
    "symbols": lambda m: m("n_symbols") * 10 > m("n_words"),
    "repeated_lines": lambda m: m("n_dup_lines") * 2 > m("n_lines"),
    "capitals": lambda m: m("n_capitals") * 2 > m("n_letters"),
}


def order_rules(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Rule names by rejected documents per second, highest first, measured on up to ``sample_rows`` rows.

    Only the order of evaluation depends on the sample, never a verdict. So
    the first rows that are found will do, up to SAMPLE_CHARACTERS of each.
    """
    spark = docs.sparkSession
    start = F.coalesce(F.substr("text", F.lit(1), F.lit(SAMPLE_CHARACTERS)), F.lit(""))
    texts = [row.text for row in docs.select(start.alias("text")).take(sample_rows)]
    if not texts:
        return list(RULES)
    checkpoint_dir(spark)
    sample = spark.sql("SELECT explode(:texts) AS text", {"texts": texts}).checkpoint()

    def measured(value: Column) -> tuple[int, float]:
        """The value's sum, and the shorter time of two runs, as the first one compiles code."""
        seconds = []
        for _ in range(2):
            began = time.perf_counter()
            total = sample.agg(F.sum(value)).first()[0] or 0
            seconds.append(time.perf_counter() - began)
        return total, min(seconds)

    _, start_up = measured(F.length("text"))
    worth = {}
    for name, rule in RULES.items():
        count, seconds = measured(rule(partial(measure, F.col("text"))).cast("int"))
        worth[name] = count / max(seconds - start_up, 0.001)
    return sorted(RULES, key=worth.get, reverse=True)


def rejected_by(order: list[str], measure_of: Measure) -> Column:
    """The first rule in ``order`` that a document breaks, or NULL; later rules are not evaluated."""
    cascade = F
    for name in order:
        cascade = cascade.when(RULES[name](measure_of), F.lit(name))
    return cascade


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows that no rule rejects, with their columns unchanged."""
    verdict = rejected_by(order_rules(docs), partial(measure, F.col("text")))
    return docs.filter(verdict.isNull())


def measure_documents(docs: DataFrame) -> DataFrame:
    """Every row's measures, whether it fails the length and repetition rules, and the cascade's verdict."""
    order = order_rules(docs)
    text = F.coalesce(F.col("text"), F.lit(""))
    measured = docs.select("doc_id", text.alias("text"), let(words(text), _word_measures).alias("m")).select(
        "doc_id",
        "text",
        "m.*",
        measure(text, "n_symbols").cast("bigint").alias("n_symbols"),
        measure(text, "n_dup_lines").cast("bigint").alias("n_dup_lines"),
    )
    ready = {"n_words", "n_repeat_words", "n_symbols", "n_dup_lines"}
    verdict = rejected_by(order, lambda name: F.col(name) if name in ready else measure(F.col("text"), name))
    known = lambda name: F.col(name)
    failed = RULES["too_few_words"](known) | RULES["repeated_passages"](known)
    return measured.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        verdict.alias("rejected_by"),
    ).select("*", F.col("rejected_by").isNull().alias("kept"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return measure_documents(read_table(spark, folder, "documents"))
