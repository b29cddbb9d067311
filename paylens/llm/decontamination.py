"""Finds benchmark passages in documents, also with other numbers, names and units.

Texts are turned into templates: numbers, names and units become typed
placeholders, punctuation goes and letters are lower-cased. Windows of five
template words are matched by hash, and so are the same windows with their
values left in, which finds copies whose capitals or line breaks hide the names.
In documents that share enough windows with a benchmark item the values are then
compared: along one alignment every value of the item should always stand for
the same value of the document. Windows with a value that stands for another
than most often do not count. A document contains an item when at least 80% of
the item's windows are found this way, either of all or of those with at least
three plain words; with fewer, only the values tell a window from others.

In scripts written without spaces every letter is a word. Items of two to four
words are one window and found word for word. An item of one word is no passage
and never found. NULL and empty texts contain nothing. A text is judged by its
content alone, so repeated rows share one verdict and ids may be missing.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import broadcast_if_small, let, read_table, windows
from paylens.sources.workspace import checkpoint_dir

WINDOW = 5
PLAIN_WORDS = 3
MIN_SHARE = 0.8
WINDOWS_AT_ONCE = 1_000_000

# Private-use characters, which no text needs, stand for the three kinds of values.
NAME, NUMBER, UNIT = "\ue000", "\ue001", "\ue002"
UNITS = (
    "km|cm|mm|m|miles?|mi|feet|ft|inch(?:es)?|kg|g|mg|pounds?|lbs?|tons?|l|ml|litres?|liters?|gallons?"
    "|seconds?|minutes?|hours?|days?|weeks?|months?|years?|euros?|dollars?|cents?|percent"
)
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"


def _spaced(text: Column) -> Column:
    """The text with spaces around letters of scripts that are written without; empty for NULL."""
    foreign = (F.octet_length(text) > F.length(text)) & text.rlike(UNSPACED)
    return F.when(foreign, F.regexp_replace(text, f"({UNSPACED})", " $1 ")).otherwise(F.coalesce(text, F.lit("")))


def _marked(text: Column) -> Column:
    """The text with placeholders; white space, and so the number of words, is unchanged."""
    text = F.regexp_replace(text, r"(?<=[\p{Ll},] )\p{Lu}\p{Ll}+", NAME)
    text = F.regexp_replace(text, r"\d+(?:[.,:]\d+)*", NUMBER)
    return F.regexp_replace(text, rf"(?<={NUMBER} ?)(?:{UNITS})(?!\p{{L}})", UNIT)


def _plain(text: Column) -> Column:
    return F.lower(F.regexp_replace(text, rf"[^\p{{L}}\s{NAME}{NUMBER}{UNIT}]+", ""))


def _values(text: Column) -> Column:
    """The text in lower case, with punctuation only inside numbers; as many words stay as in the template."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\d\s.,:]+|[.,:](?!\d)|(?<!\d)[.,:]", ""))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, r"\s+"), "")


def _hashes(text: Column, short: list[int]) -> Column:
    """Hashes of a text's windows, as templates and with their values, and of its runs of the ``short`` lengths.

    Templates differ from values only in words with a placeholder, so only windows around those are hashed again.
    """

    def around_slots(t: Column, v: Column) -> Column:
        last = F.size(t) - WINDOW  # start of the last window
        slots = F.filter(F.transform(t, lambda word, i: F.when(_is_marked(word), i)), lambda i: i.isNotNull())
        starts = F.flatten(
            F.transform(slots, lambda i: F.sequence(F.greatest(i - (WINDOW - 1), F.lit(0)), F.least(i, last)))
        )
        hashes = F.transform(F.array_distinct(starts), lambda start: F.xxhash64(F.slice(v, start + 1, WINDOW)))
        return F.when(last >= 0, hashes).otherwise(F.array().cast("array<bigint>"))

    def cut(spaced: Column) -> Column:
        marked = let(_marked(spaced), lambda x: F.struct(x.alias("text"), _is_marked(x).alias("has_slots")))
        return let(
            marked,
            lambda m: let(
                _words(_plain(m["text"])),
                lambda t: let(
                    F.when(m["has_slots"], _words(_values(spaced))).otherwise(t),
                    lambda v: F.concat(
                        windows(t, WINDOW),
                        F.when(m["has_slots"], around_slots(t, v)).otherwise(F.array().cast("array<bigint>")),
                        *(windows(v, length) for length in short),
                    ),
                ),
            ),
        )

    return let(_spaced(text), cut)


def _aligned_windows(texts: DataFrame, key: str, short: list[int] | None = None) -> DataFrame:
    """(key, window hash, position, words, whether enough of them are plain) of every window of few texts.

    A word has its template, its value and its place. Windows with placeholders
    have two hashes and rows. Without ``short`` lengths, texts shorter than a
    window are one window.
    """
    text = _spaced(F.col("text"))
    paired = let(
        text,
        lambda x: F.arrays_zip(
            F.transform(F.split(_marked(x), r"\s"), _plain).alias("t"), F.transform(F.split(x, r"\s"), _values).alias("v")
        ),
    )
    words = F.transform(
        F.filter(paired, lambda word: word["t"] != ""),
        lambda word, i: F.struct(word["t"].alias("t"), word["v"].alias("v"), i.alias("at")),
    )

    def cut(word: Column) -> Column:
        def rows(part: str, length: int) -> Column:
            return let(
                F.transform(word, lambda x: x[part]),
                lambda items: F.transform(
                    windows(items, length),
                    lambda h, i: F.struct(
                        h.alias("window"), i.alias("position"), F.slice(word, i + 1, length).alias("words")
                    ),
                ),
            )

        if short is None:
            less = [F.when(F.size(word) == n, rows("v", n)).otherwise(F.slice(rows("v", n), 1, 0)) for n in range(2, WINDOW)]
        else:
            less = [rows("v", n) for n in short]
        return F.concat(rows("t", WINDOW), rows("v", WINDOW), *less)

    plain = F.size(F.filter("words", lambda word: ~_is_slot(word))) >= PLAIN_WORDS
    found = texts.select(key, F.explode(let(words, cut)).alias("w")).select(key, "w.*")
    return found.withColumn("plain", plain & (F.size("words") == WINDOW))


def _is_marked(text: Column) -> Column:
    return text.contains(NAME) | text.contains(NUMBER) | text.contains(UNIT)


def _is_slot(word: Column) -> Column:
    return _is_marked(word["t"])


def _consistent(windows_found: Column) -> Column:
    """The windows of one alignment whose values all stand for what they stand for most often; on a tie, for themselves."""

    def without_rare(values: Column) -> Column:
        def votes(pairs: Column) -> Column:
            return F.transform(
                pairs,
                lambda pair: F.struct(
                    F.size(F.filter(values, lambda x: (x["item"] == pair["item"]) & (x["doc"] == pair["doc"]))).alias("n"),
                    (pair["item"] == pair["doc"]).alias("same"),
                    pair["doc"].alias("doc"),
                    pair["item"].alias("item"),
                ),
            )

        def outvoted(counted: Column) -> Column:
            return F.filter(counted, lambda a: F.exists(counted, lambda b: (a["item"] == b["item"]) & (a < b)))

        pairs = F.array_distinct(F.transform(values, lambda x: F.struct(x["item"].alias("item"), x["doc"].alias("doc"))))
        return let(
            let(let(pairs, votes), outvoted),
            lambda rare: F.filter(
                windows_found,
                lambda window: ~F.exists(
                    window["values"],
                    lambda x: F.exists(rare, lambda y: (x["item"] == y["item"]) & (x["doc"] == y["doc"])),
                ),
            ),
        )

    return let(F.array_distinct(F.flatten(F.transform(windows_found, lambda x: x["values"]))), without_rare)


def contaminated_texts(texts: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(text_key, item_id, share, changed_values) for every distinct text and benchmark item it contains.

    ``text_key`` is the text's 64-bit hash. ``changed_values`` tells that some
    number, name or unit differs from the item. The benchmark's windows are
    broadcast in blocks of bounded size, each matched against all texts.
    """
    checkpoint_dir(texts.sparkSession)
    items = _aligned_windows(benchmark.select("item_id", "text").distinct(), "item_id")
    items = items.filter(F.col("plain") | (F.col("window") == F.xxhash64(F.transform("words", lambda word: word["v"]))))
    items = items.dropDuplicates(["item_id", "window", "position"]).checkpoint()
    sizes = (
        items.select("item_id", "position", "plain")
        .distinct()
        .groupBy("item_id")
        .agg(F.count("*").alias("item_windows"), F.count_if("plain").alias("plain_windows"))
    )
    lengths = items.select(F.size("words").alias("n")).distinct().filter(F.col("n") < WINDOW).collect()
    short = sorted(row.n for row in lengths)
    hashes = items.select("window").distinct().checkpoint()
    blocks = max(1, math.ceil(hashes.count() / WINDOWS_AT_ONCE))

    keyed = texts.select(F.xxhash64("text").alias("text_key"), "text").filter("text IS NOT NULL")
    found = None
    for block in range(blocks):
        wanted = F.broadcast(hashes.filter(F.pmod("window", F.lit(blocks)) == block))
        hits = (
            keyed.select("text_key", F.explode(_hashes(F.col("text"), short)).alias("window"))
            .join(wanted, "window")
            .distinct()
        )
        found = hits if found is None else found.unionByName(hits)
    found = found.checkpoint()

    shared = found.join(items, "window").select("text_key", "item_id", "position", "plain").distinct()
    share = F.greatest(F.col("matched") / F.col("item_windows"), F.try_divide("matched_plain", "plain_windows"))
    matched = (F.count("*").alias("matched"), F.count_if("plain").alias("matched_plain"))
    likely = (
        shared.groupBy("text_key", "item_id")
        .agg(*matched)
        .join(sizes, "item_id")
        .filter(share >= MIN_SHARE)
        .select("text_key", "item_id")
        .checkpoint()
    )

    wanted = broadcast_if_small(likely.select("text_key").distinct())
    suspects = keyed.join(wanted, "text_key", "left_semi").dropDuplicates(["text_key"])
    places = _aligned_windows(suspects, "text_key", short).select(
        "text_key", "window", F.col("position").alias("place"), F.col("words").alias("doc_words")
    )
    pairs = places.join(items, "window").join(likely, ["text_key", "item_id"])
    values = F.filter(
        F.zip_with(
            "words", "doc_words", lambda a, b: F.struct(a["t"].alias("t"), a["at"].alias("at"), a["v"].alias("item"), b["v"].alias("doc"))
        ),
        _is_slot,
    )
    aligned = pairs.groupBy("text_key", "item_id", (F.col("place") - F.col("position")).alias("shift")).agg(
        F.collect_set(F.struct("position", "plain", values.alias("values"))).alias("found")
    )
    return (
        aligned.select(
            "text_key",
            "item_id",
            F.exists("found", lambda x: F.exists(x["values"], lambda y: y["item"] != y["doc"])).alias("changed"),
            F.explode(_consistent(F.col("found"))).alias("window"),
        )
        .groupBy("text_key", "item_id", "window.position", "window.plain")
        .agg(F.min("changed").alias("changed"))
        .groupBy("text_key", "item_id")
        .agg(*matched, F.min("changed").alias("changed_values"))
        .join(sizes, "item_id")
        .select("text_key", "item_id", share.alias("share"), "changed_values")
        .filter(F.col("share") >= MIN_SHARE)
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with their columns unchanged."""
    found = broadcast_if_small(contaminated_texts(docs, benchmark).select("text_key").distinct())
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that contains a benchmark item, with the item and how much of it was found."""
    docs = read_table(spark, folder, "documents")
    found = contaminated_texts(docs, read_table(spark, folder, "benchmark")).checkpoint()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key")).join(found, "text_key").drop("text_key")
