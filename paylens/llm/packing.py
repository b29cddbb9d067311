"""Packs tokenized documents into sequences of a fixed length.

Every task tokenizes its own documents and packs them best-fit, longest piece
first: each piece goes to the fullest sequence that still has room. Sequences
that are nearly full are finished. The others travel on as items of their own
and are packed again, best-fit, by a tree of ever fewer tasks. An item never
leaves the sequence it was put in, so only sizes and small piece records move,
never tokens.

A document is its token ids followed by one end id. Only documents longer than
a sequence are cut, into full pieces and a last one that may be shorter. NULL
and empty texts are documents of the end id alone. Rows are packed one by one,
so repeated rows and ids are packed repeatedly.
"""

from __future__ import annotations

import math
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import filterfalse

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.text import read_table
from paylens.sources.workspace import checkpoint_dir

CAPACITY = 2048
END_ID = 0
NEARLY_FULL = 8
FAN_IN = 8
PIECES_PER_BLOCK = 200_000
CACHED_WORDS = 1_000_000
SEPARATOR = "\x01"
CLOSING = re.compile(rb"(?<=[a-z])([.,;:!?]+)(?=\s|$)")


def encode_words(tokenizer, words: list[str], at_once: int = 1000) -> Iterator[bytes]:
    """Token ids of each word, as little-endian 32-bit bytes.

    Many words are encoded as one text with a separator between them, which
    costs far less than one call each; words that hold the separator go alone.
    """
    mark = tokenizer.encode(SEPARATOR, add_special_tokens=False).ids[0]
    groups = [words[first : first + at_once] for first in range(0, len(words), at_once)]
    alone = [group for group in groups if any(SEPARATOR in word for word in group)]
    if alone:
        groups = [part for group in groups for part in ([[word] for word in group] if group in alone else [group])]
    joined = [f" {SEPARATOR} ".join(group) for group in groups]
    for group, encoded in zip(groups, tokenizer.encode_batch_fast(joined, add_special_tokens=False)):
        ids = np.array(encoded.ids, dtype="<u4")
        marks = np.flatnonzero(ids == mark) if len(group) > 1 else np.array([], dtype=np.int64)
        data = ids.tobytes()
        for start, end in zip([0, *(4 * marks + 4).tolist()], [*(4 * marks).tolist(), len(data)]):
            yield data[start:end]


def load_tokenizer(tokenizer_json: str):
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return tokenizer


class WordIds(dict):
    """Token ids of white-space separated words.

    The tokenizer never joins text across white space, so a word always has the
    same ids and is encoded once while it stays in this table. It lower-cases
    text and parts letters from punctuation, so capitals and punctuation behind
    a word need no entries of their own.
    """

    def __init__(self, tokenizer_json: str):
        self.tokenizer = load_tokenizer(tokenizer_json)

    def learn(self, texts: list[list[bytes]]) -> None:
        if len(self) > CACHED_WORDS:
            self.clear()
        unseen = list(filterfalse(self.__contains__, set().union(*texts)))
        self.update(zip(unseen, encode_words(self.tokenizer, [word.decode() for word in unseen])))

    def documents(self, texts: pa.Array, at_once: int = 256) -> Iterator[bytes]:
        """The ids of each text, end id included."""
        end = END_ID.to_bytes(4, "little")
        for first in range(0, len(texts), at_once):
            split = [
                CLOSING.sub(rb" \1", (text.as_py() or "").encode().lower()).split()
                for text in texts[first : first + at_once]
            ]
            self.learn(split)
            for tokens in split:
                yield b"".join(map(self.__getitem__, tokens)) + end


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """One table per Python worker, kept from task to task."""
    return WordIds(tokenizer_json)


def best_fit(sizes: np.ndarray, capacity: int = CAPACITY) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin with room for it."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]  # by free space
    occupied = 0  # bit f is set while a bin with f free places exists
    placed = np.empty(len(sizes), dtype=np.int64)
    bins = 0
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = occupied >> size
        if fitting:
            free = size + (fitting & -fitting).bit_length() - 1
            chosen = open_bins[free].pop()
            if not open_bins[free]:
                occupied ^= 1 << free
        else:
            free, chosen, bins = capacity, bins, bins + 1
        placed[item] = chosen
        free -= size
        if free:
            open_bins[free].append(chosen)
            occupied |= 1 << free
    return placed


def _pack(sizes: np.ndarray, pieces: pa.ListArray, capacity: int) -> pa.RecordBatch:
    """Packs items, each a list of pieces with places in it, into bins of the same form."""
    bins = best_fit(sizes, capacity)
    order = np.lexsort((-sizes, bins))
    sizes, bins = sizes[order], bins[order]
    first = np.flatnonzero(np.r_[True, bins[1:] != bins[:-1]])
    before = np.cumsum(sizes) - sizes
    shift = before - np.repeat(before[first], np.diff(np.r_[first, len(bins)]))
    pieces = pieces.take(pa.array(order))
    counts = pieces.value_lengths().to_numpy()
    flat = pieces.flatten()
    names = [field.name for field in flat.type]
    fields = {name: flat.field(name) for name in names}
    fields["offset"] = pa.array(fields["offset"].to_numpy() + np.repeat(shift, counts))
    ends = np.cumsum(counts)
    bounds = np.r_[0, ends[np.r_[first[1:] - 1, len(bins) - 1]]].astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(np.add.reduceat(sizes, first)),
            pa.ListArray.from_arrays(pa.array(bounds), pa.StructArray.from_arrays(list(fields.values()), names)),
        ],
        ["size", "pieces"],
    )


def _pieces(doc_ids: pa.Array, documents: Iterator[bytes], capacity: int) -> tuple[np.ndarray, pa.StructArray]:
    rows, pieces, starts, lengths, sums = [], [], [], [], []
    for row, ids in enumerate(documents):
        for piece, start in enumerate(range(0, len(ids), 4 * capacity)):
            part = ids[start : start + 4 * capacity]
            rows.append(row)
            pieces.append(piece)
            starts.append(start // 4)
            lengths.append(len(part) // 4)
            sums.append(zlib.crc32(part))
    sizes = np.array(lengths, dtype=np.int64)
    columns = [
        doc_ids.take(pa.array(rows, pa.int64())),
        pa.array(pieces, pa.int32()),
        *(pa.array(x, pa.int64()) for x in (starts, sizes, sums)),
        pa.array(np.zeros(len(rows), dtype=np.int64)),
    ]
    return sizes, pa.StructArray.from_arrays(
        columns, ["doc_id", "piece", "start", "length", "ids_crc32", "offset"]
    )


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id and offset in the sequence."""
    spark = docs.sparkSession
    checkpoint_dir(spark)
    shared = spark.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"size bigint, pieces array<struct<doc_id: {id_type}, piece: int, start: bigint, length: bigint,"
        " ids_crc32: bigint, offset: bigint>>"
    )

    def singles(pieces: pa.StructArray) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) + 1, dtype=np.int32)), pieces)

    def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(shared.value)
        waiting: list[tuple[np.ndarray, pa.StructArray]] = []
        for batch in batches:
            waiting.append(_pieces(batch.column(0), words.documents(batch.column(1)), capacity))
            if sum(len(sizes) for sizes, _ in waiting) >= PIECES_PER_BLOCK:
                yield _pack(np.concatenate([s for s, _ in waiting]), singles(pa.concat_arrays([p for _, p in waiting])), capacity)
                waiting = []
        if any(len(sizes) for sizes, _ in waiting):
            yield _pack(np.concatenate([s for s, _ in waiting]), singles(pa.concat_arrays([p for _, p in waiting])), capacity)

    def pack_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is not None and table.num_rows:
            table = table.combine_chunks()
            yield _pack(table["size"].to_numpy(), table["pieces"].chunk(0), capacity)

    room = F.col("size") < capacity - NEARLY_FULL
    packed = docs.select("doc_id", "text").mapInArrow(pack_texts, schema).checkpoint()
    finished = [packed.filter(~room)]
    underfull = packed.filter(room)
    tasks, left = packed.rdd.getNumPartitions(), underfull.count()
    settled = False
    while tasks > 1 and left > 1 and not settled:
        fewer = max(math.ceil(tasks / FAN_IN), math.ceil(left / PIECES_PER_BLOCK))
        packed = underfull.repartition(fewer).mapInArrow(pack_bins, schema).checkpoint()
        finished.append(packed.filter(~room))
        underfull = packed.filter(room)
        remaining = underfull.count()
        settled = fewer >= tasks and remaining == left
        tasks, left = fewer, remaining
    sequences = underfull
    for part in finished:
        sequences = sequences.unionByName(part)
    return (
        sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
        .select("sequence_id", F.explode("pieces").alias("p"))
        .select("p.doc_id", "p.piece", "p.start", "p.length", "p.ids_crc32", "sequence_id", "p.offset")
    )


def read_tokenizer(folder: str | None = None) -> str:
    """The word-level BPE vocabulary in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    return pack_documents(read_table(spark, folder, "documents"), read_tokenizer())
