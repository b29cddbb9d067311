"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; two documents are linked when theirs differ in at
most two. Candidates come from an embedding: the fingerprint is cut into 16
segments of four bits and each is replaced by its number of one bits. The
Manhattan distance of two such vectors never exceeds the bit distance of the
fingerprints, and two vectors at distance two or less have a common grid point
within one step of both. Every fingerprint therefore visits its own grid point
and the neighbouring ones, and only those that meet another fingerprint there
are verified. Two differing bits touch at most two of three groups of segments,
so one group is equal in full: fingerprints meet only where its bits agree too,
which keeps chance meetings rare in large corpora.

Verification is exact and writes no pairs: fingerprints at most two bits apart
share a value within one flipped bit of both, so each is linked to the smallest
one around each such value, which at most 65 can surround. A group of many
thousand copies costs no more per document than any other.

Equal fingerprints are merged before the search. Texts without words, NULL
included, have fingerprint zero. Repeated ids keep their rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paylens.llm.components import connected_components
from paylens.llm.text import read_table
from paylens.sources.workspace import checkpoint_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
# Bits of the three groups of segments.
GROUPS = ((0, 20), (20, 40), (40, 64))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The text's SimHash: bit k is set when over half of its shingles' XXH64 values have it set."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum([len(token) + 1 for token in tokens]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[shingle_words - 1 :].tolist())] or [
        digest(joined, SEED)
    ]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as BIGINT) of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(text.as_py(), shingle_words) for text in batch.column(1)]
            signed = np.array(values, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, fingerprint bigint")


def _grid_points() -> str:
    """SQL array of the grid points within one step of ``point``, whose hexadecimal digits are the segments' counts.

    Segments of the group in column ``part`` stay as they are; their steps are NULL.
    """
    steps = [
        f"CASE WHEN part != {part} AND (shiftright(point, {shift}) & 15) {test} THEN point {sign} {1 << shift}L END"
        for part, (first, end) in enumerate(GROUPS)
        for shift in range(first, end, 4)
        for sign, test in (("+", "< 4"), ("-", "> 0"))
    ]
    return f"array(point, {', '.join(steps)})"


def close_fingerprints(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that connect exactly the distinct ``fingerprint`` values within MAX_BITS bits of each other."""
    # One bit of every segment, added over its four positions: each hexadecimal digit then holds a segment's count.
    counts = " + ".join(f"(shiftrightunsigned(fingerprint, {k}) & {0x1111111111111111}L)" for k in range(4))
    # A count of partitions keeps this small table, which grows many rows, from being read in a few tasks.
    tasks = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = " ".join(
        f"WHEN {part} THEN shiftrightunsigned(shiftleft(fingerprint, {64 - end}), {64 - end + first})"
        for part, (first, end) in enumerate(GROUPS)
    )
    cells = (
        nodes.repartition(tasks, "fingerprint")
        .selectExpr("fingerprint", f"{counts} AS point", f"explode(sequence(0, {len(GROUPS) - 1})) AS part")
        .selectExpr("fingerprint", "part", f"explode({_grid_points()}) AS near")
        .filter("near IS NOT NULL")
        .selectExpr("fingerprint", f"xxhash64(part, CASE part {bits} END, near) AS cell")
    )
    shared = cells.groupBy("cell").agg(F.min("fingerprint").alias("lo"), F.max("fingerprint").alias("hi"))
    candidates = cells.join(shared.filter("lo != hi").select("cell"), "cell").select("fingerprint").distinct()
    around = candidates.selectExpr(
        "fingerprint",
        "explode(concat(array(fingerprint), transform(sequence(0, 63), i -> fingerprint ^ shiftleft(1L, i)))) AS centre",
    )
    nearest = around.groupBy("centre").agg(F.collect_set("fingerprint").alias("members")).filter("size(members) > 1")
    return (
        nearest.select(F.explode("members").alias("a"), F.array_min("members").alias("b")).filter("a != b").distinct()
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row.

    ``component_id`` is the smallest id reachable over links of at most
    MAX_BITS differing bits, NULL when no document of the group has an id.
    """
    checkpoint_dir(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    groups = connected_components(close_fingerprints(nodes.select("fingerprint")))
    labelled = nodes.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")
    )
    smallest = labelled.groupBy("component").agg(F.min("first_id").alias("component_id"))
    ids = labelled.join(smallest, "component").select("fingerprint", "component_id")
    return marked.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id.

    Rows are told apart by id and text, so an id with two different texts keeps
    both. Rows without an id come after all others.
    """
    row_key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64("text").alias("text_key"))
    found = near_duplicates(docs.select(row_key.alias("doc_id"), "text")).checkpoint()
    several = found.groupBy("doc_id").agg(
        F.count("*").alias("n"), F.max(F.col("doc_id") != F.col("component_id")).alias("copy")
    )
    copies = several.filter("copy").select(F.col("doc_id").alias("copy_key"))
    repeated = several.filter("n > 1 AND NOT copy").select(F.col("doc_id").alias("repeated_key"))
    left = docs.join(copies, row_key == copies["copy_key"], "left_anti")
    single = left.join(repeated, row_key == repeated["repeated_key"], "left_anti")
    first_rows = left.join(repeated, row_key == repeated["repeated_key"], "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(first_rows)


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint, as 16 hexadecimal digits, and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
