"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

Fingerprints that differ in at most four bits are linked. Cut into three
segments, two such fingerprints differ in at most one bit of the first or of
the second segment, or agree in the third. So each fingerprint is looked up
under its own segments and, for the first two, under all values one bit away;
matches are then compared in full. Nothing within the distance is missed.

The more fingerprints there are, the more share a segment by chance. Large
corpora are therefore cut into two wide segments, with at most two different
bits in the first or one in the second. That takes more lookups, which then
find hardly anything but real neighbours; the links are the same.
"""

from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from xxhash import xxh64_intdigest

from retail_kpis.llm.components import components
from retail_kpis.llm.corpus import documents
from retail_kpis.session import shared_dir

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
SEED = 42
#: Ways to cut fingerprints: lowest bit, number of bits, and radius of the ball that is looked up, of each segment.
NARROW = ((42, 22, 1), (21, 21, 1), (0, 21, 0))
WIDE = ((32, 32, 2), (0, 32, 1))

_SMALL = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half the hashes of the text's word shingles; 0 without words."""
    split = (text or "").encode("utf-8", "replace").translate(_SMALL).split()
    if not split:
        return 0
    joined = b" ".join(split)
    if len(split) <= words:
        return xxh64_intdigest(joined, SEED)
    blanks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts, ends = [0, *(blanks + 1).tolist()], [*blanks.tolist(), len(joined)]
    hashes = np.array([xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])], ">u8")
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        counts += np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprint_bits(text: Column) -> Column:
    """The fingerprint as a signed 64-bit integer."""

    @F.pandas_udf("long")
    def bits(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint(t) for t in texts], np.uint64).astype(np.int64))

    return bits(text)


def _segment(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(F.lit((1 << width) - 1))


def lookups_and_matches(segments: tuple, prints: int) -> float:
    """Lookups for each of so many fingerprints, and what they find by chance."""
    return sum(comb(width, n) * (1 + prints / 2**width) for _, width, radius in segments for n in range(radius + 1))


def link_fingerprints(prints: DataFrame, segments: tuple | None = None) -> DataFrame:
    """Pairs of ``rep`` whose ``bits`` differ in at most four places. ``prints`` holds each fingerprint once.

    ``segments``: how to cut them, by default in the way that compares fewest.
    """
    if segments is None:
        count = prints.count()
        segments = min(NARROW, WIDE, key=lambda s: lookups_and_matches(s, count))
    own, balls = [], []
    for k, (low, width, radius) in enumerate(segments):
        value = _segment(F.col("bits"), low, width) + F.lit(k << 32)
        own.append(value)
        changes = [sum(1 << i for i in bits) for n in range(radius + 1) for bits in combinations(range(width), n)]
        balls.append(F.transform(F.lit(changes).cast("array<long>"), value.bitwiseXOR))
    table = prints.select(F.explode(F.array(*own)).alias("key"), F.col("bits").alias("b_bits"), F.col("rep").alias("b"))
    probes = prints.select(F.explode(F.concat(*balls)).alias("key"), F.col("bits").alias("a_bits"), F.col("rep").alias("a"))
    near = F.bit_count(F.col("a_bits").bitwiseXOR(F.col("b_bits"))) <= MAX_DISTANCE
    return probes.join(table, (probes.key == table.key) & (F.col("a") < F.col("b")) & near).select("a", "b")


def group_fingerprints(prints: DataFrame) -> DataFrame:
    """Add ``group``: the smallest fingerprint that each one reaches by links. ``prints`` holds each fingerprint once."""
    roots = components(link_fingerprints(prints.select("bits", F.col("bits").alias("rep"))))
    return (prints.join(roots, prints.bits == roots.node, "left")
            .withColumn("group", F.coalesce("component", "bits")).drop("node", "component"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Fingerprint and component of every document: the smallest id that it reaches by links.

    Equal fingerprints are linked once. Texts without words share fingerprint zero
    and are linked like any others. Rows with repeated ids are judged each by their
    own text; a null id is never a component, so a row's component is null only if
    all that it reaches have null ids. Other columns are not read.
    """
    shared_dir(docs.sparkSession)
    marked = docs.select(F.col("doc_id").cast("long"), fingerprint_bits(F.col("text")).alias("bits")).checkpoint()
    prints = group_fingerprints(marked.groupBy("bits").agg(F.min("doc_id").alias("least")).checkpoint())
    of_group = prints.groupBy("group").agg(F.min("least").alias("component_id"))
    return marked.join(prints.join(of_group, "group").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id. Documents without id stay.

    Different texts with the same id are different documents.
    """
    shared_dir(docs.sparkSession)
    copy = "_copy"
    while copy in docs.columns:
        copy += "_"
    marked = docs.where("doc_id is not null").select(F.struct("doc_id", F.xxhash64("text").alias(copy)).alias("first"),
                                                     fingerprint_bits(F.col("text")).alias("bits"))
    prints = group_fingerprints(marked.groupBy("bits").agg(F.min("first").alias("first")).checkpoint())
    kept = prints.groupBy("group").agg(F.min("first").alias("first")).select("first.*")
    row = F.row_number().over(Window.partitionBy("doc_id", copy).orderBy("doc_id"))
    named = (docs.withColumn(copy, F.xxhash64("text")).join(kept, ["doc_id", copy], "left_semi")
             .withColumn(copy, row).where(F.col(copy) == 1).select(*docs.columns))
    return named.unionByName(docs.where("doc_id is null"))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents in the corpus."""
    return near_duplicates(documents(spark, folder))
