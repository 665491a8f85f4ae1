"""Document fingerprints from closed syncmers.

A run of K characters is a closed syncmer if the smallest-hashed run of S
characters inside it lies at its start or end. Whether a run is chosen depends
on nothing around it, so two texts choose the same anchors wherever they agree.
A fingerprint keeps the anchors with the smallest hashes and their positions;
the likeness of two fingerprints is the share of anchors that both hold at the
same displacement.
"""

import hashlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from retail_kpis.llm.corpus import documents
from retail_kpis.llm.memo import slices
from retail_kpis.session import work_dir

K, S = 15, 5
#: Anchors that a fingerprint keeps.
ANCHORS = 32
#: Positions that differ by less count as the same displacement.
TOLERANCE = 64

_BASE, _SPREAD = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)
RESULT = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _SPREAD
    return values ^ (values >> np.uint64(29))


def _anchors(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text index, position and 32-bit hash of every closed syncmer. Runs never span two texts."""
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    if len(codes) < K:
        return (np.zeros(0, np.int64),) * 3
    inner = codes[:len(codes) - S + 1].copy()
    for i in range(1, S):
        inner *= _BASE
        inner += codes[i:len(codes) - S + 1 + i]
    inner = _mix(inner)
    width, least, reach = K - S + 1, inner, 1
    while reach < width:
        step = min(reach, width - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    found = np.flatnonzero((inner[:len(least)] == least) | (inner[K - S:] == least))
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    owners = np.searchsorted(ends, found, side="right")
    inside = found + K <= ends[owners]
    found, owners = found[inside], owners[inside]
    hashes = _mix((inner[found] * _BASE + inner[found + S]) * _BASE + inner[found + K - S]) >> np.uint64(32)
    return owners, found - (ends - sizes)[owners], hashes.astype(np.int64)


def fingerprints(texts: list[str]) -> list[str]:
    """``hash.position`` of the kept anchors in hexadecimal, smallest hash first.

    A repeated run counts once, where it stands first. Texts without anchors are
    fingerprinted as a whole: nothing for an empty one, else one anchor at 0.
    """
    out = []
    for rows in slices(texts):
        part = [texts[i] for i in rows]
        owners, positions, hashes = _anchors(part)
        order = np.argsort(owners << 32 | hashes, kind="stable")
        owners, positions, hashes = owners[order], positions[order], hashes[order]
        new = np.r_[True, (owners[1:] != owners[:-1]) | (hashes[1:] != hashes[:-1])][:len(owners)]
        owners, positions, hashes = owners[new], positions[new], hashes[new]
        bounds = np.searchsorted(owners, np.arange(len(part) + 1))
        for text, start, end in zip(part, bounds[:-1].tolist(), bounds[1:].tolist()):
            kept = slice(start, min(end, start + ANCHORS))
            if start < end:
                out.append(" ".join([f"{h:08x}.{p:x}" for h, p in zip(hashes[kept].tolist(), positions[kept].tolist())]))
            else:
                out.append(hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()[:8] + ".0" if text else "")
    return out


def likeness(a: str, b: str) -> float:
    """Share of common anchors, from 0 to 1, among the smallest hashes that both fingerprints can speak for.

    Only anchors at the most frequent displacement count, so text that moved as a whole still matches.
    """
    if a == b:
        return 1.0
    left, right = ({h: int(p, 16) for h, p in (x.split(".") for x in f.split())} for f in (a, b))
    if not left or not right:
        return 0.0
    smallest = sorted(left.keys() | right.keys())[:max(min(len(left), len(right)), 1)]
    moves = [right[h] - left[h] for h in smallest if h in left and h in right]
    if not moves:
        return 0.0
    centre = Counter(m // TOLERANCE for m in moves).most_common(1)[0][0]
    same = sum(abs(m // TOLERANCE - centre) <= 1 for m in moves)
    return 2 * same / (len(smallest) + same)


def edit(text: str, following: str) -> str:
    """The text with its last half replaced by as much, or all, of the start of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def compare_with_next(rows: list[tuple]) -> list[tuple]:
    """Results for all but the last of consecutive (doc_id, text) rows."""
    ids, texts = [r[0] for r in rows], [r[1] for r in rows]
    edited = [edit(a, b) for a, b in zip(texts, texts[1:])]
    prints, edited_prints = fingerprints(texts), fingerprints(edited)
    return [(ids[i], len(texts[i]), hashlib.sha256(edited[i].encode("utf-8", "replace")).hexdigest(), prints[i],
             edited_prints[i], likeness(prints[i], edited_prints[i]), likeness(prints[i], prints[i + 1]))
            for i in range(len(edited))]


_COLUMNS = [c.split()[0] for c in RESULT.split(", ")]


def _frame(rows: list[tuple], edges: list[tuple]) -> pd.DataFrame:
    """Results, and edge rows that only hold their id, place and text."""
    empty = (None,) * (len(_COLUMNS) - 1)
    every = [(*r, None, None, None) for r in rows] + [(i, *empty, part, last, text) for part, last, i, text in edges]
    out = pd.DataFrame(every, columns=[*_COLUMNS, "part", "is_last", "text"], dtype=object)
    return out.astype({"doc_id": "Int64", "n_chars": "Int64", "part": "Int64", "is_last": "boolean",
                       "near_edited": "float64", "near_next": "float64"})


def _within_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare sorted rows with the next ones of their partition; its first and last rows are also handed on."""
    from pyspark import TaskContext

    part, held = TaskContext.get().partitionId(), None
    for batch in batches:
        ids = [None if pd.isna(i) else int(i) for i in batch["doc_id"]]
        rows = list(zip(ids, [t or "" for t in batch["text"]]))
        if not rows:
            continue
        first = held is None
        rows = rows if first else [held, *rows]
        held = rows[-1]
        texts = [r[1] for r in rows]
        edges = [(part, False, *rows[0])] if first else []
        for piece in slices(texts):
            yield _frame(compare_with_next(rows[piece.start:piece.stop + 1]), edges)
            edges = []
    if held is not None:
        yield _frame([], [(part, True, *held)])


def _across_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [compare_with_next([(None if pd.isna(i) else int(i), t), (None, n)])[0]
                for i, t, n in zip(batch["doc_id"], batch["text"], batch["following"])]
        yield pd.DataFrame(rows, columns=_COLUMNS).astype({"doc_id": "Int64"})


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, compared with each other and with the next document's.

    Documents follow each other by descending id, null ids last and equal ids by a
    hash of their text; the first follows the last. Null text counts as empty. Texts
    are shuffled once, into ranges of ids; only the first and last row of each range
    meet again to be compared across it. Results are kept in a table in the shared folder. Other columns are not read.
    """
    order = [F.desc_nulls_last("doc_id"), F.xxhash64("text").asc()]
    ranged = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    table = work_dir(docs.sparkSession, "document_fingerprints")
    (ranged.mapInPandas(_within_parts, f"{RESULT}, part long, is_last boolean, text string")
     .write.option("compression", "zstd").parquet(table))
    found = docs.sparkSession.read.parquet(table)
    edges = found.where("part is not null").select("doc_id", "part", "is_last", "text")
    by_part = Window.orderBy("part")
    firsts = edges.where("not is_last").select("part", F.col("text").alias("head"))
    heads = firsts.select("part", F.lead("head").over(by_part).alias("next_head"))
    start = firsts.agg(F.min_by("head", "part").alias("start"))
    pairs = (edges.where("is_last").join(heads, "part").crossJoin(start)
             .select("doc_id", "text", F.coalesce("next_head", "start").alias("following")))
    return found.where("part is null").select(*_COLUMNS).unionByName(pairs.mapInPandas(_across_parts, RESULT))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of the corpus."""
    return fingerprint_documents(documents(spark, folder))
