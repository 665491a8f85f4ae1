"""Alignment of the tokens that two tokenizers make of the same text.

Both token lists cut the text's bytes; where two tokens end at the same byte,
both lists are cut into groups that cover the same text. Tokens that end a group
together are linked. How often two tokens are linked in the whole corpus shows
which token of one vocabulary stands for a token of the other.

The shorter of two linked tokens is the end of the longer, so the pairs that can
ever be linked are known from the vocabularies alone. Counts are arrays over
these pairs, however large the corpus is.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.chunks import ByteLevelEncoder, ChunkTable, Ragged, slices
from retail_kpis.llm.corpus import documents
from retail_kpis.session import work_dir

BLANK = "▁"
COUNTED = ("n_a", "n_b", "n_groups")


def groups(a: list[int], a_sizes: list[int], b: list[int], b_sizes: list[int]) -> Iterator[tuple[list[int], list[int]]]:
    """Cut two lists of ids of the same bytes wherever both have a token that ends. Sizes are in bytes and never 0."""
    a_ends = {end: i for i, end in enumerate(accumulate(a_sizes), 1)}
    b_ends = {end: i for i, end in enumerate(accumulate(b_sizes), 1)}
    i = j = 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        yield a[i:a_ends[end]], b[j:b_ends[end]]
        i, j = a_ends[end], b_ends[end]


class Aligner:
    """Aligns texts by their distinct chunks: both vocabularies have a token that ends at the end of each chunk."""

    SLICE_BYTES = 4 << 20
    #: Chunks whose groups are remembered.
    KNOWN_CHUNKS = 250_000

    def __init__(self, definition: str, piece_model: bytes):
        self.bytes = ByteLevelEncoder(definition, special=False)
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        names = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        if any(BLANK in n.lstrip(BLANK) for n in names):
            raise ValueError("pieces must not go on after the start of a word")
        self.blank = names.index(BLANK)
        self.piece_bytes = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(BLANK, " ").encode()
                            for i, n in enumerate(names)]
        self.piece_sizes = [len(b) for b in self.piece_bytes]
        self.pairs = self._possible_pairs()
        self.table = ChunkTable(self._learn, self._forget, self.KNOWN_CHUNKS)
        self._forget()

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of tokens of which one ends with the other, as sorted numbers: the first id above 32 bits, the second below."""
        first: dict[bytes, list[int]] = {}
        second: dict[bytes, list[int]] = {}
        for i, b in self.bytes.tokens.items():
            first.setdefault(b, []).append(i)
        for i, b in enumerate(self.piece_bytes):
            second.setdefault(b, []).append(i)
        found = {a << 32 | b for t, bs in second.items() for k in range(len(t)) for a in first.get(t[k:], ()) for b in bs}
        found |= {a << 32 | b for t, as_ in first.items() for k in range(len(t)) for b in second.get(t[k:], ()) for a in as_}
        return np.array(sorted(found))

    def _forget(self) -> None:
        self.links = Ragged("<u4")
        self.sizes = np.zeros((0, len(COUNTED)), np.int64)
        self.written: list[str | None] = []

    def encode_pieces(self, chunks: list[str]) -> list[list[int]]:
        """Pieces of chunks that start with white space. The model puts a blank before each text by itself."""
        found = self.pieces.encode([c[1:] if c[0] == " " else c for c in chunks], num_threads=1)
        return [(ids or [self.blank]) if c[0] == " " else ids[1:] for c, ids in zip(chunks, found)]

    def _learn(self, chunks: pa.StringArray) -> None:
        ids, lengths = self.bytes.encode_chunks(chunks)
        sizes, ids, start = self.bytes.sizes[ids].tolist(), ids.tolist(), 0
        pairs, n_links, counted = [], [], []
        texts = chunks.to_pylist()
        for text, n, b in zip(texts, lengths.tolist(), self.encode_pieces(texts)):
            a, a_sizes, start = ids[start:start + n], sizes[start:start + n], start + n
            if b"".join([self.piece_bytes[i] for i in b]) != text.encode():
                self.written.append(None)
                n_links.append(0)
                counted.append((0, 0, 0))
                continue
            found = list(groups(a, a_sizes, b, [self.piece_sizes[i] for i in b]))
            pairs += [x[-1] << 32 | y[-1] for x, y in found]
            self.written.append(";".join([f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found]))
            n_links.append(len(found))
            counted.append((n, len(b), len(found)))
        self.links.extend(np.searchsorted(self.pairs, np.array(pairs, np.int64)), np.array(n_links))
        self.sizes = np.concatenate([self.sizes, np.array(counted, np.int64).reshape(-1, len(COUNTED))])

    def align(self, texts: pa.StringArray) -> Iterator[tuple[list[int], str, np.ndarray]]:
        """For each text its numbers of tokens and groups, the groups written as ``a1,a2|b1;a3|b2,b3``, and its links' pairs.

        Empty texts and those that the second vocabulary can't give back have no tokens.
        """
        for part in slices(pc.fill_null(texts, ""), self.SLICE_BYTES):
            numbers, ends = self.table.numbers(pc.binary_join_element_wise("", part, " "))
            links, link_ends = self.links.take(numbers)
            link_ends, start = np.concatenate([[0], link_ends]), 0
            for size, end in zip(pc.binary_length(part).to_pylist(), ends.tolist()):
                own = numbers[start:end]
                written = [self.written[i] for i in own.tolist()]
                if size and None not in written:
                    yield self.sizes[own].sum(0).tolist(), ";".join(written), links[link_ends[start]:link_ends[end]]
                else:
                    yield [0] * len(COUNTED), "", links[:0]
                start = end


@lru_cache(maxsize=1)
def aligner(definition: str, piece_model: bytes) -> Aligner:
    """An aligner that a worker process keeps for its next tasks."""
    return Aligner(definition, piece_model)


def align_documents(docs: DataFrame, byte_file: str, piece_file: str, digest: bool = False) -> DataFrame:
    """Align the tokens of every document by both vocabularies.

    ``groups`` has the groups as text, or with ``digest`` their SHA-256. ``n_links`` counts links, ``count_sum`` adds
    up how often each link's pair is linked in the corpus, and ``n_best`` counts the links whose pair is the most
    frequent of its second token. Null, empty and not reproducible texts have zeros and no groups. Repeated or
    null ids keep rows of their own. Other columns are not read.
    """
    with open(byte_file, encoding="utf-8") as f, open(piece_file, "rb") as g:
        definition, model = f.read(), g.read()
    path = f"{work_dir(docs.sparkSession, 'alignment')}/documents"

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted, written, links = [], [], []
            for numbers, text, pairs in aligner(definition, model).align(batch.column("text")):
                counted.append(numbers)
                written.append(hashlib.sha256(text.encode()).hexdigest() if text and digest else text)
                links.append(pairs.tobytes())
            columns = np.array(counted, np.int64).reshape(-1, len(COUNTED)).T
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, columns), pa.array(written, pa.string()),
                                              pa.array(links, pa.binary())], ["doc_id", *COUNTED, "groups", "links"])

    (docs.select(F.col("doc_id").cast("long"), "text")
     .mapInArrow(align, f"doc_id long, {', '.join(f'{c} long' for c in COUNTED)}, groups string, links binary")
     .write.option("compression", "zstd").parquet(path))
    aligned = docs.sparkSession.read.parquet(path)
    counts, best = link_counts(aligned, aligner(definition, model).pairs)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column("links")]
            added = [[len(x) for x in links], [int(best[x].sum()) for x in links], [int(counts[x].sum()) for x in links]]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", *COUNTED)), *(pa.array(x, pa.int64()) for x in added), batch.column("groups")],
                ["doc_id", *COUNTED, "n_links", "n_best", "count_sum", "groups"])

    return aligned.mapInArrow(judge, f"doc_id long, {', '.join(f'{c} long' for c in (*COUNTED, 'n_links', 'n_best', 'count_sum'))}, "
                                     "groups string")


def link_counts(aligned: DataFrame, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each possible pair is linked, and whether no other pair of its second token is linked more often."""
    size = len(pairs)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for x in batch.column("links"):
                np.add(total, np.bincount(np.frombuffer(x.as_buffer(), "<u4"), minlength=size), out=total)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["pair", "n"])

    rows = (aligned.select("links").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(size, np.int64)
    counts[rows["pair"].to_numpy()] = rows["n"].to_numpy()
    second = pairs & 0xFFFFFFFF
    most = np.zeros(int(second.max()) + 1, np.int64)
    np.maximum.at(most, second, counts)
    return counts, counts == most[second]


def aligned_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Alignment of the corpus by two vocabularies, with groups as digests. ``tokenizers``: their folder, by default $TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    files = (os.path.join(tokenizers, f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model"))
    return align_documents(documents(spark, folder), *files, digest=True).withColumnRenamed("groups", "groups_sha256")
