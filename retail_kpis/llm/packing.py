"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full pieces after a shorter first
one, so that only first pieces need packing. Each piece then goes to the open
sequence where it leaves the least room. The number of open sequences is fixed:
when one more is needed, the fullest closes. Open sequences are found through a
bitset with one bit for each amount of free room.
"""

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.chunks import ByteLevelEncoder, encoder
from retail_kpis.llm.corpus import documents

SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 4096
#: Pieces that one task packs, about; more of them fill sequences better.
PIECES_PER_TASK = 200_000
#: Documents whose tokens are in memory together.
ROWS = 1000
#: Characters that make a full piece, about.
PIECE_CHARACTERS = 3000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut(length: int, size: int) -> list[tuple[int, int]]:
    """Start and length of the pieces of a document: all full but the first."""
    first = length % size or size
    return [(0, min(first, length))] + [(s, size) for s in range(first, length, size)]


def tokenised_pieces(docs: DataFrame, tokenizer_file: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                     with_ids: bool = False) -> DataFrame:
    """The pieces of every document with their place in it and a checksum of their ids; ``with_ids`` adds these as ``tokens``,
    the bytes of numbers of two bytes each if all ids of the vocabulary fit, else of four.

    Null text counts as empty, so its only token is the end. Rows with repeated or
    null ids are documents of their own. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    stated = json.loads(definition)
    largest = max(end_id, *stated["model"]["vocab"].values(), *(t["id"] for t in stated["added_tokens"]))
    width = 2 if largest < 1 << 16 else 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([end_id], "<u4")
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            rows, rows_ids = [], []
            for i, ids in enumerate(encoder(ByteLevelEncoder, definition).encode(batch.column("text"))):
                ids = np.concatenate([ids, end])
                for k, (s, n) in enumerate(cut(len(ids), size)):
                    part = ids[s:s + n]
                    rows.append((i, k, s, n, zlib.crc32(part)))
                    if with_ids:
                        rows_ids.append(part.astype(f"<u{width}").tobytes())
            of_doc, piece, *others = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(of_doc)), pa.array(piece.astype(np.int32)), *map(pa.array, others),
                 *[pa.array(rows_ids, pa.binary())] * with_ids],
                ["doc_id", "piece", "start", "length", "ids_crc32", *["tokens"] * with_ids])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES + ", tokens binary" * with_ids)


class OpenSequences:
    """Best-fit placement into a bounded number of open sequences."""

    def __init__(self, size: int, most: int):
        self.size, self.most, self.count, self.next_id = size, most, 0, 0
        self.rooms = 0  # bit r is set if some open sequence has r tokens of room
        self.by_room: list[list[int]] = [[] for _ in range(size + 1)]

    def _take(self, room: int) -> int:
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self.count -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece of 1 to ``size`` tokens."""
        fitting = self.rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            sequence, room = self.next_id, self.size
            self.next_id += 1
        left = room - length
        if left:
            if self.count == self.most:
                self._take((self.rooms & -self.rooms).bit_length() - 1)
            self.by_room[left].append(sequence)
            self.rooms |= 1 << left
            self.count += 1
        return sequence, self.size - room


def _as_numbers(parts: pa.BinaryArray, lengths: np.ndarray) -> pa.ListArray:
    """Ids as lists of numbers instead of their bytes; ``lengths`` says how many each piece has."""
    data = b"".join(parts.to_pylist())
    ids = np.frombuffer(data, f"<u{len(data) // lengths.sum()}").astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *lengths]).astype(np.int32)), pa.array(ids))


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``size`` tokens; ``tokens``, if there, becomes an array of ids.

    Each partition packs its own pieces and numbers its sequences apart from the others'.
    Pieces come in the order of a hash, so that long and short ones are mixed: after all
    long ones, most sequences with room for short ones would be closed.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        opened = OpenSequences(size, open_sequences)
        for batch in (b.slice(i, ROWS) for b in batches for i in range(0, len(b), ROWS)):
            lengths = batch.column("length").to_numpy()
            places = np.array([opened.place(n) for n in lengths.tolist()], np.int64).reshape(-1, 2)
            columns = [_as_numbers(c, lengths) if name == "tokens" else c for name, c in zip(batch.schema.names, batch.columns)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(base + places[:, 0]), pa.array(places[:, 1].copy())],
                                             [*batch.schema.names, "sequence_id", "offset"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString() if f.name != 'tokens' else 'array<int>'}" for f in pieces.schema)
    ordered = pieces.sortWithinPartitions(F.xxhash64("ids_crc32", "doc_id", "start"), "doc_id", "start", "ids_crc32")
    return ordered.mapInArrow(run, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_file: str, with_ids: bool = False) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece. ``with_ids`` adds the ids of each piece as ``tokens``."""
    about = docs.agg(F.sum(1 + F.coalesce(F.length("text"), F.lit(0)) / PIECE_CHARACTERS)).first()[0] or 0
    pieces = tokenised_pieces(docs, tokenizer_file, with_ids=with_ids)
    return pack(pieces.repartition(max(1, round(about / PIECES_PER_TASK)), F.xxhash64("doc_id", "piece", "ids_crc32")))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """The corpus packed into sequences of 1024 tokens. ``tokenizers``: their folder, by default $TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return pack_documents(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"))
