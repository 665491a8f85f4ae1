"""Token ids on disk as wavelet matrices: one compressed file per shard that can be searched as it is.

A wavelet matrix keeps one plane of bits for each binary digit of the ids, the
highest first. Between two planes the ids are regrouped, those with a 0 before
those with a 1. Counting bits from plane to plane leads to the token at a place,
to the number of times that a token occurs, and to the places where it does,
and each of these reads only a few blocks of the file.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.chunks import LowerCaseEncoder, encoder
from retail_kpis.llm.corpus import documents
from retail_kpis.operators.ordering import running_total
from retail_kpis.session import work_dir

END_ID = 1
#: A shard is closed when it has so many tokens; its last document stays whole.
SHARD_TOKENS = 1 << 21
#: Bits that are compressed together.
BLOCK_BITS = 1 << 16
#: Length of the sequence and number of planes; for each plane, its number of zeros and of bytes.
_HEAD, _PLANE = struct.Struct("<QB"), struct.Struct("<QQ")


class BitPlane:
    """Compressed bits that can be read, counted and found by number."""

    def __init__(self, stored: memoryview, zeros: int, length: int):
        blocks = -(-length // BLOCK_BITS)
        self.zeros, self.length = zeros, length
        self.ones_before = np.frombuffer(stored, "<u8", blocks + 1).astype(np.int64)
        self.ends = np.frombuffer(stored, "<u8", blocks + 1, 8 * (blocks + 1)).astype(np.int64)
        self.stored, self.opened = stored[16 * (blocks + 1):], (-1, np.zeros(0, np.uint8))

    @staticmethod
    def store(bits: np.ndarray) -> bytes:
        """Where blocks have begun to count ones and bytes, then the blocks."""
        compressor = zstandard.ZstdCompressor(level=1)
        cuts = range(0, len(bits), BLOCK_BITS)
        packed = np.packbits(bits)
        blocks = [compressor.compress(packed[i // 8:(i + BLOCK_BITS) // 8]) for i in cuts]
        ones = np.cumsum([0, *(np.count_nonzero(bits[i:i + BLOCK_BITS]) for i in cuts)])
        return ones.astype("<u8").tobytes() + np.cumsum([0, *map(len, blocks)]).astype("<u8").tobytes() + b"".join(blocks)

    def block(self, i: int) -> np.ndarray:
        """The bits of a block. The last one read is kept."""
        if self.opened[0] != i:
            data = zstandard.ZstdDecompressor().decompress(self.stored[self.ends[i]:self.ends[i + 1]])
            self.opened = i, np.unpackbits(np.frombuffer(data, np.uint8), count=min(BLOCK_BITS, self.length - i * BLOCK_BITS))
        return self.opened[1]

    def bits(self) -> np.ndarray:
        """All bits."""
        return np.concatenate([self.block(i) for i in range(len(self.ends) - 1)] or [np.zeros(0, np.uint8)]).view(bool)

    def read(self, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bit at each place, and the number of ones before it. The place after the last bit reads as 0."""
        found, ones = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
        of_block = places // BLOCK_BITS
        for i in np.unique(of_block).tolist():
            here = of_block == i
            if i == len(self.ends) - 1:
                ones[here] = self.ones_before[i]
                continue
            bits = np.append(self.block(i), 0)
            inside = places[here] - i * BLOCK_BITS
            found[here] = bits[inside]
            ones[here] = self.ones_before[i] + (np.cumsum(bits) - bits)[inside]
        return found, ones

    def find(self, bit: int, numbers: np.ndarray) -> np.ndarray:
        """The places of the ones, or zeros, with these numbers, counted from 0."""
        before = self.ones_before if bit else np.minimum(np.arange(len(self.ends)) * BLOCK_BITS, self.length) - self.ones_before
        places = np.zeros(len(numbers), np.int64)
        of_block = np.searchsorted(before, numbers, "right") - 1
        for i in np.unique(of_block).tolist():
            here = of_block == i
            places[here] = i * BLOCK_BITS + np.flatnonzero(self.block(i) == bit)[numbers[here] - before[i]]
        return places


class WaveletMatrix:
    """A stored sequence of token ids."""

    def __init__(self, stored: bytes):
        view = memoryview(stored)
        self.length, levels = _HEAD.unpack_from(view)
        start, self.planes = _HEAD.size, []
        for _ in range(levels):
            zeros, size = _PLANE.unpack_from(view, start)
            start += _PLANE.size
            self.planes.append(BitPlane(view[start:start + size], zeros, self.length))
            start += size

    @staticmethod
    def store(ids: np.ndarray) -> bytes:
        """The file's content for a sequence of unsigned ids."""
        levels = int(ids.max(initial=1)).bit_length()
        ids = ids.astype(np.uint16 if levels <= 16 else np.uint32)
        parts = [_HEAD.pack(len(ids), levels)]
        for level in reversed(range(levels)):
            ones = (ids & ids.dtype.type(1 << level)) != 0
            zeros = np.compress(~ones, ids)
            plane = BitPlane.store(ones)
            parts += [_PLANE.pack(len(zeros), len(plane)), plane]
            ids = np.concatenate([zeros, np.compress(ones, ids)])
        return b"".join(parts)

    def ids(self) -> np.ndarray:
        """The whole sequence, rebuilt from the last plane to the first."""
        kind = np.uint16 if len(self.planes) <= 16 else np.uint32
        ids = np.zeros(self.length, kind)
        for level, plane in enumerate(reversed(self.planes)):
            ones, grouped = plane.bits(), ids
            ids = np.empty_like(grouped)
            ids[~ones] = grouped[:plane.zeros]
            ids[ones] = grouped[plane.zeros:] | kind(1 << level)
        return ids.astype("<u4")

    def tokens(self, places: list[int] | np.ndarray) -> np.ndarray:
        """The ids at these places."""
        places = np.asarray(places, np.int64)
        ids = np.zeros(len(places), np.int64)
        for plane in self.planes:
            bits, ones = plane.read(places)
            places = np.where(bits, plane.zeros + ones, places - ones)
            ids = ids << 1 | bits
        return ids

    def _range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Where the occurrences between two places stand after the last plane."""
        bounds = np.array([start, stop])
        if token >> len(self.planes):
            return bounds[:1].repeat(2)
        for level, plane in zip(reversed(range(len(self.planes))), self.planes):
            ones = plane.read(bounds)[1]
            bounds = plane.zeros + ones if token >> level & 1 else bounds - ones
        return bounds

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often a token occurs, from ``start`` to before ``stop``."""
        first, end = self._range(token, start, self.length if stop is None else stop)
        return int(end - first)

    def occurrences(self, token: int, first: int = 0, most: int | None = None) -> np.ndarray:
        """The places of a token in ascending order: all of them, or ``most`` from number ``first`` on."""
        low, high = self._range(token, 0, self.length)
        places = np.arange(low + first, high if most is None else min(high, low + first + most))
        for level, plane in enumerate(reversed(self.planes)):
            places = plane.find(1, places - plane.zeros) if token >> level & 1 else plane.find(0, places)
        return places


def write_shards(docs: DataFrame, tokenizer_file: str, path: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> None:
    """Encode documents and write them to ``path`` in ascending order of their ids.

    Each row there is a shard: its number, ids and lengths of its documents, and the
    wavelet matrix of all their tokens, ``end_id`` after each document. Shards count upwards in the order of ids.
    Null text counts as empty. Documents without id come first; repeated ids and rows are kept. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encode, end = encoder(LowerCaseEncoder, definition).encode, np.array([end_id], "<u4")
        number = TaskContext.get().partitionId() << 32
        names: list[pa.Array] = []
        ids: list[np.ndarray] = []
        lengths: list[int] = []
        held = 0

        def shard() -> pa.RecordBatch:
            return pa.RecordBatch.from_pydict({
                "shard": [number], "n_tokens": [held], "doc_ids": [pa.concat_arrays(names)], "lengths": [lengths],
                "tokens": [WaveletMatrix.store(np.concatenate(ids))]}, layout)

        for batch in batches:
            start = 0
            for i, found in enumerate(encode(batch.column("text"))):
                ids += (found, end)
                lengths.append(len(found) + 1)
                held += len(found) + 1
                if held >= shard_tokens:
                    names.append(batch.column("doc_id").slice(start, i + 1 - start))
                    yield shard()
                    number, names, ids, lengths, held, start = number + 1, [], [], [], 0, i + 1
            names.append(batch.column("doc_id").slice(start))
        if held:
            yield shard()

    layout = pa.schema([("shard", pa.int64()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                        ("lengths", pa.list_(pa.int64())), ("tokens", pa.binary())])
    order = F.col("doc_id").asc_nulls_first(), F.xxhash64("text")
    (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(shards, "shard long, n_tokens long, doc_ids array<long>, lengths array<long>, tokens binary")
     .write.option("compression", "uncompressed").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Place, length and checksum of every document's tokens, from the shards in ``path``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                shard, names, lengths, tokens = (batch.column(c)[row] for c in ("shard", "doc_ids", "lengths", "tokens"))
                ids = memoryview(WaveletMatrix(tokens.as_buffer()).ids()).cast("B")
                sizes = lengths.values.to_numpy()
                ends = np.cumsum(sizes)
                sums = [zlib.crc32(ids[4 * a:4 * b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(sizes), shard.as_py())), names.values, pa.array(ends - sizes), pa.array(sizes),
                     pa.array(sums, pa.int64())], ["shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    shards = spark.read.parquet(path)
    ends = running_total(shards.select("shard", F.col("n_tokens").alias("shard_tokens")), [F.col("shard")], "shard_tokens", "shard_end")
    found = shards.select("shard", "doc_ids", "lengths", "tokens").mapInArrow(
        read, "shard long, doc_id long, inside long, n_tokens long, ids_crc32 long")
    return found.join(ends, "shard").select(
        "doc_id", (F.col("shard_end") - F.col("shard_tokens") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of these tokens occurs in the shards in ``path``, without decoding them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for stored in batch.column("tokens"):
                matrix = WaveletMatrix(stored.as_buffer())
                yield pa.RecordBatch.from_pydict({"token": pa.array(tokens, pa.int64()),
                                                  "n": pa.array([matrix.count(t) for t in tokens], pa.int64())})

    counted = spark.read.parquet(path).select("tokens").mapInArrow(count, "token long, n long")
    return counted.groupBy("token").agg(F.sum("n").alias("n"))


def stored_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Write the corpus as token ids and describe what the files hold. ``tokenizers``: their folder, by default $TOKENIZER_DIR."""
    path = f"{work_dir(spark, 'token_ids')}/shards"
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    write_shards(documents(spark, folder), os.path.join(tokenizers, "word_bpe_49k.json"), path)
    return read_documents(spark, path)
