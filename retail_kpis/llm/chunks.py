"""Token ids of many texts at once, encoding each distinct chunk of text only once.

A chunk is a word with the white space before it. The tokenizers served here
never join characters across the start of such white space, so a text's ids are
those of its chunks in a row. Texts are cut and compared as whole Arrow columns;
Python only sees chunks that were not met before.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

#: Chunks of ASCII, Latin-1 and common punctuation, where all libraries agree on letters, digits and lower case.
PLAIN = "^[ \n]?[!-~\u00a1-\u00ff\u2010-\u2027]+$"
#: How the vocabularies split text into words before merging.
BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
LOWER_CASE_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class Ragged:
    """Rows of numbers of different lengths in one growing array."""

    def __init__(self, dtype: str = "<u4"):
        self.values, self.starts, self.lengths = np.zeros(1 << 16, dtype), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.used = 0

    def extend(self, values: np.ndarray, lengths: np.ndarray) -> None:
        if self.used + len(values) > len(self.values):
            self.values = np.concatenate([self.values[:self.used], np.zeros(self.used + 2 * len(values), self.values.dtype)])
        self.values[self.used:self.used + len(values)] = values
        self.starts = np.concatenate([self.starts, self.used + np.cumsum(lengths) - lengths])
        self.lengths = np.concatenate([self.lengths, lengths])
        self.used += len(values)

    def take(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The values of these rows one after another, and where each row ends among them."""
        lengths = self.lengths[rows]
        ends = np.cumsum(lengths)
        places = np.repeat(self.starts[rows] - ends + lengths, lengths)
        places += np.arange(len(places))
        return self.values[places], ends


def _text_array(data: pa.Buffer, offsets: np.ndarray) -> pa.StringArray:
    """The texts that lie one after another in ``data``."""
    return pa.StringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype("<i4")), data)


def _data(texts: pa.StringArray) -> tuple[pa.Buffer, np.ndarray]:
    """UTF-8 bytes of all texts in a row, without gaps, and where each starts; the last number is the end of the last."""
    offsets = np.frombuffer(texts.buffers()[1], "<i4")[texts.offset:texts.offset + len(texts) + 1]
    data = texts.buffers()[2] or pa.py_buffer(b"")
    return data.slice(offsets[0], offsets[-1] - offsets[0]), offsets - offsets[0]


def _chunk_starts(data: np.ndarray) -> np.ndarray:
    """Where a blank or a line break follows something else than white space."""
    white = np.zeros(256, bool)
    white[[*range(9, 14), *range(28, 33)]] = True
    starts = np.flatnonzero((data == 32) | (data == 10))
    starts = starts[starts > 0]
    before = data[starts - 1]
    keep = ~white[before]
    wide = np.flatnonzero(before >= 128)  # may end one of the characters of white space beyond ASCII
    second, third = data[starts[wide] - 2], data[np.maximum(starts[wide] - 3, 0)]
    last = before[wide]
    keep[wide] &= ~(((second == 0xC2) & ((last == 0x85) | (last == 0xA0)))
                    | ((third == 0xE2) & (second == 0x80) & ((last <= 0x8A) | (last == 0xA8) | (last == 0xA9) | (last == 0xAF)))
                    | ((third == 0xE2) & (second == 0x81) & (last == 0x9F))
                    | ((third == 0xE3) & (second == 0x80) & (last == 0x80)) | ((third == 0xE1) & (second == 0x9A) & (last == 0x80)))
    return starts[keep]


def slices(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Neighbouring texts of about ``size`` bytes together; a longer text comes alone."""
    if not len(texts):
        return
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield texts.slice(start, stop - start)
        start = stop


class ChunkTable:
    """Numbers the distinct chunks of texts in the order in which ``learn`` was told about them.

    ``forget`` is called before the numbers start anew, which keeps at most about ``most`` chunks in memory.
    """

    def __init__(self, learn: Callable[[pa.StringArray], None], forget: Callable[[], None], most: int = 400_000):
        self.learn, self.forget, self.most = learn, forget, most
        self.known = pa.array([], pa.string())

    def numbers(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all chunks, and where each text ends among them. An empty text has none."""
        data, offsets = _data(texts)
        starting = np.zeros(len(data) + 1, bool)
        starting[_chunk_starts(np.frombuffer(data, np.uint8))] = True
        starting[offsets] = True
        starts = np.flatnonzero(starting)
        coded = _text_array(data, starts).dictionary_encode()
        numbers = pc.fill_null(pc.index_in(coded.dictionary, self.known), -1).to_numpy().astype(np.int64)
        if len(self.known) + np.count_nonzero(numbers < 0) > self.most:
            self.known = self.known[:0]
            self.forget()
            numbers[:] = -1
        new = numbers < 0
        if new.any():
            fresh = coded.dictionary.filter(pa.array(new))
            numbers[new] = np.arange(len(self.known), len(self.known) + len(fresh))
            self.learn(fresh)
            self.known = pa.concat_arrays([self.known, fresh])
        return numbers[coded.indices.to_numpy()], np.searchsorted(starts, offsets[1:])


class TextEncoder:
    """Encodes Arrow columns of texts. Subclasses say how chunks are encoded."""

    SLICE_BYTES = 4 << 20

    def __init__(self):
        self.table = ChunkTable(self._learn, self._forget)
        self._forget()

    def _forget(self) -> None:
        self.ids = Ragged()

    def _learn(self, chunks: pa.StringArray) -> None:
        self.ids.extend(*self.encode_chunks(chunks))

    def encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and how many each has."""
        raise NotImplementedError

    def encode(self, texts: pa.StringArray) -> Iterator[np.ndarray]:
        """The ids of each text, as unsigned 32-bit integers; null counts as empty."""
        for part in slices(pc.fill_null(texts, ""), self.SLICE_BYTES):
            numbers, text_ends = self.table.numbers(part)
            ids, ends = self.ids.take(numbers)
            start = 0
            for stop in np.concatenate([[0], ends])[text_ends].tolist():
                yield ids[start:stop]
                start = stop


def _with_others(ids: np.ndarray, lengths: np.ndarray, places: np.ndarray, found: list) -> tuple[np.ndarray, np.ndarray]:
    """Put the ids ``found`` of the chunks at ``places``, which have no length yet, among those of the others."""
    if not len(places):
        return ids, lengths
    before = (np.cumsum(lengths) - lengths)[places]
    lengths[places] = [len(x) for x in found]
    return np.insert(ids, np.repeat(before, lengths[places]), np.concatenate([np.asarray(x, "<u4") for x in found])), lengths


class ByteLevelEncoder(TextEncoder):
    """Ids by a byte-level vocabulary whose merges come in order of their ids.

    Special tokens' strings in texts get their own ids, or with ``special=False`` are text like any other.
    """

    def __init__(self, definition: str, special: bool = True):
        super().__init__()
        stated = json.loads(definition)
        added = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.special = added if special else {}
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        self.tokens = {i: bytes(byte_of[c] for c in t) for t, i in stated["model"]["vocab"].items() if t not in added}
        self.merger = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_WORDS, special_tokens=self.special,
                                        mergeable_ranks={b: i for i, b in self.tokens.items()})
        self.sizes = np.zeros(max(self.tokens) + 1, np.int64)
        self.sizes[list(self.tokens)] = [len(b) for b in self.tokens.values()]

    def encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Chunks that start, but don't end, with white space are encoded as one text and parted by their sizes."""
        data, offsets = _data(chunks)
        bytes_ = np.frombuffer(data, np.uint8)
        first, last = bytes_[offsets[:-1]], bytes_[offsets[1:] - 1]
        joinable = ((first == 32) | (first == 10)) & (last > 32) & (last < 128)
        wide = np.flatnonzero(last >= 128)
        joinable[wide] = [not c.isspace() for c in pc.utf8_slice_codeunits(chunks.take(pa.array(wide)), -1).to_pylist()]
        joinable &= (first == 32) | (first == 10)
        for token in self.special:
            joinable &= ~pc.match_substring(chunks, token).to_numpy(zero_copy_only=False)
        joined, joined_offsets = _data(chunks.filter(pa.array(joinable)))
        ids = self.merger.encode_to_numpy(joined.to_pybytes().decode(), disallowed_special=())
        lengths = np.zeros(len(chunks), np.int64)
        lengths[joinable] = np.diff(np.searchsorted(np.cumsum(self.sizes[ids]), joined_offsets[1:], "right"), prepend=0)
        others = np.flatnonzero(~joinable)
        found = [self.merger.encode(c, allowed_special="all") for c in chunks.take(pa.array(others)).to_pylist()]
        return _with_others(ids, lengths, others, found)


class LowerCaseEncoder(TextEncoder):
    """Ids by a vocabulary that lower-cases texts, drops white space and marks the ends of words.

    In plain chunks a line break marks the end of each word, and a blank the end of each chunk. All
    other chunks, also those that may hold special tokens, are left to the vocabulary's own tokenizer.
    """

    def __init__(self, definition: str):
        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        stated = json.loads(definition)
        special, suffix = {t["content"] for t in stated["added_tokens"]}, stated["model"]["end_of_word_suffix"]
        byte_of = {c: b for b, c in enumerate(byte_characters())}
        tokens = {i: bytes(byte_of[c] for c in t.removesuffix(suffix)) + b"\n" * t.endswith(suffix)
                  for t, i in stated["model"]["vocab"].items() if t not in special}
        self.merger = tiktoken.Encoding("lower-case", pat_str=r"[^\n ]+\n| ", special_tokens={},
                                        mergeable_ranks={b: i for i, b in tokens.items()})
        self.end = self.merger.encode_single_token(b" ")

    def encode_chunks(self, chunks: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        plain = pc.and_not(pc.match_substring_regex(chunks, PLAIN), pc.match_substring(chunks, "<|"))
        words = pc.utf8_lower(pc.ascii_ltrim_whitespace(chunks.filter(plain)))
        marked = pc.replace_substring_regex(words, LOWER_CASE_WORDS, "\\0\n").to_pylist()
        ids = self.merger.encode_to_numpy(" ".join([*marked, ""]), disallowed_special=())
        ended = ids == self.end
        places, lengths = plain.to_numpy(zero_copy_only=False), np.zeros(len(chunks), np.int64)
        lengths[places] = np.diff(np.flatnonzero(ended), prepend=-1) - 1
        found = self.tokenizer.encode_batch_fast(chunks.filter(pc.invert(plain)).to_pylist(), add_special_tokens=False)
        return _with_others(ids[~ended], lengths, np.flatnonzero(~places), [x.ids for x in found])


@lru_cache(maxsize=2)
def encoder(kind: type[TextEncoder], definition: str) -> TextEncoder:
    """An encoder that a worker process keeps, with the chunks that it knows, for its next tasks."""
    return kind(definition)
