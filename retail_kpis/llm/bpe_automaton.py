"""Byte-pair encoding by a deterministic automaton instead of by repeated merging.

The automaton reads tokens: its states are the last token read, and it accepts
exactly the token sequences that byte-pair encoding produces. It is built by one
gadget for each merge a + b, in order of priority: a new state ab takes over the
arcs that leave b at that moment, arcs into a also lead to ab, and a loses the
arcs to b and to every longer token that later merges start from b.

Tokens are numbered so that a token and all that later merges start from it are
neighbours. The arcs that a state lacks are then a few ranges of numbers, and a
new state shares the list of the state it copies, so the table has one entry
for each merge. A word has exactly one path of accepted arcs, which is its
encoding; decoding writes down the labels of the arcs.
"""

import hashlib
import json
import os
import re
import unicodedata
from array import array
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_kpis.llm.corpus import documents
from retail_kpis.llm.memo import Memo, slices

#: Arcs that are remembered after they were looked up in a state's ranges.
KNOWN_ARCS = 500_000
RESULT = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
#: White space as the tokenizer's normaliser sees it.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Python's own split also cuts at these, which count as text here.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNK = re.compile(f"[^{WHITE_SPACE}]+")


def byte_characters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class BpeAutomaton:
    """The automaton of a list of merges in order of priority. ``end``: suffix of tokens that end a word."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], end: str = ""):
        self.vocabulary, self.end = vocabulary, end
        self.inner, self.final = self._endings()
        self._number(merges)
        self._build(merges)
        self.ranges: dict[int, array] = {}
        self.arcs: dict[int, bool] = {}

    def _endings(self) -> tuple[dict, dict]:
        """Tries of the tokens read backwards, for those inside a word and those that may end one; ids stand under ""."""
        inner: dict = {}
        final: dict = {} if self.end else inner
        for token, i in self.vocabulary.items():
            node = inner
            if self.end and token.endswith(self.end):
                node, token = final, token.removesuffix(self.end)
            for c in reversed(token):
                node = node.setdefault(c, {})
            node[""] = i
        return inner, final

    def _number(self, merges: list[tuple[str, str]]) -> None:
        """Number tokens depth first, later merges before earlier ones, and count those that start from each."""
        started: dict[str, list[str]] = {}
        made = set()
        for a, b in merges:
            if a + b in made:
                raise ValueError(f"two merges make the token {a + b!r}")
            made.add(a + b)
            started.setdefault(a, []).append(a + b)
        self.number: dict[str, int] = {}
        self.size: dict[str, int] = {}
        for root in (t for t in self.vocabulary if t not in made):
            stack = [(root, False)]
            while stack:
                token, done = stack.pop()
                if done:
                    self.size[token] = 1 + sum(self.size[t] for t in started.get(token, ()))
                    continue
                self.number[token] = len(self.number)
                stack.append((token, True))
                stack += [(t, False) for t in started.get(token, ())]

    def _build(self, merges: list[tuple[str, str]]) -> None:
        """Apply the gadgets. ``missing``: each state's lacking arcs, as a linked list of ranges of token numbers."""
        missing = dict.fromkeys(self.number)
        later = {t: n - 1 for t, n in self.size.items()}
        for a, b in merges:
            first = self.number[b]
            missing[a + b] = missing[b]
            missing[a] = ((first, first + later[b] + 1), missing[a])
            later[a] -= self.size[a + b]
        ids = self.vocabulary
        self.missing = {ids[t]: ranges for t, ranges in missing.items()}
        self.number_of = {ids[t]: n for t, n in self.number.items()}

    def accepts(self, state: int, token: int) -> bool:
        """Whether ``token`` may follow the token ``state``."""
        bounds = self.ranges.get(state)
        if bounds is None:
            found, entry = [], self.missing[state]
            while entry:
                found.append(entry[0])
                entry = entry[1]
            merged: list[int] = []
            for low, high in sorted(found):
                if merged and low <= merged[-1]:
                    merged[-1] = max(merged[-1], high)
                else:
                    merged += (low, high)
            bounds = self.ranges[state] = array("i", merged)
        if len(self.arcs) >= KNOWN_ARCS:
            self.arcs.clear()
        accepted = self.arcs[state << 32 | token] = not bisect_right(bounds, self.number_of[token]) & 1
        return accepted

    def encode(self, words: list[str]) -> list[list[int]]:
        """Ids of sorted words written in the vocabulary's characters.

        ``last[i]`` is the state after a word's first i characters, and ``taken[i]`` the length of
        that token. The path is read back from the end. States depend only on what precedes them,
        so those of a beginning shared with the previous word are kept.
        """
        accepts, known = self.accepts, self.arcs.get
        last: list[int | None] = [None]
        taken, previous, found = [0], "", []
        for word in words:
            n, shared = len(word), 0
            for a, b in zip(word[:-1], previous[:-1]):
                if a != b:
                    break
                shared += 1
            del last[shared + 1:], taken[shared + 1:]
            for i in range(shared + 1, n + 1):
                node, starts, tokens = self.final if i == n else self.inner, [], []
                for j in range(i - 1, -1, -1):
                    node = node.get(word[j])
                    if node is None:
                        break
                    if "" in node:
                        starts.append(j)
                        tokens.append(node[""])
                while starts:
                    j, token = starts.pop(), tokens.pop()
                    if j:
                        if not taken[j]:
                            continue
                        accepted = known(last[j] << 32 | token)
                        if not (accepts(last[j], token) if accepted is None else accepted):
                            continue
                    last.append(token)
                    taken.append(i - j)
                    break
                else:
                    last.append(None)
                    taken.append(0)
            if n and not taken[n]:
                raise ValueError(f"no tokens for {word!r}")
            path = []
            while n:
                path.append(last[n])
                n -= taken[n]
            found.append(path[::-1])
            previous = word
        return found


class WordTokenizer:
    """A lower-casing word tokenizer with byte-level merges and word ends, as its definition file states it."""

    def __init__(self, definition: str):
        stated = json.loads(definition)
        model = stated["model"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.automaton = BpeAutomaton(model["vocab"], merges, model["end_of_word_suffix"] or "")
        self.special = {t["content"]: t["id"] for t in stated["added_tokens"]}
        self.labels = {i: t for t, i in {**model["vocab"], **self.special}.items()}
        self.special_parts = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        self.find_words = regex.compile(stated["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self.characters = dict(enumerate(byte_characters()))
        library = Tokenizer.from_str(definition)
        self.normalised, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.known_words = Memo(self._encode_words)
        self.chunks = Memo(self._encode_chunks)

    def _split_chunk(self, chunk: str) -> list[str]:
        """A chunk's words in the vocabulary's characters. Characters that Python doesn't know, or not yet, are left to the definition's own rules."""
        if not chunk.isprintable():
            return [word for word, _ in self.split(self.normalised(chunk))]
        small = chunk.lower() if chunk.isascii() else unicodedata.normalize("NFC", chunk).replace("\u03a3", "\u03c3").lower()
        return [w.encode().decode("latin-1").translate(self.characters) for w in self.find_words(small)]

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        ordered = sorted(words)
        ids_of = dict(zip(ordered, self.automaton.encode(ordered)))
        return [ids_of[w] for w in words]

    def _encode_chunks(self, chunks: list[str]) -> list[tuple[bytes, str]]:
        """Ids and arc labels of chunks without white space."""
        split = [self._split_chunk(c) for c in chunks]
        self.known_words.learn(split)
        ids = [[i for w in ws for i in self.known_words[w]] for ws in split]
        return [(array("I", i).tobytes(), self.decode(i)) for i in ids]

    def decode(self, ids: list[int]) -> str:
        """The labels of the arcs, parted by blanks."""
        return " ".join([self.labels[i] for i in ids])

    def encode(self, texts: list[str | None]) -> Iterator[tuple[bytes, str]]:
        """Ids, as bytes of unsigned 32-bit integers, and the decoded text of each text; null counts as empty."""
        for rows in slices(texts):
            split = []
            for i in rows:
                text = texts[i] or ""
                parts = self.special_parts.split(text) if "<|" in text else [text]
                split.append([c for p in parts for c in ([p] if p in self.special else
                                                         _CHUNK.findall(p) if _SEPARATORS.search(p) else p.split())])
            self.chunks.learn(split)
            self.chunks.update({t: (array("I", [i]).tobytes(), t) for t, i in self.special.items()})
            for chunks in split:
                pairs = [self.chunks[c] for c in chunks]
                yield b"".join([p[0] for p in pairs]), " ".join([p[1] for p in pairs if p[0]])


@lru_cache(maxsize=1)
def word_tokenizer(definition: str) -> WordTokenizer:
    """A tokenizer that a worker process keeps, with the words that it knows, for its next tasks."""
    return WordTokenizer(definition)


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Number of tokens, and SHA-256 of the ids and of the decoded text, of every document.

    Null text counts as empty. Repeated or null ids keep rows of their own. Other columns are not read.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = word_tokenizer(definition)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
                    for ids, text in tokenizer.encode(batch["text"].tolist())]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, RESULT)


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the encoded and decoded corpus. ``tokenizers``: their folder, by default $TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return encode_documents(documents(spark, folder), os.path.join(tokenizers, "word_bpe_49k.json"))
