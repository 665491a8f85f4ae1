"""Word-piece counts by a linear longest-match automaton.

Greedy longest-match splitting takes the longest vocabulary entry at the front
of a word, then again on the rest. Here a trie of the vocabulary carries, for
every node, a failure link to the node where matching goes on once no longer
entry can match, and the number of pieces that are complete by then. Each
character is read once and no piece is built.
"""

import json
import os
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.bpe_automaton import byte_characters
from retail_kpis.llm.corpus import documents
from retail_kpis.llm.memo import Memo, slices

RESULT = "doc_id long, n_words long, n_pieces long"
#: Runs of letters, digits and marks, or single other characters, with a blank before them.
_PARTS = re.compile(r" ?\w+| ?[^\w\s]")


class PieceCounter:
    """The automaton of a vocabulary. Node 0 is the root."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        entry = [False]
        for piece in vocabulary:
            node = 0
            for c in piece:
                node = self.next[node].setdefault(c, len(self.next))
                if node == len(self.next):
                    self.next.append({})
                    entry.append(False)
            entry[node] = bool(piece)
        self._link(entry)

    def _link(self, entry: list[bool]) -> None:
        """Breadth first: failure link and popped pieces of every node; a link of -1 means that no split exists."""
        self.fail, self.popped = [-1] * len(self.next), [0] * len(self.next)
        queue = [0]
        for node in queue:
            for c, child in self.next[node].items():
                queue.append(child)
                if entry[child]:
                    self.fail[child], self.popped[child] = 0, 1
                    continue
                link, popped = self.fail[node], self.popped[node]
                while link >= 0 and c not in self.next[link]:
                    popped += self.popped[link]
                    link = self.fail[link]
                if link >= 0:
                    self.fail[child], self.popped[child] = self.next[link][c], popped

    def count(self, word: str) -> int:
        """Pieces of a word; a word that the vocabulary can't split is one unknown piece."""
        node = pieces = 0
        for c in word:
            while c not in self.next[node]:
                pieces += self.popped[node]
                node = self.fail[node]
                if node < 0:
                    return 1
            node = self.next[node][c]
        while node > 0:
            pieces += self.popped[node]
            node = self.fail[node]
        return pieces if node == 0 else 1


def count_pieces(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Words and word pieces of every document, by a byte-level vocabulary that marks word starts.

    White space parts words; within one, runs of word characters and single other
    characters are split on their own. Null text counts as empty and has no pieces.
    Repeated or null ids keep rows of their own. Other columns are not read.
    """
    with open(vocabulary_file, encoding="utf-8") as f:
        vocabulary = list(json.load(f)["model"]["vocab"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter, characters = PieceCounter(vocabulary), dict(enumerate(byte_characters()))

        def compute(words: list[str]) -> list[int]:
            # the first part of a word follows a blank, which belongs to its first piece
            return [sum(counter.count(part.encode("utf-8", "replace").decode("latin-1").translate(characters))
                        for part in _PARTS.findall(" " + word))
                    for word in words]

        known = Memo(compute)
        for batch in batches:
            texts, rows = batch["text"].tolist(), []
            for part in slices(texts):
                split = [(texts[i] or "").split() for i in part]
                known.learn(split)
                rows += [(len(words), sum(map(known.__getitem__, words))) for words in split]
            out = pd.DataFrame(rows, columns=["n_words", "n_pieces"])
            out.insert(0, "doc_id", batch["doc_id"].astype("Int64").array)
            yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, RESULT)


def piece_counts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Word-piece counts of the corpus. ``tokenizers``: the vocabularies' folder, by default $TOKENIZER_DIR."""
    tokenizers = tokenizers or os.environ["TOKENIZER_DIR"]
    return count_pieces(documents(spark, folder), os.path.join(tokenizers, "byte_bpe_50k.json"))
