"""Alignment of two tokenizers against byte-by-byte comparison of whole texts."""

import os
import random
from collections import Counter

import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_kpis.llm import alignment
from retail_kpis.llm.chunks import byte_characters
from tests.llm.test_odd_tables import BYTES, ROWS, SCHEMA, TOKENIZERS
from tests.llm.test_results import texts

PIECES = os.path.join(TOKENIZERS, "piece_bpe_32k.model")


def aligned_plainly(text):
    """Groups of ids of a whole text, by looking at every byte; None if it can't be given back."""
    bytewise, pieces = Tokenizer.from_file(BYTES), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    bytewise.encode_special_tokens = True
    byte_of = {c: b for b, c in enumerate(byte_characters())}
    found = bytewise.encode(" " + text, add_special_tokens=False)
    a = [(i, bytes(byte_of[c] for c in t)) for i, t in zip(found.ids, found.tokens)]
    b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode())
         for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
    whole = (" " + text).encode()
    if b"".join(t for _, t in a) != whole or b"".join(t for _, t in b) != whole:
        return None
    groups, x, y, done_x, done_y = [], [], [], 0, 0
    for end in range(1, len(whole) + 1):
        if a and done_x + len(a[0][1]) == end:
            done_x = end
            x.append(a.pop(0)[0])
        if b and done_y + len(b[0][1]) == end:
            done_y = end
            y.append(b.pop(0)[0])
        if done_x == done_y == end:
            groups.append((x, y))
            x, y = [], []
    return groups


def test_groups_and_counts_equal_plain_comparison(spark):
    draw = random.Random(12)
    rows = [*ROWS[:5], (6, "word " * 300), (7, "a ▁ b"), (8, "a  \n b "), (9, "é漢\x00😀" * 3), (None, "no id"),
            *((i, t) for i, t in enumerate(texts(150, 25, 4), 100)),
            *((i, " ".join("".join(draw.choices("aeinrst", k=4)) for _ in range(30))) for i in range(300, 330))]
    want = {t: aligned_plainly(t) if t else None for _, t in rows}
    pairs = Counter((x[-1], y[-1]) for _, t in rows for x, y in want[t] or ())
    best = {}
    for (_, y), n in pairs.items():
        best[y] = max(n, best.get(y, 0))
    docs = spark.createDataFrame(rows, SCHEMA)
    got = alignment.align_documents(docs.withColumns({"links": F.lit("x"), "n_a": F.lit(None).cast("int")}), BYTES, PIECES).collect()
    expected = []
    for name, t in rows:
        groups = want[t] or []
        linked = [pairs[x[-1], y[-1]] for x, y in groups]
        expected.append((name, sum(len(x) for x, _ in groups), sum(len(y) for _, y in groups), len(groups), len(groups),
                         sum(n == best[y[-1]] for n, (_, y) in zip(linked, groups)), sum(linked),
                         ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)))
    assert Counter(map(tuple, got)) == Counter(expected)
    assert sum(want[t] is None for _, t in rows) >= 3
    assert alignment.align_documents(docs.limit(0), BYTES, PIECES).count() == 0


def test_groups_end_where_both_lists_have_a_token_that_ends():
    assert list(alignment.groups([1, 2, 3], [1, 2, 3], [7, 8], [3, 3])) == [([1, 2], [7]), ([3], [8])]
