"""Ids of whole columns of texts against the tokenizers library, one text at a time."""

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from retail_kpis.llm import chunks
from tests.llm.test_odd_tables import BYTES, ROWS, WORDS
from tests.llm.test_results import texts

#: Every character stands inside, before and after a word and next to white space.
EVERY_CHARACTER = [f"a{c}b {c} {c}\n{c}{c}" for c in map(chr, range(0x3200)) if not "\ud800" <= c <= "\udfff"]


@pytest.mark.parametrize(("kind", "file"), [(chunks.ByteLevelEncoder, BYTES), (chunks.LowerCaseEncoder, WORDS)])
def test_ids_equal_the_library(kind, file):
    with open(file, encoding="utf-8") as f:
        definition = f.read()
    library, own = Tokenizer.from_str(definition), kind(definition)
    own.SLICE_BYTES, own.table.most = 5000, 2000  # forgets chunks many times
    some = [*EVERY_CHARACTER, *(t for _, t in ROWS), *texts(3000, 14, 5)]
    for text, ids in zip(some, own.encode(pa.array(some, pa.string())), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, text


def test_special_strings_can_be_plain_text():
    with open(BYTES, encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    library.encode_special_tokens = True
    text = "a <|endoftext|> b<|endoftext|>"
    got = next(chunks.ByteLevelEncoder(definition, special=False).encode(pa.array([text])))
    assert np.array_equal(got, library.encode(text, add_special_tokens=False).ids)
