"""Token ids on disk against plain lists, on texts and numbers made up for the tests."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_kpis.llm import wavelet
from tests.llm.test_odd_tables import ROWS, SCHEMA, WORDS


@pytest.mark.parametrize(("length", "largest"), [(0, 5), (1, 0), (9, 1), (1000, 49407), (200_000, 300), (70_000, 100_000)])
def test_a_matrix_answers_like_a_list(length, largest):
    draw = random.Random(length)
    ids = np.array([min(draw.randint(0, largest), draw.randint(0, largest)) for _ in range(length)], np.uint32)
    matrix = wavelet.WaveletMatrix(wavelet.WaveletMatrix.store(ids))
    assert matrix.ids().tolist() == ids.tolist()
    places = [draw.randrange(length) for _ in range(50)] if length else []
    assert matrix.tokens(places).tolist() == ids[places].tolist() if length else not len(matrix.tokens([]))
    for token in {*ids[places].tolist(), 3, 10 ** 6}:
        where = np.flatnonzero(ids == token).tolist()
        assert matrix.count(token) == len(where)
        assert matrix.count(token, length // 3, length // 2) == sum(length // 3 <= p < length // 2 for p in where)
        assert matrix.occurrences(token).tolist() == where
        assert matrix.occurrences(token, 1, 2).tolist() == where[1:3]


def test_skewed_ids_take_less_room_than_16_bits():
    ids = np.random.default_rng(1).zipf(1.5, 100_000) % 49_408
    assert len(wavelet.WaveletMatrix.store(ids)) < 1.5 * len(ids)


def test_files_give_back_every_document(spark, tmp_path):
    library = Tokenizer.from_file(WORDS)
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumns({"shard": F.lit("x"), "tokens": F.lit(None).cast("string")})
    path = str(tmp_path / "shards")
    wavelet.write_shards(docs.repartition(3), WORDS, path, shard_tokens=9000)
    got = wavelet.read_documents(spark, path).orderBy("start").collect()
    texts = {}
    for name, text in ROWS:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, wavelet.END_ID]
        texts.setdefault(name, []).append((len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
    assert [r.doc_id for r in got] == sorted((r[0] for r in ROWS), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert r.start == start
        texts[r.doc_id].remove((r.n_tokens, r.ids_crc32))
        start += r.n_tokens
    word = library.encode("word", add_special_tokens=False).ids[0]
    assert {r.token: r.n for r in wavelet.token_counts(spark, path, [word, 49_000]).collect()} == {word: 20_000, 49_000: 0}


def test_no_documents(spark, tmp_path):
    path = str(tmp_path / "shards")
    wavelet.write_shards(spark.createDataFrame([], SCHEMA), WORDS, path)
    assert wavelet.read_documents(spark, path).count() == 0
