"""Every operation on odd rows: nulls, empty and long texts, repeated rows, clashing extra columns, and no rows at all."""

import os

import pytest
from pyspark.sql import functions as F

from retail_kpis.llm import (bpe_automaton, compression_quality, packing, personal_data, piece_counts, quality_rules,
                             simhash, syncmers, toxicity, url_filter)

TOKENIZERS = os.environ.get("TOKENIZER_DIR", "")
BYTES, WORDS = (os.path.join(TOKENIZERS, f) for f in ("byte_bpe_50k.json", "word_bpe_49k.json"))

ROWS = [(1, "one two three four five six seven eight nine ten eleven"), (2, None), (3, ""), (4, " \n\t "), (5, "a"),
        (6, "word " * 20000), (7, "same text"), (7, "same text"), (None, "no id"), (8, "x" * 50000), (9, "é漢\x00😀" * 30),
        (10, "9" * 30000), (11, "a.b@" * 5000), (None, None)]
SCHEMA = "doc_id long, text string"


def quality_scores(docs):
    model = compression_quality.train(["a good text here " * 9, "more good text " * 9] * 9 + ["### bad $$$ " * 9, "$$$ ### worse" * 9] * 9,
                                      [1, 1] * 9 + [0, 0] * 9)
    return docs.select("doc_id", compression_quality.quality(model, F.col("text")).alias("score"))


def toxicity_scores(docs):
    model = toxicity.train(["you fool and idiot", "such an idiot", "a kind person", "what a nice day"] * 9, [1, 1, 0, 0] * 9)
    return docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score"))


OPERATIONS = {
    "quality rules": quality_rules.judge,
    "toxicity": toxicity_scores,
    "quality": quality_scores,
    "encoding": lambda docs: bpe_automaton.encode_documents(docs, WORDS),
    "near duplicates": simhash.near_duplicates,
    "personal data": personal_data.find_personal_data,
    "masking": personal_data.mask_personal_data,
    "piece counts": lambda docs: piece_counts.count_pieces(docs, BYTES),
    "fingerprints": syncmers.fingerprint_documents,
    "urls": lambda docs: url_filter.filter_urls(docs.withColumnsRenamed({"doc_id": "page_id", "text": "url"})),
}


@pytest.mark.parametrize("name", OPERATIONS)
def test_one_row_for_each_document(spark, name):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    plain = OPERATIONS[name](docs)
    got = plain.collect()
    assert len(got) == len(ROWS)
    clashing = docs.select("*", *[F.lit(None).cast("string").alias(c) for c in (*plain.columns, "part", "bits", "found", "key")
                                  if c not in ("doc_id", "text", "page_id", "url")])
    assert OPERATIONS[name](clashing).count() == len(ROWS)
    assert OPERATIONS[name](docs.limit(0)).count() == 0


def test_packing_covers_every_document(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = packing.pack_documents(docs, BYTES).collect()
    assert sum(r.piece == 0 for r in got) == len(ROWS)
    assert packing.pack_documents(docs.limit(0), BYTES).count() == 0


def test_one_document_of_each_group_stays(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA).withColumn("_copy", F.lit("kept"))
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    ids = sorted(r.doc_id for r in kept.collect() if r.doc_id is not None)
    assert ids == [1, 2, 5, 6, 7, 8, 9, 10, 11]
    assert kept.where("doc_id is null").count() == 2
