"""The whole chain on a small corpus made up for the test."""

import random
import zlib

import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.test_odd_tables import BYTES


def test_every_stage_takes_effect(spark, tmp_path):
    draw = random.Random(14)
    plain = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(400)]

    def text(*extra):
        words = draw.choices(plain, k=60) + list(extra)
        draw.shuffle(words)
        return " ".join(words)

    rows, labels = [], []
    for i in range(600):
        bad, toxic = i % 10 == 0, i % 10 == 1
        rows.append((i, text().upper().replace(" ", "!! ") if bad else text(*["blockhead", "nitwit"] * 4) if toxic else text()))
        labels.append((i, int(not bad), int(toxic)))
    rows += [(1000, rows[2][1]), (1001, rows[2][1]), (1002, text("me@example.org")), (1003, None), (1004, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    library, documents = Tokenizer.from_file(BYTES), {}
    for r in sorted(corpus_pipeline.run(spark, str(tmp_path)).collect(), key=lambda r: (r.doc_id, r.piece)):
        assert zlib.crc32(np.array(r.tokens, "<u4").tobytes()) == r.ids_crc32 and len(r.tokens) == r.length
        documents.setdefault(r.doc_id, []).extend(r.tokens)
    kept = {i: library.decode(ids[:-1], skip_special_tokens=False) for i, ids in documents.items()}
    clean = [i for i in range(600) if i % 10 > 1]
    assert sum(i in kept for i in clean) > 0.97 * len(clean)
    assert sum(i in kept for i in range(600) if i % 10 == 0) <= 3 and sum(i in kept for i in range(600) if i % 10 == 1) <= 3
    assert 2 in kept and not {1000, 1001} & set(kept)
    assert "[EMAIL]" in kept[1002] and "@" not in kept[1002]
    texts = dict(rows)
    assert all(kept[i] == texts[i] for i in clean if i in kept)
