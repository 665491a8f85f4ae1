"""Results against brute force, the tokenizers library and round trips, on small texts made up for the tests."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from retail_kpis.llm import (bpe_automaton, components, compression_quality, packing, personal_data, piece_counts, quality_rules,
                             simhash, syncmers, toxicity, url_filter)
from tests.llm.test_odd_tables import BYTES, WORDS

PARTS = ["a", "b", " ", "\n", "'s", "é", "1", "!", "  ", "\t", "the", "ing", "<|endoftext|>", "　", "漢", "́", "\x1c", "Σ", "İ"]


def texts(n, longest=12, seed=3):
    draw = random.Random(seed)
    return ["".join(draw.choices(PARTS, k=draw.randint(0, longest))) for _ in range(n)]


def test_bpe_equals_the_library_and_decodes():
    with open(WORDS, encoding="utf-8") as f:
        definition = f.read()
    own, library = bpe_automaton.WordTokenizer(definition), Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    for text, (ids, decoded) in zip(texts(2000), own.encode(texts(2000))):
        want = library.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want, text
        assert decoded == library.decode(want, skip_special_tokens=False)


def test_every_character_is_encoded_as_by_the_library():
    with open(WORDS, encoding="utf-8") as f:
        definition = f.read()
    own, library = bpe_automaton.WordTokenizer(definition), Tokenizer.from_str(definition)
    library.no_truncation()
    library.no_padding()
    characters = [f"x{chr(c)}Y" for c in range(1, 0x20000) if not 0xD800 <= c < 0xE000]
    want = library.encode_batch_fast(characters, add_special_tokens=False)
    differ = [text for text, (ids, _), w in zip(characters, own.encode(characters), want) if np.frombuffer(ids, "<u4").tolist() != w.ids]
    assert not differ


def test_packing_is_gapless_and_keeps_all_tokens(spark):
    library = Tokenizer.from_file(BYTES)
    rows = [(i, t) for i, t in enumerate(texts(300, 900))]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), BYTES, with_ids=True).collect()
    ids = {i: library.encode(t, add_special_tokens=False).ids + [2] for i, t in rows}
    for r in got:
        piece = np.array(ids[r.doc_id][r.start:r.start + r.length], "<u4")
        assert r.tokens == piece.tolist() and len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
    assert sum(r.length for r in got) == sum(map(len, ids.values()))
    sequences: dict = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_packing_moves_ids_in_as_few_bytes_as_they_need(spark):
    docs = spark.createDataFrame([(1, "one two three"), (2, None)], "doc_id long, text string")
    for end_id, width in ((2, 2), (70_000, 4)):
        pieces = packing.tokenised_pieces(docs, BYTES, end_id=end_id, with_ids=True)
        assert {len(r.tokens) / r.length for r in pieces.collect()} == {width}
        packed = packing.pack(pieces.coalesce(1)).collect()
        assert len(packed) == 2 and all(r.tokens[-1] == end_id and zlib.crc32(np.array(r.tokens, "<u4").tobytes()) == r.ids_crc32 for r in packed)


def test_fullest_sequence_closes_first():
    opened = packing.OpenSequences(10, 2)
    assert [opened.place(n) for n in (6, 7, 8, 3, 4)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_many_long_pieces_still_fill_sequences(spark):
    draw = random.Random(9)
    lengths = [draw.randint(520, 800) if k % 5 < 2 else draw.randint(50, 500) for k in range(40_000)]
    pieces = spark.createDataFrame([(k, 0, n, k) for k, n in enumerate(lengths)], "doc_id long, start long, length long, ids_crc32 long")
    sequences = packing.pack(pieces.coalesce(1)).select("sequence_id").distinct().count()
    assert sequences < 1.03 * sum(lengths) / 1024


def test_longest_match_counts_equal_greedy_splitting():
    vocabulary = ["a", "b", "c", "ab", "abc", "bca", "cab", "abcab", "bb"]
    counter = piece_counts.PieceCounter(vocabulary)
    draw = random.Random(1)
    for _ in range(3000):
        word = "".join(draw.choices("abc", k=draw.randint(0, 14)))
        rest, want = word, 0
        while rest:
            rest = rest[max(len(v) for v in vocabulary if rest.startswith(v)):]
            want += 1
        assert counter.count(word) == want
    assert counter.count("abx") == 1


@pytest.mark.parametrize("segments", [None, simhash.WIDE])
def test_simhash_links_equal_brute_force(spark, segments):
    draw = random.Random(5)
    prints = [draw.getrandbits(64) for _ in range(150)]
    for p in prints[:100]:
        for bits in (1, 3, 4, 5, 6):
            prints.append(p ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [(p - (1 << 64) if p >> 63 else p, i) for i, p in enumerate(dict.fromkeys(prints))]
    got = {tuple(r) for r in simhash.link_fingerprints(spark.createDataFrame(signed, "bits long, rep long"), segments).collect()}
    assert got == {(a, b) for x, a in signed for y, b in signed if a < b and ((x ^ y) & (1 << 64) - 1).bit_count() <= 4}


def test_different_texts_with_the_same_id_are_different_documents(spark):
    draw = random.Random(11)
    a, b, c, d = (" ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4))
    # made up: id 5 is given to three texts, one of them with a copy under another id, and to a repeated row
    rows = [(5, a), (5, b), (5, b), (5, d), (3, a), (7, c), (8, c), (None, c)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert Counter(map(tuple, simhash.keep_one_of_each(docs).collect())) == Counter([(3, a), (5, b), (5, d), (7, c), (None, c)])
    texts_of = {simhash.fingerprint(t): t for t in (a, b, c, d)}
    got = {(r.doc_id, texts_of[int(r.fingerprint, 16)], r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, a, 3), (3, a, 3), (5, b, 5), (5, d, 5), (7, c, 7), (8, c, 7), (None, c, 7)}


def test_chance_matches_stay_few_as_the_corpus_grows():
    def compared(prints):
        return min(simhash.lookups_and_matches(s, prints) for s in (simhash.NARROW, simhash.WIDE))

    assert compared(10**6) < 100 and compared(10**9) < 1.3 * compared(10**8) < 1000


def test_components_reach_the_smallest_node(spark):
    chain = [(i, i + 1) for i in range(60)] + [(100, 200), (200, 150), (300, 100)]
    random.Random(2).shuffle(chain)
    got = dict(components.components(spark.createDataFrame(chain, "a long, b long")).collect())
    assert got == {i: 0 for i in range(61)} | {100: 100, 150: 100, 200: 100, 300: 100}


def test_repeated_windows_and_lines_are_counted(spark):
    draw = random.Random(4)
    rows = [(i, "".join(draw.choice("ab#") + draw.choice([" ", " ", "\n"]) for _ in range(draw.randint(0, 60)))) for i in range(200)]
    for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string"), rounds=2).collect():
        words, lines = rows[r.doc_id][1].split(), [x for x in rows[r.doc_id][1].split("\n") if x.strip()]
        windows = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        inside = {j for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        assert (r.n_words, r.n_repeat_words, r.n_dup_lines) == (len(words), len(inside), len(lines) - len(set(lines)))


def test_personal_data_is_found_and_masked(spark):
    text = "Write a@b.c_d@e.org or +1 (555) 010-9999 from 10.0.0.1, not 10.0.0.999; card 4111 1111 1111 1111."  # made-up data
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).first()
    assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == (2, 1, 1, 1)
    assert [text[int(a):int(b)] for _, a, b in (s.split(":") for s in row.spans.split(","))][:3] == ["a@b.c", "_d@e.org", "10.0.0.1"]
    assert personal_data.mask_personal_data(docs).first().text == (
        "Write [EMAIL][EMAIL] or [PHONE] from [IP], not 10.0.0.999; card [CARD].")


def test_urls_follow_rules_then_terms(spark):
    rows = [(1, "http://a.com/x", "allow"), (2, "HTTP://WWW.Example.com/en/1", "allow"), (3, "http://m.example.com/en/1", "block"),
            (4, "http://a.net/es/?q", "block"), (5, "http://a.org/casino", "block"), (6, "http://a.org/casinos", "allow"),
            (7, "http://cheap-pills.org", "block"), (8, "http://cheap-cheap.org", "allow"), (9, None, "allow"), (10, "casino", "block")]
    pages = spark.createDataFrame([r[:2] for r in rows], "page_id long, url string")
    assert {r.page_id: r.verdict for r in url_filter.filter_urls(pages).collect()} == {r[0]: r[2] for r in rows}


def test_terms_count_between_other_characters_only(spark):
    table = spark.createDataFrame([("ab", True), (" BA ", False), ("a-b", None), ("b", False), ("ab", False), (None, True), (" ", True)],
                                  "term string, strict boolean")
    strict, soft = url_filter.read_terms(table)
    assert (strict, soft) == (("ab",), ("a-b", "b", "ba"))
    automaton, draw = url_filter.build_vocabulary(strict, soft), random.Random(8)
    for _ in range(3000):
        url = "".join(draw.choices("aAbB-./1é", k=draw.randint(0, 12)))

        def alone(term):
            places = [i for i in range(len(url)) if url.lower().startswith(term, i)]
            return any(not url[max(i - 1, 0):i].isalnum() and not url[i + len(term):i + len(term) + 1].isalnum() for i in places)

        assert url_filter.count_terms(automaton, url) == (sum(map(alone, strict)), sum(map(alone, soft))), url


def test_fingerprints_tell_edited_from_other_texts(spark):
    draw = random.Random(6)
    rows = [(i, " ".join("".join(draw.choices("abcdefgh", k=6)) for _ in range(120))) for i in range(40)]
    got = syncmers.fingerprint_documents(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)).collect()
    by_id = dict(rows)
    for r in got:
        following = by_id[r.doc_id - 1 if r.doc_id else 39]
        edited = syncmers.edit(by_id[r.doc_id], following)
        assert r.edited_fingerprint == syncmers.fingerprints([edited])[0]
        assert r.near_edited > 0.2 and r.near_next < 0.1
    assert syncmers.likeness("", "") == 1


def test_models_separate_texts_not_seen():
    draw = random.Random(8)
    plain = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(400)]

    def text(extra):
        return " ".join(draw.choices(plain, k=60) + [w + draw.choice(["", "s", "ish"]) for w in extra])

    insults = ["blockhead", "nitwit"]  # made up as the sign of the toxic class
    docs = [(text(draw.choices(insults, k=3) if y else []), y) for y in [0, 1] * 250]
    model = toxicity.train([t for t, _ in docs[:400]], [y for _, y in docs[:400]])
    scores = toxicity.score_texts(model, [t for t, _ in docs[400:]])
    assert np.mean((scores >= 0.5) == [y for _, y in docs[400:]]) > 0.95

    docs = [(text([]) if y else text([]).upper().replace(" ", "!! "), y) for y in [0, 1] * 150]
    model = compression_quality.train([t for t, _ in docs[:200]], [y for _, y in docs[:200]])
    scores = compression_quality.score_texts(model, [t for t, _ in docs[200:]])
    assert np.mean((scores >= 0.5) == [y for _, y in docs[200:]]) > 0.95


def test_scores_keep_the_share_of_classes_when_only_some_documents_are_sampled(spark):
    draw = random.Random(10)
    plain = ["".join(draw.choices("aeioulmnrst", k=6)) for _ in range(100)]
    # made up: labels say nothing about the texts, so a score can only be the share of the class
    rows = [(i, " ".join(draw.choices(plain, k=40)), int(i % 10 == 0), int(i % 10 > 0)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")
    some = [r[1] for r in rows[:500]]
    toxic = toxicity.score_texts(toxicity.fit(docs, docs, per_class=150), some)
    good = compression_quality.score_texts(compression_quality.fit(docs, docs, per_class=150), some)
    assert 0.05 < np.mean(toxic) < 0.2 and 0.8 < np.mean(good) < 0.95
