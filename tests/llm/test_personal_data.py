"""Personal data against plain Python and planted spans. All addresses, numbers, keys and names are made up for the tests."""

import hashlib
import random
import re

from retail_kpis.llm import personal_data

PATTERNS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
            "card": r"[0-9](?:[\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}
PARTS = ["a", "b.c", "@", "x@y.z", ".", "-", " ", "10.0.0.1", "300.1.1.1", "é😀", "+1 (555) 010-9999", "4111 1111 1111 1111", "4111-1111",
         "7", "+", "(", "mail ", "card: ", "12", "0", "j_d%2@mail.example.org", "\n", "me [at] example [dot] org", "555-010-9999"]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def well_formed(text):
    spans = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if {"email": True, "ip": all(int(p) < 256 for p in m[0].split(".")) if kind == "ip" else None,
                    "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]:
                spans.append((kind, m.start(), m.end()))
    return spans


def test_well_formed_spans_equal_plain_python(spark):
    draw = random.Random(13)
    texts = ["".join(draw.choices(PARTS, k=draw.randint(0, 25))) for _ in range(1500)]
    texts += ["".join(draw.choices(PARTS, k=3000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(8)
    for r in personal_data.find_personal_data(docs).collect():
        want = well_formed(texts[r.doc_id])
        written = [f"{k}:{a}:{b}" for k, a, b in want]
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, _, _ in want) for kind in PATTERNS], texts[r.doc_id]
        assert r.base_sha256 == hashlib.sha256(",".join(written).encode()).hexdigest()
        spans = [s.split(":") for s in r.spans.split(",") if s]
        assert set(written) <= {":".join(s) for s in spans}
        added = [(int(a), int(b)) for k, a, b in spans if f"{k}:{a}:{b}" not in written]
        assert not any(a < end and start < b for a, b in added for _, start, end in want)


def test_texts_full_of_addresses(spark):
    text = " ".join(f"10.0.{i % 250}.7 a{i}@example.org" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    row = personal_data.find_personal_data(docs).first()
    assert (row.n_ip, row.n_email) == (20_000, 20_000)
    assert personal_data.mask_personal_data(docs).first().text == " ".join(["[IP] [EMAIL]"] * 20_000)


def test_labelers_add_keys_and_names_but_no_lookalikes(spark):
    draw = random.Random(15)
    sort = {"secret": lambda: f'token = "{draw.getrandbits(160):040x}"', "person": lambda: f"Contact {draw.choice(['Laura', 'Peter'])} Hofstad",
            None: lambda: draw.choice([f"commit {draw.getrandbits(160):040x}", "order 9731556210048231", "The-long-road-to-the-23rd-harbour"])}
    texts, want = [], []
    for i in range(600):
        kind = [*sort][i % 3]
        said = sort[kind]()
        texts.append(f"we met {said} and went on")
        value = re.search(r"[0-9a-f]{40}|[A-Z][a-z]+ Hofstad", said)
        want.append(f"{kind}:{7 + value.start()}:{7 + value.end()}" if kind else "")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).collect()}
    assert [found[i] for i in range(600)] == want
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(docs).collect()}
    assert masked[0] == 'we met token = "[SECRET]" and went on' and masked[1] == "we met Contact [PERSON] and went on"
    assert all(masked[i] == texts[i] for i in range(2, 600, 3))


def test_only_votes_of_the_kind_at_hand_are_built(spark, monkeypatch):
    """Only names are looked up by their first word, so one pattern in eight needs it."""
    calls, extract = [], personal_data.F.regexp_extract
    monkeypatch.setattr(personal_data.F, "regexp_extract", lambda *a: calls.append(a) or extract(*a))
    personal_data.candidates(personal_data.F.col("text"))
    assert len(calls) == 1


def test_every_candidate_has_its_sign():
    texts = ["me@mail.example.org", "10.0.0.1", "4111 1111 1111 1", "+1 (555) 010-9999", "me [at] example [dot] org", "555-010-9999",
             "a1" * 10, "Contact Dr. Hofstad"]
    for text, sign in zip(texts, personal_data.SIGNS, strict=True):
        assert re.search(sign.replace(r"\p{Lu}", "[A-Z]").replace(r"\p{Ll}", "[a-z]"), text), text
