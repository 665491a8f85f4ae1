"""Personal data in texts: e-mail and network addresses, card and telephone numbers, access keys and names.

Well-formed addresses and numbers are found by patterns and checks alone. Looser
candidates, such as spelt-out e-mail addresses, national telephone numbers, short
card numbers, long strings of letters and digits, and capitalised names, are judged
by labelers that look at their shape, gazetteers, the words before them and the
character they follow. Expectation-maximisation over all candidates of the corpus estimates how
reliable the labelers are, and a logistic regression trained on the resulting
probabilities makes the final decision about each span.

Everything runs in built-in functions. Patterns take what they can't give back
possessively, which keeps matching linear on very long texts.
"""

import math
from collections.abc import Callable
from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.corpus import documents
from retail_kpis.llm.quality_rules import log_odds, estimate
from retail_kpis.session import shared_dir

#: Kinds that have a well-formed sort, and all kinds.
CHECKED_KINDS = ("email", "ip", "card", "phone")
KINDS = (*CHECKED_KINDS, "secret", "person")
LABELERS = ("shape", "gazetteer", "context", "edge")

#: Common given names in English, German, French and Spanish.
GIVEN_NAMES = (
    "Alexander Alice Amanda Andrea Andreas Andrew Angela Anna Anne Anthony Antoine Antonio Barbara Benjamin Brian Camille Carlos Carmen "
    "Catherine Charles Charlotte Christian Christine Christopher Claire Claudia Daniel David Deborah Diego Dorothy Edward Elena Elizabeth "
    "Emily Emma Eric Fernando Francisco Frank Friedrich George Guillaume Hannah Hans Heike Helen Henry Isabel Isabelle Jacques James "
    "Javier Jean Jennifer Jessica Joan John Jorge Joseph Juan Julia Julie Karen Karin Karl Katharina Kevin Klaus Laura Linda Lisa Louis "
    "Lucas Manuel Margaret Maria María Marie Mark Markus Martin Mary Matthew Michael Michel Miguel Monika Nancy Nathalie Nicolas Olivier "
    "Pablo Patricia Patrick Paul Pedro Peter Petra Philippe Pierre Rachel Rafael Rebecca Richard Robert Sabine Samuel Sandra Sarah Sophie "
    "Stefan Stephen Steven Susan Teresa Thomas Ursula Victoria Walter William Wolfgang"
).split()
TITLES = r"Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Monsieur|Madame|Señor|Señora"

_LOCAL, _LABEL = "[A-Za-z0-9._%+-]", "[A-Za-z0-9-]"
_NAME = r"\p{Lu}\p{Ll}++"
_PERSON = (rf"(?=\p{{Lu}}\p{{Ll}})(?<!\p{{L}})(?:(?<=\b(?:{TITLES})\.?\x20)|(?=(?:{'|'.join(GIVEN_NAMES)})\x20\p{{Lu}}\p{{Ll}}))"
           rf"{_NAME}(?:[\x20-]{_NAME}){{0,2}}+(?!\p{{L}})")
#: Kind and pattern; those after the first four only give candidates. An address starts where its run of characters does.
PATTERNS = (
    ("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@{_LABEL}++(?:\.{_LABEL}++)++"),
    ("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"),
    ("card", r"[0-9](?:[\x20-]?[0-9])++"),
    ("phone", r"\+[0-9][\x20().0-9-]+[0-9]"),
    ("email", rf"(?<!{_LOCAL}){_LOCAL}++\x20?[(\[]at[)\]]\x20?{_LABEL}++(?:\x20?(?:\.|[(\[]dot[)\]])\x20?{_LABEL}++)++"),
    ("phone", r"(?<![0-9+.-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9-])"),
    ("secret", r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+"),
    ("person", _PERSON),
)
#: What a text must hold to have candidates by each pattern. These are found much faster than the candidates, and most texts lack most of them.
SIGNS = ("@", r"[0-9]\.[0-9]++\.", r"[0-9](?:[\x20-]?[0-9]){12}", r"\+", r"at[)\]]", r"[0-9]{3}[\x20.-][0-9]{4}", "[A-Za-z0-9_-]{20}",
         r"\x20\p{Lu}\p{Ll}")
#: Patterns in the order in which texts are masked: a telephone number may contain what looks like a network address.
MASKING_ORDER = (6, 0, 4, 3, 2, 1, 5, 7)
#: Endings of common mail hosts, first digits of card issuers, beginnings of keys that services issue, and words that name a kind or
#: something else.
MAIL_ENDINGS = r"(?i)\b(?:com|org|net|edu|gov|info|io|de|fr|es|uk)$"
CARD_ISSUERS = r"^(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))"
KEY_BEGINNINGS = r"^(?:AKIA|AIza|eyJ|ghp_|github_pat_|glpat-|sk-|sk_live_|xox[bp]-)"
CONTEXTS = {
    "email": r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel)\b",
    "ip": r"(?i)\b(?:ip|host|server|address|from)\b",
    "card": r"(?i)\b(?:card|visa|mastercard|amex|credit|karte|carte|tarjeta)\b",
    "phone": r"(?i)\b(?:tel|telephone|phone|call|fax|mobile|telefon|t[eé]l[eé]fono)\b",
    "secret": r"(?i)(?:\b|_)(?:token|secret|key|password|passwd|credentials?|bearer)\b",
    "person": rf"\b(?:{TITLES}|[Nn]ame|[Cc]ontact|[Dd]ear|[Aa]uthor|[Ss]igned|[Bb]y)\b",
}
OTHER_CONTEXT = r"(?i)\b(?:isbn|order|invoice|version|serial|token|id|no|commit|revision|checksum|hash|digest|md5|sha[0-9]*|street|saint)\b"
CONTEXT_CHARACTERS = 40
THRESHOLD = 0.5


#: Running folds go over blocks of so many values, which spares long arrays a copy for each value.
BLOCK = 64


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, start: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For each value, all values before it merged into ``start``."""

    def inside(part: Column, before: Column) -> Column:
        return F.transform(part, lambda _, i: F.aggregate(F.slice(part, F.lit(1), i), before, merge))

    def cut(every: Column) -> Column:
        last = F.greatest(F.ceil(F.size(every) / BLOCK).cast("int") - 1, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda b: F.slice(every, b * BLOCK + 1, F.lit(BLOCK)))

    def join(parts: Column) -> Column:
        return _let(F.transform(parts, lambda p: F.aggregate(p, start, merge)), lambda totals: F.flatten(F.transform(
            parts, lambda p, b: _let(F.aggregate(F.slice(totals, F.lit(1), b), start, merge), lambda before: inside(p, before)))))

    return _let(_let(values, cut), join)


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _well_formed(kind: str, found: Column) -> Column:
    digits, size = _digits(found), F.length(_digits(found))
    part = "0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|)"
    return {"email": lambda: F.lit(True), "ip": lambda: found.rlike(rf"^{part}(?:\.{part}){{3}}$"),
            "card": lambda: size.between(16, 19) & F.call_function("luhn_check", digits), "phone": lambda: size.between(8, 15)}[kind]()


def _votes(kind: str, found: Column, before: Column, well_formed: Column) -> list[Column]:
    digits = _digits(found)
    shape = {"card": lambda: F.when(F.call_function("luhn_check", digits), 1).otherwise(-1),
             "ip": lambda: F.when(well_formed, 1).otherwise(-1), "email": lambda: F.when(well_formed, 1).otherwise(0),
             "phone": lambda: F.when(F.length(digits).between(8, 15), 1).otherwise(-1),
             "secret": lambda: F.when(found.rlike("^[0-9a-f]+$"), 0).when(found.rlike(r"(?:[0-9]++[A-Za-z]++){4}"), 1).otherwise(-1),
             "person": lambda: F.when(found.rlike(r"[\x20-]"), 1).otherwise(-1)}[kind]()
    gazetteer = {"card": lambda: F.when(digits.rlike(CARD_ISSUERS), 1).otherwise(-1),
                 "email": lambda: F.when(found.rlike(MAIL_ENDINGS), 1).otherwise(0),
                 "ip": lambda: F.when(found.rlike(r"^0*\."), -1).otherwise(0),
                 "phone": lambda: F.when(digits.rlike("^0+$"), -1).otherwise(0),
                 "secret": lambda: F.when(found.rlike(KEY_BEGINNINGS), 1).otherwise(0),
                 "person": lambda: F.when(F.regexp_extract(found, r"^\p{L}+", 0).isin(GIVEN_NAMES), 1).otherwise(-1)}[kind]()
    context = F.when(before.rlike(CONTEXTS[kind]), 1).when(before.rlike(OTHER_CONTEXT), -1).otherwise(0)
    edge = F.when(before.rlike(r"[^\s\"'(\[<>=:,;|]$"), -1).otherwise(1)
    return [shape, gazetteer, context, edge]


def _matches(text: Column, kind: str, pattern: str, strict: bool) -> Column:
    """The matches of a pattern with their votes, each with the text between it and the one before.

    ``candidate`` tells which matches are to be judged, and ``base`` which are well formed; only those of strict
    patterns can be. The last entry has only the text after the last match.
    """

    def judged(gap: Column, found: Column) -> Column:
        good = _well_formed(kind, found) if strict else F.lit(False)
        votes = [v.cast("int").alias(n) for n, v in zip(LABELERS, _votes(kind, found, F.right(gap, F.lit(CONTEXT_CHARACTERS)), good))]
        candidate = {"card": lambda: F.length(_digits(found)).between(13, 19) & (good | ~gap.rlike("[A-Za-z]$")), "ip": lambda: good,
                     "secret": lambda: found.rlike("[0-9]") & found.rlike("[A-Za-z]")}.get(kind, lambda: F.lit(True))()
        return F.struct(gap.alias("gap"), found.alias("found"), (found.isNotNull() & candidate).alias("candidate"),
                        F.coalesce(good, F.lit(False)).alias("base"), *votes)

    return F.zip_with(F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), judged)


def _spans(matches: Column, kind: str) -> Column:
    """Candidate spans with their places."""

    def placed(found: Column) -> Column:
        ends = _running(F.transform(found, lambda x: F.length(x.gap) + F.coalesce(F.length(x.found), F.lit(0))), F.lit(0), lambda a, b: a + b)
        return F.transform(F.filter(F.arrays_zip(found.alias("x"), ends.alias("before")), lambda z: z.x.candidate), lambda z: F.struct(
            F.lit(KINDS.index(kind)).alias("kind"), (z.before + F.length(z.x.gap)).alias("start"),
            (z.before + F.length(z.x.gap) + F.length(z.x.found)).alias("end"), z.x.base.alias("base"), *(z.x[n].alias(n) for n in LABELERS)))

    return _let(matches, placed)


def _likely(text: Column) -> Column:
    """Whether a text has what any candidate needs: a digit, an at sign in some form, or a name."""
    return text.rlike("[0-9@]") | text.rlike(r"[(\[]at[)\]]") | (text.rlike(SIGNS[-1]) & text.rlike(_PERSON))


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by kind and start. ``base`` marks the well-formed ones.

    Positions count characters; the end is exclusive. Numbers of fewer
    than 13 digits are no card candidates, nor parts over 255 a network address.
    Digits that follow a letter are a card number only if they are well formed.
    """
    none = F.array().cast("array<struct<kind:int,start:int,end:int,base:boolean,shape:int,gazetteer:int,context:int,edge:int>>")
    found = [F.when(text.rlike(sign), _spans(_matches(text, kind, pattern, i < len(CHECKED_KINDS)), kind)).otherwise(none)
             for i, ((kind, pattern), sign) in enumerate(zip(PATTERNS, SIGNS))]
    return F.when(_likely(text), F.sort_array(F.concat(*found))).otherwise(none)


def fit(spans: DataFrame) -> dict[tuple, bool]:
    """Decide for every combination of kind and votes whether such a span is personal data.

    ``spans`` has one row for each candidate. The combinations are few: six kinds
    times three to the power of the number of labelers. Without candidates, or with
    candidates of one sort only, nothing is added to the well-formed spans.
    """
    shared_dir(spans.sparkSession)
    weights, share = estimate(spans.select(*LABELERS), list(LABELERS), share=0.5)
    good = 1 / (1 + F.exp(-log_odds(weights, share)))
    kinds = [(F.col("kind") == k).cast("double").alias(name) for k, name in enumerate(KINDS)]
    patterns = (spans.groupBy("kind", *LABELERS).count().coalesce(1).withColumn("good", good)
                .select("kind", *LABELERS, "count", "good", *kinds).checkpoint())
    vectors = VectorAssembler(inputCols=[*LABELERS, *KINDS], outputCol="features").transform(patterns)
    training = (vectors.select("features", F.lit(1.0).alias("label"), (F.col("good") * F.col("count")).alias("weight"))
                .unionByName(vectors.select("features", F.lit(0.0).alias("label"), ((1 - F.col("good")) * F.col("count")).alias("weight")))
                .where("weight > 1e-6"))
    if training.select("label").distinct().count() < 2:
        return {}
    classifier = LogisticRegression(weightCol="weight", regParam=0.001, maxIter=50).fit(training)
    slopes, intercept = classifier.coefficients.toArray().tolist(), classifier.intercept
    rows = patterns.select("kind", *LABELERS).collect()
    limit = math.log(THRESHOLD / (1 - THRESHOLD))
    return {tuple(r): intercept + sum(w * v for w, v in zip(slopes, r[1:])) + slopes[len(LABELERS) + r.kind] >= limit for r in rows}


def _accepted(kind: Column, votes: Column, accepted: dict[tuple, bool]) -> Column:
    """Whether a span of this kind with these votes is personal data."""
    sorts = 3 ** len(LABELERS)
    wanted = [k * sorts + sum((v + 1) * 3 ** i for i, v in enumerate(votes)) for (k, *votes), yes in accepted.items() if yes]
    return (kind * sorts + reduce(lambda a, b: a + b, [(votes[n] + 1) * 3 ** i for i, n in enumerate(LABELERS)])).isin(wanted)


def decide(found: Column, accepted: dict[tuple, bool]) -> Column:
    """The well-formed spans, and the accepted others that overlap none of them."""
    added = lambda x: ~x.base & _accepted(x.kind, x, accepted)
    far = F.lit(2 ** 31 - 1)

    def apart(spans: Column) -> Column:
        """``spans`` are in order of their starts."""
        ends = _running(F.transform(spans, lambda x: F.when(x.x.base, x.x.end).otherwise(0)), F.lit(0), lambda a, b: F.greatest(a, b))
        starts = F.reverse(_running(F.transform(F.reverse(spans), lambda x: F.when(x.x.base, x.start).otherwise(far)), far, lambda a, b: F.least(a, b)))
        return F.transform(F.filter(F.arrays_zip(spans.alias("s"), ends.alias("end"), starts.alias("start")), lambda z: z.s.x.base | (
            added(z.s.x) & (z.end <= z.s.start) & (z.start >= z.s.x.end))), lambda z: z.s.x)

    in_order = F.sort_array(F.transform(found, lambda x: F.struct(x.start.alias("start"), x.alias("x"))))
    return F.when(F.exists(found, added), F.sort_array(_let(in_order, apart))).otherwise(F.filter(found, lambda x: x.base))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(names, x.kind), x.start, x.end)), ",")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Counts and digest of the well-formed spans and the list of all spans of every document.

    Null text counts as empty. Repeated or null ids keep rows of their own. Columns
    beside ``doc_id`` and ``text`` are not read.
    """
    shared_dir(docs.sparkSession)
    found = docs.select("doc_id", candidates(F.coalesce("text", F.lit(""))).alias("found")).checkpoint()
    accepted = fit(found.select(F.explode("found").alias("span")).select("span.*"))
    base = F.filter("found", lambda x: x.base)
    kinds = F.transform(base, lambda x: x.kind)
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(CHECKED_KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(base), 256).alias("base_sha256"),
                        _written(decide(F.col("found"), accepted)).alias("spans"))


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind, such as ``[EMAIL]``. Null stays null.

    Patterns are replaced one after another, so of spans that overlap the later sort only loses what the earlier left.
    """
    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"))
    accepted = fit(texts.select(F.explode(candidates(F.col("text"))).alias("span")).select("span.*"))

    def without(text: Column, kind: str, pattern: str, sign: str, strict: bool) -> Column:
        personal = lambda x: x.candidate & (x.base | _accepted(F.lit(KINDS.index(kind)), x, accepted))
        return _let(text, lambda whole: F.when(whole.rlike(sign), F.array_join(F.transform(_matches(whole, kind, pattern, strict), lambda x: F.concat(
            x.gap, F.when(personal(x), F.lit(f"[{kind.upper()}]")).otherwise(F.coalesce(x.found, F.lit(""))))), "")).otherwise(whole))

    masked = F.col("text")
    for i in MASKING_ORDER:
        masked = without(masked, *PATTERNS[i], SIGNS[i], i < len(CHECKED_KINDS))
    return docs.withColumn("text", F.when(_likely(F.col("text")), masked).otherwise(F.col("text")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the corpus."""
    return find_personal_data(documents(spark, folder))
