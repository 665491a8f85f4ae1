"""Quality rules combined by weak supervision.

Each rule looks at a few counts of a text and votes good, bad, or abstains. How
often each rule is right is not given: expectation-maximisation estimates it
from how the rules agree over the whole corpus, together with the share of good
documents. A document is kept if its votes make it more likely good than bad,
so one noisy rule can't reject it on its own.

All work on texts is done by built-in functions. The estimation only reads the
distinct combinations of votes, of which there are at most three to the power
of the number of rules.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retail_kpis.llm.corpus import documents
from retail_kpis.session import shared_dir

WORD = r"[^\x20\x09-\x0D]+"
WINDOW = 5
LEAST_WORDS = 10
#: Percent of words in repeated windows beyond which a text fails outright.
MOST_REPEATED = 20
THRESHOLD = 0.5
ROUNDS = 12


def _let(value: Column, body) -> Column:
    """``body(value)`` with the value worked out once, also where ``body`` uses it for every element."""
    return F.transform(F.array(value), body)[0]


def _windows(hashes: Column) -> Column:
    """A hash for every window of five consecutive words."""
    return F.transform(
        F.slice(hashes, 1, F.greatest(F.size(hashes) - (WINDOW - 1), F.lit(0))),
        lambda first, i: F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, WINDOW)]))


def _covered(windows: Column) -> Column:
    """Words inside windows that occur twice or more."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    twice = _let(placed, lambda p: F.filter(p, lambda x, k: (x.h == F.get(p, k - 1).h) | (x.h == F.get(p, k + 1).h)))
    starts = F.sort_array(F.transform(twice, lambda x: x.i))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda seen, i: F.struct(
        (seen.n + i + WINDOW - F.greatest(i, seen.end)).alias("n"), (i + WINDOW).alias("end")), lambda seen: seen.n)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules look at. Null text counts as empty.

    Texts are split into words once; capitals and marks are counted among the few
    characters that are left without the rest. Windows are compared by 64-bit hashes.
    """
    split = docs.select(
        "doc_id", F.split(F.coalesce("text", F.lit("")), "\n").alias("lines"),
        F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(WORD), F.lit(0)).alias("words"),
        F.regexp_replace(F.coalesce("text", F.lit("")), r"[^A-Z#*$%&|<>!?]+", "").alias("marks"))
    hashed = split.select(
        "doc_id", "words", "marks", F.filter("lines", lambda line: line.rlike(WORD)).alias("lines"),
        _let(F.transform("words", lambda w: F.xxhash64(w)), _windows).alias("windows"))
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": F.regexp_count("marks", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.when(F.size(F.array_distinct("windows")) < F.size("windows"), _let(F.col("windows"), _covered)).otherwise(0),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("marks", F.lit("[A-Z]")),
        "n_marks": F.regexp_count("marks", F.lit("[!?]")),
    }
    return hashed.select("doc_id", *[c.cast("long").alias(k) for k, c in counts.items()])


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0).cast("tinyint")


def votes() -> dict[str, Column]:
    """Each rule's vote over the counts: -1 bad, 1 good, 0 abstains."""
    n, chars = F.col("n_words"), F.col("word_chars")
    return {
        "symbols": _vote(F.col("n_symbols") > 0.05 * chars, F.col("n_symbols") < 0.005 * chars),
        "marked_words": _vote(F.col("n_symbols") > 0.25 * n, F.col("n_symbols") < 0.02 * n),
        "capitals": _vote(F.col("n_capitals") > 0.4 * chars, F.col("n_capitals") < 0.1 * chars),
        "calls": _vote(F.col("n_marks") > 0.3 * n, F.col("n_marks") < 0.05 * n),
        "repeated_words": _vote(F.col("n_repeat_words") > 0.15 * n, F.col("n_repeat_words") < 0.02 * n),
        "repeated_lines": _vote(F.col("n_dup_lines") > 0.3 * F.col("n_lines"),
                                (F.col("n_lines") > 3) & (F.col("n_dup_lines") == 0)),
        "word_length": _vote((chars < 2.5 * n) | (chars > 15 * n), chars.between(4 * n, 9 * n)),
    }


#: How often rules vote bad or good on good and on bad documents, to begin with.
START = {"good": {-1: 0.03, 1: 0.7}, "bad": {-1: 0.4, 1: 0.4}}

#: For each rule, the log-odds of a good document that each of its two votes stands for.
Weights = dict[str, dict[int, float]]


def log_odds(weights: Weights, share: float) -> Column:
    """Log-odds of being good, from all votes and the share of good documents."""
    return reduce(lambda total, r: total + F.when(F.col(r) == 1, weights[r][1]).when(F.col(r) == -1, weights[r][-1]).otherwise(0.0),
                  weights, F.lit(math.log(share / (1 - share))))


def _weigh(rates: dict[str, dict[int, float]]) -> dict[int, float]:
    """A bad vote never speaks for a document, nor a good vote against it."""
    odds = {v: math.log(rates["good"][v] / rates["bad"][v]) for v in (-1, 1)}
    return {-1: min(odds[-1], 0.0), 1: max(odds[1], 0.0)}


def estimate(voted: DataFrame, rules: list[str], rounds: int = ROUNDS, share: float = 0.9) -> tuple[Weights, float]:
    """How much each rule's votes count, and the share of good documents, by expectation-maximisation.

    For each rule it estimates how often it votes rightly and wrongly on good and on
    bad documents. An empty table leaves the starting values.
    """
    shared_dir(voted.sparkSession)
    patterns = voted.groupBy(*rules).count().coalesce(1).checkpoint()
    weights = {r: _weigh(START) for r in rules}
    for _ in range(rounds):
        weighed = patterns.select(*rules, "count", (F.col("count") / (1 + F.exp(-log_odds(weights, share)))).alias("good"))
        sums = weighed.agg(
            F.sum("count").alias("all"), F.sum("good").alias("good"),
            *[F.sum(F.when(F.col(r) == v, F.col(of))).alias(f"{r} {v} {of}") for r in rules for v in (-1, 1) for of in ("count", "good")],
        ).first()
        if not sums["all"]:
            break
        good, bad = sums["good"], sums["all"] - sums["good"]
        share = min(max(good / sums["all"], 0.5), 0.98)
        for r in rules:
            rates: dict[str, dict[int, float]] = {"good": {}, "bad": {}}
            for v in (-1, 1):
                votes_good, votes_all = sums[f"{r} {v} good"] or 0.0, sums[f"{r} {v} count"] or 0.0
                rates["good"][v] = (votes_good + START["good"][v]) / (good + 1)
                rates["bad"][v] = (max(votes_all - votes_good, 0.0) + START["bad"][v]) / (bad + 1)
            weights[r] = _weigh(rates)
    return weights, share


def judge(docs: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Counts, outright failure, probability of being good and verdict for every document.

    Texts of fewer than ten words, null ones included, and those with over a fifth of
    their words in repeated windows fail outright. Repeated or null ids keep rows of
    their own. Columns beside ``doc_id`` and ``text`` are not read.
    """
    shared_dir(docs.sparkSession)
    rules = votes()
    names = [f"vote_{r}" for r in rules]
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    voted = measure(docs).select("*", failed.alias("base_failed"), *[v.alias(n) for n, v in zip(names, rules.values())]).checkpoint()
    weights, share = estimate(voted.where("not base_failed"), names, rounds)
    return voted.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (1 / (1 + F.exp(-log_odds(weights, share)))).alias("good"),
    ).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
             (~F.col("base_failed") & (F.col("good") >= THRESHOLD)).alias("kept"), "good")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus judged by the quality rules."""
    return judge(documents(spark, folder))
