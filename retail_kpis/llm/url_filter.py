"""Filtering of web pages by their address: host and path rules, and a weighted vocabulary for the rest.

An Aho-Corasick automaton finds the vocabulary's terms in one pass over the
address. A term counts only between characters that are neither letters nor
digits. One strict term rejects an address, as do several different soft ones.
"""

from collections.abc import Iterator
from functools import reduce

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Terms that reject an address on their own.
STRICT = ("adult", "casino", "escort", "gambling", "hardcore", "jackpot", "nude", "poker", "porn", "porno", "sex",
          "slots", "viagra", "xxx")
#: Terms that are harmless alone.
SOFT = ("ads", "bet", "bets", "bonus", "cheap", "click", "dating", "deal", "farm", "free", "hot", "loan", "offer",
        "pills", "prize", "promo", "spam", "track", "win", "winner")
#: Different soft terms that reject an address.
SOFT_LIMIT = 2
#: Host, start of the path, and what happens to addresses under both.
RULES = (("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
         ("net", "/es/", "block"), ("net", "/fr/", "block"))

#: Terms that a table may hold; every task gets them all.
MOST_TERMS = 1_000_000

_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def build_vocabulary(strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT) -> ahocorasick.Automaton:
    """Terms in small letters; a term in both lists is strict."""
    automaton = ahocorasick.Automaton()
    for is_strict, terms in ((False, soft), (True, strict)):
        for term in terms:
            automaton.add_word(term, (term, is_strict))
    automaton.make_automaton()
    return automaton


def read_terms(table: DataFrame) -> tuple[tuple[str, ...], tuple[str, ...]]:
    """Strict and soft terms of a table with columns ``term`` and ``strict``.

    Terms count in small letters and without blanks around them. Null and empty terms are left out, and a null
    ``strict`` means soft. A table with more than ``MOST_TERMS`` rows is refused.
    """
    rows = table.select("term", "strict").limit(MOST_TERMS + 1).collect()
    if len(rows) > MOST_TERMS:
        raise ValueError(f"more than {MOST_TERMS} terms")
    strict, soft = ({r.term.strip().lower() for r in rows if r.term and bool(r.strict) == wanted} - {""} for wanted in (True, False))
    return tuple(sorted(strict)), tuple(sorted(soft - strict))


def count_terms(automaton: ahocorasick.Automaton, url: str) -> tuple[int, int]:
    """Different strict and soft terms that stand alone in an address."""
    text = url.lower()
    found = set()
    for end, (term, is_strict) in automaton.iter(text):
        start = end - len(term)
        if not (start >= 0 and text[start].isalnum()) and not text[end + 1:end + 2].isalnum():
            found.add((term, is_strict))
    strict = sum(is_strict for _, is_strict in found)
    return strict, len(found) - strict


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in small letters and path; both empty without ``://`` and for null."""
    start = F.instr(url, "://")
    after = F.when(start > 0, F.substring(url, start + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(after, r"^([^/?#]*)", 1), _CAPITALS, _SMALL)
    return host, F.regexp_extract(after, r"^[^/?#]*([^?#]*)", 1)


def matching_rule(host: Column, path: Column, rules=RULES) -> Column:
    """The longest rule, as a struct of its name and verdict, that fits a host or its parent and starts the path; else null."""
    ordered = sorted(rules, key=lambda r: len(r[0] + r[1]))
    return reduce(lambda shorter, r: F.when(
        ((host == r[0]) | host.endswith("." + r[0])) & path.startswith(r[1]),
        F.struct(F.lit(r[0] + r[1]).alias("rule"), F.lit(r[2]).alias("verdict"))).otherwise(shorter), ordered, F.lit(None))


def filter_urls(pages: DataFrame, rules=RULES, strict: tuple[str, ...] = STRICT, soft: tuple[str, ...] = SOFT,
                soft_limit: int = SOFT_LIMIT) -> DataFrame:
    """Judge every page's address by the rules, else by the vocabulary.

    A null address holds no terms and is allowed. Repeated or null ids keep rows of
    their own. Other columns are not read.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = build_vocabulary(strict, soft)
        for batch in batches:
            counts = [count_terms(automaton, url or "") for url in batch["url"]]
            batch["n_strict"] = pd.Series([c[0] for c in counts], dtype="int32")
            batch["n_soft"] = pd.Series([c[1] for c in counts], dtype="int32")
            batch["page_id"] = batch["page_id"].astype("Int64")
            yield batch

    counted = pages.select(F.col("page_id").cast("long"), "url").mapInPandas(
        run, "page_id long, url string, n_strict int, n_soft int")
    host, path = host_and_path(F.col("url"))
    judged = (counted.withColumns({"host": host, "path": path})
              .withColumn("matched", matching_rule(F.col("host"), F.col("path"), rules)))
    by_terms = F.when((F.col("n_strict") > 0) | (F.col("n_soft") >= soft_limit), "block").otherwise("allow")
    return judged.select("page_id", "host", "path", F.col("matched.rule").alias("rule"),
                         F.coalesce("matched.verdict", by_terms).alias("verdict"), "n_strict", "n_soft")


def judged_pages(spark: SparkSession, folder: str, terms: str | None = None) -> DataFrame:
    """The verdict on every web page's address. ``terms``: a Parquet table of the vocabulary, in place of the built-in one."""
    strict, soft = read_terms(spark.read.parquet(terms)) if terms else (STRICT, SOFT)
    return filter_urls(spark.read.parquet(f"{folder}/pages.parquet"), strict=strict, soft=soft)
