"""URL filter: host and path rules first, then a weighted vocabulary.

An Aho-Corasick automaton finds all vocabulary terms of a URL in one pass. A term
counts only between boundaries, so ``essex`` holds no ``sex``. One strict term rejects
a URL; soft terms, harmless on their own, reject it when several distinct ones occur.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from urllib.parse import unquote_plus

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Terms that reject a URL on their own.
STRICT_TERMS = (
    "porn", "porno", "xxx", "hentai", "camgirl", "camgirls", "sexcam", "sexcams", "milf",
    "pornstar", "escorts", "warez", "keygen", "phishing", "malware",
)
#: Terms that reject a URL only together.
SOFT_TERMS = (
    "adult", "sex", "nude", "erotic", "dating", "x", "casino", "poker", "bet", "betting",
    "slots", "jackpot", "win", "bonus", "spam", "farm", "pills", "viagra", "loan", "payday",
    "crack", "torrent", "free", "cheap", "replica",
)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?`` or ``#``, A to Z lower-cased."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?`` or ``#``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]], key: str = "page_id",
               strict: Sequence[str] = STRICT_TERMS, soft: Sequence[str] = SOFT_TERMS,
               soft_limit: int = 2) -> DataFrame:
    """``key, host, path, rule, verdict, strict_hits, soft_hits`` for each row of ``pages``.

    ``rules`` holds pairs of a verdict, ``allow`` or ``block``, and a host with a path,
    such as ``example.com/en/``. A rule fits its host and all subdomains when the path
    starts with the rule's. The longest fitting rule decides; without one, a strict term
    or ``soft_limit`` distinct soft terms anywhere in the URL, its query and fragment
    included, give ``block``. ``strict_hits`` counts every occurrence, ``soft_hits``
    distinct terms. A URL without ``://`` has an empty host and path, so only its terms
    count; a null one is allowed. Repeated rows are judged one by one; other columns are
    ignored.
    """
    kinds = {term: 1 for term in soft} | {term: 2 for term in strict}

    @F.pandas_udf("strict int, soft int")
    def hits(addresses: pd.Series) -> pd.DataFrame:
        machine = ahocorasick.Automaton()
        for term, kind in kinds.items():
            machine.add_word(term, (term, kind))
        machine.make_automaton()
        return pd.DataFrame([_count(machine, x) for x in addresses], columns=["strict", "soft"])

    ordered = sorted(rules, key=lambda rule: len(rule[1]), reverse=True)
    parts = pages.select(F.col(key), url_host(F.col("url")).alias("host"),
                         url_path(F.col("url")).alias("path"),
                         F.coalesce("url", F.lit("")).alias("url"))
    rule = F.coalesce(*[F.when(_fits(place), F.lit(place)) for _, place in ordered])
    own = reduce(lambda found, x: found.when(F.col("rule") == x[1], F.lit(x[0])), ordered, F)
    blocked = (F.col("hits.strict") > 0) | (F.col("hits.soft") >= soft_limit)
    judged = parts.select("*", rule.alias("rule"), hits("url").alias("hits"))
    return judged.select(
        key, "host", "path", "rule",
        F.coalesce(own, F.when(blocked, "block").otherwise("allow")).alias("verdict"),
        F.col("hits.strict").alias("strict_hits"), F.col("hits.soft").alias("soft_hits"))


def _fits(place: str) -> Column:
    host, slash, path = place.partition("/")
    own = (F.col("host") == host) | F.col("host").endswith("." + host)
    return own & F.col("path").startswith(slash + path)


def _count(machine: ahocorasick.Automaton, address: str) -> tuple[int, int]:
    """Strict occurrences and distinct soft terms that stand between boundaries."""
    address = unquote_plus(address).lower()
    strict, soft = 0, set()
    for end, (term, kind) in machine.iter(address):
        before, after = end - len(term), end + 1
        if (before >= 0 and address[before].isalnum()
                or after < len(address) and address[after].isalnum()):
            continue
        if kind == 2:
            strict += 1
        else:
            soft.add(term)
    return strict, len(soft)
