"""Web addresses judged by rules on hosts and paths, then by their words."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from bedwatch.llm.shared import ascii_lower

#: Terms of addresses that hold nothing to learn from. A strict term rejects
#: by itself; soft ones also occur in good addresses and must come together.
URL_TERMS = {
    "strict": ("porn", "xxx", "hentai", "camgirls", "escorts", "warez", "keygen", "phishing"),
    "soft": ("sex", "adult", "nude", "casino", "poker", "betting", "jackpot", "torrent", "crack",
             "free-download", "viagra", "payday", "loan", "spam", "click", "ads", "coupon"),
}


def host_and_path(url: str = "url") -> tuple[Column, Column]:
    """Host in lower case and path of an address; both empty without ``://``."""
    host, path = (F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
                  for i in (1, 2))
    return ascii_lower(host), path


def longest_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of ``rules`` (verdict, host, path) that fits, as a struct.

    A rule fits its host and all subdomains, and paths that start with its
    own. Of two that are equally long, the one with the longer host wins.
    """
    ordered = sorted(rules, key=lambda r: (-len(r[1] + r[2]), -len(r[1]), r))
    result = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, name, start in reversed(ordered):
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(start)
        result = F.when(fits, F.struct(F.lit(name + start).alias("rule"),
                                       F.lit(verdict).alias("verdict"))).otherwise(result)
    return result


def _find_terms(automaton, url: str) -> tuple[int, int]:
    """Distinct strict and soft terms that stand between non-word characters."""
    strict, soft = set(), set()
    for end, (term, is_strict) in automaton.iter(url):
        start = end - len(term) + 1
        if (start == 0 or not url[start - 1].isalnum()) and not url[end + 1:end + 2].isalnum():
            (strict if is_strict else soft).add(term)
    return len(strict), len(soft)


def count_terms(terms: Mapping[str, Iterable[str]]):
    """A function of address columns that counts their strict and soft terms."""
    words = [(t.lower(), kind == "strict") for kind in ("soft", "strict") for t in terms.get(kind, ())]

    @F.pandas_udf("strict int, soft int")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for word, is_strict in words:
            automaton.add_word(word, (word, is_strict))
        automaton.make_automaton()
        for urls in batches:
            found = [_find_terms(automaton, u.lower()) if u and words else (0, 0) for u in urls]
            yield pd.DataFrame(found, columns=["strict", "soft"])

    return counted


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]],
               terms: Mapping[str, Iterable[str]] = URL_TERMS, min_soft: int = 2) -> DataFrame:
    """Allow or block every page by its address.

    The longest fitting rule decides. Without one, the address is blocked if
    it holds a strict term or ``min_soft`` different soft terms, each between
    characters that are no letters or digits. A null address has none.

    Returns one row for each page: ``page_id``, ``host``, ``path``, ``rule``,
    ``verdict``, ``n_strict`` and ``n_soft``.
    """
    host, path = host_and_path()
    parts = pages.select("page_id", host.alias("host"), path.alias("path"),
                         count_terms(terms)(F.col("url")).alias("terms"))
    ruled = parts.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    bad = (F.col("terms.strict") > 0) | (F.col("terms.soft") >= min_soft)
    return ruled.select(
        "page_id", "host", "path", F.col("fits.rule").alias("rule"),
        F.coalesce("fits.verdict", F.when(bad, "block").otherwise("allow")).alias("verdict"),
        F.col("terms.strict").alias("n_strict"), F.col("terms.soft").alias("n_soft"))
