"""Allowing and blocking web pages by rules on their urls.

A rule is a short pattern: ``||`` at its start stands for the start of a host name or
of any parent domain of it, ``*`` for any characters, ``^`` for one that is neither
letter nor digit, or the end. Running every rule's regular expression on every url
would cost their product. Instead each rule is filed under the rarest of the words
it contains literally, a url's own words fetch the few rules filed under them, and
only those run. Rules without such a word always run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.sources.tables import read_table

WORD = "[A-Za-z0-9]+"


class UrlRule(NamedTuple):
    pattern: str
    verdict: str  # allow or block


SITE_RULES = [
    UrlRule("||com/", "allow"),
    UrlRule("||example.com/en/", "block"),
    UrlRule("||www.example.com/en/", "allow"),
    UrlRule("||net/es/", "block"),
    UrlRule("||net/fr/", "block"),
]

# Pages without text of their own, on sites that no rule above names.
PAGE_RULES = [
    UrlRule("/login^", "block"),
    UrlRule("/signup^", "block"),
    UrlRule("/cart^", "block"),
    UrlRule("/search^", "block"),
    UrlRule("/feed^", "block"),
]


def host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower
    case; empty for null and for urls without ``://``."""
    found = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(found, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty like the host."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def expression(pattern: str) -> re.Pattern:
    """The regular expression of a rule, for a host and path put together."""
    start, rest = (r"^(?:[^/]*\.)?", pattern[2:]) if pattern.startswith("||") else ("", pattern)
    special = {"*": ".*", "^": "(?:[^A-Za-z0-9]|$)"}
    return re.compile(start + "".join(special.get(c) or re.escape(c) for c in rest), re.DOTALL)


def whole_words(pattern: str) -> list[str]:
    """Words of a rule that a matching url has as whole words: those at whose ends the
    rule demands another kind of character."""
    return re.findall(rf"(?<=[^A-Za-z0-9*]){WORD}(?=[^A-Za-z0-9*])", pattern)


class RuleIndex:
    """Rules by the word that fetches them; ``uses`` tells how common words are."""

    def __init__(self, rules: Iterable[UrlRule], uses: Mapping[str, int]):
        self.rules = defaultdict(list)
        for rule in rules:
            words = whole_words(rule.pattern)
            key = min(words, key=lambda word: (uses.get(word, 0), word)) if words else None
            self.rules[key].append((expression(rule.pattern), rule))

    def longest_match(self, address: str) -> UrlRule | None:
        """The longest rule that matches, the first in alphabetical order of equals."""
        fetched = (entry for word in {None, *re.findall(WORD, address)} for entry in self.rules.get(word, ()))
        return min((rule for regex, rule in fetched if regex.search(address)),
                   key=lambda rule: (-len(rule.pattern), rule), default=None)


def word_uses(address: Column, pages: DataFrame, rules: Iterable[UrlRule]) -> dict[str, int]:
    """How often each word of the rules occurs in the urls: at most one count per word of a rule."""
    wanted = sorted({word for rule in rules for word in whole_words(rule.pattern)})
    words = pages.select(F.explode(F.regexp_extract_all(address, F.lit(WORD), F.lit(0))).alias("word"))
    return {row.word: row["count"] for row in words.where(F.col("word").isin(wanted)).groupBy("word").count().collect()}


def matched(pages: DataFrame, rules: list[UrlRule], address: Column) -> Column:
    """A struct of pattern and verdict of the longest rule that fits; null if none does."""
    index = RuleIndex(rules, word_uses(address, pages, rules))

    @F.pandas_udf("pattern string, verdict string")
    def of(addresses: pd.Series) -> pd.DataFrame:
        found = [index.longest_match(x) or (None, None) for x in addresses]
        return pd.DataFrame(found, columns=["pattern", "verdict"], dtype=object)

    return of(address)


def judge_urls(pages: DataFrame, site_rules: list[UrlRule], page_rules: list[UrlRule]) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` (the site rule that fits, without its
    mark, or null), ``verdict`` and ``page_rule`` of every row of ``pages``.

    A site rule decides before page rules; where none fits, the page is allowed, as
    are null and malformed urls. Other columns of ``pages`` are ignored.
    """
    address = F.concat(host(F.col("url")), path(F.col("url")))
    return (pages.select("page_id", host(F.col("url")).alias("host"), path(F.col("url")).alias("path"),
                         matched(pages, site_rules, address).alias("site"),
                         matched(pages, page_rules, address).alias("page"))
            .select("page_id", "host", "path", F.ltrim(F.col("site.pattern"), F.lit("|")).alias("rule"),
                    F.coalesce("site.verdict", "page.verdict", F.lit("allow")).alias("verdict"),
                    F.col("page.pattern").alias("page_rule")))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the url of every page of ``pages``."""
    return judge_urls(read_table(spark, folder, "pages"), SITE_RULES, PAGE_RULES)
