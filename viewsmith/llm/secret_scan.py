"""Finding credentials in texts with regular expressions behind a trigram index.

Running every rule's regular expression over every text is what costs. Each rule is
therefore translated into a Boolean query over trigrams: strings of three characters
that any match must contain. One pass over a text lists which of the trigrams that some
rule asks for occur in it, however many rules there are. These postings stay beside the
text, so the queries intersect them without moving a row. Only the rules whose query a
text satisfies search it with their expressions; a rule without mandatory trigrams
searches all texts. All of this is built from DataFrame functions.
"""

from __future__ import annotations

import re
from itertools import groupby
from re import _constants as ops
from re import _parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.sources.tables import read_table


class SecretRule(NamedTuple):
    kind: str
    regex: str
    group: int = 0  # the group that must be long enough
    least: int = 1  # characters


BASE_RULES = [
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
]

# A private key runs to its last line. Where that is missing, it runs over header fields and
# long base64 lines, and over a shorter one that ends a line.
BETWEEN_LINES = r"""(?:\\[nrt]|[ \t\r\n"'+>#*,;|\\])*+"""
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:(?:[^-]++|-(?!----))*+-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{BETWEEN_LINES}(?:[A-Z][A-Za-z]*-[A-Z][A-Za-z]*:[^\n\\]*+|[A-Za-z0-9+/]{{40,}}+=*+))*+"
    rf"(?:{BETWEEN_LINES}[A-Za-z0-9+/]++=*+(?![ \t]*+[^ \t\r\n\"'\\]))?+)")

# Formats that services publish for their tokens, and private keys.
SERVICE_RULES = [
    SecretRule("github", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("private_key", PRIVATE_KEY),
    SecretRule("github_fine", r"github_pat_[A-Za-z0-9_]{22,}"),
    SecretRule("gitlab", r"glpat-[A-Za-z0-9_-]{20,}"),
    SecretRule("google_api", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{24,}"),
    SecretRule("sendgrid", r"SG\.[A-Za-z0-9_-]{22}\.[A-Za-z0-9_-]{43}"),
    SecretRule("npm", r"npm_[A-Za-z0-9]{36}"),
    SecretRule("pypi", r"pypi-AgE[A-Za-z0-9_-]{50,}"),
    SecretRule("slack_hook", r"https://hooks\.slack\.com/services/[A-Za-z0-9/]{20,}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
]

SPANS = "array<struct<start: int, rule: int, end: int, kind: string>>"
MOST_STRINGS = 32  # literal strings that a part of a query may have as alternatives


class Need(NamedTuple):
    """A Boolean query: all or any of trigrams and further queries."""

    all: bool
    parts: tuple


def _any_string(strings: set[str]) -> list[Need]:
    """The need for one of the strings; nothing if one is too short to have a trigram."""
    if min(map(len, strings)) < 3:
        return []
    found = {frozenset(x[i:i + 3] for i in range(len(x) - 2)) for x in strings}
    least = sorted(sorted(x) for x in found if not any(other < x for other in found))
    return [Need(False, tuple(Need(True, tuple(x)) for x in least))]


def _needs(pattern) -> tuple[set[str] | None, list[Need]]:
    """For a parsed expression: all strings it matches, if they are few, else None and
    what every match needs."""
    strings, needs, exact = {""}, [], True
    for op, value in pattern:
        part, inner = None, []
        if op is ops.LITERAL:
            part = {chr(value).lower()}
        elif op is ops.IN and all(kind is ops.LITERAL for kind, _ in value):
            part = {chr(code).lower() for _, code in value}
        elif op is ops.SUBPATTERN:
            part, inner = _needs(value[3])
        elif op is ops.BRANCH:
            found = [_needs(x) for x in value[1]]
            if all(x is not None for x, _ in found):
                part = set().union(*(x for x, _ in found))
            elif all(y for _, y in found):
                inner = [Need(False, tuple(Need(True, tuple(y)) for _, y in found))]
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            low, high, repeated = value
            part, inner = _needs(repeated)
            if part is not None and (low, high) == (0, 1):
                part = part | {""}
            elif (low, high) != (1, 1):
                part, inner = None, (_any_string(part) if part else inner) if low else []
        elif op is ops.AT:
            part = {""}
        if part is not None and len(strings) * len(part) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in part}
            continue
        exact = False
        needs += _any_string(strings) + inner
        strings = part or {""}
    return (strings, []) if exact else (None, needs + _any_string(strings))


def trigram_query(regex: str) -> Need:
    """What a text in lower case must contain for ``regex`` to match anywhere in it."""
    strings, needs = _needs(_parser.parse(regex))
    return Need(True, tuple(_any_string(strings) if strings is not None else needs))


def trigrams(need: Need | str) -> set[str]:
    return {need} if isinstance(need, str) else set().union(*map(trigrams, need.parts))


def any_trigram(indexed: set[str]) -> str:
    """An expression that matches, without using it up, each of these trigrams where it
    occurs. Common beginnings are tried once."""
    def branches(strings: list[str]) -> str:
        if len(strings[0]) == 1:
            return "[" + "".join(map(re.escape, strings)) + "]"
        return "(?:" + "|".join(re.escape(first) + branches([x[1:] for x in rest])
                                for first, rest in groupby(strings, lambda x: x[0])) + ")"

    return f"(?=({branches(sorted(indexed))}))"


def _satisfied(need: Need | str) -> Column:
    if isinstance(need, str):
        return F.array_contains("postings", need)
    result = F.lit(need.all)
    for part in need.parts:
        result = result & _satisfied(part) if need.all else result | _satisfied(part)
    return result


def _located(text: Column, rule: Column, found: Column) -> Column:
    """Spans of the matches ``found``, which lie between the pieces that splitting at the
    expression leaves. The order of the rules settles which of two equal starts is first."""
    pieces = F.transform(F.split(text, rule.regex, -1), F.length)
    long_enough = F.transform(found, lambda m: F.length(
        F.call_function("regexp_extract", m, rule.regex, rule.group)) >= rule.least)
    steps = F.arrays_zip(F.slice(pieces, 1, F.size(found)).alias("gap"), F.transform(found, F.length).alias("size"),
                         long_enough.alias("good"))
    nothing = F.array().cast(SPANS)

    def step(done: Column, x: Column) -> Column:
        start = done.at + x.gap
        span = F.struct(start.alias("start"), rule.number.alias("rule"), (start + x.size).alias("end"),
                        rule.kind.alias("kind"))
        return F.struct((start + x.size).alias("at"),
                        F.when(x.good, F.concat(done.spans, F.array(span))).otherwise(done.spans).alias("spans"))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), nothing.alias("spans")), step, lambda done: done.spans)


def with_secrets(texts: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``texts`` (row, text) with ``spans``: start, rule number, end and kind of every
    secret, by start. Positions count characters from 0, ends are exclusive; matches
    of one rule do not overlap, those of different rules may."""
    needs = [trigram_query(rule.regex) for rule in rules]
    indexed = set().union(*map(trigrams, needs))
    listed = F.array().cast("array<string>")
    if indexed:
        listed = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(any_trigram(indexed)), F.lit(1)))
    candidates = F.array_compact(F.array(*[
        F.when(_satisfied(need), F.struct(F.lit(i).alias("number"), *[F.lit(x).alias(name) for name, x in rule._asdict().items()]))
        for i, (rule, need) in enumerate(zip(rules, needs))]))
    matches = F.transform("candidates", lambda rule: F.struct(
        rule.alias("rule"), F.regexp_extract_all("text", rule.regex, F.lit(0)).alias("found")))
    spans = F.flatten(F.transform(F.filter("matches", lambda x: F.size(x.found) > 0),
                                  lambda x: _located(F.col("text"), x.rule, x.found)))
    return (texts.select("row", "text", listed.alias("postings"))
            .select("row", "text", candidates.alias("candidates"))
            .select("row", "text", matches.alias("matches"))
            .select("row", "text", F.array_sort(spans).alias("spans")))


def find_secrets(docs: DataFrame, rules: list[SecretRule]) -> DataFrame:
    """``doc_id`` and ``spans`` (see :func:`with_secrets`) of every row of ``docs``. Null and
    empty texts have none; other columns are ignored."""
    texts = docs.select(F.struct("doc_id").alias("row"), F.coalesce("text", F.lit("")).alias("text"))
    return with_secrets(texts, rules).select("row.doc_id", "spans")


def redact_secrets(docs: DataFrame, rules: list[SecretRule] | None = None) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by its kind in brackets; overlapping
    ones become one. ``n_chars``, where there is such a column, follows the text.
    Rows without secrets, null texts among them, are unchanged."""
    found = with_secrets(docs.select(F.struct(*docs.columns).alias("row"), F.coalesce("text", F.lit("")).alias("text")),
                         rules or BASE_RULES + SERVICE_RULES)

    def step(done: Column, span: Column) -> Column:
        kept = F.substring(F.col("text"), done.at + 1, span.start - done.at)
        return F.struct(F.greatest(done.at, span.end).alias("at"), F.when(
            span.start >= done.at, F.concat(done.parts, F.array(kept, F.concat(F.lit("["), span.kind, F.lit("]"))))
        ).otherwise(done.parts).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    clean = F.aggregate("spans", start, step, lambda done: F.concat(
        F.array_join(done.parts, ""), F.substring(F.col("text"), done.at + 1, F.length("text"))))
    clean = F.when(F.size("spans") > 0, clean).otherwise(F.col("row.text"))
    cleaned = found.select("row", "spans", clean.alias("clean"))
    changed = {"text": F.col("clean"),
               "n_chars": F.when(F.size("spans") > 0, F.length("clean").cast("bigint")).otherwise(F.col("row.n_chars"))}
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col("row").getField(c).alias(c) for c in docs.columns])


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def _number(kind: str) -> Column:
    return F.size(F.filter("spans", lambda x: x.kind == kind)).cast("bigint")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document of ``documents``: counts of the base rules, a digest of
    their spans, and the spans of all rules."""
    found = find_secrets(read_table(spark, folder, "documents"), BASE_RULES + SERVICE_RULES)
    counts = [_number(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES]
    base = F.filter("spans", lambda x: x.rule < len(BASE_RULES))
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
