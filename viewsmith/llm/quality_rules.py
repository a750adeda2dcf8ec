"""Quality rules whose thresholds follow the data of each language and source.

Two fixed rules reject a text that is very short or mostly repeats itself. All
other cutoffs are learned: each measure of a text (its share of symbols, its share
of capitals, its word length) is collected in one quantile sketch per language and
source, and a text is rejected when it lies far above what is usual there. The
sketches merge, so they are built where the rows are, in one pass. The sources of a
language that have few texts share a sketch, or borrow that of the language or of
all texts.

Junk must not pass for usual where there is much of it. What is usual is therefore
read from the lower part of the values, and no source may go far beyond the middle
one of the sources of its language, each of which counts once whatever its size.
"""

from __future__ import annotations

from collections import Counter

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
WINDOW = 3
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]

MEASURES = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "capitals": "try_divide(n_capitals, word_chars)",
    "word_length": "try_divide(word_chars, n_words)",
}
SHARES = ["symbols", "capitals"]  # measures that are alike in all languages
REACH = 10  # spreads above the usual at which a text counts as far out
LEAST_SPREAD = 0.01  # where nearly all texts agree, their spread counts as this much
ENOUGH_TEXTS = 200  # texts that a group needs for thresholds of its own


def repeated_words(words: list, window: int = WINDOW) -> int:
    """Words that lie in a window of words found twice or more, each counted once."""
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    total = covered = 0
    for start, found in enumerate(windows):
        if times[found] > 1:
            total += start + window - max(start, covered)
            covered = start + window
    return total


def count_text(text: str | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text; all are 0 for null and empty texts.

    Words are runs without ASCII white space. A repeated line has a word and
    equals an earlier line.
    """
    text = text or ""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(str.isupper, text)))


def text_counts(text: Column) -> Column:
    """:func:`count_text` of a column of texts as a struct, in Arrow batches."""
    @F.pandas_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def of(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([count_text(x) for x in texts], columns=COUNTS, dtype="int64")

    return of.asNondeterministic()(text)  # so that a filter on the counts doesn't count again


def learned_limits(counted: DataFrame) -> DataFrame:
    """``(lang, source, limits)``: the largest usual value of each measure, for every
    language and source in ``counted`` (null is a language or source of its own)."""
    shares = counted.select("lang", "source", *[F.expr(e).alias(m) for m, e in MEASURES.items()])
    groups = shares.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES])
    levels = F.expr(f"""array(struct(0 as level, string(null) as lang, struct(string(null) as source) as part),
                              struct(1 as level, lang, struct(string(null) as source) as part),
                              struct(2 as level, lang, if(n >= {ENOUGH_TEXTS}, struct(source), null) as part))""")
    wider = written(groups.withColumn("scope", F.explode(levels)), "quality-sketches")
    merged = wider.groupBy("scope").agg(
        F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES])

    def limit(measure: str, reach: int) -> Column:
        least, low, part, high = [F.kll_sketch_get_quantile_double(measure, F.lit(q)) for q in (0.05, 0.2, 0.35, 0.8)]
        found = low + reach * F.greatest(F.least(high - low, 1.5 * (part - least)), F.lit(LEAST_SPREAD))
        return F.when(F.kll_sketch_get_n_double(measure) > 0, found).alias(measure)

    limits = written(merged.where((F.col("n") >= ENOUGH_TEXTS) | (F.col("scope.level") == 0)).select(
        "scope", F.struct(*[limit(m, REACH) for m in MEASURES]).alias("limits"),
        F.struct(*[limit(m, 2 * REACH) for m in MEASURES]).alias("far")), "quality-scopes")
    own = (wider.select("lang", "source", "scope").join(limits, "scope")
           .groupBy("lang", "source").agg(F.max_by("limits", F.col("scope.level")).alias("limits")))

    def middle(measures: list[str], name: str) -> Column:
        return F.struct(*[F.percentile_approx(f"far.{m}", 0.5).alias(m)
                          for m in measures]).alias(name)

    sources = limits.where("scope.level = 2")
    peers = sources.groupBy(F.col("scope.lang").alias("peer_lang")).agg(middle(list(MEASURES), "peers"))
    bounds = [F.least(f"limits.{m}", f"peers.{m}", *[f"everyone.{m}"] * (m in SHARES)).alias(m) for m in MEASURES]
    return (own.join(peers, F.col("lang").eqNullSafe(F.col("peer_lang")), "left")
            .crossJoin(F.broadcast(sources.agg(middle(SHARES, "everyone"))))
            .select("lang", "source", F.struct(*bounds).alias("limits")))


def judged(counted: DataFrame) -> DataFrame:
    """``counted`` (lang, source and the :data:`COUNTS`, besides other columns) with
    ``base_failed`` (by the fixed rules) and ``kept`` (false if any rule rejects)."""
    limits = written(learned_limits(counted), "quality-limits").select(
        F.col("lang").alias("limit_lang"), F.col("source").alias("limit_source"), "limits")
    usual = F.lit(True)
    for measure, share in MEASURES.items():
        usual = usual & F.coalesce(F.expr(share) <= F.col(f"limits.{measure}"), F.lit(True))
    failed = ((F.col("n_words") < MIN_WORDS)
              | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")))
    return (counted.join(limits, F.col("lang").eqNullSafe(F.col("limit_lang"))
                         & F.col("source").eqNullSafe(F.col("limit_source")), "left")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & usual)
            .drop("limit_lang", "limit_source", "limits"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (text, lang, source and any other columns) that all rules
    keep, unchanged. Null and empty texts go; equal rows share one fate."""
    counted = docs.select(F.struct(*docs.columns).alias("row"), "lang", "source",
                          text_counts(F.col("text")).alias("counts")).select("row", "lang", "source", "counts.*")
    return judged(counted).where("kept").select("row.*")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document of ``documents``."""
    docs = read_table(spark, folder, "documents")
    counted = written(docs.select("doc_id", "lang", "source", text_counts(F.col("text")).alias("counts"))
                      .select("doc_id", "lang", "source", "counts.*"), "quality-counts")
    return judged(counted).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                  "n_repeat_words", "base_failed", "kept")
