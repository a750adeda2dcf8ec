"""Quality scores learned from preferences between pairs of texts.

The model follows Bradley and Terry: of two texts, the one with the higher score is
preferred, with a probability that is the logistic function of the difference. A score
is linear in a text's features, so fitting it is logistic regression on feature
differences of pairs of a good and a bad text. Such scores have no zero of their own:
the cut between good and bad is the score that leaves as many of the labelled texts
below it as are labelled bad.

Every labelled text takes part in pairs and in the cut. Pairs are formed within blocks
of texts, so no task needs more than one block at once.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.llm.quality_rules import repeated_words
from viewsmith.llm.tables import written
from viewsmith.sources.tables import read_table

BLOCK = 2048  # texts among which pairs are formed, and pairs formed of fewer texts
OF_A_KIND = 32  # good and bad texts that a block gets, on average, at least
PAIR_BUCKETS = 512  # for hashed pairs of neighbouring bytes
STEPS, DECAY = 50, 1e-4
CUT = 0.3  # the score at which a text counts as good
HELD_OUT_FOLDS = 5


class PreferenceModel(NamedTuple):
    weights: np.ndarray
    threshold: float
    spread: float

    def raw(self, features: np.ndarray) -> np.ndarray:
        return features.astype(np.float64) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1, :data:`CUT` at the threshold."""
        distance = np.clip((self.raw(features) - self.threshold) / self.spread, -30, 30)
        return 1 / (1 + (1 - CUT) / CUT * np.exp(-distance))


def text_features(text: str | None) -> np.ndarray:
    """Shares of hashed byte pairs, of repeated words, and the logarithm of the length.
    Null and empty texts have zeros."""
    data = np.frombuffer((text or "").encode("utf-8"), np.uint8).astype(np.int32)
    words = (text or "").encode("utf-8").split()
    pairs = np.bincount((data[:-1] * 263 + data[1:]) % PAIR_BUCKETS, minlength=PAIR_BUCKETS)
    shares = np.sqrt(pairs / max(1, len(data) - 1))
    return np.append(shares, [repeated_words(words) / max(1, len(words)), np.log1p(len(words))]).astype(np.float16)


def paired(features: np.ndarray, good: np.ndarray, seed: int) -> np.ndarray:
    """Feature differences of pairs of a good and a bad text. Each text is in at least one
    pair, and texts of a kind are in equally many, give or take one."""
    kinds = np.flatnonzero(good), np.flatnonzero(~good)
    fewer, more = sorted(map(len, kinds))
    if not fewer:
        return np.zeros((0, features.shape[1]))
    count, draw = max(more, min(fewer * more, BLOCK)), np.random.default_rng(seed)
    better, worse = (np.concatenate([draw.permutation(x) for _ in range(-(-count // len(x)))])[:count] for x in kinds)
    return features[better].astype(np.float64) - features[worse]


def fit(texts: DataFrame) -> PreferenceModel:
    """Fit on all rows of ``texts`` (``doc_id``, ``good``, and ``features`` as bytes), of which the
    good ones are preferred to the others. Without both kinds there is nothing to prefer,
    and all texts score alike. ``texts`` is read more than once, so it should be a written table."""
    good, bad = texts.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    if not good or not bad:
        return PreferenceModel(np.zeros(len(text_features(""))), 0.0, 1.0)
    blocks = -(-(good + bad) // BLOCK)

    def differences(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc_id", "ascending"), ("features", "ascending"), ("good", "ascending")])
        features = np.stack([np.frombuffer(x, np.float16) for x in table["features"].to_pylist()])
        found = paired(features, table["good"].to_numpy(), key[0].as_py())
        found[1::2] *= -1  # every other pair begins with the bad text
        return pa.table({"difference": pa.array(list(found), pa.list_(pa.float64())),
                         "preferred": np.arange(len(found)) % 2 == 0})

    # Where one kind is rare, each of its texts goes to several blocks, so that none lacks it.
    copies = F.when(F.col("good"), min(blocks, -(-OF_A_KIND * blocks // good))).otherwise(
        min(blocks, -(-OF_A_KIND * blocks // bad)))
    pairs = (texts.withColumn("turn", F.explode(F.sequence(F.lit(1), copies)))
             .withColumn("block", F.pmod(F.xxhash64("doc_id", "features") % blocks + F.col("turn"), F.lit(blocks)))
             .drop("turn").groupBy("block").applyInArrow(differences, "difference array<double>, preferred boolean"))
    weights = LogisticRegression(maxIter=STEPS, regParam=DECAY, fitIntercept=False).fit(pairs.select(
        array_to_vector("difference").alias("features"), F.col("preferred").cast("double").alias("label"))).coefficients.toArray()

    @F.pandas_udf("double")
    def raw(column: pd.Series) -> pd.Series:
        return pd.Series([float(np.frombuffer(x, np.float16).astype(np.float64) @ weights) for x in column])

    cut, high, low = texts.select("good", raw("features").alias("raw")).agg(
        F.percentile_approx("raw", (bad + 0.5) / (good + bad)), F.percentile_approx(F.when(F.col("good"), F.col("raw")), 0.5),
        F.percentile_approx(F.when(~F.col("good"), F.col("raw")), 0.5)).first()
    return PreferenceModel(weights, cut, max((high - low) / 10, 1e-6))


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % HELD_OUT_FOLDS == 0, F.lit(False))


def learn(docs: DataFrame, labels: DataFrame) -> PreferenceModel:
    """A model from all labelled documents that are not held out. Null labels are left out."""
    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return pd.Series([text_features(x).tobytes() for x in texts])

    usable = (labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
              .select("doc_id", (F.col("quality") == 1).alias("good")))
    # Features take less room than texts, so they are what is shuffled; a merge join keeps neither side in memory.
    known = docs.where("doc_id is not null").where(~held_out(F.col("doc_id"))).select("doc_id", features("text").alias("features"))
    return fit(written(known.join(usable.hint("merge"), "doc_id").select("doc_id", "good", "features"), "labelled-texts"))


def score_texts(docs: DataFrame, model: PreferenceModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row of ``docs``; other columns are ignored."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        blocks = [texts[i:i + 1000] for i in range(0, len(texts), 1000)]
        return pd.Series(np.concatenate(
            [model.score(np.stack([text_features(x) for x in block])) for block in blocks] or [np.zeros(0)]))

    return docs.select("doc_id", score.asNondeterministic()("text").alias("score"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and prediction for every document of ``documents``, learned from ``labels``."""
    docs = read_table(spark, folder, "documents")
    scored = score_texts(docs, learn(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= CUT).cast("int").alias("predicted"))
