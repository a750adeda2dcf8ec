"""Ranked search against scores added up document by document."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from viewsmith.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def best_by_hand(docs, items, k):
    def terms(text):
        return TERM.findall(re.sub("[A-Z]+", lambda x: x[0].lower(), text or ""))

    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    total = sum(sum(words.values()) for _, words in counted)
    having = Counter(term for _, words in counted for term in words)
    for item_id, text in items:
        scores = []
        for doc_id, words in counted:
            length = np.array([sum(words.values())])
            score = sum(ranked_search.term_weight(len(counted), having[term])
                        * int(ranked_search.gains(np.array([words[term]]), length, len(counted), total)[0])
                        for term in set(terms(text)) & set(words))
            if score > 0:
                scores.append((-score, doc_id is not None, doc_id))
        yield from ((item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:k], 1))


def test_gains_follow_the_formula():
    # 3 of 50 terms, 10 documents of 400 terms: 10 + 90 * 50 * 10 // 400 = 122
    assert ranked_search.gains(np.array([3]), np.array([50]), 10, 400).tolist() == [3_000_000_000 // (3000 + 8 * 122)]


@pytest.mark.parametrize("bundle, at_once", [(256, 4096), (3, 7)])
def test_best_documents_equal_those_by_hand(spark, monkeypatch, bundle, at_once):
    monkeypatch.setattr(ranked_search, "BUNDLE", bundle)
    monkeypatch.setattr(ranked_search, "QUERIES_AT_ONCE", at_once)
    draw = random.Random(4)
    words = [f"W{i}é" for i in range(60)] + ["the", "The", "a1", "ÀB"]
    def text(most):
        return ",".join(words[min(int(draw.expovariate(0.1)), 63)] for _ in range(draw.randint(0, most)))
    docs = [(i, text(80)) for i in range(150)] + [(200, None), (201, " .,"), (202, "the " * 50_000), (None, "w1é the")]
    docs += [(i + 300, docs[5][1]) for i in range(15)]  # ties
    items = [(i, text(12)) for i in range(10)] + [(10, None), (11, "none-of-these"), (12, docs[5][1])]
    rows = spark.createDataFrame([(*x, 1, "s") for x in docs], "doc_id long, text string, score int, rank string")
    found = ranked_search.best_documents(rows.repartition(4), spark.createDataFrame(items, "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(best_by_hand(docs, items, 10))


@pytest.mark.parametrize("docs, items", [([], [(1, "a")]), ([(1, "a")], []), ([(1, None)], [(1, None)])])
def test_empty_tables_find_nothing(spark, docs, items):
    found = ranked_search.best_documents(spark.createDataFrame(docs, "doc_id long, text string"),
                                         spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"] and found.count() == 0
