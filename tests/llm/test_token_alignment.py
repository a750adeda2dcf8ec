"""Aligned tokens against a merge that goes one step at a time."""

import random

import numpy as np
import pytest

from viewsmith.llm import byte_tokens, piece_tokens, token_alignment
from viewsmith.llm.tables import spread_join


def merged_by_hand(a, b):
    """Links, and groups of places on both sides, for rising ends ``a`` and ``b``."""
    links, groups, i, j = [], [([], [])], 0, 0
    while i < len(a):
        links.append((i, j))
        x, y = a[i], b[j]
        if x <= y:
            groups[-1][0].append(i)
            i += 1
        if y <= x:
            groups[-1][1].append(j)
            j += 1
        if x == y:
            groups.append(([], []))
    return links, groups[:-1]


@pytest.mark.parametrize("steps", [1, 2, 5, 1000])
def test_parts_of_the_merge_fit_together(steps):
    draw = random.Random(steps)
    for _ in range(200):
        last = draw.randint(1, 40)
        a, b = (np.array(sorted({last, *draw.choices(range(1, last + 1), k=draw.randint(0, 30))})) for _ in range(2))
        left, right, group_a, group_b = token_alignment.align(a, b, steps)
        links, groups = merged_by_hand(a, b)
        assert sorted(zip(left.tolist(), right.tolist())) == links
        assert [i for i, (x, _) in enumerate(groups) for _ in x] == group_a.tolist()
        assert [i for i, (_, x) in enumerate(groups) for _ in x] == group_b.tolist()


def test_texts_are_aligned_whole(spark):
    vocabulary, model = byte_tokens.read_vocabulary(), piece_tokens.read_model()
    both = token_alignment.Pair(vocabulary, model)
    # Made up: control strings inside a text, and a piece's own sign for a space, which no text gives back.
    texts = ["Naïve 東京 🙂 </s><|endoftext|>", "", None, "▁", "a", "a", "  \n\tx", "long words " * 30_000]
    docs = spark.createDataFrame([(i, x, 5) for i, x in enumerate(texts)], "doc_id long, text string, n_a int")
    found = {r.doc_id: r for r in token_alignment.aligned_tokens(docs, vocabulary, model).collect()}
    for i, text in enumerate(texts):
        a, b = both.encode(text or "")
        links, groups = merged_by_hand(np.cumsum(both.size_a[a]), np.cumsum(both.size_b[b]))
        spelled = ";".join(",".join(str(a[k]) for k in x) + "|" + ",".join(str(b[k]) for k in y) for x, y in groups)
        row = found[i]
        assert (row.n_a, row.n_b, row.n_groups, row.n_links, row.groups) == (len(a), len(b), len(groups), len(links), spelled)
        assert sum(x.times for x in row.links) == len(links) and len({(x.a, x.b) for x in row.links}) == len(row.links)
    assert found[3].n_a == 0 < found[0].n_a
    counts = {(r.a, r.b): r.n for r in token_alignment.link_counts(spark.createDataFrame(list(found.values()))).collect()}
    assert counts[found[4].links[0].a, found[4].links[0].b] == 2


def test_frequent_keys_join_like_others(spark, monkeypatch):
    monkeypatch.setattr("viewsmith.llm.tables.FREQUENT_KEYS", 4)
    rows = spark.createDataFrame([(k, i) for k in range(30) for i in range(200 if k == 3 else k % 4)], "k long, i long")
    keyed = rows.groupBy("k").count().where("k % 3 = 0")
    assert sorted(spread_join(rows, keyed, ["k"], "count").collect()) == sorted(rows.join(keyed, "k").collect())
    assert spread_join(rows, keyed, ["k"], "count", "left_semi").count() == rows.where("k % 3 = 0").count()
    assert spread_join(rows, keyed.limit(0), ["k"], "count").count() == 0
