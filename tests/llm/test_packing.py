"""Packed sequences: nothing lost, no gaps, and about as few as any packing can need."""

import random

import numpy as np
import pytest
import tokenizers

from viewsmith.llm import byte_tokens, sequence_packing

# Made up: words without meaning and a control string inside a text.
TEXTS = [None, "", "a", "a", " " * 300_000, "word " * 5000, "é中🙂\n\n  x", "one <|endoftext|> two", "x" * 20_000]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_tokens.read_vocabulary()


def test_ids_equal_the_tokenizer_file(vocabulary):
    library = tokenizers.Tokenizer.from_str(vocabulary[1].decode())
    encoder, draw = byte_tokens.ByteEncoder(*vocabulary), random.Random(3)
    parts = ["a", "the", " ", "  ", "\n", "é", "中", "🙂", "'s", "12", "²", "\x85", "\0", "<|endoftext|>", "#!"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 15))) for _ in range(2000)] + TEXTS[1:]
    for special in (True, False):
        library.encode_special_tokens = not special
        for text in texts:
            assert encoder.encode(text, special).tolist() == library.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("size", [64, 2048])
def test_pieces_fill_sequences_and_give_the_texts_back(spark, vocabulary, size):
    draw = random.Random(size)
    texts = TEXTS + [" ".join(draw.choices(["tree", "of", "it", "zqx"], k=draw.randint(1, 900))) for _ in range(400)]
    rows = [(i, text, "seq", 7) for i, text in enumerate(texts)] + [(None, "no id", "seq", 7), (1, "", "seq", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string, length int").repartition(5)
    found = sequence_packing.pack(docs, vocabulary, size).toPandas().sort_values(["sequence_id", "offset"])
    ends = found["offset"] + found["length"]
    assert (ends.groupby(found["sequence_id"]).shift(fill_value=0) == found["offset"]).all() and ends.max() <= size
    encoder, pieces = byte_tokens.ByteEncoder(*vocabulary), found[found["doc_id"] > 1].sort_values(["doc_id", "piece"])
    for doc_id, rows in pieces.groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows["ids"]), "<u4").tolist()
        assert ids == [*encoder.encode(texts[int(doc_id)], special=True), sequence_packing.END]
        assert rows["start"].tolist() == np.cumsum([0, *rows["length"]])[:-1].tolist()
        assert (rows["length"].iloc[1:] == size).all()
    assert found["sequence_id"].nunique() == found["sequence_id"].max() + 1 <= 1.01 * found["length"].sum() / size + 1


def test_every_length_gets_its_places():
    draw = np.random.default_rng(1)
    for counts in (draw.poisson(3, 101), draw.poisson(500, 101), np.eye(101, dtype=int)[60] * 10**9, np.zeros(101, int)):
        counts[0] = 0
        plan = sequence_packing.configurations(counts, 100)
        used = np.zeros(101, int)
        for configuration, times in plan.items():
            assert times > 0 and sum(length * many for length, many in configuration) <= 100
            for length, many in configuration:
                used[length] += times * many
        assert used.tolist() == counts.tolist()


def test_an_empty_table_packs_into_nothing(spark, vocabulary):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert sequence_packing.pack(docs, vocabulary).count() == 0
