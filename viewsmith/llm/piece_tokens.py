"""Encoding texts with a SentencePiece merge (BPE) model, and decoding them again.

The model's merges turn a text into one certain sequence of pieces. It is found here
without running the merges over the text, by trying pieces from left to right:

* an Aho-Corasick automaton over the vocabulary gives the pieces that start at each
  character, longest first;
* a piece may follow another only if merging both their characters anew yields the
  same two pieces;
* where no piece fits, the last one is taken back and the place is marked as failed
  in a bit field, so that no way is tried twice.

No piece reaches beyond a word, that is, a space mark and what follows it up to the
next one, so each distinct word is encoded once per batch of work. Space marks that
stay alone are merged with their neighbours at the end, as the model ranks that
merge below all others.
"""

from __future__ import annotations

import math
import os
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewsmith.sources.tables import read_table

NEVER = math.inf
MARK = "▁"  # stands for a space in pieces
REMEMBERED = 200_000  # pairs of pieces, and twice as many words, that a worker keeps for reuse
LONGEST_REMEMBERED = 64  # characters
ROWS_AT_ONCE = 200


class PieceEncoder:
    """Ids of a text under a SentencePiece merge model, without begin or end marks."""

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.model.get_piece_size()
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        self.ids = {self.model.id_to_piece(i): i for i in range(size) if not special[i]}
        self.rank = {piece: -self.model.get_score(i) for piece, i in self.ids.items()}  # low ones merge first
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if any(MARK in piece.lstrip(MARK) or piece.startswith(2 * MARK) and piece.strip(MARK) for piece in self.ids):
            raise ValueError("the model has pieces that reach over several words")
        self.longest_mark = max((len(piece) for piece in self.ids if not piece.strip(MARK)), default=1)
        self.ending = ahocorasick.Automaton()  # over reversed pieces: matches end where pieces start
        for piece in self.ids:
            if piece.strip(MARK) or piece == MARK:
                self.ending.add_word(piece[::-1], piece)
        self.ending.make_automaton()
        self.shorter = {piece: self.next_shorter(piece) for piece in self.ids}
        self.words: dict[str, bytes | None] = {}
        self.older_words: dict[str, bytes | None] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.made_of: dict[str, tuple[str, str]] = {}

    def next_shorter(self, piece: str) -> str | None:
        """The longest piece that ``piece`` begins with, besides itself."""
        starts = (piece[:size] for size in range(len(piece) - 1, 0, -1))
        return next((start for start in starts if start in self.ids or len(start) == 1), None)

    def merged(self, symbols: list[str], down_to: int = 1) -> list[str]:
        """``symbols`` after all merges, best score first, the leftmost of equals first;
        or as they are when only ``down_to`` are left."""
        while len(symbols) > down_to:
            ranks = [self.rank.get(a + b, NEVER) for a, b in zip(symbols, symbols[1:])]
            best = min(ranks)
            if best == NEVER:
                break
            at = ranks.index(best)
            symbols = symbols[:at] + [symbols[at] + symbols[at + 1]] + symbols[at + 2:]
        return symbols

    def halves(self, piece: str) -> tuple[str, str]:
        """The two pieces whose merge makes ``piece``."""
        if piece not in self.made_of:
            self.made_of[piece] = tuple(self.merged(list(piece), down_to=2))
        return self.made_of[piece]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces yields these two again."""
        pair = left, right
        found = self.pairs.get(pair)
        if found is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            found = self.pairs[pair] = self.stay_apart(left, right)
        return found

    def stay_apart(self, left: str, right: str) -> bool:
        """The merges at the seam are taken back, the latest first. The pieces that then
        meet there were neighbours until that merge, so the two stay apart only if
        merging them would have come later. Of equal merges the left one comes first.
        """
        until = NEVER
        while self.rank.get(left + right, NEVER) >= until:
            of_left = self.rank[left] if len(left) > 1 else -1.0
            of_right = self.rank[right] if len(right) > 1 else -1.0
            if of_left < 0 and of_right < 0:
                return True
            if of_left > of_right:
                until, left = of_left, self.halves(left)[1]
            else:
                until, right = math.nextafter(of_right, NEVER), self.halves(right)[0]
        return False

    def word_pieces(self, word: str) -> list[str]:
        """The pieces of one word; characters that the vocabulary lacks stay as they are."""
        last = len(word) - 1
        # Matches come longest first for each end in the reversed word, so that the longest is set last.
        longest = dict(list(self.ending.iter(word[::-1]))[::-1])
        failed = 0  # a bit for each place from which no pieces lead to the end
        pieces: list[str] = []
        place = 0
        piece = longest.get(last) or word[0]
        while True:
            end = place + len(piece)
            if not failed >> end & 1 and (not pieces or self.may_follow(pieces[-1], piece)):
                pieces.append(piece)
                if end > last:
                    return pieces
                place = end
                piece = longest.get(last - place) or word[place]
            else:
                piece = self.shorter.get(piece)
                while piece is None:
                    failed |= 1 << place
                    piece = pieces.pop()
                    place -= len(piece)
                    piece = self.shorter.get(piece)

    def joined_marks(self, count: int) -> list[str]:
        """Pieces of ``count`` space marks in a row that no word took. The leftmost
        merge first, so they fill the longest piece before the next one begins."""
        return ([self.longest_mark * MARK] * (count // self.longest_mark)
                + self.merged([MARK] * (count % self.longest_mark)))

    def piece_ids(self, pieces: list[str]) -> bytes:
        """Ids of pieces, four bytes each; a character that the vocabulary lacks is
        spelled in byte pieces."""
        return array("i", [i for piece in pieces for i in (
            [self.ids[piece]] if piece in self.ids else [self.bytes[b] for b in piece.encode("utf-8")])]).tobytes()

    def word_ids(self, rest: str) -> bytes | None:
        """Ids of a space mark and the characters after it; None if the mark stays alone."""
        found = self.older_words.get(rest, 0)
        if found == 0:
            pieces = self.word_pieces(MARK + rest)
            found = None if pieces[0] == MARK else self.piece_ids(pieces)
        if len(rest) <= LONGEST_REMEMBERED:
            if len(self.words) >= REMEMBERED:
                self.older_words, self.words = self.words, {}
            self.words[rest] = found
        return found

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text`` as the model's own library gives them."""
        first, *rests = self.model.normalize(text).split(MARK)
        ids = [self.piece_ids(self.word_pieces(first))] if first else []
        marks = 0
        for rest in rests:
            found = self.words.get(rest, 0)
            if found == 0:
                found = self.word_ids(rest)
            if found is None:
                marks += 1
                if not rest:
                    continue
                found = self.piece_ids(self.joined_marks(marks) + self.word_pieces(MARK + rest)[1:])
                marks = 0
            elif marks:
                ids.append(self.piece_ids(self.joined_marks(marks)))
                marks = 0
            ids.append(found)
        ids.append(self.piece_ids(self.joined_marks(marks)))
        return np.frombuffer(b"".join(ids), "i4")


@lru_cache(maxsize=2)
def encoder(model: bytes) -> PieceEncoder:
    """One encoder per Python worker, with the words it has seen."""
    return PieceEncoder(model)


def tokenize(docs: DataFrame, model: bytes, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (ARRAY<INT>, closed by the model's end id) of every row of
    ``docs``, and with ``decode`` also ``decoded``, the text that the ids stand for.
    Null and empty texts have the end id only. Other columns are ignored."""
    def encode(batches):
        pieces = encoder(model)
        end = np.array([pieces.model.eos_id()], "i4")
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [np.append(pieces.encode(x or ""), end) for x in rows["text"].to_pylist()]
                offsets = np.cumsum([0, *map(len, ids)], dtype="i4")
                columns = [rows["doc_id"], pa.ListArray.from_arrays(offsets, np.concatenate(ids))]
                if decode:
                    columns.append(pa.array([pieces.model.decode(x.tolist()) for x in ids], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded"][:len(columns)])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, ids array<int>" + ", decoded string" * decode)


def read_model(folder: str | None = None, name: str = "piece_bpe_32k.model") -> bytes:
    """A model file as bytes, which travel with the tasks; by default from TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every text of ``documents`` encoded and decoded: number of ids, and digests of the
    ids and of the decoded text."""
    both = tokenize(read_table(spark, folder, "documents"), read_model(), decode=True)
    spelled = F.concat_ws(" ", F.col("ids").cast("array<string>"))
    return both.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(spelled, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
