"""Byte-level merge tokens: ids of whole texts, with or without special tokens.

Two libraries give the same ids. The faster one reads a file of ranks; it fails on
texts with hundreds of thousands of spaces in a row, which the other one takes.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
import tokenizers

# The split pattern that belongs to the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class ByteEncoder:
    """Encodes texts by a vocabulary given as a file of ranks and as a tokenizer file."""

    def __init__(self, ranks: bytes, tokenizer: bytes):
        tokens = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.slow = tokenizers.Tokenizer.from_str(tokenizer.decode("utf-8"))
        special = {x.content: i for i, x in self.slow.get_added_tokens_decoder().items()}
        self.fast = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=tokens, special_tokens=special)
        self.tokens = [b""] * (1 + max([*tokens.values(), *special.values()]))
        for token, i in [*tokens.items(), *((text.encode("utf-8"), i) for text, i in special.items())]:
            self.tokens[i] = token

    def encode(self, text: str, special: bool = False) -> np.ndarray:
        """Ids of ``text``. Strings of special tokens in it are plain text unless ``special``."""
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())
        except ValueError:  # too many spaces in a row
            self.slow.encode_special_tokens = not special
            return np.array(self.slow.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def encoder(ranks: bytes, tokenizer: bytes) -> ByteEncoder:
    """One encoder per Python worker."""
    return ByteEncoder(ranks, tokenizer)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k") -> tuple[bytes, bytes]:
    """The rank file and the tokenizer file as bytes, which travel with the tasks; by
    default from TOKENIZER_DIR."""
    found = []
    for ending in ("tiktoken", "json"):
        with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.{ending}"), "rb") as file:
            found.append(file.read())
    return found[0], found[1]
