"""Byte-level BPE encoding of whole texts, equal to the tokenizer library's."""

from __future__ import annotations

import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: How a byte-level tokenizer cuts text before merging.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Letters beyond the Latin blocks; Unicode tables differ between library versions there.
_BEYOND_LATIN = re.compile("[ɐ-\U0010ffff]")


def _byte_of_char() -> dict[str, int]:
    """Byte-level vocabularies write each byte as a printable character."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpe:
    """The library's ids for a text; Latin texts take a faster encoder of the same merges."""

    def __init__(self, definition: str) -> None:
        self.library = Tokenizer.from_str(definition)
        parsed = json.loads(definition)
        self.special = [t["content"] for t in parsed.get("added_tokens") or []]
        self.fast = self._rank_encoder(parsed)

    def _rank_encoder(self, parsed: dict) -> tiktoken.Encoding | None:
        """Usable if the ids of merged tokens follow the merge order."""
        chars = _byte_of_char()
        vocabulary = parsed["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in parsed["model"]["merges"]]
        order = [vocabulary["".join(m)] for m in merges]
        if order != sorted(order):
            return None
        ranks = {bytes(chars[c] for c in token): i for token, i in vocabulary.items() if token not in self.special}
        return tiktoken.Encoding("ranks", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})

    def ids(self, text: str) -> list[int]:
        if self.fast is None or _BEYOND_LATIN.search(text) or any(s in text for s in self.special):
            return self.library.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, text: str) -> np.ndarray:
        # numpy takes several times as long to read a list.
        return np.frombuffer(array("I", self.ids(text)), np.uint32)


@lru_cache(maxsize=2)
def byte_bpe(definition: str) -> ByteBpe:
    """One encoder per worker process and tokenizer."""
    return ByteBpe(definition)


def read_definition(path: str | None = None) -> str:
    """The tokenizer's JSON text; ``path`` defaults to the 50k byte-level one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
