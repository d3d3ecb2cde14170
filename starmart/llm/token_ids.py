"""Token ids of whole texts from a byte-level BPE file of the tokenizers library."""

from __future__ import annotations

import json
import re
from array import array
from functools import lru_cache

import tiktoken

# The split rule of byte-level BPE files that leave it to their ByteLevel pre-tokenizer.
_SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WIDE_SPACE = re.compile(r"\s\s")
_MEMO_CHUNKS = 500_000


def byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level BPE vocabulary."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class ByteBpeEncoder:
    """Encodes texts to the ids that the tokenizers library gives, at several times its speed.

    A vocabulary's ids follow the order of its merges, so they serve as merge ranks.  No token
    reaches over a single space, so the ids of what stands between spaces are remembered; the memo
    is emptied when it is full.
    """

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec["pre_tokenizer"]
        if spec["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"]:
            raise ValueError("only plain byte-level BPE files can be encoded this way")
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        byte_of = byte_alphabet()
        ranks = {
            bytes(byte_of[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self._added
        }
        self._encoding = tiktoken.Encoding(
            "file", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens=self._added
        )
        self._memo: dict[str, bytes] = {}

    def token_bytes(self) -> list[bytes]:
        """The bytes of every ordinary token, by id."""
        ordinary = self._encoding.n_vocab - len(self._added)
        return [self._encoding.decode_single_token_bytes(i) for i in range(ordinary)]

    def ordinary(self, text: str) -> list[int]:
        """The ids of a text in which the strings of special tokens are plain text."""
        return self._encoding.encode_ordinary(text)

    def encode(self, text: str) -> bytes:
        """The ids as unsigned 32-bit integers in a row."""
        if any(token in text for token in self._added) or _WIDE_SPACE.search(text):
            return array("I", self._encoding.encode(text, allowed_special="all")).tobytes()
        first, *rest = text.split(" ")
        memo, ordinary = self._memo, self._encoding.encode_ordinary
        ids = [array("I", ordinary(first)).tobytes()]
        for chunk in rest:
            found = memo.get(chunk)
            if found is None:
                if len(memo) >= _MEMO_CHUNKS:
                    memo.clear()
                found = memo[chunk] = array("I", ordinary(f" {chunk}")).tobytes()
            ids.append(found)
        return b"".join(ids)


@lru_cache(maxsize=2)
def byte_bpe_encoder(tokenizer_file: str) -> ByteBpeEncoder:
    """One encoder per worker process and file."""
    return ByteBpeEncoder(tokenizer_file)
