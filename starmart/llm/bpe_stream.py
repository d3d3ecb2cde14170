"""Streaming BPE: encoding with bounded lookahead, decoding byte by byte.

The encoder is a transducer over the symbols of one word, however long the word is.  A merge list
fixes how far to the right of a token other merges can still reach into it (the sufficient
lookahead).  Once that many symbols have followed a token, no later input can change it, so it is
emitted and its symbols are forgotten.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.token_ids import byte_alphabet

_MEMO_CHUNKS = 300_000
# What separates words for the tokenizers library; str.split() also splits at \x1c to \x1f.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(f"[^{_SPACE}]+")


def sufficient_lookahead(merges: list[tuple[str, str]]) -> int:
    """Symbols that must follow a token before later input can no longer change it.

    Merges are in order of priority.  A token can only lose its last symbols to an earlier merge
    across its right end, which in turn depends on what may happen at the right end of that merge.
    ``reach[s]`` is the longest such chain that starts with a merge whose left side is ``s``.
    """
    parts = {a + b: (a, b) for a, b in reversed(merges)}
    reach: dict[str, int] = {}

    def from_end(token: str) -> int:
        most = reach.get(token, 0)
        while token in parts:
            token = parts[token][1]
            most = max(most, reach.get(token, 0))
        return most

    for a, b in merges:
        reach[a] = max(reach.get(a, 0), len(b) + from_end(b))
    return max(reach.values(), default=0)


class BpeTransducer:
    """Encodes a stream of symbols with a merge list in memory bounded by the merge list."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], word_end: str) -> None:
        self._vocab = vocab
        self._word_end = word_end
        self._base = len(vocab)
        # A pair of ids, written as one number, leads to the merge's priority; that to its result.
        self._rank: dict[int, int] = {}
        for i, (a, b) in enumerate(merges):
            self._rank.setdefault(vocab[a] * self._base + vocab[b], i)
        self._result = [vocab[a + b] for a, b in merges]
        self._length = {i: len(t.removesuffix(word_end)) for t, i in vocab.items()}
        self.lookahead = sufficient_lookahead(merges)
        self._window = 2 * (self.lookahead + max(self._length.values()))

    def encode(self, symbols: str) -> Iterator[int]:
        """Token ids of one word, each as soon as nothing that follows can change it."""
        vocab, held = self._vocab, []
        if 0 < len(symbols) <= self._window:
            held = [vocab[s] for s in symbols[:-1]]
            held.append(vocab[symbols[-1] + self._word_end])
            yield from self._merge(held)
            return
        for symbol in symbols[:-1]:
            held.append(vocab[symbol])
            if len(held) > self._window:
                seen = 0
                for token in self._merge(held):
                    seen += self._length[token]
                    if seen + self.lookahead >= len(held):
                        seen -= self._length[token]
                        break
                    yield token
                held = held[seen:]
        if symbols:
            held.append(vocab[symbols[-1] + self._word_end])
            yield from self._merge(held)

    def _merge(self, symbols: list[int]) -> list[int]:
        """Apply merges by priority, the leftmost first, until none is left."""
        tokens, base, rank, never = symbols.copy(), self._base, self._rank.get, len(self._result)
        ranks = [rank(a * base + b, never) for a, b in zip(tokens, tokens[1:])]
        while ranks:
            best = min(ranks)
            if best == never:
                break
            at = ranks.index(best)
            merged = tokens[at] = self._result[best]
            del tokens[at + 1], ranks[at]
            if at:
                ranks[at - 1] = rank(tokens[at - 1] * base + merged, never)
            if at < len(ranks):
                ranks[at] = rank(merged * base + tokens[at + 1], never)
        return tokens


class Decoder:
    """Turns token ids into text piece by piece.

    A file with a byte-level decoder yields bytes; those of an unfinished character wait in the
    state.  A file without a decoder yields the tokens' own strings with one space between.
    """

    def __init__(self, token_of: dict[int, str], added: set[int], byte_level: bool) -> None:
        self.byte_level = byte_level
        if byte_level:
            byte_of = byte_alphabet()
            self._piece = {
                i: t.encode() if i in added else bytes(byte_of[c] for c in t)
                for i, t in token_of.items()
            }
        else:
            self._piece = token_of
        self.reset()

    def reset(self) -> None:
        if self.byte_level:
            self._codec = codecs.getincrementaldecoder("utf-8")("replace")
        self._begun = False

    def feed(self, ids: Iterable[int], last: bool = False) -> str:
        """The text that these ids complete."""
        if self.byte_level:
            return self._codec.decode(b"".join([self._piece[i] for i in ids]), last)
        text = " ".join([self._piece[i] for i in ids])
        if text and self._begun:
            text = f" {text}"
        self._begun |= bool(text)
        return text


class WordBpe:
    """Encoder and decoder of a BPE file that lower-cases words and marks their ends."""

    def __init__(self, tokenizer_file: str) -> None:
        with open(tokenizer_file, encoding="utf-8") as f:
            spec = json.load(f)
        model, (split, _) = spec["model"], spec["pre_tokenizer"]["pretokenizers"]
        steps = [n["type"] for n in spec["normalizer"]["normalizers"]]
        if steps != ["NFC", "Replace", "Lowercase"] or not split["invert"]:
            raise ValueError("this file does not describe a lower-casing word BPE")
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        pattern = split["pattern"]["Regex"].replace(r"\s", _SPACE)
        self._word = regex.compile(pattern)
        self._added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._added_split = re.compile(f"({'|'.join(map(re.escape, self._added))})")
        self._char_of = {b: c for c, b in byte_alphabet().items()}
        self.transducer = BpeTransducer(model["vocab"], merges, model["end_of_word_suffix"] or "")
        token_of = {i: t for t, i in (model["vocab"] | self._added).items()}
        byte_level = (spec["decoder"] or {}).get("type") == "ByteLevel"
        self.decoder = Decoder(token_of, set(self._added.values()), byte_level)
        self._memo: dict[str, tuple[str, str]] = {}

    def encode_chunk(self, chunk: str) -> list[int]:
        """Ids of text without white space."""
        text = chunk if chunk.isascii() else unicodedata.normalize("NFC", chunk)
        # Character by character: str.lower() would write a sigma at a word's end differently.
        text = text.replace("Σ", "σ").lower()
        ids: list[int] = []
        for word in [text] if text.isalpha() else self._word.findall(text):
            symbols = word
            if not (word.isascii() and word.isprintable()):
                symbols = "".join([self._char_of[b] for b in word.encode("utf-8")])
            ids.extend(self.transducer.encode(symbols))
        return ids

    def round_trip(self, text: str) -> tuple[str, str]:
        """A text's ids as decimal numbers with spaces between, and the text they decode to.

        Words never depend on what is beyond white space, so chunks met lately are remembered.
        """
        ids, decoded = [], []
        pieces = self._added_split.split(text) if "<|" in text else [text]
        for piece in pieces:
            if piece in self._added:
                ids.append(str(self._added[piece]))
                decoded.append(piece)
                continue
            for chunk in _CHUNK.findall(piece):
                known = self._memo.get(chunk)
                if known is None:
                    known = self._learn(chunk)
                if known[0]:
                    ids.append(known[0])
                    decoded.append(known[1])
        return " ".join(ids), ("" if self.decoder.byte_level else " ").join(decoded)

    def _learn(self, chunk: str) -> tuple[str, str]:
        ids = self.encode_chunk(chunk)
        self.decoder.reset()
        known = " ".join(map(str, ids)), self.decoder.feed(ids, last=True)
        if len(self._memo) >= _MEMO_CHUNKS:
            self._memo.clear()
        if len(chunk) < 100:
            self._memo[chunk] = known
        return known


@lru_cache(maxsize=2)
def word_bpe(tokenizer_file: str) -> WordBpe:
    """One encoder per worker process and file."""
    return WordBpe(tokenizer_file)


def bpe_round_trip(
    docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns the id, ``n_tokens``, ``ids_sha256`` (of the decimal ids with one space between) and
    ``decoded_sha256`` (of the decoded text), one row per input row.  A null text is empty: no
    tokens, and the digest of nothing.  Other columns are not read.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer_file)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids, decoded = bpe.round_trip(text.as_py() or "")
                count = ids.count(" ") + 1 if ids else 0
                rows.append((count, _digest(ids), _digest(decoded)))
            columns = [pa.array(c) for c in zip(*rows, strict=True)] if rows else []
            if columns:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=names)

    names = ["id", "n_tokens", "ids_sha256", "decoded_sha256"]
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    done = rows.mapInArrow(
        encode, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return done.withColumnRenamed("id", id_col)


def _digest(text: str) -> str:
    return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()
