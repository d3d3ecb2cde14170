"""Words of a text and runs of words as 64-bit hashes, computed with numpy.

Words are runs of anything but ASCII white space, compared with A-Z in lower case.
"""

from __future__ import annotations

import numpy as np

_SPACES = [0x20, *range(0x09, 0x0E)]
_FOLD = np.arange(1, 257, dtype=np.uint64)  # never zero, so that every byte counts
_FOLD[65:91] += 32  # A-Z to a-z
_FOLD[_SPACES] = 0
_IN_WORD = _FOLD > 0
_RANDOM = np.random.default_rng(20).integers(1, 2**63, 4096 + 16, dtype=np.uint64) * 2 + 1
_BY_PLACE, _BY_WORD = _RANDOM[:4096], _RANDOM[4096:]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values."""
    x = (x ^ (x >> np.uint64(32))) * _BY_WORD[15]
    x = (x ^ (x >> np.uint64(29))) * _BY_WORD[14]
    return x ^ (x >> np.uint64(32))


def word_hashes(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every word, and where the words start in the UTF-8 text, with the text's end."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    letters = _IN_WORD[data]
    starts = np.flatnonzero(letters & ~np.concatenate(([False], letters[:-1])))
    places = np.append(starts, len(data))
    if not len(starts):
        return np.zeros(0, np.uint64), places
    # A word's hash: its bytes, each times a number that depends on the place in the word.
    firsts = np.append(0, starts)
    place = np.arange(len(data)) - np.repeat(firsts, np.diff(firsts, append=len(data)))
    weighed = _FOLD[data] * _BY_PLACE[place & 4095]
    return mixed(np.add.reduceat(weighed, starts)), places


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` (at most 14) words."""
    n = max(0, len(words) - length + 1)
    return mixed(sum(words[i : n + i] * _BY_WORD[i] for i in range(length)))


def shingle_set(text: str | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word runs; a shorter text is one run, one without words none."""
    words, _ = word_hashes(text)
    return np.unique(run_hashes(words, min(length, len(words)))) if len(words) else words
