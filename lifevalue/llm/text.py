"""Whole texts as NumPy arrays, so that tasks handle words without a Python loop per word."""

from typing import Iterator, NamedTuple

import numpy as np

#: Odd multiplier of the polynomial word hash, and those that scramble its bits.
BASE, MIX_1, MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class Words(NamedTuple):
    """``codes`` holds the code points of all texts, each followed by a line break.

    Word ``i`` is ``codes[start[i]:end[i]]`` and belongs to text ``row[i]``;
    the words of text ``r`` are ``first[r]:first[r + 1]``, its characters
    ``begin[r]:begin[r + 1] - 1``.
    """

    codes: np.ndarray
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    first: np.ndarray
    begin: np.ndarray


def slices(texts: list, characters: int = 4_000_000) -> Iterator[tuple[int, int]]:
    """Ranges of rows holding about ``characters`` at most; a longer text is alone in its range."""
    at, held = 0, 0
    for i, text in enumerate(texts):
        n = len(text or "")
        if i > at and held + n > characters:
            yield at, i
            at, held = i, 0
        held += n
    if at < len(texts):
        yield at, len(texts)


def code_points(texts: list) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts, a line break after each, and where each text begins."""
    whole = "".join([f"{text or ''}\n" for text in texts])
    begin = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(text or "") + 1 for text in texts], out=begin[1:])
    return np.frombuffer(whole.encode("utf-32-le", "surrogatepass"), np.uint32), begin


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where the runs of true values begin and end."""
    edges = np.flatnonzero(np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0)))
    return edges[::2], edges[1::2]


def split_words(texts: list) -> Words:
    """Words are runs of characters other than the blank and U+0009 to U+000D."""
    codes, begin = code_points(texts)
    start, end = runs(~((codes == 32) | (codes - np.uint32(9) < 5)))
    first = np.searchsorted(start, begin)
    return Words(codes, start, end, np.repeat(np.arange(len(texts)), np.diff(first)), first, begin)


def scrambled(x: np.ndarray) -> np.ndarray:
    """64-bit values with evenly spread bits; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * MIX_1
    x = (x ^ (x >> np.uint64(27))) * MIX_2
    return x ^ (x >> np.uint64(31))


def word_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's code points."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(length.sum()) - np.repeat(at, length)
    powers = np.cumprod(np.full(length.max(), BASE))
    chars = codes[place + np.repeat(start, length)].astype(np.uint64) + np.uint64(1)
    return scrambled(np.add.reduceat(chars * powers[place], at))


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every ``size`` words in a row; of all words together if there are fewer."""
    if not len(words):
        return words
    size = min(size, len(words))
    out = np.zeros(len(words) - size + 1, np.uint64)
    for i in range(size):
        out = out * BASE + words[i:len(words) - size + 1 + i]
    return scrambled(out)
