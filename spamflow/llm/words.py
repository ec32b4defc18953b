"""Word codes of many texts at once, computed with numpy over their UTF-8 bytes."""

from __future__ import annotations

import numpy as np
import xxhash

#: Marks the ASCII white space between words.
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes one to one (the finaliser of SplitMix64)."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


#: A random-looking odd 64-bit code for each byte value.
BYTES = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes that are worked on at once.
SLICE = 1 << 19
#: Longer words have their code from XXH64: sums of powers modulo 2^64 agree for some long words of two letters.
LONG_WORD = 64


def word_codes(data: np.ndarray, gap: np.ndarray = SPACE, codes: np.ndarray = BYTES) -> tuple[np.ndarray, ...]:
    """(codes, starts, ends) of the words in a byte array.

    Words are the runs of bytes that ``gap`` does not mark.  Equal words have equal 64-bit codes; bytes with
    the same entry in ``codes`` count as the same.
    """
    inside = np.concatenate([[False], ~gap[data], [False]])
    turns = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = turns[::2], turns[1::2]
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends
    sizes = ends - starts
    powers = np.cumprod(np.full(int(sizes.max()), BASE))
    held = np.flatnonzero(inside[1:-1])
    place = held - np.repeat(starts, sizes)
    first = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    words = mix(np.add.reduceat(codes[data[held]] * powers[place], first))
    for i in np.flatnonzero(sizes > LONG_WORD).tolist():
        words[i] = xxhash.xxh64_intdigest(codes[data[starts[i]:ends[i]]].tobytes())
    return words, starts, ends


def window_codes(words: np.ndarray, size: int, base: np.uint64 = BASE) -> np.ndarray:
    """A code for every ``size`` consecutive word codes."""
    count = max(0, len(words) - size + 1)
    codes = np.zeros(count, np.uint64)
    for step in range(size):
        codes = codes * base + words[step:step + count]
    return mix(codes)


def text_words(texts: list[bytes], gap: np.ndarray = SPACE,
               codes: np.ndarray = BYTES) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(codes, text numbers, starts, ends) of every word of whole texts, in order.

    Starts and ends are byte offsets in the word's own text.  The bytes are worked on in slices that end
    between words, so that long texts need little more memory than short ones.
    """
    data = np.frombuffer(b"\n".join(texts), np.uint8)
    begins = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])[:-1]]).astype(np.int64)
    parts, at = [(np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    while at < len(data):
        end = at + SLICE
        while end < len(data) and not (found := gap[data[end:end + SLICE]]).any():
            end += SLICE
        end = end + int(found.argmax()) if end < len(data) else len(data)
        words, starts, ends = word_codes(data[at:end], gap, codes)
        parts.append((words, starts + at, ends + at))
        at = end
    words, starts, ends = (np.concatenate([part[i] for part in parts]) for i in range(3))
    text = np.searchsorted(begins, starts, "right") - 1
    return words, text, starts - begins[text], ends - begins[text]
