"""Token ids of many texts at once: each different word is encoded once and its ids go to all its places.

The tokenizer must encode the words between white space by themselves, put letters and the signs after
them into different pieces, and lower-case texts after composing them canonically.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

#: The longest word worth remembering, in bytes.
REMEMBERED_BYTES = 60

SPACE, LETTER, SIGN, OTHER = range(4)
#: The kind of each byte. An apostrophe may belong to the letters after it, so it is no plain sign.
KINDS = np.full(256, OTHER, np.uint8)
KINDS[list(b" \t\n\v\f\r")] = SPACE
KINDS[[b for b in range(128) if chr(b).isalpha()]] = LETTER
KINDS[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = SIGN
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def split(texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The words of all texts, the signs at a word's end apart, and for each text the number of words before it.

    The last number is that of all words. A to Z become lower case, but not before a character beyond
    ASCII, with which they may form one letter.
    """
    data = np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)
    kind = KINDS[data]
    # Runs of bytes of one kind; the first and the last run are white space.
    runs = np.append(0, np.flatnonzero(kind[1:] != kind[:-1]) + 1)
    of, sizes = kind[runs], np.diff(runs, append=len(data))
    first = np.zeros(len(runs), bool)
    first[1:-1] = (of[1:-1] != SPACE) & ((of[:-2] == SPACE) | (of[1:-1] == SIGN) & (of[:-2] == LETTER) & (of[2:] == SPACE))
    sizes[of == SPACE] = 0
    ends = np.cumsum(sizes)
    offsets = np.append((ends - sizes)[first], ends[-1])
    small = np.where(np.append(data[1:], 0) < 0x80, LOWER[data], data)[kind != SPACE]
    words = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(small)])
    starts = np.cumsum([1, *(len(t) + 1 for t in texts)])
    return words.dictionary_encode(), np.searchsorted(runs[first], starts)


def parts(text: bytes, size: int) -> Iterator[bytes]:
    """The text in parts of about ``size`` bytes that end with a space."""
    start = 0
    while start < len(text):
        end = text.find(b" ", start + size) + 1 or len(text)
        yield text[start:end]
        start = end


class WordEncoder:
    """Encodes whole UTF-8 texts to ids, as little-endian 32-bit integers."""

    #: Bytes of text whose words are looked up together.
    together = 2_000_000
    #: Words remembered by each worker, the first ones it meets.
    remembered = 200_000

    def __init__(self, special: Iterable[str]) -> None:
        self.marks = [s.lower().encode() for s in special]
        self.known: dict[bytes, bytes] = {}

    def word_ids(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        raise NotImplementedError

    def marked_ids(self, text: bytes) -> bytes:
        """The ids of a text that may hold special tokens."""
        raise NotImplementedError

    def plain_ids(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, whose special tokens count as words."""
        if len(texts) == 1 and len(texts[0]) > 2 * self.together:
            return [b"".join(self.plain_ids([part])[0] for part in parts(texts[0], self.together))]
        words, bounds = split(texts)
        different = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        found = list(map(self.known.get, different))
        new = [k for k, ids in enumerate(found) if ids is None]
        if new:
            for k, ids in zip(new, self.word_ids([different[k] for k in new])):
                found[k] = ids
                if len(self.known) < self.remembered and len(different[k]) <= REMEMBERED_BYTES:
                    self.known[different[k]] = ids
        placed = pa.array(found, pa.large_binary()).take(words.indices)
        if not len(placed):
            return [b""] * len(texts)
        _, offsets, ids = placed.buffers()
        ends, ids = np.frombuffer(offsets, np.int64)[bounds].tolist(), memoryview(ids)
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]

    def encode_all(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, in order."""
        held, size = [], 0
        for text in texts:
            if len(text) > self.together and held:
                yield from self._together(held)
                held, size = [], 0
            held.append(text)
            size += len(text)
            if size >= self.together:
                yield from self._together(held)
                held, size = [], 0
        if held:
            yield from self._together(held)

    def _together(self, texts: list[bytes]) -> list[bytes]:
        marked = [any(m in small for m in self.marks) for small in map(bytes.lower, texts)]
        ids = self.plain_ids([b"" if m else t for t, m in zip(texts, marked)])
        return [self.marked_ids(t) if m else i for t, m, i in zip(texts, marked, ids)]
