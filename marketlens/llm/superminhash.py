"""Word-shingle sets of texts and their SuperMinHash signatures, as arrays.

For each signature slot a SuperMinHash keeps the least value that any element
has there.  An element's values in the slots are a random permutation of the
ranks 0, 1, 2, ... plus fractions, so no two slots favour the same element by
chance and estimates vary less than with independent hashes.  Ranks are dealt
in rising order to all elements at once; once every slot holds less than the
next rank, no later one can change the signature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

MIX = tuple(np.uint64(x) for x in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0x9E3779B97F4A7C15))
#: White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.where((np.arange(256) >= ord("A")) & (np.arange(256) <= ord("Z")), np.arange(256) + 32, np.arange(256))


def mix(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX[0]
    values = (values ^ (values >> np.uint64(27))) * MIX[1]
    return values ^ (values >> np.uint64(31))


#: A random value for each byte, A-Z as a-z.
BYTES = mix((LOWER.astype(np.uint64) + np.uint64(1)) * MIX[2])


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """For each text, the hashes of its words in order."""
    encoded = [text.encode() for text in texts]
    raw = np.frombuffer(b"\n".join([b"", *encoded, b""]), dtype=np.uint8)
    inside = ~WHITE[raw]
    begins = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
    ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
    lengths = ends - begins
    if len(begins):
        places = np.flatnonzero(inside)
        firsts = np.cumsum(lengths) - lengths
        within = np.arange(len(places)) - np.repeat(firsts, lengths)
        weights = mix((np.arange(int(lengths.max())).astype(np.uint64) + np.uint64(1)) * MIX[2]) | np.uint64(1)
        hashes = mix(np.add.reduceat(BYTES[raw[places]] * weights[within], firsts) + lengths.astype(np.uint64))
    else:
        hashes = np.zeros(0, dtype=np.uint64)
    text_ends = np.cumsum([len(text) + 1 for text in encoded]) + 1
    return np.split(hashes, np.searchsorted(begins, text_ends)[:-1])


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; a shorter text is one shingle, an empty one has none."""
    if not len(words):
        return words
    size = min(size, len(words))
    shingles = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for at in range(size):
        shingles = mix(shingles * MIX[2] + words[at : at + len(shingles)])
    return np.unique(shingles)


def signature(shingles: np.ndarray, slots: int) -> np.ndarray:
    """The SuperMinHash of a set that is not empty; ``slots`` is a power of two."""
    least = np.full(slots, np.inf)
    first = shingles & np.uint64(slots - 1)
    # Stepping by an odd number visits every slot once: a permutation for each element.
    step = (shingles >> np.uint64(20)) | np.uint64(1)
    seeds = np.arange(1, slots + 1, dtype=np.uint64) * MIX[2]
    for rank in range(slots):
        fraction = (mix(shingles + seeds[rank]) >> np.uint64(11)) * 2.0**-53
        slot = (first + step * np.uint64(rank)) & np.uint64(slots - 1)
        np.minimum.at(least, slot.astype(np.int64), rank + fraction)
        if least.max() <= rank + 1:
            break
    return least


@dataclass
class Sketches:
    """Set sizes, 128-bit fingerprints of whole sets, one byte of each signature slot and band keys of a run of texts."""

    sizes: np.ndarray
    prints: list[bytes]
    marks: list[bytes]
    bands: np.ndarray


def sketch(texts: list[str], shingle_words: int, bands: int, rows: int) -> Sketches:
    """Sketches of texts; band keys agree where all ``rows`` slots of a band do."""
    sizes = np.zeros(len(texts), dtype=np.int64)
    prints = [b""] * len(texts)
    signatures = np.zeros((len(texts), bands * rows))
    for at, words in enumerate(word_hashes(texts)):
        shingles = shingle_set(words, shingle_words)
        sizes[at] = len(shingles)
        if len(shingles):
            prints[at] = np.array([shingles.sum(), mix(shingles ^ MIX[2]).sum()], dtype=np.uint64).tobytes()
            signatures[at] = signature(shingles, bands * rows)
    slots = signatures.view(np.uint64).reshape(len(texts), bands, rows)
    keys = np.zeros((len(texts), bands), dtype=np.uint64)
    for row in range(rows):
        keys = mix(keys * MIX[2] + slots[:, :, row])
    marks = (mix(slots) & np.uint64(255)).astype(np.uint8).reshape(len(texts), bands * rows)
    return Sketches(sizes, prints, [row.tobytes() for row in marks], keys.view(np.int64))


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two shingle sets share at least ``percent`` per cent of their union."""
    shared = len(np.intersect1d(left, right, assume_unique=True))
    return shared > 0 and 100 * shared >= percent * (len(left) + len(right) - shared)
