"""Sets of word shingles of many texts at once, as 64-bit hashes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)


def mixed(values: np.ndarray) -> np.ndarray:
    """A one-to-one scramble of 64-bit values."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingles of each text.

    A to Z are lower-cased and words are runs without ASCII white space.  A
    text with fewer words than a shingle has all of them as its only one, and
    a text without words (or null) has none.
    """
    spaced = pc.ascii_lower(pc.fill_null(texts, ""))
    for space in "\t\n\v\f\r":
        spaced = pc.replace_substring(spaced, space, " ")
    parts = pc.split_pattern(spaced, " ")
    coded = parts.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    known = np.fromiter((xxhash.xxh3_64_intdigest(n) for n in names), np.uint64, len(names))
    codes = coded.indices.to_numpy()
    kept = np.ones(len(codes), bool)
    if "" in names:
        kept = codes != names.index("")
    hashes = known[codes[kept]]
    edges = parts.offsets.to_numpy().astype(np.int64)
    edges = np.concatenate([[0], np.cumsum(kept)])[edges - edges[0]]
    whole = np.zeros(max(len(hashes) - words + 1, 0), np.uint64)
    for at in range(words):
        whole = whole * MIX + hashes[at:at + len(whole)]
    whole = mixed(whole)
    for first, last in zip(edges.tolist(), edges[1:].tolist()):
        if last - first >= words:
            found = np.sort(whole[first:last - words + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif last > first:
            short = np.array([last - first], np.uint64)
            for word in hashes[first:last]:
                short = mixed(short * MIX + word)
            yield short
        else:
            yield np.zeros(0, np.uint64)
