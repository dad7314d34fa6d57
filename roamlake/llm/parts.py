"""Arrow batches in bounded slices, and token ids found once for each distinct part of a text."""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text handled at a time; bounds a Python worker's memory whatever a batch holds.
SLICE_BYTES = 16 << 20


def slices(batch: pa.RecordBatch, text: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows of about ``size`` bytes of text; longer texts come alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False)
    runs = np.cumsum(sizes, dtype=np.int64) // size
    edges = [0, *(np.flatnonzero(np.diff(runs)) + 1).tolist(), batch.num_rows]
    for first, last in zip(edges, edges[1:]):
        if last > first:
            yield batch.slice(first, last - first)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Batches that are sorted by an integer key, cut anew so that none splits a key's rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = batch.column(key).to_numpy()
        cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if held and len(keys) and keys[0] != held[0].column(key)[0].as_py() and not cut:
            yield pa.concat_batches(held)
            held = []
        elif cut:
            yield pa.concat_batches([*held, batch.slice(0, cut)])
            held = []
        if len(keys):
            held.append(batch.slice(cut))
    if held:
        yield pa.concat_batches(held)


def joined_ids(parts: pa.ListArray, known: Mapping[str, bytes]) -> list[memoryview]:
    """For each list of text parts, the ids of its parts one after the other.

    ``known`` gives a part's ids as little-endian 32-bit integers; it is asked
    once for each distinct part.
    """
    coded = parts.flatten().dictionary_encode()
    found = pa.array([known[p] for p in coded.dictionary.to_pylist()], pa.large_binary())
    ids = found.take(coded.indices)
    if not len(ids):
        return [memoryview(b"")] * len(parts)
    starts = np.frombuffer(ids.buffers()[1], np.int64)[ids.offset:ids.offset + len(ids) + 1]
    edges = parts.offsets.to_numpy()
    edges = starts[edges - edges[0]].tolist()
    data = memoryview(ids.buffers()[2] or b"").cast("B")
    return [data[a:b] for a, b in zip(edges, edges[1:])]


# Bytes by what a cut beside them depends on.
SPACES = np.isin(np.arange(256), np.frombuffer(b" \n", np.uint8))
MARKS = np.isin(np.arange(256), np.frombuffer(b".,;:!?)", np.uint8))
LETTERS = np.array([b < 128 and chr(b).isalpha() for b in range(256)])
INK = np.array([b < 128 and not chr(b).isspace() for b in range(256)])


def word_parts(texts: pa.Array) -> pa.LargeListArray:
    """Each text cut between words, and before marks that end a word; the parts joined give the text.

    For tokenizers that keep letters and marks apart and join a space only
    with what follows: they find the same ids in the parts as in the whole.
    Some such places stay uncut, all of those after characters of three bytes.
    """
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[:edges[-1]]
    at = np.flatnonzero((SPACES | MARKS)[data])
    at = at[at > edges[0] + 1]
    last, before = data[at - 1], data[at - 2]
    # Characters of two bytes from U+00C0 on are no spaces, and but for two those up to U+00FF are letters.
    cut = np.where(SPACES[data[at]], INK[last] | (before >= 0xC3) & (before <= 0xDF),
                   LETTERS[last] | (before == 0xC3) & (last != 0x97) & (last != 0xB7))
    starts = np.zeros(len(data) + 1, bool)
    starts[at[cut]] = starts[edges] = True
    starts = np.flatnonzero(starts)
    parts = pa.LargeStringArray.from_buffers(len(starts) - 1, pa.py_buffer(starts), texts.buffers()[2])
    return pa.LargeListArray.from_arrays(pa.array(np.searchsorted(starts, edges)), parts)


# Text and ids that a Python worker remembers; workers outlive the job that filled them.
REMEMBERED_BYTES = 96 << 20


class PartIds(dict):
    """Token ids of text parts, as little-endian 32-bit integers, each found once.

    ``encode`` gives a part's ids.  When the parts hold too much memory, all are
    forgotten and found anew.
    """

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode, self._held = encode, 0

    def __missing__(self, part: str) -> bytes:
        ids = array("I", self._encode(part)).tobytes()
        self._held += 200 + 4 * len(part) + len(ids)
        if self._held > REMEMBERED_BYTES:
            self.clear()
            self._held = 0
        self[part] = ids
        return ids
