"""Byte-level BPE: merges by a segment tree over the ranks of adjacent pairs."""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from roamlake.llm.parts import joined_ids, slices

# Most text parts whose token ids a Python worker remembers.
REMEMBERED_PARTS = 500_000

# How the vocabulary's training split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

# Unicode white space.  A word never runs from other characters into it, so a
# text may be cut before each run of it.
SPACE = r"\t-\r \x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}"
CUT = "￿"              # a noncharacter that marks the cuts
BEFORE_SPACE = f"([^{SPACE}])([{SPACE}])"


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable bytes of Latin-1 stand for themselves; the others take the
    characters from U+0100 on, in order.
    """
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return {chr(b if b in own else next(others)): b for b in range(256)}


class BytePairs(dict):
    """Encoder and decoder for the JSON of a byte-level BPE tokenizer.

    As a mapping it gives a text part's ids as little-endian 32-bit integers.
    """

    def __init__(self, tokenizer: str):
        super().__init__()
        content = json.loads(tokenizer)
        vocabulary = content["model"]["vocab"]
        self._special = {t["content"]: t["id"] for t in content["added_tokens"]}
        letters = byte_letters()
        self._first = [0] * 256
        for letter, byte in letters.items():
            self._first[byte] = vocabulary[letter]
        self._merges = {}
        for rank, pair in enumerate(content["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self._merges[vocabulary[left], vocabulary[right]] = rank, vocabulary[left + right]
        self._bytes = {i: bytes(letters[c] for c in t) for t, i in vocabulary.items()}
        self._bytes |= {i: t.encode() for t, i in self._special.items()}
        self._split_special = re.compile(f"({'|'.join(map(re.escape, self._special)) or '(?!)'})")
        self._words: dict[str, bytes] = {}

    def merged(self, symbols: list[int]) -> list[int]:
        """Merge adjacent symbols, always the leftmost pair of the lowest rank.

        The tree's leaves hold the rank and place of the pair that starts at
        each symbol, and every node the smaller of its children, so the root
        names the next merge.  A merge changes three leaves.
        """
        find, length = self._merges.get, len(symbols)
        width = 1 << (length - 1).bit_length()
        none = len(self._merges) * width
        tree = [none] * (2 * width)
        for at, pair in enumerate(zip(symbols, symbols[1:]), width):
            merge = find(pair)
            if merge:
                tree[at] = merge[0] * width + at - width
        for node in range(width - 1, 0, -1):
            left, right = tree[2 * node], tree[2 * node + 1]
            tree[node] = left if left < right else right
        after = [*range(1, length), -1]
        before = [*range(-1, length - 1)]
        while tree[1] < none:
            at = tree[1] % width
            gone = after[at]
            following = after[at] = after[gone]
            symbol = symbols[at] = find((symbols[at], symbols[gone]))[1]
            symbols[gone] = -1
            changed = [(gone, none)]
            if following >= 0:
                before[following] = at
                merge = find((symbol, symbols[following]))
                changed.append((at, merge[0] * width + at if merge else none))
            else:
                changed.append((at, none))
            previous = before[at]
            if previous >= 0:
                merge = find((symbols[previous], symbol))
                changed.append((previous, merge[0] * width + previous if merge else none))
            for node, value in changed:
                node += width
                while node and tree[node] != value:
                    tree[node] = value
                    other = tree[node ^ 1]
                    if other < value:
                        value = other
                    node >>= 1
        return [s for s in symbols if s >= 0]

    def _word(self, word: str) -> bytes:
        ids = self._words.get(word)
        if ids is None:
            if len(self._words) >= REMEMBERED_PARTS:
                self._words.clear()
            ids = array("I", self.merged([self._first[b] for b in word.encode()])).tobytes()
            self._words[word] = ids
        return ids

    def __missing__(self, part: str) -> bytes:
        if len(self) >= REMEMBERED_PARTS:
            self.clear()
        pieces = self._split_special.split(part)
        ids = b"".join(array("I", [self._special[piece]]).tobytes() if odd else
                       b"".join(map(self._word, WORDS.findall(piece)))
                       for odd, piece in zip((False, True) * len(pieces), pieces))
        self[part] = ids
        return ids

    def encode(self, texts: pa.Array) -> list[memoryview]:
        """The ids of each text; a null text has none."""
        texts = pc.fill_null(texts, "")
        if pc.any(pc.match_substring(texts, CUT)).as_py():
            parts = pa.array([[t] for t in texts.to_pylist()], pa.list_(pa.string()))
        else:
            parts = pc.split_pattern(
                pc.replace_substring_regex(texts, BEFORE_SPACE, rf"\1{CUT}\2"), CUT)
        return joined_ids(parts, self)

    def decode(self, ids: Iterable[int]) -> str:
        """The text of token ids; bytes that are not UTF-8 become replacement characters."""
        return b"".join(map(self._bytes.__getitem__, ids)).decode(errors="replace")


@lru_cache(maxsize=2)
def byte_pairs(tokenizer: str) -> BytePairs:
    return BytePairs(tokenizer)


def encode_texts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Token ids of every text and the text they decode to.

    Returns the id column, ``ids`` (little-endian 32-bit integers in one
    binary value) and ``decoded``.  A null text counts as empty.
    """
    kind = dict(docs.dtypes)[id_column]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = byte_pairs(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = pairs.encode(batch.column(1))
            decoded = [pairs.decode(np.frombuffer(i, np.uint32).tolist()) for i in ids]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(bytes, ids), pa.binary()),
                 pa.array(decoded, pa.string())], [id_column, "ids", "decoded"])

    return docs.select(id_column, text_column).mapInArrow(
        convert, f"`{id_column}` {kind}, ids binary, decoded string")
