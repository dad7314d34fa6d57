"""Best-fit packing of tokenised documents into sequences of a fixed length."""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from roamlake.llm.parts import joined_ids, slices
from roamlake.llm.support import placed, stored

# Most words and word parts whose token ids a Python worker remembers.
REMEMBERED_WORDS = 250_000

PIECES = "piece int, start bigint, length bigint, ids_crc32 bigint"

# Words whose lower-casing and splitting cannot depend on the tokenizer's own
# Unicode tables: letters, marks, or letters followed by marks.
PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@\[-`{-~]*)")


class WordIds(dict):
    """Token ids (little-endian 32-bit) of white-space-free words, found once each.

    For byte-level tokenizers that drop white space, lower-case their input
    and keep letters and marks apart.
    """

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        whole = Tokenizer.from_str(tokenizer)
        self._encode = whole.encode
        self._merge = whole.model.tokenize
        self._bytes = {c: whole.pre_tokenizer.pre_tokenize_str(chr(c))[0][0]
                       for c in (*range(0xDF, 0xF7), *range(0xF8, 0x100))}
        self._parts: dict[str, bytes] = {"": b""}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        plain = PLAIN.fullmatch(word)
        if plain and "<|" not in word:
            ids = self._part(plain[1].lower()) + self._part(plain[2])
        else:
            ids = array("I", self._encode(word, add_special_tokens=False).ids).tobytes()
        self[word] = ids
        return ids

    def _part(self, part: str) -> bytes:
        ids = self._parts.get(part)
        if ids is None:
            if len(self._parts) >= REMEMBERED_WORDS:
                self._parts.clear()
            tokens = self._merge(part.translate(self._bytes))
            ids = self._parts[part] = array("I", [t.id for t in tokens]).tobytes()
        return ids

    def of_texts(self, texts: pa.Array) -> list[memoryview]:
        """The ids of each text; a null text has none."""
        spaced = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        return joined_ids(pc.split_pattern(spaced, " "), self)


@lru_cache(maxsize=2)
def _word_ids(tokenizer: str) -> WordIds:
    return WordIds(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, limit: int,
                 id_column: str = "doc_id", text_column: str = "text",
                 with_ids: bool = False) -> DataFrame:
    """Tokenise every text, add ``end_id`` and cut it into pieces of ``limit`` ids.

    ``tokenizer`` is the JSON of a lower-casing tokenizer that drops white
    space.  Returns the id column, ``piece`` (from 0), ``start``, ``length``
    and ``ids_crc32``, and with ``with_ids`` the ids themselves as
    little-endian 32-bit integers.  A null text counts as empty and gives one
    piece, the end id.
    """
    end = array("I", [end_id]).tobytes()
    kind = dict(docs.dtypes)[id_column]
    schema = f"`{id_column}` {kind}, {PIECES}" + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows = []
            for row, ids in enumerate(words.of_texts(batch.column(1))):
                total = len(ids) // 4 + 1
                for piece, start in enumerate(range(0, total, limit)):
                    part = bytes(ids[4 * start:4 * (start + limit)])
                    if start + limit >= total:
                        part += end
                    rows.append((row, piece, start, len(part) // 4, zlib.crc32(part),
                                 part if with_ids else None))
            row, piece, start, length, crc, parts = zip(*rows)
            columns = [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = [id_column, "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(parts, pa.binary()))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(id_column, text_column).mapInArrow(cut, schema)


def plan_packing(counts: dict[int, int], limit: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit sequences for ``counts[length]`` pieces of each length.

    The longest pieces come first; each goes to the smallest gap that holds
    it, and opens a sequence only if none does.  Since a filled gap is smaller
    still, a sequence takes all pieces of one length that it can before the
    next one is touched.  Pieces of equal length, and sequences of equal gap,
    are therefore placed at once, and the work depends on ``limit`` and not on
    the number of pieces.
    Returns entries ``(length, first, last, sequence of the first, offset)``.
    """
    gaps: list[tuple[int, int, int]] = []     # gap, first sequence, sequences
    sequences, plan = 0, []
    for length in sorted(counts, reverse=True):
        count, number = counts[length], 0
        while count:
            at = bisect_left(gaps, (length,))
            if at == len(gaps):
                new = -(-count // (limit // length))
                gaps.append((limit, sequences, new))
                sequences += new
            gap, first, n = gaps.pop(at)
            each = gap // length
            full = min(n, count // each)
            rest = count - full * each if full < n else 0
            for taken, many in ((each, full), (rest, min(rest, 1))):
                if not many:
                    continue
                for place in range(taken):
                    plan.append((length, number, number + many - 1, first, limit - gap + place * length))
                    number += many
                if gap > taken * length:
                    insort(gaps, (gap - taken * length, first, many))
                first, n, count = first + many, n - many, count - taken * many
            if n:
                insort(gaps, (gap, first, n))
    return plan


def pack_pieces(pieces: DataFrame, limit: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``limit``.

    Pieces of one length are interchangeable: the plan is made on the number
    of pieces of each length, and each piece finds its place by its number
    among those of its length.  Columns called ``sequence_id`` or ``offset``
    are replaced.
    """
    rows = stored(pieces.drop("sequence_id", "offset")
                  .withColumn("_length", pieces["length"].cast("int")))
    counts = {r[0]: r[1] for r in rows.groupBy("_length").count().collect()}
    packed = placed(rows, "_length", plan_packing(counts, limit), "_sequence bigint, offset bigint")
    return (packed.withColumn("sequence_id", packed["_sequence"] + packed["_rank"] - packed["_first"])
            .drop("_length", "_sequence", "_rank", "_first"))
