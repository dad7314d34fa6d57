"""Token ids on disk in few bytes, and back.

The files hold a token's rank by frequency instead of its id, in as many bytes
as the rank needs: the 256 most frequent tokens take one.  Two bits for each
token tell how many; these *control bytes* lie apart from the ranks, so that a
reader finds the lengths of four tokens at once in a table.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roamlake.llm.bpe import byte_letters
from roamlake.llm.parts import PartIds, joined_ids, slices, word_parts
from roamlake.llm.support import stored

# Bytes of each of the four tokens that a control byte describes, lowest bits first.
LENGTHS = (1 + (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3)).astype(np.uint8)


def _described(edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each document's control bytes begin, and which of the places in them hold a token.

    ``edges`` are the tokens at which documents begin, and their end.  The last
    control byte of a document may describe fewer than four tokens.
    """
    counts = np.diff(edges)
    ends = np.cumsum(-(-counts // 4))
    held = np.ones(4 * int(ends[-1]) if len(ends) else 0, bool)
    for missing in (1, 2, 3):
        held[4 * ends[-counts % 4 >= missing] - missing] = False
    return np.append(0, ends), held


def pack_ranks(ranks: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Control bytes and rank bytes of documents that begin at ``edges``, and where each document's begin."""
    longer = [ranks >= limit for limit in (1 << 8, 1 << 16, 1 << 24) if limit <= ranks.max(initial=0)]
    lengths = np.ones(len(ranks), np.uint8)
    for more in longer:
        lengths += more
    control_edges, held = _described(edges)
    codes = np.zeros(len(held), np.uint8)
    codes[held] = lengths - 1
    controls = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    width = 1 + len(longer)
    data = ranks.astype("<u4", copy=False).view(np.uint8).reshape(-1, 4)[:, :width]
    data = data[np.stack([np.ones(len(ranks), bool), *longer], axis=1)]
    return controls, control_edges, data, np.append(0, np.cumsum(lengths, dtype=np.int64))[edges]


def unpack_ranks(controls: np.ndarray, data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The ranks of documents whose control and rank bytes follow one another; see :func:`pack_ranks`."""
    lengths = LENGTHS[controls].reshape(-1)[_described(edges)[1]]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    ranks = data[starts].astype(np.uint32)
    for byte in range(1, lengths.max(initial=0)):
        longer = np.flatnonzero(lengths > byte)
        ranks[longer] |= data[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return ranks


# A line break, a word with the space before it, and marks: each is split no further before merges.
PLAIN = re.compile("(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)|([.,;:!?)]+)")


@lru_cache(maxsize=2)
def _library_ids(tokenizer: str) -> PartIds:
    from tokenizers import Tokenizer

    whole = Tokenizer.from_str(tokenizer)
    letters = {byte: letter for letter, byte in byte_letters().items()}
    spelled = {c: "".join(letters[b] for b in chr(c).encode()) for c in range(256)}

    def encode(part: str) -> list[int]:
        plain = PLAIN.fullmatch(part)
        if plain:
            return [t.id for p in plain.groups() if p for t in whole.model.tokenize(p.translate(spelled))]
        return whole.encode(part, add_special_tokens=False).ids

    return PartIds(encode)


def _encoded(docs: DataFrame, tokenizer: str, end_id: int, id_column: str, text_column: str) -> DataFrame:
    """``id, ids`` in ascending order of ids, and the number of the partition as ``part``."""
    end = np.array([end_id], "<u4").tobytes()
    kind = dict(docs.dtypes)[id_column]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _library_ids(tokenizer)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            ids = joined_ids(word_parts(batch.column(1)), known)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([b"".join((i, end)) for i in ids], pa.binary())], ["id", "ids"])

    # The texts are dealt by ranges first: their ids are then found only once.
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return (rows.repartitionByRange("id").sortWithinPartitions("id", "text")
            .mapInArrow(encode, f"id {kind}, ids binary").withColumn("part", F.spark_partition_id()))


def _joined(column: pa.Array, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _token_counts(encoded: DataFrame) -> list[tuple[int, int]]:
    """How often each token occurs, the most frequent first: a row for each entry of the vocabulary at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(0, np.int64)
        for batch in (part for whole in batches for part in slices(whole, 0)):
            found = np.bincount(_joined(batch.column(0), "<u4"))
            seen = np.pad(seen, (0, max(0, len(found) - len(seen))))
            seen[:len(found)] += found
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["token", "n"])

    return [tuple(r) for r in encoded.select("ids").mapInArrow(count, "token bigint, n bigint")
            .groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").collect()]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, path: str,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Tokenise every text, add ``end_id`` and write the ids in ascending order of the id column.

    ``tokenizer`` is the JSON of a byte-level tokenizer that keeps letters, marks
    and spaces apart, but for a space before a word.  ``path`` must not exist; it gets two Parquet tables:
    ``documents`` with ``id, start`` (tokens of all documents before it),
    ``n_tokens, controls, ranks``, and ``tokens`` with each ``rank``'s ``token``
    and how often it occurs.  Null texts count as empty, null ids come first,
    and rows of one id are ordered by their texts.
    """
    spark = docs.sparkSession
    encoded = stored(_encoded(docs, tokenizer, end_id, id_column, text_column))
    counts = _token_counts(encoded)
    spark.createDataFrame([(rank, *row) for rank, row in enumerate(counts)],
                          "rank int, token bigint, occurrences bigint").coalesce(1).write.parquet(f"{path}/tokens")
    tokens = np.array([token for token, _ in counts], np.int64)
    rank_of = np.zeros(tokens.max(initial=0) + 1, np.uint32)
    rank_of[tokens] = np.arange(len(tokens))
    starts, total = {}, 0
    for part, n in (encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("bigint"))
                    .orderBy("part").collect()):
        starts[part] = total
        total += n

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = dict(starts)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            edges = np.append(0, np.cumsum(pc.binary_length(batch.column("ids")).to_numpy() // 4))
            controls, control_edges, data, data_edges = pack_ranks(
                rank_of[_joined(batch.column("ids"), "<u4")], edges)
            counts = np.diff(edges)
            start = []
            for part, n in zip(batch.column("part").to_pylist(), counts.tolist()):
                start.append(place[part])
                place[part] += n
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(start, pa.int64()), pa.array(counts),
                 *(pa.array([a[i:j].tobytes() for i, j in zip(e, e[1:])], pa.binary())
                   for a, e in ((controls, control_edges.tolist()), (data, data_edges.tolist())))],
                ["id", "start", "n_tokens", "controls", "ranks"])

    kind = dict(docs.dtypes)[id_column]
    encoded.mapInArrow(code, f"id {kind}, start bigint, n_tokens bigint, controls binary, ranks binary").write.parquet(
        f"{path}/documents")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``id, start, ids`` of every document in ``path``; ``ids`` are little-endian 32-bit integers."""
    tokens = np.array([r[0] for r in spark.read.parquet(f"{path}/tokens").orderBy("rank").select("token").collect()],
                      "<u4")
    documents = spark.read.parquet(f"{path}/documents")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 4)):
            edges = np.append(0, np.cumsum(batch.column("n_tokens").to_numpy()))
            ids = tokens[unpack_ranks(*(_joined(batch.column(c), "u1") for c in ("controls", "ranks")), edges)]
            places = edges.tolist()
            ids = pa.array([ids[i:j].tobytes() for i, j in zip(places, places[1:])], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("start"), ids], ["id", "start", "ids"])

    return documents.mapInArrow(decode, f"id {dict(documents.dtypes)['id']}, start bigint, ids binary")
