"""Ranked lexical search: max-sketches bound every document's score, the best bounds are scored.

A document's *impact* for a term is what the term adds to its score.  Terms are
hashed to the coordinates of a sketch that keeps the greatest impact of each.
A query's bounds are then one product of its term counts with all sketches,
and only documents whose bound reaches the tenth best score so far are scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roamlake.llm.parts import slices
from roamlake.llm.support import stored

WIDTH = 1024            # coordinates of a sketch
QUERIES = 512           # about as many queries are answered by one pass over the documents
SKETCHES = 2048         # documents whose sketches a task holds at a time
SCORED = 32             # candidates of a query that are scored before its threshold is renewed
MERGES = 64             # groups of tasks whose best documents are merged first
NO_ID = (1 << 63) - 1   # stands for a null document id, which ranks last among equals

# Each byte as it counts for terms: letters (A to Z lower-cased), digits and all
# bytes of characters beyond ASCII stay, the others separate terms.
TERM_BYTES = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()], np.uint8)


def split_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """For each term of each text the text's place and the term's code, and the terms by code."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, letters = texts.buffers()
    spaced = pa.py_buffer(TERM_BYTES[np.frombuffer(letters or b"", np.uint8)])
    spaced = pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset)
    parts = pc.split_pattern(spaced, " ")
    coded = parts.flatten().dictionary_encode()
    names = coded.dictionary.to_pylist()
    codes = coded.indices.to_numpy()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(parts).to_numpy())
    if "" in names:
        kept = codes != names.index("")
        rows, codes = rows[kept], codes[kept]
    return rows, codes, names


def term_counts(docs: DataFrame, vocabulary: dict[str, int], id_column: str, text_column: str) -> DataFrame:
    """``id, n_terms, terms, counts``: how often each document has each term of ``vocabulary``.

    ``terms`` and ``counts`` hold 32-bit integers side by side, sorted by term.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, 1)):
            rows, codes, names = split_terms(batch.column(1))
            known = np.fromiter((vocabulary.get(n, -1) for n in names), np.int64, len(names))[codes]
            found = known >= 0
            keys, counts = np.unique(rows[found] * len(vocabulary) + known[found], return_counts=True)
            edges = np.searchsorted(keys, np.arange(batch.num_rows + 1) * len(vocabulary)).tolist()
            terms, counts = (keys % max(len(vocabulary), 1)).astype(np.int32), counts.astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.bincount(rows, minlength=batch.num_rows)),
                 *(pa.array([a[i:j].tobytes() for i, j in zip(edges, edges[1:])], pa.binary())
                   for a in (terms, counts))], ["id", "n_terms", "terms", "counts"])

    ids = F.coalesce(F.col(id_column).cast("bigint"), F.lit(NO_ID)).alias("id")
    return docs.select(ids, text_column).mapInArrow(
        count, "id bigint, n_terms bigint, terms binary, counts binary")


def _joined(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int32)


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(terms, np.int64)
        for batch in batches:
            seen += np.bincount(_joined(batch.column(0)), minlength=terms)
        held = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(seen[held])], ["term", "df"])

    found = np.zeros(terms, np.int64)
    for term, df in (counted.select("terms").mapInArrow(add, "term bigint, df bigint")
                     .groupBy("term").agg(F.sum("df")).collect()):
        found[term] = df
    return found


class BestDocuments:
    """The best ``k`` documents of each query among all that :meth:`add` is given."""

    def __init__(self, queries: list[dict[int, int]], weights: np.ndarray, k: int):
        self._terms = [np.fromiter(q, np.int64, len(q)) for q in queries]
        self._times = [np.fromiter(q.values(), np.int64, len(q)) for q in queries]
        self._weights, self._k = weights, k
        self._sums = np.zeros((len(queries), WIDTH))
        for query, (terms, times) in enumerate(zip(self._terms, self._times)):
            np.add.at(self._sums[query], terms % WIDTH, times)
        self._least = np.ones(len(queries), np.int64)
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)

    def add(self, ids: np.ndarray, lengths: np.ndarray, edges: np.ndarray, terms: np.ndarray,
            counts: np.ndarray) -> None:
        """Take in documents: ``terms[edges[i]:edges[i + 1]]`` are those of document ``i``,
        which has the length norm ``lengths[i]``."""
        owner = np.repeat(np.arange(len(ids)), np.diff(edges))
        counts = counts.astype(np.int64)
        impacts = self._weights[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * lengths[owner]))
        sketches = np.zeros((len(ids), WIDTH))
        np.maximum.at(sketches.reshape(-1), owner * WIDTH + terms % WIDTH, impacts)
        # Whole numbers below 2^53 are exact in doubles; the margin covers larger sums.
        bounds = self._sums @ sketches.T * (1 + 1e-9)
        times = np.zeros(len(self._weights), np.int64)
        for query in np.flatnonzero((bounds >= self._least[:, None]).any(axis=1)):
            times[self._terms[query]] = self._times[query]
            bound = bounds[query]
            waiting = np.flatnonzero(bound >= self._least[query])
            waiting = waiting[np.argsort(-bound[waiting], kind="stable")]
            while len(waiting):
                now, waiting = waiting[:SCORED], waiting[SCORED:]
                held = edges[now + 1] - edges[now]
                ends = np.cumsum(held)
                places = np.repeat(edges[now] - ends + held, held) + np.arange(ends[-1])
                totals = np.append(0, np.cumsum(times[terms[places]] * impacts[places]))
                self._keep(query, ids[now], totals[ends] - totals[ends - held])
                waiting = waiting[bound[waiting] >= self._least[query]]
            times[self._terms[query]] = 0

    def _keep(self, query: int, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = (np.concatenate(x) for x in zip(self.best[query], (ids, scores)))
        order = np.lexsort((ids, -scores))[:self._k]
        order = order[scores[order] > 0]
        self.best[query] = ids[order], scores[order]
        if len(order) == self._k:
            self._least[query] = scores[order[-1]]


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "doc_id",
           text_column: str = "text", query_column: str = "item_id") -> DataFrame:
    """The ``k`` best documents of ``docs`` for each row of ``queries``.

    Both have a text column; terms are runs of letters and digits, with A to Z
    lower-cased.  A term counts more the rarer it is among documents and the
    more often it occurs, less so in long documents, and as often as the query
    repeats it.  Returns the query column, ``rank`` (from 1), the id column (as
    a long) and ``score``; scores are above 0 and equal ones ranked by id, null
    ids last.  Repeated query rows are answered once, and a query or document
    without terms (or null) finds nothing.  Queries are answered in blocks of
    about ``QUERIES``, so what each task gets is bounded.
    """
    spark = docs.sparkSession
    queries = stored(queries.select(query_column, F.col(text_column).alias("text")).distinct())
    blocks = max(1, -(-queries.count() // QUERIES))
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("*"), F.lit(blocks)) == block).collect()
        part = _search_block(docs, [r["text"] for r in rows], k, id_column, text_column)
        names = spark.createDataFrame(
            [(at, r[0]) for at, r in enumerate(rows)],
            f"query int, `{query_column}` {dict(queries.dtypes)[query_column]}")
        part = part.join(F.broadcast(names), "query").select(
            query_column, "rank", F.nullif("id", F.lit(NO_ID)).alias(id_column), "score")
        found = part if found is None else found.union(part)
    return found


def _search_block(docs: DataFrame, texts: list[str | None], k: int, id_column: str,
                  text_column: str) -> DataFrame:
    rows, codes, names = split_terms(pa.array(texts, pa.string()))
    vocabulary = {name: code for code, name in enumerate(names)}
    queries = [Counter() for _ in texts]
    for row, code in zip(rows.tolist(), codes.tolist()):
        queries[row][code] += 1
    counted = stored(term_counts(docs, vocabulary, id_column, text_column))
    n, total = counted.where("n_terms > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * int(df) + 1)))
                        for df in document_frequencies(counted, len(names))], np.int64)

    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranked = BestDocuments(queries, weights, k)
        for batch in (whole.slice(at, SKETCHES) for whole in batches for at in range(0, whole.num_rows, SKETCHES)):
            edges = np.append(0, np.cumsum(pc.binary_length(batch.column("terms")).to_numpy() // 4))
            ranked.add(batch.column("id").to_numpy(), 25 + 75 * n * batch.column("n_terms").to_numpy() // total,
                       edges, _joined(batch.column("terms")), _joined(batch.column("counts")))
        ids, scores = (np.concatenate([b[i] for b in ranked.best] or [np.zeros(0, np.int64)]) for i in (0, 1))
        query = np.repeat(np.arange(len(queries)), [len(b[0]) for b in ranked.best])
        yield pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(ids), pa.array(scores)], ["query", "id", "score"])

    found = (counted.where("octet_length(terms) > 0").mapInArrow(best, "query int, id bigint, score bigint")
             .withColumn("_merge", F.spark_partition_id() % MERGES))
    order = [F.desc("score"), "id"]
    first = Window.partitionBy("query", "_merge").orderBy(*order)
    return (found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k)
            .withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order)))
            .where(F.col("rank") <= k))


# The same ranking for DuckDB, from every pair of a query term and a document that has it.
SEARCH_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
asked AS (
  SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
         '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM (SELECT DISTINCT * FROM benchmark)),
lengths AS (SELECT doc_id, count(*) AS n FROM words GROUP BY doc_id),
corpus AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS terms FROM lengths),
tf AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
weights AS (
  SELECT term, CAST(floor(1000 * ln((2 * docs + 2) / (2 * count(*) + 1))) AS BIGINT) AS w
  FROM tf, corpus GROUP BY term, docs),
scores AS (
  SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 8 * (25 + (75 * n * docs) // terms))))
         AS BIGINT) AS score
  FROM asked JOIN weights USING (term) JOIN tf USING (term) JOIN lengths USING (doc_id), corpus
  GROUP BY item_id, doc_id)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank,
       doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10"""
