"""What a chain of filters removes in every order in which it can be applied.

Documents that fail the same filters are alike to any order, so they are
counted once in *mask cells*: a part of the corpus, the filters failed (a bit
each) and how many documents fail exactly those.  A recursive query then
extends every order by each filter it lacks and reads that step's figures off
the cells; its work depends on the filters and parts, not on the documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.support import stored

COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost"]

# ``applied`` holds the bits of the filters before the step, ``f.bit`` that of
# the step itself; a cell's ``failed`` holds those that its documents fail.
STEPS = """
WITH RECURSIVE steps AS (
  SELECT part, '' AS filter_order, 0 AS applied, 0 AS step, 0L AS kept, 0L AS removed,
         0L AS redundant, 0L AS unique_fails, 0L AS good_lost, 0L AS toxic_lost
  FROM {cells}
  UNION ALL
  SELECT s.part, concat(s.filter_order, f.letter), s.applied | f.bit, s.step + 1,
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (s.applied | f.bit) = 0, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (s.applied | f.bit) = f.bit, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) ->
      n + if(x.failed & f.bit <> 0 AND x.failed & s.applied <> 0, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed = f.bit, x.documents, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (s.applied | f.bit) = f.bit, x.good, 0L)),
    aggregate(c.cells, 0L, (n, x) -> n + if(x.failed & (s.applied | f.bit) = f.bit, x.toxic, 0L))
  FROM steps s JOIN {filters} f ON s.applied & f.bit = 0 JOIN {cells} c ON s.part = c.part
)
SELECT * FROM steps WHERE step > 0
"""


def mask_cells(docs: DataFrame, failures: list[Column], labels: DataFrame, part: str = "lang",
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Documents counted by ``part`` and by the filters that they fail.

    ``failures`` are conditions on a document; bit ``i`` of ``failed`` is set
    where the i-th holds (null counts as passed).  One more bit is set for
    every copy: a document whose text another one with a smaller id has.  Of
    equal ids, one counts as the smallest; a null id is smaller than any other.
    ``labels`` has the id column, ``quality`` and ``toxic``; a label that a
    repeated id has in any of its rows counts.  Null texts count as empty and
    null parts as ``''``.  Columns: ``part, failed, documents, good, toxic``.
    """
    bits = F.lit(0)
    for bit, fails in enumerate(failures):
        bits = bits + F.when(fails, 1 << bit).otherwise(0)
    marked = labels.groupBy(F.col(id_column).alias("_labelled")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"),
        F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    text = F.coalesce(text_column, F.lit(""))
    # Filters read the text before the join, so that only narrow rows move.
    rows = docs.select(F.col(id_column).alias("_id"), F.coalesce(part, F.lit("")).alias("part"),
                       bits.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    rows = stored(rows.join(marked, F.col("_id") == F.col("_labelled"), "left")
                  .select("_id", "part", "failed", "digest", F.coalesce("good", F.lit(0)).alias("good"),
                          F.coalesce("toxic", F.lit(0)).alias("toxic")))
    # All copies of a text meet as one grouped minimum, never as a list.
    first = (rows.groupBy("digest").agg(F.min(F.struct("_id", "part", "failed", "good", "toxic")).alias("first"))
             .select("first.*"))

    def counted(found: DataFrame, sign: int) -> DataFrame:
        return found.groupBy("part", "failed").agg(
            *((sign * F.sum(c)).cast("bigint").alias(name) for c, name in (
                (F.lit(1), "documents"), (F.col("good"), "good"), (F.col("toxic"), "toxic"))))

    firsts = counted(first, 1)
    copies = counted(rows, 1).union(counted(first, -1)).withColumn(
        "failed", F.col("failed") + (1 << len(failures)))
    return firsts.union(copies).groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def audit_orders(cells: DataFrame, letters: str) -> DataFrame:
    """Each step of each order of the filters ``letters``, for every part.

    ``cells`` come from :func:`mask_cells`; the i-th letter stands for bit i.
    Returns ``part, filter_order, step`` and document counts: ``kept`` after
    the step, ``removed`` by it, ``redundant`` (failing its filter but gone
    before), ``unique_fails`` (failing no other filter), ``good_lost`` and
    ``toxic_lost`` (removed with that label) and ``shapley`` (removed by the
    filter, summed over all orders).  Five filters give 325 rows a part in the
    recursion, which ``spark.sql.cteRecursionRowLimit`` bounds in all.
    """
    spark = cells.sparkSession
    filters = spark.createDataFrame([(c, 1 << bit) for bit, c in enumerate(letters)], "letter string, bit int")
    by_part = stored(cells.groupBy("part").agg(
        F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells")))
    steps = stored(spark.sql(STEPS, cells=by_part, filters=filters))
    places = F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step")
    orders = (steps.where(F.col("step") == len(letters)).select("part", "filter_order", places)
              .withColumn("prefix", F.expr("left(filter_order, step)")))
    audit = orders.join(steps.select("part", F.col("filter_order").alias("prefix"), *COUNTS), ["part", "prefix"])
    own = F.expr("right(prefix, 1)")
    shapley = audit.groupBy("part", own.alias("letter")).agg(F.sum("removed").alias("shapley"))
    return (audit.withColumn("letter", own).join(shapley, ["part", "letter"])
            .select("part", "filter_order", "step", *COUNTS, "shapley"))


def corpus_failures(text_column: str = "text") -> list[Column]:
    """Signs of a poor text: under 200 words, mostly repeated words, many capitals, marks of markup."""
    text = F.coalesce(text_column, F.lit(""))
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(words) < 200,
            100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
            100 * capitals > 3 * F.length(text),
            text.rlike("[#$%&*|]")]


# The same figures for DuckDB, from every document and every order in full.
AUDIT_SQL = r"""
WITH filters(letter) AS (VALUES ('A'), ('B'), ('C'), ('D'), ('E')),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM filters a, filters b, filters c, filters d, filters e
  WHERE length(list_aggregate(list_distinct([a.letter, b.letter, c.letter, d.letter, e.letter]),
                              'string_agg', '')) = 5),
texts AS (
  SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS text,
         regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents),
failed AS (
  SELECT t.part, coalesce(l.quality = 1, false) AS good, coalesce(l.toxic = 1, false) AS toxic,
         CASE WHEN len(words) < 200 THEN 'A' ELSE '' END
         || CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 'B' ELSE '' END
         || CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 3 * length(text) THEN 'C' ELSE '' END
         || CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 'D' ELSE '' END
         || CASE WHEN t.doc_id > min(t.doc_id) OVER (PARTITION BY text) THEN 'E' ELSE '' END AS fails
  FROM texts t LEFT JOIN labels l USING (doc_id)),
places AS (
  SELECT filter_order, step, substr(filter_order, step, 1) AS letter, substr(filter_order, 1, step - 1) AS before
  FROM orders, generate_series(1, 5) AS s(step)),
steps AS (
  SELECT part, filter_order, CAST(step AS INTEGER) AS step, letter,
    contains(fails, letter) AS hit, translate(fails, before, '') <> fails AS gone, fails, good, toxic
  FROM failed, places),
counted AS (
  SELECT part, filter_order, step, letter,
    count(*) FILTER (WHERE NOT hit AND NOT gone) AS kept,
    count(*) FILTER (WHERE hit AND NOT gone) AS removed,
    count(*) FILTER (WHERE hit AND gone) AS redundant,
    count(*) FILTER (WHERE fails = letter) AS unique_fails,
    count(*) FILTER (WHERE hit AND NOT gone AND good) AS good_lost,
    count(*) FILTER (WHERE hit AND NOT gone AND toxic) AS toxic_lost
  FROM steps GROUP BY ALL)
SELECT part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost,
       CAST(sum(removed) OVER (PARTITION BY part, letter) AS BIGINT) AS shapley
FROM counted"""
