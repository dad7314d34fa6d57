"""Secrets in texts: a trigram index picks candidates, regular expressions verify them."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as sre
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roamlake.llm.support import let


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose group ``value`` has at least ``shortest`` characters."""

    kind: str
    pattern: str
    shortest: int
    value: int = 0


# A private key from its BEGIN line to its END line.  If another such line or the text's end comes
# first, it ends with its lines of base64, of which the last may be short.  Line ends may be escaped.
# Possessive repeats keep long texts off the stack.
_GAP = r"""(?:[\s"'>,]|\\[nrt])"""
PRIVATE_KEY = (r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
               r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
               r"|(?:\s*+(?:Proc-Type|DEK-Info):[^\n]*+)*+"
               rf"(?:(?:{_GAP}*+[A-Za-z0-9+/=]{{16,}}+)++"
               rf"(?:{_GAP}++[A-Za-z0-9+/=]++(?=[ \t]*+(?:[\r\n\"'\\]|$)))?+)?+)")

# In the order in which spans that start together are listed and secrets are replaced: a key goes
# whole before other rules replace parts of it.
RULES = (
    Rule("private_key", PRIVATE_KEY, 1),
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}", 18),
    Rule("hex", r"[0-9a-f]{16,}", 16),
    Rule("repository_token", r"gh[oprsu]_[A-Za-z0-9]{36,}", 40),
    Rule("chat_token", r"xox[abeoprs]-[A-Za-z0-9-]{20,}", 25),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 20),
)

# Most spellings of a stretch of a pattern that its trigram query lists one by one.
SPELLINGS = 8

# Matches in a block of a running sum.
BLOCK = 128


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams that any text matching ``pattern`` must hold, in lower case.

    All of the returned clauses must hold; a clause holds if one of its
    alternatives has all of its trigrams in the text.  Each stretch of the
    pattern with few spellings gives a clause, unless a spelling is shorter
    than three characters.  No clause means that every text is a candidate.
    """
    clauses: list[list[frozenset[str]]] = []

    def close(spellings: set[str]) -> set[str]:
        found = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in spellings}
        if all(found):
            clauses.append(sorted(found, key=sorted))
        return {""}

    def choices(kind, value) -> set[str] | None:
        """All spellings of one item of the pattern, or None if they are too many."""
        if kind is sre.LITERAL:
            return {chr(value).lower()}
        if kind is sre.IN and all(k is sre.LITERAL for k, _ in value):
            return {chr(v).lower() for _, v in value}
        if kind is sre.SUBPATTERN:
            return whole(value[3])
        if kind is sre.BRANCH:
            options = [whole(branch) for branch in value[1]]
            return None if None in options else set().union(*options)
        if kind is sre.MAX_REPEAT and value[:2] == (0, 1):
            once = whole(value[2])
            return None if once is None else once | {""}
        return None

    def whole(items) -> set[str] | None:
        found = [choices(kind, value) for kind, value in items]
        return None if None in found else {"".join(parts) for parts in product(*found)}

    run = {""}
    for kind, value in regex_parser.parse(pattern):
        options = choices(kind, value)
        if options is None or len(options) > SPELLINGS:
            run = close(run)
        elif len(run) * len(options) > SPELLINGS:
            close(run)
            run = options
        else:
            run = {a + b for a in run for b in options}
    close(run)
    return clauses


def trigram_index(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The rules' trigrams as a bitmap index: for each trigram, whether the text holds it.

    A field of the struct is its trigram's posting list, one bit for each row,
    so postings are intersected row by row and no text has to move.
    """
    grams = sorted({g for rule in rules for clause in trigram_query(rule.pattern)
                    for option in clause for g in option})
    return let(F.lower(text), lambda lower: F.struct(
        *(F.contains(lower, F.lit(g)).alias(g.encode().hex()) for g in grams)))


def is_candidate(index: Column, rule: Rule) -> Column:
    """Whether the intersected postings leave the row as a candidate of ``rule``."""
    clauses = [reduce(Column.__or__, (reduce(Column.__and__, (index[g.encode().hex()]
                                                              for g in sorted(option)))
                                      for option in clause))
               for clause in trigram_query(rule.pattern)]
    return reduce(Column.__and__, clauses, F.lit(True))


def _before(lengths: Column) -> Column:
    """For each element, the sum of those before it, in blocks that keep long arrays cheap."""
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, x: a + x)

    blocks = F.transform(F.sequence(F.lit(0), (F.size(lengths) / BLOCK).cast("int")),
                         lambda b: total(F.slice(lengths, F.lit(1), b * BLOCK)))
    return let(blocks, lambda sums: F.transform(lengths, lambda _, i: let(
        (i / BLOCK).cast("int"), lambda b: F.get(sums, b) + total(
            F.slice(lengths, b * BLOCK + 1, i - b * BLOCK)))))


def spans(text: Column, rule: Rule, order: int) -> Column:
    """The rule's matches as an array of ``start, order, end, kind`` (code points, end exclusive).

    A match starts after the texts between matches and the matches before it.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.value))
    steps = F.zip_with(F.split(text, rule.pattern, -1), F.concat(F.array(F.lit("")), matches),
                       lambda between, match: F.length(between) + F.length(match))
    found = let(matches, lambda m: let(let(steps, _before), lambda starts: F.zip_with(
        F.transform(m, lambda match, i: F.struct(
            (F.get(starts, i + 1)).alias("start"), F.lit(order).alias("order"),
            (F.get(starts, i + 1) + F.length(match)).alias("end"), F.lit(rule.kind).alias("kind"))),
        values, lambda span, value: F.when(F.length(value) >= rule.shortest, span))))
    return F.filter(found, lambda span: span.isNotNull())


def find_secrets(docs: DataFrame, text_column: str = "text", rules: tuple[Rule, ...] = RULES,
                 name: str = "secrets") -> DataFrame:
    """Add ``name``: the spans of all rules by start, then in the rules' order.

    Matches of a rule are leftmost and do not overlap; those of different
    rules may.  Rules without mandatory trigrams scan every text.  A null or
    empty text has none.  A column of that name is replaced.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    kind = "array<struct<start:int,order:int,end:int,kind:string>>"
    indexed = docs.withColumn("_postings", trigram_index(text, rules))
    found = [F.when(is_candidate(F.col("_postings"), rule) & F.regexp_like(text, F.lit(rule.pattern)),
                    spans(text, rule, order).cast(kind)).otherwise(F.array().cast(kind))
             for order, rule in enumerate(rules)]
    return indexed.withColumn(name, F.sort_array(F.concat(*found))).drop("_postings")


def redact_secrets(docs: DataFrame, text_column: str = "text",
                   rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """Replace every secret in the texts by ``mark``; other texts stay as they are."""
    kinds = F.transform("_secrets", lambda span: span["kind"])
    text = F.col(text_column)
    for rule in rules:
        pattern = rule.pattern.replace("=-]+)", "=-]{%d,})" % rule.shortest)
        text = (F.when(F.array_contains(kinds, rule.kind), F.regexp_replace(text, pattern, mark))
                .otherwise(text))
    return (find_secrets(docs, text_column, rules, "_secrets").withColumn(text_column, text)
            .drop("_secrets"))
