"""Chat turns from raw transcripts: a hidden Markov model over their lines finds the roles."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = 2 * len(ROLES)         # for each role: the first line of a turn, a further line

# Names that transcripts give the speakers of each role.
SPEAKERS = {
    "system": ("system", "instructions", "context"),
    "user": ("user", "human", "customer", "question", "q", "me"),
    "assistant": ("assistant", "ai", "bot", "model", "answer", "agent", "a"),
}
# A name in brackets or bold, or with a colon; "A) Paris" is an option of a question.
MARKER = re.compile(r"^[\s#>]*(?:[\[<]+\s*({0})\s*[\]>]+\s*:?|\*+\s*({0})\s*(?::\s*\*+|\*+\s*:?)|({0})\s*:)[ \t]*"
                    .format("|".join(name for names in SPEAKERS.values() for name in names)), re.IGNORECASE)
ROLE_OF = {name: role for role, names in enumerate(SPEAKERS.values()) for name in names}

LONG_LINE = 120                 # characters
SYMBOLS = (len(ROLES) + 1) * 8  # marker x after a blank line x question x long


def observed(text: str | None) -> tuple[list[str], list[int]]:
    """The lines of a transcript that are not blank, and the symbol that each shows."""
    lines, symbols, gap = [], [], 0
    for line in (text or "").split("\n"):
        if not line.strip():
            gap = 1
            continue
        marker = MARKER.match(line)
        role = ROLE_OF[marker[marker.lastindex].lower()] + 1 if marker else 0
        lines.append(line)
        symbols.append(role * 8 + gap * 4 + line.rstrip().endswith("?") * 2 + (len(line) > LONG_LINE))
        gap = 0
    return lines, symbols


@dataclass(frozen=True)
class RoleModel:
    """Log probabilities of the first state, of each next state and of each symbol."""

    start: np.ndarray
    step: np.ndarray
    show: np.ndarray

    def states(self, symbols: list[int]) -> list[int]:
        """The likeliest states of a transcript's lines (Viterbi)."""
        if not symbols:
            return []
        score = self.start + self.show[:, symbols[0]]
        back = []
        for symbol in symbols[1:]:
            ways = score[:, None] + self.step
            back.append(ways.argmax(axis=0))
            score = ways.max(axis=0) + self.show[:, symbol]
        path = [int(score.argmax())]
        for best in reversed(back):
            path.append(int(best[path[-1]]))
        return path[::-1]


def learn_roles(labelled: DataFrame, text_column: str = "text",
                states_column: str = "states") -> RoleModel:
    """Learn the model from transcripts with a state for each line that is not blank.

    A null state is unknown: neither it nor the step from it to the next line counts.
    Counts are made by Spark; one row for each pair of states and for each
    state and symbol comes back.  Transcripts whose states do not fit their
    lines are left out.
    """
    @F.pandas_udf("array<int>")
    def symbols(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: observed(text)[1])

    states = F.col(states_column)
    lines = (labelled.select(states.alias("states"), symbols(F.col(text_column)).alias("symbols"))
             .where(F.size("states") == F.size("symbols"))
             .select(F.explode(F.arrays_zip(
                 F.concat(F.array(F.lit(-1)), F.slice("states", F.lit(1), F.greatest(
                     F.size("states") - 1, F.lit(0)))).alias("before"), "states", "symbols")).alias("x"))
             .where("x.states is not null"))
    counted = lines.groupBy("x.before", "x.states", "x.symbols").count().collect()
    start, step, show = np.ones(STATES), np.ones((STATES, STATES)), np.ones((STATES, SYMBOLS))
    for before, state, symbol, count in counted:
        show[state, symbol] += count
        if before == -1:
            start[state] += count
        elif before is not None:
            step[before, state] += count
    return RoleModel(np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                     np.log(show / show.sum(axis=1, keepdims=True)))


def turns_of(text: str | None, model: RoleModel) -> tuple[list[dict], list[int]]:
    """A transcript's turns (role and text without its marker) and its lines' states.

    Indentation and blank lines inside a turn stay.  A marker goes only from a
    turn's first line, and only if it names the turn's role.
    """
    _, symbols = observed(text)
    states = model.states(symbols)
    turns: list[dict] = []
    coming = iter(zip(states, symbols))
    for line in (text or "").split("\n"):
        if not line.strip():
            if turns:
                turns[-1]["text"] += "\n" + line
            continue
        state, symbol = next(coming)
        role = state // 2
        if state % 2 and turns and turns[-1]["role"] == ROLES[role]:
            turns[-1]["text"] += "\n" + line
        else:
            turns.append({"role": ROLES[role], "text": MARKER.sub("", line) if symbol // 8 == role + 1 else line})
    for turn in turns:
        turn["text"] = turn["text"].rstrip()
    return turns, states


def parse_transcripts(transcripts: DataFrame, model: RoleModel, text_column: str = "text") -> DataFrame:
    """Add ``turns`` (role and text) and ``line_states``, replacing columns of those names.

    Null and blank transcripts have no turn.
    """
    @F.pandas_udf("turns array<struct<role:string,text:string>>, line_states array<int>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        parsed = [turns_of(text, model) for text in texts]
        return pd.DataFrame({"turns": [p[0] for p in parsed], "line_states": [p[1] for p in parsed]})

    new = ("turns", "line_states")
    kept = [c for c in transcripts.columns if c not in new]
    return transcripts.select(*kept, parse(F.col(text_column)).alias("_parsed")).select(*kept, "_parsed.*")


def rendered(turns: Column) -> Column:
    """Turns in canonical form: a role header, the text and an end mark for each.

    A ``<|`` in a text is written ``<||``, so that no text can pass for a mark.
    """
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit("<|"), t["role"], F.lit("|>\n"), F.replace(t["text"], F.lit("<|"), F.lit("<||")), F.lit("\n<|end|>"))), "\n")
