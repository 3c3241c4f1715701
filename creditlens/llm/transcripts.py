"""Recover who speaks in plain-text transcripts, with a hidden Markov model over lines.

Speaker markers ("User:", "Q:", "### Assistant" ...) are missing or ambiguous in places.
Each line starts or continues the turn of a role; the model learns from labelled lines
how these states follow each other and which markers and line features they show.
Viterbi decoding finds the likeliest states of the whole transcript, from which turns
are rendered in one canonical form.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
STATES = len(ROLES) * 2  # role * 2 starts a turn, role * 2 + 1 continues it
_MARKER = re.compile(r"^\s*(?:[#>*\-]+\s*)?\**(system|instructions?|user|human|customer|q|question|assistant|ai|bot|agent|a|answer)"
                     r"\**\s*(?::|\n|$)\**\s*", re.IGNORECASE)
MARKERS = ("", "system", "instruction", "instructions", "user", "human", "customer", "q", "question",
           "assistant", "ai", "bot", "agent", "a", "answer")
FEATURES = len(MARKERS) * 8


def describe_line(line: str, after_blank: bool) -> tuple[int, str]:
    """The line's observed symbol and its text without the marker."""
    found = _MARKER.match(line)
    marker = MARKERS.index(found[1].lower()) if found else 0
    text = line[found.end():] if found else line
    return marker * 8 + 4 * after_blank + 2 * (len(text) > 200) + text.rstrip().endswith("?"), text


@dataclass
class TurnModel:
    """Log probabilities of first states, of states after states, and of symbols."""

    first: np.ndarray
    follow: np.ndarray
    shows: np.ndarray

    def decode(self, symbols: list[int]) -> list[int]:
        """The likeliest states (Viterbi); ties go to the lower state."""
        best, came = self.first + self.shows[:, symbols[0]], []
        for symbol in symbols[1:]:
            paths = best[:, None] + self.follow
            came.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + self.shows[:, symbol]
        states = [int(best.argmax())]
        for back in reversed(came):
            states.append(int(back[states[-1]]))
        return states[::-1]


def train_turn_model(lines: DataFrame) -> TurnModel:
    """Count states and symbols of labelled lines: ``transcript_id, line_no, line, role, starts``.

    Lines without a role of ``ROLES`` are left out.  Counts are smoothed by one half.
    """
    roles = F.create_map(*(F.lit(x) for i, r in enumerate(ROLES) for x in (r, i)))
    labelled = lines.where(F.col("role").isin(*ROLES)).select(
        "transcript_id", "line_no", F.coalesce("line", F.lit("")).alias("line"),
        (roles[F.col("role")] * 2 + F.when(F.col("starts"), 0).otherwise(1)).cast("int").alias("state"))

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            symbols = [describe_line(line, blank)[0] for line, blank in
                       zip(batch["line"].to_pylist(), batch["after_blank"].to_pylist())]
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in ("before", "state")}
                                             | {"symbol": pa.array(symbols, pa.int32())})

    ahead = labelled.select("transcript_id", (F.col("line_no") + 1).alias("line_no"), F.col("state").alias("before"),
                            (F.trim("line") == "").alias("after_blank"))
    seen = labelled.join(ahead, ["transcript_id", "line_no"], "left").select(
        "line", "state", F.coalesce("before", F.lit(-1)).alias("before"),
        F.coalesce("after_blank", F.lit(False)).alias("after_blank"))
    first, follow, shows = np.full(STATES, 0.5), np.full((STATES, STATES), 0.5), np.full((STATES, FEATURES), 0.5)
    # at most (states + 1) * states * symbols rows reach the driver
    for row in seen.mapInArrow(observe, "before int, state int, symbol int").groupBy(
            "before", "state", "symbol").count().collect():
        shows[row.state, row.symbol] += row["count"]
        if row.before < 0:
            first[row.state] += row["count"]
        else:
            follow[row.before, row.state] += row["count"]
    return TurnModel(*(np.log(x / x.sum(axis=-1, keepdims=True)) for x in (first, follow, shows)))


def parse_transcript(text: str, model: TurnModel) -> list[tuple[str, str]]:
    """``(role, text)`` of each turn; blank ends of turns are cut and empty turns dropped.

    What looks like a marker is one only where a turn starts; elsewhere it is text and stays.
    """
    symbols, texts, blank = [], [], False
    for line in text.split("\n"):
        symbol, rest = describe_line(line, blank)
        symbols.append(symbol)
        texts.append((rest, line))
        blank = not line.strip()
    turns: list[tuple[str, list[str]]] = []
    for state, forms in zip(model.decode(symbols), texts):
        role = ROLES[state // 2]
        if state % 2 == 0 or not turns or turns[-1][0] != role:
            turns.append((role, []))
        turns[-1][1].append(forms[state % 2])
    joined = ((role, "\n".join(lines).strip()) for role, lines in turns)
    return [turn for turn in joined if turn[1]]


def render_turns(turns: list[tuple[str, str]]) -> str:
    """The canonical form: a header line per turn, then its text."""
    return "".join(f"<|{role}|>\n{text}\n" for role, text in turns)


def canonical_transcripts(transcripts: DataFrame, model: TurnModel) -> DataFrame:
    """``transcript_id, n_turns, roles, rendered`` of every row of ``transcripts`` (``transcript_id, text``).

    NULL and blank transcripts have no turns.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns = [parse_transcript(t, model) if t else [] for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "transcript_id": batch["transcript_id"], "n_turns": pa.array(map(len, turns), pa.int64()),
                "roles": pa.array([[r for r, _ in t] for t in turns], pa.list_(pa.string())),
                "rendered": pa.array(map(render_turns, turns), pa.string())})

    return transcripts.select(F.col("transcript_id").cast("long").alias("transcript_id"), "text").mapInArrow(
        render, "transcript_id long, n_turns long, roles array<string>, rendered string")
