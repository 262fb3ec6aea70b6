"""Recovering who said what from plain-text chat transcripts, and writing it in one format.

A hidden Markov model reads a transcript line by line. Its states are the roles,
each with a first line of a turn and further lines; what it sees of a line is the
speaker marker it begins with, its length, its end and whether a blank line stands
before it. The most likely sequence of states gives the turns, also where a
marker is missing or names somebody unknown.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattline.llm.texts import map_texts

ROLES = ("system", "user", "assistant")
# States: first line of a turn of each role, then further lines of each role.
_STATES = 2 * len(ROLES)

# Words that transcripts put before a colon (or in brackets) to name a speaker.
SPEAKERS = {
    "system": ["system", "instruction", "instructions", "context"],
    "user": ["user", "human", "question", "q", "customer", "prompt", "me", "you"],
    "assistant": ["assistant", "ai", "answer", "a", "bot", "agent", "model", "response", "chatbot"],
}
_SPEAKER = {word: i + 1 for i, words in enumerate(SPEAKERS.values()) for word in words}
_MARKER = re.compile(r"\s*(?:[#*>\[<(|]+\s*)?([^\W\d_]{1,15})(?:\s?\d+)?\s*(?:[\]>)*|]+\s*:?|:[*]*)(?:\s+|$)")

# Values of each feature of a line: marker (none, a known one of each role, another name), length, end, line before.
_SIZES = (len(ROLES) + 2, 4, 3, 2)


def _features(line: str, after_blank: bool) -> tuple[int, int, int, int]:
    found, bare = _MARKER.match(line), line.rstrip()
    marker = _SPEAKER.get(found[1].lower(), len(ROLES) + 1) if found else 0
    length = 0 if not bare else 1 if len(bare) < 80 else 2 if len(bare) < 400 else 3
    return marker, length, 1 if bare.endswith("?") else 2 if bare.endswith((".", "!", "…")) else 0, int(after_blank)


def line_features(text: str) -> np.ndarray:
    """A row of feature values for each line."""
    lines = text.split("\n")
    return np.array([_features(x, i == 0 or not lines[i - 1].strip()) for i, x in enumerate(lines)])


@dataclass
class SpeakerModel:
    """Log probabilities of the first state, of the next state, and of each feature's values in each state."""

    first: np.ndarray
    following: np.ndarray
    seen: list[np.ndarray]

    def states(self, text: str) -> list[int]:
        """The most likely state of each line (Viterbi)."""
        likely = sum(table[:, values].T for table, values in zip(self.seen, line_features(text).T))
        score, back = self.first + likely[0], np.empty(likely.shape, np.int8)
        for i in range(1, len(likely)):
            ways = score[:, None] + self.following
            back[i] = ways.argmax(0)
            score = ways.max(0) + likely[i]
        states = [int(score.argmax())]
        for i in range(len(likely) - 1, 0, -1):
            states.append(int(back[i, states[-1]]))
        return states[::-1]

    def turns(self, text: str) -> list[dict[str, str]]:
        """``role`` and ``text`` of each turn, speaker markers taken off; turns without text are left out."""
        turns: list[tuple[int, list[str]]] = []
        for line, state in zip(text.split("\n"), self.states(text)):
            role = state % len(ROLES)
            if state < len(ROLES) or not turns:
                found = _MARKER.match(line)
                turns.append((role, [line[found.end() :] if found and found[1].lower() in _SPEAKER else line]))
            else:
                turns[-1][1].append(line)
        said = [{"role": ROLES[role], "text": "\n".join(lines).strip()} for role, lines in turns]
        return [t for t in said if t["text"]]


def learn_speakers(transcripts: DataFrame, text: str = "text", turns: str = "turns") -> SpeakerModel:
    """The model of labelled transcripts: ``turns`` lists ``role`` and number of ``lines`` of each turn, in order.

    Transcripts whose labels don't cover their lines, or name other roles, teach
    nothing. Every value gets half a count more, so without transcripts all is equally
    likely. Only the sums of the counts reach the driver.
    """
    shapes = [(_STATES,), (_STATES, _STATES), *[(_STATES, n) for n in _SIZES]]
    sizes = [int(np.prod(s)) for s in shapes]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [np.zeros(s, np.int64) for s in shapes]
        for batch in batches:
            for t, labels in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if any(x is None or x["role"] not in ROLES or not x["lines"] for x in labels):
                    continue
                states = [ROLES.index(x["role"]) + (len(ROLES) if i else 0) for x in labels for i in range(x["lines"])]
                features = line_features(t)
                if len(states) != len(features):
                    continue
                tables[0][states[0]] += 1
                np.add.at(tables[1], (states[:-1], states[1:]), 1)
                for table, values in zip(tables[2:], features.T):
                    np.add.at(table, (states, values), 1)
        flat = np.concatenate([t.ravel() for t in tables])
        yield pa.RecordBatch.from_pydict({"i": np.arange(len(flat), dtype=np.int32), "n": flat})

    rows = transcripts.where(F.col(text).isNotNull() & F.col(turns).isNotNull()).select(text, turns)
    total = np.zeros(sum(sizes))
    for r in rows.mapInArrow(count, "i int, n long").groupBy("i").agg(F.sum("n").alias("n")).collect():
        total[r["i"]] = r["n"]
    tables = [p.reshape(s) + 0.5 for p, s in zip(np.split(total, np.cumsum(sizes)[:-1]), shapes)]
    # A transcript begins with a turn, and further lines belong to the role before them.
    tables[0][len(ROLES) :] = 1e-9
    for state in range(_STATES):
        for role in range(len(ROLES)):
            if state % len(ROLES) != role:
                tables[1][state, len(ROLES) + role] = 1e-9
    first, following, *seen = [np.log(t / t.sum(-1, keepdims=True)) for t in tables]
    return SpeakerModel(first, following, seen)


def render(turns: list[dict[str, str]]) -> str:
    """Turns in the format that chat models are trained on; its own signs inside a turn are set apart by a blank."""
    return "".join(f"<|im_start|>{t['role']}\n{t['text'].replace('<|im_', '< |im_')}<|im_end|>\n" for t in turns)


def format_transcripts(transcripts: DataFrame, model: SpeakerModel, text: str = "text", carry: tuple[str, ...] = ("conv_id",)) -> DataFrame:
    """``row`` (the columns ``carry``), ``turns`` (role and text) and the whole conversation ``rendered``, for each transcript.

    A null, empty or blank text has no turns and renders to an empty text. Texts of
    any length are read whole; repeated rows are read each.
    """
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(texts: pa.Array) -> list[pa.Array]:
        turns = [model.turns(t.as_py()) for t in texts]
        return [pa.array(turns, kind), pa.array(map(render, turns), pa.string())]

    return map_texts(transcripts, text, carry, run, "turns array<struct<role: string, text: string>>, rendered string")
