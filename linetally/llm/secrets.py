"""Finding credentials in text with one automaton for all rules.

All rules are compiled into a single minimal automaton that reads each text
once, byte by byte from its end, and so marks every position where a match of
any rule begins.  Matches are then taken per rule from left to right, each as
long as it goes, without overlap.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from linetally.llm.automaton import SEPARATOR, compile_patterns
from linetally.llm.text import flat_utf8, slices

_BYTES_AT_ONCE = 4 << 20


@dataclass(frozen=True)
class SecretRule:
    """A secret is ``head`` followed by a run of one or more characters of the class ``body``.

    The head matches as far as it can and gives nothing back.  A match whose
    run is shorter than ``min_run`` is dropped, but it still uses up its text.
    A run shorter than ``min_start`` does not even begin a match.
    """

    kind: str
    head: str
    body: str
    min_run: int
    min_start: int = 1
    ignore_case: bool = False


RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
               "[A-Za-z0-9+/_.=-]", 12, ignore_case=True),
    SecretRule("access", "AKIA", "[A-Z0-9]", 14),
    SecretRule("hex", "", "[0-9a-f]", 16, min_start=16),
    SecretRule("github", "gh[oprsu]_", "[A-Za-z0-9]", 36),
    SecretRule("slack", "xox[abprs]-", "[A-Za-z0-9-]", 10),
    SecretRule("google", "AIza", "[A-Za-z0-9_-]", 35),
    SecretRule("private_key", "-----BEGIN ([A-Z]+ )?PRIVATE KEY-----", r"[A-Za-z0-9+/=\x0A\x0D]", 16),
)


@cache
def _automata(rules: tuple[SecretRule, ...]):
    starts = compile_patterns([(f"({r.head}){r.body}{{{r.min_start}}}", r.ignore_case) for r in rules],
                              anywhere=True, backwards=True)
    return (starts, [compile_patterns([(r.head, r.ignore_case)]) for r in rules],
            [compile_patterns([(f"{r.body}+", r.ignore_case)]) for r in rules])


def _spans(data: np.ndarray, offsets: np.ndarray, rules: tuple[SecretRule, ...]) -> list[list[dict]]:
    """Spans of each text, ordered by start and then by rule."""
    starts, heads, bodies = _automata(rules)
    n = len(offsets) - 1
    # one separator after each text
    flat = np.insert(data, offsets[1:], SEPARATOR)
    offsets = offsets + np.arange(n + 1)
    marks = starts.accepts[starts.states(flat[::-1])][::-1]
    found: dict[int, list[tuple[int, int, int]]] = {}
    text = flat.tobytes()
    for number, rule in enumerate(rules):
        free = 0
        for start in np.flatnonzero(marks >> number & 1).tolist():
            if start < free:
                continue
            run = heads[number].longest(text, start)
            end = bodies[number].longest(text, run) if run >= 0 else -1
            if end < 0:
                continue
            free = end
            if end - run >= rule.min_run:
                row = int(np.searchsorted(offsets, start, "right")) - 1
                found.setdefault(row, []).append((start, number, end))
    out: list[list[dict]] = [[] for _ in range(n)]
    for row, spans in found.items():
        # byte offsets to code points: continuation bytes do not count
        begins = np.concatenate([[0], np.cumsum(flat[offsets[row]:offsets[row + 1]] & 0xC0 != 0x80)])
        out[row] = [{"kind": rules[number].kind, "start": int(begins[start - offsets[row]]),
                     "end": int(begins[end - offsets[row]])} for start, number, end in sorted(spans)]
    return out


def secret_spans(text: Column, rules: tuple[SecretRule, ...] = RULES) -> Column:
    """Secrets in ``text``: array of (kind, start, end), ordered by start and then by rule.

    Offsets count code points and the end is exclusive.  A null or empty text
    has no spans.  Any length is scanned whole.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: pa.Array) -> pa.Array:
        data, offsets = flat_utf8(texts)
        spans: list[list[dict]] = []
        for i, j in slices(offsets, _BYTES_AT_ONCE):
            spans += _spans(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i], rules)
        return pa.array(spans, kind)

    return scan(text)
