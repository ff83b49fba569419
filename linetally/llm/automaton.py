"""Deterministic automata for sets of byte patterns.

``compile_patterns`` turns regular expressions into one minimal automaton,
held as a transition array, that follows all of them at once.  Supported are
literals, ``\\xHH`` and ``\\`` escapes, character classes, groups, ``|``,
``?``, ``*``, ``+`` and ``{m}``, ``{m,}``, ``{m,n}``, over ASCII.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np

# Divides texts in a flat buffer; never part of UTF-8.
SEPARATOR = 0xFF
_LANE = 512


def _parse(pattern: str, ignore_case: bool):
    """Syntax tree: a set of bytes, or ("cat" | "alt", [trees]), or ("rep", tree, least, most)."""
    at = 0

    def char() -> int:
        nonlocal at
        c = pattern[at]
        at += 1
        if c != "\\":
            return ord(c)
        c = pattern[at]
        at += 1
        if c == "x":
            at += 2
            return int(pattern[at - 2:at], 16)
        return ord(c)

    def cased(chars: set[int]) -> frozenset[int]:
        if ignore_case:
            chars = chars | {ord(f(chr(c))) for c in chars for f in (str.lower, str.upper)}
        return frozenset(chars)

    def one():
        nonlocal at
        if pattern[at] == "(":
            at += 1
            tree = choice()
            at += 1
            return tree
        if pattern[at] != "[":
            return cased({char()})
        at += 1
        chars: set[int] = set()
        while pattern[at] != "]":
            low = high = char()
            if pattern[at] == "-" and pattern[at + 1] != "]":
                at += 1
                high = char()
            chars |= set(range(low, high + 1))
        at += 1
        return cased(chars)

    def repeated():
        nonlocal at
        tree = one()
        while at < len(pattern) and pattern[at] in "?*+{":
            c = pattern[at]
            at += 1
            if c == "{":
                bounds = pattern[at:pattern.index("}", at)]
                at += len(bounds) + 1
                least, comma, most = bounds.partition(",")
                tree = ("rep", tree, int(least), int(most) if most else None if comma else int(least))
            else:
                tree = ("rep", tree, int(c == "+"), 1 if c == "?" else None)
        return tree

    def choice():
        nonlocal at
        options = [[]]
        while at < len(pattern) and pattern[at] != ")":
            if pattern[at] == "|":
                at += 1
                options.append([])
            else:
                options[-1].append(repeated())
        return ("alt", [("cat", parts) for parts in options])

    return choice()


def _backwards(tree):
    """The tree of the reversed language."""
    if isinstance(tree, frozenset):
        return tree
    if tree[0] == "rep":
        return ("rep", _backwards(tree[1]), *tree[2:])
    parts = [_backwards(part) for part in tree[1]]
    return (tree[0], parts[::-1] if tree[0] == "cat" else parts)


@dataclass(frozen=True)
class Automaton:
    """State 0 is the start.  ``table[state * n_classes + classes[byte]]`` is the next state and
    bit r of ``accepts[state]`` says that a match of pattern r ends here.  ``dead`` is the state
    without a way on, or -1."""

    table: np.ndarray
    classes: np.ndarray
    accepts: np.ndarray
    dead: int

    @property
    def n_classes(self) -> int:
        return len(self.table) // len(self.accepts)

    def longest(self, data: bytes, start: int) -> int:
        """End of the longest match that begins at ``start``, or -1."""
        state, end, n = 0, start if self.accepts[0] else -1, self.n_classes
        for at in range(start, len(data)):
            state = self.table[state * n + self.classes[data[at]]]
            if state == self.dead:
                break
            if self.accepts[state]:
                end = at + 1
        return end

    def states(self, data: np.ndarray) -> np.ndarray:
        """The state after each byte of ``data``.

        The bytes are cut into lanes that advance together, each from the
        start state.  Lanes that should have begun in another state are run
        again until their states agree with the first run, which a pattern
        set mostly reaches within a few bytes.
        """
        n, lanes = self.n_classes, max(1, -(-len(data) // _LANE))
        grid = np.full(lanes * _LANE, self.classes[SEPARATOR], np.intp)
        grid[:len(data)] = self.classes[data]
        grid = np.ascontiguousarray(grid.reshape(lanes, _LANE).T)
        out = np.empty((_LANE, lanes), np.int32)
        state = np.zeros(lanes, np.intp)
        for step in range(_LANE):
            state = self.table.take(state * n + grid[step])
            out[step] = state
        entry = np.concatenate([[0], out[-1, :-1]])
        lane = np.flatnonzero(entry)
        state = entry[lane]
        while lane.size:
            for step in range(_LANE):
                state = self.table[state * n + grid[step, lane]]
                wrong = state != out[step, lane]
                lane, state = lane[wrong], state[wrong]
                if not lane.size:
                    break
                out[step, lane] = state
            state = state[lane < lanes - 1]
            lane = lane[lane < lanes - 1] + 1
        return out.T.reshape(-1)[:len(data)]


def compile_patterns(patterns: list[tuple[str, bool]], anywhere: bool = False,
                     backwards: bool = False) -> Automaton:
    """Minimal automaton of (pattern, ignore_case) pairs.

    ``anywhere`` lets a match begin at any byte rather than only at the first;
    ``backwards`` reads the text from its end.
    """
    moves: list[list[tuple[frozenset[int], int]]] = []
    free: list[list[int]] = []

    def state() -> int:
        moves.append([])
        free.append([])
        return len(moves) - 1

    def build(tree, start: int) -> int:
        if isinstance(tree, frozenset):
            end = state()
            moves[start].append((tree, end))
            return end
        if tree[0] == "cat":
            for part in tree[1]:
                start = build(part, start)
            return start
        if tree[0] == "alt":
            end = state()
            for part in tree[1]:
                first = state()
                free[start].append(first)
                free[build(part, first)].append(end)
            return end
        _, part, least, most = tree
        for _ in range(least):
            start = build(part, start)
        if most is None:
            loop = state()
            free[start].append(loop)
            free[build(part, loop)].append(loop)
            return loop
        end = state()
        free[start].append(end)
        for _ in range(most - least):
            start = build(part, start)
            free[start].append(end)
        return end

    root = state()
    accepting = {}
    for number, (pattern, ignore_case) in enumerate(patterns):
        tree = _parse(pattern, ignore_case)
        first = state()
        free[root].append(first)
        accepting[build(_backwards(tree) if backwards else tree, first)] = 1 << number

    def closed(states) -> frozenset[int]:
        seen, todo = set(states), list(states)
        while todo:
            for to in free[todo.pop()]:
                if to not in seen:
                    seen.add(to)
                    todo.append(to)
        return frozenset(s for s in seen if moves[s] or s in accepting)

    # bytes that no pattern tells apart share a class; the separator has its own
    sets = list({chars for row in moves for chars, _ in row})
    kinds = defaultdict(list)
    for byte in range(256):
        kinds[byte == SEPARATOR, tuple(byte in chars for chars in sets)].append(byte)
    classes = np.zeros(256, np.int32)
    for number, members in enumerate(kinds.values()):
        classes[members] = number
    samples = [members[0] for members in kinds.values()]

    # subset construction
    start = closed([root])
    numbers, order, rows = {start: 0}, [start], []
    while len(rows) < len(order):
        current, row = order[len(rows)], []
        for byte in samples:
            to = closed({end for s in current for chars, end in moves[s] if byte in chars})
            if anywhere:
                to = start if byte == SEPARATOR else to | start
            if to not in numbers:
                numbers[to] = len(order)
                order.append(to)
            row.append(numbers[to])
        rows.append(row)
    table = np.array(rows)
    accepts = np.array([sum(bit for s, bit in accepting.items() if s in states) for states in order])

    # minimisation: split blocks of states until equal blocks move to equal blocks
    _, block = np.unique(accepts, return_inverse=True)
    while True:
        _, finer = np.unique(np.column_stack([block, block[table]]), axis=0, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == block.max():
            break
        block = finer
    _, first, block = np.unique(block, return_index=True, return_inverse=True)
    # number the blocks by their first state, so that the start stays 0
    rank = np.argsort(np.argsort(first))
    block, first = rank[block.reshape(-1)], np.sort(first)
    table, accepts = block[table[first]], accepts[first]
    dead = [s for s in range(len(table)) if not accepts[s] and (table[s] == s).all()]
    return Automaton(table.astype(np.intp).reshape(-1), classes, accepts, dead[0] if dead else -1)
