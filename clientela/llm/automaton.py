"""Several regular expressions as one deterministic automaton over bytes.

Expressions are compiled by subset construction and minimised into a flat
transition array.  The combined automaton reads a text once, from its last
byte to its first, and reports every position where a match of any expression
begins; a second, anchored automaton per expression then follows one match to
its longest end.  Supported syntax: characters, classes, groups, alternatives
and repetition, all within ASCII.
"""

from __future__ import annotations

import re
from functools import lru_cache
from re import _parser

import numpy as np


class _Nfa:
    """States with empty moves and moves on a set of bytes."""

    def __init__(self) -> None:
        self.empty: list[list[int]] = []
        self.moves: list[list[tuple[frozenset, int]]] = []

    def state(self) -> int:
        self.empty.append([])
        self.moves.append([])
        return len(self.empty) - 1

    def closure(self, states) -> frozenset:
        seen, todo = set(states), list(states)
        while todo:
            for nxt in self.empty[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)


def _byte_set(op: str, value, fold: bool) -> frozenset:
    if op == "LITERAL":
        found = {value}
    elif op == "IN":
        found = set()
        for kind, item in value:
            if str(kind) == "LITERAL":
                found.add(item)
            elif str(kind) == "RANGE":
                found.update(range(item[0], item[1] + 1))
            else:
                raise ValueError(f"unsupported class item {kind}")
    else:
        raise ValueError(f"unsupported syntax {op}")
    if max(found) > 127:
        raise ValueError("only ASCII characters are supported")
    if fold:
        found |= {ord(c) for b in tuple(found) for c in (chr(b).lower(), chr(b).upper())}
    return frozenset(found)


def _extend(nfa: _Nfa, items, at: int, backwards: bool, fold: bool = False) -> int:
    """Add a parsed expression after state ``at`` and return the state it ends in."""
    for op, value in (reversed(list(items)) if backwards else items):
        op = str(op)
        if op == "SUBPATTERN":
            at = _extend(nfa, value[3], at, backwards, fold or bool(value[1] & re.IGNORECASE))
        elif op == "BRANCH":
            end = nfa.state()
            for option in value[1]:
                nfa.empty[_extend(nfa, option, at, backwards, fold)].append(end)
            at = end
        elif op == "MAX_REPEAT":
            least, most, inner = value
            for _ in range(least):
                at = _extend(nfa, inner, at, backwards, fold)
            if most == _parser.MAXREPEAT:
                loop = nfa.state()
                nfa.empty[at].append(loop)
                nfa.empty[_extend(nfa, inner, loop, backwards, fold)].append(loop)
                at = loop
            else:
                end = nfa.state()
                for _ in range(most - least):
                    nfa.empty[at].append(end)
                    at = _extend(nfa, inner, at, backwards, fold)
                nfa.empty[at].append(end)
                at = end
        else:
            end = nfa.state()
            nfa.moves[at].append((_byte_set(op, value, fold), end))
            at = end
    return at


def _minimise(table: np.ndarray, accepts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge states that no input tells apart; returns table, accepts and the new start."""
    group = np.unique(accepts, return_inverse=True)[1].reshape(-1)
    while True:
        told = np.column_stack([group, group[table]])
        _, first, finer = np.unique(told, axis=0, return_index=True, return_inverse=True)
        finer = finer.reshape(-1)
        if finer.max() == group.max():
            return finer[table[first]], accepts[first], int(finer[0])
        group = finer


class Automaton:
    """Transition array of the minimal automaton for numbered expressions.

    ``anywhere`` lets a match begin at every byte read, which a scan needs;
    otherwise matches begin at the first byte only.
    """

    def __init__(self, patterns: tuple[str, ...], backwards: bool, anywhere: bool) -> None:
        nfa = _Nfa()
        begin = nfa.state()
        ends = [_extend(nfa, _parser.parse(p), begin, backwards) for p in patterns]
        told = [[any(b in m for m in (s,)) for moves in nfa.moves for s, _ in moves]
                for b in range(256)]
        classes, kind = np.unique(np.array(told, bool), axis=0, return_inverse=True)
        kind = kind.reshape(-1)
        sample = [int(np.flatnonzero(kind == k)[0]) for k in range(len(classes))]
        start = nfa.closure([begin])
        number, rows, todo = {start: 0}, [], [start]
        for states in todo:
            row = []
            for byte in sample:
                reached = nfa.closure({t for s in states for m, t in nfa.moves[s] if byte in m})
                if anywhere:
                    reached |= start
                if reached not in number:
                    number[reached] = len(number)
                    todo.append(reached)
                row.append(number[reached])
            rows.append(row)
        accepts = np.array([sum(1 << k for k, e in enumerate(ends) if e in states)
                            for states in todo], np.int64)
        table, accepts, first = _minimise(np.array(rows)[:, kind], accepts)
        order = np.argsort(accepts > 0, kind="stable")
        place = np.argsort(order)
        #: Next state by ``state + byte``; states are multiples of 256, accepting ones last.
        self.table: list[int] = (place[table[order]] * 256).reshape(-1).tolist()
        self.start = int(place[first]) * 256
        self.accepting = int((accepts == 0).sum()) * 256
        self.accepts: list[int] = accepts[order].tolist()


@lru_cache(maxsize=8)
def compile_patterns(patterns: tuple[str, ...]) -> tuple[Automaton, list[Automaton]]:
    """The combined backward scanner and one anchored forward automaton per expression."""
    return (Automaton(patterns, backwards=True, anywhere=True),
            [Automaton((p,), backwards=False, anywhere=False) for p in patterns])


def match_starts(scanner: Automaton, data: bytes, patterns: int) -> list[list[int]]:
    """For each expression, the positions where a match begins, from last to first."""
    found: list[list[int]] = [[] for _ in range(patterns)]
    table, accepting, state = scanner.table, scanner.accepting, scanner.start
    for back, byte in enumerate(data[::-1], 1):
        state = table[state + byte]
        if state >= accepting:
            kinds, at = scanner.accepts[state >> 8], len(data) - back
            for k in range(patterns):
                if kinds >> k & 1:
                    found[k].append(at)
    return found


def longest_end(anchored: Automaton, data: bytes, start: int) -> int:
    """End of the longest match that begins at ``start``; ``start`` itself if there is none."""
    table, accepting, state, end = anchored.table, anchored.accepting, anchored.start, start
    dead = _dead_state(anchored)
    for at in range(start, len(data)):
        state = table[state + data[at]]
        if state == dead:
            break
        if state >= accepting:
            end = at + 1
    return end


def _dead_state(anchored: Automaton) -> int:
    """The state that no byte leaves: bytes over 127 always lead there."""
    return anchored.table[anchored.start + 255]
