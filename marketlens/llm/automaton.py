"""One deterministic automaton for many regular expressions, which finds the matches of all in one pass over bytes.

Every expression becomes a small non-deterministic automaton.  Subset
construction runs all of them together; for each expression a combined state
keeps the attempts that are under way, oldest first, so that matches are the
leftmost and longest and do not overlap, as those of a regular-expression
search.  States that behave alike are then merged.  The result is one array of
transitions over classes of bytes.  Where a match begins is read backwards from
its end, which costs no more than the match is long.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace

import numpy as np

BEGIN, END = 0, 1
BYTES = range(256)


@dataclass
class Expression:
    """A non-deterministic automaton: ``moves`` read one byte of a set, ``jumps`` read none."""

    moves: list[tuple[int, frozenset[int], int]] = field(default_factory=list)
    jumps: list[tuple[int, int]] = field(default_factory=list)
    size: int = 2

    def state(self) -> int:
        self.size += 1
        return self.size - 1


class Parser:
    """Reads literals, ``\\x20`` and other escapes, classes, groups, ``|`` and the repetitions ``? * + {n} {n,}``."""

    def __init__(self, pattern: str, any_case: bool):
        self._rest = list(reversed(pattern))
        self._any_case = any_case
        self.expression = Expression()
        self._choice(BEGIN, END)
        if self._rest:
            raise ValueError(f"Unexpected {self._rest[-1]!r} in {pattern!r}")

    def _peek(self) -> str:
        return self._rest[-1] if self._rest else ""

    def _choice(self, begin: int, end: int) -> None:
        while True:
            at = begin
            while self._peek() not in ("", "|", ")"):
                at = self._repeated(at)
            self.expression.jumps.append((at, end))
            if self._peek() != "|":
                return
            self._rest.pop()

    def _repeated(self, begin: int) -> int:
        """Read one part and its repetition, starting from ``begin``; returns the state after it."""
        held = self._rest.copy()
        first = self.expression.state()
        self.expression.jumps.append((begin, first))
        last = self._part(first)
        sign = self._rest.pop() if self._peek() in ("?", "*", "+", "{") else ""
        if sign == "{":
            count = ""
            while (char := self._rest.pop()) != "}":
                count += char
            least, comma, most = count.partition(",")
            if most:
                raise ValueError("Repetitions with an upper bound are not supported")
            after = self._rest
            for _ in range(int(least) - 1):
                # The part is read again for each copy.
                self._rest = held.copy()
                first = last
                last = self._part(first)
            self._rest = after
            sign = "+" if comma else ""
        end = self.expression.state()
        self.expression.jumps.append((last, end))
        if sign in ("*", "?"):
            self.expression.jumps.append((first, end))
        if sign in ("*", "+"):
            self.expression.jumps.append((last, first))
        return end

    def _part(self, begin: int) -> int:
        end = self.expression.state()
        char = self._rest.pop()
        if char == "(":
            self._choice(begin, end)
            self._rest.pop()
            return end
        codes = self._class() if char == "[" else {self._code(char)}
        if self._any_case:
            codes = {ord(other) for code in codes for other in (chr(code).lower(), chr(code).upper())}
        self.expression.moves.append((begin, frozenset(codes), end))
        return end

    def _code(self, char: str) -> int:
        if char == "\\":
            char = self._rest.pop()
            if char == "x":
                return int(self._rest.pop() + self._rest.pop(), 16)
        return ord(char)

    def _class(self) -> set[int]:
        codes = set()
        while (char := self._rest.pop()) != "]":
            low = self._code(char)
            if self._peek() == "-" and self._rest[-2] != "]":
                self._rest.pop()
                codes |= set(range(low, self._code(self._rest.pop()) + 1))
            else:
                codes.add(low)
        return codes


class Walk:
    """Sets of an expression's states and the moves between them, forwards or backwards, each worked out once."""

    def __init__(self, expression: Expression, backwards: bool = False):
        turn = (lambda a, b: (b, a)) if backwards else (lambda a, b: (a, b))
        self._jumps: dict[int, list[int]] = {}
        for edge in expression.jumps:
            a, b = turn(*edge)
            self._jumps.setdefault(a, []).append(b)
        self._moves: dict[int, list[tuple[frozenset[int], int]]] = {}
        for a, codes, b in expression.moves:
            a, b = turn(a, b)
            self._moves.setdefault(a, []).append((codes, b))
        self._known: dict[tuple[frozenset[int], int], frozenset[int]] = {}
        self.first = self._spread([END if backwards else BEGIN])

    def _spread(self, states: Sequence[int]) -> frozenset[int]:
        reached, open_ = set(states), list(states)
        while open_:
            for state in self._jumps.get(open_.pop(), ()):
                if state not in reached:
                    reached.add(state)
                    open_.append(state)
        return frozenset(reached)

    def step(self, states: frozenset[int], byte: int) -> frozenset[int]:
        key = (states, byte)
        if key not in self._known:
            self._known[key] = self._spread([b for a in states for codes, b in self._moves.get(a, ()) if byte in codes])
        return self._known[key]


@dataclass(frozen=True)
class Attempts:
    """One expression's attempts to match, oldest first, and whether one of them has matched."""

    under_way: tuple[frozenset[int], ...] = ()
    matched: bool = False
    ended: bool = False


def _advance(walk: Walk, before: Attempts, byte: int) -> Attempts:
    """The attempts after one more byte; ``ended`` if a match ended in front of it."""
    tried = before.under_way if before.matched else (*before.under_way, walk.first)
    under_way, seen, matched = [], frozenset(), False
    for states in tried:
        left = walk.step(states, byte) - seen
        if left:
            under_way.append(left)
            seen |= left
        if END in left:
            # Later attempts would overlap.
            matched = True
            break
    if before.matched and not under_way:
        return replace(_advance(walk, Attempts(), byte), ended=True)
    if before.matched and not matched:
        raise ValueError("A match must go on matching with every byte that continues it")
    return Attempts(tuple(under_way), matched)


class Automaton:
    """The combined automaton of several expressions."""

    def __init__(self, patterns: Sequence[tuple[str, bool]]):
        """``patterns`` are regular expressions over ASCII, each with whether letters match in either case."""
        expressions = [Parser(*pattern).expression for pattern in patterns]
        sets = sorted({codes for expression in expressions for _, codes, _ in expression.moves}, key=sorted)
        kinds = {}
        classes = [kinds.setdefault(tuple(byte in codes for codes in sets), len(kinds)) for byte in BYTES]
        samples = [classes.index(number) for number in range(len(kinds))]
        walks = [Walk(expression) for expression in expressions]

        first = (Attempts(),) * len(walks)
        known, states, rows = {first: 0}, [first], []
        for state in states:
            row = []
            for byte in samples:
                after = tuple(_advance(walk, attempts, byte) for walk, attempts in zip(walks, state, strict=True))
                if after not in known:
                    known[after] = len(states)
                    states.append(after)
                row.append(known[after])
            rows.append(row)
        ended = [tuple(at for at, attempts in enumerate(state) if attempts.ended) for state in states]
        matched = [tuple(at for at, attempts in enumerate(state) if attempts.matched) for state in states]
        self._keep_different(np.array(rows), ended, matched)
        self._classes = bytes(classes)
        self._backwards = [Walk(expression, backwards=True) for expression in expressions]

    def _keep_different(self, table: np.ndarray, ended: list[tuple], matched: list[tuple]) -> None:
        """Merge states that no continuation tells apart, and number those that report matches last."""
        labels = {label: number for number, label in enumerate(sorted(set(zip(ended, matched, strict=True))))}
        group = np.array([labels[label] for label in zip(ended, matched, strict=True)])
        while True:
            _, finer = np.unique(np.column_stack([group, group[table]]), axis=0, return_inverse=True)
            finer = finer.reshape(-1)
            if finer.max() == group.max():
                break
            group = finer
        sample = np.unique(group, return_index=True)[1]
        order = sorted(range(len(sample)), key=lambda number: (bool(ended[sample[number]]), number != group[0]))
        place = np.argsort(order)
        # A state's number is where its row begins.
        width = table.shape[1]
        self.size = len(order)
        self._next = (place[group[table[sample[order]]]] * width).reshape(-1).tolist()
        self._first = int(place[group[0]]) * width
        self._ended = {at * width: ended[sample[number]] for at, number in enumerate(order) if ended[sample[number]]}
        self._matched = {at * width: matched[sample[number]] for at, number in enumerate(order)}
        self._reporting = min(self._ended, default=self.size * width)

    def ends(self, text: bytes) -> Iterator[tuple[int, int]]:
        """(expression, end) of every match, in the order of their ends."""
        state, table, reporting = self._first, self._next, self._reporting
        for at, symbol in enumerate(text.translate(self._classes)):
            state = table[state + symbol]
            if state >= reporting:
                for expression in self._ended[state]:
                    yield expression, at
        for expression in self._matched[state]:
            yield expression, len(text)

    def matches(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """(expression, begin, end) of every match: leftmost, longest, not overlapping others of its expression."""
        free = [0] * len(self._backwards)
        for expression, end in self.ends(text):
            walk = self._backwards[expression]
            states, begin = walk.first, end
            for at in range(end - 1, free[expression] - 1, -1):
                states = walk.step(states, text[at])
                if BEGIN in states:
                    begin = at
                if not states:
                    break
            free[expression] = end
            yield expression, begin, end
