"""Secrets in texts, found by one deterministic automaton for all rules.

The rules' regular expressions become one automaton over bytes by subset
construction, which is then minimised. Its transitions are arrays indexed by
byte class, so a text is scanned for all rules in one pass. The automaton tells
where matches end; each rule's reversed automaton runs back from an end to its
start.

Spans are those of a leftmost, non-overlapping search with each rule by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate
from operator import getitem, itemgetter
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodian.llm.text import slices


@dataclass(frozen=True)
class Rule:
    """A kind of secret. A match counts if at least ``least`` characters follow what ``lead`` matches in it."""

    kind: str
    pattern: str
    least: int = 0
    lead: str = ""
    any_case: bool = False


ASSIGN = Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              6, r"""[^:=]*[:=]\x20*["']?""", True)
ACCESS = Rule("access", "AKIA[A-Z0-9]+", 20)
HEX = Rule("hex", "[0-9a-f]{8,}", 24)
BASE_RULES = (ASSIGN, ACCESS, HEX)
MORE_RULES = (
    Rule("github", "gh[pousr]_[A-Za-z0-9]+", 40),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]+", 20),
    Rule("private_key", "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
)


class Network:
    """Nondeterministic automaton over bytes: free moves, and moves on a set of bytes."""

    def __init__(self) -> None:
        self.free: list[list[int]] = []
        self.moves: list[list[tuple[frozenset[int], int]]] = []

    def state(self) -> int:
        self.free.append([])
        self.moves.append([])
        return len(self.free) - 1

    def add(self, parsed: Iterable, start: int, any_case: bool) -> int:
        """Append a parsed expression after ``start``; returns its last state."""
        for kind, value in parsed:
            name = str(kind)
            if name in ("LITERAL", "IN"):
                end = self.state()
                self.moves[start].append((_bytes([(kind, value)] if name == "LITERAL" else value, any_case), end))
            elif name == "SUBPATTERN":
                end = self.add(value[3], start, any_case)
            elif name == "BRANCH":
                end = self.state()
                for option in value[1]:
                    self.free[self.add(option, start, any_case)].append(end)
            elif name == "MAX_REPEAT":
                low, high, body = value
                end = start
                for _ in range(low):
                    end = self.add(body, end, any_case)
                if high == regex_parser.MAXREPEAT:
                    loop = self.state()
                    self.free[end].append(loop)
                    self.free[self.add(body, loop, any_case)].append(loop)
                    end = loop
                else:
                    last = self.state()
                    for _ in range(high - low):
                        self.free[end].append(last)
                        end = self.add(body, end, any_case)
                    self.free[end].append(last)
                    end = last
            else:
                raise ValueError(f"rules cannot use {name}")
            start = end
        return start

    def reversed(self) -> Network:
        back = Network()
        for _ in self.free:
            back.state()
        for here, targets in enumerate(self.free):
            for there in targets:
                back.free[there].append(here)
        for here, moves in enumerate(self.moves):
            for held, there in moves:
                back.moves[there].append((held, here))
        return back

    def closure(self, states: Iterable[int]) -> frozenset[int]:
        found = list(states)
        seen = set(found)
        while found:
            for there in self.free[found.pop()]:
                if there not in seen:
                    seen.add(there)
                    found.append(there)
        return frozenset(seen)


def _bytes(parsed: Iterable, any_case: bool) -> frozenset[int]:
    held = set()
    for kind, value in parsed:
        held |= set(range(value[0], value[1] + 1)) if str(kind) == "RANGE" else {value}
    if any_case:
        held |= {ord(f(chr(b))) for b in held if chr(b).isalpha() for f in (str.lower, str.upper)}
    if max(held) > 0x7F:
        raise ValueError("rules are limited to ASCII")
    return frozenset(held)


@dataclass
class Automaton:
    """Minimal deterministic automaton. ``classes`` maps bytes to columns of ``table``; state 0 is first."""

    classes: bytes
    table: np.ndarray
    accepts: list[frozenset[int]]


def determine(net: Network, starts: Iterable[int], ends: dict[int, int]) -> Automaton:
    """Subset construction and minimisation. ``ends`` maps final states to what they accept."""
    sets = list({held for moves in net.moves for held, _ in moves})
    columns: dict[tuple[bool, ...], int] = {}
    classes = bytes(columns.setdefault(tuple(b in s for s in sets), len(columns)) for b in range(256))
    sample = [classes.index(c) for c in range(len(columns))]
    first = net.closure(starts)
    numbers, todo, table = {first: 0}, [first], []
    for here in todo:
        row = []
        for byte in sample:
            there = net.closure(t for s in here for held, t in net.moves[s] if byte in held)
            if there not in numbers:
                numbers[there] = len(todo)
                todo.append(there)
            row.append(numbers[there])
        table.append(row)
    accepts = [frozenset(ends[s] for s in states if s in ends) for states in todo]
    moves = np.array(table)
    # States are equal until an accepted rule or a move tells them apart.
    kinds = {a: i for i, a in enumerate(dict.fromkeys(accepts))}
    group = np.array([kinds[a] for a in accepts])
    while True:
        _, member, finer = np.unique(np.column_stack([group, group[moves]]), axis=0, return_index=True, return_inverse=True)
        finer = finer.ravel()
        if len(member) == group.max() + 1:
            break
        group = finer
    order = np.argsort(np.where(np.arange(len(member)) == finer[0], -1, member))
    place = np.empty(len(order), int)
    place[order] = np.arange(len(order))
    return Automaton(classes, place[finer[moves[member[order]]]], [accepts[i] for i in member[order]])


class Scanner:
    """All rules as one forward automaton, and one backward automaton for each rule."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        net, starts, ends, self.backward = Network(), [], {}, []
        anywhere = net.state()
        net.moves[anywhere].append((frozenset(range(256)), anywhere))
        for i, rule in enumerate(rules):
            parsed = regex_parser.parse(rule.pattern)
            start = net.state()
            net.free[anywhere].append(start)
            ends[net.add(parsed, start, rule.any_case)] = i
            alone = Network()
            begin = alone.state()
            end = alone.add(parsed, begin, rule.any_case)
            self.backward.append(determine(alone.reversed(), [end], {begin: i}))
        self.forward = determine(net, [anywhere], ends)
        self.leads = [re.compile(rule.lead.encode()) for rule in rules]

    def prepare(self) -> None:
        """Link each state's row to the rows it leads to; the last entry numbers what the state accepts."""
        self.kinds = list(dict.fromkeys([frozenset(), *self.forward.accepts]))
        states = [[] for _ in self.forward.table]
        for state, row, accepted in zip(states, self.forward.table.tolist(), self.forward.accepts):
            state += [states[i] for i in row] + [self.kinds.index(accepted)]
        self.states = states

    def ends(self, data: bytes) -> list[tuple[int, int]]:
        """(rule, end) of every longest match, in one pass over the bytes."""
        steps = accumulate(data.translate(self.forward.classes), getitem, initial=self.states[0])
        marks = np.frombuffer(bytes(map(itemgetter(-1), steps)), np.uint8)
        some = np.flatnonzero(marks)
        found = []
        for i in range(len(self.rules)):
            own = some[np.array([i in k for k in self.kinds])[marks[some]]]
            found += [(i, end) for end in own[np.append(own[1:] != own[:-1] + 1, True)[:len(own)]].tolist()]
        return found

    def start(self, rule: int, data: bytes, end: int, least: int) -> int | None:
        """The first place from ``least`` on from where ``rule`` matches up to ``end``."""
        back, state, found = self.backward[rule], 0, None
        for at in range(end - 1, least - 1, -1):
            state = back.table[state, back.classes[data[at]]]
            if back.accepts[state]:
                found = at
            elif (back.table[state] == state).all():
                break
        return found

    def spans(self, data: bytes, breaks: list[int]) -> list[tuple[int, int, int]]:
        """(start, rule, end) of all secrets. ``breaks`` are the places where texts begin."""
        done, found = [0] * len(self.rules), []
        begins = np.array(breaks)
        for rule, end in self.ends(data):
            floor = max(done[rule], int(begins[np.searchsorted(begins, end - 1, side="right") - 1]))
            start = self.start(rule, data, end, floor)
            if start is None:
                continue
            done[rule] = end
            lead = self.leads[rule].match(data, start, end)
            if end - lead.end() >= self.rules[rule].least:
                found.append((start, rule, end))
        return sorted(found)


SPAN_TYPE = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]


def scan(scanner: Scanner) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner.prepare()
        names = [rule.kind for rule in scanner.rules]
        for rows, data, offsets in slices(batches):
            # A line feed between texts ends every match.
            begins = offsets[:-1] + np.arange(len(offsets) - 1)
            joined = np.insert(data, offsets[1:], 0x0A)
            found = np.array(scanner.spans(joined.tobytes(), begins.tolist()), np.int64).reshape(-1, 3)
            text = np.searchsorted(begins, found[:, 0], side="right") - 1
            characters = np.concatenate([[0], np.cumsum((joined & 0xC0) != 0x80)])
            start, end = (characters[found[:, i]] - characters[begins[text]] for i in (0, 2))
            spans = pa.StructArray.from_arrays(
                [pa.array([names[i] for i in found[:, 1].tolist()], pa.string()), pa.array(start, pa.int64()),
                 pa.array(end, pa.int64())], fields=[pa.field(*f) for f in SPAN_TYPE])
            places = pa.array(np.searchsorted(text, np.arange(len(offsets))), pa.int32())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.ListArray.from_arrays(places, spans)],
                                             names=["doc_id", "spans"])
    return run


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, start, end in code points) of every text, by start and order of ``rules``.

    A null or empty text has no spans. Repeated rows give repeated results.
    Other columns are not used.
    """
    return (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
            .mapInArrow(scan(Scanner(rules)), "doc_id long, spans array<struct<kind:string,start:long,end:long>>"))
