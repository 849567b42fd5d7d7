"""Repair the turn order of conversations with the fewest and cheapest edits.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Its turns are a path through a lattice:
one layer for each turn read so far, and in each layer one node for what the
path ended with.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from tempfile import SpooledTemporaryFile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mlworks.session import ship_package

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE_COST, INSERT_COST, RENAME_COST, TRUNCATED_COST = 3, 2, 2, 1

#: A path has ended with nothing, a system, a user or an assistant turn; where each role's initial leads from there.
NEXT = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
COMPLETE = (0, 3)
ROLES = ("user", "user", "assistant", "user")  # the role that an edit gives the turn after each node

HELD_BYTES = 16 << 20


class Turn(NamedTuple):
    """What the price of keeping a turn depends on."""

    initial: str
    spoilt: bool  # blank or repeated, so it has to go
    truncated: bool


class Layer(NamedTuple):
    """Least cost from each node of a layer to the end, above ``base``, and how a cheapest path leaves the layer."""

    prices: tuple[int, ...]
    base: int
    edits: tuple[str, ...]
    leads_to: tuple[int, ...]


def _arcs(turn: Turn | None, node: int) -> list[tuple[str, int, int, bool]]:
    """Edits possible at a node in ASCII order: ``(initial, cost, next node, whether the turn is used up)``."""
    other = NEXT[node][ROLES[node][0]]
    arcs = [("I", INSERT_COST, other, False)]
    if turn is not None:
        arcs.insert(0, ("D", DELETE_COST, node, True))
        if not turn.spoilt:
            more = TRUNCATED_COST * turn.truncated
            if turn.initial in NEXT[node]:
                arcs.append(("K", more, NEXT[node][turn.initial], True))
            arcs.append(("R", RENAME_COST + more, other, True))
    elif node in COMPLETE:
        arcs.append(("", 0, node, True))
    return arcs


@lru_cache(maxsize=1 << 16)
def layer(turn: Turn | None, after: tuple[int, ...]) -> Layer:
    """Settle the prices of a layer's nodes by auction, given those of the next layer.

    A path starts at each node in turn. While its last node is priced below
    its cheapest way on, the node's price rises to that and the path
    contracts; else the path extends along that way. It is complete once it
    reaches the next layer, whose prices are final, and then its first node's
    price is too. An arc is tight if it costs just what its ends' prices
    differ by: the tight arcs are those of all cheapest paths, and the first
    in ASCII order is followed. ``turn`` is None after the last turn. Layers
    recur, since only few differences between prices do.
    """
    arcs = [_arcs(turn, node) for node in range(len(NEXT))]
    prices = [0] * len(NEXT)

    def through(arc: tuple[str, int, int, bool]) -> int:
        return arc[1] + (after if arc[3] else prices)[arc[2]]

    for start in range(len(NEXT)):
        path = [start]
        while True:
            way = min(arcs[path[-1]], key=through)
            if prices[path[-1]] < through(way):
                prices[path[-1]] = through(way)
                if len(path) > 1:
                    path.pop()
            elif way[3]:
                break
            else:
                path.append(way[2])
    edits, leads_to = [], []
    for start in range(len(NEXT)):
        node, letters, used = start, "", False
        while not used:
            letter, _, ahead, used = next(arc for arc in arcs[node] if prices[node] == through(arc))
            node, letters = ahead, letters + letter
        edits.append(letters)
        leads_to.append(node)
    base = min(prices)
    return Layer(tuple(p - base for p in prices), base, tuple(edits), tuple(leads_to))


def cheapest_edits(turns: list[Turn]) -> tuple[int, Iterator[str]]:
    """Least cost, and the edits up to each turn and after the last; of equally cheap ones the least in ASCII order."""
    layers = [layer(None, (0,) * len(NEXT))]
    for turn in reversed(turns):
        layers.append(layer(turn, layers[-1].prices))
    cost = sum(known.base for known in layers) + layers[-1].prices[0]

    def edits() -> Iterator[str]:
        node = 0
        for known in reversed(layers):
            yield known.edits[node]
            node = known.leads_to[node]

    return cost, edits()


class Conversation:
    """The turns of one conversation, of which only the texts take much room; many of them go to the task's disk."""

    def __init__(self, conv_id: object):
        self.conv_id = conv_id
        self.turns: list[Turn] = []
        self.gaps = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self._last: int | None = None
        self._sizes = array("q")
        self._texts = SpooledTemporaryFile(HELD_BYTES)

    def add(self, number: int | None, role: str, text: str, fault: str) -> None:
        """Take the next turn in order of ``number``, nulls first."""
        if number is not None:
            if self._last is not None and number != self._last:
                self.gaps += number - self._last - 1
            self._last = number
        if self.turns and self.turns[-1].initial + role[:1] not in ("su", "ua", "au"):
            self.illegal += 1
        self.blank += fault == "blank"
        self.duplicate += fault == "duplicate"
        self.truncated += fault == "truncated"
        self.turns.append(_turn(role[:1], fault in ("blank", "duplicate"), fault == "truncated"))
        for value in (role.encode(), text.encode()):
            self._sizes.append(len(value))
            self._texts.write(value)

    def repaired(self, edits: Iterator[str]) -> Iterator[tuple[str, str, bytes]]:
        """``(edit, role, text)`` of all edits, deletions included; can be read once."""
        self._texts.seek(0)
        node = 0
        for place, letters in enumerate(edits):
            for letter in letters:
                role, text = ROLES[node], b""
                if letter != "I":
                    old = self._texts.read(self._sizes[2 * place]).decode()
                    text = self._texts.read(self._sizes[2 * place + 1])
                    role = role if letter == "R" else old
                yield letter, role, text
                if letter != "D":
                    node = NEXT[node][role[0]]
        self._texts.close()


@lru_cache(maxsize=None)
def _turn(initial: str, spoilt: bool, truncated: bool) -> Turn:
    return Turn(initial if initial in ("s", "u", "a") else "", spoilt, truncated)


def _with_faults(turns: DataFrame) -> DataFrame:
    """Name each turn's first fault: blank, duplicate (role and text seen earlier) or truncated."""
    role, text = (F.coalesce(F.col(name), F.lit(" ")) for name in ("role", "text"))
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    end = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    fault = (F.when(end == "", "blank").when(F.col("seen") > 1, "duplicate")
             .when(~end.isin(".", "!", "?"), "truncated").otherwise("none"))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
            .withColumn("seen", seen).withColumn("fault", fault))


def _by_conversation(turns: DataFrame, emit: Callable[[Conversation], Iterator[tuple]], columns: str,
                     known: DataFrame | None = None) -> DataFrame:
    """Read the turns of every conversation in order, then write what ``emit`` makes of it."""
    ship_package(turns.sparkSession)
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, {columns}"
    names = [column.split()[0] for column in schema.split(", ")]
    rows = _with_faults(turns)
    if known is not None:
        rows = rows.unionByName(known.select("conv_id").distinct(), allowMissingColumns=True)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[Conversation]:
        current: Conversation | None = None
        for batch in batches:
            values = (batch.column(name).to_pylist() for name in ("conv_id", "turn", "role", "text", "fault"))
            for conv_id, number, role, text, fault in zip(*values):
                if current is None or conv_id != current.conv_id:
                    if current is not None:
                        yield current
                    current = Conversation(conv_id)
                if fault is not None:
                    current.add(number, role, text, fault)
        if current is not None:
            yield current

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        size = 0
        for conversation in conversations(batches):
            for row in emit(conversation):
                out.append((conversation.conv_id, *row))
                size += 1000 + sum(len(value) for value in row if isinstance(value, str))
                if size > HELD_BYTES:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)
                    out, size = [], 0
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names)

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", "seen")
            .mapInArrow(run, schema))


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every turn of the repaired conversations: ``(conv_id, place, edit, role, text)``, ``place`` from 0.

    ``edit`` is K for a turn that was kept, R for one that got another role
    and I for one that was inserted. See :func:`repair_reports` for the rules.
    """
    def emit(conversation: Conversation) -> Iterator[tuple]:
        place = 0
        for edit, role, text in conversation.repaired(cheapest_edits(conversation.turns)[1]):
            if edit != "D":
                yield place, edit, role, text.decode()
                place += 1

    return _by_conversation(turns, emit, "place long, edit string, role string, text string")


def repair_reports(turns: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """Faults of every conversation, the cheapest edits that repair it, and a digest of the result.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns
    are ignored. Turns are read by number, nulls first, then by role and text;
    a null role or text is read as one space, and a null ``conv_id`` is a
    conversation of its own. Every ``conv_id`` of ``known`` gets a row too,
    with zeros and the digest of the empty text if it has no turns.

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and
    ``truncated`` count turns by their first fault, and ``illegal``
    neighbouring roles that may not follow each other. Keeping a turn is free,
    another role or an inserted empty turn costs 2, deletion 3; blank and
    repeated turns have to go, and a truncated one that stays costs 1.
    ``audit`` spells the edits: D, I, K and R for a changed role.
    ``repaired_sha256`` is over the lines ``role:text``.

    That digest needs a conversation's texts in order, so one task reads them
    all, however long it is. It holds a few bytes a turn; texts beyond 16 MB
    wait on its disk.
    """
    def emit(conversation: Conversation) -> Iterator[tuple]:
        cost, edits = cheapest_edits(conversation.turns)
        letters, digest, between = [], sha256(), b""
        for edit, role, text in conversation.repaired(edits):
            letters.append(edit)
            if edit != "D":
                digest.update(b"%s%s:%s" % (between, role.encode(), text))
                between = b"\n"
        yield (conversation.gaps, conversation.blank, conversation.duplicate, conversation.truncated,
               conversation.illegal, cost, "".join(letters), digest.hexdigest())

    return _by_conversation(turns, emit, "gaps long, blank long, duplicate long, truncated long, illegal long, "
                                         "cost long, audit string, repaired_sha256 string", known)
