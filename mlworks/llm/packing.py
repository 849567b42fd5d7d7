"""Pack documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mlworks.llm.batches import text_bytes
from mlworks.llm.scratch import SavedTable
from mlworks.llm.tokens import END_ID, encoder, end_mark, tokenizer_definition
from mlworks.session import ship_package, table_path

SEQUENCE_LENGTH = 4096
ID_BYTES = 4
BATCH_BYTES = 1 << 22  # of ids that a task passes on at a time
RANGE_TOKENS = 1 << 23  # packed among themselves where the order of documents counts

#: Sequences filled alike: how many, and (length, pieces of that length in each).
Fill = tuple[int, list[tuple[int, int]]]


class _Stock:
    """Pieces still to pack, counted by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n}
        self.lengths = sorted(self.counts)

    def take(self, length: int, n: int) -> None:
        self.counts[length] -= n
        if not self.counts[length]:
            del self.counts[length]
            self.lengths.pop(bisect_left(self.lengths, length))

    def largest(self, room: int, used: tuple[int, ...] = ()) -> int:
        """The longest piece of at most ``room``, when ``used`` pieces are spoken for; 0 if none."""
        at = bisect_right(self.lengths, room) - 1
        while at >= 0 and self.counts[self.lengths[at]] <= used.count(self.lengths[at]):
            at -= 1
        return self.lengths[at] if at >= 0 else 0

    def smallest(self, n: int, used: int) -> int:
        """Total length of the ``n`` shortest pieces besides one of length ``used``; too long if there are fewer."""
        total = 0
        for length in self.lengths:
            here = min(n, self.counts[length] - (length == used))
            total, n = total + here * length, n - here
            if not n:
                return total
        return 1 << 60


def _dominating(stock: _Stock, longest: int, room: int) -> tuple[int, ...] | None:
    """Companions that fill a sequence with ``longest`` at least as well as any others could.

    A set dominates another if the other's pieces can be grouped so that each
    group is no longer than a piece of the set. The cases checked are no
    companion, one and two.
    """
    first = stock.largest(room, (longest,))
    if not first:
        return ()
    if first == room or stock.smallest(2, longest) > room:
        return (first,)
    second = stock.largest(room - first, (longest, first))
    if second and stock.smallest(3, longest) > room and stock.largest(room // 2, (longest,)) <= second:
        return first, second
    return None


def reduce_by_dominance(counts: dict[int, int], capacity: int) -> tuple[list[Fill], dict[int, int]]:
    """Fix sequences that some optimal packing contains; return them and the pieces left."""
    stock, fixed = _Stock(counts), []
    changed = True
    while changed:
        changed = False
        for longest in reversed(stock.lengths.copy()):
            while longest in stock.counts:
                companions = _dominating(stock, longest, capacity - longest)
                if companions is None:
                    break
                pieces = (longest, *companions)
                fill = [(length, pieces.count(length)) for length in dict.fromkeys(pieces)]
                copies = min(stock.counts[length] // n for length, n in fill)
                for length, n in fill:
                    stock.take(length, copies * n)
                fixed.append((copies, fill))
                changed = True
    return fixed, stock.counts


def best_fit(counts: dict[int, int], capacity: int) -> list[Fill]:
    """Longest pieces first, each into the sequence it leaves the least room in."""
    open_fills: dict[int, list[Fill]] = defaultdict(list)
    rooms: list[int] = []

    def put(room: int, fill: Fill) -> None:
        if not open_fills[room]:
            insort(rooms, room)
        open_fills[room].append(fill)

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                copies, fill = open_fills[room].pop()
                if not open_fills[room]:
                    rooms.pop(at)
            else:
                room, fill = capacity, []
                copies = -(-left // (capacity // length))
            each = min(room // length, left)
            used = min(copies, left // each)
            put(room - each * length, (used, [*fill, (length, each)]))
            if copies > used and fill:
                put(room, (copies - used, fill))
            left -= used * each
    return [fill for fills in open_fills.values() for fill in fills]


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_LENGTH) -> list[Fill]:
    """Fill sequences with pieces given by length: dominance reduction, then best fit."""
    fixed, rest = reduce_by_dominance(counts, capacity)
    return fixed + best_fit(rest, capacity)


class Placement:
    """Looks up where the n-th piece of a length goes."""

    def __init__(self, fills: list[Fill]):
        rows: dict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
        used: dict[int, int] = defaultdict(int)
        sequence = 0
        for copies, fill in fills:
            offset = 0
            for length, each in fill:
                rows[length].append((used[length], each, sequence, offset))
                used[length] += copies * each
                offset += length * each
            sequence += copies
        self._tables = {length: np.array(table, dtype=np.int64) for length, table in rows.items()}

    def find(self, lengths: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece, given its rank among pieces of its length."""
        sequences, offsets = np.empty_like(ranks), np.empty_like(ranks)
        order = np.argsort(lengths, kind="stable")
        for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
            if len(rows):
                length = int(lengths[rows[0]])
                table = self._tables[length]
                first, each, sequence, offset = table[np.searchsorted(table[:, 0], ranks[rows], "right") - 1].T
                nth = ranks[rows] - first
                sequences[rows] = sequence + nth // each
                offsets[rows] = offset + nth % each * length
        return sequences, offsets


def token_pieces(docs: DataFrame, definition: str, length: int = SEQUENCE_LENGTH,
                 end_id: int = END_ID) -> DataFrame:
    """Every document's ids and ``end_id``, cut only where they exceed ``length``.

    ``shard`` and ``rank`` number the pieces of each length within a task, and
    ``position`` all pieces in the order of the rows.
    """
    ship_package(docs.sparkSession)
    end, step = end_mark(end_id), length * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        seen = [0] * (length + 1)
        position = shard << 40
        for batch in batches:
            rows = []
            size = 0
            encoded = encoder(definition).encode(text_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    n = len(part) // ID_BYTES
                    rows.append((doc_id, piece, start // ID_BYTES, n, shard, seen[n], position, part))
                    seen[n] += 1
                    position += 1
                    size += len(part)
                if size > BATCH_BYTES:
                    yield _piece_batch(rows)
                    rows, size = [], 0
            if rows:
                yield _piece_batch(rows)

    return (docs.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, "
                             "shard int, rank long, position long, ids binary"))


def _piece_batch(rows: list[tuple]) -> pa.RecordBatch:
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("shard", pa.int32()), ("rank", pa.int64()), ("position", pa.int64()), ("ids", pa.binary())]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, (_, t) in zip(zip(*rows), fields)],
                                      names=[name for name, _ in fields])


def pack_documents(docs: DataFrame, definition: str, length: int = SEQUENCE_LENGTH,
                   end_id: int = END_ID) -> DataFrame:
    """Place every piece of every document: ``sequence_id`` and ``offset`` besides its ids.

    ``docs`` needs ``doc_id`` and ``text``; a null or empty text is its end
    id alone, repeated rows are packed once each, an empty table gives an
    empty result. Which piece goes where depends only on its length, so the
    packing is planned from one count per length, at most ``length`` numbers
    however large the corpus. Pieces of equal length are handed out by
    ``position``, in the order of the rows. The pieces, with their ids, are written to the
    shared folder, which makes their numbering final. From there on the ids
    stay where they are read: tasks get the counts, and only lengths and
    numbers go to Python.
    """
    pieces = SavedTable(token_pieces(docs, definition, length, end_id), "pieces").df
    by_shard = pieces.groupBy("shard", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in by_shard.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    placement = Placement(plan_sequences(counts, length))
    before = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    bases = by_shard.select("shard", F.col("length").cast("int").alias("of"),
                            F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))

    @F.arrow_udf("sequence_id long, offset long")
    def place(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array(x) for x in placement.find(lengths.to_numpy(), ranks.to_numpy())],
                                          ["sequence_id", "offset"])

    return (pieces.withColumn("of", F.col("length").cast("int")).join(F.broadcast(bases), ["shard", "of"])
            .withColumn("place", place("length", F.col("base") + F.col("rank")))
            .select("doc_id", "piece", "start", "length", "position", "ids", "place.sequence_id", "place.offset"))


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into 4096-token sequences; each piece with its place and the checksum of its ids."""
    return packed_places(pack_documents(spark.read.parquet(table_path(folder, "documents")), tokenizer_definition()))


def packed_places(packed: DataFrame, *also: str) -> DataFrame:
    """The packing without the ids themselves, for which a checksum stands."""
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset", *also)


def _packed_range(pieces: list[tuple[int | None, int, int, int, int]], capacity: int, first_id: int) -> pa.RecordBatch:
    """Pack neighbouring pieces among themselves; sequences are numbered by the first piece that each holds."""
    lengths = np.array([p[3] for p in pieces], dtype=np.int64)
    order = np.argsort(lengths, kind="stable")
    starts = np.flatnonzero(np.append(True, np.diff(lengths[order]) != 0))
    counts = np.diff(np.append(starts, len(order)))
    ranks = np.empty_like(lengths)
    ranks[order] = np.arange(len(order)) - np.repeat(starts, counts)
    fills = plan_sequences(dict(zip(lengths[order[starts]].tolist(), counts.tolist())), capacity)
    sequences, offsets = Placement(fills).find(lengths, ranks)
    _, firsts, own = np.unique(sequences, return_index=True, return_inverse=True)
    numbers = np.empty_like(firsts)
    numbers[np.argsort(firsts)] = np.arange(len(firsts))
    kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays(
        [*[pa.array(column, kind) for column, kind in zip(zip(*pieces), kinds)], pa.array(first_id + numbers[own]), pa.array(offsets)],
        names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])


def packed_in_order(docs: DataFrame, definition: str, order: list[str], length: int = SEQUENCE_LENGTH,
                    range_tokens: int = RANGE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """The places of all pieces in sequences that follow the order which the columns ``order`` give the documents.

    Documents are cut as by :func:`pack_documents`. Every ``range_tokens``
    tokens in a row are packed among themselves, so whatever mix of sources
    the order has, the sequences have it too, and a task holds no more than
    the places of one range and one document. Ranges of very short pieces
    end earlier, so that their number is bounded too. Each range may leave one
    sequence part empty.
    """
    ship_package(docs.sparkSession)
    end, step = end_mark(end_id), length * ID_BYTES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 40
        pieces, tokens = [], 0
        for batch in batches:
            encoded = encoder(definition).encode(text_bytes(batch.column("text")))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for piece, start in enumerate(range(0, len(ids), step)):
                    part = ids[start:start + step]
                    pieces.append((doc_id, piece, start // ID_BYTES, len(part) // ID_BYTES, crc32(part)))
                tokens += len(ids) // ID_BYTES
                if tokens >= range_tokens or len(pieces) >= range_tokens // 64:
                    packed = _packed_range(pieces, length, number)
                    yield packed
                    number = pc.max(packed.column("sequence_id")).as_py() + 1
                    pieces, tokens = [], 0
        if pieces:
            yield _packed_range(pieces, length, number)

    return (docs.repartitionByRange(*order).sortWithinPartitions(*order)
            .select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(run, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
