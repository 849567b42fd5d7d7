"""Arrow helpers for code that runs inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of every text; a null text counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def binary_rows(column: pa.Array, dtype: str) -> np.ndarray:
    """A matrix from a column of equally long binary values."""
    if len(column) == 0:
        return np.empty((0, 0), dtype=dtype)
    return np.frombuffer(b"".join(column.to_pylist()), dtype=dtype).reshape(len(column), -1)


def whole_groups(batches: Iterable[pa.RecordBatch], key: list[str],
                 least: int = 1) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Regroup sorted batches so that no key is cut.

    Yields tables that hold whole keys only, with the first row of each key
    and the table's length as ``bounds``. Keys are integer columns; the input
    is sorted by them. Small keys share a table of about ``least`` rows.
    """
    for table, bounds, _ in bounded_groups(batches, key, least, None):
        yield table, bounds


def bounded_groups(batches: Iterable[pa.RecordBatch], key: list[str], least: int,
                   most: int | None) -> Iterator[tuple[pa.Table, np.ndarray, bool]]:
    """As :func:`whole_groups`, but a key with more than ``most`` rows comes in parts.

    The third value tells whether the table is such a part; it then holds
    that key alone.
    """
    held: list[pa.RecordBatch] = []
    rows = 0
    cut: list | None = None
    for batch in _then_none(batches):
        if batch is not None:
            held.append(batch)
            rows += batch.num_rows
            if rows < least:
                continue
        if not rows:
            return
        table = pa.Table.from_batches(held)
        bounds = _bounds(table, key)
        if cut is not None:  # what is left of the key that was cut
            own = int(bounds[1]) if [table.column(k)[0].as_py() for k in key] == cut else 0
            if own:
                yield table.slice(0, own), np.array([0, own]), True
            if own < table.num_rows or batch is None:
                cut = None
            table, bounds = table.slice(own), bounds[bounds >= own] - own
        if batch is None:
            if table.num_rows:
                yield table, bounds, False
            return
        if len(bounds) > 2:  # the last key may go on in the next batch
            last = int(bounds[-2])
            yield table.slice(0, last), bounds[:-1], False
            table = table.slice(last)
        elif most is not None and table.num_rows > most:
            cut = [table.column(k)[0].as_py() for k in key]
            yield table, bounds, True
            table = table.slice(table.num_rows)
        held = table.combine_chunks().to_batches()
        rows = table.num_rows


def _then_none(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def _bounds(table: pa.Table, key: list[str]) -> np.ndarray:
    new = np.zeros(table.num_rows, dtype=bool)
    new[0] = True
    for name in key:
        values = table.column(name).to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.append(np.flatnonzero(new), table.num_rows)


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Join the classes of linked rows; a row's label is its class's first row.

    ``labels`` starts as ``arange(n)`` and is passed on from call to call, so
    pairs can come in blocks and never have to be held together.
    """
    while True:
        a, b = labels[left], labels[right]
        open_pairs = a != b
        if not open_pairs.any():
            return labels
        a, b = a[open_pairs], b[open_pairs]
        left, right = left[open_pairs], right[open_pairs]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while True:
            up = labels[labels]
            if np.array_equal(up, labels):
                break
            labels = up
