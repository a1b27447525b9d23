"""Texts as flat byte arrays, so that tasks work on many documents at once with numpy.

Hashes are 64-bit sums of random values for each byte and position, mixed at
the end; equal strings get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

CHUNK_BYTES = 1_500_000  # texts are handled in groups of about this size; a longer text is a group of its own


def _random_values(n: int, seed: int) -> np.ndarray:
    return np.random.Generator(np.random.PCG64(seed)).integers(1, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Texts:
    """A group of texts: ``data`` holds their bytes in a row, text i from ``offsets[i]`` to ``offsets[i + 1]``."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        self.data, self.offsets, self.n = data, offsets, len(offsets) - 1

    def words(self, letters: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every run of bytes that ``letters`` marks (256 booleans), by default all but ASCII white space."""
        if letters is None:
            space = (self.data == 32) | ((self.data >= 9) & (self.data <= 13))
        else:
            space = ~letters[self.data]
        edge = np.zeros(len(self.data) + 1, bool)
        edge[self.offsets] = True
        inside = ~space
        starts = inside.copy()
        starts[1:] &= space[:-1] | edge[1:-1]
        ends = inside
        ends[:-1] &= space[1:] | edge[1:-1]
        starts = np.flatnonzero(starts)
        return starts, np.flatnonzero(ends) + 1, np.searchsorted(self.offsets, starts, "right") - 1

    def lines(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and text of every line; an empty text has one empty line."""
        breaks = np.flatnonzero(self.data == 10)
        owner = np.searchsorted(self.offsets, breaks, "right") - 1
        starts = np.concatenate([self.offsets[:-1], breaks + 1])
        ends = np.concatenate([self.offsets[1:], breaks])
        owners = np.concatenate([np.arange(self.n), owner])
        order = np.lexsort((starts, owners))
        by_end = np.lexsort((ends, owners))
        return starts[order], ends[by_end], owners[order]

    def hashes(self, starts: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """A hash of every string from ``starts`` to ``ends`` (ascending, apart from each other); ``lower`` reads A-Z as a-z."""
        values, places = _random_values(256, 11), _random_values(4096, 12)
        if lower:
            values[65:91] = values[97:123]
        lengths = ends - starts
        full = np.flatnonzero(lengths)
        out = np.zeros(len(starts), np.uint64)
        if len(full):
            lengths = lengths[full]
            first = np.cumsum(lengths) - lengths
            place = np.arange(int(lengths.sum())) - np.repeat(first, lengths)
            at = place + np.repeat(starts[full], lengths)
            terms = values[self.data[at]] * places[place & 4095]
            if int(lengths.max()) > 4096:
                terms *= (place >> 12).astype(np.uint64) * np.uint64(2) + np.uint64(1)
            out[full] = np.add.reduceat(terms, first)
        return mix(out + (ends - starts).astype(np.uint64))

    def counts(self, table: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """How many bytes from ``starts`` to ``ends`` the 256-entry boolean ``table`` marks."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(table[self.data], out=total[1:])
        return total[ends] - total[starts]


def slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings of ``data`` from ``starts`` to ``ends`` as an Arrow array."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    found = data[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)]
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(found)).cast(pa.string())


def text_groups(column: pa.Array, group_bytes: int = CHUNK_BYTES) -> Iterator[tuple[int, Texts]]:
    """The texts of an Arrow string column (null: empty) in groups, each with the row it starts at."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + group_bytes, "right")) - 1)
        last = min(last, len(column))
        yield first, Texts(data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def add_text_columns(docs: DataFrame, text_col: str, work: Callable[[Texts], dict], schema: str) -> DataFrame:
    """``doc`` (struct of the input columns, whatever their names) and the columns that ``work`` makes of the texts."""
    wrapped = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    added = _parse_datatype_string(schema)
    out = StructType([*wrapped.schema, *added])
    arrow, place = to_arrow_schema(added), docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = batch.column(0)
            for first, texts in text_groups(doc.flatten()[place]):
                made = work(texts)
                yield pa.RecordBatch.from_arrays(
                    [doc.slice(first, texts.n), *[pa.array(made[f.name], f.type) for f in arrow]],
                    names=["doc", *arrow.names])

    return wrapped.mapInArrow(run, out)
