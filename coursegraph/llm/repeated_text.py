"""Remove passages that occur more than once in a corpus, by a run-length index.

Which strings of ``length`` bytes start twice or more? An index of all texts
together would fit no task, so texts are first cut where their content says so:
every window of ``length`` bytes belongs to the smallest of its short hashes, its
anchor, and equal windows have equal anchors at equal distances. Neighbouring
windows with one anchor form a piece. All windows of a piece share the bytes in
its middle, and the hash of these is its key: pieces without a partner under
their key hold no repeated window and are dropped. Pieces under one key meet in
one task, where a run-length index marks the windows that occur again.

Under some keys too many different texts meet, as where a common passage starts
after ever different words. Their pieces are halved and get new keys from the
longer middle of each half, until every key fits one index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from coursegraph.llm.run_index import RunIndex
from coursegraph.llm.tables import map_batches, small, stored
from coursegraph.llm.text_arrays import Texts, _random_values, mix, text_groups

GRAM = 16  # bytes of an anchor's hash
INDEX_BYTES = 1_000_000  # texts under one key may have so many bytes together; an index takes up to twice that
PIECES = "row long, start int, count int, last int, width int, key long, whole long"


class RollingHash:
    """Hashes of any substrings of a byte array, from running sums."""

    def __init__(self, data: np.ndarray):
        base = np.uint64(0x9E3779B97F4A7C15)
        inverse = np.uint64(pow(int(base), -1, 1 << 64))
        n = len(data)
        powers, self.inverse = np.full(n + 1, base), np.full(n + 1, inverse)
        powers[0] = self.inverse[0] = 1
        np.cumprod(powers, out=powers)
        np.cumprod(self.inverse, out=self.inverse)
        self.total = np.zeros(n + 1, np.uint64)
        np.cumsum(_random_values(256, 21)[data] * powers[:n], out=self.total[1:])

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        return mix((self.total[starts + lengths] - self.total[starts]) * self.inverse[starts] + np.asarray(lengths, np.uint64))


def anchors(texts: Texts, hashes: RollingHash, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Start of every window of ``length`` bytes inside a text, and its anchor: the place of its smallest short hash."""
    n = len(texts.data)
    counts = np.maximum(np.diff(texts.offsets) - length + 1, 0)
    total = int(counts.sum())
    if not total:
        return np.zeros(0, int), np.zeros(0, int)
    windows = np.arange(total) + np.repeat(texts.offsets[:-1] - np.cumsum(counts) + counts, counts)
    places = np.arange(n - GRAM + 1)
    shift = np.uint64(n.bit_length())
    least = (hashes.of(places, GRAM) >> shift << shift) | places.astype(np.uint64)
    width, reach = 1, length - GRAM + 1
    while width < reach:
        step = min(width, reach - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return windows, (least[windows] & ((np.uint64(1) << shift) - np.uint64(1))).astype(np.int64)


def _pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """The pieces of every text, with windows at most half an anchor's reach apart."""
    width = (length - GRAM + 2) // 2

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for row, texts in text_groups(batch.column(1)):
                hashes = RollingHash(texts.data)
                windows, anchor = anchors(texts, hashes, length)
                if not len(windows):
                    continue
                half = (anchor - windows) // width
                new = np.ones(len(windows), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (half[1:] != half[:-1]) | (windows[1:] != windows[:-1] + 1)
                first = np.flatnonzero(new)
                count = np.diff(np.append(first, len(windows)))
                start, last = windows[first], (anchor - half * width)[first]
                text = np.searchsorted(texts.offsets, start, "right") - 1
                yield _keyed(hashes, rows[row + text], texts.offsets[text], start, count, last, np.full(len(first), width), length)
    return work


def _keyed(hashes: RollingHash, rows: np.ndarray, offsets: np.ndarray, start: np.ndarray, count: np.ndarray, last: np.ndarray,
           width: np.ndarray, length: int) -> dict:
    """Rows of PIECES. A piece lies among the ``width`` windows up to ``last``, which share the bytes from ``last`` on."""
    key = hashes.of(last, length - width + 1) + width.astype(np.uint64)
    whole = hashes.of(start, count + length - 1) + mix((last - start).astype(np.uint64))
    return {"row": rows, "start": start - offsets, "count": count, "last": last - offsets, "width": width,
            "key": key.view(np.int64), "whole": whole.view(np.int64)}


def _halves(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """Halve the pieces listed for each text: columns row, text, pieces (flat array of start, count, last, width)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for row, text, pieces in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist(), strict=True):
                start, count, last, width = np.array(pieces).reshape(-1, 4).T
                later = width // 2
                parts = []
                for to, size in ((last, later), (last - later, width - later)):
                    begin, end = np.maximum(start, to - size + 1), np.minimum(start + count, to + 1)
                    keep = end > begin
                    parts.append(np.stack([begin, end - begin, to, size])[:, keep])
                start, count, last, width = np.concatenate(parts, axis=1)
                hashes = RollingHash(np.frombuffer(text.as_buffer(), np.uint8))
                yield _keyed(hashes, np.full(len(start), row), np.zeros(len(start), int), start, count, last, width, length)
    return work


def _texts(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """Cut out the text of the pieces listed for each row: columns row, text, pieces (key, whole, copies, start, count)."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for text, pieces in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                key, whole, copies, start, count = np.array(pieces).reshape(-1, 5).T
                yield {"key": key, "whole": whole, "copies": copies,
                       "text": [text[a:a + n + length - 1] for a, n in zip(start.tolist(), count.tolist(), strict=True)]}
    return work


def _marks(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """Index the texts that arrive sorted by key, as many keys at a time as fit, and list the repeated windows of each."""
    def marked(group: list[tuple]) -> dict:
        found = RunIndex([np.frombuffer(text, np.uint8) for _, _, _, text in group]).repeated(length)
        out = {"key": [], "whole": [], "runs": []}
        for (key, whole, copies, _), repeated in zip(group, found, strict=True):
            repeated |= copies > 1  # the index holds equal texts once
            edges = np.flatnonzero(np.diff(np.concatenate([[0], repeated.view(np.int8), [0]])))
            if len(edges):
                out["key"].append(key)
                out["whole"].append(whole)
                out["runs"].append(edges.tolist())
        return out

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        group, size, key_from = [], 0, 0
        for batch in batches:
            for piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if group and piece[0] != group[-1][0]:
                    key_from = len(group)
                    if size >= INDEX_BYTES // 2:
                        yield marked(group)
                        group, size, key_from = [], 0, 0
                group.append(piece)
                size += len(piece[3]) + 1
                if size > 2 * INDEX_BYTES - 1 and key_from:  # the last key does not fit with those before it
                    yield marked(group[:key_from])
                    group = group[key_from:]
                    size, key_from = sum(len(p[3]) + 1 for p in group), 0
        if group:
            yield marked(group)
    return work


def _without(text: bytes, runs: list[int] | None, length: int, whole_characters: bool) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and what is left of one text."""
    kept, at, spans = [], 0, 0
    for first, last in sorted(zip(runs[::2], runs[1::2], strict=True)) if runs else ():
        end = last + length - 1
        if whole_characters:
            while first and text[first] & 0xC0 == 0x80:
                first -= 1
            while end < len(text) and text[end] & 0xC0 == 0x80:
                end += 1
        if first > at or not spans:
            kept.append(text[at:first])
            spans += 1
        at = max(at, end)
    left = b"".join([*kept, text[at:]])
    return len(text), len(text) - len(left), spans, left


def repeated_runs(texts: DataFrame, length: int) -> DataFrame:
    """For every ``row`` of ``texts`` (``row`` long, ``text`` binary): runs of window starts whose bytes occur again.

    ``runs`` is a flat array of first and last + 1 positions.
    """
    def with_text(pieces: DataFrame, columns: list[str]) -> DataFrame:
        listed = pieces.groupBy("row").agg(F.flatten(F.collect_list(F.array(*[F.col(c).cast("long") for c in columns]))).alias("pieces"))
        listed = small(stored(listed, "listed"), 300_000)
        return texts.join(listed, "row").select("row", "text", "pieces")

    pieces = stored(map_batches(texts.select("row", "text"), _pieces(length), PIECES), "pieces")
    found = None
    while not pieces.isEmpty():
        shared = pieces.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
        pieces = stored(pieces.join(shared, "key"), "pieces")
        kinds = pieces.groupBy("key", "whole").agg(F.count(F.lit(1)).alias("copies"), F.min(F.struct("row", "start", "count")).alias("at"))
        kinds = stored(kinds.select("key", "whole", "copies", "at.*"), "kinds")
        crowded = kinds.groupBy("key").agg(F.sum(F.col("count") + length).alias("bytes"))
        crowded = stored(crowded.where(F.col("bytes") > INDEX_BYTES).select("key"), "crowded")

        fitting = kinds.join(crowded, "key", "left_anti")
        cut = map_batches(with_text(fitting, ["key", "whole", "copies", "start", "count"]), _texts(length),
                          "key long, whole long, copies long, text binary")
        marks = stored(map_batches(cut.repartition("key").sortWithinPartitions("key"), _marks(length),
                                   "key long, whole long, runs array<int>"), "marks")
        runs = pieces.join(marks, ["key", "whole"]).select("row", F.transform("runs", lambda x: x + F.col("start")).alias("runs"))
        found = runs if found is None else found.unionByName(runs)
        halved = with_text(pieces.join(crowded, "key", "left_semi").distinct(), ["start", "count", "last", "width"])
        pieces = stored(map_batches(halved, _halves(length), PIECES), "pieces")
    if found is None:
        return pieces.select("row", F.array("start").alias("runs"))
    return found.groupBy("row").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text",
                   whole_characters: bool = False) -> DataFrame:
    """Every text without the bytes of any ``length``-byte string that also starts elsewhere, in it or another text.

    Returns ``doc`` (the input row), ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed
    bytes) and ``kept_text`` (binary: a cut may fall inside a character, unless
    ``whole_characters`` removes such characters too).
    Repeats are judged on the input, so no copy of a passage stays. Null texts
    are empty, texts shorter than ``length`` stay whole, and rows that come
    twice are copies of each other.
    """
    text = F.col(f"`{text_col}`").cast("binary")
    row = F.xxhash64(F.col(f"`{id_col}`"), text)
    runs = repeated_runs(docs.select(row.alias("row"), text.alias("text")), length)
    runs = small(stored(runs.select("row", "runs"), "runs"), 300_000)
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    held = docs.select(doc, row.alias("row")).join(runs, "row", "left").select("doc", "runs")
    schema = StructType([held.schema["doc"], *_parse_datatype_string("n_bytes long, n_removed long, n_spans long, kept_text binary")])
    place = docs.columns.index(text_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                some = batch.slice(first, 500)
                texts = some.column(0).flatten()[place].cast(pa.binary()).to_pylist()
                made = [_without(t or b"", r, length, whole_characters) for t, r in zip(texts, some.column(1).to_pylist(), strict=True)]
                made = [pa.array(c, t) for c, t in zip(zip(*made, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
                yield pa.RecordBatch.from_arrays([some.column(0), *made], names=schema.names)

    return held.mapInArrow(work, schema)
