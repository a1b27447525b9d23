"""SentencePiece encoding and decoding with a given BPE model file.

Texts are cut where no piece of the vocabulary could cross. The distinct parts
go through a lattice built by Spark: every substring of a part, up to the
longest piece, is joined with the piece table, and the matches are grouped by
part. A BPE model picks pieces by its merge order rather than by the best sum
of scores, so the path through the lattice is found by merging neighbours, best
piece first. Each part is worked out once; texts are then put together from
their parts' ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

from coursegraph.llm.tables import map_batches, small, stored
from coursegraph.llm.text_arrays import Texts, text_groups

# The most frequent parts, at most this many, are sent to all tasks (some 25 bytes each); texts with other
# parts get those joined to them.
FREQUENT_PARTS = 3_000_000
ROWS = 500  # texts that are put together at a time
BLOCK = 256  # characters of a long part that substrings are taken from at a time


class Vocabulary:
    """Pieces of a model file; a space stands for the model's own mark for it."""

    def __init__(self, model_path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_path)
        size = model.get_piece_size()
        self.bytes = [b""] * size  # what each id decodes to
        self.byte_ids = [0] * 256
        self.pieces: dict[str, int] = {}
        for i in range(size):
            if model.is_byte(i):
                value = int(model.id_to_piece(i)[3:5], 16)
                self.bytes[i], self.byte_ids[value] = bytes([value]), i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                piece = model.id_to_piece(i).replace("\u2581", " ")
                self.pieces[piece], self.bytes[i] = i, piece.encode()
        by_score = sorted(self.pieces.values(), key=lambda i: -model.get_score(i))
        scores = [model.get_score(i) for i in by_score]
        rank = np.cumsum([0] + [a != b for a, b in zip(scores, scores[1:], strict=False)])
        self.rank = [0] * size  # equal scores have equal ranks
        for i, r in zip(by_score, rank.tolist(), strict=True):
            self.rank[i] = r
        self.longest = max(map(len, self.pieces))
        self.joined = np.zeros((256, 256), bool)  # byte pairs that lie next to each other in a piece
        for piece in self.pieces:
            piece = np.frombuffer(piece.encode(), np.uint8)
            self.joined[piece[:-1], piece[1:]] = True
        self.joined[:, 0x80:0xC0] = True  # never cut inside a character


def parts_of(texts: Texts, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text of the parts that no piece crosses."""
    if not len(texts.data):
        return (np.zeros(0, int),) * 3
    cut = np.ones(len(texts.data), bool)
    pairs = texts.data[:-1].astype(np.uint16) * np.uint16(256) + texts.data[1:]
    cut[1:] = ~joined.ravel().take(pairs)
    inner = texts.offsets[1:-1]
    cut[inner[inner < len(cut)]] = True
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(cut)), np.searchsorted(texts.offsets, starts, "right") - 1


def merge_pieces(part: str, edges: dict[tuple[int, int], int], rank: list[int], byte_ids: list[int]) -> list[int]:
    """Ids of one part: join the neighbours that make the best piece, leftmost first, until none do."""
    n = len(part)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))  # symbol i reaches from i to after[i]
    heap = [(rank[edges[i, i + 2]], i, i + 1, i + 2) for i in range(n - 1) if (i, i + 2) in edges]
    heapq.heapify(heap)
    while heap:
        _, start, middle, end = heapq.heappop(heap)
        if after[start] != middle or middle >= n or after[middle] != end:
            continue  # one of the two has been joined otherwise meanwhile
        after[start], after[middle] = end, 0
        if end < n:
            before[end] = start
            if (start, after[end]) in edges:
                heapq.heappush(heap, (rank[edges[start, after[end]]], start, end, after[end]))
        left = before[start]
        if left >= 0 and (left, end) in edges:
            heapq.heappush(heap, (rank[edges[left, end]], left, start, end))
    ids, at = [], 0
    while at < n:
        known = edges.get((at, after[at]))
        ids += [byte_ids[b] for b in part[at].encode()] if known is None else [known]
        at = after[at]
    return ids


def encode_parts(parts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``part``, ``n``, ``hash`` and ``ids`` of every row of ``parts`` (distinct ``part`` with its count ``n``)."""
    spark, longest = parts.sparkSession, vocabulary.longest
    # The empty piece keeps parts that match no other.
    table = spark.createDataFrame(pd.DataFrame({"piece": ["", *vocabulary.pieces], "id": [0, *vocabulary.pieces.values()]}))
    blocks = parts.select("part", "n", F.explode(F.sequence(F.lit(0), F.floor((F.length("part") - 1) / BLOCK).cast("int"))).alias("block"))
    blocks = blocks.withColumn("chars", F.substring("part", F.col("block") * BLOCK + 1, F.lit(BLOCK + longest - 1)))
    starts = blocks.withColumn("start", F.explode(F.sequence(F.lit(1), F.least(F.lit(BLOCK), F.length("chars")))))
    fewest = F.when((F.col("start") == 1) & (F.col("block") == 0), 0).otherwise(1)
    lengths = F.sequence(fewest, F.least(F.lit(longest), F.length("chars") - F.col("start") + 1))
    edges = starts.withColumn("length", F.explode(lengths)).withColumn("piece", F.substring("chars", F.col("start"), F.col("length")))
    place = (F.col("block") * BLOCK + F.col("start") - 1).cast("long")
    edge = F.shiftleft(place, 32) + F.col("length") * (1 << 24) + F.col("id")
    lattice = edges.join(F.broadcast(table), "piece").groupBy("part", "n").agg(F.collect_list(edge).alias("edges"))
    rank, byte_ids = vocabulary.rank, vocabulary.byte_ids

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            ids = []
            for part, found in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                ends = {(e >> 32, (e >> 32) + (e >> 24 & 255)): e & 0xFFFFFF for e in found}
                whole = ends.get((0, len(part))) if len(part) == 1 else None
                ids.append([whole] if whole is not None else merge_pieces(part, ends, rank, byte_ids))
            hashes = [t.hashes(t.offsets[:-1], t.offsets[1:]) for _, t in text_groups(batch.column(0))]
            if hashes:
                yield {"part": batch.column(0), "n": batch.column(1), "hash": np.concatenate(hashes).view(np.int64), "ids": ids}

    return map_batches(lattice, fold, "part string, n long, hash long, ids array<int>")


class PartTable:
    """Ids of parts, found by the part's hash."""

    def __init__(self, hashes: np.ndarray, ids: pa.ListArray):
        order = np.argsort(hashes)
        self.hashes, ids = hashes[order], ids.take(pa.array(order))
        self.offsets = np.asarray(ids.offsets).astype(np.uint32)
        values = np.asarray(ids.values, np.int32)
        self.ids = values.astype(np.min_scalar_type(int(values.max()))) if len(values) else values

    def count(self, rows: np.ndarray) -> np.ndarray:
        return self.offsets[rows + 1].astype(np.int64) - self.offsets[rows]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at, -1)

    def put(self, rows: np.ndarray, out: np.ndarray, places: np.ndarray) -> None:
        """Write the ids of ``rows`` to ``out``, each from its place on."""
        count = self.count(rows)
        step = np.arange(int(count.sum())) - np.repeat(np.cumsum(count) - count, count)
        out[step + np.repeat(places, count)] = self.ids[step + np.repeat(self.offsets[rows], count)]


def _flat_ids(texts: Texts, joined: np.ndarray, tables: list[PartTable]) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a group of texts, and where each text's begin."""
    starts, ends, owner = parts_of(texts, joined)
    hashes = texts.hashes(starts, ends).view(np.int64)
    found = [table.find(hashes) for table in tables]
    count = np.zeros(len(hashes), np.int64)
    for table, rows in zip(tables, found, strict=True):
        count[rows >= 0] = table.count(rows[rows >= 0])
    places = np.cumsum(count) - count
    out = np.zeros(int(count.sum()), np.int32)
    for table, rows in zip(tables, found, strict=True):
        table.put(rows[rows >= 0], out, places[rows >= 0])
    return out, np.concatenate([[0], np.cumsum(np.bincount(owner, count, texts.n))]).astype(np.int32)


def _as_read(texts: pa.Array) -> pa.Array:
    """Texts as the model reads them: its own mark for a space is one, and a space comes first."""
    texts = pc.replace_substring(pc.fill_null(texts, ""), "\u2581", " ")
    return pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise(" ", texts, ""))


def encode(docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``doc`` (the input row) and ``ids``, as the model's own library encodes the text.

    Null and empty texts have no ids. Characters outside the vocabulary become
    the ids of their bytes. Every row is encoded by itself, repeated or not.
    With ``decoded``, the text that the ids stand for is returned too, as
    ``decode`` gives it, without a second pass over the rows.
    """
    text = F.replace(F.coalesce(F.col(f"`{text_col}`"), F.lit("")), F.lit("\u2581"), F.lit(" "))
    text = F.when(text != "", F.concat(F.lit(" "), text)).otherwise("").alias("text")  # the model puts a space before the text
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    held, joined, place = docs.select(doc), vocabulary.joined, docs.columns.index(text_col)

    def count_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                starts, ends, _ = parts_of(texts, joined)
                _, first, n = np.unique(texts.hashes(starts, ends), return_index=True, return_counts=True)
                data, edges = texts.data.tobytes(), zip(starts[first].tolist(), ends[first].tolist(), strict=True)
                yield {"part": [data[a:b].decode("utf-8", "replace") for a, b in edges], "n": n}

    counted = map_batches(docs.select(text), count_parts, "part string, n long")
    known = stored(encode_parts(counted.groupBy("part").agg(F.sum("n").alias("n")), vocabulary), "parts")
    many = known.count() > FREQUENT_PARTS
    frequent = (known.orderBy(F.col("n").desc(), "part").limit(FREQUENT_PARTS) if many else known).select("hash", "ids")
    frequent = frequent.toArrow().combine_chunks().to_batches()
    # A broadcast variable is held once by each worker; a table inside the function would be held twice.
    shared = docs.sparkSession.sparkContext.broadcast(
        PartTable(frequent[0].column(0).to_numpy() if frequent else np.zeros(0, np.int64),
                  frequent[0].column(1) if frequent else pa.array([], pa.list_(pa.int32()))))

    def missing(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            rows = batch.column(0).to_numpy()
            for row, texts in text_groups(batch.column(1)):
                starts, ends, owner = parts_of(texts, joined)
                hashes = texts.hashes(starts, ends).view(np.int64)
                new = shared.value.find(hashes) < 0
                yield {"row": rows[row + owner[new]], "hash": hashes[new]}

    others = F.lit(None).cast("array<struct<hash: long, ids: array<int>>>").alias("others")
    if many:
        row = F.xxhash64(text).alias("row")
        asked = map_batches(docs.select(row, text), missing, "row long, hash long").distinct()
        lists = asked.join(known.select("hash", "ids"), "hash").groupBy("row").agg(F.collect_list(F.struct("hash", "ids")).alias("others"))
        held = docs.select(doc, row).join(small(stored(lists, "others"), 100_000), "row", "left")
        others = F.col("others")
    held = held.select("doc", others)
    schema = StructType([held.schema["doc"], *_parse_datatype_string("ids array<int>, decoded string" if decoded else "ids array<int>")])
    kind, decoder = to_arrow_schema(schema).field("ids").type, Decoder(vocabulary.bytes) if decoded else None

    def put_together(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            for row, texts in text_groups(_as_read(some.column(0).flatten()[place])):
                tables, own = [shared.value], some.column(1).slice(row, texts.n).flatten()
                if len(own):
                    hashes, ids = own.flatten()
                    tables.append(PartTable(hashes.to_numpy(), ids))
                ids, begins = _flat_ids(texts, joined, tables)
                ids = pa.ListArray.from_arrays(pa.array(begins), pa.array(ids))
                columns = [some.column(0).slice(row, texts.n), ids.cast(kind)]
                yield pa.RecordBatch.from_arrays([*columns, decoder.texts(ids)] if decoder else columns, names=schema.names)

    return held.mapInArrow(put_together, schema)


class Decoder:
    """Puts texts together from what each id stands for."""

    def __init__(self, pieces: list[bytes]):
        self.pieces = pa.array(pieces, pa.binary())

    def texts(self, lists: pa.Array) -> pa.Array:
        ids = lists.flatten()  # without the values of null lists
        sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
        offsets = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        pieces = pa.ListArray.from_arrays(offsets, self.pieces.take(ids))
        joined = pc.if_else(lists.is_valid(), pc.binary_join(pieces, b""), None)
        try:
            return pc.utf8_slice_codeunits(joined.cast(pa.string()), 1)  # without the first space
        except pa.ArrowInvalid:  # ids that end inside a character
            return pa.array([None if t is None else t[1:].decode("utf-8", "replace") for t in joined.to_pylist()], pa.string())


def decode(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """The columns of ``encoded`` and the ``decoded`` text of its ids; null ids give null."""
    decoder = Decoder(vocabulary.bytes)
    schema = StructType([*encoded.schema, *_parse_datatype_string("decoded string")])
    place = encoded.columns.index(ids_col)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for some in (batch.slice(start, ROWS) for batch in batches for start in range(0, batch.num_rows, ROWS)):
            yield pa.RecordBatch.from_arrays([*some.columns, decoder.texts(some.column(place))], names=schema.names)

    return encoded.mapInArrow(work, schema)
