"""Token-id files: every document's ids in one array, with Elias-Fano boundaries.

A file holds, one after another: the magic bytes, the number of documents, of
documents with a null id and of token ids, the length of the boundary section
and the bytes of a token id (little-endian 64-bit each); the document ids
(64-bit, ascending, null ones last); the end of each document in the id array
(Elias-Fano); the token ids, in 2 bytes each if the vocabulary allows, else 4. Files follow each other in document order, so a file's
first position in the whole array is the number of ids in the files before it.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.llm.elias_fano import EliasFano
from coursegraph.llm.tables import map_batches, stored
from coursegraph.session import fresh_dir

MAGIC = b"TOKENS1\n"
IDS_PER_FILE = 8_000_000  # a task starts another file beyond this, which bounds what it holds
KNOWN_WORDS = 600_000  # encoded words a task remembers; only a matter of speed
TEXTS_AT_ONCE = 16
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'").encode()  # 's and its like are pieces


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """File system and path of a plain path, a ``file:`` URI or another URI that Arrow can open."""
    if uri.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + uri[len("file:"):].lstrip("/")
    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), os.path.abspath(uri)


class WordEncoder:
    """Token ids of texts, word by word, for vocabularies of lower-case words.

    Such a tokenizer lower-cases, drops white space and joins neither characters
    across it nor letters with the punctuation after them. So a text's ids are
    those of its parts in a row, and a part that comes back is encoded once.
    """

    def __init__(self, tokenizer_path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.width = 2 if self.tokenizer.get_vocab_size() <= 65536 else 4
        self.known: dict[bytes, bytes] = {}

    def pack(self, ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}{'H' if self.width == 2 else 'I'}", *ids)

    def _learn(self, parts: set[bytes]) -> None:
        # The model alone encodes plain letters: the steps before it only turn them to lower case.
        pieces, pack, known = self.tokenizer.model.tokenize, self.pack, self.known
        others = []
        for part in parts:
            if part.isalpha():  # of bytes, only ASCII letters are
                known[part] = pack([t.id for t in pieces(part.lower().decode())])
            else:
                others.append(part)
        for i in range(0, len(others), 10_000):
            some = others[i:i + 10_000]
            encoded = self.tokenizer.encode_batch_fast([p.decode() for p in some], add_special_tokens=False)
            known.update([(p, pack(e.ids)) for p, e in zip(some, encoded, strict=True)])

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian integers of ``width`` bytes."""
        known = self.known
        # Words keep their case: marks join some capitals and small letters in different ways.
        split = [text.split() for text in texts]
        if len(known) > KNOWN_WORDS:
            known.clear()
        parts, stems = set(), {}
        for word in set().union(*split):
            if word not in known:
                stem = word.rstrip(MARKS)
                if stem != word and (stem.isalpha() or stem.decode().lower().isalpha()):  # some capitals become a letter and a mark
                    stems[word] = stem
                    parts.update((stem, word[len(stem):]))
                else:
                    parts.add(word)
        self._learn({p for p in parts if p not in known})
        for word, stem in stems.items():
            known[word] = known[stem] + known[word[len(stem):]]
        return [b"".join(map(known.__getitem__, words)) for words in split]


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all texts and write them in ascending document order; returns the list of files.

    Columns ``part``, ``file``, ``n_docs``, ``n_ids`` and ``start`` (ids in all
    files before). Every document ends with ``end_id``; null and empty texts
    have only that. Rows that repeat a document id stay next to each other. A
    retried task writes new files, and only those of the attempt that
    succeeded are in the list.
    """
    columns = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").cast("binary").alias("text"))
    order = F.col("id").asc_nulls_last()
    n_parts = max(docs.sparkSession.sparkContext.defaultParallelism, columns.rdd.getNumPartitions())
    ordered = columns.repartitionByRange(n_parts, order).sortWithinPartitions(order)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        from pyspark import TaskContext

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        part, attempt = TaskContext.get().partitionId(), uuid.uuid4().hex
        fs, base = open_folder(folder)
        fs.create_dir(base, recursive=True)
        encoder = WordEncoder(tokenizer_path)
        width, end = encoder.width, encoder.pack([end_id])
        ids, ends, chunks, total, n_files = [], [], [], 0, 0

        def flush() -> dict:
            nonlocal ids, ends, chunks, total, n_files
            path = f"{base}/part-{part:06d}-{n_files:04d}-{attempt}.tokens"
            real = [i for i in ids if i is not None]
            bounds = EliasFano.encode(np.array(ends))
            with fs.open_output_stream(path) as out:
                out.write(MAGIC + np.array([len(ids), len(ids) - len(real), total, len(bounds), width], "<u8").tobytes())
                out.write(np.array(real + [0] * (len(ids) - len(real)), "<i8").tobytes())
                out.write(bounds)
                for chunk in chunks:
                    out.write(chunk)
            row = {"part": [part], "no": [n_files], "file": [path], "n_docs": [len(ids)], "n_ids": [total]}
            ids, ends, chunks, total, n_files = [], [], [], 0, n_files + 1
            return row

        for batch in batches:
            for first in range(0, batch.num_rows, TEXTS_AT_ONCE):
                some = batch.slice(first, TEXTS_AT_ONCE)
                encoded = encoder.encode([text or b"" for text in some.column(1).to_pylist()])
                for doc_id, tokens in zip(some.column(0).to_pylist(), encoded, strict=True):
                    total += len(tokens) // width + 1
                    ids.append(doc_id)
                    ends.append(total)
                    chunks += (tokens, end)
                    if total >= IDS_PER_FILE:
                        yield flush()
        if ids:
            yield flush()

    files = stored(map_batches(ordered, write, "part int, no int, file string, n_docs long, n_ids long"), "token-files")
    before = Window.orderBy("part", "no").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, folder: str, path: str):
        self.source = open_folder(folder)[0].open_input_file(path)
        head = self.source.read_at(48, 0)
        if head[:8] != MAGIC:
            raise ValueError(f"{path} is not a token file")
        self.n_docs, n_null, self.n_ids, n_bounds, self.width = (int(x) for x in np.frombuffer(head, "<u8", 5, 8))
        ids = np.frombuffer(self.source.read_at(8 * self.n_docs, 48), "<i8").tolist()
        self.doc_ids = ids[:self.n_docs - n_null] + [None] * n_null
        self.bounds = EliasFano(self.source.read_at(n_bounds, 48 + 8 * self.n_docs))
        self.ids_at = 48 + 8 * self.n_docs + n_bounds

    def read(self, first: int, last: int) -> tuple[np.ndarray, np.ndarray]:
        """Boundaries (one more than documents) and token ids of the documents first to last - 1."""
        ends = self.bounds.select(max(first - 1, 0), last)
        edges = ends if first else np.concatenate([[0], ends])
        data = self.source.read_at(self.width * int(edges[-1] - edges[0]), self.ids_at + self.width * int(edges[0]))
        return edges, np.frombuffer(data, f"<u{self.width}")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document as the files hold it: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                held = TokenFile(folder, path)
                for first in range(0, held.n_docs, 1024):
                    last = min(first + 1024, held.n_docs)
                    edges, ids = held.read(first, last)
                    at, data = (4 * (edges - edges[0])).tolist(), memoryview(ids.astype("<u4").tobytes())
                    yield {"doc_id": held.doc_ids[first:last], "start": start + edges[:-1], "n_tokens": np.diff(edges),
                           "ids_crc32": [zlib.crc32(data[a:b]) for a, b in zip(at, at[1:], strict=False)]}

    spread = files.select("file", "start").repartition(max(1, min(files.count(), 2000)), "file")
    return map_batches(spread, read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_folder(docs: DataFrame) -> str:
    """A new folder for token files under the shared folder."""
    return fresh_dir(docs.sparkSession, "tokens")
