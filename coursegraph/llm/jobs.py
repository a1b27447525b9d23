"""Training-data jobs over a folder of tables; each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegraph.llm.html_text import main_text
from coursegraph.llm.line_quality import fit_on_labels, judge
from coursegraph.llm.mixing import mix_sources
from coursegraph.llm.near_duplicates import near_duplicates
from coursegraph.llm.periodic_runs import periodic_runs
from coursegraph.llm.pieces import Vocabulary, encode
from coursegraph.llm.repeated_text import remove_repeats
from coursegraph.llm.shingle_join import linked_documents
from coursegraph.llm.source_divergence import source_divergence
from coursegraph.llm.tables import read_table, stored
from coursegraph.llm.text_scores import score_texts
from coursegraph.llm.token_counts import PieceCounter, count_tokens, read_ranks
from coursegraph.llm.token_files import read_token_files, token_folder, write_token_files
from coursegraph.llm.top_products import quantized, top_products
from coursegraph.session import prepare_session

QUERY_EVERY = 50  # vectors whose id is divisible by this are the queries


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document, learned from six sevenths of them."""
    docs = read_table(prepare_session(spark), folder, "documents").select("doc_id", "text")
    scored = score_texts(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
    return scored.select("doc.doc_id", *scored.columns[1:])


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every fiftieth vector with all others, components in 1/256 steps."""
    vectors = stored(quantized(read_table(prepare_session(spark), folder, "embeddings"), "vec_id", "embedding", 256), "vectors")
    return top_products(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors, 5)


def tokenize_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files and read back each one's place, length and checksum."""
    docs = read_table(prepare_session(spark), folder, "documents")
    out = token_folder(docs)
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_token_files(write_token_files(docs, path, 2, out), out)


def mix_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a 5:2:1 mix of all sources takes from each document."""
    mixed = mix_sources(read_table(prepare_session(spark), folder, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                        "doc.source")


def encode_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """SentencePiece ids of every document, and whether they decode to its text."""
    vocabulary = Vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    decoded = encode(docs.select("doc_id", "text"), vocabulary, decoded=True)
    same = F.col("decoded") == F.coalesce("doc.text", F.lit(""))
    return decoded.select("doc.doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", same.alias("round_trip"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document in the folder."""
    return encode_pieces(read_table(prepare_session(spark), folder, "documents"))


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number of greedy word pieces in every document."""
    docs = read_table(prepare_session(spark), folder, "documents").select("doc_id", "text")
    pieces = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return count_tokens(docs, PieceCounter(pieces)).select("doc.doc_id", "n_words", "n_tokens")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(read_table(prepare_session(spark), folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, base rules and the line labeller's verdict for every document."""
    docs = read_table(prepare_session(spark), folder, "documents").select("doc_id", "text")
    judged = judge(docs, fit_on_labels(docs, read_table(spark, folder, "labels")))
    return judged.select("doc.doc_id", *judged.columns[1:])


def unique_text(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without strings of 400 bytes that occur elsewhere too."""
    left = remove_repeats(read_table(prepare_session(spark), folder, "documents").select("doc_id", "text"))
    return left.select("doc.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_text", 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_text(read_table(prepare_session(spark), folder, "pages"))


def document_links(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least four fifths of their five-word shingles."""
    return linked_documents(read_table(prepare_session(spark), folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are from each other, and the terms typical of each."""
    return source_divergence(read_table(prepare_session(spark), folder, "documents"))


def run_digest(docs: DataFrame) -> DataFrame:
    """For each document: its number of periodic runs, the most repetitive one, and checksums of all runs and of the collapsed text."""
    more = "x.length * y.period - y.length * x.period"  # above 0 where x repeats its period more often than y
    best = f"""reduce(runs, cast(null as struct<start: bigint, length: bigint, period: bigint>),
        (y, x) -> if(y is null or {more} > 0 or {more} = 0 and (x.start < y.start or x.start = y.start and x.period < y.period), x, y))"""
    found = periodic_runs(docs).withColumn("best", F.expr(best))
    lines = F.transform("runs", lambda r: F.concat(r["start"], F.lit(","), r["length"], F.lit(","), r["period"], F.lit("\n")))
    return found.select(
        "doc.doc_id", F.size("runs").cast("long").alias("n_runs"), "best.*",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
