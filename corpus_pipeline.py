"""Turn a folder of raw documents into a mixed, tokenized training corpus.

    run(spark, folder)

applies the stages to the folder's ``documents`` in turn: drop documents of poor
quality, keep one of each group of near copies, cut out passages that still
occur more than once, draw documents so that the sources reach their shares, and
encode what is left. Each stage's result is stored before the next one reads it.
All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coursegraph.llm.jobs import encode_pieces
from coursegraph.llm.line_quality import fit_on_labels, judge
from coursegraph.llm.mixing import mix_sources, repeat_taken
from coursegraph.llm.near_duplicates import near_duplicates
from coursegraph.llm.repeated_text import remove_repeats
from coursegraph.llm.tables import read_table, small, stored
from coursegraph.session import prepare_session


def drop_poor_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules; texts without words fail them."""
    return judge(docs, fit_on_labels(docs, read_table(spark, folder, "labels"))).where("kept").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id.

    Of rows that repeat an id and a text, one stays. A document without an id
    goes by a hash of its text, above all other ids. Texts without words stay.
    """
    of_text = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    key = F.coalesce(F.col("doc_id").cast("long"), of_text)
    judged = near_duplicates(docs.select(key.alias("doc_id"), "text")).groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.max("n_shingles").alias("n_shingles"), F.count(F.lit(1)).alias("n"))
    # Only exceptions to "one row, which stays" are joined.
    exceptions = small(stored(judged.where("n > 1 or not kept").selectExpr("doc_id as key", "kept or n_shingles = 0 as stays"), "exceptions"))
    marked = docs.select(F.struct(*docs.columns).alias("doc"), key.alias("key")).join(exceptions, "key", "left")
    repeated = marked.where("stays").withColumn("text", F.sha2(F.coalesce("doc.text", F.lit("")), 256)).dropDuplicates(["key", "text"])
    return marked.where("stays is null").select("doc.*").unionByName(repeated.select("doc.*"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 400 bytes or more that occur elsewhere too."""
    left = remove_repeats(docs, whole_characters=True).withColumn("left", F.col("kept_text").cast("string"))
    changed = {"text": F.when(F.col("n_removed") > 0, F.col("left")).otherwise(F.col("doc.text")),
               "n_chars": F.when(F.col("n_removed") > 0, F.length("left")).otherwise(F.col("doc.n_chars"))}
    kinds = dict(docs.dtypes)
    return left.select(*[changed.get(c, F.col("doc")[c]).cast(kinds[c]).alias(c) for c in docs.columns])


def draw_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, twice where it takes them twice; texts without words are never taken."""
    return repeat_taken(mix_sources(docs))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(docs)


STAGES = [
    ("quality", drop_poor_quality),
    ("near_copies", drop_near_copies),
    ("repeated_passages", cut_repeated_passages),
    ("mix", draw_mix),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(prepare_session(spark), folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
