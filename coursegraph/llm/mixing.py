"""Mix document sources to target shares by weighted fair queueing.

Every source is a queue of its documents in shuffled order. A document's
virtual finish time is the number of words its source has sent up to and
including it, divided by the source's target. Sorted by finish time, the
sources advance in proportion to their targets, and the mix is the front of
that order that fits the total budget. A source may be sent more than once,
up to ``max_repeats`` times, in the same shuffled order.

Text is never shuffled: only (source, shuffle key, size) rows are. Running
totals are taken in two levels, over fixed ranges of the sort key and then
inside each range, so a source holding most documents is spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.llm.tables import small, stored, word_count

WEIGHTS = (5, 2, 1)
KEY_RANGES_BITS = 12  # shuffle keys are summed in 2**12 ranges per source
SLOT_ROWS = 50_000  # virtual time is cut into slots of about so many documents


def source_targets(sizes: DataFrame, weights: tuple[float, ...], budget_share: float, max_repeats: int) -> DataFrame:
    """Target words of every source: ``source``, ``source_size``, ``target``.

    ``sizes`` has ``source`` and ``size``. Sources sorted by code point, null
    last, take the weights in turn and share ``budget_share`` of all words by
    weight. No target exceeds ``max_repeats`` times its source's size; what is
    above goes to the others by weight. That is a common level L with target =
    min(limit, weight * L): sources are sorted by the level at which they fill
    up, and L is the first one that its own source does not reach.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (F.row_number().over(by_name) - 1) % len(weights) + 1)
    totals = totals.select("source", "source_size", weight.alias("weight"),
                           (F.col("source_size") * max_repeats).cast("double").alias("limit"))
    before = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    full = F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    budget = F.sum("source_size").over(everything) * F.lit(float(budget_share))
    levels = totals.withColumn("level", (budget - full) / weight_left)
    fills_at = F.col("limit") / F.col("weight")
    reached = F.min(F.when(F.col("level") <= fills_at, F.struct(fills_at.alias("at"), F.col("source").isNull(), "source",
                                                                "level"))).over(everything)["level"]
    target = F.least(F.col("limit"), F.coalesce(F.col("weight") * reached, F.col("limit")))
    return levels.select("source", "source_size", target.alias("target"))


def _range_starts(df: DataFrame, group: list[str], rng: str, value: str) -> DataFrame:
    """Sum of ``value`` in all earlier ranges of the same group, for every range."""
    earlier = Window.partitionBy(*group).orderBy(rng).rowsBetween(Window.unboundedPreceding, -1)
    sums = df.groupBy(*group, rng).agg(F.sum(value).alias("_sum"))
    return sums.select(*group, rng, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"), "_sum")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, budget_share: float = 1.5,
                max_repeats: int = 2, seed: int = 17, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """The columns of ``docs`` inside ``doc``, with what the mix takes of each row.

    Returns ``doc`` (struct of the input columns, whatever their names), ``size``
    (words), ``source_size``, ``target`` and ``copies`` (0 to ``max_repeats``).
    The order depends on ``id_col`` and ``seed`` only, so reruns agree. Each
    source comes within about one document of its target. Rows without words
    have size 0 and are never taken; rows that repeat an id are taken or left
    together; a null source is a source of its own; an empty table gives no rows.
    """
    spark = docs.sparkSession
    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("doc"))
    doc_id, source = F.col("doc")[id_col], F.col("doc")[source_col]
    key = F.xxhash64(F.lit(seed), doc_id)
    sized = stored(docs.select(F.col(f"`{source_col}`").alias("source"), F.col(f"`{id_col}`").alias("id"),
                               F.xxhash64(F.lit(seed), F.col(f"`{id_col}`")).alias("key"),
                               word_count(f"`{text_col}`").alias("size")), "mix-sizes")
    n_rows, n_words = sized.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    budget, slots_per_unit = F.lit(n_words * budget_share), 1024 + n_rows // SLOT_ROWS
    targets = stored(source_targets(sized, weights, budget_share, max_repeats)
                     .withColumn("lane", F.monotonically_increasing_id()), "mix-targets")
    targets = small(targets)

    # Words sent by the source up to each document, in shuffled order.
    queued = (sized.where("size > 0").join(targets, sized["source"].eqNullSafe(targets["source"]))
              .select("lane", "source_size", "target", "id", "key", "size",
                      F.shiftright("key", 64 - KEY_RANGES_BITS).alias("range")))
    order = Window.partitionBy("lane", "range").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    sent = (queued.join(_range_starts(queued, ["lane"], "range", "size"), ["lane", "range"])
            .withColumn("sent", F.col("_start") + F.sum("size").over(order)))
    finish = (F.col("sent") + (F.col("pass") - 1) * F.col("source_size")) / F.col("target")
    entries = stored(sent.withColumn("pass", F.explode(F.sequence(F.lit(1), F.lit(max_repeats))))
                     .select("lane", "pass", "key", "id", "size", finish.alias("finish"))
                     .withColumn("slot", F.floor(F.col("finish") * slots_per_unit)), "mix-entries")

    # The budget ends inside one slot of virtual time; only that slot is sorted.
    slots = _range_starts(entries.withColumn("all", F.lit(0)), ["all"], "slot", "size")
    last = slots.where(F.col("_start") + F.col("_sum") > budget).orderBy("slot").first()
    taken = entries
    if last is not None:
        in_slot = Window.orderBy("finish", "lane", "pass", "key", "id").rowsBetween(Window.unboundedPreceding, 0)
        edge = (entries.where(F.col("slot") == last["slot"])
                .withColumn("total", F.lit(last["_start"]) + F.sum("size").over(in_slot))
                .where(F.col("total") <= budget).drop("total"))
        taken = entries.where(F.col("slot") < last["slot"]).unionByName(edge)

    # Within a source and pass the mix takes a front of the shuffled order, so its last key says it all.
    ends = taken.groupBy("lane", "pass").agg(F.max(F.struct("key", "id")).alias("end"))
    ends = ends.groupBy("lane").agg(F.collect_list("end").alias("ends"))
    lanes = small(stored(targets.join(ends, "lane", "left"), "mix-ends"))
    place = F.struct(key.alias("key"), doc_id.alias("id"))
    copies = F.when(F.col("size") > 0, F.size(F.filter(F.coalesce("ends", F.array()), lambda end: end >= place))).otherwise(0)
    return (rows.withColumn("size", word_count(f"doc.`{text_col}`"))
            .join(lanes, source.eqNullSafe(lanes["source"]))
            .select("doc", "size", "source_size", "target", copies.alias("copies")))


def repeat_taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: every taken row with its own columns, once for each copy."""
    copies = mixed.where("copies > 0").select("doc", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    return copies.select("doc.*")
