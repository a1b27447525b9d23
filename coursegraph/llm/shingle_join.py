"""Documents joined by the Jaccard similarity of their five-word shingles, exact at every size.

The join tells small sets from large ones. Of two sets that are alike enough,
ordered from rare to common shingles, both must hold their first two common
shingles near the front. A small set therefore lists every pair of shingles of
its front, and small sets meet where a listed pair is equal. A large set would
list too many pairs: it scans the inverted lists of the single shingles in its
front. The boundary between the two is the size at which the counted cost of
listing and scanning all sets is least.

Before that, a set is dropped if other sets hold too few of its lowest-hashed
shingles; most texts have no near copy and end here. Where many copies of a
text gather around one key, each is first compared with a single one of them, and
only sets that are still apart meet in the full join. So a large group never gives
all its pairs, yet no link between different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coursegraph.llm.components import components
from coursegraph.llm.near_duplicates import set_hashes, shingle_sets
from coursegraph.llm.tables import map_batches, small, stored
from coursegraph.llm.text_arrays import text_groups
from coursegraph.operators.relational import spread_join

ROWS_AT_ONCE = 500_000  # shingles that a task hands on together
LOW_PART = 20  # a set's lowest-hashed shingles are as many as it may lack, and this part of it more
SIZE_STEPS = 4  # sizes that the boundary is chosen from, for every doubling
SINGLE = "set long, n long, shingle long"


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Size and hashes of every text's shingle set."""
    for batch in batches:
        for row, texts in text_groups(batch.column(1)):
            hashes, sizes = shingle_sets(texts)
            set_a, set_b = set_hashes(hashes, sizes)
            yield {"id": batch.column(0).slice(row, texts.n), "n": sizes, "set_a": set_a, "set_b": set_b}


def _sets(percent: int | None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    """Shingle sets; with ``percent``, only their lowest-hashed part: what a set alike enough may lack and must share."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            wanted = np.stack([batch.column(i).to_numpy() for i in (2, 3)])
            for row, texts in text_groups(batch.column(4)):
                hashes, sizes = shingle_sets(texts)
                # Where an id comes back with other texts, only the text of this class counts.
                right = np.flatnonzero((np.stack(set_hashes(hashes, sizes)) == wanted[:, row:row + texts.n]).all(axis=0))
                ends, shingles = np.cumsum(sizes), []
                for end, n in zip(ends[right].tolist(), sizes[right].tolist(), strict=True):
                    taken = n if percent is None else min(n, n + -percent * n // 100 + 1 + n // LOW_PART)
                    shingles.append(hashes[end - n:end - n + taken].tobytes())
                at = pa.array(row + right)
                yield {"set": batch.column(0).take(at), "n": batch.column(1).take(at), "shingles": shingles}
    return work


def _read_sets(texts: DataFrame, classes: DataFrame, percent: int | None = None) -> DataFrame:
    """``set``, ``n`` and ``shingles`` of every class, from the text of its smallest id."""
    asked = small(classes.select("id", "set", "n", "set_a", "set_b"), 1_000_000)
    rows = texts.join(asked, "id").select("set", "n", "set_a", "set_b", "text")
    return map_batches(rows, _sets(percent), "set long, n long, shingles binary")


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row of ``set``, ``n`` and ``shingle`` for each shingle."""
    for batch in batches:
        numbers, sizes, sets = batch.column(0).to_numpy(), batch.column(1).to_numpy(), batch.column(2)
        first = 0
        while first < len(sets):
            found, rows, last = [], 0, first
            while last < len(sets) and rows < ROWS_AT_ONCE:
                found.append(np.frombuffer(sets[last].as_buffer(), np.int64))
                rows, last = rows + len(found[-1]), last + 1
            times = [len(f) for f in found]
            yield {"set": np.repeat(numbers[first:last], times), "n": np.repeat(sizes[first:last], times), "shingle": np.concatenate(found)}
            first = last


def _with_partners(texts: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """The classes of which other sets hold enough of the lowest-hashed shingles."""
    low = stored(map_batches(_read_sets(texts, classes, percent), _single, SINGLE), "low-shingles")
    shared = low.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1").select("shingle")
    enough = low.join(shared, "shingle", "left_semi").groupBy("set", "n").agg(F.count(F.lit(1)).alias("shared"))
    return classes.join(enough.where(f"shared >= 1 + n div {LOW_PART}").select("set"), "set", "left_semi")


def _fronts(sets: DataFrame, percent: int) -> DataFrame:
    """The shingles at which a pair of sets can have one of its first two in common.

    ``uses`` is the number of sets that hold the shingle, ``left`` the number of shared
    shingles from it on, and ``shared`` that of the whole set.
    """
    rows = map_batches(sets, _single, SINGLE)
    uses = rows.groupBy("shingle").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    one = Window.partitionBy("set")
    rows = rows.join(uses, "shingle").withColumn("left", F.row_number().over(one.orderBy(F.desc("uses"), "shingle")))
    return stored(rows.withColumn("shared", F.count(F.lit(1)).over(one)).where(f"100 * (left + 1) >= {percent} * n"), "fronts")


def _boundary(fronts: DataFrame) -> float:
    """The set size up to which pairs are listed, so that listed pairs and scanned entries are fewest in all."""
    per_set = fronts.groupBy("set", "n").agg(F.count(F.lit(1)).alias("front"), F.sum("uses").alias("scanned"))
    step = F.floor(F.log2("n") * SIZE_STEPS).alias("step")
    costs = per_set.groupBy(step).agg(F.sum(F.expr("front * (front - 1) / 2")).alias("listed"), F.sum("scanned").alias("scanned"))
    costs = sorted(costs.collect())  # a few rows for every doubling of the size
    best, best_cost, cost = 0.0, sum(c.scanned for c in costs), sum(c.scanned for c in costs)
    for c in costs:
        cost += c.listed - c.scanned
        if cost <= best_cost:
            best, best_cost = 2 ** ((c.step + 1) / SIZE_STEPS), cost
    return best


def _entries(fronts: DataFrame, percent: int, boundary: float) -> DataFrame:
    """Keys under which the sets of a pair meet: pairs of shingles among small sets, single shingles with a large one.

    An entry is ``lesser`` or ``greater`` if it can serve the smaller or the larger
    set of a pair (both, for many).
    """
    lesser, greater = f"{100 + percent} * {{}} >= {2 * percent} * n", f"100 * {{}} >= {percent} * n"
    columns = ["set", "n", "shared", "left"]
    front = fronts.where(F.col("n") < boundary).groupBy("set", "n", "shared").agg(
        F.sort_array(F.collect_list(F.struct("left", "shingle")), asc=False).alias("front"))
    pairs = front.select("set", "n", "shared", "front", F.posexplode("front").alias("place", "one")).select(
        "set", "n", "shared", "one", F.explode(F.expr("slice(front, place + 2, size(front))")).alias("two"))
    listed = pairs.select(F.xxhash64("one.shingle", "two.shingle").alias("key"), "set", "n", "shared", F.col("one.left").alias("left"),
                          F.expr(lesser.format("least(one.left, two.left + 1)")).alias("lesser"),
                          F.expr(greater.format("least(one.left, two.left + 1)")).alias("greater"))
    # The smaller set of a pair with a large one may itself be just below the boundary.
    scanned = fronts.where(F.col("n") * 100 >= boundary * percent).select(
        F.xxhash64("shingle").alias("key"), *columns, F.expr(lesser.format("left")).alias("lesser"),
        (F.expr(greater.format("left")) & (F.col("n") >= boundary)).alias("greater"))
    return stored(listed.unionByName(scanned).where("lesser or greater"), "entries")


def _can_link(percent: int) -> str:
    """Whether sets ``a`` and ``b`` that meet at a key can be alike enough by their sizes and by what follows the key."""
    return (f"100 * least(n_a, n_b) >= {percent} * greatest(n_a, n_b) "
            f"and {100 + percent} * least(left_a, left_b) >= {percent} * (n_a + n_b)")


def _nearest_original(entries: DataFrame, percent: int) -> DataFrame:
    """Every set paired with one other of each of its keys: the one that shares the largest part of itself.

    In a group of edited copies that is the text they come from, or one close to it.
    """
    chosen = entries.groupBy("key").agg(F.max(F.struct(
        (F.col("shared") / F.col("n")).alias("part"), F.col("set").alias("b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"))).alias("best"))
    met = entries.select("key", F.col("set").alias("a"), F.col("n").alias("n_a"), F.col("left").alias("left_a")).join(
        chosen.select("key", "best.b", "best.n_b", "best.left_b"), "key")
    return met.where(f"a <> b and {_can_link(percent)}").select("a", "b").distinct()


def _still_apart(entries: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs that meet at a key, can be alike enough and are not joined yet."""
    rows = entries.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    most = rows.groupBy("key", "root").agg(F.count(F.lit(1)).alias("uses")).groupBy("key").agg(
        F.max(F.struct("uses", "root"))["root"].alias("main"), F.count(F.lit(1)).alias("roots")).where("roots > 1")
    rows = stored(rows.join(most.select("key", "main"), "key").withColumn("in_main", F.col("root") == F.col("main")).drop("main"), "apart")
    # Sets of the root that most sets of a key belong to meet only those of other roots.
    smaller = rows.where("lesser").select(
        "key", F.col("set").alias("a"), F.col("root").alias("root_a"), F.col("n").alias("n_a"), F.col("left").alias("left_a"),
        F.explode(F.when(F.col("in_main"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("in_main"))
    larger = rows.where("greater").select(
        "key", "in_main", F.col("set").alias("b"), F.col("root").alias("root_b"), F.col("n").alias("n_b"), F.col("left").alias("left_b"))
    met = spread_join(smaller, larger, ["key", "in_main"], "a")
    return met.where(f"root_a <> root_b and (n_a < n_b or n_a = n_b and a < b) and {_can_link(percent)}").select("a", "b").distinct()


def _alike(percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]:
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            linked = []
            for one, other in zip(batch.column(2), batch.column(3), strict=True):
                one, other = np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
                common = len(np.intersect1d(one, other, assume_unique=True))
                linked.append(100 * common >= percent * (len(one) + len(other) - common))
            linked = pa.array(linked, pa.bool_())
            yield {"a": batch.column(0).filter(linked), "b": batch.column(1).filter(linked)}
    return work


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs whose full sets are alike enough."""
    pairs = stored(pairs, "pairs")
    one = sets.select(F.col("set").alias("a"), F.col("shingles").alias("one"))
    other = sets.select(F.col("set").alias("b"), F.col("shingles").alias("other"))
    both = pairs.join(one, "a").join(other, "b").select("a", "b", "one", "other")
    return stored(map_batches(both, _alike(percent), "a long, b long"), "links")


def linked_documents(docs: DataFrame, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents linked by 100 * intersection >= ``percent`` * union of their shingle sets.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that links
    lead to. Letters A-Z count as lower case; a text of fewer than five words is one
    shingle. Null texts and texts without words are linked with nothing and keep their own id. Rows that
    repeat an id are judged one by one, and a row without an id only joins the
    group of its exact copies.
    ``percent`` must be above 50.
    """
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    made = stored(map_batches(texts, _summaries, "id long, n long, set_a long, set_b long"), "set-sizes")

    # Equal sets are one class.
    classes = made.where("n > 0").groupBy("set_a", "set_b").agg(F.first("n").alias("n"), F.min("id").alias("id")).where("id is not null")
    classes = stored(classes.withColumn("set", F.monotonically_increasing_id()), "classes")
    searched = stored(_with_partners(texts, classes, percent), "searched")
    sets = stored(_read_sets(texts, searched).dropDuplicates(["set"]), "sets")
    fronts = _fronts(sets, percent)
    entries = _entries(fronts, percent, _boundary(fronts))
    near = _links(_nearest_original(entries, percent), sets, percent)
    roots = components(near).select(F.col("id").alias("set"), "root")
    far = _links(_still_apart(entries, roots, percent), sets, percent)
    roots = components(near.unionByName(far)).select(F.col("id").alias("set"), "root")

    classes = classes.join(roots, "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = classes.groupBy("root").agg(F.min("id").alias("component_id"))
    named = classes.join(names, "root").select("set_a", "set_b", "component_id")
    return made.join(named, ["set_a", "set_b"], "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
