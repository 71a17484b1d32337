"""Find test items inside documents by a size-partitioned MinHash containment search.

An item is far shorter than the document that may hold it, so their similarity
says little; what counts is the share of the item's shingles that the document has.
Each item is sketched by the shingles that are smallest under a number of hash
functions, an even sample of its set.  The share of the sketch that occurs in a
document estimates the containment.  Items are partitioned by size: larger ones
get longer sketches and must be hit more often, so that a true containment at the
threshold is missed with a probability of about one in a million, and documents too
short to contain an item are not compared with it.  Candidates are then
verified on the full sets.

Words are runs of letters and digits in lower case; a shingle is five of them.  A
text with fewer words has its whole sequence as one shingle, so a very short item
is found only as a whole document.  NULL and empty texts contain nothing and are
contained in nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.shared import written

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Items of up to so many shingles, the hash functions of their sketch, and the least number of hits.
SIZE_CLASSES = ((64, 16, 3), (512, 32, 12), (None, 64, 34))
SKETCH_ROWS_PER_PASS = 1_000_000


def shingles(text: Column, size: int = SHINGLE_WORDS) -> Column:
    """Distinct hashes of all runs of ``size`` words."""
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def of(words: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.size(words) - size),
                           lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(size)]))
        return (F.when(F.size(words) >= size, F.array_distinct(runs))
                .when(F.size(words) > 0, F.array(F.xxhash64(F.array_join(words, " "))))
                .otherwise(F.array().cast("array<bigint>")))

    # Bound as a lambda's variable, the words are split once however the optimizer moves the expression.
    return F.get(F.transform(F.array(words), of), 0)


def _sketches(items: DataFrame) -> DataFrame:
    """``shingle``, ``item``, ``weight`` (hash functions that chose it), ``needed`` hits and ``size`` of the item."""
    def by_size(column: int) -> Column:
        small, middle, large = (c[column] for c in SIZE_CLASSES)
        return F.when(F.col("size") <= SIZE_CLASSES[0][0], small).when(F.col("size") <= SIZE_CLASSES[1][0], middle).otherwise(large)

    drawn = (items.select("item", "size", by_size(2).alias("needed"), F.explode("shingles").alias("shingle"))
             .withColumn("function", F.explode(F.sequence(F.lit(1), by_size(1)))))
    return (drawn.groupBy("item", "size", "needed", "function")
            .agg(F.min_by("shingle", F.xxhash64("shingle", "function")).alias("shingle"))
            .groupBy("item", "size", "needed", "shingle").agg(F.count("*").alias("weight")))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    threshold: float = CONTAINMENT) -> DataFrame:
    """Every document and test item of which it holds at least ``threshold``.

    Columns: the two ids, ``item_shingles``, ``shared_shingles`` and ``containment``.
    The items are the query set: their sketches are broadcast in passes of bounded
    size, each over all documents.
    """
    queries = written(items.select(F.col(item_col).alias("item"), shingles(F.col(item_text_col)).alias("shingles"))
                      .withColumn("size", F.size("shingles")), "test-items").where("size > 0")
    sketches = written(_sketches(queries), "test-item-sketches")
    passes = max(1, -(-sketches.count() // SKETCH_ROWS_PER_PASS))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    # explode_outer, as explode would have the optimizer compute all shingles once more for a filter.
    probes = rows.select("id", shingles(F.col("body")).alias("shingles")).select(
        "id", F.size("shingles").alias("n"), F.explode_outer("shingles").alias("shingle"))
    found = None
    for k in range(passes):
        part = sketches.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == k)
        hits = (probes.join(F.broadcast(part), "shingle").where(F.col("n") >= threshold * F.col("size"))
                .groupBy("id", "item", "needed").agg(F.sum("weight").alias("hits")).where("hits >= needed").select("id", "item"))
        found = hits if found is None else found.unionByName(hits)
    candidates = written(found, "test-item-candidates").alias("c")
    held = (rows.alias("d").join(candidates.groupBy("id").agg(F.collect_set("item").alias("items")).alias("c"),
                                 F.expr("d.id <=> c.id")).select("d.id", "body", "items"))
    pairs = held.select("id", shingles(F.col("body")).alias("shingles"), "items").select(
        "id", "shingles", F.explode_outer("items").alias("item")).alias("p")
    shared = F.size(F.array_intersect("p.shingles", "q.shingles"))
    return (pairs.join(queries.alias("q"), F.expr("p.item = q.item"))
            .select(F.col("id").alias(id_col), F.col("q.item").alias(item_col), F.col("size").alias("item_shingles"),
                    shared.alias("shared_shingles"))
            .where(F.col("shared_shingles") >= threshold * F.col("item_shingles"))
            .withColumn("containment", F.col("shared_shingles") / F.col("item_shingles")).distinct())
