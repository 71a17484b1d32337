"""Near duplicates: SuperMinHash signatures, banding, exact verification and union-find grouping.

1. Every text becomes its set of word shingles and a SuperMinHash signature.  Equal
   sets are one class from here on, whatever their number.
2. Signatures are cut into bands; classes that agree in a band are candidates.  In a
   band's group every class is compared with one of them, the hub, and not with all
   others.  A pair at the threshold is missed with a probability of about
   ``(1 - 0.8 ** 6) ** 40``, one in 190,000; more similar pairs far less often.
3. Candidates are verified on their full sets, and links are joined to components.
4. Groups whose members ended in several components get an exact second look: all
   members outside the group's main component are compared with all members, in
   blocks of bounded size.  Only links between components leave a block.

A link needs ``100 * intersection >= percent * union``.  Texts without words (NULL,
empty, blank) link with nothing.  A NULL id links with nothing either.  Rows with the
same id are one document that stands for all its texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.components import components
from sluice.llm.shared import written
from sluice.llm.superminhash import signatures
from sluice.llm.wordhash import mix, shingle_sets, text_blocks, words
from sluice.session import bound_batches, ship_package

BANDS = 40
BAND_RANKS = 6
BLOCK_MEMBERS = 500
BLOCK_BYTES = 1_000_000
_SKETCH = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"


def _sets(texts: pa.Array, shingle_words: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    for row, data, offsets in text_blocks(texts, BLOCK_BYTES):
        yield row, shingle_sets(words(data, offsets), shingle_words)


def _all_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    return [s for _, part in _sets(texts, shingle_words) for s in part]


def _long(values: np.ndarray) -> pa.Array:
    return pa.array(values.astype(np.uint64).view(np.int64))


def sketches(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """Per row: the size of its set, two hashes that identify the set, and a hash per band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).cast(pa.int64())
            for row, sets in _sets(batch.column(1), shingle_words):
                ranks = signatures(sets, BANDS * BAND_RANKS).reshape(len(sets), BANDS, BAND_RANKS)
                bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(sets), BANDS))
                for k in range(BAND_RANKS):
                    bands = mix(bands * np.uint64(5) + ranks[:, :, k])
                sums = [[np.sum(mix(s + np.uint64(k)), dtype=np.uint64) for s in sets] for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([
                    ids.slice(row, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                    *(_long(np.array(x, dtype=np.uint64)) for x in sums),
                    pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, _long(bands.ravel()))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "bands"])

    return docs.select(id_col, text_col).mapInArrow(sketch, _SKETCH)


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if min(len(a), len(b)) * 100 < percent * max(len(a), len(b)) or not len(a):
        return False
    both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
    return 100 * both >= percent * (len(a) + len(b) - both)


def _verify(pairs: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``member``, ``hub``) whose full sets are similar enough, as links ``a, b``."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            member, hub = (batch.column(i).to_numpy() for i in (0, 1))
            # Rows come in the order of their hubs: each hub's set is computed once.
            new = np.flatnonzero(np.diff(hub, prepend=hub[:1] - 1) != 0)
            hubs = _all_sets(batch.column(3).take(pa.array(new)), shingle_words)
            of = np.searchsorted(new, np.arange(len(hub)), side="right") - 1
            keep = np.array([_linked(s, hubs[of[row + i]], percent)
                             for row, sets in _sets(batch.column(2), shingle_words) for i, s in enumerate(sets)], dtype=bool)
            yield pa.RecordBatch.from_arrays([pa.array(member[keep]), pa.array(hub[keep])], ["a", "b"])

    joined = (pairs.join(texts.select(F.col("doc_id").alias("member"), F.col("text").alias("member_text")), "member")
              .join(texts.select(F.col("doc_id").alias("hub"), F.col("text").alias("hub_text")), "hub"))
    return joined.select("member", "hub", "member_text", "hub_text").mapInArrow(verify, "a long, b long")


def _cross_links(members: DataFrame, texts: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Links between the components that meet in a band's group; ``members`` has ``key, rep, root``."""
    groups = members.groupBy("key").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.mode("root").alias("main"),
                                        F.count("*").alias("n")).where("low < high").select("key", "main", "n")
    outside = members.join(groups, "key").withColumn("outside", F.col("root") != F.col("main"))
    counts = outside.groupBy("key").agg(F.count_if("outside").alias("m"))
    blocks = lambda n: F.ceil(F.col(n) / BLOCK_MEMBERS)
    own = lambda n, seed: F.pmod(F.xxhash64("rep", F.lit(seed)), blocks(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), blocks(n) - 1))
    placed = written(outside.join(counts, "key"), "open-groups")
    rows = placed.where("outside").withColumn("i", own("m", 1)).withColumn("j", every("n")).withColumn("side", F.lit(0))
    columns = placed.withColumn("j", own("n", 2)).withColumn("i", every("m")).withColumn("side", F.lit(1))
    cells = rows.unionByName(columns).select("key", "i", "j", "side", "rep", "root").join(
        texts.withColumnRenamed("doc_id", "rep"), "rep")

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.combine_chunks()
        sets = _all_sets(cell["text"].combine_chunks(), shingle_words)
        side, rep, root = (cell[c].to_numpy() for c in ("side", "rep", "root"))
        right = np.flatnonzero(side == 1)
        sizes = np.array([len(sets[i]) for i in right])
        items = np.concatenate([sets[i] for i in right]) if len(right) else np.zeros(0, np.uint64)
        order = np.argsort(items, kind="stable")
        items, owner = items[order], np.repeat(np.arange(len(right)), sizes)[order]
        a, b = [], []
        for i in np.flatnonzero(side == 0) if len(right) else []:
            low, high = np.searchsorted(items, sets[i], "left"), np.searchsorted(items, sets[i], "right")
            spans = high - low
            hits = np.repeat(high - np.cumsum(spans), spans) + np.arange(spans.sum())
            shared = np.bincount(owner[hits], minlength=len(right))
            linked = right[(100 * shared >= percent * (sizes + len(sets[i]) - shared)) & (root[right] != root[i])]
            for j in linked[np.unique(root[linked], return_index=True)[1]]:
                a.append(rep[i])
                b.append(rep[j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return cells.groupBy("key", "i", "j").applyInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5,
                    percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest id of its component."""
    ship_package(docs.sparkSession)
    bound_batches(docs.sparkSession)
    sketch = written(sketches(docs, id_col, text_col, shingle_words), "near-sketches")
    same_set = ["set_a", "set_b", "n_shingles"]
    classes = written(sketch.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*same_set).agg(
        F.min("doc_id").alias("rep"), F.first("bands").alias("bands")), "near-classes")

    members = classes.select("rep", F.explode("bands").alias("key"))
    # The hub is drawn anew in every band, so a class meets several members of a large group.
    turn = F.xxhash64("rep", "key")
    hubs = members.groupBy("key").agg(F.min_by("rep", turn).alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = written(members.join(hubs, "key").select("key", "rep", "hub"), "near-groups")
    pairs = groups.where("rep <> hub").select(F.greatest("rep", "hub").alias("member"), F.least("rep", "hub").alias("hub")).distinct()
    wanted = groups.select(F.col("rep").alias(id_col)).distinct()
    texts = written(docs.join(wanted, id_col, "left_semi").select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")), "near-texts")
    links = written(_verify(pairs, texts, shingle_words, percent), "near-links")
    roots = components(links)

    labelled = groups.join(roots, F.col("rep") == F.col("node"), "left").select("key", "rep", F.coalesce("root", "rep").alias("root"))
    more = written(_cross_links(labelled, texts, shingle_words, percent), "near-links")
    if not more.isEmpty():
        roots = components(links.unionByName(more))

    grouped = classes.drop("bands").join(roots, F.col("rep") == F.col("node"), "left").select(
        *same_set, F.coalesce("root", "rep").alias("root"))
    return sketch.drop("bands").join(grouped, same_set, "left").select(
        F.col("doc_id").alias(id_col), "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("root", "doc_id")).alias("component_id"))
