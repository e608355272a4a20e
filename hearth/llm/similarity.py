"""Find groups of similar documents by exact Jaccard similarity of word shingles.

Two documents are linked when their sets of distinct five-word shingles have a Jaccard
similarity of at least 0.8. No link is lost:

1. Each set is a point: its shingles are hashed into ``GROUPS`` groups and counted. The
   sum of the coordinates' minima bounds how many shingles two sets can share. Every pair
   passes this bound before its texts are compared.
2. Equal sets are linked by a digest. Each other document is compared with the one likely
   original that shares most of its marks, which joins most copies at little cost.
3. What is left are links between the groups found so far. Shingles have one fixed order in
   which those of many documents come last. Two similar sets share one of their first
   ``n - ceil(0.8 n) + 1`` shingles; documents that share such a shingle form a block, and
   only blocks of more than one group are looked at.
4. In a small block, a leaf, documents are compared with each other. Sets that are similar
   meet in many blocks, so a pair that meets in too few is out before its points are read.
   A large block is searched through a tree of bounding boxes over its points: first the
   boxes, then the points in those that pass.

All text is used. A null, empty or white-space text has no shingles and no links; a text of
one to four words is a single shingle. Shingles are compared by 64-bit hashes. Rows with
equal doc_id count as one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.components import connected_components
from hearth.llm.staging import staged
from hearth.llm.words import shingle_sets, text_slices

GROUPS = 64
#: Shingles of each document by which near copies find a likely original.
MARKS = 8
#: Points under one bounding box, and in a small block.
LEAF = 64
#: Blocks of a document that are remembered, so that most pairs are looked at only once.
FIRST_BLOCKS = 32
#: Slots of the filter that spares most texts a shuffle; it has no more rows than this.
SLOTS = 1 << 19
#: A shingle counts as common from so many documents on. At most COMMON_KEPT of them are
#: told apart; the choice affects speed only, as any fixed order finds all links.
COMMON = 24
COMMON_IN_BATCH = 2
COMMON_KEPT = 1_000_000


def _sets(texts: pa.Array) -> list[np.ndarray]:
    return [found for a, b in text_slices(texts) for found in shingle_sets(texts.slice(a, b - a))]


def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of a few megabytes of text."""
    for batch in batches:
        for left, right in text_slices(batch.column("text")):
            yield batch.slice(left, right - left)


def common_shingles(docs: DataFrame) -> np.ndarray:
    """Shingles that many documents share, in ascending order."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen, parts = set(), [np.zeros(0, np.uint64)]
            for left, right in text_slices(batch.column("text")):
                new = {xxhash.xxh3_128_digest(x.tobytes()): x for x in shingle_sets(batch.column("text").slice(left, right - left))}
                parts.append(np.concatenate([np.zeros(0, np.uint64), *[x for digest, x in new.items() if digest not in seen]]))
                seen |= new.keys()
            # Sorted in place, so that no more than one copy is held.
            shingles = np.concatenate(parts)
            del parts
            shingles.sort()
            starts = np.flatnonzero(np.append(True, shingles[1:] != shingles[:-1])[: shingles.size])
            counts = np.diff(np.append(starts, shingles.size))
            often = counts >= COMMON_IN_BATCH
            yield pa.RecordBatch.from_arrays(
                [pa.array(shingles[starts[often]].view(np.int64)), pa.array(counts[often])], ["shingle", "n"]
            )

    found = (
        docs.select("text").mapInArrow(counted, "shingle long, n long")
        .groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= COMMON)
        .orderBy(F.desc("n"), "shingle").limit(COMMON_KEPT)
    )
    return np.sort(found.select("shingle").toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))


def document_points(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_shingles, digest, counts, marks, common_marks, plain, common.

    ``counts`` is the document's point. ``plain`` and ``common`` are the shingles that
    its blocks are named by. The marks are a few shingles of either kind that near copies
    are likely to share. Of equal sets in a task only the first has all these; ``digest``
    tells equal sets.
    """
    shared = docs.sparkSession.sparkContext.broadcast(common_shingles(docs))

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = shared.value
        seen: set[bytes] = set()
        for part in sliced(batches):
            rows = []
            for doc_id, found in zip(part.column("doc_id").to_pylist(), shingle_sets(part.column("text"))):
                digest = xxhash.xxh3_128_digest(found.tobytes()) if found.size else None
                if digest in seen or not found.size:
                    rows.append((doc_id, found.size, digest, None, [], [], [], []))
                    continue
                seen.add(digest)
                points = np.bincount((found >> np.uint64(20)).astype(np.int64) % GROUPS, minlength=GROUPS)
                often = np.zeros(found.size, bool)
                if common.size:
                    at = np.minimum(np.searchsorted(common, found), common.size - 1)
                    often = common[at] == found
                own = found[~often]
                marks = [x[np.unique(x % np.uint64(MARKS), return_index=True)[1]] for x in (own, found[often])]
                names = found.size - -(-4 * found.size // 5) + 1
                plain = own[:names]
                rest = found[often][: names - plain.size]
                rows.append((doc_id, found.size, digest, points, *(x.view(np.int64) for x in (*marks, plain, rest))))
            longs = pa.list_(pa.int64())
            kinds = [pa.int64(), pa.int32(), pa.binary(), pa.list_(pa.int32()), longs, longs, longs, longs]
            columns = zip(*rows) if rows else [[]] * 8
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(column), kind) for column, kind in zip(columns, kinds)],
                ["doc_id", "n_shingles", "digest", "counts", "marks", "common_marks", "plain", "common"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        described,
        "doc_id long, n_shingles int, digest binary, counts array<int>, marks array<long>, common_marks array<long>, "
        "plain array<long>, common array<long>",
    )


def shared_at_most(counts_a: Column | str, counts_b: Column | str) -> Column:
    """The sum of the coordinates' minima."""
    least = F.zip_with(counts_a, counts_b, lambda a, b: F.least(a, b))
    return F.aggregate(least, F.lit(0), lambda total, x: total + x)


def may_link(n_a: Column, counts_a: Column, n_b: Column, counts_b: Column) -> Column:
    """Whether two points allow a similarity of 0.8, by the sum of the coordinates' minima."""
    # Jaccard >= 4/5 means that the shared shingles are at least 4/9 of both sizes' sum.
    return like_size(n_a, n_b) & (9 * shared_at_most(counts_a, counts_b) >= 4 * (n_a + n_b))


def like_size(n_a: Column | str, n_b: Column | str) -> Column:
    """Whether sets of these sizes can have a similarity of 0.8."""
    return 5 * F.least(n_a, n_b) >= 4 * F.greatest(n_a, n_b)


def equal_sets(points: DataFrame) -> DataFrame:
    """Links (a, b) from each document to the one that stands for its equal sets."""
    known = points.where("digest IS NOT NULL").select("doc_id", "digest", F.col("counts").isNull().alias("bare"))
    first = known.groupBy("digest").agg(F.min(F.struct("bare", "doc_id")).alias("first"), F.count("*").alias("n"))
    return (
        known.join(first.where("n > 1"), "digest").where("doc_id <> first.doc_id")
        .select(F.col("doc_id").alias("a"), F.col("first.doc_id").alias("b"))
    )


def likely_originals(points: DataFrame, copies: DataFrame) -> DataFrame:
    """Pairs (a, b) of a likely original and a document that shares more marks with it than with others.

    Of the documents with a mark, the one with the fewest shingles of its own counts as the original.
    Common shingles are judged apart: they lead to the origin of a large group of copies, or of a passage.
    """
    known = ["doc_id", "n_shingles", F.size("plain").alias("n_plain")]
    marked = points.select(*known, F.explode("marks").alias("mark"), F.lit(False).alias("common")).unionByName(
        points.select(*known, F.explode("common_marks").alias("mark"), F.lit(True).alias("common"))
    )
    marked = staged(marked.join(copies.select(F.col("a").alias("doc_id")), "doc_id", "left_anti"), "similar-marks")
    first = marked.groupBy("mark").agg(F.min(F.struct("n_plain", "doc_id", "n_shingles")).alias("first"), F.count("*").alias("n"))
    return (
        marked.join(first.where("n > 1"), "mark")
        .where((F.col("doc_id") != F.col("first.doc_id")) & like_size("n_shingles", "first.n_shingles"))
        .groupBy("doc_id", "common", F.col("first.doc_id").alias("original")).agg(F.count("*").alias("met"))
        .groupBy("doc_id", "common").agg(F.max(F.struct("met", "original")).alias("best"))
        .select(F.col("best.original").alias("a"), F.col("doc_id").alias("b"))
    )


def block_members(points: DataFrame, copies: DataFrame, groups: DataFrame) -> DataFrame:
    """block, size, doc_id, n_shingles, component, reach for every block of two groups or more.

    ``reach`` bounds how many shingles the document shares with documents of other groups.
    """
    placed = groups.join(copies.select(F.col("a").alias("node"), F.lit(True).alias("copy")), "node", "left")
    standing = staged(
        points.where("counts IS NOT NULL").select("doc_id", "n_shingles", "plain", "common")
        .join(placed.withColumnRenamed("node", "doc_id"), "doc_id", "left").where("copy IS NULL")
        .select("doc_id", "n_shingles", "plain", "common", F.coalesce("component", "doc_id").alias("component")),
        "similar-standing",
    )
    blocks = staged(
        standing.select("component", F.explode(F.concat("plain", "common")).alias("block"))
        .groupBy("block").agg(F.count("*").cast("int").alias("size"), F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low < high").select("block", "size"),
        "similar-blocks",
    )
    known = ["doc_id", "n_shingles", "component"]
    named = standing.select(*known, F.explode("plain").alias("block"), F.lit(True).alias("plain")).unionByName(
        standing.select(*known, F.explode("common").alias("block"), F.lit(False).alias("plain"))
    )
    members = staged(named.join(blocks, "block"), "similar-members")
    # A document stands in a common block only when all its plain shingles name blocks too.
    # Those that no other group has can't be shared, which rules most strangers out.
    met = members.where("plain").groupBy("doc_id").agg(F.count("*").alias("met"))
    reach = F.col("n_shingles") - F.size("plain") + F.coalesce("met", F.lit(0))
    reaches = (
        standing.where(F.size("common") > 0).select("doc_id", "n_shingles", "plain").join(met, "doc_id", "left")
        .where(5 * reach >= 4 * F.col("n_shingles")).select("doc_id", reach.cast("int").alias("reach"))
    )
    in_plain = members.where("plain").withColumn("reach", F.lit(None).cast("int"))
    return in_plain.unionByName(members.where("NOT plain").join(reaches, "doc_id")).drop("plain")


def _possible(rows: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows whose key may be among the wanted ones; spares most others a shuffle."""
    slot = F.pmod(F.xxhash64(key), F.lit(SLOTS))
    slots = wanted.select(slot.alias("_slot")).distinct()
    return rows.withColumn("_slot", slot).join(F.broadcast(slots), "_slot", "left_semi").drop("_slot")


def _bounded(pairs: DataFrame, points: DataFrame) -> DataFrame:
    """Distinct pairs (a, b) whose points may be linked."""
    a = points.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("n_a"), F.col("counts").alias("counts_a"))
    b = points.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("n_b"), F.col("counts").alias("counts_b"))
    return (
        pairs.distinct().join(a, "a").join(b, "b")
        .where(may_link(F.col("n_a"), F.col("counts_a"), F.col("n_b"), F.col("counts_b")))
        .select("a", "b")
    )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows (a, b, text_a, text_b) whose texts are similar enough."""
    for batch in batches:
        for left, right in text_slices(batch.column("text_b")):
            part = batch.slice(left, right - left)
            originals = part.column("text_a").dictionary_encode("encode")
            sets_a, linked = _sets(originals.dictionary), []
            for i, found in zip(originals.indices.to_numpy(), _sets(part.column("text_b"))):
                other = sets_a[i]
                both = np.sort(np.concatenate([found, other]), kind="stable")
                n_shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * n_shared >= 80 * (both.size - n_shared))
            yield part.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))


def verified(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) whose sets have a Jaccard similarity of at least 0.8.

    Texts are shuffled, not their sets: they are smaller and can be compressed.
    """
    pairs = staged(pairs, "similar-pairs")

    def texts(side: str) -> DataFrame:
        own = docs.select(F.col("doc_id").cast("long").alias(side), F.col("text").alias(f"text_{side}"))
        return _possible(own, side, pairs.select(side))

    return pairs.join(texts("b"), "b").join(texts("a"), "a").select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a long, b long")


def _leaf_pairs(members: DataFrame) -> DataFrame:
    """Pairs that meet in enough small blocks to be similar."""
    small = members.where(F.col("size") <= LEAF)
    a, b = small.alias("a"), small.alias("b")
    met = (
        a.join(b, F.col("a.block") == F.col("b.block"))
        .where((F.col("a.doc_id") < F.col("b.doc_id")) & (F.col("a.component") != F.col("b.component")))
        .where(like_size("a.n_shingles", "b.n_shingles"))
        .groupBy(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b"))
        .agg(F.first("a.n_shingles").alias("n_a"), F.first("b.n_shingles").alias("n_b"), F.count("*").alias("met"))
    )
    elsewhere = staged(
        members.where(F.col("size") > LEAF).groupBy("doc_id").agg(F.count("*").alias("n_large")), "similar-large"
    )
    met = met.join(elsewhere.toDF("a", "large_a"), "a", "left").join(elsewhere.toDF("b", "large_b"), "b", "left")
    most_met = F.col("met") + F.least(F.coalesce("large_a", F.lit(0)), F.coalesce("large_b", F.lit(0)))
    # One of the two sets has all its names within the range that the other's names cover,
    # so whatever they don't both have there is not shared at all.
    unnamed = F.floor((4 * F.greatest("n_a", "n_b") + 4) / 5) - 1
    return met.where(9 * (unnamed + most_met) >= 4 * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def _box_pairs(members: DataFrame, points: DataFrame) -> DataFrame:
    """Pairs of a large block that are in different groups and whose points may be linked."""
    placed = members.where(F.col("size") > LEAF)
    main = placed.groupBy("block").agg(F.mode("component", True).alias("main"))
    placed = staged(placed.join(main, "block"), "similar-apart")

    # A pair that meets in several blocks is looked at in the first of them. What it fails
    # there holds in all. FIRST_BLOCKS bounds the width of a row; pairs are told apart below.
    first = placed.groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_list("block")), 1, FIRST_BLOCKS).alias("first_blocks"))
    earlier = F.filter("first_blocks", lambda x: x < F.col("block"))

    # Points of like size share boxes of about LEAF points.
    part = F.pmod(F.xxhash64("component"), F.ceil(F.col("size") / LEAF))
    inner = (
        placed.join(first, "doc_id").join(points.select("doc_id", "counts"), "doc_id")
        .withColumn("earlier", earlier).drop("first_blocks")
        .withColumn("box", F.struct(F.floor(F.log(1.1, "n_shingles")).alias("like"), part.alias("part")))
    )
    boxes = inner.groupBy("block", "box").agg(
        F.min("n_shingles").alias("n_least"), F.max("n_shingles").alias("n_most"),
        F.array(*[F.max(F.col("counts")[i]) for i in range(GROUPS)]).alias("most"),
    )
    outside = inner.where("component <> main").select(
        "block", F.col("doc_id").alias("a"), F.col("component").alias("component_a"),
        F.col("n_shingles").alias("n_a"), F.col("counts").alias("counts_a"), F.col("reach").alias("reach_a"),
        F.col("earlier").alias("earlier_a"),
    )
    open_boxes = outside.join(boxes, "block").where(
        like_size("n_a", F.greatest("n_least", F.least("n_most", "n_a")))
        & (9 * shared_at_most("counts_a", "most") >= 4 * (F.col("n_a") + F.col("n_least")))
    )
    inside = inner.select("block", "box", F.col("doc_id").alias("b"), "component", "main", "n_shingles", "counts", "reach", "earlier")
    return (
        open_boxes.join(inside, ["block", "box"])
        .where("component <> component_a AND (component = main OR a < b)")
        .where("NOT arrays_overlap(earlier, earlier_a)")
        .where("reach IS NULL OR 9 * least(reach, reach_a) >= 4 * (n_a + n_shingles)")
        .where(may_link(F.col("n_a"), F.col("counts_a"), F.col("n_shingles"), F.col("counts")))
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def similar_groups(docs: DataFrame) -> DataFrame:
    """Every document of (doc_id, text): doc_id, n_shingles, component_id.

    ``component_id`` is the smallest doc_id that links reach, itself included.
    """
    points = staged(document_points(docs), "similar-points")
    copies = staged(equal_sets(points), "similar-copies")
    near = verified(_bounded(likely_originals(points, copies), points), docs)
    groups = connected_components(near.unionByName(copies))
    members = staged(block_members(points, copies, groups), "similar-members")
    apart = _bounded(_leaf_pairs(members), points).unionByName(_box_pairs(members, points)).distinct()
    more = staged(verified(apart, docs), "similar-links")
    if not more.isEmpty():
        groups = connected_components(more.unionByName(groups.toDF("a", "b")))
    return points.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The document with the smallest doc_id of each group of similar ones, all columns kept."""
    dropped = similar_groups(docs).where("doc_id <> component_id").select(F.col("doc_id").alias("dropped"))
    # As one value, a row can't clash with the name used here.
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(dropped, F.col("row.doc_id") == F.col("dropped"), "left_anti").select("row.*")


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of similar documents among all documents."""
    return similar_groups(spark.read.parquet(f"{source_dir}/documents.parquet"))
