"""Find benchmark items inside documents, to keep test data out of training data.

An item is contained in a document when at least ``THRESHOLD`` of the item's distinct
five-word shingles occur there. The search compares MinHash sketches. A sketch of a
long document would hide a short item, so items are partitioned by size, and for each
size a document is read in tiles of that many shingles: an item that stands in a
document lies within two neighbouring tiles. Tile pairs that share one of ``HASHES``
minima with an item are candidates; the whole document's shingles then decide.
At 0.8 shared shingles a passage is overlooked with a chance below 1 in 10,000.

Items are searched in blocks of at most ``BLOCK_BYTES`` of text (a longer item stands
alone), each block against all documents, so what is broadcast doesn't grow with them.

An item or document of fewer than five words is one shingle and matches only its
equal. Null and empty texts match nothing. Equal rows are reported once each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.words import shingle_hashes, shingle_sets, text_slices, word_hashes

THRESHOLD = 0.8
HASHES = 28
BLOCK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20
_FACTORS = np.random.default_rng(11).integers(1 << 62, size=HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minima_source(shingles: np.ndarray, nth: int) -> np.ndarray:
    """The values whose minimum is a set's nth MinHash."""
    return ((shingles * _FACTORS[nth]) >> np.uint64(32)).astype(np.uint32)


def tile_size(shingles: int) -> int:
    """The size class of an item: the next power of the square root of two."""
    return int(np.ceil(2 ** (np.ceil(2 * np.log2(shingles) - 1e-9) / 2)))


class ItemIndex:
    """The MinHash values of a block of items, by size class."""

    def __init__(self, sets: list[np.ndarray]):
        self.sets = sets
        classes = defaultdict(list)
        for i, found in enumerate(sets):
            if found.size:
                classes[tile_size(found.size)].append(i)
        self.classes = []
        for size, members in sorted(classes.items()):
            values = np.array([[minima_source(sets[i], n).min() for i in members] for n in range(HASHES)])
            order = np.argsort(values, axis=1, kind="stable")
            values = np.take_along_axis(values, order, 1)
            seen = np.zeros((HASHES, 1 << 16), bool)
            for n in range(HASHES):
                seen[n, values[n] >> 16] = True
            self.classes.append((size, np.array(members)[order], values, seen))

    def candidates(self, shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Pairs (document, item) that share a minimum; documents lie between ``bounds``."""
        lengths = np.diff(bounds)
        grids = []
        for size, *_ in self.classes:
            tiles = -(-lengths // size)
            of = np.repeat(np.arange(lengths.size), tiles)
            within = np.arange(of.size) - np.repeat(np.cumsum(tiles) - tiles, tiles)
            grids.append((of, bounds[of] + within * size))
        pairs = []
        for n in range(HASHES if shingles.size else 0):
            hashed = minima_source(shingles, n)
            for (of, starts), (_, members, values, seen) in zip(grids, self.classes):
                least = np.minimum.reduceat(hashed, starts)
                joined = least.copy()
                np.minimum(least[:-1], least[1:], out=joined[:-1], where=of[:-1] == of[1:])
                tiles = np.flatnonzero(seen[n][joined >> 16])
                left = np.searchsorted(values[n], joined[tiles], "left")
                counts = np.searchsorted(values[n], joined[tiles], "right") - left
                for tile, at, count in zip(tiles[counts > 0], left[counts > 0], counts[counts > 0]):
                    pairs.append(np.column_stack([np.full(count, of[tile]), members[n][at : at + count]]))
        return np.unique(np.concatenate(pairs), axis=0) if pairs else np.zeros((0, 2), np.int64)


def item_blocks(items: DataFrame) -> Iterator[list[tuple]]:
    """(item_id, text) in blocks of bounded size, read one after the other."""
    block, size = [], 0
    for row in items.select("item_id", "text").where("text IS NOT NULL").toLocalIterator():
        length = len(row.text.encode())
        if block and size + length > BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += length
    if block:
        yield block


def contained_items(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Which items of (item_id, text) stand in which documents of (doc_id, text).

    Returns doc_id, item_id, n_shared, n_shingles (the item's), containment.
    """
    doc_kind, item_kind = docs.schema["doc_id"].dataType, items.schema["item_id"].dataType
    schema = (
        f"doc_id {doc_kind.simpleString()}, item_id {item_kind.simpleString()}, "
        "n_shared int, n_shingles int, containment double"
    )
    id_kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    context = docs.sparkSession.sparkContext
    results = []
    for block in item_blocks(items):
        ids = [item_id for item_id, _ in block]
        index = ItemIndex(list(shingle_sets(pa.array([text for _, text in block], pa.string()))))
        search = _search(context.broadcast((pa.array(ids, id_kind), index)), threshold)
        results.append(docs.select("doc_id", "text").mapInArrow(search, schema))
    found = results[0] if results else docs.sparkSession.createDataFrame([], schema)
    for more in results[1:]:
        found = found.unionByName(more)
    return found


def _search(shared, threshold: float):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, index = shared.value
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for left, right in text_slices(texts, _SLICE_BYTES):
                words, ends = word_hashes(texts.slice(left, right - left))
                parts = [shingle_hashes(words[a:b]) for a, b in zip(ends[:-1], ends[1:])]
                bounds = np.concatenate([[0], np.cumsum([part.size for part in parts])])
                found = []
                for doc, item in index.candidates(np.concatenate(parts), bounds):
                    wanted = index.sets[item]
                    n_shared = int(np.isin(wanted, parts[doc]).sum())
                    if n_shared >= threshold * wanted.size:
                        found.append((left + doc, item, n_shared, wanted.size))
                if found:
                    docs_at, items_at, n_shared, sizes = map(np.array, zip(*found))
                    yield pa.RecordBatch.from_arrays(
                        [
                            doc_ids.take(pa.array(docs_at)),
                            ids.take(pa.array(items_at)),
                            pa.array(n_shared, pa.int32()),
                            pa.array(sizes, pa.int32()),
                            pa.array(n_shared / sizes),
                        ],
                        ["doc_id", "item_id", "n_shared", "n_shingles", "containment"],
                    )

    return search


def without_leaks(docs: DataFrame, items: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that contain no item, all columns kept."""
    leaked = contained_items(docs, items, threshold).select(F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs.doc_id.eqNullSafe(leaked["_leaked"]), "left_anti")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items found in all documents."""
    return contained_items(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
