"""Rank all documents for each of a set of items, by the words that they share.

The search is reversed: the items' terms are indexed and broadcast, and the documents
stream past them once. Each task keeps the best documents of every item in a heap of
fixed size, and the heaps are merged at the end, so no item's matches are ever gathered.
A first pass counts what weighs the terms: how many documents there are, how long they
are, and how many hold each of the items' terms.

A term weighs ``1000 * ln((2 * N + 2) / (2 * df + 1))``, rounded down, for N documents
with terms of which df hold this one. In a document it counts
``1000000000 * tf / (1000 * tf + 8 * m)``, rounded down, so that repeats count ever less; m
grows with the document's length from ``100 - LENGTH_SHARE`` on and is about 100 on average.

Terms are runs of letters, digits and non-ASCII characters of the whole text, with A-Z
lower-cased. Null and empty texts have none: such documents are never found, such items
find nothing. Rows that share an item_id are one item with all their terms. Equal scores
are ranked by ascending doc_id, null first; repeated documents are ranked one after the
other. Other columns play no part. Items are searched in blocks of bounded size, each
block against all documents, so what is broadcast doesn't grow with them.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.containment import item_blocks
from hearth.llm.terms import term_pieces, whole_texts

BEST = 10
LENGTH_SHARE = 90


class TermIndex:
    """For each term of a block of items, the places of the items that hold it."""

    def __init__(self, block: list[tuple]):
        terms: dict = {}
        for item_id, text in block:
            terms.setdefault(item_id, set()).update(*term_pieces(text.encode()))
        self.item_ids = [item_id for item_id, held in terms.items() if held]
        holders: dict[bytes, list[int]] = {}
        for at, item_id in enumerate(self.item_ids):
            for term in terms[item_id]:
                holders.setdefault(term, []).append(at)
        self.places = {term: place for place, term in enumerate(holders)}
        self.holders = [np.array(items) for items in holders.values()]

    def occurrences(self, text: bytes) -> tuple[int, list[tuple[int, int]]]:
        """The number of the text's terms, and (place, occurrences) of those in the index."""
        counts: Counter = Counter()
        for terms in term_pieces(text):
            counts.update(terms)
        return counts.total(), [(self.places[term], counts[term]) for term in counts.keys() & self.places.keys()]


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` highest-scoring documents of (doc_id, text) for each item of (item_id, text).

    Returns item_id, rank, doc_id, score; fewer rows where fewer documents share a term.
    """
    kinds = {name: table.schema[name].dataType.simpleString() for table, name in ((docs, "doc_id"), (items, "item_id"))}
    id_kind = items.select("item_id").limit(0).toArrow().schema.field(0).type
    docs = docs.select("doc_id", "text")
    found = docs.sparkSession.createDataFrame([], f"item_id {kinds['item_id']}, doc_id {kinds['doc_id']}, score long")
    schema = found.schema
    # An item whose rows fall into two blocks would be ranked twice.
    items = items.select("item_id", "text").where("text IS NOT NULL").groupBy("item_id")
    items = items.agg(F.array_join(F.sort_array(F.collect_set("text")), " ").alias("text"))
    for block in item_blocks(items):
        index = docs.sparkSession.sparkContext.broadcast(TermIndex(block))
        weights, documents, length = _term_weights(docs, index)
        ids = pa.array(index.value.item_ids, id_kind)
        found = found.unionByName(docs.mapInArrow(_search(index, ids, weights, documents, length, best), schema))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_first("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).select(
        "item_id", "rank", "doc_id", "score"
    )


def _term_weights(docs: DataFrame, index) -> tuple[np.ndarray, int, int]:
    """Each indexed term's weight, the number of documents with terms, and all their terms."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The last two places count the documents and their terms.
        held = np.zeros(len(index.value.holders) + 2, np.int64)
        for batch in batches:
            for text in whole_texts(batch.column(0)):
                total, found = index.value.occurrences(text)
                held[[place for place, _ in found]] += 1
                held[-2:] += (total > 0, total)
        places = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(held[places])], ["place", "held"])

    totals = docs.select("text").mapInArrow(count, "place long, held long").groupBy("place").agg(F.sum("held"))
    held = np.zeros(len(index.value.holders) + 2, np.int64)
    for place, number in totals.collect():  # At most one row for each of the block's terms.
        held[place] = number
    *df, documents, length = held.tolist()
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in df]
    return np.array(weights, np.int64), documents, length


def _search(index, item_ids: pa.Array, weights: np.ndarray, documents: int, length: int, best: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holders = index.value.holders
        heaps: list[list] = [[] for _ in item_ids]
        # What a document must reach to enter an item's heap.
        least = np.ones(len(heaps), np.int64)
        scores = np.zeros(len(heaps), np.int64)
        kept_ids = None
        for batch in batches:
            doc_ids = batch.column("doc_id")
            kept_ids = doc_ids.type
            for at, text in enumerate(whole_texts(batch.column("text"))):
                total, found = index.value.occurrences(text)
                if not found:
                    continue
                m = 100 - LENGTH_SHARE + LENGTH_SHARE * total * documents // length
                scores[:] = 0
                for place, tf in found:
                    scores[holders[place]] += weights[place] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
                for item in np.flatnonzero(scores >= least):
                    doc_id = doc_ids[at].as_py()
                    # Of equal scores the smaller id is better, and null the best.
                    entry = (int(scores[item]), _Descending(doc_id), doc_id)
                    if len(heaps[item]) < best:
                        heapq.heappush(heaps[item], entry)
                    else:
                        heapq.heappushpop(heaps[item], entry)
                    if len(heaps[item]) == best:
                        least[item] = heaps[item][0][0]
        rows = [(item, doc_id, score) for item, heap in enumerate(heaps) for score, _, doc_id in heap]
        if rows:
            items, ids, values = zip(*rows)
            columns = [item_ids.take(pa.array(items)), pa.array(ids, kept_ids), pa.array(values, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["item_id", "doc_id", "score"])

    return search


class _Descending:
    """Orders ids from the largest to the smallest, and null last."""

    __slots__ = ("value",)

    def __init__(self, value):
        self.value = value

    def __eq__(self, other) -> bool:
        return self.value == other.value

    def __lt__(self, other) -> bool:
        if self.value is None or other.value is None:
            return other.value is None and self.value is not None
        return self.value > other.value


def item_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item, searched in all of them."""
    return best_documents(
        spark.read.parquet(f"{source_dir}/documents.parquet"), spark.read.parquet(f"{source_dir}/benchmark.parquet")
    )
