"""Find and remove passages that occur more than once in a corpus, to the byte.

A byte is removed when a string of ``LENGTH`` bytes covers it that also starts at any
other place, in the same or another document. Nothing shorter counts, and matches don't
cross documents. Strings are judged on the documents as they come in.

The whole corpus is never sorted. Each string of ``LENGTH`` bytes is named by one anchor,
the short sequence within it that has the smallest hash, so equal strings have equal
anchors. Neighbouring strings with one anchor make a stretch.

1. Anchors that occur once can't lie in repeated strings; most stretches end here.
2. Stretches that are equal as a whole are repeated as a whole.
3. The other stretches of an anchor agree in parts. One task has them all and derives
   from their Burrows-Wheeler transform which strings of full length they share.
4. A passage with very many surroundings gives its anchors more different stretches than
   one task can hold. The strings of full length in these are counted by their hashes,
   which spreads over all tasks.

A null text counts as empty. Rows with equal doc_id are treated as one document's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.bwt import repeated_starts
from hearth.llm.staging import staged
from hearth.llm.words import hash_spans, text_bytes, text_slices

LENGTH = 200
#: Long enough that unrelated texts hardly ever share an anchor, in a corpus of any size.
ANCHOR_BYTES = 64
#: The different stretches of an anchor are searched together up to so many bytes. Where
#: there are more, their strings are counted instead.
SEARCH_BYTES = 1 << 20
#: Anchors with fewer are searched together until they have so many, which fits into a cache.
_TOGETHER_BYTES = 1 << 18
_SLICE_BYTES = 1 << 20


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Each stretch's text, first byte, size in bytes, anchor hash and content hash."""
    width = min(ANCHOR_BYTES, length)
    starts = np.arange(max(0, data.size - width + 1))
    hashes = hash_spans(data, starts, starts + width)
    windows = data.size - length + 1
    if windows <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    # The lowest bits hold the place, so that the first of equal hashes wins.
    mask = np.uint64((1 << int(data.size).bit_length()) - 1)
    least, step, reach = hashes & ~mask | starts.astype(np.uint64), 1, length - width + 1
    while step * 2 <= reach:
        least = np.minimum(least[:-step], least[step:])
        step *= 2
    anchors = (np.minimum(least[:windows], least[reach - step : reach - step + windows]) & mask).astype(np.int64)

    room = np.maximum(0, np.diff(offsets) - length + 1)
    texts = np.repeat(np.arange(room.size), room)
    at = np.arange(texts.size) - np.repeat(np.cumsum(room) - room, room) + offsets[texts]
    first = np.flatnonzero(np.append(True, (anchors[at[1:]] != anchors[at[:-1]]) | (texts[1:] != texts[:-1]))[: at.size])
    last = np.append(first[1:], at.size) - 1
    low, high = at[first], at[last[: first.size]] + length
    return texts[first], low - offsets[texts[first]], high - low, hashes[anchors[low]], hash_spans(data, low, high)


def _pieces(texts: pa.Array, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Number of the first text, first byte in it, bytes and offsets of pieces of the texts.

    A very long text comes in several pieces. Each of its strings of ``length`` is in just one.
    """
    for left, right in text_slices(texts, _SLICE_BYTES):
        data, offsets = text_bytes(texts.slice(left, right - left))
        if right - left > 1 or data.size <= _SLICE_BYTES:
            yield left, 0, data, offsets
            continue
        for low in range(0, data.size - length + 1, _SLICE_BYTES):
            piece = data[low : low + _SLICE_BYTES + length - 1]
            yield left, low, piece, np.array([0, piece.size])


def _found_stretches(docs: DataFrame, length: int) -> DataFrame:
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, start, data, offsets in _pieces(batch.column("text"), length):
                texts, low, size, anchor, content = stretches(data, offsets, length)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").take(pa.array(left + texts)), pa.array(start + low, pa.int32()),
                        pa.array(size, pa.int32()), pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)),
                    ],
                    ["doc_id", "low", "size", "anchor", "content"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(found, "doc_id long, low int, size int, anchor long, content long")


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted stretches of each text."""
    for batch in batches:
        rows = []
        for text, wanted in zip(batch.column("text"), batch.column("wanted").to_pylist()):
            data = text.as_buffer().to_pybytes()
            rows += [(x["anchor"], x["content"], data[x["low"] : x["low"] + x["size"]]) for x in wanted]
        columns = zip(*rows) if rows else [[]] * 3
        kinds = [pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(column), kind) for column, kind in zip(columns, kinds)], ["anchor", "content", "bytes"]
        )


def _shared_parts(length: int):
    """Runs of repeated strings in each stretch; an anchor's stretches come one after the other."""

    def searched(rows: list[tuple]) -> pa.RecordBatch:
        text = np.frombuffer(b"".join(data + b"\0" for *_, data in rows), np.uint8).astype(np.int64) + 1
        ends = np.cumsum([len(data) + 1 for *_, data in rows])
        text[ends - 1] = 0
        marks = np.append(0, repeated_starts(text, length).astype(np.int8))
        changes = np.flatnonzero(np.diff(np.append(marks, 0))).reshape(-1, 2)
        of = np.searchsorted(ends, changes[:, 0], "right")
        base = np.append(0, ends)[of]
        return pa.RecordBatch.from_arrays(
            [
                pa.array([rows[i][0] for i in of], pa.int64()), pa.array([rows[i][1] for i in of], pa.int64()),
                pa.array(changes[:, 0] - base, pa.int32()), pa.array(changes[:, 1] - base + length - 1, pa.int32()),
            ],
            ["anchor", "content", "from", "to"],
        )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns]):
                if size >= _TOGETHER_BYTES and row[0] != rows[-1][0]:
                    yield searched(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[2])
        if rows:
            yield searched(rows)

    return search


def _counted_parts(stretched: DataFrame, length: int) -> DataFrame:
    """Like ``_shared_parts``, for any number of stretches to an anchor."""

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in text_slices(batch.column("bytes"), _SLICE_BYTES):
                own = batch.slice(left, right - left)
                data, offsets = text_bytes(own.column("bytes"))
                room = np.diff(offsets) - length + 1
                of = np.repeat(np.arange(room.size), room)
                at = np.arange(of.size) - np.repeat(np.cumsum(room) - room, room)
                hashes = hash_spans(data, at + offsets[of], at + offsets[of] + length)
                yield pa.RecordBatch.from_arrays(
                    [own.column("anchor").take(pa.array(of)), own.column("content").take(pa.array(of)), pa.array(at, pa.int32()), pa.array(hashes.view(np.int64))],
                    ["anchor", "content", "at", "string"],
                )

    found = stretched.mapInArrow(strings, "anchor long, content long, at int, string long")
    # Stored first, so that the join can split a string with very many places.
    repeated = staged(found.groupBy("string").count().where("count > 1").select("string"), "repeat-strings")
    # Neighbouring strings make one run.
    runs = F.zip_with(
        F.expr("filter(places, (x, i) -> i = 0 OR x > places[i - 1] + 1)"),
        F.expr("filter(places, (x, i) -> i = size(places) - 1 OR x < places[i + 1] - 1)"),
        lambda low, high: F.struct(low.alias("from"), (high + length).alias("to")),
    )
    return (
        found.join(repeated, "string", "left_semi")
        .groupBy("anchor", "content").agg(F.array_sort(F.collect_list("at")).alias("places"))
        .select("anchor", "content", F.explode(runs).alias("run"))
        .select("anchor", "content", "run.from", "run.to")
    )


def repeated_spans(docs: DataFrame, length: int = LENGTH, most: int = SEARCH_BYTES) -> DataFrame:
    """Byte ranges of (doc_id, text) covered by repeated strings: doc_id, from, to; they may overlap.

    An anchor whose different stretches have more than ``most`` bytes is searched by counting.
    """
    found = staged(_found_stretches(docs, length), "repeat-stretches")
    # Stored first, so that the join can split an anchor with very many stretches.
    repeated = staged(found.groupBy("anchor").count().where("count > 1").select("anchor"), "repeat-common")
    candidates = staged(found.join(repeated, "anchor"), "repeat-candidates")
    contents = staged(
        candidates.groupBy("anchor", "content")
        .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "low", "size")).alias("first")),
        "repeat-contents",
    )
    # Where each of an anchor's stretches is repeated as a whole, nothing is left to find.
    mixed = staged(
        contents.groupBy("anchor")
        .agg(F.count("*").alias("m"), F.min("n").alias("n"), F.sum("first.size").alias("bytes"))
        .where("m > 1 AND n = 1").select("anchor", "bytes"),
        "repeat-anchors",
    )

    def cut_out(anchors: DataFrame) -> DataFrame:
        """The different stretches of these anchors."""
        wanted = staged(
            contents.join(anchors, "anchor").groupBy(F.col("first.doc_id").alias("doc_id"))
            .agg(F.collect_list(F.struct("anchor", "content", F.col("first.low").alias("low"), F.col("first.size").alias("size"))).alias("wanted")),
            "repeat-wanted",
        )
        texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
        return texts.join(wanted, "doc_id").mapInArrow(_cut_out, "anchor long, content long, bytes binary")

    parts = (
        cut_out(mixed.where(F.col("bytes") <= most).select("anchor"))
        .repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_shared_parts(length), "anchor long, content long, from int, to int")
    )
    large = mixed.where(F.col("bytes") > most).select("anchor")
    if not large.isEmpty():
        # Few anchors can be large.
        parts = parts.unionByName(_counted_parts(staged(cut_out(F.broadcast(large)), "repeat-large"), length))
    alone = contents.where("n = 1").select("anchor", "content")
    partly = (
        candidates.join(parts.join(alone, ["anchor", "content"], "left_semi"), ["anchor", "content"])
        .select("doc_id", (F.col("low") + F.col("from")).alias("from"), (F.col("low") + F.col("to")).alias("to"))
    )
    wholly = (
        candidates.join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"], "left_semi")
        .select("doc_id", F.col("low").alias("from"), (F.col("low") + F.col("size")).alias("to"))
    )
    return wholly.unionByName(partly)


def joined(spans: list[dict]) -> list[list[int]]:
    """Overlapping or touching ranges made one, in order."""
    runs: list[list[int]] = []
    for low, high in sorted((x["from"], x["to"]) for x in spans):
        if runs and low <= runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], high)
        else:
            runs.append([low, high])
    return runs


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of each text of (doc_id, text): doc_id, n_bytes, n_removed, n_spans, kept.

    ``kept`` holds the remaining bytes; a cut may fall within a character.
    """
    spans = staged(
        repeated_spans(docs, length).groupBy(F.col("doc_id").alias("_of")).agg(F.collect_set(F.struct("from", "to")).alias("spans")),
        "repeat-spans",
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column("text"), batch.column("spans").to_pylist()):
                data, runs, kept, at = text.as_buffer().to_pybytes(), joined(found or []), [], 0
                for low, high in runs:
                    kept.append(data[at:low])
                    at = high
                kept.append(data[at:])
                rows.append((len(data), sum(b - a for a, b in runs), len(runs), b"".join(kept)))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *[pa.array(list(c), kind) for c, kind in zip(columns, kinds)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
            )

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return (
        texts.join(spans, F.col("doc_id") == F.col("_of"), "left").drop("_of")
        .mapInArrow(cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What removing repeated passages leaves of all documents, with a digest of the rest."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return without_repeats(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
