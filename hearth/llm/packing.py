"""Token files of fixed-width packed ids.

A token file is a folder of Parquet files. Each row is a block: some documents'
ids, one after the other, packed into the fewest bits that hold every id of the
vocabulary, with the documents' ids and the places where they end. With a fixed
width, the id at place i starts at bit ``i * width``, so any range can be read
without what comes before it, and a block is unpacked by numpy as a whole.

Documents lie in ascending doc_id order over all shards. A null text has only the
end id; a null doc_id comes first; documents of equal doc_id each keep their row.
A text longer than a block gets a block of its own.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.staging import new_folder
from hearth.llm.token_ids import text_encoder, tokenizer_json, with_end
from hearth.llm.words import text_slices

END_ID = 1
BLOCK_BYTES = 1 << 20
BLOCKS = (
    "shard int, before long, n_tokens long, width int, doc_ids binary, known binary, ends binary, packed binary"
)


def bit_width(vocabulary: int) -> int:
    """The fewest bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids as ``width`` bits each, lowest bits first; 64 ids fill ``width`` 8-byte words."""
    rows = -(-ids.size // 64)
    padded = np.zeros(rows * 64, np.uint64)
    padded[: ids.size] = ids
    padded = padded.reshape(rows, 64)
    out = np.zeros((rows, width), "<u8")
    for i in range(64):
        word, shift = divmod(i * width, 64)
        out[:, word] |= padded[:, i] << np.uint64(shift)
        if shift + width > 64:
            out[:, word + 1] |= padded[:, i] >> np.uint64(64 - shift)
    return out.tobytes()[: -(-ids.size * width // 8)]


def unpack(packed: bytes, width: int, start: int, stop: int) -> np.ndarray:
    """The ids from place ``start`` to ``stop``, reading only the bytes that hold them."""
    first = start // 64
    piece = packed[first * 8 * width : -(-stop // 64) * 8 * width]
    rows = -(-len(piece) // (8 * width))
    words = np.frombuffer(piece.ljust(rows * 8 * width, b"\0"), "<u8").reshape(rows, width)
    out = np.empty((rows, 64), np.uint32)
    mask = np.uint64((1 << width) - 1)
    for i in range(64):
        word, shift = divmod(i * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        out[:, i] = value & mask
    return out.reshape(-1)[start - first * 64 : stop - first * 64]


def write_token_file(docs: DataFrame, path: str, definition: str | None = None, end_id: int = END_ID) -> None:
    """Tokenize every whole text of (doc_id, text) and write the token file ``path``."""
    definition = definition or tokenizer_json()
    parsed = json.loads(definition)
    known = [*parsed["model"]["vocab"].values(), *(x["id"] for x in parsed.get("added_tokens", [])), end_id]
    width = bit_width(max(known) + 1)
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, before = text_encoder(shared.value), TaskContext.get().partitionId(), 0
        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id")
            for left, right in text_slices(texts, BLOCK_BYTES):
                ids, bounds = with_end(*encoder.encode(texts.slice(left, right - left)), end_id)
                own = doc_ids.slice(left, right - left)
                row = [
                    shard, before, ids.size, width, own.fill_null(0).to_numpy().astype("<i8").tobytes(),
                    own.is_valid().to_numpy(zero_copy_only=False).tobytes(), bounds[1:].astype("<i8").tobytes(),
                    pack(ids, width),
                ]
                before += ids.size
                yield pa.RecordBatch.from_arrays([pa.array([x]).cast(t) for x, t in zip(row, kinds)], names)

    names = [x.split()[0] for x in BLOCKS.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int64(), pa.int32(), *[pa.binary()] * 4]
    (
        docs.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(blocks, BLOCKS)
        .write.parquet(path)
    )


def read_token_file(spark: SparkSession, path: str) -> DataFrame:
    """One row per document: doc_id, start, n_tokens, ids_crc32.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the crc32
    of the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(BLOCKS).parquet(path)
    # One row for each task that wrote the file.
    shards = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = unpack(row["packed"], row["width"], 0, row["n_tokens"])
                ends = np.frombuffer(row["ends"], "<i8")
                starts = np.concatenate([[0], ends[:-1]])
                crcs = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts, ends)]
                unknown = ~np.frombuffer(row["known"], bool)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.frombuffer(row["doc_ids"], "<i8"), mask=unknown),
                        pa.array(starts + row["before"] + row["base"]),
                        pa.array(ends - starts),
                        pa.array(crcs, pa.int64()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids_crc32"],
                )

    return blocks.join(F.broadcast(shards), "shard").mapInArrow(
        documents, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as a token file and report what it holds of each."""
    path = new_folder(spark, "token-file")
    write_token_file(spark.read.parquet(f"{source_dir}/documents.parquet"), path)
    return read_token_file(spark, path)
