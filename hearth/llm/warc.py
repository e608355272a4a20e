"""Write web pages as WARC archives and read archives back in parallel.

An archive is cut into splits at any byte, and a split may begin inside a page that
itself quotes an archive. So the reader takes every line with ``WARC/1.`` for a possible record and
checks the chain: a record's length says where its successor must start, and only what is
reached from the file's start is a record. Each split follows its own candidates to where
they leave it; pointer jumping over these exits, in as many rounds as the logarithm of a
file's splits, then finds where each split is entered.

Writing: pages with equal payloads are stored once. The one with the largest page_id is a
response, the others are revisits that refer to it and hold no payload. A null html is an
empty payload. Rows with equal page_id and equal payload are all responses. Null ids come
first and read back as null; a page without url has no target URI. Line breaks and spaces
in an url are percent-encoded. Further columns play no part.

Reading: a record that is cut off or has no valid length ends its file; what follows isn't
reachable and is left out. A record may be as long as a binary value can be.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.llm.staging import new_folder, staged

MAGIC = "WARC/1."
#: What the reader looks for; no header field can hold it, a payload can.
_MARK = "\n" + MAGIC
_LINE = "\r\n"
_GAP = _LINE * 2
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LONGEST = 2**31 - 1
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(data: Column) -> Column:
    """A SHA-1 as archives write it: 32 upper-case base32 letters."""
    digest = F.sha1(data)
    # Five hexadecimal digits are four letters.
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", _BASE32)


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def _page_id(record_id: str) -> Column:
    return F.expr(f"try_cast(regexp_extract({record_id}, '^<urn:page:(.*)>$', 1) AS long)")


def write_archive(pages: DataFrame, path: str, least_bytes: int = 0, written_at: Column | None = None) -> None:
    """Write (page_id, url, html) as uncompressed WARC 1.1 files in the new folder ``path``.

    Payloads under ``least_bytes`` are stored each time.
    """
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", "url", html.alias("html"), F.unhex(F.sha2(html, 256)).alias("key"))
    # Stored, so that its small size is known when it meets the payloads.
    repeated = staged(
        keyed.where(F.octet_length("html") >= least_bytes)
        .groupBy("key")
        .agg(F.max("page_id").alias("first_id"), F.count("*").alias("held"))
        .where("held > 1")
        .select("key", "first_id"),
        "warc-repeated",
    )
    length = F.octet_length("html").cast("string")
    revisit = F.col("first_id").isNotNull() & ~F.col("first_id").eqNullSafe(F.col("page_id"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), length, F.lit(_GAP))
    uri = F.col("url")
    for plain, encoded in ((" ", "%20"), ("\r", "%0D"), ("\n", "%0A")):
        uri = F.replace(uri, F.lit(plain), F.lit(encoded))
    block = F.when(revisit, http).otherwise(F.concat(http, "html"))
    fields = [
        ("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        ("WARC-Record-ID", _record_id(F.col("page_id"))),
        ("WARC-Date", F.date_format(written_at if written_at is not None else F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        ("WARC-Target-URI", uri),
        ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32_sha1(F.col("html")))),
        ("WARC-Refers-To", F.when(revisit, _record_id(F.col("first_id")))),
        ("WARC-Profile", F.when(revisit, _PROFILE)),
        ("Content-Type", F.lit("application/http; msgtype=response")),
        ("Content-Length", F.octet_length(block).cast("string")),
    ]
    # concat_ws leaves out the fields that are null.
    head = F.concat_ws(_LINE, F.lit(f"{MAGIC}1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in fields])
    record = F.concat(head, F.lit(_GAP), block)
    keyed.join(repeated, "key", "left").select(record).write.option("lineSep", _GAP).text(path)


def _field(head: Column, name: str) -> Column:
    found = F.regexp_extract(head, rf"(?i)\r\n{name}:[ \t]*([^\r\n]*?)[ \t]*(?:\r\n|\z)", 1)
    return F.nullif(found, F.lit(""))


def _head(text: Column) -> Column:
    # The line break that ends a head may have gone into the next mark.
    return F.regexp_replace(F.substring_index(text, _GAP, 1), r"\r\n\r\z", "")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All records of the archives in ``path``, plain or gzipped.

    Returns record_type, record_id, target_uri, date, refers_to, payload_digest and
    block, the record's content as bytes.
    """
    value = F.col("value")
    at_start = F.startswith(value, F.lit(MAGIC))
    length = F.expr("try_cast(length AS long)")
    # A piece runs from one mark to the next. They are stored, so that each keeps its place.
    pieces = staged(
        spark.read.option("lineSep", _MARK)
        .text(path)
        .select(
            # Two files get one number with a chance of about 1 in 2**64.
            F.xxhash64("_metadata.file_path").alias("file"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("place"),
            (F.octet_length(value) + len(_MARK)).cast("long").alias("size"),
            # Only a file's first mark has no line before it and stays in the piece.
            F.when(at_start, 0).otherwise(len(MAGIC)).cast("long").alias("lead"),
            value,
        )
        .withColumn("length", _field(_head(value), "Content-Length"))
        .withColumn("reach", F.col("lead") + F.octet_length(_head(value)) + length + 2 * len(_GAP))
        .withColumn("value", value.cast("binary"))
        .drop("length"),
        "warc-pieces",
        compression="zstd",
    )
    others = staged(_other_pieces(pieces.drop("value")), "warc-other-pieces")
    whole = pieces.join(others, "place", "left_anti").select(value)
    in_order = F.sort_array(F.collect_list(F.struct("place", value.cast("string").alias("text"))))
    quoting = (
        pieces.join(others.where("record IS NOT NULL"), "place")
        .groupBy("record")
        .agg(F.array_join(F.transform(in_order, lambda x: x.text), _MARK).cast("binary").alias("value"))
        .select(value)
    )
    return _parsed(whole.unionByName(quoting))


def _parsed(records: DataFrame) -> DataFrame:
    head = _head(F.col("value").cast("string"))
    length = F.expr("try_cast(length AS int)")
    return (
        records.withColumn("length", _field(head, "Content-Length"))
        .withColumn("block", F.substring(F.col("value"), F.octet_length(head) + len(_GAP) + 1, length))
        .where(F.octet_length("block") == length)
        .select(
            _field(head, "WARC-Type").alias("record_type"),
            _field(head, "WARC-Record-ID").alias("record_id"),
            _field(head, "WARC-Target-URI").alias("target_uri"),
            F.try_to_timestamp(_field(head, "WARC-Date")).alias("date"),
            _field(head, "WARC-Refers-To").alias("refers_to"),
            _field(head, "WARC-Payload-Digest").alias("payload_digest"),
            "block",
        )
    )


def _other_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces that aren't one whole record: place, and the first place of their record.

    That is null for pieces that belong to no record.
    """
    splits = pieces.groupBy("file", "split").agg(F.sum("size").alias("held"))
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("file", "split", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("base"))
    chain = staged(pieces.join(splits, ["file", "split"]), "warc-chain")
    exits = chain.groupBy("file", "split").applyInPandas(_exits, "file long, split long, start long, exit long")
    exits = staged(exits, "warc-exits")
    entries = exits.join(_reached(exits), ["file", "start"]).select("file", "split", F.col("start").alias("entry"))
    unlike = (
        chain.join(entries, ["file", "split"], "left")
        .groupBy("file", "split")
        .applyInPandas(_unlike_pieces, "file long, place long, start long, until long")
    )
    # A record that quotes others owns the pieces up to its end.
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, 0)
    owner = F.last(F.when(F.col("until").isNotNull(), F.struct("place", "until")), ignorenulls=True).over(before)
    return unlike.withColumn("owner", owner).select(
        "place", F.when(F.col("start") < F.col("owner.until"), F.col("owner.place")).alias("record")
    )


def _reached(exits: DataFrame) -> DataFrame:
    """Where the chains from the files' starts enter their splits: file, start."""
    reached = exits.where("start = 0").select("file", "start")
    starts = exits.select("file", F.col("start").alias("exit"))
    jumps = exits.select("file", "start", "exit").join(starts, ["file", "exit"], "left_semi")
    met = jumps.select("file", F.col("exit").alias("start")).unionByName(reached)
    jumps = staged(jumps.join(met, ["file", "start"], "left_semi"), "warc-jumps")
    while not jumps.isEmpty():
        further = reached.join(jumps, ["file", "start"]).select("file", F.col("exit").alias("start"))
        reached = staged(reached.unionByName(further).distinct(), "warc-reached")
        # Twice the distance, until every jump would leave its file.
        onward = jumps.select("file", F.col("start").alias("exit"), F.col("exit").alias("end"))
        jumps = staged(jumps.join(onward, ["file", "exit"]).select("file", "start", F.col("end").alias("exit")), "warc-jumps")
    return reached


def _successors(rows: pd.DataFrame) -> tuple[pd.DataFrame, np.ndarray, np.ndarray, np.ndarray, int]:
    """A split's pieces in order, where each starts and should end, its successor here, and the split's end.

    The successor is the piece count when it lies beyond the split, and -1 when there is none.
    """
    rows = rows.sort_values("place")
    after = rows["base"].iloc[0] + rows["size"].cumsum().to_numpy()
    start = after - rows["size"].to_numpy() - rows["lead"].to_numpy()
    end = after[-1] - len(MAGIC)
    until = start + rows["reach"].fillna(-1).to_numpy().astype(np.int64)
    found = np.searchsorted(start, until)
    held = (until > start) & (start[np.minimum(found, start.size - 1)] == until)
    return rows, start, until, np.where(until >= end, start.size, np.where(held, found, -1)), end


def _exits(rows: pd.DataFrame) -> pd.DataFrame:
    """For each possible record of a split, where the chain from it leaves the split."""
    rows, start, until, successor, _ = _successors(rows)
    exits = np.full(start.size + 1, -1)
    for i in range(start.size - 1, -1, -1):
        exits[i] = until[i] if successor[i] == start.size else exits[successor[i]] if successor[i] >= 0 else -1
    found = pd.DataFrame({"file": rows["file"], "split": rows["split"], "start": start, "exit": exits[:-1]})
    # A file of one split is entered at its start only.
    return found[(found["start"] == 0) | (found["split"] > 0) | (found["exit"] >= 0)]


def _unlike_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    """The pieces of a split that aren't one whole record; ``until`` is set where a record starts."""
    rows, start, until, successor, end = _successors(rows)
    on_chain = np.zeros(start.size, bool)
    entry = rows["entry"].iloc[0]
    at = -1 if pd.isna(entry) else int(np.searchsorted(start, int(entry)))
    while 0 <= at < start.size:
        on_chain[at] = True
        at = successor[at]
    whole = on_chain & (until > start) & (until <= np.append(start[1:], end))
    found = pd.DataFrame({"file": rows["file"], "place": rows["place"], "start": start})
    found["until"] = pd.Series(until, rows.index, "Int64").where(on_chain & (until > start))
    return found[~whole]


def page_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages as archives and report what reading them back gives for each.

    Returns page_id, payload_bytes, payload_digest, record_type, refers_to, target_uri.
    A revisit's payload isn't stored; its size and digest stand in its headers.
    """
    path = new_folder(spark, "archive")
    write_archive(spark.read.parquet(f"{source_dir}/pages.parquet"), path)
    http = _head(F.col("block").cast("string"))
    payload = F.substring("block", F.octet_length(http) + len(_GAP) + 1, F.lit(_LONGEST))
    stored = F.col("record_type") == "response"
    return (
        read_archive(spark, path)
        .withColumn("payload", payload)
        .select(
            _page_id("record_id").alias("page_id"),
            F.when(stored, F.octet_length("payload")).otherwise(_field(http, "Content-Length")).cast("long").alias("payload_bytes"),
            F.when(stored, base32_sha1(F.col("payload")))
            .otherwise(F.regexp_extract("payload_digest", "^sha1:(.*)", 1))
            .alias("payload_digest"),
            "record_type",
            _page_id("refers_to").alias("refers_to"),
            "target_uri",
        )
    )
