"""Where jobs write: versioned table folders under a shared storage root.

Every write goes to a fresh folder that the writing run creates, so a job never
deletes or overwrites anything. A table's current version is the newest folder
whose Spark write finished (it holds ``_SUCCESS``). Readers therefore never see
a half-written table, and "replacing" a table means publishing a newer version.
Old versions stay until an operator removes them.

A table that changes a few years at a time keeps its rows in one folder per year. Its
versions then hold no rows but a manifest, which names the folder of each year.

The root is an explicit argument, or else a ``hearth`` folder under the
session's checkpoint directory (``spark.checkpoint.dir``), which a cluster
points at shared storage, or failing that under the SQL warehouse directory.
"""

from __future__ import annotations

import json
import time
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SUCCESS_MARKER = "_SUCCESS"
MANIFEST = "manifest.json"


def storage_root(spark: SparkSession, root: str | None = None) -> str:
    """The folder jobs write under: ``root``, else ``<checkpoint dir>/hearth``."""
    if root:
        return root.rstrip("/")
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.sql.warehouse.dir", None)
    if not base:
        raise ValueError("no storage root: pass one, or set spark.checkpoint.dir to a shared folder")
    return f"{base.rstrip('/')}/hearth"


def materialize(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's checkpoint directory and cut its lineage.

    A job that reads one intermediate several times computes it once, and a
    lost executor costs a re-read of the checkpoint, not a recomputation from
    the landed tables. The checkpoint directory is taken from the session
    (``spark.checkpoint.dir``), which a cluster points at shared storage.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        base = spark.conf.get("spark.checkpoint.dir", None)
        if not base:
            raise ValueError("set spark.checkpoint.dir to a shared folder to stage intermediates")
        sc.setCheckpointDir(base)
    return df.checkpoint(eager=True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(jpath))


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the data files at ``path``: the file itself, or those in the folder."""
    fs, jpath = _fs(spark, path)
    found = [str(s.getPath().toString()) for s in fs.listStatus(jpath) if s.isFile()]
    return sorted(f for f in found if not f.rsplit("/", 1)[1].startswith(("_", ".")))


def first_line(spark: SparkSession, path: str) -> str | None:
    """A text file's first line, decompressed where its name says so; None when it is empty."""
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(fs.getConf()).getCodec(jpath)
    stream = fs.open(jpath)
    try:
        reader = jvm.java.io.InputStreamReader(codec.createInputStream(stream) if codec else stream, "UTF-8")
        return jvm.java.io.BufferedReader(reader).readLine()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file atomically: write a hidden temporary name, then rename it.

    Raises ``FileExistsError`` when ``path`` exists, so of two writers only one succeeds.
    """
    fs, jpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(jpath.getParent(), f".{jpath.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    overwrite_nothing = spark.sparkContext._gateway.new_array(rename, 0)
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), fs.getConf())
    try:
        files.rename(fs.makeQualified(tmp), fs.makeQualified(jpath), overwrite_nothing)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            raise FileExistsError(path) from error
        raise


def read_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def new_version_name() -> str:
    """A version folder name that sorts by creation time."""
    return f"v-{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned tables under one root: ``<root>/<table>/<version>/``."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = storage_root(spark, root)

    def table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def new_version(self, table: str) -> str:
        return f"{self.table_dir(table)}/{new_version_name()}"

    def current(self, table: str) -> str | None:
        """Path of the newest completed version of ``table``, or None."""
        for name in reversed(list_children(self.spark, self.table_dir(table))):
            if name.startswith("v-") and exists(
                self.spark, f"{self.table_dir(table)}/{name}/{SUCCESS_MARKER}"
            ):
                return f"{self.table_dir(table)}/{name}"
        return None

    def write_parquet(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as a new version of ``table`` and return its folder."""
        path = self.new_version(table)
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def write_years(self, df: DataFrame, table: str) -> dict[str, str]:
        """Write ``df`` into one new folder per year, not yet part of any version; returns them by year.

        Rows of a year go to few files, however many tasks hold them.
        """
        folder = f"version={new_version_name()}"
        data = f"{self.table_dir(table)}/{_YEARS}/{folder}"
        df.hint("rebalance", "year").write.mode("errorifexists").partitionBy("year").parquet(data)
        names = [name for name in list_children(self.spark, data) if name.startswith("year=")]
        return {name.removeprefix("year="): f"{folder}/{name}" for name in names}

    def publish_years(self, table: str, folders: dict[str, str]) -> str:
        """Make these folders, by year, the new version of ``table``."""
        path = self.new_version(table)
        write_text(self.spark, f"{path}/{MANIFEST}", json.dumps(folders, sort_keys=True))
        write_text(self.spark, f"{path}/{SUCCESS_MARKER}", "")
        return path

    def write_csv(self, df: DataFrame, table: str) -> str:
        """Write ``df`` as CSV with a header, quoting so that any text reads back unchanged."""
        path = self.new_version(table)
        df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)
        return path


_YEARS = "years"


def year_folders(spark: SparkSession, path: str) -> dict[str, str] | None:
    """The folders, by year, that the version at ``path`` names; None when it holds its rows itself."""
    manifest = f"{path}/{MANIFEST}"
    return json.loads(read_text(spark, manifest)) if exists(spark, manifest) else None


def read_version(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a version of a table partitioned by year, in the column order of ``schema``."""
    folders = year_folders(spark, path)
    reader = spark.read.schema(schema)
    if folders is None:
        rows = reader.parquet(path)
    elif folders:
        data = f"{path.rsplit('/', 1)[0]}/{_YEARS}"
        rows = reader.option("basePath", data).parquet(*[f"{data}/{folder}" for folder in folders.values()])
    else:
        rows = spark.createDataFrame([], schema)
    return rows.select(*schema.fieldNames())


# CSV dialect used for every CSV the jobs write and read: header row, RFC 4180
# quote doubling, unquoted empty field for null and quoted "" for empty text.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# What stands for an unquoted empty field while reading, so that quoted "" stays empty text.
_NULL_WHILE_READING = "\x00null"


def read_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read CSV written with :data:`CSV_OPTIONS` using a declared schema, never inferring."""
    return (
        spark.read.schema(schema)
        .options(**CSV_OPTIONS)
        .option("nullValue", _NULL_WHILE_READING)
        .option("emptyValue", "")
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )


class CommitLog:
    """Numbered, atomically written JSON commits for jobs that update several tables at once.

    A commit names the table versions that belong together and what input they
    consumed. A run that stops before writing its commit leaves only unreferenced
    folders behind, so the next run starts again from the last commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def latest(self) -> tuple[int, dict] | None:
        names = [n for n in list_children(self.spark, self.path) if n.endswith(".json") and not n.startswith(".")]
        if not names:
            return None
        last = max(names, key=lambda n: int(n.split(".")[0]))
        return int(last.split(".")[0]), json.loads(read_text(self.spark, f"{self.path}/{last}"))

    def commit(self, number: int, content: dict) -> None:
        """Write commit ``number``; raises ``FileExistsError`` when another run has just done so."""
        write_text(self.spark, f"{self.path}/{number:012d}.json", json.dumps(content, sort_keys=True))
