"""Commits of whole folders on any Hadoop-compatible file system.

Spark writes the data; these helpers only decide when a write becomes visible:

* ``ObservationLog``: an append-only log made of batch folders. A batch can be read once its
  folder holds the ``_SUCCESS`` file that Spark writes last; nothing is renamed, so this holds on
  object stores too. A stopped run leaves a folder that no reader takes, and can simply be rerun.
* ``publish_version`` / ``read_current``: a table replaced in one step. Each version is a
  new folder; a numbered pointer file, created only if absent, makes it current, so
  readers see the old or the new version and never a mix.
"""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cirrus.schemas import same_columns


class FileSystem:
    """Thin access to the Hadoop FileSystem of a path (list, delete, small files)."""

    def __init__(self, spark: SparkSession, path: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(path).getFileSystem(conf)
        self._context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._fs.getUri(), conf)
        rename_option = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        self._keep_existing = spark.sparkContext._gateway.new_array(rename_option, 0)

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)

    def children(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return sorted(s.getPath().getName() for s in self._fs.listStatus(p))

    def size(self, path: str) -> int:
        """Bytes of a file, or of all files in a folder."""
        return self._fs.getContentSummary(self._Path(path)).getLength()

    def parents(self, pattern: str) -> list[str]:
        """Folders of all files that match a glob pattern."""
        return [f.getPath().getParent().toString() for f in self._fs.globStatus(self._Path(pattern)) or []]

    def create_text(self, path: str, text: str) -> bool:
        """Create a small file; False if it already exists (its appearance is the commit).

        The text is written under a hidden name first, so no reader finds the file half written.
        """
        folder, name = path.rsplit("/", 1)
        hidden = self._Path(f"{folder}/.{name}-{uuid.uuid4().hex[:8]}")
        out = self._fs.create(hidden, False)
        out.write(bytearray(text.encode("utf-8")))
        out.close()
        try:
            self._context.rename(hidden, self._Path(path), self._keep_existing)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" not in str(error.java_exception):
                raise
            self._fs.delete(hidden, False)
            return False
        return True

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._Path(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()


def observed_write(df: DataFrame, path: str, mode: str = "errorifexists",
                   partition_by: list[str] | None = None) -> int:
    """Write ``df`` as Parquet and return the number of rows the write itself saw."""
    obs = Observation(f"rows-{uuid.uuid4().hex[:8]}")
    writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return int(obs.get["rows"])


class ObservationLog:
    """Append-only log: read-only base tables plus committed batch folders, one writer at a time."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType,
                 base_paths: list[str] | None = None):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self.base_paths = list(base_paths or [])
        self.fs = FileSystem(spark, self.root)

    def commits(self) -> list[str]:
        """Folders of the committed batches in order, from the last that stands for all before it."""
        found = (self.fs.parents(f"{self.root}/commit-*/_SUCCESS")
                 + self.fs.parents(f"{self.root}/batches-*/_batch=*/_SUCCESS"))
        found.sort(key=self._number)
        whole = [i for i, path in enumerate(found) if path.endswith("-whole")]
        return found[whole[-1]:] if whole else found

    def _number(self, path: str) -> int:
        """Place of a batch in the log, from its folder's name."""
        return int(path[path.rindex("/_batch=") - 21 if "/_batch=" in path else path.rindex("/commit-") + 8:][:8])

    def _next(self) -> str:
        commits = self.commits()
        return f"{self._number(commits[-1]) + 1 if commits else 0:08d}-{uuid.uuid4().hex[:12]}"

    def read(self, extra: str | None = None) -> DataFrame:
        """All rows; ``extra`` declares columns that some batches hold besides the log's own (null in others)."""
        schema = self.schema if extra is None else T.StructType(self.schema.fields + T.StructType.fromDDL(extra).fields)
        paths = self.base_paths + self.commits()
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _check(self, batch: DataFrame) -> None:
        if not same_columns(batch.schema, self.schema):
            raise ValueError(f"batch schema {batch.schema.simpleString()} differs from "
                             f"log schema {self.schema.simpleString()}")

    def append(self, batch: DataFrame, extra: tuple[str, ...] = (), whole: bool = False, name: str = "") -> int:
        """Commit one batch; returns rows written. An empty batch commits nothing.

        The batch's column names and types must equal the log's, but for the ``extra`` ones, else nothing is
        written. With ``whole``, the batch takes the place of all earlier ones.
        """
        self._check(batch.drop(*extra))
        folder = f"{self.root}/commit-{self._next()}{name}{'-whole' if whole else ''}"
        rows = observed_write(batch, folder)
        if rows == 0:
            self.fs.delete(folder)
        return rows

    def append_once(self, batch: DataFrame, commit_id: str) -> int:
        """Commit ``batch`` under a fixed id; a replay of an id already committed is a no-op.

        Streaming micro-batches use their epoch as the id, so a batch re-run after a
        restart never appends twice.
        """
        if any(path.endswith(f".{commit_id}") for path in self.commits()):
            return 0
        return self.append(batch, name=f".{commit_id}")

    def prepare(self, batch: DataFrame) -> str | None:
        """Write one batch that readers don't see until ``commit`` is given its folder; None if it is empty."""
        self._check(batch)
        folder = f"{self.root}/batches-{self._next()}"
        batch.withColumn("_batch", F.lit("0")).write.partitionBy("_batch").parquet(folder)
        return f"{folder}/_batch=0" if self.fs.children(f"{folder}/_batch=0") else None

    def commit(self, folder: str) -> None:
        """Make a prepared batch readable."""
        self.fs.create_text(f"{folder}/_SUCCESS", "")

    def append_ordered(self, batches: DataFrame, batch_col: str, order: list) -> list[tuple[object, int]]:
        """Commit many batches in the given order, writing them all in one distributed job.

        ``batches`` holds every batch's rows tagged by ``batch_col``; each tag value is one
        batch. One job writes a folder per batch; the folders are then made readable one by one, in
        ``order``. Returns (batch, rows written) per batch, counted from the written files, so a
        batch that wrote nothing commits nothing and counts 0.
        """
        self._check(batches.drop(batch_col))
        folder = f"{self.root}/batches-{self._next()}"
        tagged = batches.withColumn("_batch", F.coalesce(F.col(batch_col).cast("string"), F.lit("null")))
        tagged.drop(batch_col).hint("rebalance", "_batch").write.partitionBy("_batch").parquet(folder)
        written = {r["_batch"]: int(r["rows"]) for r in self.spark.read.parquet(folder).groupBy(
            F.col("_batch").cast("string").alias("_batch")).agg(F.count(F.lit(1)).alias("rows")).collect()}
        out = []
        for value in order:
            key = "null" if value is None else str(value)
            if key in written:
                self.fs.create_text(f"{folder}/_batch={key}/_SUCCESS", "")
            out.append((value, written.get(key, 0)))
        return out


def publish_version(spark: SparkSession, df: DataFrame, table_dir: str,
                    partition_by: list[str] | None = None) -> tuple[str, int]:
    """Write a new version of a table and make it current in one step."""
    fs = FileSystem(spark, table_dir)
    version = f"{table_dir.rstrip('/')}/version-{uuid.uuid4().hex[:12]}"
    rows = observed_write(df, version, partition_by=partition_by)
    pointers = f"{table_dir.rstrip('/')}/_current"
    fs.mkdirs(pointers)
    existing = [int(n) for n in fs.children(pointers) if n.isdigit()]
    seq = (max(existing) + 1) if existing else 0
    if not fs.create_text(f"{pointers}/{seq:010d}", version):
        raise RuntimeError(f"concurrent publish of {table_dir}")
    return version, rows


def current_version(spark: SparkSession, table_dir: str) -> str | None:
    fs = FileSystem(spark, table_dir)
    pointers = f"{table_dir.rstrip('/')}/_current"
    seqs = [n for n in fs.children(pointers) if n.isdigit()]
    if not seqs:
        return None
    return fs.read_text(f"{pointers}/{max(seqs)}").strip()


def read_current(spark: SparkSession, table_dir: str, schema: T.StructType | None = None) -> DataFrame:
    path = current_version(spark, table_dir)
    if path is None:
        raise FileNotFoundError(f"no published version in {table_dir}")
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
