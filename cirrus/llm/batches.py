"""Running array functions over a DataFrame, one bounded Arrow batch at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cirrus.session import checkpoint_root, work_folder

#: A batch is handed over in parts of about this size; a single larger row is a part of its own.
PART_BYTES = 1 << 22
#: Names of the folders that ``settle`` has made.
_settled: set[str] = set()


def parts(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch in order, in parts of about PART_BYTES."""
    step = max(1, int(batch.num_rows * PART_BYTES / max(batch.nbytes, 1)))
    for at in range(0, batch.num_rows, step):
        yield batch.slice(at, step)


def append_columns(df: DataFrame, inputs: list[str], added: str,
                   build: Callable[[], Callable[..., list]]) -> DataFrame:
    """All columns of ``df`` and those that a function makes from the ``inputs``.

    ``added`` declares the new columns as in a table definition; a column of ``df`` that has the
    name of a new one is replaced. ``build`` runs once in each task and returns the function,
    which takes one array per input and returns one array or list per new column.
    """
    made = StructType.fromDDL(added)
    new = {f.name.lower() for f in made}
    kept = [c for c in df.columns if c.lower() not in new]
    names = kept + made.fieldNames()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = build()
        for batch in batches:
            for part in parts(batch):
                columns = work(*[part.column(c) for c in inputs])
                yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [
                    c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names=names)

    return df.mapInArrow(run, StructType([df.schema[c] for c in kept] + list(made)))


def set_aside(df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
    """``df`` with numbered column names, and the name of each: helper columns of any name can then be added."""
    names = {c: f"given_{i}" for i, c in enumerate(df.columns)}
    return df.toDF(*names.values()), names


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark remove the shuffle files of each query as soon as it has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, None)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps start from the stored rows, so a lost executor repeats only its own reading, and
    the shuffle files that led to them are no longer needed.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    path = work_folder(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    _settled.add(path.rsplit("/", 1)[1])
    return spark.read.schema(df.schema).parquet(path)


def discard(stored: DataFrame) -> None:
    """Delete a table that ``settle`` wrote in this run, once nothing reads it any more."""
    spark = stored.sparkSession
    for folder in {file.rsplit("/", 1)[0] for file in stored.inputFiles()}:
        if folder.rsplit("/", 1)[1] in _settled:
            path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
