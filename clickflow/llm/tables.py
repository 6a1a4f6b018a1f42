"""Tables that steps share: row keys, intermediate Parquet tables, and files beside them."""

from __future__ import annotations

import tempfile
import uuid

import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder's URI under the shared ``spark.checkpoint.dir``; a temporary one where that is unset."""
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir") or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"file://{tempfile.mkdtemp(prefix='corpus-')}"
    return f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write ``table`` to the shared folder and read it back, which cuts its lineage."""
    spark = table.sparkSession
    path = run_folder(spark, name)
    # Snappy needs buffers outside the heap for whole pages, and a page has 100 rows at least, however large they are.
    table.write.options(**{"compression": "zstd", "parquet.page.size.row.check.min": "1"}).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def discard(table: DataFrame) -> None:
    """Delete the files of a table that ``stored`` returned, once nothing reads it any more."""
    spark = table.sparkSession
    for folder in {name.rpartition("/")[0] for name in table.inputFiles()}:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def row_key(id_column: str, text_column: str) -> Column:
    """A key for a row by its id and text, so that rows which repeat an id stay apart."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def file_system(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of a URI and the path in it; files on a mounted path are memory-mapped."""
    system, path = pyarrow.fs.FileSystem.from_uri(uri if "://" in uri else "file://" + uri.removeprefix("file:"))
    if isinstance(system, pyarrow.fs.LocalFileSystem):
        system = pyarrow.fs.LocalFileSystem(use_mmap=True)
    return system, path
