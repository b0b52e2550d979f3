"""Parquet tables with declared schemas, and snapshot folders for upserts.

Plain Parquet has no MERGE and a path cannot be overwritten while it is read,
so every upsert writes a new snapshot folder and readers take the newest one
that was committed (it has a ``_SUCCESS`` marker).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from rookery.schemas import TABLES
from rookery.session import configure


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one of the stored tables from ``root`` with its declared schema."""
    configure(spark)
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    """An empty DataFrame with the schema of a stored table."""
    return spark.createDataFrame([], TABLES[name])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (the folder has ``_SUCCESS``)."""
    return path_exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(hpath) if s.isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, which appears under its name only when it is complete."""
    fs, target = _fs(spark, path)
    part = target.suffix(f".{uuid.uuid4().hex[:8]}")
    stream = fs.create(part)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.rename(part, target):
        raise OSError(f"could not write {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, source = _fs(spark, path)
    stream = fs.open(source)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def _version_of(name: str) -> int | None:
    if not name.startswith("v="):
        return None
    try:
        return int(name[2:].split("-", 1)[0])
    except ValueError:
        return None


def committed_snapshots(spark: SparkSession, table_root: str) -> list[tuple[int, str]]:
    """Committed snapshots of a table folder as (version, path), newest first."""
    found = []
    for name in list_children(spark, table_root):
        version = _version_of(name)
        path = f"{table_root.rstrip('/')}/{name}"
        if version is not None and committed(spark, path):
            found.append((version, path))
    return sorted(found, reverse=True)


def latest_snapshot(spark: SparkSession, table_root: str) -> tuple[int, str] | None:
    """Newest committed snapshot of a table folder as (version, path), or None."""
    found = committed_snapshots(spark, table_root)
    return found[0] if found else None


def snapshot_before(spark: SparkSession, table_root: str, version: int) -> str | None:
    """Path of the newest committed snapshot older than ``version``, or None."""
    return next((path for v, path in committed_snapshots(spark, table_root) if v < version), None)


def read_snapshot(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a written snapshot of a stored table, columns in table order."""
    schema = TABLES[name]
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_latest(spark: SparkSession, table_root: str, name: str) -> DataFrame | None:
    found = latest_snapshot(spark, table_root)
    if found is None:
        return None
    return read_snapshot(spark, found[1], name)


def snapshot_folder(table_root: str, version: int) -> str:
    """A new folder for one attempt to write this version."""
    return f"{table_root.rstrip('/')}/v={version:012d}-{uuid.uuid4().hex[:8]}"


def lookup_options(keys: Iterable[str]) -> dict[str, str]:
    """Write options for Parquet files in which single values of ``keys`` are looked up.

    Every row group gets a Bloom filter of these columns, so a filter on a few
    values skips the row groups that hold none of them.
    """
    enabled = {f"parquet.bloom.filter.enabled#{key}": "true" for key in keys}
    return enabled | {"parquet.bloom.filter.adaptive.enabled": "true"} if enabled else {}


def write_snapshot(
    df: DataFrame,
    table_root: str,
    version: int,
    partition_by: list[str] | None = None,
    lookup_keys: Iterable[str] = (),
    compression: str | None = None,
) -> str:
    """Write ``df`` as snapshot ``version`` of a table folder and return its path.

    Each attempt writes a folder of its own and nothing is ever deleted; readers
    take the newest committed version, so a retried or replayed write is harmless.
    ``lookup_keys`` names columns whose single values are looked up later;
    ``compression`` names a codec other than the session's.
    """
    path = snapshot_folder(table_root, version)
    writer = df.write.mode("errorifexists").options(**lookup_options(lookup_keys))
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def next_version(spark: SparkSession, table_root: str) -> int:
    found = latest_snapshot(spark, table_root)
    return 0 if found is None else found[0] + 1
