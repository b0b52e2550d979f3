"""Tables that store a change beside the rows it replaces.

A keyed table divides its rows into buckets by the hash of their key.  Replacing
the rows of some keys reads the buckets of these keys alone and writes only the
new rows, with a mark for every replaced key; of each key the newest rows count.
A bucket with many changes is written anew.  Every version has a manifest that
names the folders of each bucket, so a version is complete as soon as its manifest
is, and earlier ones stay readable.  A write that is repeated after a failure gives
the same version again.

Rows are looked up by a bitmap of the wanted keys' hashes, which every executor
gets: rows that cannot be meant are dropped where they are read and never moved.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from rookery.sources.tables import (
    committed_snapshots,
    list_children,
    read_text,
    snapshot_before,
    snapshot_folder,
    write_snapshot,
    write_text,
)

ROWS_PER_BUCKET = 50_000
FEWEST_BUCKETS = 8
# A bucket in this many folders is written anew with its next change.
MOST_FOLDERS = 16
# Of the rows that are not looked up, one in so many passes the bitmap.
BITS_PER_KEY = 32
_BITMAP_BITS = 32_768  # of one value of bitmap_construct_agg
_BUCKET = "_bucket"
_VERSION = "_version"
_MARK = "_mark"
_HASH = "_hash"
# The file that marks a snapshot as complete also lists the folders of its buckets.
_MANIFEST = "_SUCCESS"


def buckets_for(rows: int) -> int:
    """How many buckets a table of this size should have."""
    return max(FEWEST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


@dataclass(frozen=True)
class Touched:
    """Distinct keys, their number, and the buckets they lie in."""

    keys: DataFrame
    count: int
    buckets: frozenset[int]


@dataclass(frozen=True)
class KeyedTable:
    """A table below ``root`` whose rows are found and replaced by the columns ``keys``."""

    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    schema: StructType
    buckets: int

    def _hash(self) -> Column:
        return F.xxhash64(*self.keys)

    def _bucket(self) -> Column:
        return F.pmod(self._hash(), F.lit(self.buckets)).cast("int")

    def _folders(self, before: int | None) -> dict[int, tuple[str, ...]]:
        """Folders of each bucket that has rows, oldest first, in the newest version (older than ``before``)."""
        if before is None:
            found = committed_snapshots(self.spark, self.root)
            path = found[0][1] if found else None
        else:
            path = snapshot_before(self.spark, self.root, before)
        if path is None:
            return {}
        lines = read_text(self.spark, f"{path}/{_MANIFEST}").splitlines()
        return {int(bucket): tuple(folders) for bucket, *folders in (line.split("\t") for line in lines)}

    def touch(self, rows: DataFrame) -> Touched:
        """The keys of ``rows``; tables with the same key and number of buckets can share the result."""
        keys = rows.select(*self.keys).distinct().checkpoint()
        sizes = dict(keys.groupBy(self._bucket()).count().collect())
        return Touched(keys, sum(sizes.values()), frozenset(sizes))

    def read(self, touched: Touched | None = None, before: int | None = None) -> DataFrame:
        """Rows of the newest version (older than ``before``), all or those with the given keys."""
        folders = self._folders(before)
        return self._read({b: paths for b, paths in folders.items() if touched is None or b in touched.buckets}, touched)

    def _read(self, folders: dict[int, tuple[str, ...]], touched: Touched | None = None) -> DataFrame:
        """Current rows of these buckets, all or those with the given keys."""
        plain = [path for paths in folders.values() if len(paths) == 1 for path in paths]
        changed = [path for paths in folders.values() if len(paths) > 1 for path in paths]
        rows = self._stored(plain, touched)
        if changed:
            stored = self._stored(changed, touched)
            newest = F.max(_VERSION).over(Window.partitionBy(_HASH, *self.keys))
            rows = rows.unionByName(stored.withColumn("_newest", newest).where(F.col(_VERSION) == F.col("_newest")).drop("_newest"))
        return rows.where(~F.col(_MARK)).select(*self._columns())

    def _columns(self) -> list[Column]:
        return [F.col(f"`{name}`") for name in self.schema.fieldNames()]

    def _stored(self, paths: list[str], touched: Touched | None) -> DataFrame:
        """Rows and marks as they are stored in these folders, all or those with the given keys."""
        schema = StructType([*self.schema.fields]).add(_VERSION, LongType()).add(_MARK, BooleanType())
        rows = self.spark.read.schema(schema).parquet(*sorted(paths)) if paths else self.spark.createDataFrame([], schema)
        # Folders from before changes were stored apart have neither column.
        old = {_VERSION: F.coalesce(_VERSION, F.lit(0)), _MARK: F.coalesce(_MARK, F.lit(False))}
        rows = rows.withColumns({**old, _HASH: self._hash()})
        return rows if touched is None or not paths else self._among(rows, touched)

    def _among(self, rows: DataFrame, touched: Touched) -> DataFrame:
        """Rows with the given keys; missing ones are equal too."""
        bits = _BITMAP_BITS * (1 + touched.count * BITS_PER_KEY // _BITMAP_BITS)
        keys = touched.keys.select(self._hash().alias("_wanted"), *(F.col(key).alias(f"_wanted_{key}") for key in self.keys))
        place = F.pmod("_wanted", F.lit(bits))
        bitmaps = keys.groupBy(F.bitmap_bucket_number(place).alias("_part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("_bits")
        )
        place = F.pmod(_HASH, F.lit(bits))
        bit = F.bitmap_bit_position(place)
        byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        likely = (F.bitmap_bucket_number(place) == F.col("_part")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
        # Only the hash is a join key, so that all further steps by key find the rows in place.
        same = F.col(_HASH) == F.col("_wanted")
        for key in self.keys:
            stored, wanted = F.col(key), F.col(f"_wanted_{key}")
            same = same & ((stored == wanted) | (stored.isNull() & wanted.isNull()))
        return rows.join(F.broadcast(bitmaps), likely, "left_semi").join(keys, same, "left_semi")

    def _write(self, version: int, rows: DataFrame, carried: dict[int, tuple[str, ...]]) -> None:
        """Write ``rows``, which may hold marks, as ``version``, beside the folders that are carried on."""
        mark = F.col(_MARK) if _MARK in rows.columns else F.lit(False)
        stored = rows.select(*self._columns(), F.lit(version).cast("bigint").alias(_VERSION), mark.alias(_MARK), self._bucket().alias(_BUCKET))
        path = write_snapshot(stored.hint("rebalance", _BUCKET), f"{self.root}/rows", version, [_BUCKET], compression="zstd")
        folders = dict(carried)
        for name in list_children(self.spark, path):
            if "=" in name:
                bucket = int(name.split("=")[1])
                folders[bucket] = (*folders.get(bucket, ()), f"{path}/{name}")
        lines = ["\t".join([str(bucket), *paths]) + "\n" for bucket, paths in sorted(folders.items())]
        write_text(self.spark, f"{snapshot_folder(self.root, version)}/{_MANIFEST}", "".join(lines))

    def start(self, rows: DataFrame) -> None:
        """Write version 0, unless it exists."""
        if not committed_snapshots(self.spark, self.root):
            self._write(0, rows, {})

    def replace(self, version: int, touched: Touched, rows: DataFrame) -> None:
        """Write ``version``: the one before it, with the rows of the touched keys replaced by ``rows``."""
        folders = self._folders(version)
        new = rows.select(*self._columns(), F.lit(False).alias(_MARK))
        if folders:
            new = new.unionByName(touched.keys.withColumn(_MARK, F.lit(True)), allowMissingColumns=True)
        full = {b: paths for b, paths in folders.items() if b in touched.buckets and len(paths) >= MOST_FOLDERS}
        if full:
            old = self._read(full)
            same = F.lit(True)
            for key in self.keys:
                same = same & old[key].eqNullSafe(touched.keys[key])
            new = new.unionByName(old.join(touched.keys, same, "left_anti").withColumn(_MARK, F.lit(False)))
        self._write(version, new, {b: paths for b, paths in folders.items() if b not in full})
