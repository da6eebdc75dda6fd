"""A stored table of current bars that new deliveries are merged into.

The store keeps, for every ``(symbol, date)``, the current version of the bar
(clean or not) with its delivery order, so a merge can tell whether an
arriving row is newer.  The table is partitioned into ``buckets`` by a hash of
the symbol.  A merge reads only the buckets its batch touches, takes the
newest version per bar across stored and arriving rows, and replaces just
those buckets.  Other symbols of these buckets are copied as they are read, so only the
symbols of the batch are shuffled.  Taking the newest version is
idempotent and order-free, so merging a batch twice, or batches in any
order, ends in the same table as one full ingest.

Tables are replaced bucket by bucket without touching files in place: new
buckets are written beside the old ones, and a numbered commit then names the
folder that holds each bucket.  Spark marks a commit as complete when all of it
is stored, so a job that stops at any point leaves the last complete commit.

Every commit is a version that stays readable until it is expired.  Expiring removes the
commit first and then the buckets that no other version names.  A stop in between leaves
buckets without a version, which the next call removes.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideline.operators import bars
from tideline.session import materialize

STATE_COLS = ["symbol", "date", "open", "high", "low", "close", "adj_close", "volume", "fetch_id",
              "fetched_at", "_order"]


def bucket_of(symbol_col: str = "symbol", buckets: int = 64):
    return F.pmod(F.xxhash64(F.col(symbol_col)), F.lit(buckets)).cast("int")


def newest_versions(raw: DataFrame) -> DataFrame:
    """Current bar per ``(symbol, date)`` of raw rows, with its delivery order kept."""
    return bars.current_bars(raw).withColumn("_order", bars.delivery_order()).select(*STATE_COLS)


def _merge_versions(df: DataFrame) -> DataFrame:
    return bars.newest_rows(df).withColumn("_order", bars.delivery_order()).select(*STATE_COLS)


def of_symbols(df: DataFrame, symbols: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose symbol is among ``symbols`` or, with ``left_anti``, is not.

    The symbols are broadcast, as there is one row for each, so ``df`` stays where it is read.
    """
    named = F.broadcast(symbols.select(F.col("symbol").alias("_named")))
    return df.join(named, F.col("symbol").eqNullSafe(F.col("_named")), how)


@dataclass
class BucketedTable:
    """A table at ``path`` in ``buckets`` by hash of the symbol, whose buckets are replaced atomically.

    ``buckets`` holds for the life of the table.  More buckets let a batch of a
    few symbols rewrite less; each should still fill a file of useful size.
    """

    spark: SparkSession
    path: str
    buckets: int = 64

    #: Folders of buckets that this object wrote and may remove again.
    _written: set[str] = field(default_factory=set, init=False, repr=False)
    _committed: set[int] = field(default_factory=set, init=False, repr=False)

    def _file_system(self, path: str):
        """Hadoop's path and file system of a folder of this table."""
        place = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return place, place.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def versions(self) -> list[int]:
        """Numbers of the complete commits, oldest first."""
        folder, fs = self._file_system(f"{self.path}/commits")
        if not fs.exists(folder):
            return []
        found = [f.getPath() for f in fs.listStatus(folder)]
        return sorted(int(p.getName()) for p in found if fs.exists(self._file_system(f"{self.path}/commits/{p.getName()}/_SUCCESS")[0]))

    def _last_commit(self) -> int:
        """Number of the last complete commit, 0 if there is none."""
        return max(self.versions(), default=0)

    def folders(self, version: int | None = None) -> dict[int, str]:
        """The folder of every bucket that has rows, in the last or the given version."""
        version = version or self._last_commit()
        if not version:
            return {}
        return {r.bucket: r.folder for r in self.spark.read.parquet(f"{self.path}/commits/{version}").collect()}

    def exists(self) -> bool:
        return self._last_commit() > 0

    def read(self, buckets: Collection[int] | None = None, version: int | None = None) -> DataFrame | None:
        """The table, or the given buckets of it, in the last or the given version; None if they hold no rows."""
        folders = [f for b, f in self.folders(version).items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def replace(self, df: DataFrame, touched: list[int] | None = None, unchanged: DataFrame | None = None) -> None:
        """Replace the ``touched`` buckets, or the whole table, by ``df``, as a new version.

        ``unchanged`` are further rows of these buckets that the table has already.  They are
        written by the tasks that read them.
        """
        data = f"{self.path}/data/{uuid.uuid4().hex}"
        bucket = bucket_of("symbol", self.buckets)
        rows = df.withColumn("bucket", bucket).repartition("bucket", "symbol")
        if unchanged is not None:
            rows = rows.unionByName(unchanged.withColumn("bucket", bucket))
        rows.sortWithinPartitions("bucket", "symbol", "date").write.partitionBy("bucket").parquet(data)
        written = {r.bucket: f"{data}/bucket={r.bucket}" for r in self.spark.read.schema("bucket int").parquet(data).distinct().collect()}
        self._written |= set(written.values())
        kept = {} if touched is None else {b: f for b, f in self.folders().items() if b not in touched}
        version = self._last_commit() + 1
        (self.spark.createDataFrame(sorted((kept | written).items()), "bucket int, folder string").coalesce(1)
         .write.mode("overwrite").parquet(f"{self.path}/commits/{version}"))
        self._committed.add(version)

    def expire(self, keep: int = 3) -> None:
        """Remove all but the newest ``keep`` versions, and the buckets that only they need.

        Only what this object wrote is removed.  Versions of earlier runs stay, and so do their buckets.
        """
        newest = self.versions()[-keep:]
        for version in sorted(v for v in self._committed if v < newest[0]):
            self._remove(f"{self.path}/commits/{version}/_SUCCESS")  # no longer a version from here on
            self._remove(f"{self.path}/commits/{version}")
            self._committed.discard(version)
        needed = {f for v in self.versions() for f in self.folders(v).values()}
        for folder in sorted(self._written - needed):
            self._remove(folder)
            self._written.discard(folder)

    def _remove(self, folder: str) -> None:
        place, fs = self._file_system(folder)
        fs.delete(place, True)


@dataclass
class BarStore(BucketedTable):
    """Current bars stored at ``path``, bucketed by symbol."""

    def state(self) -> DataFrame:
        return self.read()

    def initialize(self, raw: DataFrame) -> None:
        """Build the store from raw deliveries (a full ingest)."""
        self.replace(newest_versions(raw))

    def merge(self, raw_batch: DataFrame) -> DataFrame:
        """Upsert a batch of raw deliveries; return the symbols whose clean bars changed.

        Only buckets that receive rows are read and rewritten.  A bar changes
        when its newest version is new or newer than the stored one; a symbol's
        clean bars change when such a bar is, or was, clean.  The symbols are found when they are
        read, which must be before the versions on both sides of the merge expire; most
        callers need only the merged table.
        """
        incoming = materialize(newest_versions(raw_batch).withColumn("bucket", bucket_of("symbol", self.buckets)))
        touched = [r.bucket for r in incoming.select("bucket").distinct().collect()]
        if not touched:
            return self.spark.createDataFrame([], "symbol string")
        symbols = incoming.select("symbol").distinct()
        incoming = incoming.select(*STATE_COLS)
        stored = self.read(touched)
        if stored is None:  # the newest versions of the batch are all there are
            stored, unchanged, merged = incoming.limit(0), None, incoming
        else:
            stored = stored.select(*STATE_COLS)
            stored, unchanged = of_symbols(stored, symbols), of_symbols(stored, symbols, "left_anti")
            merged = _merge_versions(stored.unionByName(incoming))
        self.replace(merged, touched, unchanged)
        is_clean = ~(bars.missing_flag() | bars.non_positive_flag())
        before = stored.select("symbol", "date", F.col("_order").alias("_old"), is_clean.alias("_was_clean"))
        after = of_symbols(self.read(touched), symbols).select("symbol", "date", "_order", is_clean.alias("_is_clean"))
        diff = after.join(before, ["symbol", "date"], "left").where(
            (F.col("_old").isNull() | (F.col("_old") != F.col("_order")))
            & (F.col("_is_clean") | F.coalesce(F.col("_was_clean"), F.lit(False))))
        return diff.select("symbol").distinct()

    def clean(self) -> DataFrame:
        """The clean bars table (columns as produced by a full ingest)."""
        return bars.clean_bars(self.state())

    def changes(self, version: int, before: int | None) -> dict[str, int]:
        """How many clean bars ``version`` added, removed and changed since the version ``before``.

        Only buckets that differ between the two are read, and only symbols whose bars differ
        in sum are compared bar by bar.
        """
        new, old = self.folders(version), self.folders(before) if before else {}
        differing = {b for b in new.keys() | old.keys() if new.get(b) != old.get(b)}
        after = self.read(differing, version)
        previous = self.read(differing, before) if before else None
        values = F.struct(*bars.PRICE_COLS, "volume")
        side = lambda df, name: bars.clean_bars(df).select("symbol", "date", values.alias(name))
        after = side(self.state().limit(0) if after is None else after, "_after")
        previous = side(self.state().limit(0) if previous is None else previous, "_before")
        digest = lambda df, sign: df.select("symbol", (sign * F.xxhash64(*df.columns).cast("decimal(20,0)")).alias("_digest"))
        differing = (digest(after, 1).unionByName(digest(previous, -1)).groupBy("symbol")
                     .agg(F.sum("_digest").alias("_digest")).where("_digest != 0"))
        differing = materialize(differing.select("symbol"), "differing-symbols")
        both = of_symbols(after, differing).join(of_symbols(previous, differing), ["symbol", "date"], "full_outer")
        return both.agg(
            F.count_if(F.col("_before").isNull()).alias("added"), F.count_if(F.col("_after").isNull()).alias("removed"),
            F.count_if(F.col("_before").isNotNull() & F.col("_after").isNotNull() & (F.col("_before") != F.col("_after"))).alias("changed"),
        ).first().asDict()

    def quarantined(self) -> DataFrame:
        return bars.quarantined_bars(self.state())
