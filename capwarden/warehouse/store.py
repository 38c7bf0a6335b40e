"""Versioned Parquet storage with all-or-nothing publishing.

Layout under the warehouse root (any Hadoop-compatible path shared by the
cluster):

    tables/<name>/<version>/    Parquet files of one written version
    manifests/<version>/        one JSON row per table a publish made visible
    run_log/                    append-only Parquet run log
    work/<version>/             intermediates of a run, cut from their lineage

A version is invisible until a manifest names it, and one manifest names
every table published together, so readers never see part of a run.  A run
that stops before its manifest leaves only unreferenced version folders.
Nothing is ever overwritten in place; a failed write leaves the previous
version readable, and earlier versions can be read by their time until
``clean_up`` removes them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from capwarden import specs
from capwarden.functions.cleaning import zoneless_time

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("published_at", T.TimestampNTZType()),
    T.StructField("as_of", T.DateType()),
])


class LoadCountError(RuntimeError):
    """A written table does not hold the rows that were written."""


def shared_root(spark: SparkSession, name: str = "capwarden") -> str:
    """A folder inside the cluster's shared checkpoint folder (``spark.checkpoint.dir``)."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir or pass a warehouse root")
    return f"{base.rstrip('/')}/{name}"


def new_version(now: dt.datetime | None = None) -> str:
    now = now or _now()
    return f"v{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class Warehouse:
    """Tables of one warehouse root: write versions, publish them together, read the current or an earlier one."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Folders written through this object; it never removes any other.
        self.made: set[str] = set()

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "run") -> "Warehouse":
        """A new, empty warehouse in the session's shared folder."""
        return cls(spark, f"{shared_root(spark)}/{label}-{uuid.uuid4().hex}")

    def _path(self, *parts) -> str:
        return "/".join([self.root, *parts])

    def _at(self, path: str):
        """A path and its own Hadoop file system."""
        p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        p, files = self._at(path)
        return files.exists(p)

    # -- versions and publishing -------------------------------------------------
    def write_version(self, name: str, df: DataFrame, version: str) -> tuple[str, int]:
        """Writes one table version and recounts it from storage; the counts must agree."""
        from pyspark.sql import Observation

        path = self._path("tables", name, version)
        seen = Observation(f"write_{name}_{version}")
        self._make(path)
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        written = seen.get["rows"]
        stored = self.spark.read.parquet(path).count()
        if stored != written:
            raise LoadCountError(f"{name}: wrote {written} rows but {stored} are stored")
        return path, stored

    def _make(self, path: str) -> None:
        """Notes that this object writes a folder, unless it is there already and so not its own."""
        if not self.exists(path):
            self.made.add(path)

    def publish(self, entries: dict, version: str, published_at: dt.datetime | None = None,
                as_of: dt.date | None = None) -> None:
        """Makes every table in ``entries`` visible at once by writing one manifest.

        An entry is ``name -> (path, rows)``, or a list of such pairs for a
        table in several folders.  ``as_of`` is the day for which the tables
        hold, if they were built for a given one.
        """
        at = published_at or _now()
        parts = [(name, part) for name, found in entries.items() for part in (found if isinstance(found, list) else [found])]
        rows = [(version, name, path, int(n), at, as_of) for name, (path, n) in parts]
        target = self._path("manifests", version)
        self._make(target)
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("errorifexists").json(target)

    def manifests(self) -> DataFrame:
        if not self.exists(self._path("manifests")):
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        return self.spark.read.schema(MANIFEST_SCHEMA).json(self._path("manifests", "*"))

    def _published(self, at: dt.datetime | None = None) -> dict[str, list]:
        """The manifest rows of each table's latest version, or of that in force at a given time."""
        m = self.manifests()
        m = m if at is None else m.filter(F.col("published_at") <= zoneless_time(at))
        latest = m.groupBy("table_name").agg(F.max("version").alias("version"))
        found: dict[str, list] = {}
        for r in m.join(latest, ["table_name", "version"]).orderBy("path").collect():
            found.setdefault(r.table_name, []).append(r)
        return found

    def current(self) -> dict:
        """``name -> (path, rows)`` of the latest published version of every table.

        A table built by appends is published as several folders; its path is
        then a list of them.
        """
        return {name: (rows[0].path if len(rows) == 1 else [r.path for r in rows], sum(r.row_count for r in rows))
                for name, rows in self._published().items()}

    def parts(self, name: str) -> list[tuple[str, int]]:
        """``(path, rows)`` of each folder of a published table."""
        rows = self._published().get(name)
        if rows is None:
            raise KeyError(f"table {name} is not published in {self.root}")
        return [(r.path, r.row_count) for r in rows]

    def as_of(self) -> dt.date | None:
        """The day for which the latest version that names one was built."""
        last = self.manifests().filter("as_of IS NOT NULL").orderBy(F.desc("version")).limit(1).collect()
        return last[0].as_of if last else None

    def read(self, path) -> DataFrame:
        return self.spark.read.parquet(*path) if isinstance(path, list) else self.spark.read.parquet(path)

    def table(self, name: str, at: dt.datetime | None = None) -> DataFrame:
        """A published table as it is now, or as it was at a given time."""
        rows = self._published(at).get(name)
        if rows is None:
            raise KeyError(f"table {name} is not published in {self.root}" + (f" at {at}" if at else ""))
        return self.read([r.path for r in rows])

    def versions(self, name: str) -> list[tuple[str, dt.datetime]]:
        """``(version, published_at)`` of each readable version of a table, oldest first."""
        rows = self.manifests().filter(F.col("table_name") == name).select("version", "published_at").distinct()
        return sorted(map(tuple, rows.collect()))

    def restore(self, names: list[str], at: dt.datetime) -> tuple[str, bool]:
        """Puts the tables ``names`` back in force as they were at a given time, all together.

        A new manifest names the folders of that time, so nothing is copied and
        versions published since can still be read by their times.  Returns the
        restored version, and whether anything changed.
        """
        then, now = self._published(at), self._published()
        missing = [name for name in names if name not in then]
        if missing:
            raise KeyError(f"not published at {at}: {', '.join(missing)}")
        entries = {name: [(r.path, r.row_count) for r in then[name]] for name in names}
        restored = max(then[name][0].version for name in names)
        if all(entries[name] == [(r.path, r.row_count) for r in now[name]] for name in names):
            return restored, False
        self.publish(entries, new_version(), as_of=then[names[0]][0].as_of)
        return restored, True

    def appended(self, name: str, rows: DataFrame, version: str) -> list[tuple[str, int]]:
        """Writes rows beside a published table's folders and returns all of them, for ``publish``.

        The whole table is recounted, so rows that went missing stop the append.
        """
        before = self.parts(name)
        after = [*before, self.write_version(name, rows, version)]
        total, expected = self.read([path for path, _ in after]).count(), sum(n for _, n in after)
        if total != expected:
            raise LoadCountError(f"{name}: expected {expected} rows after the append, found {total}")
        return after

    def append(self, name: str, rows: DataFrame, version: str) -> tuple[str, int]:
        """Appends rows to a published table as a new folder and publishes it; returns that folder and its rows."""
        after = self.appended(name, rows, version)
        self.publish({name: after}, f"{version}-{name}-append")
        return after[-1]

    def work_path(self, version: str, name: str) -> str:
        return self._path("work", version, name)

    def checkpoint(self, df: DataFrame, version: str, name: str) -> DataFrame:
        """Writes an intermediate into the warehouse and reads it back, cutting its lineage."""
        self.write_work(df, version, name)
        return self.spark.read.parquet(self.work_path(version, name))

    def write_work(self, df: DataFrame, version: str, name: str, by: list[str] | None = None) -> None:
        """Writes an intermediate, with one subfolder for each value of the columns ``by``."""
        path = self.work_path(version, name)
        self._make(path)
        df.write.mode("errorifexists").partitionBy(*(by or [])).parquet(path)

    # -- clean-up ----------------------------------------------------------------
    def remove(self, path: str) -> bool:
        """Removes a folder if this object wrote it; any other stays."""
        if path not in self.made:
            return False
        p, files = self._at(path)
        files.delete(p, True)
        self.made.discard(path)
        return True

    def drop_work(self, version: str) -> None:
        """Removes the intermediates of a run that is over."""
        for path in [p for p in self.made if p.startswith(self._path("work", version) + "/")]:
            self.remove(path)

    def clean_up(self, keep: int) -> tuple[list[str], list[str]]:
        """Removes all but the newest ``keep`` versions of each table, and what unfinished runs left behind.

        A manifest stays as long as it names one of these versions, and a
        folder as long as a manifest names it, so every version that is still
        listed can be read.  Manifests go first: a clean-up that stops halfway
        leaves folders that nobody reads.  Only folders written through this
        object are removed, so other runs, finished or not, lose nothing.
        Returns the removed folders, and those of other runs that no manifest
        names, for whoever looks after the storage.
        """
        if keep < 1:
            raise ValueError("at least the current version has to stay")
        rows = self.manifests().select("table_name", "version", "path").collect()
        by_table: dict[str, set[str]] = {}
        for r in rows:
            by_table.setdefault(r.table_name, set()).add(r.version)
        kept = {(name, v) for name, versions in by_table.items() for v in sorted(versions)[-keep:]}
        listed = {r.version for r in rows if (r.table_name, r.version) in kept}
        removed = []
        for version in sorted({r.version for r in rows} - listed):
            if self.remove(self._path("manifests", version)):
                removed.append(self._path("manifests", version))
            else:
                listed.add(version)
        used = {r.path for r in rows if r.version in listed}
        idle = [p for p in self._folders() if p not in used]
        removed += [p for p in idle if self.remove(p)]
        return removed, [p for p in idle if self.exists(p)]

    def _folders(self) -> list[str]:
        """The folders of all table versions and intermediates."""
        found = []
        for kind in ("tables", "work"):
            p, files = self._at(self._path(kind, "*", "*"))
            for status in files.globStatus(p) or []:
                at = status.getPath()
                found.append(self._path(kind, at.getParent().getName(), at.getName()))
        return sorted(found)

    # -- run log -----------------------------------------------------------------
    @property
    def run_log_path(self) -> str:
        return self._path("run_log")

    def run_log(self) -> DataFrame:
        if not self.exists(self.run_log_path):
            return self.spark.createDataFrame([], specs.RUN_LOG_SCHEMA)
        return self.spark.read.schema(specs.RUN_LOG_SCHEMA).parquet(self.run_log_path)

    def append_log(self, rows: DataFrame) -> None:
        """Appends log rows; existing rows are never rewritten."""
        rows.select(*[F.col(f.name).cast(f.dataType) for f in specs.RUN_LOG_SCHEMA.fields]) \
            .coalesce(1).write.mode("append").parquet(self.run_log_path)

    def import_log(self, history: DataFrame) -> None:
        """Starts this warehouse's run log from an existing log table, once."""
        if self.run_log().limit(1).count() == 0:
            self.append_log(history)
