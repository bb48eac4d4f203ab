"""The fact table as a series of snapshots.

Layout under a store's root::

    loads/<load>/_feed=…/_from=…/part-*.parquet   immutable folders of fact rows
    loads/<load>-sums/part-*.parquet              prices summed by commodity and month
    loads/<load>-report/part-*.parquet            the report made from those sums
    snapshots/000001.json …                       what each snapshot consists of

A folder holds the rows of one feed and ``YEARS`` years.  A snapshot is a list of
folders: a load writes those that it changes and takes over the others as they
are, so it costs what it touches.  Snapshots are numbered, and a number is given
once: of two loads that start from the same snapshot, the second is refused.
Whatever a stopped load has written is named by no snapshot and stands in no
later load's way.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelake.operators.trends import change_sums, monthly_sums
from pricelake.schemas import FACT, FACT_COLUMNS
from pricelake.sources.lake import PLAIN_FILES, path_exists, utc_now_iso

# Years in one folder.  Monthly series have few rows a year.
YEARS = 20
# A feed and the first year of a folder.
Part = tuple[str, int]


class ConcurrentLoad(RuntimeError):
    """Another load has published a snapshot since this one began."""


@dataclass(frozen=True)
class Folder:
    feed: str
    from_year: int
    path: str
    rows: int
    max_id: int


@dataclass(frozen=True)
class Snapshot:
    version: int
    folders: list[Folder]
    sums: str
    report: str | None = None
    rows_submitted: int | None = None
    published_at: str = field(default_factory=utc_now_iso)
    note: str = ""

    @property
    def max_id(self) -> int:
        return max((f.max_id for f in self.folders), default=0)


def from_year(month: str | Column) -> Column:
    """First year of the folder that a month's rows are in."""
    year = F.year(month)
    return (year - F.pmod(year, F.lit(YEARS))).cast("int")


def parts_of(rows: DataFrame) -> set[Part]:
    """The folders that ``rows`` belong to, a short list."""
    found = rows.select("source_system", from_year("price_month").alias("y")).distinct().collect()
    return {(r["source_system"], r["y"]) for r in found}


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file whole, or not at all if there is one.  Says which.

    The text is written under another name first.  A hard link gives it its name
    on a local or mounted file system, elsewhere a rename that never replaces a
    file, as on HDFS.
    """
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    store = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex[:12]}.draft")
    out = store.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    try:
        if store.getUri().getScheme() != "file":
            return not store.exists(target) and store.rename(draft, target)
        here = lambda p: jvm.java.nio.file.Path.of(store.makeQualified(p).toUri().getPath(),
                                                   spark.sparkContext._gateway.new_array(jvm.java.lang.String, 0))
        try:
            jvm.java.nio.file.Files.createLink(here(target), here(draft))
        except Exception as exc:
            if "FileAlreadyExistsException" in str(exc):
                return False
            raise
        return True
    finally:
        store.delete(draft, False)


class FactStore:
    """Snapshots of the fact table under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _snapshot_path(self, version: int) -> str:
        return f"{self.root}/snapshots/{version:06d}.json"

    def current_version(self, spark: SparkSession) -> int | None:
        folder = f"{self.root}/snapshots"
        if not path_exists(spark, folder):
            return None
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)
        names = [f.getPath().getName() for f in files]
        return max((int(n[:6]) for n in names if len(n) == 11 and n.endswith(".json")), default=None)

    def snapshot(self, spark: SparkSession, version: int | None = None) -> Snapshot | None:
        """A snapshot, by default the latest one."""
        version = version or self.current_version(spark)
        if version is None:
            return None
        told = json.loads(spark.read.text(self._snapshot_path(version), wholetext=True).first()[0])
        return Snapshot(**told | {"folders": [Folder(**f) for f in told["folders"]]})

    def _read(self, spark: SparkSession, folders: Iterable[Folder]) -> DataFrame:
        paths = [f.path for f in folders]
        if not paths:
            return spark.createDataFrame([], FACT).select(*FACT_COLUMNS)
        return spark.read.schema(FACT).parquet(*paths).select(*FACT_COLUMNS)

    def read(self, spark: SparkSession, version: int | None = None, parts: set[Part] | None = None) -> DataFrame | None:
        """The fact table, or only the given parts of it."""
        found = self.snapshot(spark, version)
        return found and self._read(spark, [f for f in found.folders if parts is None or (f.feed, f.from_year) in parts])

    def monthly_sums(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """Prices summed by commodity and month, as the snapshot has them."""
        found = self.snapshot(spark, version)
        return found and spark.read.parquet(found.sums)

    def report(self, spark: SparkSession, version: int | None = None) -> DataFrame | None:
        """The report kept with the snapshot, if there is one."""
        found = self.snapshot(spark, version)
        return found and found.report and spark.read.parquet(found.report)

    def publish(self, facts: DataFrame, replaces: set[Part] | None = None, based_on: int | None = None,
                report: Callable[[DataFrame], DataFrame] | None = None, rows_submitted: int | None = None,
                note: str = "") -> int:
        """Write ``facts`` and publish the next snapshot with them.

        ``facts`` take the place of the parts in ``replaces``, or of the whole
        table.  ``based_on`` is the version that they were computed from, by
        default the latest: if there is a later one by now, the load is refused
        with :class:`ConcurrentLoad` and readers see nothing of it.

        The monthly sums are kept up to date by taking off what the replaced
        rows had added and adding what the new ones add.  ``report`` makes a
        table from the new sums; it is stored and published with the snapshot.
        """
        spark = facts.sparkSession
        version = self.current_version(spark) if based_on is None else based_on
        before = self.snapshot(spark, version) if version else None
        load = f"{self.root}/loads/{uuid.uuid4().hex[:12]}"
        rows = facts.select(*FACT_COLUMNS, F.col("source_system").alias("_feed"), from_year("price_month").alias("_from"))
        rows.hint("rebalance", "_feed", "_from").write.options(**PLAIN_FILES).partitionBy("_feed", "_from").parquet(load)
        new_rows = spark.read.schema(FACT).parquet(load)
        # Spark gives paths as URIs.
        file = F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))
        folder = F.regexp_replace(file, "/[^/]*$", "")
        written = [Folder(*r) for r in new_rows.select(
            "source_system", from_year("price_month").alias("y"), folder.alias("path"), "observation_id").groupBy(
            "source_system", "y", "path").agg(F.count("*"), F.max("observation_id")).collect()]

        old = before.folders if before else []
        kept = [] if replaces is None else [f for f in old if (f.feed, f.from_year) not in replaces]
        new_sums = monthly_sums(new_rows)
        if kept:
            gone = monthly_sums(self._read(spark, [f for f in old if (f.feed, f.from_year) in replaces]))
            new_sums = change_sums(spark.read.parquet(before.sums), taken=gone, added=new_sums)
        new_sums.write.parquet(f"{load}-sums")
        if report:
            report(spark.read.parquet(f"{load}-sums")).write.parquet(f"{load}-report")

        after = Snapshot((version or 0) + 1, kept + written, f"{load}-sums", f"{load}-report" if report else None,
                         rows_submitted, note=note)
        if not publish_file(spark, self._snapshot_path(after.version), json.dumps(asdict(after))):
            raise ConcurrentLoad(f"snapshot {after.version} was published by another load")
        return after.version
