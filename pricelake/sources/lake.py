"""The run-partitioned lake: raw runs and processed runs.

Layout under a lake root::

    raw/records.parquet/source_name=…/ingested_at=…/run_id=…/part-*.parquet
    raw/records.csv/…                  same rows as CSV with a header
    raw/records.json/…                 same rows as JSON lines, nulls kept
    raw/records.parquet/…/_manifest-*  the run's manifest as JSON, beside its rows
    raw/_ingest_log/                   every manifest, appended last
    processed/prices_processed.parquet/source_system=…/ingested_at=…/run_id=…
    processed/prices_processed.csv/…

Every dataset is written by Spark's file committer, so files of a failed
job never become visible.  Raw runs are append-only and a run that already
exists is refused; processed runs are replaced partition by partition.  The text
copies of raw runs are compressed, as they repeat much of their text.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from pricelake.operators.partitioning import spread
from pricelake.schemas import MANIFEST, PROCESSED_LAYER, RAW_FILES, RAW_LAYER
from pricelake.session import fresh_dir

RAW_RUN = ["source_name", "ingested_at", "run_id"]
PROCESSED_RUN = ["source_system", "ingested_at", "run_id"]


def utc_now_iso() -> str:
    return dt.datetime.now(dt.timezone.utc).isoformat()


def run_stamp(instant: dt.datetime) -> tuple[str, str]:
    """Partition values ``(ingested_at, run_id)`` of a UTC instant."""
    instant = instant.astimezone(dt.timezone.utc)
    return instant.strftime("%Y-%m-%d"), instant.strftime("%Y%m%d_%H%M%S")


def run_columns(ts_col, input_id: str) -> list:
    """Partition value columns of a UTC timestamp column.  The run id ends in
    the id of the run's input, so that two inputs of one feed that arrive in
    the same second are two runs."""
    ts = F.col(ts_col) if isinstance(ts_col, str) else ts_col
    return [F.date_format(ts, "yyyy-MM-dd").alias("ingested_at"),
            F.concat_ws("_", F.date_format(ts, "yyyyMMdd_HHmmss"), F.col(input_id).cast("string")).alias("run_id")]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the path's Hadoop file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def _exists(spark: SparkSession, reader, path: str) -> DataFrame | None:
    if not path_exists(spark, path):
        return None
    try:
        return reader()
    except AnalysisException as exc:
        if "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise


def only_runs(df: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``df`` whose run (``keys``) is listed in ``runs``.  A semi
    join on partition columns, so dynamic partition pruning limits the scan
    to those runs' folders; the run list is broadcast after a size check."""
    from pricelake.operators.joins import broadcast_if_small
    return (df.join(broadcast_if_small(runs.select(*keys).distinct()), keys, "left_semi")
              .select(*df.columns))


# A local or mounted file system keeps a checksum file beside each file and, without
# Hadoop's native library, starts a process whenever it sets permissions: for small
# runs that takes far longer than their rows.  Written plainly, files still carry the
# checksums of their own formats (Parquet pages, gzip).  Other file systems ignore this.
PLAIN_FILES = {"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": True}

CSV_OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8"}


def stage_by_run(records: DataFrame, run: list[str] = RAW_RUN, path: str | None = None) -> DataFrame:
    """``records`` (run columns and any others) written to ``path``, by default
    under the shared folder, and read back, so that their upstream work is done
    once for all steps that use them.  A run's rows come together, and so go into
    one file of each format; a run too large for one task is split by its size."""
    path = path or f"{fresh_dir(records.sparkSession, 'staged')}/records"
    records.hint("rebalance", *[F.col(c) for c in run]).write.parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def deal_runs(staged: DataFrame, run: list[str] = RAW_RUN) -> DataFrame:
    """Rows from :func:`stage_by_run`, dealt to all cores by run if they are fewer files
    than that.  Otherwise they stay as staged, which also leaves a large run split."""
    cores = staged.sparkSession.sparkContext.defaultParallelism
    return spread(staged, *run) if staged.rdd.getNumPartitions() < cores else staged


def replace_mode(spark: SparkSession, path: str) -> str:
    """The save mode that replaces a dataset's partitions.  Replacing moves every
    folder by itself when the job ends, so a dataset that isn't there yet is
    written plainly."""
    return "overwrite" if path_exists(spark, path) else "append"


def write_parquet_dataset(df: DataFrame, path: str, partition_by: list[str] = (),
                          mode: str = "errorifexists", **options) -> None:
    """Parquet.  Overwriting replaces the partitions of ``df`` only."""
    (df.write.mode(mode).options(partitionOverwriteMode="dynamic", **PLAIN_FILES, **options).partitionBy(*partition_by)
       .parquet(path))


def write_csv_dataset(df: DataFrame, path: str, partition_by: list[str] = (),
                      mode: str = "errorifexists", **options) -> None:
    """UTF-8 CSV with one header line per file; quotes escaped by doubling
    and surrounding white space kept.  Overwriting replaces the partitions
    of ``df`` only."""
    (df.write.mode(mode).options(partitionOverwriteMode="dynamic", **PLAIN_FILES, **CSV_OPTIONS, **options)
       .partitionBy(*partition_by).csv(path))


def read_csv_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read what :func:`write_csv_dataset` wrote (a NULL and an empty
    string read back alike)."""
    return (spark.read.schema(schema).options(multiLine=True, **CSV_OPTIONS).csv(path)
                 .select(*[f.name for f in schema.fields]))


def write_json_dataset(df: DataFrame, path: str, partition_by: list[str] = (),
                       mode: str = "errorifexists", **options) -> None:
    """JSON lines, one object per row, null fields written as null and
    non-ASCII text written as itself."""
    (df.write.mode(mode).options(partitionOverwriteMode="dynamic", ignoreNullFields=False, **PLAIN_FILES, **options)
       .partitionBy(*partition_by).json(path))


def read_json_dataset(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).json(path).select(*[f.name for f in schema.fields])


class RawLake:
    """Append-only raw layer in three formats with per-run manifests."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, fmt: str) -> str:
        return f"{self.root}/records.{fmt}"

    @property
    def log_path(self) -> str:
        return f"{self.root}/_ingest_log"

    # -- reading -------------------------------------------------------
    def read(self, spark: SparkSession, fmt: str = "parquet") -> DataFrame | None:
        """All runs (``RAW_LAYER`` columns), or None when nothing was written."""
        path = self.path(fmt)
        if fmt == "parquet":
            df = _exists(spark, lambda: spark.read.schema(RAW_LAYER).parquet(path), path)
        elif fmt == "csv":
            df = _exists(spark, lambda: read_csv_dataset(spark, path, RAW_LAYER), path)
        else:
            df = _exists(spark, lambda: spark.read.schema(RAW_LAYER).json(path), path)
        return None if df is None else df.select(*[f.name for f in RAW_LAYER.fields])

    def manifests(self, spark: SparkSession) -> DataFrame | None:
        return _exists(spark, lambda: spark.read.schema(MANIFEST).parquet(self.log_path), self.log_path)

    def finished_runs(self, spark: SparkSession) -> DataFrame:
        """The runs that have a manifest, which is written last."""
        done = self.manifests(spark)
        if done is None:
            return spark.createDataFrame([], "source_name string, ingested_at string, run_id string")
        return done.select(F.col("source_system").alias("source_name"),
                           F.regexp_replace("partition_ingested_at", "^ingested_at=", "").alias("ingested_at"),
                           F.regexp_replace("partition_run_id", "^run_id=", "").alias("run_id")).distinct()

    # -- writing -------------------------------------------------------
    def write_runs(self, records: DataFrame, completed_at: str | None = None,
                   landing_urls: DataFrame | None = None,
                   manifests: DataFrame | None = None, staged: bool = False) -> DataFrame:
        """Write new runs as Parquet, CSV and JSON, then append one
        manifest per run.  Returns the manifests.

        ``records`` has the raw layer columns; each distinct
        (source_name, ingested_at, run_id) is one run.  A finished run is
        never touched: writing it again raises ``ValueError``.  What a stopped
        write left of a run without a manifest is replaced.
        ``landing_urls`` (run columns plus ``source_landing_url``) names the
        page each run came from; by default the run's smallest source_url.
        ``manifests`` are kept as they are, for runs that already had one.
        ``staged`` says that ``records`` come from :func:`stage_by_run`.
        """
        spark = records.sparkSession
        records = records.select(*[f.name for f in RAW_LAYER.fields])
        if not staged:
            records = stage_by_run(records)
        runs = records.select(*RAW_RUN).distinct()
        cores = spark.sparkContext.defaultParallelism
        found = runs.limit(cores).count()
        if not found:
            return spark.createDataFrame([], MANIFEST)
        clash = runs.join(self.finished_runs(spark), RAW_RUN, "left_semi").limit(1).collect()
        if clash:
            raise ValueError(f"raw run already exists: {tuple(clash[0])}")

        # All three formats are written from the same staged rows, and at the
        # same time: committing many small runs is file-system work that leaves
        # the executors idle.  A run's folders take their time however few rows it
        # has, so small runs are dealt to all cores.  Only the partitions of these
        # runs are replaced.
        dealt = deal_runs(records) if found == cores else records
        packed = {"compression": "gzip"}
        with ThreadPoolExecutor(3) as pool:
            writes = [pool.submit(write, dealt, self.path(fmt), RAW_RUN, replace_mode(spark, self.path(fmt)), **options)
                      for fmt, write, options in (("parquet", write_parquet_dataset, {}), ("csv", write_csv_dataset, packed),
                                                  ("json", write_json_dataset, packed))]
        for write in writes:
            write.result()

        if manifests is None:
            manifests = self.manifest_rows(records, completed_at or utc_now_iso(), landing_urls)
        manifests = manifests.persist()
        # Tasks put the sidecars into their run's folder themselves: one that a stopped
        # write leaves there vouches for nothing, as only the log does.
        (manifests.withColumn("source_name", F.col("source_system"))
                  .withColumn("ingested_at", F.regexp_replace("partition_ingested_at", "^ingested_at=", ""))
                  .withColumn("run_id", F.regexp_replace("partition_run_id", "^run_id=", ""))
                  .repartition(cores, *RAW_RUN)
                  .write.mode("append").partitionBy(*RAW_RUN).option("mapreduce.output.basename", "_manifest")
                  .option("mapreduce.fileoutputcommitter.algorithm.version", 2)
                  .options(ignoreNullFields=False, **PLAIN_FILES).json(self.path("parquet")))
        manifests.write.mode("append").parquet(self.log_path)
        return manifests

    @staticmethod
    def manifest_rows(records: DataFrame, completed_at: str,
                      landing_urls: DataFrame | None = None) -> DataFrame:
        """One manifest per run of ``records``."""
        per_run = records.groupBy(*RAW_RUN).agg(
            F.count(F.lit(1)).alias("row_count"),
            F.min("source_url").alias("_min_url"))
        if landing_urls is not None:
            per_run = per_run.join(landing_urls, RAW_RUN, "left")
            url = F.coalesce(F.col("source_landing_url"), F.col("_min_url"))
        else:
            url = F.col("_min_url")
        return per_run.select(
            F.lit("raw").alias("layer"),
            F.col("source_name").alias("source_system"),
            url.alias("source_landing_url"),
            F.lit(completed_at).alias("ingested_at_utc"),
            F.col("row_count").cast("long"),
            F.concat(F.lit("ingested_at="), "ingested_at").alias("partition_ingested_at"),
            F.concat(F.lit("run_id="), "run_id").alias("partition_run_id"),
            F.struct(*[F.lit(RAW_FILES[k]).alias(k) for k in ("csv", "json", "parquet")]).alias("files"))


class ProcessedLake:
    """Processed runs stored under the partition values of their raw run."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, fmt: str) -> str:
        return f"{self.root}/prices_processed.{fmt}"

    def read(self, spark: SparkSession) -> DataFrame | None:
        df = _exists(spark, lambda: spark.read.schema(PROCESSED_LAYER).parquet(self.path("parquet")),
                     self.path("parquet"))
        return None if df is None else df.select(*[f.name for f in PROCESSED_LAYER.fields])

    def write_runs(self, rows: DataFrame) -> DataFrame:
        """Write Parquet and CSV; each run's partition is replaced whole, so
        a rerun gives the same rows once and other runs stay untouched.
        Returns the runs written."""
        spark = rows.sparkSession
        rows = stage_by_run(rows.select(*[f.name for f in PROCESSED_LAYER.fields]), PROCESSED_RUN)
        dealt = deal_runs(rows, PROCESSED_RUN)
        with ThreadPoolExecutor(2) as pool:
            writes = [pool.submit(write, dealt, self.path(fmt), PROCESSED_RUN, replace_mode(spark, self.path(fmt)))
                      for fmt, write in (("parquet", write_parquet_dataset), ("csv", write_csv_dataset))]
        for write in writes:
            write.result()
        return rows.select(*PROCESSED_RUN).distinct()
