"""Relational database access through Spark's JDBC data source.

The connection comes from environment variables: ``POSTGRES_DB``,
``POSTGRES_USER`` and ``POSTGRES_PASSWORD`` are required; ``POSTGRES_HOST`` and
``POSTGRES_PORT`` default to the standard port of this machine.

Spark's JDBC writer has no upsert and commits per partition, so the fact
upsert is computed in Spark (:func:`pricelake.operators.warehouse.upsert_fact`)
and the whole next table is written to a staging table; swapping it in is
one statement on the database side.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from pricelake.schemas import FACT_COLUMNS


@dataclass(frozen=True)
class JdbcConfig:
    dbname: str
    user: str
    password: str
    host: str = "localhost"
    port: int = 5432
    driver: str = "org.postgresql.Driver"

    @property
    def url(self) -> str:
        return f"jdbc:postgresql://{self.host}:{self.port}/{self.dbname}"

    def properties(self) -> dict:
        return {"user": self.user, "password": self.password, "driver": self.driver}


def config_from_env(env: dict | None = None) -> JdbcConfig:
    env = os.environ if env is None else env
    optional = {k: v for k, v in (("host", env.get("POSTGRES_HOST")), ("port", env.get("POSTGRES_PORT"))) if v}
    if "port" in optional:
        optional["port"] = int(optional["port"])
    return JdbcConfig(env["POSTGRES_DB"], env["POSTGRES_USER"], env["POSTGRES_PASSWORD"], **optional)


def read_dimension(spark: SparkSession, table: str, config: JdbcConfig | None = None) -> DataFrame:
    """Read a dimension table (e.g. ``processed.dim_commodity``)."""
    cfg = config or config_from_env()
    return spark.read.jdbc(cfg.url, table, properties=cfg.properties())


def read_facts(spark: SparkSession, table: str, config: JdbcConfig | None = None,
               partitions: int = 8, id_bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read the fact table, split on ``observation_id`` into ``partitions``
    parallel range queries when its bounds are given."""
    cfg = config or config_from_env()
    if id_bounds is None:
        return spark.read.jdbc(cfg.url, table, properties=cfg.properties())
    lo, hi = id_bounds
    return spark.read.jdbc(cfg.url, table, column="observation_id", lowerBound=lo,
                           upperBound=hi + 1, numPartitions=partitions,
                           properties=cfg.properties())


def write_facts(facts: DataFrame, table: str, config: JdbcConfig | None = None,
                batch_size: int = 1000, partitions: int = 8, mode: str = "overwrite") -> None:
    """Write fact rows in batches of ``batch_size`` statements, from at most
    ``partitions`` parallel connections."""
    cfg = config or config_from_env()
    (facts.select(*FACT_COLUMNS).coalesce(partitions).write.mode(mode)
          .option("batchsize", batch_size).option("isolationLevel", "READ_COMMITTED")
          .jdbc(cfg.url, table, properties=cfg.properties()))
