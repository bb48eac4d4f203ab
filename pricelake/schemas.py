"""Table schemas and the fixed vocabularies of the price-series domain."""

from __future__ import annotations

from pyspark.sql import types as T

# --- vocabularies ----------------------------------------------------------

# The six measure columns of an index-board CSV file, in publication order.
MEASURES = ["Food Price Index", "Meat", "Dairy", "Cereals", "Oils", "Sugar"]

# Only this many leading columns of a CSV file are read (Date plus six).
CSV_COLUMNS_READ = 7

# Header cell that starts the data table of a CSV file.
HEADER_PREFIX = "Date,"

# Normalised (stripped, upper-cased) commodity name -> commodity code.
COMMODITY_CODES = {
    "FOOD PRICE INDEX": "FOOD_PRICE_INDEX",
    "MEAT": "MEAT",
    "DAIRY": "DAIRY",
    "CEREALS": "CEREALS",
    "OILS": "OILS",
    "SUGAR": "SUGAR",
}
UNKNOWN_CODE = "UNKNOWN"

# Field aliases of loose quote items, in priority order.
ITEM_ALIASES = {
    "name": ["name", "title", "commodity", "product"],
    "symbol": ["symbol", "ticker"],
    "price": ["price", "last", "value", "price_index"],
    "currency": ["currency", "ccy"],
    "period": ["Date", "date"],
}

# Defaults filled in by ingestion and cleaning.
DEFAULT_CURRENCY = "INDEX_POINTS"
DEFAULT_UNIT = "index_points"
DEFAULT_SOURCE_URL = ""
DEFAULT_REGION = "GLOBAL"
NO_PERIOD = "NODATE"

# Length limits of the fact table's text columns.
FACT_TEXT_LIMITS = {
    "currency_code": 16,
    "unit": 32,
    "source_system": 64,
    "source_record_id": 256,
}
# Prices are stored as NUMERIC(14, 4): |value| must stay below 10**10.
PRICE_LIMIT = 10 ** 10

# File names recorded in a raw run's manifest.
RAW_FILES = {"csv": "records.csv", "json": "records.json", "parquet": "records.parquet"}

# --- schemas ---------------------------------------------------------------

RAW_RECORD_FIELDS = [
    "commodity_name", "symbol", "price_text", "currency", "ref_period", "unit",
    "source_name", "source_url", "collected_at", "record_id",
]
RUN_COLUMNS = ["ingested_at", "run_id"]

RAW_RECORD = T.StructType([T.StructField(c, T.StringType()) for c in RAW_RECORD_FIELDS])
RAW_LAYER = T.StructType(RAW_RECORD.fields + [
    T.StructField("ingested_at", T.StringType()),
    T.StructField("run_id", T.StringType()),
])

PROCESSED = T.StructType([
    T.StructField("commodity_code", T.StringType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("price_month", T.DateType()),
    T.StructField("price_value", T.DoubleType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("source_record_id", T.StringType()),
])
PROCESSED_LAYER = T.StructType(PROCESSED.fields + [
    T.StructField("ingested_at", T.StringType()),
    T.StructField("run_id", T.StringType()),
])
PROCESSED_COLUMNS = [f.name for f in PROCESSED_LAYER.fields]

PRICE = T.DecimalType(14, 4)

FACT = T.StructType([
    T.StructField("observation_id", T.LongType()),
    T.StructField("commodity_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("price_month", T.DateType()),
    T.StructField("price_value", PRICE),
    T.StructField("currency_code", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("ingested_at", T.TimestampType()),
    T.StructField("source_record_id", T.StringType()),
])
FACT_COLUMNS = [f.name for f in FACT.fields]
GRAIN = ["commodity_id", "region_id", "price_month", "source_system"]

COMMODITY_DIM = T.StructType([
    T.StructField("commodity_id", T.LongType()),
    T.StructField("commodity_code", T.StringType()),
    T.StructField("display_name", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("notes", T.StringType()),
])
REGION_DIM = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("region_code", T.StringType()),
    T.StructField("region_name", T.StringType()),
    T.StructField("country_iso", T.StringType()),
    T.StructField("notes", T.StringType()),
])

MANIFEST = T.StructType([
    T.StructField("layer", T.StringType()),
    T.StructField("source_system", T.StringType()),
    T.StructField("source_landing_url", T.StringType()),
    T.StructField("ingested_at_utc", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("partition_ingested_at", T.StringType()),
    T.StructField("partition_run_id", T.StringType()),
    T.StructField("files", T.StructType([
        T.StructField("csv", T.StringType()),
        T.StructField("json", T.StringType()),
        T.StructField("parquet", T.StringType()),
    ])),
])

LANDING_PAGE = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])
CSV_PAYLOAD = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("fetch_url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])
FEED_ITEM = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("batch_id", T.LongType()),
    T.StructField("item_seq", T.IntegerType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("attrs", T.ArrayType(T.StructType([
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("kind", T.StringType()),
    ]))),
])

TABLE_SCHEMAS = {
    "landing_pages": LANDING_PAGE,
    "csv_payloads": CSV_PAYLOAD,
    "feed_items": FEED_ITEM,
    "raw_records": RAW_LAYER,
    "ingest_log": MANIFEST,
    "processed_prices": PROCESSED_LAYER,
    "price_facts": FACT,
    "commodity_dim": COMMODITY_DIM,
    "region_dim": REGION_DIM,
}
