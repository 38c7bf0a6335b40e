"""Registry pages applied to the provider dimension as they are fetched.

Each micro-batch keeps the successful fetches of pages not applied before
(a page fetched again is ignored), lands their records under the batch id,
and publishes a new version of the merged dimension computed from the base
dimension and every record landed so far.  Outputs are written per batch id
with overwrite, so a batch replayed after a restart replaces its own output
and no page is applied twice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from capwarden import specs
from capwarden.plans.changes import next_registry, provider_dim_upsert
from capwarden.plans.model import build_dim_provider
from capwarden.sources.feed import chosen_pages, page_records
from capwarden.sources.tables import read_registry, stream_table

PAGE_SCHEMA = T.StructType([
    T.StructField("fetch_id", T.LongType()), T.StructField("dataset_id", T.StringType()),
    T.StructField("page_offset", T.LongType()), T.StructField("page_limit", T.IntegerType()),
    T.StructField("attempt", T.IntegerType()), T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", T.StringType()),
])


def page_stream(spark: SparkSession, folder: str, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(PAGE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def start_registry_changes(pages: DataFrame, base: DataFrame, out: str, checkpoint: str,
                           dataset_id: str = specs.REGISTRY_DATASET, available_now: bool = True):
    """Starts the query that upserts the provider dimension from arriving registry pages."""
    spark = pages.sparkSession
    landed_path = f"{out}/landed"
    dims_path = f"{out}/dims"
    record_keys = list(specs.REGISTRY_COLUMNS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        mine = batch.filter((F.col("dataset_id") == dataset_id) & (F.col("http_status") == 200))
        earlier = None
        if _exists(spark, landed_path):
            earlier = spark.read.parquet(landed_path).filter(F.col("batch") != batch_id)
            mine = mine.join(earlier.select("page_offset").distinct(), "page_offset", "left_anti")
        records = page_records(chosen_pages(mine))
        (records.select("dataset_id", "page_offset", "record_ord", *[F.col("m")[k].alias(k) for k in record_keys])
         .write.mode("overwrite").parquet(f"{landed_path}/batch={batch_id}"))
        landed = spark.read.parquet(landed_path).drop("batch", "page_offset")
        provider_dim_upsert(base, next_registry(landed)).write.mode("overwrite").parquet(
            f"{dims_path}/batch={batch_id}")

    writer = pages.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_dimension(spark: SparkSession, out: str) -> DataFrame:
    """The dimension published by the latest applied batch."""
    dims = spark.read.parquet(f"{out}/dims")
    last = dims.agg(F.max("batch").alias("b")).first().b
    return dims.filter(F.col("batch") == last).drop("batch")


def run_registry_change_stream(spark: SparkSession, root: str) -> DataFrame:
    """Streams the raw registry pages under ``root`` into the provider dimension."""
    from capwarden.warehouse.store import shared_root

    base_dir = f"{shared_root(spark)}/registry-stream-{uuid.uuid4().hex}"
    base = build_dim_provider(read_registry(spark, root))
    q = start_registry_changes(stream_table(spark, root, "feed_pages", PAGE_SCHEMA), base, f"{base_dir}/out",
                               f"{base_dir}/checkpoint")
    q.awaitTermination()
    return current_dimension(spark, f"{base_dir}/out")
