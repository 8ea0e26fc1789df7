"""Vehicle table maintained as census payloads land, late and repeated ones included.

Each micro-batch labels its payloads.  Rejected ones go to a set-aside table with
their verdict, under the batch id; usable ones are merged into the stored vehicle
table, where they replace the rows of their county only if they are newer.  So the
latest received answer wins whatever order payloads arrive in, a repeated payload
or a repeated batch changes nothing, and a batch costs no more as history grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gapatlas import defaults, storage
from gapatlas.operators import census
from gapatlas.plans import incremental
from gapatlas.sources import census as census_src
from gapatlas.sources import tables


def _batch_processor(spark: SparkSession, out: str, vintage: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        labelled = storage.stage_table(batch.withColumn("verdict", census_src.verdict(F.col("status"), F.col("body"))), "payload-batch")
        storage.write_parquet(labelled.filter(F.col("verdict") != census_src.VERDICT_OK), f"{out}/rejected/batch_id={batch_id}")
        usable = labelled.filter(F.col("verdict") == census_src.VERDICT_OK).drop("verdict")
        if storage.exists(spark, f"{out}/vehicles"):
            incremental.merge_payloads(spark, f"{out}/vehicles", usable, vintage)
        else:
            incremental.write_vehicle_store(usable, f"{out}/vehicles", vintage)

    return process


def current_table(spark: SparkSession, out: str) -> DataFrame:
    return incremental.read_vehicle_store(spark, f"{out}/vehicles").select(*census.VEHICLE_COLUMNS)


def start(spark: SparkSession, data_dir: str, out: str, max_files_per_batch: int = 1, source_dir: str | None = None,
          file_glob: str | None = None, vintage: int = defaults.VINTAGE):
    """Start the stream over payload files (of ``source_dir``, or else the data folder); returns the query."""
    folder = source_dir or data_dir
    if file_glob is None:
        folder, file_glob = tables.landed(spark, folder, tables.CENSUS_PAYLOADS)
    schema = tables.census_payloads(spark, data_dir).schema
    stream = (
        spark.readStream.schema(schema)
        .option("pathGlobFilter", file_glob)
        .option("maxFilesPerTrigger", max_files_per_batch)
        .parquet(folder)
    )
    return (
        stream.writeStream.foreachBatch(_batch_processor(spark, out, vintage))
        .option("checkpointLocation", f"{out}/_progress")
        .trigger(availableNow=True)
        .start()
    )


def run_to_end(spark: SparkSession, data_dir: str, out: str, **kw) -> DataFrame:
    q = start(spark, data_dir, out, **kw)
    q.awaitTermination()
    return current_table(spark, out)
