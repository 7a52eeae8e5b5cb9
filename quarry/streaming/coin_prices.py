"""Current coin prices maintained from the staged price feed read as a stream.

Each micro-batch is merged into the current-state table with the same associative null-safe
upsert the batch loader uses: per coin and column, the value of the latest record by
(fetched_at, fetch_id, seq) among non-NULL values.  Arrival order therefore does not matter --
a file staged 72 hours late never overwrites a value from a later fetch, and a file staged twice
changes nothing.  Every merged state is published as a new version of a table store together with
the id of the batch that produced it; a batch id already published is skipped, so a replay after
a restart does not apply a batch twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.warehouse import upsert_keep_known
from quarry.sources.store import TableStore


def run_price_stream(spark: SparkSession, source: str, work_dir: str, schema: str, order, tracked,
                     max_files_per_trigger: int | None = None) -> None:
    """Consume every staged file of ``source`` (a folder or a path pattern) now, then stop."""
    store = TableStore(spark, f"{work_dir}/table")
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        last = store.read("last_batch")
        if last is not None and last.first()["batch_id"] >= batch_id:
            return
        state = upsert_keep_known(store.read("current"), batch, "coin_id", tracked, order)
        marker = spark.range(1).select(F.lit(batch_id).cast("bigint").alias("batch_id"))
        store.commit({"current": state, "last_batch": marker})

    query = (stream.writeStream.foreachBatch(merge_batch)
             .option("checkpointLocation", f"{work_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_table(spark: SparkSession, work_dir: str) -> DataFrame | None:
    return TableStore(spark, f"{work_dir}/table").read("current")
