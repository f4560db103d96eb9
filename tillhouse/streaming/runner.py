"""Run streaming jobs on incoming files or backfill them from historical data."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.session import (
    override_sql_conf,
    estimate_size_bytes,
    get_shuffle_partitions,
)
from tillhouse.sources.scratch import create_scratch_dir
from tillhouse.sources.tables import SOURCE_SCHEMAS
from tillhouse.sources.tranches import split_into_batches

# Maximum input size per micro-batch, so that a backlog is processed incrementally.
BATCH_BYTES = 64 * 2**30

_BACKLOG_BYTES_PER_STATE_PARTITION = 128 * 2**20

# Without a watermark, state grows with the data, so store it on disk in RocksDB rather than on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its output mode, and an idempotent ``foreachBatch`` writer.

    ``state_partitions`` defaults to the session's shuffle partition count and cannot change after the first run.
    """

    rows: DataFrame
    output_mode: str
    store_batch: Callable[[DataFrame, int], None]
    state_partitions: int | None = None

    def start(
        self, checkpoint_dir: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query, with a trigger interval such as ``"5 minutes"`` or ``availableNow`` by default."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            self.store_batch
        )
        spark = self.rows.sparkSession
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(
                self.state_partitions or get_shuffle_partitions(spark)
            )
        }
        with override_sql_conf(spark, _STATE_SETTINGS | shuffle_conf):
            return (
                writer.option("checkpointLocation", checkpoint_dir)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self, checkpoint_dir: str) -> None:
        """Process all data that has arrived since the last checkpoint, then stop."""
        self.start(checkpoint_dir).awaitTermination()


def read_sales_stream(
    spark: SparkSession, landing_dir: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files in ``landing_dir`` as a stream, using the declared sales schema."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["sales_transactions"])
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(landing_dir)


def replay(
    sales: DataFrame,
    job_factory: Callable[[DataFrame], StreamJob],
    num_batches: int = 3,
) -> None:
    """Backfill a job's tables by replaying historical sales in arrival order.

    The job stops after each batch and resumes from its checkpoint, as in scheduled runs. Every state
    partition writes files in every micro-batch, so a small backlog uses at most one partition per core.
    """
    spark = sales.sparkSession
    landing_dir = create_scratch_dir(spark, "landing")
    checkpoint_dir = create_scratch_dir(spark, "stream")
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        estimate_size_bytes(sales) // _BACKLOG_BYTES_PER_STATE_PARTITION,
    )
    job = replace(
        job_factory(read_sales_stream(spark, landing_dir)),
        state_partitions=min(num_partitions, get_shuffle_partitions(spark)),
    )
    for batch_df in split_into_batches(sales, "created_at", num_batches):
        batch_df.write.mode("append").parquet(landing_dir)
        job.catch_up(checkpoint_dir)
