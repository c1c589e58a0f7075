"""Shared infrastructure for streaming jobs: sources, sinks, triggers and checkpoints."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from shelfwatch.sources import filesystem
from shelfwatch.sources.deliveries import DEFAULT_NUM_DELIVERIES, split_by_arrival
from shelfwatch.sources.store import Table, run_concurrently
from shelfwatch.sources.tables import SCHEMAS, repartition_small_scan

BATCH_BYTES = 32 * 2**30

_POLL_INTERVAL_SECONDS = 1
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Cache a micro-batch for reuse across multiple sinks, and unpersist it on exit.

    The batch is always materialized, because Spark only commits streaming state once the batch has been consumed.
    """
    try:
        batch.persist().write.format("noop").mode("append").save()
        yield
    finally:
        batch.unpersist()


@dataclass(frozen=True)
class Stream:
    """Input, output and trigger settings for a streaming job.

    The job triggers every ``interval``. If that is unset, it processes all available data and stops.

    Each job needs its own ``output`` directory. Checkpoints are stored there too, so a restarted job
    reads only unprocessed files. A backlog is split into micro-batches of up to ``batch_bytes``.
    """

    spark: SparkSession
    landing: str
    output: str
    interval: str | None = None
    batch_bytes: int | None = BATCH_BYTES

    def read(self, table_name: str) -> DataFrame:
        """Read the landing directory as a stream, using the schema of the named input table."""
        filesystem.make_folder(self.spark, self.landing)
        options = {"maxBytesPerTrigger": self.batch_bytes} if self.batch_bytes else {}
        return (
            self.spark.readStream.schema(SCHEMAS[table_name])
            .options(**options)
            .parquet(self.landing)
        )

    def follow(self, name: str, schema: str) -> DataFrame:
        """Read a table written by :meth:`append` as a stream. Each upstream batch arrives atomically."""
        return self.spark.readStream.schema(schema).parquet(f"{self.output}/{name}")

    def ticks(self) -> DataFrame:
        """Return a stream of the heartbeat timestamps written by :meth:`advance_clock`."""
        filesystem.make_folder(self.spark, f"{self.output}/clock")
        return self.follow("clock", "time timestamp")

    def advance_clock(self, until: datetime) -> None:
        """Write a heartbeat signalling that the job's next batch includes all data that landed up to ``until``.

        Event time otherwise advances only with new input, so a job waiting on it would stall when the source is idle.
        """
        heartbeat = self.spark.range(1, numPartitions=1).select(
            lit(until).alias("time")
        )
        heartbeat.write.mode("append").parquet(f"{self.output}/clock")

    def table(self, name: str) -> Table:
        """Return the versioned output table with the given name."""
        return Table(self.spark, f"{self.output}/{name}")

    def append(
        self, df: DataFrame, name: str, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append a stream to a Parquet table with exactly-once semantics. Read it back with :meth:`appended`."""
        writer = df.writeStream.format("parquet").partitionBy(*partition_by)
        return self._start(writer.option("path", f"{self.output}/{name}"), name)

    def appended(self, name: str, schema: str | None = None) -> DataFrame:
        """Read a table written by :meth:`append`.

        Partitioned tables require ``schema``, because they have no files to infer it from while empty.
        """
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            f"{self.output}/{name}"
        )

    def for_each_batch(
        self,
        df: DataFrame,
        name: str,
        write_fn: Callable[[DataFrame, str], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write_fn`` with each micro-batch and its label. A batch replayed after a restart keeps its label."""
        writer = df.writeStream.outputMode(mode).foreachBatch(
            lambda batch, batch_id: write_fn(batch, f"batch_{batch_id}")
        )
        return self._start(writer, name)

    def publish(
        self,
        df: DataFrame,
        name: str,
        split_fn: Callable[[DataFrame], Mapping[str, DataFrame]],
        mode: str = "append",
    ) -> StreamingQuery:
        """Compute each micro-batch once and write each named output of ``split_fn`` as a new version of its table."""
        get_table = cache(self.table)

        def write_batch(batch: DataFrame, label: str) -> None:
            with computed_once(batch):
                outputs = split_fn(batch).items()
                run_concurrently(
                    self.spark,
                    *(
                        partial(get_table(table).add, rows, label)
                        for table, rows in outputs
                    ),
                )

        return self.for_each_batch(df, name, write_batch, mode)

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            writer.option("checkpointLocation", f"{self.output}/checkpoints/{name}")
            .trigger(**trigger)
            .start()
        )


Job = Callable[[Stream], Sequence[StreamingQuery]]


@contextmanager
def _cap_spark_conf(spark: SparkSession, setting: str, limit: int) -> Iterator[None]:
    original_value = spark.conf.get(setting)
    spark.conf.set(setting, min(int(original_value), limit))
    try:
        yield
    finally:
        spark.conf.set(setting, original_value)


def run_job(job: Job, stream: Stream) -> None:
    """Start a job's queries and wait for all of them to terminate. If one fails, the others are stopped."""
    # Cap file listing parallelism, or Spark would launch one task per file in the batch.
    with _cap_spark_conf(
        stream.spark,
        _LISTING_PARALLELISM_KEY,
        stream.spark.sparkContext.defaultParallelism,
    ):
        queries = job(stream)
        try:
            while not all(
                [query.awaitTermination(_POLL_INTERVAL_SECONDS) for query in queries]
            ):
                pass
        finally:
            for query in queries:
                query.stop()


def backfill(
    job: Job,
    df: DataFrame,
    arrival_col: str,
    work_dir: str,
    deliveries: int = DEFAULT_NUM_DELIVERIES,
    quiet_micros: int = 0,
) -> Stream:
    """Replay a stored table through a job in arrival order, restarting from the checkpoint for each delivery.

    If ``quiet_micros`` is set, the job's clock is advanced to that many microseconds after the last arrival.
    """
    spark = df.sparkSession
    # Files within a delivery are unordered, so each delivery must be processed as a single micro-batch.
    stream = Stream(
        spark, f"{work_dir}/landing", f"{work_dir}/output", batch_bytes=None
    )
    # Spark never coalesces state store partitions, so cap them at the larger of the input partition and core counts.
    with _cap_spark_conf(
        spark,
        _SHUFFLE_PARTITIONS_KEY,
        max(df.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism),
    ):
        for delivery_no, (_, delivery) in enumerate(
            split_by_arrival(df, arrival_col, deliveries), 1
        ):
            repartition_small_scan(delivery).write.mode("append").parquet(
                stream.landing
            )
            if quiet_micros and delivery_no == deliveries:
                (max_micros,) = df.selectExpr(
                    f"coalesce(unix_micros(max({arrival_col})), 0)"
                ).first()
                stream.advance_clock(
                    datetime.fromtimestamp(0, UTC)
                    + timedelta(microseconds=max_micros + quiet_micros)
                )
            run_job(job, stream)
    return stream
