"""Read a landing directory as a stream and process its micro-batches with regular batch code."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderloom.schemas import INPUT_TABLES
from orderloom.sinks.batches import BatchedTable
from orderloom.sinks.outputs import Outputs
from orderloom.workspace import materialize, short_lived_scratch


def deduplicate_stream(stream_df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``key_columns``, assuming that rows with equal keys are identical.

    No watermark is set, since duplicates and late rows may arrive weeks later. The state holds every
    key seen, so use the RocksDB state store on a cluster. Spark would shuffle every duplicate to the
    task that owns its key, so duplicates within each Arrow batch are dropped before the shuffle.
    """

    def drop_batch_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(
                pa.array(~batch.select(list(key_columns)).to_pandas().duplicated())
            )

    return stream_df.mapInArrow(drop_batch_duplicates, stream_df.schema).dropDuplicates(
        key_columns
    )


@dataclass(frozen=True)
class StreamingQueryChain:
    """Chained streaming queries managed as a single query. Each reads the committed output of the previous one."""

    queries: tuple[StreamingQuery, ...]

    def processAllAvailable(self) -> None:
        """Block until every query has processed all available data."""
        for query in self.queries:
            query.processAllAvailable()

    def awaitTermination(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        active_queries = self.queries
        try:
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(timeout=1)
                ]
        finally:
            self.stop()

    def stop(self) -> None:
        """Stop all queries. On restart, they resume from their checkpoints."""
        for query in self.queries:
            query.stop()


@dataclass(frozen=True)
class Landing:
    """A directory that receives Parquet files for one input table and is scanned recursively.

    Without a trigger ``interval`` such as ``"1 minute"``, a job processes the available data and stops.
    A backlog is split into micro-batches, limited by ``files_per_batch`` if set and by bytes otherwise.
    """

    spark: SparkSession
    folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 16 * 2**30

    def deliveries(self, table_name: str) -> DataFrame:
        """Read incoming rows as a stream with the table's declared schema, including duplicates."""
        reader = self.spark.readStream.schema(INPUT_TABLES[table_name].schema).option(
            "recursiveFileLookup", "true"
        )
        if self.files_per_batch:
            return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
                self.folder
            )
        return reader.option("maxBytesPerTrigger", self.bytes_per_batch).parquet(
            self.folder
        )

    def start(
        self,
        name: str,
        stream_df: DataFrame,
        process_batch: Callable[[DataFrame, int], object],
        outputs: Outputs,
    ) -> StreamingQuery:
        """Call ``process_batch(df, batch_id)`` on each micro-batch of ``stream_df``, checkpointing in ``outputs``.

        After a restart, the last batch may be replayed with the same ``batch_id``. Scratch tables
        created during a batch are deleted when it finishes.
        """

        def materialize_and_process(batch_df: DataFrame, batch_id: int) -> None:
            # Materializing the batch updates the streaming state exactly once, however often ``process_batch``
            # reads it. It also moves the rows to a session with adaptive query execution enabled.
            with short_lived_scratch(self.spark):
                process_batch(materialize(batch_df, self.spark), batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(materialize_and_process)
            .option("checkpointLocation", outputs.path(f"progress/{name}"))
            .trigger(**trigger)
            .start()
        )

    def follow(
        self,
        upstream: StreamingQuery,
        table: BatchedTable,
        start_downstream: Callable[[DataFrame], StreamingQuery],
    ) -> StreamingQueryChain:
        """Start a downstream query on the stream of rows that ``upstream`` commits to ``table``.

        This lets stateful streaming operators consume the output of batch code. With an ``interval``, both
        queries run concurrently. Otherwise, the second starts once ``upstream`` has processed all available data.
        """
        if not self.interval:
            upstream.awaitTermination()
        try:
            return StreamingQueryChain(
                (upstream, start_downstream(table.read_stream(self.bytes_per_batch)))
            )
        except Exception:
            upstream.stop()
            raise
