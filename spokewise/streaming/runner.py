"""Output store and checkpoint handling shared by all streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spokewise.sources.store import Transaction, Store

BatchHandler = Callable[[Transaction, DataFrame], None]


@dataclass(frozen=True)
class StreamTarget:
    """The output store and checkpoint location of a streaming query.

    With a trigger `interval` such as '10 seconds', the query runs indefinitely. Without one, it
    stops after processing all available data, and the next run resumes from the checkpoint.
    """

    store: Store
    restart_dir: str
    interval: str | None = None
    commits_per_compaction: int = 50

    def is_compaction_due(self, txn: Transaction) -> bool:
        """Return whether this commit should also compact the small files from earlier batches."""
        return txn.number % self.commits_per_compaction == 0

    def start(
        self, df: DataFrame, apply: BatchHandler, mode: str = "append"
    ) -> StreamingQuery:
        """Call `apply` in one transaction per micro-batch, with exactly-once semantics.

        Spark replays a batch if the query stopped before checkpointing its completion. The batch ID
        is committed atomically with the data, so replays can be detected and skipped.
        """

        def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = self.store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            if batch_id <= self.store.current().stream_batches.get(query_id, -1):
                # Upstream stateful operators commit their state only if the batch is consumed.
                batch_df.write.format("noop").mode("append").save()
                return
            with self.store.change() as txn:
                apply(txn, batch_df)
                txn.stream_batches[query_id] = batch_id
                if self.is_compaction_due(txn):
                    txn.compact()

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            df.writeStream.outputMode(mode)
            .foreachBatch(commit_batch)
            .option("checkpointLocation", self.restart_dir)
            .trigger(**trigger)
            .start()
        )
