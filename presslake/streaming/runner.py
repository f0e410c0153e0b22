"""Run streaming queries with exactly-once micro-batch writes."""

from concurrent.futures import Future

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from presslake.sources.files import Location
from presslake.sources.topics import Store


def run_stream(
    stream_df: DataFrame,
    checkpoint: Location,
    write_batch: Store,
    every_seconds: float | None = None,
) -> StreamingQuery:
    """Pass each micro-batch to ``write_batch`` with an idempotency tag that is stable across retries.

    A batch is committed to the checkpoint only after ``write_batch`` returns. If ``every_seconds`` is None, process
    all available data and return the terminated query. Otherwise, trigger at that interval and return the active query.
    """
    # The query ID is tied to the checkpoint, so batches from a new checkpoint are never mistaken for retries.
    query_id: Future[str] = Future()
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint.path)
    writer = writer.foreachBatch(
        lambda batch_df, batch_id: write_batch(
            batch_df, f"{query_id.result()}-{batch_id}"
        )
    )
    if every_seconds is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=f"{every_seconds} seconds")

    query = writer.start()
    query_id.set_result(query.id[:8])
    if every_seconds is None:
        query.awaitTermination()
    return query
