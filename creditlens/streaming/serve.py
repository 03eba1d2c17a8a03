"""Serve scoring requests as a stream.

Requests are read as they arrive (a file-source stream over the request log), and
validated, scored and explained with the same plan as the batch job.

Each request is answered once, however late it or its retries arrive: the ids answered
so far are keyed state, held by the executors in RocksDB and saved with the checkpoint.
A batch looks up only its own ids, so its cost doesn't grow with the stream's age.  The
output is a Parquet table whose log of finished batches keeps a batch that is repeated
after a stop from counting twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from creditlens.operators import requests as rq
from creditlens.operators.trees import TreeEnsemble
from creditlens.session import setting

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("channel", T.StringType()),
    T.StructField("payload", T.StringType()),
])

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None,
                   base_path: str | None = None) -> DataFrame:
    """Requests as a stream.  ``source`` is a folder (or glob) of Parquet files;
    ``base_path`` names the folder when ``source`` is a single file or glob."""
    reader = spark.readStream.schema(REQUEST_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def read_responses(spark: SparkSession, output: str) -> DataFrame:
    """All responses written so far, one for each request id."""
    return spark.read.schema(rq.RESPONSE_SCHEMA).parquet(output)


def serve(spark: SparkSession, source: str, ensemble: TreeEnsemble, output: str, checkpoint: str,
          available_now: bool = True, processing_time: str | None = None,
          max_files_per_trigger: int | None = None, base_path: str | None = None) -> StreamingQuery:
    """Start the serving query; it appends one response per request id to ``output``."""
    requests = rq.distinct_requests(request_stream(spark, source, max_files_per_trigger, base_path))
    answers = rq.responses(rq.score_and_explain(rq.parse_requests(requests), ensemble))
    writer = answers.writeStream.format("parquet").option("path", output).option("checkpointLocation", checkpoint)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "10 seconds"))
    # A query keeps the store that is set when it starts.
    with setting(spark, STATE_STORE, ROCKSDB):
        return writer.start()
