"""Continuous Bronze ingestion as monthly files land.

The input is a stream of landing events (file_path, size_bytes, landed_at),
for example the landing folder's listing log read with ``readStream``. Each
micro-batch loads the records of the files it announces and writes them with
dynamic partition overwrite, so:

* a file is committed fully or not at all (the month's partition is swapped
  when the batch's write job commits);
* a batch replayed after a crash rewrites the same months instead of adding
  rows, and a file delivered again replaces its month;
* progress lives in the checkpoint folder, so a restart resumes after the last
  committed batch.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tripstar.sources import bronze


def start_file_ingest(arrivals: DataFrame, records: DataFrame, service: str, bronze_path: str, checkpoint: str,
                      run_prefix: str = "stream", available_now: bool = True, first: str = "2015-01",
                      last: str = "2025-08") -> StreamingQuery:
    """Start loading the files announced by ``arrivals`` into a service's Bronze table.

    ``records`` holds the delivered records with a ``source_file`` column (as
    produced by ``landing.scan_monthly_files``). Files of months outside
    ``first``..``last`` are ignored, like stray names. Each batch is stamped
    with its own run id, ``{run_prefix}-{batch_id}``, and the time it was
    committed.
    """

    def commit(batch: DataFrame, batch_id: int) -> None:
        run_id = f"{run_prefix}-{batch_id:06d}"
        ingest_ts = dt.datetime.now(dt.timezone.utc)
        rows = bronze.bronze_rows(records, batch, service, first, last, run_id, ingest_ts)
        bronze.write_bronze(rows, bronze_path, "replace")

    writer = arrivals.writeStream.foreachBatch(commit).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
