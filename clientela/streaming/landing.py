"""Continuous landing of sheet rows into the typed transaction table.

New landed rows are read as a file stream, parsed exactly like the batch
landing job and written by ``foreachBatch``: micro-batch ``b`` overwrites
its own ``batch=b`` folder in both the typed table and the quarantine, so a
batch retried after a failure never writes a row twice, and the query
checkpoint makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clientela.operators.quality import quarantine_reasons
from clientela.schema import TXN_LINES_SCHEMA
from clientela.sources.tables import parse_transactions


def landed_rows_stream(spark: SparkSession, source: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed sheet rows as a stream of Parquet files (a folder or a glob)."""
    reader = spark.readStream.schema(TXN_LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def start_landing(rows: DataFrame, typed_path: str, quarantine_path: str, checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None):
    """Start the landing query: typed rows (raw text kept) plus a quarantine."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        typed = parse_transactions(batch, keep_raw=True)
        typed.write.mode("overwrite").parquet(f"{typed_path.rstrip('/')}/batch={batch_id}")
        bad = quarantine_reasons(batch).where("size(reasons) > 0").select(
            "line_key", "source_file", "reasons")
        bad.write.mode("overwrite").parquet(f"{quarantine_path.rstrip('/')}/batch={batch_id}")
        batch.unpersist()

    writer = rows.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = (writer.trigger(availableNow=True) if available_now
              else writer.trigger(processingTime=processing_time or "1 minute"))
    return writer.start()
