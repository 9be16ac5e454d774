"""Incremental customer upsert equals one computation, across stops and restarts."""

import os
import tempfile

from pyspark.sql import functions as F

from clientela.plans import incremental
from clientela.sources.tables import parse_transactions


def test_upsert_equals_full_computation(spark, data_root):
    raw = spark.read.parquet(os.path.join(data_root, "sf0.001", "txn_lines.parquet"))
    state_dir = tempfile.mkdtemp(prefix="clientela-upsert-")
    some = raw.where(F.crc32("source_file") % 3 == 0)
    incremental.upsert(spark, some, state_dir)
    # An interrupted run: a version written without its commit marker is ignored.
    stale = incremental.merge_totals(None, incremental.batch_totals(parse_transactions(raw)))
    stale.write.parquet(f"{state_dir}/state/v2-interrupted")
    stale.write.parquet(f"{state_dir}/applied/v2-interrupted")
    incremental.upsert(spark, raw, state_dir)
    state = incremental.upsert(spark, raw, state_dir)
    assert len(os.listdir(f"{state_dir}/state")) == 3
    full = incremental.batch_totals(parse_transactions(raw))
    cols = incremental.STATE_COLUMNS
    assert state.select(*cols).exceptAll(full.select(*cols)).count() == 0
    assert full.select(*cols).exceptAll(state.select(*cols)).count() == 0
    applied = incremental.applied_batches(spark, state_dir)
    assert applied.count() == applied.select("batch").distinct().count()
    assert applied.count() == raw.select(F.countDistinct("source_file")).first()[0]
