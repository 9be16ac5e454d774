"""Every job runs on tables without rows; all but those with a fixed list of rows return none."""

import os
import tempfile

from clientela import jobs
from clientela.__main__ import job_names
from clientela.schema import TXN_LINES_SCHEMA
from clientela.streaming.receipts import RECEIPT_SCHEMA


def test_all_jobs_on_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="clientela-empty-")
    tables = {
        "txn_lines": TXN_LINES_SCHEMA,
        "pos_receipts": RECEIPT_SCHEMA,
        "workbook_files": "path string, modified_at timestamp, length long, content binary",
        "playbook_offers": "segment string, store string, time_slot string, offer string, "
                           "channel string",
    }
    for name, schema in tables.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet"))
    failures = {}
    for name in job_names():
        try:
            rows = getattr(jobs, name)(spark, folder).collect()
        except Exception as exc:
            failures[name] = repr(exc)[:200]
            continue
        if name not in ("validate_transactions", "quintile_edges", "approx_quintile_edges",
                        "metric_correlation", "peak_valley_text"):
            assert rows == [], name
    assert failures == {}
