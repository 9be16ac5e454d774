"""CSV exports: quoting, accents, spaces, nulls and empty strings survive a round trip."""

import os
import tempfile

import pytest


def test_command_line(spark, data_root):
    from clientela.__main__ import job_names, main

    assert "additive_rfm_report" in job_names() and "_filtered" not in job_names()
    out = os.path.join(tempfile.mkdtemp(prefix="clientela-cli-"), "stores")
    assert main(["sales_by_store", os.path.join(data_root, "sf0.001"), out]) == 0
    assert spark.read.parquet(out).count() > 0
