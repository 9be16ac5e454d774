"""Physical plans of the core jobs: no Python evaluation, pruned and pushed-down scans."""

import os

from clientela import jobs
from clientela.operators import filters, sales
from clientela.sources.tables import read_transactions


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_jobs_stay_in_the_jvm(spark, data_root):
    sf = os.path.join(data_root, "sf0.001")
    for job in (jobs.filter_stores_hours, jobs.rfm_by_rows, jobs.rfm_by_orders,
                jobs.sales_by_hour_store, jobs.attach_scores, jobs.sales_hierarchy):
        plan = _plan(job(spark, sf))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_store_predicate_and_columns_reach_the_scan(spark, data_root):
    tx = read_transactions(spark, os.path.join(data_root, "sf0.1"))
    df = sales.sales_by_store(filters.filter_stores_hours(tx, ["Grifos"]))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(store), EqualTo(store,Grifos)]" in plan \
        or "In(store, [Grifos])" in plan or "EqualTo(store,Grifos)" in plan
    assert "ReadSchema: struct<txn_time:string,store:string,sales:double>" in plan
