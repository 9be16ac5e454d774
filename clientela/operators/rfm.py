"""Recency, frequency and monetary metrics and their scores.

Two models are supported:

* the **additive** model: frequency counts rows, scores compare each metric
  with its 20/40/60/80 % quantiles (equal values always share a score,
  repeated edges skip scores), and the total is r + f + m (3..15);
* the **code** model: frequency counts distinct orders, recency and monetary
  are binned into right-closed quintiles that must have distinct edges, and
  frequency is binned by its unique rank; the digits form a code such as
  ``'545'`` that maps to a named segment and a recommendation.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.dates import as_of_literal, days_since
from clientela.functions.labels import recommendation_of, segment_of
from clientela.operators.ordering import exact_quantiles, global_rank
from clientela.schema import DEFAULT_AS_OF, METRICS, MONEY_SUM_TYPE, QUINTILE_PROBS
from clientela.session import materialize


def _money_sum(col: str = "sales") -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY_SUM_TYPE)


def rfm_by_rows(tx: DataFrame, as_of: _dt.datetime | None = DEFAULT_AS_OF,
                group_cols: Sequence[str] = ()) -> DataFrame:
    """Additive-model metrics per customer (rows with a customer only).

    recency = floored days from the latest valid order to ``as_of`` (null
    without a valid date); frequency = rows, repeats included; monetary =
    exact sum of sales with nulls as 0.  Partial aggregation runs before the
    shuffle, so a customer holding a large share of rows costs one row per
    map task.
    """
    as_of_col = as_of_literal(as_of)
    agg = (tx.where(F.col("customer_id").isNotNull())
           .groupBy(*group_cols, "customer_id")
           .agg(F.max("order_ts").alias("_last"),
                F.count(F.lit(1)).alias("frequency"),
                _money_sum().alias("monetary")))
    return agg.select(*group_cols, "customer_id",
                      days_since(F.col("_last"), as_of_col).alias("recency"),
                      "frequency", "monetary")


def rfm_by_orders(tx: DataFrame, as_of: _dt.datetime | None = DEFAULT_AS_OF,
                  group_cols: Sequence[str] = ()) -> DataFrame:
    """Code-model metrics per customer: frequency = distinct non-null orders.

    ``as_of=None`` measures recency from the current local time.
    """
    as_of_col = as_of_literal(as_of)
    agg = (tx.where(F.col("customer_id").isNotNull())
           .groupBy(*group_cols, "customer_id")
           .agg(F.max("order_ts").alias("_last"),
                F.count_distinct("order_id").alias("frequency"),
                _money_sum().alias("monetary")))
    return agg.select(*group_cols, "customer_id",
                      days_since(F.col("_last"), as_of_col).alias("recency"),
                      F.col("frequency").cast("long").alias("frequency"), "monetary")


def metrics_long(rfm: DataFrame, group_cols: Sequence[str] = (),
                 metrics: Sequence[str] = METRICS) -> DataFrame:
    """One row per (customer, metric) with the value as a double."""
    cols = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in metrics]
    return (rfm.select(*group_cols, "customer_id", F.explode(F.array(*cols)).alias("_m"))
            .select(*group_cols, "customer_id", "_m.metric", "_m.value"))


def quintile_edges(rfm: DataFrame, probs: Sequence[float] = QUINTILE_PROBS,
                   group_cols: Sequence[str] = (),
                   metrics: Sequence[str] = METRICS) -> DataFrame:
    """Exact type-7 quantiles of each metric: ``(*group_cols, metric, p, edge)``.

    Groups or metrics without any non-null value have no rows here; see
    :func:`edge_grid` for the complete (metric, p) grid with nulls.
    """
    return exact_quantiles(metrics_long(rfm, group_cols, metrics), "value", probs,
                           group_cols=[*group_cols, "metric"])


def edge_grid(spark, edges: DataFrame, probs: Sequence[float] = QUINTILE_PROBS,
              metrics: Sequence[str] = METRICS) -> DataFrame:
    """Every (metric, p) pair of an ungrouped edge table, null when missing."""
    grid = spark.createDataFrame([(m, float(p)) for m in metrics for p in probs],
                                 "metric string, p double")
    return grid.join(edges, ["metric", "p"], "left").select("metric", "p", "edge")


def _collect_edges(edges: DataFrame) -> dict[str, list[float | None]]:
    """Bring an ungrouped edge table (a dozen rows) to the driver."""
    out: dict[str, dict[float, float]] = {}
    for row in edges.collect():
        out.setdefault(row["metric"], {})[row["p"]] = row["edge"]
    return {m: [v for _, v in sorted(d.items())] for m, d in out.items()}


def _score_up(x: Column, edges: Sequence) -> Column:
    """1 if x <= e1, 2 if <= e2, ..., len(edges)+1 otherwise; null for null x."""
    expr = None
    for i, e in enumerate(edges):
        cond = x <= e
        expr = F.when(cond, i + 1) if expr is None else expr.when(cond, i + 1)
    return F.when(x.isNull(), F.lit(None)).otherwise(expr.otherwise(len(edges) + 1)).cast("int")


def _score_down(x: Column, edges: Sequence) -> Column:
    """len(edges)+1 if x <= e1, down to 1 otherwise; null for null x."""
    top = len(edges) + 1
    return (F.lit(top + 1) - _score_up(x, edges)).cast("int")


def _as_edge(value) -> Column:
    return F.lit(value).cast("double") if not isinstance(value, Column) else value


def score_additive(rfm: DataFrame, edges: dict[str, Sequence]) -> DataFrame:
    """Additive scores against given edges (literals or columns).

    r = 5 at or below the first recency edge down to 1 above the last; f and
    m rise from 1 to 5.  A value equal to an edge takes the lower bucket.
    """
    def side(metric):
        return [_as_edge(e) for e in edges[metric]]

    r = _score_down(F.col("recency").cast("double"), side("recency"))
    f = _score_up(F.col("frequency").cast("double"), side("frequency"))
    m = _score_up(F.col("monetary").cast("double"), side("monetary"))
    scored = rfm.withColumn("r", r).withColumn("f", f).withColumn("m", m)
    return scored.withColumn("rfm_score", (F.col("r") + F.col("f") + F.col("m")).cast("int"))


def additive_scores(rfm: DataFrame, edges: DataFrame | None = None,
                    group_cols: Sequence[str] = ()) -> DataFrame:
    """Score customers 1..5 per metric against quintile edges and add them up.

    Without ``edges`` they are computed exactly from ``rfm`` itself.  For an
    ungrouped table the twelve edges are inlined as literals, so scoring is
    a pure projection; grouped edges are joined on the group keys.
    """
    group_cols = list(group_cols)
    if edges is None:
        edges = quintile_edges(rfm, group_cols=group_cols)
    if not group_cols:
        found = _collect_edges(edges)
        lits = {m: found.get(m, [None] * len(QUINTILE_PROBS)) for m in METRICS}
        return score_additive(rfm, lits)
    wide = edges.groupBy(*group_cols).pivot("metric", list(METRICS)).agg(
        F.sort_array(F.collect_list(F.struct("p", "edge"))))
    return _score_grouped(rfm, wide, group_cols)


def _score_grouped(rfm: DataFrame, wide: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    edge_cols = [F.col(m).alias(f"_{m}_edges") for m in METRICS]
    w = wide.select(*group_cols, *edge_cols)
    joined = rfm.join(w, list(group_cols), "left")
    refs = {m: [F.get(f"_{m}_edges", F.lit(i))["edge"] for i in range(len(QUINTILE_PROBS))]
            for m in METRICS}
    scored = score_additive(joined, refs)
    return scored.drop(*[f"_{m}_edges" for m in METRICS])


# --- code model --------------------------------------------------------------

CODE_PROBS = (0.0, 0.2, 0.4, 0.6, 0.8, 1.0)


class DuplicateEdgesError(ValueError):
    """Quintile edges of the code model are not all distinct."""


def frequency_rank(rfm: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Unique rank 1..n by (frequency, customer_id), computed without a global sort."""
    return global_rank(rfm, ["frequency", "customer_id"], group_cols=group_cols)


def rank_bucket(rank: Column, n: Column, buckets: int = 5) -> Column:
    """Bucket of rank k among n >= 2: max(1, ceil(buckets (k-1) / (n-1))), exactly."""
    return F.greatest(F.lit(1), _ceil_div(rank - 1, n - 1, buckets)).cast("int")


def code_scores(rfm: DataFrame, group_cols: Sequence[str] = (),
                on_duplicate_edges: str = "raise") -> DataFrame:
    """Code-model scores r, f, m and the 3-digit ``rfm_code``.

    Edges e0..e5 are the type-7 quantiles at 0, .2, .., 1 of recency and
    monetary; bins are right-closed and the first also holds e0.  Recency is
    labelled 5..1 and monetary 1..5.  With ``on_duplicate_edges='raise'``
    repeated edges fail the job (before anything is written), as do groups
    with a single customer; ``'collapse'`` scores them like the additive
    model instead.  Frequency is scored by the bucket of its unique rank.
    """
    group_cols = list(group_cols)
    edges = quintile_edges(rfm, probs=CODE_PROBS, group_cols=group_cols,
                           metrics=("recency", "monetary"))
    ranked = frequency_rank(rfm, group_cols)
    strict = on_duplicate_edges == "raise"
    if group_cols:
        # A few rows per group, read by the checks and the scoring: stored once.
        edges = materialize(edges, "code-edges")
        joined, n_col, re, me = _attach_edges(ranked, edges, group_cols, strict)
    else:
        rows = edges.collect()
        found: dict[str, dict[float, float]] = {}
        n = 0
        for row in rows:
            found.setdefault(row["metric"], {})[row["p"]] = row["edge"]
            if row["metric"] == "monetary":
                n = row["n"]
        if strict:
            for metric, by_p in found.items():
                if len(set(by_p.values())) != len(by_p):
                    raise DuplicateEdgesError(f"repeated quintile edges of {metric}")
            if n == 1:
                raise DuplicateEdgesError("rank quintiles need at least two customers")
        n_col = F.lit(n)
        joined = ranked

        def inner_edges(metric):
            by_p = found.get(metric, {})
            return [_as_edge(by_p.get(p)) for p in CODE_PROBS[1:-1]]
        re, me = inner_edges("recency"), inner_edges("monetary")
    f = F.when(n_col < 2, F.lit(1)).otherwise(rank_bucket(F.col("rank"), n_col))
    scored = (joined.withColumn("f", f.cast("int"))
              .withColumn("r", _score_down(F.col("recency").cast("double"), re))
              .withColumn("m", _score_up(F.col("monetary").cast("double"), me)))
    code = F.concat(F.col("r").cast("string"), F.col("f").cast("string"), F.col("m").cast("string"))
    return scored.select(*group_cols, "customer_id", "recency", "frequency", "monetary",
                         "r", "f", "m", code.alias("rfm_code"))


def _attach_edges(ranked: DataFrame, edges: DataFrame, group_cols: list[str], strict: bool):
    """Check each group's edges and join them to its customers."""
    if strict:
        bad = (edges.groupBy(*group_cols, "metric")
               .agg(F.count(F.lit(1)).alias("_k"), F.count_distinct("edge").alias("_d"),
                    F.max("n").alias("_n"))
               .where((F.col("_k") != F.col("_d")) | (F.col("_n") == 1))
               .limit(1).collect())
        if bad:
            raise DuplicateEdgesError(
                f"repeated quintile edges of {bad[0]['metric']} in group "
                f"{[bad[0][g] for g in group_cols]}")
    counts = edges.where(F.col("metric") == "monetary").select(
        *group_cols, F.col("n").alias("_n")).distinct()
    inner = edges.where((F.col("p") > 0.0) & (F.col("p") < 1.0))
    wide = inner.groupBy(*group_cols).pivot("metric", ["recency", "monetary"]).agg(
        F.sort_array(F.collect_list(F.struct("p", "edge"))))
    w = wide.select(*group_cols, F.col("recency").alias("_re"), F.col("monetary").alias("_me"))
    joined = ranked.join(counts, group_cols, "left").join(w, group_cols, "left")
    re, me = ([F.get(c, F.lit(i))["edge"] for i in range(4)] for c in ("_re", "_me"))
    return joined, F.col("_n"), re, me


def _ceil_div(a: Column, b: Column, times: int) -> Column:
    """ceil(times * a / b) for non-negative integers, in exact integer arithmetic."""
    num = a.cast("long") * times
    den = b.cast("long")
    top = num + den - 1
    return ((top - F.pmod(top, den)) / den).cast("long")


def assign_segments(scored: DataFrame, rules: dict | None = None) -> DataFrame:
    """Add ``segment`` from ``rfm_code`` (named codes, otherwise Potenciales)."""
    return scored.withColumn("segment", segment_of("rfm_code", rules))


def recommend(segmented: DataFrame, texts: dict | None = None) -> DataFrame:
    """Add the segment's ``recommendation`` text."""
    return segmented.withColumn("recommendation", recommendation_of("segment", texts))
