"""Usual store, hour and category of customers, checked on invented sales lines."""

from collections import Counter, defaultdict

from clientela.operators import profiles

SCHEMA = "customer_id string, order_id string, store string, hour int, category string"

#: Invented lines: ties, repeats, long orders, empty texts and missing values.
LINES = [("C1", "A", "Sur", 9, "Pan"), ("C1", "A", "Sur", 9, "Pan"), ("C1", "A", "Sur", 10, "Leche"),
         ("C1", "B", "Norte", 10, "Pan"), ("C1", "C", "Norte", 9, None), ("C1", "D", "Sur", None, "Leche"),
         ("C2", "A", "", 23, "pan"), ("C2", "B", " ", 0, "Pan"), ("C2", None, "Sur", 5, "Leche"),
         ("C3", "E", None, None, None), ("C3", "F", None, 7, None), ("C4", None, "Sur", 7, "Pan"),
         (None, "A", "Sur", 9, "Pan")]


def _usual(lines):
    """The usual values worked out line by line; customers without any value are left out."""
    held = defaultdict(set)
    for customer, order, *values in lines:
        for k, value in enumerate(values):
            if None not in (customer, order, value):
                held[customer, k].add((order, value))
    best = defaultdict(lambda: [None] * 3)
    for (customer, k), pairs in held.items():
        counts = Counter(value for _, value in pairs)
        best[customer][k] = min(counts, key=lambda v: (-counts[v], v))
    return {(c, *v) for c, v in best.items()}


def test_usual_values(spark):
    found = profiles.usual_values(spark.createDataFrame(LINES, SCHEMA))
    rows = [tuple(r) for r in found.collect()]
    assert found.columns == ["customer_id", "usual_store", "usual_hour", "usual_category"]
    assert len(rows) == 3 and set(rows) == _usual(LINES)
    assert profiles.usual_values(spark.createDataFrame([], SCHEMA)).count() == 0


def test_usual_values_count_one_kind_at_a_time(spark):
    """Lines multiplied by their values before the count would have to fit in each task at once."""
    found = profiles.usual_values(spark.createDataFrame(LINES, SCHEMA))
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "Generate" not in plan and "Expand" not in plan
