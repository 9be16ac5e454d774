"""Baskets, store spellings, cohorts and contact lists on invented sales lines."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations
from clientela.operators.baskets import category_affinity
from clientela.operators.store_labels import harmonise_stores
from clientela.plans.history import cohort_retention


def test_category_affinity_matches_all_pairs(spark):
    rng = random.Random(6)
    rows = [(f"o{rng.randrange(60)}", rng.choice(["A", "a", "b ", "c", "ñ", None])) for _ in range(300)]
    rows += [("big", f"x{k}") for k in range(30)] + [(None, "A"), ("none", None), ("o1", "A"), ("o1", "A")]
    orders = defaultdict(set)
    for order, category in rows:
        if order is not None and category is not None:
            orders[order].add(category)
    single = Counter(c for held in orders.values() for c in held)
    pairs = Counter(p for held in orders.values() for p in combinations(sorted(held, key=str.encode), 2))
    want = {(a, b): (n, single[a], single[b], n * len(orders) / (single[a] * single[b])) for (a, b), n in pairs.items()}
    tx = spark.createDataFrame(rows, "order_id string, category string")
    for part in (64, 4, 1):
        got = {(r[0], r[1]): tuple(r)[2:] for r in category_affinity(tx, part).collect()}
        assert got == want, part
    assert category_affinity(tx.limit(0)).count() == 0


def test_spellings_of_a_store_get_one_label(spark):
    labels = ["Café", " café", "CAFÉ\t", "Café", "Cafe", "Café Sur", None, "", " ", "Grifos", "grifos"]
    rows = [(k, label, 1.0) for k, label in enumerate(labels)] + [(20, "Café", 1.0)] + [(21, "grifos", 1.0)] * 2
    tx = spark.createDataFrame(rows, "line_key long, store string, sales double")
    once = harmonise_stores(tx)
    got = {r.raw_store: r.store for r in once.collect()}
    assert {got[s] for s in labels[:4]} == {"Café"} and got["Cafe"] == "Cafe" and got["Café Sur"] == "Café Sur"
    assert got["Grifos"] == got["grifos"] == "grifos" and got[None] is None and got[" "] == got[""] == ""
    assert once.columns == ["line_key", "raw_store", "store", "sales"] and once.count() == len(rows)
    again = harmonise_stores(once)
    assert again.where("not (store <=> raw_store)").count() == 0
    assert sorted(map(str, again.select("line_key", "store").collect())) == sorted(
        map(str, once.select("line_key", "store").collect()))


def test_cohorts_count_calendar_months(spark):
    day = dt.datetime
    rows = [("a", day(2014, 1, 31, 23)), ("a", day(2014, 2, 1)), ("a", day(2014, 2, 1)), ("b", day(2014, 1, 1)),
            ("b", day(2015, 1, 1)), ("c", day(2013, 12, 31)), ("c", day(2014, 1, 1)), (None, day(2014, 1, 1)),
            ("d", None)]
    tx = spark.createDataFrame(rows, "customer_id string, order_ts timestamp_ntz")
    got = {tuple(r) for r in cohort_retention(tx).collect()}
    january, december = dt.date(2014, 1, 1), dt.date(2013, 12, 1)
    assert got == {(january, 0, 2, 2, 100.0), (january, 1, 1, 2, 50.0), (january, 12, 1, 2, 50.0),
                   (december, 0, 1, 1, 100.0), (december, 1, 1, 1, 100.0)}
    assert cohort_retention(tx.limit(0)).count() == 0
