"""Periodic runs against a search that tries every period at every place."""

import hashlib
import random

import numpy as np

from clientela.llm import periodic as P


def plain_runs(words):
    found = []
    for period in range(1, len(words) // 4 + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[place:end + period]
            shorter = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(6, 4 * period) and not shorter:
                found.append((place, len(run), period))
            place = end + 1
    return sorted(found)


def made_up_text(rng):
    """Invented words in which short patterns repeat, some of them inside longer ones."""
    words = []
    while len(words) < rng.randrange(1, 200):
        unit = [rng.randrange(rng.choice([1, 2, 5])) for _ in range(rng.randrange(1, 25))]
        if rng.random() < 0.4:
            unit = [1] * rng.randrange(1, 20) + [2] * rng.randrange(14) + [1] * rng.randrange(9)
        words += (unit * rng.randrange(1, 8))[:-rng.randrange(1, len(unit) + 1)]
    return [b"w%d" % w for w in words]


def test_runs_match_a_plain_search():
    rng = random.Random(11)
    for _ in range(250):
        texts = [made_up_text(rng) for _ in range(rng.randrange(1, 4))] + [[]]
        for words, (runs, collapsed) in zip(texts, P.runs_of_texts(texts), strict=True):
            assert runs == plain_runs(words)
            dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
            assert collapsed == b" ".join(w for k, w in enumerate(words) if k not in dropped)


def test_a_sum_that_a_prime_divides_is_no_match():
    """The squared differences below add up to the first prime exactly."""
    a, b = 44_864, 225  # a * a + b * b is 2,012,829,121, and the rest is made of smaller squares
    rest = P._PRIMES[0][0] - a * a - b * b
    parts = [a, b]
    while rest:
        parts.append(int(rest ** 0.5))
        rest -= parts[-1] ** 2
    parts += [0] * (8 - len(parts))
    numbers = np.array([50_000] * 8 + [50_000 - k for k in parts] + [1] * 8)
    assert sum((numbers[:8] - numbers[8:16]) ** 2) == P._PRIMES[0][0]
    assert 8 not in P.block_matches(numbers, np.array([0]), 8)[1]


def test_report_of_odd_rows(spark):
    long = " ".join(f"n{k}" for k in range(40_000)) + " x y z" * 30_000
    rows = [(1, None, 0), (2, "", 0), (3, " \t\n", 0), (4, "a a a a a", 0), (5, "a a\u00a0a a a a a a a", 0),
            (6, "la " * 9, 0), (6, "la " * 9, 0), (None, "b c b c b c b c", 0), (8, long, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in P.run_report(docs).collect()}
    assert P.run_report(docs).count() == len(rows) and P.run_report(docs.limit(0)).count() == 0
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for k in (1, 2, 3):
        assert tuple(got[k]) == (k, 0, None, None, None, None, digest(""), digest(""))
    assert got[4].n_runs == 0 and got[4].collapsed_sha256 == digest("a a a a a")
    assert tuple(got[5])[1:6] == (1, 2, 6, 1, 6000) and got[5].runs_sha256 == digest("2,6,1\n")
    assert tuple(got[6])[1:6] == (1, 0, 9, 1, 9000) and got[6].collapsed_sha256 == digest("la")
    assert tuple(got[None])[1:6] == (1, 0, 8, 2, 4000) and got[None].collapsed_sha256 == digest("b c")
    assert tuple(got[8])[1:6] == (1, 40_000, 90_000, 3, 30_000_000)
