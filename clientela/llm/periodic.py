"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with a period ``q`` (words ``q`` apart are equal)
that holds at least four periods and can't be extended.  A run whose period is
at least ``L`` but below ``2 L`` contains an aligned block of ``L`` words that
occurs again one period later.  So at every power of two the squared
differences between blocks and the windows that follow them are summed by
exact number-theoretic transforms; where a sum is zero the block recurs, and
the distance is extended word by word to the whole run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

RUNS = (T.StructType()
        .add("runs", T.ArrayType(T.StructType([T.StructField(c, T.LongType()) for c in ("start", "length", "period")])))
        .add("collapsed", T.StringType()))

#: A run has at least this many words, and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Words that are searched together, unless a single text has more, and numbers transformed at once.
_CHUNK_WORDS, _CHUNK_NUMBERS = 400_000, 1 << 20
#: Primes below 2**31 with 2**25 dividing each less one, and a primitive root of each.
_PRIMES = ((2013265921, 31), (469762049, 3), (167772161, 3))


def _twiddles(size: int, prime: int, root: int) -> list[np.ndarray]:
    """Powers of the roots of unity of order ``size``, ``size / 2``, ..., 2."""
    step, powers = pow(root, (prime - 1) // size, prime), np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), prime)) % np.uint64(prime)])
    return [powers[::1 << k] for k in range(size.bit_length() - 1)]


def _transform(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Number-theoretic transform of every row, in bit-reversed order."""
    count, size = rows.shape
    p = np.uint64(prime)
    for powers in _twiddles(size, prime, root):
        halves = rows.reshape(count, -1, 2, len(powers))
        low, high = halves[:, :, 0], halves[:, :, 1]
        total = low + high
        rows = np.stack([np.minimum(total, total - p), (low + (p - high)) * powers % p], 2).reshape(count, size)
    return rows


def _restore(rows: np.ndarray, prime: int, root: int) -> np.ndarray:
    """Inverse of :func:`_transform`."""
    count, size = rows.shape
    p = np.uint64(prime)
    for powers in reversed(_twiddles(size, prime, pow(root, -1, prime))):
        halves = rows.reshape(count, -1, 2, len(powers))
        low, high = halves[:, :, 0], halves[:, :, 1] * powers % p
        total, rest = low + high, low + (p - high)
        rows = np.stack([np.minimum(total, total - p), np.minimum(rest, rest - p)], 2).reshape(count, size)
    return rows * np.uint64(pow(size, -1, prime)) % p


def block_matches(numbers: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks occur again in the window that follows them.

    Returns pairs (index into ``starts``, distance) for all distances from
    ``length``, a power of two, up to twice that.  ``numbers`` are positive;
    a sum of squared differences is taken modulo as many primes as it takes to
    tell it from zero.
    """
    most, bound, primes = length * int(numbers.max(initial=1)) ** 2, 1, []
    for prime in _PRIMES:
        primes.append(prime)
        bound *= prime[0]
        if bound > most:
            break
    padded = np.concatenate([numbers, np.zeros(3 * length, numbers.dtype)]).astype(np.uint64)
    found, at_once = [], max(_CHUNK_NUMBERS // (2 * length), 1)
    for first in range(0, len(starts), at_once):
        own = starts[first:first + at_once, None]
        near = np.ones((len(own), length), bool)
        for prime, root in primes:
            p = np.uint64(prime)
            window = padded[own + np.arange(length, 3 * length)] % p
            block = np.zeros_like(window)  # reversed, so that the product correlates
            block[:, -np.arange(length) % (2 * length)] = padded[own + np.arange(length)] % p
            product = _restore(_transform(block, prime, root) * _transform(window, prime, root) % p, prime, root)
            sums = np.pad(np.cumsum(window * window % p, 1), ((0, 0), (1, 0)))
            squares = (block * block % p).sum(1, keepdims=True) + sums[:, length:2 * length] - sums[:, :length]
            near &= squares % p == 2 * product[:, :length] % p
        row, shift = np.nonzero(near)
        found.append((row + first, shift + length))
    return tuple(np.concatenate(side) for side in zip(*found)) if found else (np.empty(0, int), np.empty(0, int))


def _equal_words(words: np.ndarray, left: int, right: int, way: int) -> int:
    """How many words from ``left`` and ``right`` on are equal, walking forward (1) or back (-1)."""
    count, step = 0, 16
    while True:
        a, b = left + way * count, right + way * count
        room = min(step, len(words) - b if way > 0 else a + 1)
        if room <= 0:
            return count
        same = (words[a:a + room] == words[b:b + room] if way > 0
                else words[a + 1 - room:a + 1][::-1] == words[b + 1 - room:b + 1][::-1])
        if not same.all():
            return count + int(same.argmin())
        count, step = count + room, step * 4


def _recurring(words: np.ndarray, places: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Blocks of which a few chosen words all occur again in the window of possible distances.

    ``places`` are the sorted values of ``word * len(words) + place``.
    """
    chosen = sorted({k * (length - 1) // 15 for k in range(16)}, key=lambda k: (k % (length - 1 or 1), k))
    for offset in chosen:
        wanted = words[starts + offset] * len(words) + starts + offset + length
        after = places[np.minimum(np.searchsorted(places, wanted), len(places) - 1)]
        starts = starts[(after >= wanted) & (after < wanted + length) & (after // len(words) == words[starts + offset])]
    return starts


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of a sequence of positive word numbers.

    A negative number parts texts: each occurs once, so no run crosses it.
    ``longest`` is the length of the longest text.
    """
    runs: dict[tuple[int, int], int] = {}
    covered = np.zeros(len(words), np.int64)  # end of a known run that holds the word
    parts = np.cumsum(words < 0)
    places = np.sort(words * len(words) + np.arange(len(words)))
    length = 1
    while LEAST_PERIODS * length <= (longest or len(words)):
        starts = np.arange(0, len(words) - length + 1, length)
        whole = (parts[starts] == parts[starts + length - 1]) & (words[starts] > 0)
        # Inside a run of a shorter period there is none of a longer one.
        starts = starts[whole & (covered[starts] < starts + 3 * length)]
        starts = _recurring(words, places, starts, length)
        block, distance = block_matches(np.maximum(words, 0), starts, length)
        firsts = np.flatnonzero(np.diff(block, prepend=-1))
        known: dict[int, tuple[int, int]] = {}
        for begin, end in zip(firsts, [*firsts[1:], len(block)]):
            start, seeds = int(starts[block[begin]]), distance[begin:end].tolist()
            if len(seeds) > 2:
                # A block with a short period: its stretch ends a run's period before the next such stretch.
                short = seeds[1] - seeds[0]
                own = start + _equal_words(words, start, start + short, 1)
                last = start + seeds[-1]
                seeds = [last + _equal_words(words, last, last + short, 1) - own]
            for period in seeds:
                left, right = known.get(period, (0, 0))
                if not length <= period < 2 * length or left <= start and start + length + period <= right:
                    continue
                left = start - _equal_words(words, start - 1, start + period - 1, -1)
                right = start + period + _equal_words(words, start, start + period, 1)
                known[period] = left, right
                if right - left >= max(LEAST_WORDS, LEAST_PERIODS * period) and (left, right) not in runs:
                    runs[left, right] = period
                    covered[left:right] = np.maximum(covered[left:right], right)
        length *= 2
    return sorted((left, right - left, period) for (left, right), period in runs.items())


def _chunks(texts: pd.Series) -> Iterator[list[list[bytes]]]:
    """Words of consecutive texts, some hundred thousand at a time."""
    held, size = [], 0
    for text in texts:
        held.append((text or "").encode("utf-8", "replace").split())
        size += len(held[-1])
        if size >= _CHUNK_WORDS:
            yield held
            held, size = [], 0
    if held:
        yield held


def runs_of_texts(texts: list[list[bytes]]) -> list[tuple[list[tuple[int, int, int]], bytes]]:
    """Runs of each text, and its words without the repetitions, joined by single spaces."""
    numbers: dict[bytes, int] = defaultdict(count(1).__next__)
    ends = np.cumsum([len(words) + 1 for words in texts])
    joined = np.empty(int(ends[-1]), np.int64)
    for number, (end, words) in enumerate(zip(ends.tolist(), texts)):
        joined[end - 1 - len(words):end - 1] = list(map(numbers.__getitem__, words))
        joined[end - 1] = -1 - number
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    for start, length, period in find_runs(joined, max(map(len, texts))):
        number = int(np.searchsorted(ends, start, "right"))
        found[number].append((start - int(ends[number]) + 1 + len(texts[number]), length, period))
    out = []
    for words, runs in zip(texts, found):
        if runs:
            kept = np.ones(len(words), bool)
            for start, length, period in runs:
                kept[start + period:start + length] = False
            words = [words[k] for k in np.flatnonzero(kept)]
        out.append((runs, b" ".join(words)))
    return out


@F.pandas_udf(RUNS)
def periodic_runs(texts: pd.Series) -> pd.DataFrame:
    """Runs of every whole text, by start and then period, and the text without repetitions.

    Words are split at ASCII white space and numbered from 0.  ``collapsed``
    keeps the first period of each run and every word outside runs.  A null or
    empty text has no run and collapses to nothing.
    """
    rows = [row for chunk in _chunks(texts) for row in runs_of_texts(chunk)]
    return pd.DataFrame({
        "runs": [[dict(zip(("start", "length", "period"), run)) for run in runs] for runs, _ in rows],
        "collapsed": [text.decode() for _, text in rows]})


def run_report(docs: DataFrame, text: str = "text") -> DataFrame:
    """Number of runs of every document, its longest run and checksums of runs and collapsed text.

    Among equally long runs the first counts, then the one of shorter period;
    the four columns of the longest run are null for a document without runs.
    """
    found = docs.select("doc_id", periodic_runs(text).alias("found")).select("doc_id", "found.*")
    best = F.array_min(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shortness"), r["start"].alias("start"), r["period"].alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    length = -F.col("best.shortness")
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", length.alias("length"), "best.period",
        F.floor(1000 * length / F.col("best.period")).alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
