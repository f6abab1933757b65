"""Periodic runs of words against a search of every period."""

from __future__ import annotations

import random
import re

import numpy as np

from edimatch.llm import jobs, periodic_runs
from edimatch.llm.text_arrays import splitmix


def _runs(words) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of every run, by trying all periods."""
    periods = {}
    for q in range(1, len(words) // 2 + 1):
        at = 0
        while at + q < len(words):
            end = at
            while end + q < len(words) and words[end] == words[end + q]:
                end += 1
            if end + q - at >= max(12, 2 * q):
                periods.setdefault((at, end + q), q)
            at = end + 1
    return sorted((a, b - a, q) for (a, b), q in periods.items())


def _collapsed(words) -> str:
    dropped = {i for a, n, q in _runs(words) for i in range(a + q, a + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def _periodic_words(rng: random.Random) -> list[int]:
    size = rng.choice([0, 5, 12, 13, 40, 120, 300])
    words = [rng.randrange(rng.choice([1, 2, 2, 3, 60])) for _ in range(size)]
    if size > 12 and rng.random() < 0.6:
        begin = rng.randrange(size)
        period = 1 + (size - begin) // rng.randint(2, 9)
        for i in range(begin + period, size):
            words[i] = words[i - period]
    if size and rng.random() < 0.3:
        words[rng.randrange(size)] = 99
    return words


def test_runs_match_brute_force():
    rng = random.Random(4)
    fibonacci, before = [0, 1], [0]
    while len(fibonacci) < 300:
        fibonacci, before = fibonacci + before, fibonacci
    thue_morse = [i.bit_count() % 2 for i in range(4096)]
    for texts in [[fibonacci, fibonacci[3:]], [thue_morse], *([_periodic_words(rng) for _ in range(5)] for _ in range(80))]:
        bounds = np.cumsum([0, *map(len, texts)])
        words = splitmix(np.array([w for t in texts for w in t], np.uint64))
        want = [(a + begin, a + n + begin, q) for t, begin in zip(texts, bounds.tolist()) for a, n, q in _runs(t)]
        assert periodic_runs.periodic_runs(words, bounds).T.tolist() == [list(x) for x in want]


def test_documents_are_collapsed(spark, odd_texts):
    rng = random.Random(6)
    texts = [*odd_texts, "x " * 50, " \t" + "a b\nc " * 9, "é  ß é\vß " * 7 + "é", "one two " * 3000]
    texts += [rng.choice([" ", "\n\t"]).join(f"w{w}" for w in _periodic_words(rng)) for _ in range(60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "y " * 20, "clash"), (0, "z " * 20, "clash")]
    found = periodic_runs.collapse_runs(spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3))
    got = [(r.doc_id, r.words, [tuple(x) for x in r.runs], r.collapsed) for r in found.collect()]
    want = []
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want.append((i, len(words), _runs(words), _collapsed(words)))
    assert sorted(got, key=str) == sorted(want, key=str)


def test_longest_run_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "a b " * 8 + "x " + "c d " * 8), (2, "nothing here"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: tuple(r)[1:6] for r in jobs.collapsed_run_digests(docs).collect()}
    assert got == {1: (2, 0, 16, 2, 8000), 2: (0, None, None, None, None), 3: (0, None, None, None, None)}
    assert jobs.collapsed_run_digests(docs.limit(0)).collect() == []
