"""Texts with their middle moved to the end, against plain Python."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from edimatch.llm import fill_in_middle as M
from edimatch.llm.text_arrays import BLOCK_BYTES


def _expected(doc_id, text, seed=1, plain=10, suffix_first=20):
    text = text or ""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k : 8 * k + 8], 16) for k in range(4)]
    units = re.findall(r"[A-Za-z]+|[^A-Za-z]", text)
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 100 - plain:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_match_plain_python(spark, odd_texts):
    rng = random.Random(3)
    alphabet = ["a", "Zb", " ", "\n", "é", "中", "😀", "<", "S>", "<P", "7", "word"]
    texts = [*odd_texts, "<S", "a<M>b", "<", "😀", "x" * 5000, "é" * 700, None]
    texts += ["".join(rng.choices(alphabet, k=rng.randint(0, 900))) for _ in range(150)]
    rows = [(i, t, "clash", 5) for i, t in enumerate(texts)] + [(None, "no id here", "clash", 5), (3, "a repeated id", "clash", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, form string, units int").repartition(3)
    made = M.fill_in_middle(docs)
    got = made.select("*", M.original_text(made.form, made.output).alias("original")).collect()
    want = sorted(((i, *_expected(i, t), t or "") for i, t, _, _ in rows), key=str)
    assert sorted((tuple(r) for r in got), key=str) == want
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_are_parameters(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(200)], "doc_id int, text string")
    assert {r.form for r in M.fill_in_middle(docs, plain_percent=0, suffix_first_percent=100).collect()} == {"spm"}
    got = {r.doc_id: tuple(r)[1:] for r in M.fill_in_middle(docs, seed=7, plain_percent=50).collect()}
    assert got == {i: _expected(i, f"text {i}", seed=7, plain=50) for i in range(200)}


def test_empty_table(spark):
    assert M.fill_in_middle(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_tree_finds_every_unit():
    texts = ["ab cd", "", "ef", "é" * 300, "x" * 600 + "1y", "", "z"]
    raw = [t.encode() for t in texts]
    data = np.frombuffer(b"".join(raw), np.uint8)
    assert len(data) < BLOCK_BYTES
    tree = M.UnitTree(data, np.cumsum([0, *map(len, raw)]))
    starts, at = [], 0
    for text in texts:
        starts += [at + m.start() for m in re.finditer(r"[A-Za-z]+|[^A-Za-z]", text)]
        at += len(text)
    assert tree.points_before_unit(np.arange(len(starts) + 1)).tolist() == [*starts, at]
