"""The additive quality model: its measures against plain Python, and its accuracy on texts kept out of training."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from edimatch.llm import jobs, quality


def _measures(text: str) -> list[float]:
    words = text.encode().split()
    if not words:
        return [0.0] * len(quality.MEASURES)
    raw = text.encode()
    lines = [line for line in raw.split(b"\n") if line]

    def share(kind) -> float:
        return sum(map(kind, raw)) / len(raw)

    def letter(b) -> bool:
        return b >= 128 or chr(b).isalpha()

    return [
        math.log1p(len(words)),
        sum(map(len, words)) / len(words),
        share(lambda b: 65 <= b <= 90),
        share(lambda b: 48 <= b <= 57),
        share(lambda b: b in b".,;:?!'\"()-"),
        share(lambda b: b in b"#$%&*+/<=>@[\\]^_`{|}~"),
        len(set(words)) / len(words),
        sum(a == b for a, b in zip(words, words[1:])) / len(words),
        sum(not any(map(letter, w)) for w in words) / len(words),
        math.log1p(len(words) / len(lines)),
        len(set(lines)) / len(lines),
    ]


def test_measures_match_plain_python(odd_texts):
    texts = [t or "" for t in odd_texts] + ["A A a | | 12 é\n\nA A a\nA A a", "\n\n", "x"]
    raw = [t.encode() for t in texts]
    got = quality.measure(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    assert np.allclose(got, [_measures(t) for t in texts])


def test_tables_learn_single_measures_and_pairs():
    rng = np.random.default_rng(1)
    x = rng.random((6000, 4))
    # Good if the first is small, but the second and third count only together.
    good = ((x[:, 0] < 0.8) & ((x[:, 1] < 0.5) == (x[:, 2] < 0.5))).astype(float)
    model = quality.fit(x[:4000], good[:4000])
    assert (1, 2) in model.pairs
    assert np.mean((model.score(x[4000:]) >= 0.5) == good[4000:]) >= 0.95
    assert np.mean((quality.fit(x[:4000], good[:4000], pairs=0).score(x[4000:]) >= 0.5) == good[4000:]) < 0.8


def _made_up_texts(count: int) -> list[tuple[int, str, int]]:
    """Made-up prose, and the same spoilt by signs, capitals or repeated words."""
    rng = random.Random(9)
    rows = []
    for i in range(count):
        words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(rng.randint(20, 80))]
        kind = rng.choice(["good", "good", "signs", "capitals", "repeats"])
        if kind == "signs":
            words = [w + "$$%" for w in words]
        elif kind == "capitals":
            words = [w.upper() for w in words]
        elif kind == "repeats":
            words = [w for w in words[:12] for _ in range(6)]
        rows.append((i, " ".join(words), int(kind == "good")))
    return rows


@pytest.fixture(scope="module")
def trained(spark):
    rows = _made_up_texts(900)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows], "doc_id int, text string, good double")
    labels = spark.createDataFrame([(i, g) for i, _, g in rows if i % 3] + [(None, 1), (5, None)], "doc_id int, good int")
    return rows, docs, quality.train(docs, labels)


def test_texts_kept_out_of_training(trained):
    rows, docs, model = trained
    got = {r.doc_id: r.score for r in quality.score_documents(docs, model).collect()}
    held_out = [(got[i] >= 0.5) == bool(good) for i, _, good in rows if i % 3 == 0]
    assert len(got) == len(rows) and sum(held_out) >= 0.98 * len(held_out)


def test_odd_rows_are_scored(spark, trained, odd_docs, odd_texts):
    model = trained[2]
    got = {r.doc_id: r.score for r in quality.score_documents(odd_docs, model).collect()}
    assert len(got) == len(odd_texts) and all(0 <= s <= 1 for s in got.values())
    assert got[0] == got[1] == got[2]
    twice = spark.createDataFrame([(None, "one text"), (7, None), (7, "one text")], "doc_id long, text string")
    assert quality.score_documents(twice, model).count() == 3
    assert quality.score_documents(twice.limit(0), model).collect() == []


def test_without_labels_every_text_scores_a_half(spark, odd_docs):
    model = quality.train(odd_docs, spark.createDataFrame([], "doc_id long, good int"))
    assert {r.score for r in quality.score_documents(odd_docs, model).collect()} == {0.5}


def test_labelled_documents_kept_out_of_training(spark, sf01):
    found = jobs.document_quality(spark, sf01)
    labels = jobs.read(spark, sf01, "labels").where("quality IS NOT NULL").select("doc_id", "quality")
    rows = found.where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 50 and sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
