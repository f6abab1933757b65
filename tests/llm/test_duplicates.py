"""Near copies and repeated passages against brute force."""

from __future__ import annotations

import hashlib
import re
import tracemalloc

import numpy as np

from edimatch.llm import near_duplicates, repeated_passages
from edimatch.llm.near_duplicates import jaccard_groups
from edimatch.llm.repeated_passages import without_repeats
from edimatch.llm.run_length_index import RunLengthIndex
from edimatch.llm.signature_tree import SignatureTree, linking_pairs


def _groups(texts, percent=75):
    sets = []
    for text in texts:
        words = [w for w in re.split("[\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_jaccard_groups_match_brute_force(odd_docs, odd_texts):
    want = _groups(odd_texts)
    for node_sets in (2048, 4):
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(odd_docs, node_sets=node_sets).collect()}
        assert got == want


def _without_repeats(texts, length):
    seen, out = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for k in range(len(data) - length + 1):
            if data[k : k + length] in seen:
                gone[k : k + length] = True
            seen.add(data[k : k + length])
        spans = int(np.count_nonzero(np.diff(np.append(0, gone.astype(int))) == 1))
        out[i] = (len(data), hashlib.sha256(bytes(np.frombuffer(data, np.uint8)[~gone])).hexdigest(), spans)
    return out


def test_repeats_match_brute_force(odd_docs, odd_texts):
    for length in (100, 25):
        rows = without_repeats(odd_docs, length).collect()
        got = {r.doc_id: (r.n_bytes, hashlib.sha256(bytes(r.kept)).hexdigest(), len(r.removed)) for r in rows}
        assert got == _without_repeats(odd_texts, length)


def test_repeated_ids_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "b" * 120), (1, "a" * 5), (None, "b" * 120)], "doc_id long, text string")
    assert [(r.doc_id, r.n_bytes) for r in without_repeats(docs).collect()] == [(1, 120)]
    assert [r.doc_id for r in jaccard_groups(docs).collect()] == [1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert jaccard_groups(docs).collect() == [] and without_repeats(docs).collect() == []


def test_index_finds_equal_strings():
    rng = np.random.default_rng(3)
    for _ in range(60):
        texts = [bytes(rng.integers(97, 99, rng.integers(1, 25)).astype(np.uint8)) for _ in range(rng.integers(1, 7))]
        offsets = np.concatenate([[0], np.cumsum([len(t) for t in texts])])
        index, length = RunLengthIndex(np.frombuffer(b"".join(texts), np.uint8), offsets), int(rng.integers(1, 9))
        priority = rng.permutation(offsets[-1] + len(texts))
        places = {}
        for text, start in zip(texts, index.starts):
            for i in range(len(text) - length + 1):
                places.setdefault(text[i : i + length], []).append(start + i)
        want = sorted(p for own in places.values() for p in own if priority[p] > min(priority[own]))
        assert index.repeats(length, priority).tolist() == want


def test_texts_around_a_common_part_are_compared_in_small_indexes(monkeypatch):
    """All texts share one seed, more than fits into an index; the strings found are those of one large index."""
    rng = np.random.default_rng(3)
    common = rng.integers(97, 123, 200).astype(np.uint8)
    texts = []
    for _ in range(400):
        left, right = rng.integers(0, 80), rng.integers(20, 100)
        texts.append(np.concatenate([rng.integers(97, 99, 80 - left), common[100 - left : 100 + right], rng.integers(97, 99, 100 - right)]).astype(np.uint8))
    ids, start = np.arange(400) // 2, np.arange(400) % 2 * 500
    offsets = np.arange(401) * 180
    sizes = []

    class Measured(RunLengthIndex):
        def __init__(self, data, offsets):
            sizes.append(len(data))
            super().__init__(data, offsets)

    monkeypatch.setattr(repeated_passages, "RunLengthIndex", Measured)

    def found(most):
        texts_of_seed = repeated_passages.Fetched(ids, start, np.zeros(400, np.int64), np.concatenate(texts), offsets)
        places = set()
        for own, spans in repeated_passages.shared_strings(texts_of_seed, 100, most):
            places |= {(i, at) for i, s in zip(own.tolist(), spans.tolist()) for at in range(*s)}
        return places

    whole = found(1 << 30)
    assert whole and sizes == [400 * 180]
    sizes.clear()
    assert found(5_000) == whole
    assert len(sizes) > 1 and max(sizes) <= 5_000


def test_larger_corpora_are_dealt_into_more_groups_of_seeds():
    assert repeated_passages.bucket_count(0, 4) == repeated_passages.LEAST_BUCKETS
    assert repeated_passages.bucket_count(0, 500) == 500
    for size in (10**9, 10**11):
        assert size / repeated_passages.bucket_count(size, 200) <= 4 << 20


def test_comparing_sets_takes_memory_in_proportion_to_them():
    rng = np.random.default_rng(3)
    sets = [np.unique(rng.integers(0, 1 << 40, 1000).astype(np.uint64)) for _ in range(400)]
    sets += [s[:-100] for s in sets]
    tracemalloc.start()
    tree = SignatureTree(sets, np.array([len(s) for s in sets]))
    links = linking_pairs(tree, tree, 75)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert {tuple(sorted(link)) for link in links} == {(i, i + 400) for i in range(400)}
    assert peak < 6 * sum(s.nbytes for s in sets)


def test_a_bucket_of_shingles_stays_small_in_a_larger_corpus():
    assert near_duplicates.bucket_count(0, 4) == near_duplicates.LEAST_BUCKETS
    assert near_duplicates.bucket_count(0, 500) == 500
    assert 10**12 / near_duplicates.bucket_count(10**12, 200) <= near_duplicates.BUCKET_BYTES
    tokens = np.array([7, 3, 7, 9, 7, 3], np.uint64)
    assert near_duplicates.occurrences(tokens).tolist() == [3, 2, 3, 1, 3, 2]
    assert near_duplicates.occurrences(tokens[:0]).tolist() == []
