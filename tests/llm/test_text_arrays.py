"""Words of texts as arrays."""

from __future__ import annotations

import numpy as np

from edimatch.llm.text_arrays import WHITESPACE, Words, ascii_lower, word_beginnings


def test_words_with_opposite_letters_have_different_hashes():
    # Polynomials in a power of two cannot tell this sequence from its opposite.
    word = "a"
    opposite = str.maketrans("ab", "ba")
    for _ in range(11):
        word += word.translate(opposite)
    texts = [f"{word} {word.translate(opposite)}", "", word.upper()]
    raw = [t.encode() for t in texts]
    words = Words(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), WHITESPACE, ascii_lower())
    assert words.bounds.tolist() == [0, 2, 2, 3]
    assert words.hashes[0] != words.hashes[1] and words.hashes[0] == words.hashes[2]


def test_hash_depends_on_the_word_alone():
    texts = ["x", "12345678", "123456789", "12345678\x01", " 123456789 x  12345678", "", "1234567812345678 12345678"]
    raw = [t.encode() for t in texts]
    words = Words(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]), WHITESPACE, ascii_lower())
    plain = [w for t in texts for w in t.split()]
    assert len(words.hashes) == len(plain)
    assert len(set(words.hashes.tolist())) == len(set(plain))
    assert len(set(zip(plain, words.hashes.tolist()))) == len(set(plain))


def test_beginnings_count_letters_not_bytes():
    raw = "éßabc éßabd éßab éßa x".encode()
    data = np.frombuffer(raw, np.uint8)
    words = Words(data, np.array([0, len(raw)]), WHITESPACE, ascii_lower())
    found = word_beginnings(data, words, ascii_lower(), 4).tolist()
    assert found[0] == found[1] == found[2] and len(set(found)) == 3
    assert not set(found) & set(words.hashes.tolist())
