"""Prefix hashes and fingerprints against direct comparison of texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from vigie.llm import fingerprints
from vigie.llm.fingerprints import WINDOW, PrefixHashes, compare_with_next, fingerprint, half_replaced, likeness


def prose(seed, words):
    return " ".join("".join(random.Random(f"{seed} {i}").choices("abcdéf𝄞", k=5)) for i in range(words))


def shared_by_hand(a, b):
    spans = lambda t: {t[i : i + WINDOW] for i in range(max(len(t) - WINDOW, 0) + 1)} if t else set()
    a, b = spans(a), spans(b)
    return 2 * len(a & b) / (len(a) + len(b)) if a or b else 1.0


def test_spans_and_common_extensions():
    text = "abracadabra" * 7000 + "é" + "abracadabra" * 3
    hashes = PrefixHashes(text)
    dice = random.Random(3)
    for _ in range(300):
        i, j, n = dice.randrange(len(text)), dice.randrange(len(text)), dice.randrange(80)
        n = min(n, len(text) - i, len(text) - j)
        assert (hashes.span(i, i + n) == hashes.span(j, j + n)) == (text[i : i + n] == text[j : j + n])
    for i, j in [(0, 11), (3, 14), (0, 1), (76_990, 0), (len(text), 5), (0, 77_001)]:
        n = next((k for k, (a, b) in enumerate(zip(text[i:], text[j:])) if a != b), min(len(text) - i, len(text) - j))
        assert hashes.common_extension(i, hashes, j) == n


@pytest.mark.parametrize("words", [3, 40, 1000, 9000])
def test_likeness_follows_shared_text(words):
    text, other = prose(1, words), prose(2, words)
    versions = [text, other, half_replaced(text, other), "x " + text, text.replace("é", "e"), text[: len(text) // 4], ""]
    prints = [fingerprint(PrefixHashes(v)) for v in versions]
    for v, p in zip(versions, prints):
        assert abs(likeness(prints[0], p) - shared_by_hand(text, v)) < 0.2
    assert len(set(prints)) == len(versions) and likeness(prints[-1], prints[-1]) == 1


@pytest.mark.parametrize("share", [1 << 30, 2000])
def test_every_document_meets_the_next(make_docs, odd_pairs, monkeypatch, share):
    monkeypatch.setattr(fingerprints, "SHARE_BYTES", share)
    pairs = odd_pairs + [(i, prose(i, i % 60)) for i in range(20, 60)] + [(70, prose(25, 25)), (-5, "below zero")]
    rows = compare_with_next(make_docs(pairs)).collect()
    ordered = sorted(pairs, key=lambda p: (p[0] is None, -(p[0] or 0), p[1] or ""))
    expected = []
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        changed = half_replaced(text or "", following or "")
        start = next((k for k, (a, b) in enumerate(zip(text or "", changed)) if a != b), len(changed))
        expected.append((i, len(text or ""), hashlib.sha256(changed.encode()).hexdigest(), start))
    key = lambda r: (r[0] is None, r)
    assert sorted(((r.doc_id, r.n_chars, r.edited_sha256, r.common_start) for r in rows), key=key) == sorted(expected, key=key)
    prints = {r.doc_id: r.fingerprint for r in rows}
    assert prints[70] == prints[25] != prints[26]
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in rows)


def test_one_document_and_none(make_docs):
    (row,) = compare_with_next(make_docs([(1, "all alone here")])).collect()
    assert row.near_next == 1 and row.edited_sha256 == hashlib.sha256(b"all aloall alo").hexdigest()
    assert compare_with_next(make_docs([])).count() == 0
