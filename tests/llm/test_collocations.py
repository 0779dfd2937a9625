"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from vigie.llm import collocations
from vigie.llm.collocations import PhraseCode, merged, mine_phrases, read_filter, write_filters


def phrases_by_hand(docs, least, top):
    found = []
    by_lang = defaultdict(Counter)
    for lang, text in docs:
        low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            by_lang[lang or "und"].update(tuple(words[i : i + n]) for n in (1, 2, 3, 4) for i in range(len(words) - n + 1))
    for lang, f in by_lang.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        rows = []
        for p, a in candidates.items():
            within = lambda q: any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))
            if any(len(q) > len(p) and 100 * b >= 80 * a and within(q) for q, b in candidates.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(found)


@pytest.fixture
def texts():
    dice = random.Random(5)
    vocabulary = ["New", "york", "the", "of", "é", "état", "x y", "a-b", "is", "big", "apple", "ß", "\x00", "'", "city"]
    docs = [("en", None), ("en", ""), (None, " \t\n"), ("fr", "one, two"), (None, "New York city! " * 40)]
    for i in range(400):
        words = dice.choices(vocabulary, weights=range(len(vocabulary), 0, -1), k=dice.randrange(60))
        words = [w + dice.choice(["", "", "", "", ",", ".", "\n", "\t"]) for w in words]
        docs.append((dice.choice(["en", "fr", None]), " ".join(words).replace("the of", "the of big apple")))
    return docs + docs[-3:]


@pytest.mark.parametrize("block, counters, top", [(2_000_000, 1 << 21, 2000), (300, 100, 2000), (2000, 1000, 15)])
def test_phrases_match_a_plain_count(spark, tmp_path, monkeypatch, texts, block, counters, top):
    monkeypatch.setattr(collocations, "BLOCK_WORDS", block)
    monkeypatch.setattr(collocations, "RANGE_COUNTERS", counters)
    docs = spark.createDataFrame([(lang, text, "x", 1) for lang, text in texts], "lang string, text string, word string, block int")
    rows = mine_phrases(docs.repartition(3), str(tmp_path / "work"), least=30, top=top).collect()
    expected = phrases_by_hand(texts, 30, top)
    assert len(expected) > 30 and sorted(map(tuple, rows)) == expected


def test_no_phrases(spark, tmp_path):
    schema = "lang string, text string"
    assert mine_phrases(spark.createDataFrame([], schema), str(tmp_path / "none")).count() == 0
    assert mine_phrases(spark.createDataFrame([("en", "too few words")], schema), str(tmp_path / "few")).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 16, 17, 22, 31])
@pytest.mark.parametrize("length", [2, 3, 4])
def test_filters_lose_nothing(bits, length):
    dice, code = np.random.default_rng(bits), PhraseCode(length, bits)
    ids = dice.integers(0, 1 << bits, (length, 5000), np.int64)
    ids[:, ::3] = ids[:, :1]
    counts = dice.integers(1, 400, 5000)
    expected = Counter()
    for phrase, n in zip(ids.T.tolist(), counts.tolist()):
        expected[tuple(phrase)] += n
    for range_bits in (0, min(3, code.top_bits)):
        parts = [merged(code, [(*code.encode(list(part)), n)]) for part, n in ((ids[:, :2000], counts[:2000]), (ids[:, 2000:], counts[2000:]))]
        rows = [row for part in parts for row in write_filters(code, part, range_bits)]
        top, low, n = merged(code, [read_filter(code, row, range_bits) for row in rows])
        assert dict(zip(zip(*(i.tolist() for i in code.decode(top, low))), n.tolist())) == expected
