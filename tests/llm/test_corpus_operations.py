"""Operations that compare documents with each other, with benchmarks or with labels."""

from __future__ import annotations

import hashlib
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from vigie.llm.archives import arc_records, convert_pages, http_field, mark_revisits, read_arc, read_warc, write_warc
from vigie.llm.decontamination import Items, edit_distance_within, find_leaks, text_codes
from vigie.llm.near_duplicates import near_duplicates
from vigie.llm.packing import pack_documents, pack_pieces
from vigie.llm.repeated_text import find_repeated_text
from vigie.llm.token_counts import count_tokens
from vigie.llm.toxicity import score_toxicity, train_toxicity

VOCABULARY = [a + b + c for a in ("ka", "lo", "mi", "tu", "re") for b in ("sa", "né", "po", "vi") for c in ("", "n", "st", "lü")]


def prose(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=words))


def edited(text: str, every: int) -> str:
    words = text.split(" ")
    words[every // 2 :: every] = ["changed"] * len(words[every // 2 :: every])
    return " ".join(words)


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


def repeated_by_hand(pairs, length=100):
    seen, out = set(), {}
    for doc_id, text in sorted(pairs):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            if data[i : i + length] in seen:
                gone[i : i + length] = True
            seen.add(data[i : i + length])
        kept = bytes(np.frombuffer(data, np.uint8)[~gone])
        spans = int((gone & ~np.append(False, gone[:-1])).sum()) if len(data) else 0
        out[doc_id] = (len(data), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest())
    return out


def test_repeated_text_matches_brute_force(make_docs, tmp_path):
    passage = prose(1, 40)
    pairs = [(i, prose(i, 30) + passage + prose(100 + i, 20)) for i in range(2, 12)]
    pairs += [(20, "ab" * 300), (21, "x" + "ab" * 90), (22, "the the " * 60), (23, passage[50:180]), (24, pairs[3][1]), (25, edited(pairs[4][1], 17))]
    pairs += [(30, None), (31, ""), (32, "short"), (33, "é" * 120), (1, passage[3:] + "é" * 60)]
    rows = find_repeated_text(make_docs(pairs), str(tmp_path / "work")).collect()
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in rows}
    assert len(rows) == len(pairs) and found == repeated_by_hand(pairs)


def test_repeated_text_of_odd_rows(make_docs, odd_pairs, tmp_path):
    rows = find_repeated_text(make_docs(odd_pairs), str(tmp_path / "work")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_pairs)
    assert all(not r.spans for r in rows if r.doc_id != 5)
    assert find_repeated_text(make_docs([]), str(tmp_path / "none")).count() == 0


@pytest.mark.parametrize("rows_apart", [False, True])
def test_repeated_rows_keep_their_text(make_docs, tmp_path, rows_apart):
    text, other = prose(1, 60), prose(2, 60)
    docs = make_docs([(4, text), (4, text), (7, other + text), (9, text[20:] + other[:150]), (9, text[20:] + other[:150])])
    docs = docs.repartition(5, "row", "doc_id") if not rows_apart else docs.repartition(5)
    found = defaultdict(set)
    for r in find_repeated_text(docs, str(tmp_path / "work")).collect():
        found[r.doc_id].add((r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256))
    expected = repeated_by_hand([(4, text), (7, other + text), (9, text[20:] + other[:150])])
    assert found == {i: {row} for i, row in expected.items()}


def groups_by_hand(pairs, width, threshold):
    sets, parent = {}, {i: i for i, _ in pairs}
    for i, text in pairs:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))} if words else set()

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                parent[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def test_near_duplicates_match_brute_force(make_docs, tmp_path):
    base = [prose(i, 60 + 10 * i) for i in range(6)]
    pairs = [(10 * i + k, text) for i, text in enumerate(base) for k, text in enumerate([text, text.upper().lower(), edited(text, 40), edited(text, 25), edited(text, 8)])]
    pairs += [(100, None), (101, " "), (102, "two words"), (103, "Two  Words"), (104, "two"), (105, base[5] + " tail")]
    for width, threshold in ((3, 0.9), (5, 0.8)):
        rows = near_duplicates(make_docs(pairs), str(tmp_path / f"work{width}"), width, threshold).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == groups_by_hand(pairs, width, threshold)


def test_near_duplicates_of_odd_rows(make_docs, odd_pairs, tmp_path):
    rows = near_duplicates(make_docs(odd_pairs), str(tmp_path / "work")).collect()
    assert Counter(r.doc_id for r in rows) == Counter(i for i, _ in odd_pairs)
    assert all(r.component_id == r.doc_id for r in rows if r.doc_id is not None)


def test_large_neighbourhoods_are_cut_into_blocks(make_docs, tmp_path, monkeypatch):
    monkeypatch.setattr("vigie.llm.near_duplicates.BLOCK", 2_000)
    text = prose(3, 120)
    pairs = [(i, text + f" end{i}") for i in range(12)]
    rows = near_duplicates(make_docs(pairs), str(tmp_path / "work")).collect()
    assert {r.component_id for r in rows} == {0}


def test_edit_distance():
    code = lambda s: np.array([ord(c) for c in s], np.uint64)
    assert edit_distance_within(code("kitten"), code("xxsittingxx"))[0] == 2
    assert edit_distance_within(code("abc"), code("zzabczz")) == (0, 5)
    assert edit_distance_within(code("abc"), code(""))[0] == 3


def test_benchmark_passages_are_found(spark, make_docs, odd_pairs):
    items = [(i, prose(1000 + i, 20 + i)) for i in range(20)]
    benchmark = spark.createDataFrame(items + [(90, None), (91, "too short")], "item_id long, text string")
    pairs = odd_pairs + [(100 + i, f"{prose(i, 33)}. {text.title()}! {prose(50 + i, 9)}") for i, text in items]
    pairs += [(200 + i, prose(i, 13) + " " + edited(text, 10) + " " + prose(i + 70, 30)) for i, text in items]
    pairs += [(300 + i, prose(5000 + i, 200)) for i in range(20)]
    found = find_leaks(make_docs(pairs), benchmark)
    rows = found.collect()
    assert len(rows) == len(pairs) and {"score", "secrets"} < set(found.columns)
    leaks = defaultdict(list, {r.doc_id: [(x.item_id, x.edits) for x in r.leaks] for r in rows if r.leaks})
    assert all(leaks[100 + i] == [(i, 0)] for i in range(20))
    assert sum([x for x, _ in leaks[200 + i]] == [i] for i in range(20)) >= 18
    assert not any(d is None or d < 100 or d >= 300 for d in leaks)
    assert find_leaks(make_docs(pairs[:3]), benchmark.limit(0)).count() == 3


@pytest.mark.parametrize("length", [12, 15, 30, 60, 120, 250, 500])
def test_passages_with_all_allowed_edits_are_found_at_any_length(length):
    draw = random.Random(length)
    words = lambda n: [f"w{draw.randrange(3000)}" for _ in range(n)]
    items, texts = [words(length) for _ in range(100)], []
    for item in items:
        passage = list(item)
        for _ in range(length // 5):
            at, kind = draw.randrange(len(passage)), draw.randrange(3)
            passage[at : at + (kind > 0)] = ["changed"] if kind < 2 else []
        texts.append(" ".join(words(draw.randrange(60)) + passage + words(30)))
    found = Items([(i, text_codes(pa.array([" ".join(item)]))[0]) for i, item in enumerate(items)]).leaks(pa.array(texts))
    assert sum([x["item_id"] for x in leaks] == [i] for i, leaks in enumerate(found)) >= 90


def test_short_benchmark_items_are_found_word_for_word(spark, make_docs):
    items = [(1, "Who wrote Faust?"), (2, "who wrote faust"), (3, "Is it so?"), (4, "..."), (5, None)]
    docs = make_docs([(1, "Well: who wrote Faust? Who wrote Faust!"), (2, "who wrote the Faust"), (3, "who wrote"), (4, "Faust. Is it so"), (5, None)])
    rows = find_leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {r.doc_id: [tuple(x) for x in r.leaks] for r in rows} == {1: [(1, 4, 0), (2, 4, 0)], 2: [], 3: [], 4: [(3, 4, 0)], 5: []}


def test_toxicity_learns_insults_of_an_unknown_language(spark, make_docs, odd_pairs):
    # The insult "grumpf" is made up for the test.
    toxic = [(i, prose(i, 40) + " grumpf" + random.Random(i).choice(["a", "en", ""]) + " " + prose(i + 1, 9)) for i in range(0, 400, 4)]
    clean = [(i, prose(i, 50)) for i in range(400) if i % 4]
    docs = make_docs(toxic + clean + [(1001, "you grumpfen you"), (1002, "Idiot."), (1003, "a fine day")] + [(None if i is None else i + 2000, t) for i, t in odd_pairs])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i % 3] + [(None, 1), (7, None)], "doc_id long, toxic int")
    model = train_toxicity(docs, labels)
    rows = score_toxicity(docs, *model).select("doc_id", "score", "predicted", "secrets").collect()
    assert len(rows) == 403 + len(odd_pairs)
    predicted = {r.doc_id: r.predicted for r in rows}
    assert all(predicted[i] == int(i % 4 == 0) for i in range(0, 400, 3))
    assert (predicted[1001], predicted[1002], predicted[1003], predicted[2001]) == (1, 1, 0, 0)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.7) for r in rows)


def test_toxicity_learns_long_stems(spark, make_docs):
    # The insult "grumpfelknorz" is made up for the test; harmless words begin like it, and no ending comes twice.
    ending = lambda i: "".join("abcdefghij"[int(d)] for d in f"{i:03}")
    docs = make_docs([(i, f"{prose(i, 40)} grumpfel{'knorz' if i % 4 == 0 else 'witz'}{ending(i)} {prose(i + 1, 9)}") for i in range(400)])
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400) if i % 3], "doc_id long, toxic int")
    predicted = {r.doc_id: r.predicted for r in score_toxicity(docs, *train_toxicity(docs, labels)).collect()}
    assert all(predicted[i] == int(i % 4 == 0) for i in range(0, 400, 3))


def test_toxicity_without_labels_uses_the_lexicon(spark, make_docs):
    docs = make_docs([(1, "what a moron"), (2, "good morning")])
    model = train_toxicity(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.doc_id: r.predicted for r in score_toxicity(docs, *model).collect()} == {1: 1, 2: 0}


def arc(version: int, records) -> bytes:
    """An ARC file made up for the test."""
    extra = "" if version == 1 else " 200 - - 0 a.arc"
    head = f"{version} 0 test\nURL and further field names\n".encode()
    out = f"filedesc://a.arc 0.0.0.0 19990101000000 text/plain {len(head)}\n".encode() + head + b"\n"
    for url, mime, body in records:
        out += f"{url} 1.2.3.4 20010203040506 {mime}{extra} {len(body)}\n".encode() + body + b"\n"
    return out


def test_archives_round_trip(spark, tmp_path):
    page = lambda n, payload: b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\n\r\n" % n + payload
    tricky = b"WARC/1.1\r\n\r\n\n\r\n\r\n" + bytes(range(256)) * 5
    first = arc(1, [("http://a/1", "text/html", page(1, tricky)), ("http://a/2 b", "text/html", page(2, b"")), ("dns:a", "text/dns", b"1.2.3.4")])
    second = arc(2, [("http://a/3", "text/html", page(3, tricky)), ("http://a/4", "text/html", page(4, b"short")), ("http://a/5", "text/html", page(5, b"short"))])
    archives = spark.createDataFrame([("one", bytearray(first)), ("two", bytearray(second)), ("none", bytearray())], "path string, content binary")
    records = read_arc(archives)
    write_warc(mark_revisits(records, http_field(records.http, "X-Page-Id").cast("long"), str(tmp_path / "work")), str(tmp_path / "warc"))
    rows = {r.url: r for r in read_warc(spark, str(tmp_path / "warc")).collect()}
    assert len(rows) == 6
    assert rows["http://a/3"].payload == tricky and rows["http://a/3"].record_type == "response"
    revisit = rows["http://a/1"]
    assert (revisit.record_type, revisit.payload, revisit.refers_to) == ("revisit", None, rows["http://a/3"].record_id)
    assert revisit.payload_digest == hashlib.sha1(tricky).hexdigest()
    assert rows["http://a/4"].record_type == rows["http://a/5"].record_type == "response"
    assert (rows["dns:a"].record_type, rows["dns:a"].payload, rows["dns:a"].date) == ("resource", b"1.2.3.4", "2001-02-03T04:05:06Z")
    with pytest.raises(ValueError, match="header line"):
        list(arc_records(first[:-40]))


def test_converted_pages_are_measured_by_their_payloads(spark, tmp_path):
    # Pages made up for the test; their headers state a wrong length.
    page = lambda n, payload: b"HTTP/1.0 200 OK\r\nX-Page-Id: %d\r\nContent-Length: 7\r\n\r\n" % n + payload
    long = b"payload " * 200
    content = arc(1, [("http://a/1", "text/html", page(1, long)), ("http://a/2", "text/html", page(2, long)), ("http://a/3", "text/html", page(3, b"abc"))])
    archives = spark.createDataFrame([("one", bytearray(content))], "path string, content binary")
    rows = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in convert_pages(archives, str(tmp_path / "work")).collect()}
    digest = hashlib.sha1(long).hexdigest()
    assert rows == {1: (1600, digest, "revisit", 2), 2: (1600, digest, "response", None), 3: (3, hashlib.sha1(b"abc").hexdigest(), "response", None)}


def test_token_counts(make_docs, odd_pairs, tokenizers):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/byte_bpe_50k.json"
    library = Tokenizer.from_file(path)
    pairs = odd_pairs + [(10, "a  b\n\n c<|endoftext|> it's  "), (11, "naïve  café\t\tx"), (12, " lead"), (13, "x" * 3000)]
    rows = count_tokens(make_docs(pairs), path).collect()
    tokens = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    expected = Counter((i, len((t or "").encode()), tokens(t), tokens(t) > 1024) for i, t in pairs)
    assert Counter(tuple(r) for r in rows) == expected


def test_packing_ends_when_pieces_do_not_fit_together(spark, tmp_path):
    lengths = [300 + i % 200 for i in range(400)] + [100] * 60
    pieces = spark.createDataFrame(list(enumerate(lengths)), "piece long, length long")
    rows = pack_pieces(pieces, str(tmp_path / "work"), capacity=512, share=40).collect()
    assert sorted((r.piece, r.length) for r in rows) == list(enumerate(lengths))
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert 400 <= len(sequences) <= 410


def test_packing(make_docs, odd_pairs, tokenizers, tmp_path):
    from tokenizers import Tokenizer

    path = f"{tokenizers}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    pairs = odd_pairs + [(i, prose(i, 5 * i)) for i in range(10, 120)] + [(200, "It's ΣΑΣ, Été!! 12,5 a<|endoftext|>b İx\tz.")]
    rows = pack_documents(make_docs(pairs), path, str(tmp_path / "work"), capacity=512, share=40).collect()
    whole = defaultdict(list)
    for i, text in pairs:
        whole[i].append(np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4").tobytes())
    pieces, sequences = Counter(), defaultdict(list)
    for r in rows:
        pieces[r.doc_id, r.piece, r.start, bytes(r.ids)] += 1
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) // 4 <= 512 and r.ids_crc32 == zlib.crc32(r.ids)
    assert pieces == Counter((i, n, 512 * n, ids[2048 * n : 2048 * n + 2048]) for i, texts in whole.items() for ids in texts for n in range(-(-len(ids) // 2048)))
    for places in sequences.values():
        ends = [0] + [offset + length for offset, length in sorted(places)]
        assert [offset for offset, _ in sorted(places)] == ends[:-1] and ends[-1] <= 512
    assert len(sequences) <= 1.03 * sum(r.length for r in rows) / 512 + 1


@pytest.mark.parametrize("parts", [1, 6])
def test_rows_without_an_id_take_nothing_from_others(make_docs, tmp_path, parts):
    text = prose(1, 60)
    docs = make_docs([(None, text), (5, text), (None, text)]).repartition(parts)
    assert not any(r.spans for r in find_repeated_text(docs, str(tmp_path / "work")).collect())


def test_repeated_text_of_random_overlaps(make_docs, tmp_path):
    draw = random.Random(5)
    passages = [prose(200 + i, 60) for i in range(6)]
    cut = lambda p: p[draw.randrange(len(p) // 2) :][: draw.randrange(20, 300)]
    pairs = [(i, "".join(cut(draw.choice(passages)) for _ in range(draw.randrange(1, 8)))) for i in range(60)]
    rows = find_repeated_text(make_docs(pairs), str(tmp_path / "work")).collect()
    found = {r.doc_id: (r.n_bytes, sum(s.end - s.start for s in r.spans), len(r.spans), r.kept_sha256) for r in rows}
    assert found == repeated_by_hand(pairs)
