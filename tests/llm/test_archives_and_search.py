"""Web archives, lexical search and resampling on small made-up texts, against plain versions."""

from __future__ import annotations

import base64
import collections
import hashlib
import math
import random
import re
import zlib

import pyarrow as pa
import pytest

from hearth.llm import checksums, resampling, search, warc
from hearth.llm.terms import term_pieces

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def texts() -> list[str | None]:
    """Invented texts in a small vocabulary, with copies, empty ones and a long one."""
    rng = random.Random(4)
    words = ["haus", "Straße", "the", "CAT", "2nd", "été", "of", "grün", "Ämter", "x-y", "zoo_1", "ÀB"]
    made = [" ".join(rng.choices(words, rng.choices(range(1, 13), k=12), k=rng.randrange(1, 60))) for _ in range(120)]
    return [None, "", " \n.", *made, *made[:9], "long " * 9000 + "haus", "ü" * 5000 + " cat"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, "other", 0.5) for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, rank double").repartition(5)


@pytest.fixture(scope="module")
def items(spark):
    rows = [(1, "The cat, the CAT"), (2, None), (3, ""), (4, "Straße zoo"), (4, "été"), (5, "unknown"), (None, "2nd"), (1, "The cat, the CAT")]
    return spark.createDataFrame(rows, "item_id int, text string")


def test_best_documents_match_full_scoring(spark, docs, items):
    counts = [collections.Counter(terms(text)) for text in texts()]
    n, length = sum(map(bool, counts)), sum(c.total() for c in counts)
    df = collections.Counter(term for c in counts for term in c)
    wanted = collections.defaultdict(set)
    for row in items.collect():
        wanted[row.item_id].update(terms(row.text))
    expected = set()
    for item, held in wanted.items():
        scores = []
        for i, c in enumerate(counts):
            m = 10 + 90 * c.total() * n // length
            weights = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t in held}
            score = sum(weights[t] * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in held if c[t])
            scores += [(-score, i)] if score else []
        expected |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:10], 1)}
    found = search.best_documents(docs, items).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    assert search.best_documents(docs.limit(0), items).count() == search.best_documents(docs, items.limit(0)).count() == 0


def test_items_are_searched_in_blocks(docs, items, monkeypatch):
    whole = {tuple(r) for r in search.best_documents(docs, items).collect()}
    monkeypatch.setattr("hearth.llm.containment.BLOCK_BYTES", 8)
    assert {tuple(r) for r in search.best_documents(docs, items).collect()} == whole


def test_repeated_documents_are_ranked_one_by_one(spark):
    docs = spark.createDataFrame([(7, "cat")] * 3 + [(None, "cat"), (8, "dog")], "doc_id int, text string")
    items = spark.createDataFrame([("a", "cat")], "item_id string, text string")
    found = search.best_documents(docs, items, best=3).orderBy("rank").collect()
    assert [(r["rank"], r.doc_id) for r in found] == [(1, None), (2, 7), (3, 7)]


@pytest.mark.parametrize("most", [1 << 17, 5])
def test_checksums_of_word_runs(monkeypatch, most):
    monkeypatch.setattr(checksums, "_WORDS", most)
    expected, found = collections.Counter(), collections.Counter()
    for i, text in enumerate(texts()):
        words = terms(text)
        for n in (1, 2, 3):
            expected.update((n, i, zlib.crc32(" ".join(words[j : j + n]).encode())) for j in range(len(words) - n + 1))
    for n, owners, crcs in checksums.run_checksums(pa.array(texts(), pa.string()), 3):
        found.update(zip([n] * owners.size, owners.tolist(), crcs.tolist()))
    assert found == expected


def test_terms_do_not_depend_on_pieces():
    text = "Ab c_d éÉ 12x " * 9
    for most in (1, 2, 7, 1000):
        assert [t.decode() for piece in term_pieces(text.encode(), most) for t in piece] == terms(text)


def features(text: str | None) -> list[int]:
    words = terms(text)
    return [zlib.crc32(x.encode()) % 10_000 for x in words + [" ".join(pair) for pair in zip(words, words[1:])]]


def test_resampling_matches_plain_version(docs, items):
    corpus = collections.Counter(x for text in texts() for x in features(text))
    target = collections.Counter(x for row in items.collect() for x in features(row.text))
    s, t = corpus.total() + 10_000, target.total() + 10_000
    expected, able = {}, []
    for i, text in enumerate(texts()):
        gains = [math.floor(1000 * math.log((target[x] + 1) * s / ((corpus[x] + 1) * t))) for x in features(text)]
        weight = sum(gains) // max(1, len(gains))
        number = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((number + 0.5) / 4294967296)))
        expected[i] = (len(gains), weight, score)
        able += [(-score, i)] if len(terms(text)) >= 20 else []
    ranks = {i: rank for rank, (_, i) in enumerate(sorted(able)[: 25 * len(able) // 100], 1)}
    found = {r.doc_id: tuple(r)[1:] for r in resampling.resampled(docs, items).collect()}
    assert found == {i: (*row, ranks.get(i)) for i, row in expected.items()} and ranks
    assert resampling.resampled(docs.limit(0), items).count() == 0
    assert resampling.resampled(docs, items.limit(0)).where("rank IS NOT NULL").count() == len(ranks)


def quoting_pages() -> list[str | None]:
    """Invented pages, some of which quote archive records, whole ones and broken ones."""
    quoted = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
    odd = ["a\r\n\r\n" + quoted.replace(": 5", ": 99999"), "WARC/1.WARC/1.", "\nWARC/1." * 300, "é" * 3000 + "\n" + quoted]
    return [None, "", quoted, "x\n" + quoted * 40, *odd, "<p>plain</p>", "", quoted, *[f"<p>{i}</p>" for i in range(60)]]


@pytest.mark.parametrize("split_bytes", [1 << 27, 2000])
def test_archives_come_back(spark, tmp_path, split_bytes):
    pages = quoting_pages()
    rows = [(i, f"http://site.example/a b\n{i}" if i % 7 else None, html, "left") for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, key string")
    warc.write_archive(table.coalesce(2), str(tmp_path / "archive"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    found = {r.record_id: r for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == len(pages)
    last = {html or "": i for i, html in enumerate(pages)}
    for i, html in enumerate(pages):
        payload, record = (html or "").encode(), found[f"<urn:page:{i}>"]
        stored = bytes(record.block).split(b"\r\n\r\n", 1)[1]
        assert record.payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.target_uri == (f"http://site.example/a%20b%0A{i}" if i % 7 else None)
        if last[html or ""] == i:
            assert (record.record_type, record.refers_to, stored) == ("response", None, payload)
        else:
            assert (record.record_type, record.refers_to, stored) == ("revisit", f"<urn:page:{last[html or '']}>", b"")


def test_foreign_archives(spark, tmp_path):
    # Hand-written records: other field order and case, a payload that starts like a record, a cut-off end.
    records = [
        "WARC/1.0\r\ncontent-length:3\r\nWARC-Type: warcinfo\r\n\r\nabc\r\n\r\n",
        "WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 11\r\n\r\nWARC/1.1\r\n!\r\n\r\n",
        "WARC/1.1\r\nWARC-Type: metadata\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
        "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\ncut off",
    ]
    import gzip

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.warc").write_bytes("".join(records).encode())
    (tmp_path / "in" / "b.warc.gz").write_bytes(b"".join(gzip.compress(r.encode()) for r in records[:3]))
    (tmp_path / "in" / "c.warc").write_bytes(b"")
    (tmp_path / "in" / "d.warc").write_bytes(b"no archive")
    found = collections.Counter((r.record_type, bytes(r.block)) for r in warc.read_archive(spark, str(tmp_path / "in")).collect())
    assert found == {("warcinfo", b"abc"): 2, ("resource", b"WARC/1.1\r\n!"): 2, ("metadata", b""): 2}


def test_small_payloads_are_stored_each_time(spark, tmp_path):
    pages = spark.createDataFrame([(1, None, "ab"), (2, None, "ab"), (3, None, "long one"), (4, None, "long one")], "page_id long, url string, html string")
    warc.write_archive(pages, str(tmp_path / "archive"), least_bytes=3)
    found = {r.record_id: r.record_type for r in warc.read_archive(spark, str(tmp_path / "archive")).collect()}
    assert found == {f"<urn:page:{i}>": "revisit" if i == 3 else "response" for i in (1, 2, 3, 4)}
    warc.write_archive(pages.limit(0), str(tmp_path / "none"))
    assert warc.read_archive(spark, str(tmp_path / "none")).count() == 0
