"""Corpus operators on small made-up texts, compared with plain versions of what they compute."""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from hearth.llm import bwt, containment, exact_dedup, language, mixing, packing, pii, quality, repeats, separators, similarity, token_ids
from hearth.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sentence(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abdeiklmnorstu", k=rng.randint(2, 8))) for _ in range(n)]


def odd_texts() -> list[str | None]:
    """Invented texts: copies, near copies, a shared passage, empty, null, short and long ones."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    texts: list[str | None] = [None, "", "  \n", "One two", "one  TWO", "x" * 3000, " ".join(sentence(rng, 4000))]
    for i in range(90):
        words = list(base)
        for _ in range(i % 4):
            words[rng.randrange(len(words))] = f"edit{i}"
        texts.append(" ".join(words))
    texts += [" ".join(sentence(rng, 50) + passage + sentence(rng, 50)) for _ in range(8)]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, text, ["a", "b", None][i % 3], "left as it is") for i, text in enumerate(odd_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size string").repartition(4)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, source string, lang string")


def shingles(text: str | None) -> set:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_similar_groups_match_all_pairs(docs, empty):
    sets = [shingles(text) for text in odd_texts()]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if x == high else x for x in group]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_groups(docs).collect()}
    assert found == {i: (len(sets[i]), group[i]) for i in range(len(sets))}
    assert similarity.similar_groups(empty).count() == 0


def test_components_follow_long_chains(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 51), (51, 50), (7, 7)], "a long, b long")
    found = dict(connected_components(edges).collect())
    assert found == {**{i: 1 for i in range(1, 41)}, 50: 50, 51: 50}


def test_exact_duplicates_keep_the_largest_id(docs, empty):
    texts = [text or "" for text in odd_texts()]
    ids = collections.defaultdict(list)
    for i, text in enumerate(texts):
        ids[text].append(i)
    expected = {
        (i, max(ids[t]), len(ids[t]), i == max(ids[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in enumerate(texts)
    }
    assert {tuple(r) for r in exact_dedup.exact_duplicates(docs, capacity=5).collect()} == expected
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_exact_duplicates_match_sql(spark, small_dir):
    import duckdb

    db = duckdb.connect()
    db.sql(f"CREATE VIEW documents AS FROM '{os.path.join(small_dir, 'documents.parquet')}'")
    expected = sorted(db.sql(exact_dedup.EXACT_DUPLICATES_SQL).fetchall())
    assert sorted(tuple(r) for r in exact_dedup.document_duplicates(spark, small_dir).collect()) == expected


def test_contained_items_match_all_pairs(spark, docs, empty):
    texts = odd_texts()
    rows = [(0, " ".join(texts[-1].split()[50:110])), (1, "one two"), (2, None), (3, ""), (4, "not in any of the texts here"), (5, texts[8])]
    items = spark.createDataFrame(rows, "item_id int, text string")
    expected = {
        (i, item)
        for item, wanted in ((k, shingles(t)) for k, t in rows) if wanted
        for i, text in enumerate(texts) if len(wanted & shingles(text)) >= 0.8 * len(wanted)
    }
    assert {(r.doc_id, r.item_id) for r in containment.contained_items(docs, items).collect()} == expected
    assert containment.contained_items(empty, items).count() == 0
    assert containment.contained_items(docs, items.limit(0)).count() == 0
    assert containment.without_leaks(docs, items).columns == docs.columns


def repeated_bytes(texts: list[bytes], length: int) -> list[list[bool]]:
    places = collections.defaultdict(list)
    for i, text in enumerate(texts):
        for at in range(len(text) - length + 1):
            places[text[at : at + length]].append((i, at))
    marks = [[False] * len(text) for text in texts]
    for found in places.values():
        for i, at in found if len(found) > 1 else []:
            marks[i][at : at + length] = [True] * length
    return marks


def test_repeats_match_brute_force(docs, empty):
    texts = [(text or "").encode() for text in odd_texts()]
    found = {r.doc_id: r for r in repeats.without_repeats(docs, 40).collect()}
    for i, marks in enumerate(repeated_bytes(texts, 40)):
        runs = sum(1 for at, mark in enumerate(marks) if mark and not (at and marks[at - 1]))
        kept = bytes(x for x, mark in zip(texts[i], marks) if not mark)
        assert tuple(found[i])[1:] == (len(texts[i]), sum(marks), runs, kept)
    assert repeats.without_repeats(empty).count() == 0


@pytest.mark.parametrize("most", [0, 3000])
def test_repeats_of_crowded_anchors_match_brute_force(spark, most):
    # Made-up texts that share a passage, each with its own surroundings.
    rng = random.Random(8)
    passage = " ".join(sentence(rng, 20))
    texts = [" ".join([*sentence(rng, 15), passage, *sentence(rng, 15)]) for _ in range(150)]
    texts += [text or "" for text in odd_texts()]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    spans = collections.defaultdict(list)
    for row in repeats.repeated_spans(rows, 40, most).collect():
        spans[row.doc_id].append(row.asDict())
    for i, marks in enumerate(repeated_bytes([text.encode() for text in texts], 40)):
        found = [False] * len(marks)
        for low, high in repeats.joined(spans[i]):
            found[low:high] = [True] * (high - low)
        assert found == marks


def test_transform_finds_repeated_strings():
    rng = np.random.default_rng(2)
    for _ in range(200):
        text, length = rng.integers(0, 4, int(rng.integers(0, 50))), int(rng.integers(1, 6))
        parts = bytes(text.tolist())
        found = collections.Counter(parts[i : i + length] for i in range(len(parts) - length + 1))
        expected = [found[parts[i : i + length]] > 1 and 0 not in parts[i : i + length] and i + length <= len(parts) for i in range(len(parts))]
        assert bwt.repeated_starts(text, length).tolist() == expected


def test_transform_finds_long_repeated_strings():
    rng = np.random.default_rng(3)
    for _ in range(200):
        # Few different parts, so that long strings come again; 0 ends a string.
        parts = [rng.integers(1, 3, int(rng.integers(1, 40))) for _ in range(3)]
        text = np.concatenate([np.append(parts[i], 0) if rng.random() < 0.3 else parts[i] for i in rng.integers(0, 3, 12)])
        length, data = int(rng.integers(6, 60)), bytes(text.tolist())
        strings = [data[i : i + length] for i in range(len(data))]
        found = collections.Counter(x for x in strings if len(x) == length and 0 not in x)
        assert bwt.repeated_starts(text, length).tolist() == [found[x] > 1 for x in strings]


def test_repeats_in_a_text_of_several_pieces(spark):
    rng = random.Random(4)
    passage = f"{rng.getrandbits(2400):0600x}"
    long = f"{rng.getrandbits(10_000_000):02500000x}"
    # Around the first border between pieces, and again in another text.
    at = (1 << 20) - 300
    rows = [(1, f"{long[:at]}<{passage}>{long[at:]}"), (2, f"({passage})"), (3, None)]
    found = {r.doc_id: r for r in repeats.without_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [(found[i].n_removed, found[i].n_spans) for i in (1, 2, 3)] == [(600, 1), (600, 1), (0, 0)]
    assert found[1].kept.decode() == f"{long[:at]}<>{long[at:]}" and found[2].kept == b"()"


def test_mix_reaches_targets(docs, empty):
    rows = mixing.mix_sources(docs).collect()
    assert {r.doc_id: r["size"] for r in rows} == {i: len(WORD.findall(t or "")) for i, t in enumerate(odd_texts())}
    by_source = collections.defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert sum(own[0].target for own in by_source.values()) == pytest.approx(sum(r["size"] for r in rows))
    for own in by_source.values():
        assert own[0].target <= 3 * own[0].source_size + 1e-6
        assert max(r.copies for r in own) <= 3
        missing = own[0].target - sum(r["size"] * r.copies for r in own)
        # No document that could go in once more would bring the source closer to its target.
        assert all(abs(missing - r["size"]) >= abs(missing) - 1e-6 for r in own if r.copies == int(own[0].target / own[0].source_size))
    assert sorted(map(tuple, mixing.mix_sources(docs).collect()), key=str) == sorted(map(tuple, rows), key=str)
    assert mixing.mixed_documents(docs).count() == sum(r.copies for r in rows)
    assert mixing.mix_sources(empty).count() == 0


def test_a_huge_document_does_not_end_the_mix(spark):
    # Made-up sizes: one text larger than its source's target among many small ones.
    sizes = [5000, *[10 + i % 7 for i in range(400)]]
    rows = [(i, "w " * n, "a" if i else None, i % 3, "x") for i, n in enumerate([20_000, *sizes])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, merit long, _copy string")
    found = mixing.mix_sources(docs.drop("merit"), weights=(1.0, 9.0)).where("source = 'a'").collect()
    assert found[0].target < 4000 and abs(sum(r["size"] * r.copies for r in found) - found[0].target) <= 8
    # With merits 0, 1 and 2, documents go in that often in proportion.
    taken = collections.Counter()
    for row in mixing.mixed_documents(docs.where("doc_id > 1"), weights=(0.5,)).collect():
        taken[row.merit] += 1
    assert taken[0] == 0 and 1.5 < taken[2] / taken[1] < 2.6


@pytest.mark.parametrize("width", [1, 7, 15, 16, 17, 32])
def test_packed_ids_come_back(width):
    ids = np.random.default_rng(width).integers(0, 2**width, 777).astype(np.uint32)
    packed = packing.pack(ids, width)
    assert len(packed) == -(-777 * width // 8)
    assert (packing.unpack(packed, width, 0, 777) == ids).all()
    assert (packing.unpack(packed, width, 300, 401) == ids[300:401]).all()


def test_token_file_holds_whole_texts(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    tokenizer, start = Tokenizer.from_str(token_ids.tokenizer_json()), 0
    packing.write_token_file(docs, str(tmp_path / "tokens"))
    found = packing.read_token_file(spark, str(tmp_path / "tokens")).orderBy("doc_id").collect()
    for i, text in enumerate(odd_texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        assert tuple(found[i]) == (i, start, ids.size, zlib.crc32(ids.tobytes()))
        start += ids.size
    packing.write_token_file(empty, str(tmp_path / "none"))
    assert packing.read_token_file(spark, str(tmp_path / "none")).count() == 0


def test_documents_run_on_over_files(spark):
    files = [("a", [5, 6, 1, 7]), ("b", []), ("c", [8, 8]), ("d", [1, 1, 9, 1, 4])]
    rows = [(name, bytearray(np.array(ids, "<u2").tobytes())) for name, ids in files]
    found = separators.token_counts(spark.createDataFrame(rows, "path string, content binary"))
    assert sorted(map(tuple, found.collect())) == [(0, 0, 3, True), (1, 3, 4, True), (2, 7, 1, True), (3, 8, 2, True), (4, 10, 1, False)]


def test_languages_of_held_out_texts(spark, small_dir, empty):
    rows = language.document_languages(spark, small_dir).where("held_out").collect()
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    assert sum(truth[r.doc_id] == r.lang_pred for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(1, None), (2, "12 %"), (3, "the end")], "doc_id long, text string")
    assert {tuple(r) for r in language.identify_languages(odd, empty).collect()} == {(i, "und", 0.0) for i in (1, 2, 3)}


def test_quality_of_labelled_texts(spark, small_dir, docs):
    rows = {r.doc_id: r.quality for r in quality.document_quality(spark, small_dir).collect()}
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").collect()
    assert sum((rows[r.doc_id] >= 0.5) == (r.quality == 1) for r in labels) >= 0.95 * len(labels)
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.quality for r in quality.classify_quality(docs, none, ["source"]).collect()} == {0.5}


def test_toxic_texts_are_rejected(spark):
    # Made-up texts; "grobnik" and its forms stand for an insult. Every fifth text has no label.
    rng = random.Random(3)
    rows = []
    for i in range(600):
        words = sentence(rng, 80)
        if i % 4 == 0:
            for form in ("grobnik,", "GROBNIKS", f"¡grobnik{words[0]}!"):
                words.insert(rng.randrange(80), form)
        rows.append((i, " ".join(words), "a", "xx"))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(3)
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(600) if i % 5], "doc_id long, quality int, toxic int")
    found = {r.doc_id: r for r in quality.classify_quality(docs, labels).withColumn("kept", quality.is_kept()).collect()}
    assert all(found[i].kept == (i % 4 > 0) and found[i].quality >= 0.5 for i in range(0, 600, 5))


def test_surrogates_keep_kind_and_identity(spark):
    # Invented persons and numbers.
    rows = [
        (1, "Ann.Lee@mail.example or ann.lee@Mail.example, +1 (017) 555-7713", "x"),
        (2, "Mrs. Schmidt is Anna Schmidt; card 4111 1111 1111 1111; 1.2.3.4", "y"),
        (3, None, None), (4, "", "z"), (5, "+1-017-555-7713 but version 1.2.3.4.5", "x"),
    ]
    found = {r.doc_id: r for r in pii.with_surrogates(spark.createDataFrame(rows, "doc_id int, text string, kinds_of string"), "key").collect()}
    mails = re.findall(r"\S+@example\.com", found[1].text)
    assert len(mails) == 2 and mails[0].rstrip(",") == mails[1].rstrip(",")
    phone = re.sub(r"\D", "", found[1].text.split("+")[1])
    assert re.sub(r"\D", "", found[5].text.split(" but")[0]) == phone != "10175557713"
    names = re.match(r"Mrs\. (\w+) is (\w+) (\w+);", found[2].text)
    assert names[1] == names[3] != "Schmidt" and names[2] in pii.GIVEN_NAMES["female", "latin"]
    card = [int(x) for x in re.search(r"card ([\d ]+);", found[2].text)[1] if x != " "]
    assert sum(x if i % 2 else sum(divmod(2 * x, 10)) for i, x in enumerate(card)) % 10 == 0
    assert (found[3].text, found[4].text) == (None, "") and "1.2.3.4.5" in found[5].text


def test_clashing_surrogates_are_hashed_anew(spark):
    values = spark.range(6000).selectExpr("'name' AS kind", "concat(element_at(array('Anna', 'Maria', 'Julia'), cast(id % 3 + 1 AS int)), ' Same') AS plain").distinct()
    again = {r.plain: r.attempt for r in pii.repeated_attempts(values, "key").collect()}
    made = values.collect()
    rows = spark.createDataFrame([(i, r.plain) for i, r in enumerate(made)], "doc_id long, text string")
    assert len({r.text for r in pii.with_surrogates(rows, "key").collect()}) == len(made) == 3
    assert all(attempt > 0 for attempt in again.values())


def test_clashing_surnames_get_distinct_surrogates(spark):
    # Invented surnames, so many that some get the same four syllables at first.
    surnames = [f"{a}{b}{c}" for a in ("Ab", "Ed", "Ol", "Um", "Yr") for b in pii.SYLLABLES["latin"] for c in pii.SYLLABLES["latin"]]
    rows = [(i, f"Mr {x} or Mr. {x} or Anna {x}") for i, x in enumerate([*surnames, "Carton", "Elwood"])]
    found = pii.with_surrogates(spark.createDataFrame(rows, "doc_id long, text string"), "unset").collect()
    names = [re.fullmatch(r"Mr (\w+) or Mr\. (\w+) or [\w-]+ (\w+)", r.text).groups() for r in found]
    assert all(len(set(x)) == 1 for x in names) and len({x[0] for x in names}) == len(rows)
    assert max(len(x[0]) for x in names) > 12


def test_names_outside_the_surrogates_are_found(spark):
    # Invented persons.
    docs = spark.createDataFrame([(1, "Robert Miller met Zebulina Miller.")], "doc_id long, text string")
    table = spark.createDataFrame([("Zebulina", "female", "latin")], "name string, gender string, script string")
    man, woman = re.fullmatch(r"([\w-]+) \w+ met ([\w-]+) \w+\.", pii.with_surrogates(docs, "key", table).first().text).groups()
    assert man in pii.GIVEN_NAMES["male", "latin"] and woman in pii.GIVEN_NAMES["female", "latin"]


def test_whole_surnames_are_replaced(spark):
    # Invented persons.
    texts = ["Dr. Anna Schmidt", "Anna Schmidt", "Anna Maria Schmidt", "Anna McDonald", "Anna O'Brien", "Anna Schmidt-Weber", "Mr. Schmidt", "Anna Maria met"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [r.text for r in pii.with_surrogates(docs, "key").orderBy("doc_id").collect()]
    assert not any(re.search("Schmidt|Donald|Brien|Weber", text) for text in found)
    assert found[0] == f"Dr. {found[1]}" and len(set(found)) == len(found)
    assert found[1].split()[-1] == found[2].split()[-1] == found[6].split()[-1]
    assert found[7].endswith(" met") and "Maria" not in found[7]


def test_text_hashes_ignore_slices():
    texts = pa.array(odd_texts(), pa.string())
    whole = similarity._sets(texts)
    assert all((a == b).all() for a, b in zip(whole[5:], similarity._sets(texts.slice(5))))
