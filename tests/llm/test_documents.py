"""Corpus operators against brute force over small texts made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest

import corpus_pipeline
from ratemart.llm import contamination, language, line_rules, near_duplicates, sharding, surrogates, toxicity, warc
from ratemart.session import scratch_dir

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string, component string"


def frame(spark, rows, languages=None):
    """Documents with the usual columns, and others whose names clash with results."""
    rows = [(i, t, languages[k] if languages else None, None, None, "x", "y", "z") for k, (i, t) in enumerate(rows)]
    return spark.createDataFrame(rows, COLUMNS)


def invented(seed, words, of=400):
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(of)}" for _ in range(words)) + "."


@pytest.fixture(scope="module")
def odd_rows():
    base = invented(1, 200).split()
    near = [*base]
    near[50] = "changed"
    far = [w if i % 9 else "other" for i, w in enumerate(base)]
    return [
        (1, " ".join(base)),
        (2, " ".join(near)),
        (3, " ".join(far)),
        (4, " ".join(base).upper()),
        (5, None),
        (6, ""),
        (7, " \n\t"),
        (8, "one two"),
        (9, "One  two"),
        (10, invented(3, 30_000)),
        (11, "x | y | z | v\nx | y | z | v\n" + invented(4, 30)),
        (11, "x | y | z | v\nx | y | z | v\n" + invented(4, 30)),
        (None, "no id here"),
        (12, "été çà ≤ 日本語 " * 12),
    ]


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_near_duplicates(spark, odd_rows):
    found = {r.doc_id: r for r in near_duplicates.near_duplicates(frame(spark, odd_rows)).collect()}

    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
        return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

    for doc, text in odd_rows:
        assert found[doc].n_shingles == len(shingles(text))
    groups = {i: found[i].component_id for i in range(1, 13)}
    assert groups == {1: 1, 2: 1, 3: 3, 4: 1, 5: 5, 6: 6, 7: 7, 8: 8, 9: 8, 10: 10, 11: 11, 12: 12}
    assert found[None].component_id is None and found[None].kept
    kept = near_duplicates.without_near_duplicates(frame(spark, odd_rows))
    assert {r.doc_id for r in kept.collect()} == {None, 1, 3, 5, 6, 7, 8, 10, 11, 12}


def test_links_beyond_the_central_row(spark):
    """Rows that share a bucket with a centre they are not similar to are still linked with each other."""
    base = invented(9, 300, 10_000).split()

    def changed(places):
        return " ".join("new%d" % i if i in places else w for i, w in enumerate(base))

    rows = [(i, changed({7 * i})) for i in range(12)]
    rows += [(20 + i, changed({30, 60, 90, 120, 150, 180, 210, 240, 251 + i})) for i in range(3)]
    found = near_duplicates.near_duplicates(frame(spark, rows)).collect()
    assert {r.component_id for r in found if r.doc_id < 12} == {0}
    assert {r.component_id for r in found if r.doc_id >= 20} == {20}


def test_the_similarity_limit_is_the_callers(spark):
    """Two texts that have 81 % of their shingles in common."""
    base = invented(21, 200, 10_000).split()
    docs = frame(spark, [(1, " ".join(base)), (2, " ".join("new" if i in (30, 70, 110, 150) else w for i, w in enumerate(base)))])
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, 85).collect()} == {1, 2}
    assert {r.component_id for r in near_duplicates.near_duplicates(docs, 80).collect()} == {1}
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()] == [1]
    assert near_duplicates.collections(85) == 10 and near_duplicates.collections(80) == 13


def test_contamination(spark, odd_rows):
    text = odd_rows[0][1].split()
    items = [("a", " ".join(text[20:45])), ("b", "one TWO"), ("b", "one TWO"), (None, "日本語"), ("c", None), ("d", "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    found = Counter(tuple(r) for r in contamination.digest(contamination.contamination(frame(spark, odd_rows), benchmark)).collect())
    expected = Counter()
    for doc, text in odd_rows:
        words, hit, owners = pattern.findall(lower(text)), set(), set()
        for item, passage in set(items):
            own = pattern.findall(lower(passage))
            size = min(10, len(own))
            for i in range(len(own) - size + 1 if size else 0):
                for k in range(len(words) - size + 1):
                    if words[k : k + size] == own[i : i + size]:
                        hit.update(range(k, k + size))
                        owners |= {item} - {None}
        digest = hashlib.sha256(",".join(sorted(owners)).encode()).hexdigest()
        expected[doc, len(words), len(hit), len(owners), digest, bool(hit)] += 1
    assert found == expected and any(x[2] for x in expected)


def test_several_passes_find_the_same(spark, odd_rows, monkeypatch):
    text = odd_rows[0][1].split()
    benchmark = spark.createDataFrame([(str(i), " ".join(text[i : i + 15])) for i in range(0, 100, 7)], "item_id string, text string")
    docs = frame(spark, odd_rows)
    once = sorted(map(str, contamination.contamination(docs, benchmark).collect()))
    monkeypatch.setattr(contamination, "ITEM_BYTES", 400)
    assert sorted(map(str, contamination.contamination(docs, benchmark).collect())) == once


def test_line_rules(spark, odd_rows):
    found = Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
                    for r in line_rules.quality(frame(spark, odd_rows)).collect())
    expected = Counter()
    for doc, text in odd_rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count, covered = Counter(windows), set()
        for i, w in enumerate(windows):
            covered |= set(range(i, i + 8)) if count[w] > 1 else set()
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        sizes = sum(map(len, words)), sum(c in "#*$%&|<>" for c in text)
        expected[(doc, len(words), *sizes, len(lines) - len(set(lines)), len(covered), failed)] += 1
    assert found == expected
    clean = line_rules.cleaned(frame(spark, [(1, "Home | News | About | Contact\nThis is a sentence.\nThis is a sentence.")])).first()
    assert clean.measures.clean_text == "This is a sentence." and clean.n_words == "x"


def test_shards(spark, odd_rows):
    rows = odd_rows + [(100 + i, "the same") for i in range(40)] + [(200 + i, f"pair {i // 2}") for i in range(60)]
    found = sharding.shards(frame(spark, rows), 8).collect()
    sizes = Counter(r.shard for r in found)
    assert len(found) == len(rows) and max(sizes.values()) - min(sizes.values()) <= 1 and set(sizes) <= set(range(8))
    for shard, size in sizes.items():
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(size))
    homes = {}
    for r in found:
        homes.setdefault(r.text_crc32, set()).add(r.shard)
        text = dict(rows)[r.doc_id] or ""
        assert (r.size, r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
    assert sum(len(x) - 1 for x in homes.values()) <= 7  # groups are cut at the ends of shards only
    assert sharding.shards(frame(spark, []), 8).count() == 0


def test_web_archives(spark):
    magic = "WARC/1.1\r\n"
    trap = f"text\r\n\r\n{magic}WARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n{magic}"
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "c", None), (4, "d", ""), (5, "e", trap), (6, "f", magic * 5), (7, "g", "é\n" * 9)]
    path = scratch_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, size int"), path)
    found = {r.page_id: tuple(r) for r in warc.page_records(spark, path).collect()}
    last = {(html or ""): page for page, _, html in pages}
    assert len(found) == len(pages)
    for page, _, html in pages:
        data = (html or "").encode()
        kind = ("response", None) if last[html or ""] == page else ("revisit", last[html or ""])
        assert found[page] == (page, len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(), *kind)


def test_archives_read_in_small_parts(spark):
    magic = "WARC/1.1\r\n"
    pages = [(i, "u", (f"{magic}é" * (i % 5) + "x" * (37 * i % 211)) if i % 7 else None) for i in range(60)]
    path = scratch_dir(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1), path, 1 << 20)
    sizes = {name: spark.conf.get(name) for name in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        for name in sizes:
            spark.conf.set(name, "701")
        found = {r.page_id: (r.payload_bytes, r.payload_digest) for r in warc.page_records(spark, path).collect()}
    finally:
        for name, size in sizes.items():
            spark.conf.set(name, size)
    data = {i: (html or "").encode() for i, _, html in pages}
    assert found == {i: (len(d), base64.b32encode(hashlib.sha1(d).digest()).decode()) for i, d in data.items()}


def test_a_broken_chain_of_records_fails(spark):
    path = scratch_dir(spark, "archives")
    spark.createDataFrame([("WARC/1.1\r\nContent-Length: 3\r\n\r\nabcdef\r\n\r",)], "value string").write.text(path)
    with pytest.raises(Exception, match="chain of records breaks"):
        warc.read_archives(spark, path).count()


def test_a_repeated_page_is_a_revisit_only_with_an_equal_payload(spark):
    path = scratch_dir(spark, "warc-test")
    pages = [(1, None, "same"), (1, None, "other"), (2, None, "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), path)
    found = sorted((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.page_records(spark, path).collect())
    assert found == [(1, 4, "revisit", 2), (1, 5, "response", None), (2, 4, "response", None)]


def test_surrogates(spark):
    # All of these entities are made up.
    text = "Mr Smith (a.b@mail.example.com, 10.1.2.3) met Frau Meier. A.B@mail.example.com, +1 (555) 555-0100, 4111111111111111."
    rows = [(1, text), (2, "Write to a.b@mail.example.com"), (3, None), (4, ""), (5, "Nothing here. 12.5 % of 300"), (2, "Write to a.b@mail.example.com")]
    out = surrogates.with_surrogates(frame(spark, rows), "secret")
    assert out.columns == frame(spark, []).columns
    found = sorted((r.doc_id, r.text or "") for r in out.collect())
    first = found[0][1]
    assert len(found) == 6 and found[-1][1] == rows[4][1]
    for entity in ("Smith", "Meier", "a.b@", "A.B@", "10.1.2.3", "555-0100", "4111111111111111"):
        assert entity not in first
    mail = found[1][1].split()[-1]
    assert found[1] == found[2] and mail in first and re.fullmatch(r"[a-z]\.[a-z]@[a-z]{4}\.[a-z]{7}\.com", mail)
    entities = spark.createDataFrame([(f"{a}.{b}.1.1",) for a in range(1, 50) for b in range(1, 50)], "entity string")
    table = surrogates.surrogate_table(entities, "secret").collect()
    assert len({r.surrogate for r in table}) == 49 * 49 and not {r.surrogate for r in table} & {r.entity for r in table}


def test_surrogates_of_whole_names_and_national_phone_numbers(spark):
    # All of these people and numbers are made up.
    phones = ["(743) 555-3824", "743-555-3824", "+7 (495) 123-45-67", "+49 (0)30 1234567", "06 12 34 56 78", "0171 2345678"]
    rows = [
        (1, "Mr. Karl Keller wrote. Keller left; KELLER and Karl met Herr Dr. von Berg-Adler at Kellers Haus. The end, Mr Keller."),
        (2, "Call " + ", ".join(phones) + "."),
        (3, "On 01-02-2024 and 2024-01-02, 12 345 678 of 1,234,567,890 Keller cellars; ISBN 978-3-16-148410-0."),
    ]
    found = {r.doc_id: r.text for r in surrogates.with_surrogates(frame(spark, rows), "secret").collect()}
    name = re.search(r"Mr (\w+)\.$", found[1])[1]
    given = re.match(r"Mr\. (\w+) ", found[1])[1]
    shape = rf"Mr\. {given} {name} wrote\. {name} left; {name} and {given} met Herr Dr\. von \w+-\w+ at {name}s Haus\. The end, Mr {name}\."
    assert re.fullmatch(shape, found[1]) and not re.search("(?i)karl|keller|berg|adler", found[1])
    assert not any(x in found[2] for x in phones) and re.sub(r"\d", "0", found[2]) == re.sub(r"\d", "0", rows[1][1])
    assert found[3] == rows[2][1]


def test_toxicity_learns_words_and_their_misspellings(spark):
    draw = random.Random(5)
    insults = ["stupid", "idiot", "worthless"]
    rows, labels = [], []
    for i in range(400):
        words = invented(i, draw.randrange(5, 120)).split()
        if i % 4 == 0:
            words[draw.randrange(len(words))] = draw.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0)))
    model = toxicity.fit(frame(spark, rows[:300]), spark.createDataFrame(labels, "doc_id long, toxic int"))
    tests = rows[300:] + [(-1, None), (-2, ""), (-3, "123 !?"), (None, "w1 w2"), (-4, "stupidd w5")]
    found = {r.doc_id: r for r in toxicity.scores(frame(spark, tests), model).collect()}
    right = sum(found[i].predicted == t for i, t in labels[300:])
    assert right >= 95 and all(0 <= r.score <= 1 for r in found.values())
    assert not any(found[i].predicted for i in (-1, -2, -3, None)) and found[-4].score > found[None].score
    assert toxicity.fit(frame(spark, []), spark.createDataFrame([], "doc_id long, toxic int")).score(0.0) < 0.5


def test_language(spark):
    sounds = {"aa": ["ka", "lo", "mi"], "bb": ["sch", "ung", "ein"], "cc": ["eau", "que", "oi"]}
    draw = random.Random(2)
    rows = [(i, " ".join("".join(draw.choices(sounds[k], k=3)) for _ in range(30))) for i in range(90) for k in [sorted(sounds)[i % 3]]]
    names = [sorted(sounds)[i % 3] for i in range(90)]
    model = language.fit(frame(spark, rows[:60], names))
    found = {r.doc_id: r for r in language.languages(frame(spark, [*rows[60:], (-1, None), (-2, "12 — 3"), (-3, "")]), model).collect()}
    assert all(found[i].lang_pred == names[i] and 0 <= found[i].score <= 1 for i in range(60, 90))
    assert {found[i].lang_pred for i in (-1, -2, -3)} == {"und"}


def test_short_formats_get_longer_surrogates(spark):
    """All addresses with two free letters: too few surrogates have their format."""
    letters = "abcdefghijklmnopqrstuvwxyz"
    entities = spark.createDataFrame([(f"{a}@{b}.com",) for a in letters for b in letters], "entity string")
    table = surrogates.surrogate_table(entities, "secret").collect()
    assert len({r.surrogate for r in table}) == 676 and not {r.surrogate for r in table} & {r.entity for r in table}
    assert all(re.fullmatch("[a-z]@[a-z]+[.]com", r.surrogate) for r in table)


def test_every_language_is_learned(spark):
    """More languages than one code length tells apart well; each has its own syllables."""
    draw = random.Random(6)
    sounds = {f"l{k:03}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(6)] for k in range(120)}
    names = [name for name in sounds for _ in range(8)]
    rows = [(i, " ".join(draw.choices(sounds[n], k=40))) for i, n in enumerate(names)]
    model = language.fit(frame(spark, rows, names))
    assert len(model.languages) == 120 and model.codes.shape[1] == 28
    found = language.languages(frame(spark, rows), model).collect()
    assert sum(r.lang_pred == names[r.doc_id] for r in found) > 0.95 * len(rows)
