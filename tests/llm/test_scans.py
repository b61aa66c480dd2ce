"""Scans and archives against plain implementations; all credentials and addresses are made up."""

from __future__ import annotations

import hashlib
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketspark.llm import packing
from marketspark.llm.license_scan import TEXTS as LICENSE_TEXTS
from marketspark.llm.license_scan import license_paragraphs, license_statements
from marketspark.llm.packing import WordEncoder, pack_documents, tokenizer_path
from marketspark.llm.personal_data import personal_data, trusted_contexts
from marketspark.llm.secret_scan import assignments, scan_secrets, secrets
from marketspark.llm.warc_archive import capture_index, merge_runs, write_archives
from marketspark.session import scratch_path

TEXTS = [
    "write a.b@c.example, x@y.z_w@q.r or @no; é 10.0.0.255 1.2.3.256 1.2.3.4.5.6.7.8 +1 (555) 555-0100. +12 3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 4111111111111111 5 66 +4930123456789012345 ü+49 30 1234567",
    "😀 a@b.c" * 300, "1 " * 5000, "a" * 50_000, "." * 3000 + "@x.y", None, "", "no digits here",
]


def luhn(number):
    return sum(sum(divmod(2 * int(c), 10)) if i % 2 else int(c) for i, c in enumerate(reversed(number))) % 10 == 0


def personal_spans(text):
    number = lambda m: re.sub("[^0-9]", "", m[0])
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(number(m)) <= 19 and luhn(number(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(number(m)) <= 15),
    }
    spans = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for k, (kind, (pattern, good)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text) if good(m)]
    return [span for _, _, span in sorted(spans)]


def test_personal_data_equals_plain_patterns(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    for row in personal_data(docs).collect():
        want = personal_spans(TEXTS[row["doc_id"]] or "")
        assert [s for s in row["spans"].split(",") if s and not s.startswith("context")] == want
        assert row["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert row["n_email"] == sum(s.startswith("email") for s in want)
    assert personal_data(docs.where("false")).count() == 0


@pytest.mark.parametrize("item", ["{0}, ", "a{0}@b.example ", "+49 30 {0:07} or "])
def test_a_text_of_100_000_numbers_takes_seconds(spark, item):
    text = "".join(item.format(i) for i in range(100_000))
    begin = time.monotonic()
    row = personal_data(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert time.monotonic() - begin < 60
    assert row["base_sha256"] == hashlib.sha256(",".join(personal_spans(text)).encode()).hexdigest()


def test_context_words_may_be_long(spark):
    before = f"{'long' * 50} {'word' * 50}"
    texts = [f"{before} id{i}@mail.example today" for i in range(20)] + [f"{before} id77@intranet today", f"x{before} id77@intranet"]
    found = {r["doc_id"]: r["spans"] for r in personal_data(
        spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert found[20] == "context:402:415" and found[21] == ""


def test_trust_is_the_same_by_broadcast_and_by_join(spark):
    rng = random.Random(5)
    rows = [(f"c{rng.randrange(9)}", f"v{rng.randrange(300)}") for _ in range(900)]
    graph = spark.createDataFrame([(c, v, int(v[1:]) % 10 > 0 and c != "c3") for c, v in rows], "context string, value string, seed boolean")
    found = [sorted(map(tuple, trusted_contexts(graph, 2, 5, 0.8, frequent).collect())) for frequent in (1, 100)]
    assert found[0] == found[1] != []


def test_contexts_lead_to_unknown_identifiers(spark):
    texts = [f"please write member id{i}@mail.example today" for i in range(20)]
    texts += ["please write member id77@intranet today", "some other thing id78@intranet today"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["spans"] for r in personal_data(docs).collect()}
    assert found[20] == "context:20:33"
    assert found[21] == ""


def test_contexts_vouch_for_identifiers_of_any_form(spark):
    members = [f"AB-{i}00" for i in range(12)]
    texts = [f"please write member id{i}@mail.example today" for i in range(200)]
    texts += [f"please write member {value} today" for value in [*members, *range(1, 10)]]
    texts += [f"the passport of {value} expired" for value in [*members, "X7734"]]
    places = ("see chapter", "on page", "in room", "at table")
    texts += [f"look {place} {i} again" for place in places for i in range(1, 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {texts[r["doc_id"]]: r["spans"] for r in personal_data(docs).collect()}
    assert found["please write member AB-300 today"] == "context:20:26"
    assert found["the passport of X7734 expired"] == "context:16:21"
    assert not any(spans for text, spans in found.items() if text.startswith("look"))


def test_secrets(spark, docs, no_docs):
    text = 'token=token=abcdefgh; a = "k3yPart8"; db_password = a + "tail9zz"; name = "harmless text"; secret: short'
    spans = scan_secrets(text)
    assert ("assign", 0, 20) in spans
    assert {text[a:b] for kind, a, b in spans if kind == "named"} == {"k3yPart8", "tail9zz"}
    joined = next(literal for name, _, literal in assignments(text) if name == "db_password")
    assert "".join(text[a:b] for a, b in sorted(joined.places(set()))) == "k3yPart8tail9zz" and joined.size == 15
    assert [s[0] for s in scan_secrets("AKIA" + "A" * 11 + " AKIA" + "B" * 12 + " " + "0f" * 16 + " " + "0f" * 15)] == ["access", "hex"]
    for long in ("a" * 200_000, "a1" * 100_000, "a." * 100_000, "x = 'yy'\n" + "x = x + x\n" * 200):  # read once, not again from every place
        assert scan_secrets(long + " : 2token = 'k3yPart8'")[-1][0] == "assign"
    assert secrets(docs).count() == docs.count() and secrets(no_docs).count() == 0


# All credentials are made up for the test.
@pytest.mark.parametrize("text, secret", [
    ('passphrase = "correct horse battery staple"', "correct horse battery staple"),
    ("credentials:\n  user: bob\n  value: s3cretXy99z\nother: abcdefgh1234\n", "s3cretXy99z"),
    ("[credentials]\nvalue = s3cretXy99z\n[colours]\nvalue = blue5blue5blue5\n", "s3cretXy99z"),
    ("<add key='DbPwd' value='hunter2hunter2' />", "hunter2hunter2"),
    ('db_pwd = """q8Zk\n21xxLm"""', "q8Zk\n21xxLm"),
    ("set_passphrase('q8Zk21xxLm')", "q8Zk21xxLm"),
    (f"blob = {'q8Zk21xxLm' * 6000}\ndb_pass = blob\n", "q8Zk21xxLm" * 6000),
])
def test_literals_of_any_syntax_and_length(text, secret):
    assert [text[a:b] for kind, a, b in scan_secrets(text) if kind == "named"] == [secret]


@pytest.mark.parametrize("text", ["a = a + 'qw89'\n" * 20_000 + "secret_a = a", "credentials:\n" * 20_000 + "x: yy\n" * 20_000,
                                  "secret = abcdefgh1\ndb_pwd = 'a1b2c3d4e5'\n" * 10_000])
def test_long_texts_are_scanned_in_seconds(text):
    start = time.monotonic()
    scan_secrets("a = 'xy12'\n" + text)
    assert time.monotonic() - start < 20


def test_license_statements(spark, docs, no_docs):
    texts = ["Under the MIT-License. x Under the mit LICENSE", "Licensed under the Apache License, Version 2.0.",
             "released by us under the MIT license", "CC BY-NC 4.0", "under the mit licenses", None, "",
             "This work is licensed under the GNU General Public License, version 3.", "é_b  c"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r["doc_id"]: r for r in license_statements(table).collect()}
    shown = {i: (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) for i, r in got.items()}
    assert shown == {0: (9, 2, 0, 5, "mit"), 1: (8, 1, 3, 3, "apache-2"), 2: (7, 1, 3, 3, "mit"), 3: (5, 1, 0, 0, "cc-by-nc"),
                     4: (4, 0, None, None, ""), 5: (0, 0, None, None, ""), 6: (0, 0, None, None, ""),
                     7: (12, 0, None, None, ""), 8: (3, 0, None, None, "")}
    assert got[7]["labels"] == "gpl" and got[7]["score"] >= 0.8
    assert license_statements(docs).count() >= docs.count() and license_statements(no_docs).count() == 0


def test_licenses_are_told_apart(spark):
    notices = {
        "Released under the BSD license.": "bsd", "Released under the MIT license.": "mit", "Licensed under CC BY 4.0": "cc-by",
        "Licensed under CC BY-NC 4.0": "cc-by-nc", "Licensed under CC BY-SA 4.0": "cc-by-sa",
        "Licensed under the Mozilla Public License, version 2.0": "mpl-2",
        "Subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
        "Licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
        "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
        "Licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
    }
    paragraphs = license_paragraphs()
    assert {label for label, _ in paragraphs} == set(LICENSE_TEXTS.values())
    cases = [*notices.items(), *((f"Some words before. {text} And after.", label) for label, text in paragraphs)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(cases)], "doc_id bigint, text string")
    got = {r["doc_id"]: r["labels"] for r in license_statements(docs).collect()}
    assert {text: got[i] for i, (text, label) in enumerate(cases) if got[i] != label} == {}


def test_archives_round_trip(spark):
    page = "<p>ü\r\n\r\nWARC/1.1\r\n" + "x" * 1000
    pages = [(1, "http://a.example/x y\n", page), (2, "http://b.a.example/", page), (3, None, page), (4, "http://[bad", None),
             (5, "", ""), (6, "http://a.example/", "small"), (7, "http://a.example/", "small"), (None, "http://c.example", "no id")]
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "timestamp'2024-01-01' captured_at")
    path = scratch_path(spark, "archives")
    write_archives(table.repartition(3), path)
    rows = capture_index(spark, path).collect()
    assert [(r["url_key"], r["page_id"] or -1) for r in rows] == sorted((r["url_key"], r["page_id"] or -1) for r in rows)
    got = {r["page_id"]: (r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"]) for r in rows}
    for page_id, _, html in pages:
        data = (html or "").encode()
        again = ("revisit", 3) if page_id in (1, 2) else ("response", None)
        assert got[page_id] == (len(data), hashlib.sha1(data).hexdigest(), *again)


@pytest.mark.parametrize("frequent", [1, 100])
def test_one_of_repeated_pages_is_the_response(spark, frequent):
    common, other, alone = "a" * 1000, "b" * 2000, "c" * 3000
    pages = ([(9, "http://a.example/", common)] * 5 + [(i, "http://a.example/", common) for i in range(8)]
             + [(None, "http://a.example/", common), (9, "http://b.example/", common)]
             + [(20, "http://c.example/", other)] * 2 + [(21, "http://c.example/", other), (30, "http://d.example/", alone)]
             + [(40, "http://e.example/", "small")] * 2 + [(None, None, alone + "d")] * 2)
    table = spark.createDataFrame(pages, "page_id bigint, url string, html string").selectExpr("*", "timestamp'2024-01-01' captured_at")
    path = scratch_path(spark, "archives")
    write_archives(table.repartition(3), path, frequent)
    rows = capture_index(spark, path).collect()
    assert Counter((r["page_id"], r["payload_digest"]) for r in rows) == Counter(
        (page_id, hashlib.sha1(html.encode()).hexdigest()) for page_id, _, html in pages)
    large = [r for r in rows if r["payload_bytes"] >= 1000]
    responses = {r["payload_digest"]: r["page_id"] for r in large if r["record_type"] == "response"}
    assert sorted(responses.values(), key=str) == [21, 30, 9, None]
    assert sum(r["record_type"] == "response" for r in large) == 4
    assert all(r["refers_to"] == responses[r["payload_digest"]] for r in large if r["record_type"] == "revisit")
    assert {r["record_type"] for r in rows if r["payload_bytes"] < 1000} == {"response"}


def test_no_pages(spark):
    path = scratch_path(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id bigint, url string, html string, captured_at timestamp"), path)
    assert capture_index(spark, path).count() == 0


@pytest.mark.parametrize("runs", [0, 1, 2, 5, 8])
def test_loser_tree_merges(runs):
    entries = [{"url_key": f"u{i * 7919 % 31}", "captured_at": str(i % 3), "page_id": i} for i in range(100)]
    key = lambda e: (e["url_key"], e["captured_at"], e["page_id"])
    parts = [sorted(entries[i::runs], key=key) if i != 3 else [] for i in range(runs)]
    assert list(merge_runs(parts)) == sorted((e for part in parts for e in part), key=key)


def test_word_ids_are_the_tokenizer_s(odd_texts):
    path = tokenizer_path()
    tokenizer = Tokenizer.from_file(path)
    encoder = WordEncoder(tokenizer.to_str(), 1, {})
    rng = random.Random(4)
    parts = [*"abAB .,;'-_12\t\n\r\x0b\x00", " ", "é", "e\u0301", "İ", "ß", "Σ", "漢", "😀", "\xa0", "\u200b", "½", "don't", "U.S."]
    mixed = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(20_000)]
    for text in [t or "" for t in odd_texts] + mixed:
        ids = np.frombuffer(encoder.encode(text), encoder.kind).tolist()
        assert ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 1], text[:80]


def test_packing_is_whole_and_gapless(docs, no_docs):
    rows = pack_documents(docs.where("doc_id is not null").dropDuplicates(["doc_id"]), tokenizer_path(),
                          sequence_tokens=64, block_tokens=4096).collect()
    pieces, sequences = {}, {}
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"]
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"], r["doc_tokens"]))
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in [*pieces.values(), *sequences.values()]:
        at = 0
        for start, length, *_ in sorted(parts):
            assert start == at
            at += length
    assert all(sum(p[1] for p in parts) == parts[0][2] for parts in pieces.values())
    assert all(n == 64 or n & (n - 1) == 0 for n in (sum(p[1] for p in s) for s in sequences.values()))
    assert pack_documents(no_docs, tokenizer_path()).count() == 0


def test_every_weighted_source_has_its_share(spark, monkeypatch):
    monkeypatch.setattr(packing, "LARGE_QUEUES", 2)
    monkeypatch.setattr(packing, "SHARED_QUEUES", 3)
    rows = [(i, "a b c d e f g h i j " * 5, f"s{i % 20}") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    weights = {"s3": 3.0, "s17": 1.0}
    packed = pack_documents(docs, tokenizer_path(), weights=weights, block_tokens=5000).collect()
    assert {r["doc_id"] for r in packed} == set(range(4000))
    tokens = Counter()
    for r in packed:
        if r["sequence_id"] >> 20 == 0:  # the first block, in which both sources still have documents
            tokens[f"s{r['doc_id'] % 20}"] += r["length"]
    assert set(tokens) == set(weights) and tokens["s3"] / tokens["s17"] == pytest.approx(3, rel=0.1)
