"""Text operators against brute force, on small made-up rows with nulls, repeats and clashing columns."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from activity_segments.llm import (
    decontamination, language_id, line_dedup, packing, personal_data, quality, repeated_text, simhash, url_filter, warc,
)
from activity_segments.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, fingerprint int, found string, row string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _texts() -> list[tuple]:
    rng = random.Random(3)
    words = ["the", "of", "and", "river", "Stone", "über", "naïve", "4", "walks", "#tag", "slowly", "home"]
    prose = lambda n: " ".join(rng.choice(words) + rng.choice(["", "", ".", ",\n"]) for _ in range(n))
    long, shared = prose(260), prose(90)
    texts = [long, long, long.replace("river", "rivers", 1), prose(30) + "\n" + shared, shared + "\n" + prose(40), None, "", " \t\n", "one", "x" * 5000]
    texts += [prose(rng.randrange(1, 200)) for _ in range(12)] + ["same line again\n" * 30]
    rows = [(i if i != 4 else None, t, "en", i, "f", "r") for i, t in enumerate(texts)]
    return [*rows, rows[0]]


ROWS = _texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def _same(found, expected):
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_repeated_strings_go_wherever_they_start(docs):
    data = [(t or "").encode() for _, t, *_ in ROWS]
    starts = Counter(t[i : i + 200] for t in data for i in range(len(t) - 199))
    expected = []
    for (doc_id, *_), t in zip(ROWS, data):
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 199):
            if starts[t[i : i + 200]] > 1:
                gone[i : i + 200] = True
        expected.append((doc_id, bytes(b for b, g in zip(t, gone) if not g)))
    for crowd in (repeated_text.CROWD, 2):  # in one task, and string by string
        found = repeated_text.remove_repeated_strings(docs, crowd=crowd).select("doc_id", "kept").collect()
        _same([(r["doc_id"], bytes(r["kept"])) for r in found], expected)


def test_packing_keeps_every_token_once(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack_documents(docs.where("doc_id > 0"), path).collect()
    own = {}
    for r in sorted(pieces, key=lambda r: (r["doc_id"], r["start"])):
        ids = own.setdefault(r["doc_id"], [])
        assert r["start"] == len(ids)
        ids += np.frombuffer(r["token_ids"], "<u4").tolist()
    assert own == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in ROWS if i}
    sizes = Counter()
    for r in sorted(pieces, key=lambda r: (r["sequence_id"], r["offset"])):
        assert r["offset"] == sizes[r["sequence_id"]]
        sizes[r["sequence_id"]] += r["length"]
    assert all(size & (size - 1) == 0 and size <= 1024 for size in sizes.values())


def test_encoder_agrees_on_odd_white_space_and_special_tokens():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    for text in ("a  b", " a b ", "a \nb", "it's 12 o'clock", "a <|endoftext|> b", " x y", "a\tb c"):
        assert encoder.encode(text).tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_new_words_of_a_text_are_encoded_together():
    encoder = packing.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer, given = encoder.tokenizer, []

    class Counted:
        def encode_batch_fast(self, texts, **options):
            given.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    encoder.tokenizer = Counted()
    for text in ("one two, three\nfour five two,", "five six two, \u00e9t\u00e9 one"):
        assert encoder.encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert given == ["one two, three\nfour five", "five six \u00e9t\u00e9 one"]


def test_later_passages_lose_their_lines(spark):
    passage = "\n".join(f"line {i} " + "word " * 8 for i in range(7))
    rows = [(2, "intro\n" + passage + "\nend"), (1, passage + "\nother"), (3, "short line\n" * 3), (4, None), (None, passage), (5, "")]
    found = line_dedup.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).select("row.doc_id", "text").collect()
    _same(found, [(2, "intro\nend"), (1, passage + "\nother"), (3, "short line\n" * 3), (4, None), (None, ""), (5, "")])


def _fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_within_four_bits(docs):
    prints = [_fingerprint(t) for _, t, *_ in ROWS]
    label = [i if i is not None else 1 << 62 for i, *_ in ROWS]
    for _ in ROWS:
        label = [min(label[b] for b, q in enumerate(prints) if (p ^ q).bit_count() <= 4) for p in prints]
    expected = [(i, f"{p:016x}", c if c < 1 << 62 else None) for (i, *_), p, c in zip(ROWS, prints, label)]
    for dense in (simhash.DENSE_KEY, 1):  # pair by pair, and by the values around each
        _same(simhash.near_duplicates(docs, dense_key=dense).collect(), expected)
    kept = simhash.without_near_duplicates(docs)
    assert kept.columns == docs.columns and kept.count() == len({c for _, _, c in expected})


def test_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7)]
    labels = {r["node"]: r["label"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert len({labels[i] for i in range(41)}) == 1 and len({labels[i] for i in range(100, 130)}) == 1 and len(set(labels.values())) == 2


def test_quality_measures_and_votes(docs):
    def repeated(words):
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        count = Counter(windows)
        return len({i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)})

    words = [WORD.findall(t or "") for _, t, *_ in ROWS]
    _same(quality.judged(docs).select("doc_id", "n_words", "n_repeat_words").collect(), [(r[0], len(w), repeated(w)) for r, w in zip(ROWS, words)])
    prior, rates = quality.estimate_accuracies([((1, 1, 1), 900), ((0, 0, 1), 100)])
    assert prior == pytest.approx(0.9, abs=0.02) and rates[0][0] > 0.95 > 0.2 > rates[0][1]


def test_benchmark_passages_are_found_whole(spark, docs):
    item = re.sub("[a-z]", lambda m: m[0].upper(), " ".join(WORD.findall(ROWS[0][1])[20:34]))
    items = [(7, item), (8, "nowhere to be seen " * 4), (None, None), (9, ""), (10, "One!")]
    found = decontamination.benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).select("row.doc_id", "found.*").collect()
    hit = {r["doc_id"]: (r["items"], r["n_hit"]) for r in found if r["n_hit"]}
    assert set(hit) == {0, 1, 2, 8} and hit[8] == ([10], 1) and hit[0][0] == [7]
    clean = decontamination.remove_contaminated(docs, spark.createDataFrame([], "item_id long, text string"))
    assert clean.columns == docs.columns and clean.count() == len(ROWS)


def test_hosts_are_split_and_rules_come_first(spark):
    assert url_filter.viterbi_words("freebets", {"free": 5, "bets": 5, "fre": 1}, 100.0) == ["free", "bets"]
    urls = ["http://A.example.net/en/1?x", "http://example.net/fr", "no address", None, "https://casinobonus.example.com/x", "http://www.river.org/fr/#a"]
    pages = spark.createDataFrame([(i, u, "<p>casino bonus river walk</p>") for i, u in enumerate(urls)], "page_id long, url string, html string")
    found = {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in url_filter.judge_urls(pages).collect()}
    assert found[0] == ("a.example.net", "/en/1", "example.net/en/", "allow") and found[1] == ("example.net", "/fr", "net/", "block")
    assert found[2] == found[3] == ("", "", None, "allow") and found[4][2:] == (None, "block") and found[5][2:] == ("org/fr/", "allow")


def test_archives_give_back_what_was_written(spark):
    tricky = "a\nb\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n" * 40
    rows = [(1, "u", tricky), (2, None, "é" * 1000), (3, "x\r\ny", None), (None, "u", "é" * 1000), (5, "u", "é" * 1000), (6, "u", "é")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = warc.read_records(spark, warc.write_archives(pages, chunk_chars=64)).collect()
    digest = lambda t: hashlib.sha1((t or "").encode()).hexdigest()
    same = {2: 5, None: 5}
    _same(
        [(r["page_id"], r["payload_bytes"], r["payload_digest"], r["record_type"], r["refers_to"], r["intact"]) for r in found],
        [(i, len((t or "").encode()), digest(t), "revisit" if i in same else "response", same.get(i), True) for i, _, t in rows],
    )


def test_languages_are_told_apart(spark):
    rng = random.Random(5)
    words = {"en": "the river and stone walk home with water", "de": "der fluss und stein geht nach hause wasser", "fr": "la rivière et pierre marche vers maison eau"}
    text = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(12))
    train = spark.createDataFrame([(text(lang), lang) for lang in words for _ in range(20)] + [(None, "en"), ("x", None)], "text string, lang string")
    model = language_id.fit_language_model(train)
    rows = [(text(lang), lang, 1) for lang in words for _ in range(5)] + [("hausen", "de", 1), ("", "und", 1), (None, "und", 1), ("12 !?", "und", 1)]
    found = language_id.identify_language(spark.createDataFrame(rows, "text string, expected string, score int"), model).collect()
    assert all(r["lang_pred"] == r["expected"] and 0 <= r["score"] <= 1 for r in found)


def test_personal_data_by_format_and_by_cue(spark):
    # made-up identifiers; "acct:" introduces cards often enough to be trusted for other numbers
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "4222222222222220", "6011000990139424", "3530111333300000"]
    rows = [(i, f"acct: {c} mail a{i}@b.example.org") for i, c in enumerate(cards)] + [(10, "é acct: 77-1234-X end"), (11, "year 2024"), (12, None), (13, "1" * 5000)]
    found = {r[0]: r[1] for r in personal_data.personal_data(spark.createDataFrame(rows, "doc_id long, text string")).select("doc_id", personal_data.span_list()).collect()}
    assert found[0] == "email:28:44,card:6:22"
    assert found[10] == "other:8:17" and found[11] == found[12] == found[13] == ""


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert repeated_text.remove_repeated_strings(none).count() == simhash.near_duplicates(none).count() == 0
    assert line_dedup.remove_repeated_passages(none).count() == quality.judged(none).count() == 0
    assert personal_data.personal_data(none).count() == 0
    assert language_id.identify_language(none, language_id.fit_language_model(none)).count() == 0
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(pages).count() == warc.read_records(spark, warc.write_archives(pages)).count() == 0
