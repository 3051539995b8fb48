"""Corpus operators against brute force, exact round trips and held-out labels.

All texts, addresses, numbers and insults here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from shoplake.llm import (decontamination, derivatives, licenses, near_duplicates, packing, personal_data,
                          quality, token_files, tokens, toxicity)

WORDS = [a + b for a in "ka lo mi nu re so ti va".split() for b in "ran bel dor fin gus hal".split()]
ODD = [(1, None), (2, ""), (3, " \n\t "), (4, "x" * 20_000), (5, "one"), (6, "one"), (None, "no id"),
       (7, "é \u00a0\n  two  spaces\r\n<|endoftext|> 你好")]


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


def frame(spark, rows):
    """Documents with an extra column whose name the operators use inside."""
    return spark.createDataFrame([(i, t, "extra") for i, t in rows], "doc_id long, text string, id string")


@pytest.fixture(scope="module")
def tokenizer():
    t = Tokenizer.from_file(tokens.tokenizer_path())
    return lambda text: np.array(t.encode(text or "", add_special_tokens=False).ids + [2], "<u4")


def test_word_cache_gives_the_tokenizers_ids(tokenizer):
    texts = [t for _, t in ODD] + [prose(1), "a\u2003 b\x1c \n c", "it's  3 dots...\n\n\n end \t", "\n\n", "tab\t\tx"]
    rng, signs = random.Random(6), [*"  \n\n\t\r\xa0\u2003\x1c\0ab1é你!,.'\"", "'s", "word", "<|endoftext|>"]
    texts += ["".join(rng.choices(signs, k=rng.randint(0, 12))) for _ in range(5000)]
    encoder = tokens.WordCachedEncoder(tokens.tokenizer_path(), max_words=500)
    for at in range(0, len(texts), 100):
        ids, sizes = encoder.encode(pa.array(texts[at:at + 100]))
        want = [tokenizer(t) for t in texts[at:at + 100]]
        assert sizes.tolist() == list(map(len, want)) and ids.tolist() == np.concatenate(want).tolist()


def test_packing_is_gapless_and_best_fit(spark, tokenizer):
    rows = ODD + [(i, prose(i, 40 * i)) for i in range(10, 40)]
    got = packing.pack_documents(frame(spark, rows)).toPandas()
    text = dict(rows)
    for r in got[got["doc_id"].notna()].itertuples():
        ids = tokenizer(text[r.doc_id])[r.start:r.start + r.length]
        assert len(ids) == r.length and zlib.crc32(ids.tobytes()) == r.ids_crc32
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == (s["length"].cumsum() - s["length"]).tolist() and s["length"].sum() <= 1024
    assert got["length"].sum() == sum(len(tokenizer(t)) for _, t in rows)

    room = []  # best-fit decreasing, one piece at a time
    for n in sorted(got["length"], reverse=True):
        fits = [i for i, r in enumerate(room) if r >= n]
        at = min(fits, key=room.__getitem__) if fits else room.append(1024) or len(room) - 1
        room[at] -= n
    assert got["sequence_id"].nunique() == len(room)


def test_token_files_of_a_stored_corpus(spark, tokenizer, workdir):
    rows = ODD + [(i, prose(i)) for i in range(10, 30)]
    frame(spark, rows).write.parquet(f"{workdir}/documents.parquet")
    start, want = 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0])):
        ids = tokenizer(t)
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.token_file_digests(spark, workdir).collect()
    assert sorted(map(tuple, got), key=lambda r: r[1]) == want


def test_packing_nothing(spark):
    assert packing.pack_documents(frame(spark, [])).count() == 0


def test_sequences_hold_the_tokens_of_their_pieces(spark, tokenizer):
    pieces = packing.token_pieces(frame(spark, [(1, prose(1)), (2, "short")]))
    rows = packing.assemble(packing.pack(pieces)).collect()
    assert [bytes(r["ids"]) for r in rows] == [tokenizer(prose(1)).tobytes() + tokenizer("short").tobytes()]


@pytest.mark.parametrize("ids", [[], [5], [7] * 9, list(range(70_000)) + [1, 1, 2]])
def test_token_block_round_trip(ids):
    ids = np.array(ids, "<u4")
    assert token_files.decode_block(len(ids), *token_files.encode_block(ids)).tolist() == ids.tolist()


def test_token_blocks_hold_all_documents_in_order(spark, tokenizer):
    rows = ODD + [(i, prose(i)) for i in range(10, 30)]
    blocks = token_files.stored(token_files.token_blocks(frame(spark, rows), block_tokens=500), "test-blocks")
    got = token_files.read_token_blocks(blocks).join(token_files.token_index(blocks), ["part", "block"]).collect()
    got.sort(key=lambda r: r["before"] + r["in_block"])
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0]))
    assert [(r["doc_id"], bytes(r["ids"])) for r in got] == [(i, tokenizer(t).tobytes()) for i, t in want]


def test_near_duplicates_equal_brute_force(spark):
    rng, rows = random.Random(3), list(ODD)
    passage = prose(99, 60)
    for family in range(6):  # copies with more and more edits, some only linked through others
        words = prose(family, 150).split()
        for _ in range(12):
            words = [rng.choice(WORDS) if rng.random() < 0.02 else w for w in words]
            rows.append((len(rows) + 10, " ".join(words)))
    rows += [(1000 + i, prose(1000 + i, 100) + " " + passage) for i in range(40)]
    rows += [(2000 + i, rows[20][1].upper()) for i in range(30)]
    sets = {}
    for i, t in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    component = {i: i for i in sets}
    known = [i for i in sets if i is not None]
    changed = True
    while changed:
        changed = False
        for a in known:
            for b in known:
                if component[a] < component[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    component[b], changed = component[a], True
    got = near_duplicates.duplicate_components(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {
        i: (len(s), component[i]) for i, s in sets.items()}


def test_decontamination_finds_edited_copies(spark):
    items = spark.createDataFrame([(i, prose(500 + i, 30)) for i in range(5)] + [(7, None), (8, "two words")],
                                  "item_id long, text string")
    edited = prose(501, 30).split()
    edited[7], edited[19] = "other", "words"
    rows = ODD + [(20, prose(1) + " " + prose(500, 30) + " " + prose(2)), (21, prose(3) + " " + " ".join(edited)), (22, prose(4))]
    found = decontamination.leaks(frame(spark, rows), items).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {(20, 0), (21, 1)}
    kept = decontamination.without_leaks(frame(spark, rows), items)
    assert kept.columns == ["doc_id", "text", "id"] and kept.count() == len(rows) - 2


def test_decontamination_finds_what_alignment_with_every_text_finds(spark):
    rng, items = random.Random(5), [(i, prose(600 + i, 30)) for i in range(20)]
    rows, want, index = [], set(), decontamination.ItemIndex(items)
    for i, text in items:
        for share in (0.1, 0.2, 0.3):
            for new in ("new", "new", "{} new"):  # words replaced, or others put between them
                words = text.split()
                for k in rng.sample(range(30), int(share * 30)):
                    words[k] = new.format(words[k])
                rows.append((len(rows), " ".join([prose(rng.random(), 50), *words, prose(rng.random(), 50)])))
                read = index.read(rows[-1][1])
                want |= {(rows[-1][0], n) for n, query in enumerate(index.words)
                         if decontamination.align(query, read)[0] >= 0.5 * len(query)}
    found = decontamination.leaks(frame(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == want and len(want) >= len(rows)


def test_quality_statistics_and_verdicts(spark):
    rng = random.Random(1)
    good = [(i, f"{prose(i, 150)}.\n{prose(5000 + i, 50)}.") for i in range(100, 300)]
    bad = [(i, " ".join(w + rng.choice(["###", "%%%"]) for w in prose(i, 150).split())) for i in range(300, 330)]
    loop = prose(1, 30) + " " + "same words again and again " * 20
    rows = ODD + good + bad + [(400, loop), (401, loop)]
    labels = spark.createDataFrame([(i, 1) for i, _ in good[::2]] + [(i, 0) for i, _ in bad[::2]] + [(None, None)],
                                   "doc_id long, quality int")
    got = {r["doc_id"]: r["quality_verdict"] for r in quality.judged(frame(spark, rows), labels).collect()}
    for i, t in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        counts = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if counts[w] > 1 for j in range(5)}
        assert (got[i]["n_words"], got[i]["word_chars"], got[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
    assert sum(not got[i]["kept"] for i, _ in good) <= 2 and not any(got[i]["kept"] for i, _ in bad)
    assert got[400]["base_failed"] and not got[2]["kept"]


def test_the_forest_grows_on_every_good_document(spark):
    x = np.random.default_rng(1).lognormal(size=(12_001, quality.RATIOS))
    forest = quality.IsolationForest.fit(spark.createDataFrame([(r,) for r in x.tolist()], "x array<double>"), trees=2)
    assert forest.usual == quality.expected_path(len(x))
    for column, cuts, paths in forest.trees:
        n = np.bincount(np.searchsorted(cuts, x[:, column], side="right"), minlength=len(paths))
        splits = paths - quality.expected_path(n)  # whole numbers only if the tree counted the same rows
        assert np.allclose(splits, splits.round()) and splits.round().min() >= 1 and splits.round().max() == 8
    assert forest.score(np.vstack([np.median(x, axis=0), x.max(axis=0) * 50])).argmax() == 1


def test_license_places_and_notices(spark):
    text = "GNU  General-Public\nLicense, not gnu general public licensee. Apache license\nLicensed, under: CC BY-NC 4.0!"
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, ODD + [(20, text)])).collect()}
    r = got[20]
    assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (18, 3, 0, 13, "apache,cc-by,gpl")
    assert r["labels"] == "apache,cc-by,cc-by-nc-4.0,gpl" and r["score"] == 1.0
    assert (got[1]["n_words"], got[1]["first_word"], got[1]["labels"], got[1]["score"]) == (0, None, "", 0.0)


def test_license_places_equal_brute_force(spark):
    rng = random.Random(8)
    words = [*"GNU gnu General public LICENSE License apache cc CC by BY mit é kelvin\u212a mİt licenseé x 1".split(), "", "\0"]
    rows = ODD + [(100 + i, "".join(rng.choice(words) + rng.choice([" ", "  ", "-", "\n", ".\t", "_"]) for _ in range(rng.randint(1, 60))))
                  for i in range(2000)]
    got = {r["doc_id"]: r for r in licenses.scan_licenses(frame(spark, rows)).collect()}
    for i, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(found))
                  if found[k:k + len(phrase.split())] == phrase.split()]
        want = (len(found), len(places), min(places)[0] if places else None, max(places)[0] if places else None,
                ",".join(sorted({x for _, x in places})))
        assert tuple(got[i][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels")) == want, text


def test_notices_are_found_across_lines_but_not_scattered(spark):
    wrapped = {
        "mit-text": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and",
        "bsd-text": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted",
        "mpl-2.0": "# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy",
    }
    rows = [(i, f"{prose(i)}\n{text}\n{prose(i + 50)}") for i, text in enumerate(wrapped.values())]
    rows += [(10 + i, " ".join(f"{w} {prose(k, 5)}" for k, w in enumerate(notice.split())))
             for i, notice in enumerate(licenses.NOTICES)]
    got = {r["doc_id"]: r["notice_labels"] for r in licenses.similar_notices(frame(spark, rows)).collect()}
    assert got == {i: [label] for i, label in enumerate(wrapped)}


def test_personal_data_formats(spark):
    text = "😀 a@b.c_d@e.f 1.2.3.4.5 0001.2.3.255 9.9.9.256 x 4111 1111 1111 1111 x 4111111111111112 +1 (415) 555-0132 +123"
    spans = [("email", "a@b.c"), ("email", "_d@e.f"), ("ip", "1.2.3.4"), ("ip", "0001.2.3.255"),
             ("card", "4111 1111 1111 1111"), ("phone", "+1 (415) 555-0132")]
    want = ",".join(f"{kind}:{text.index(x)}:{text.index(x) + len(x)}" for kind, x in spans)
    got = {r["doc_id"]: r for r in personal_data.find_personal_data(frame(spark, ODD + [(20, text)])).collect()}
    r = got[20]
    assert (r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]) == (2, 2, 1, 1)
    assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest() and set(want.split(",")) <= set(r["spans"].split(","))
    assert got[1]["spans"] == "" and len(got) == len(ODD) + 1


def test_keys_of_any_length_are_proposed(spark):
    # Made-up keys: one as long as the signature of a web token, one whose first digit comes late.
    keys = [("aB3_" * 86)[:342], "k" * 300 + "7", "a1" * 8]
    text = f"x {keys[0]}.{keys[1]} {keys[2]}; {'n' * 400} a1b2"
    found = frame(spark, [(1, text)]).selectExpr(f"transform({personal_data.spans(personal_data.PROPOSALS['key'])}, s -> s.span)")
    assert found.first()[0] == keys


def test_a_rare_kind_of_personal_data_gets_a_threshold(spark):
    rng, rows = random.Random(2), []
    for i in range(4000):
        kind, size = int(i % 100 == 0), rng.randint(10, 40)
        rows.append((i, 0, ["number", "key"][kind], kind, int(size > 25), size, *[0.0] * 8))
    columns = ["doc_id", "start", "kind", "kind_number", "confirmed", *personal_data.FEATURES]
    chosen = personal_data.choose(spark.createDataFrame(rows, columns), max_rows=100).groupBy("kind").count().collect()
    assert {r["kind"] for r in chosen} == {"number", "key"}


def test_toxicity_on_held_out_labels(spark):
    sample = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{sample}/labels.parquet").select("doc_id", "toxic")
    rows = toxicity.toxicity_scores(spark, sample).join(labels, "doc_id").filter("held_out").collect()
    right = Counter((r["toxic"], r["predicted"]) for r in rows)
    assert right[1, 1] >= 0.85 * (right[1, 0] + right[1, 1]) and right[0, 1] <= 0.02 * (right[0, 0] + right[0, 1])


def test_derived_web_records_round_trip(spark):
    page = ("<html><head><title>A &amp; B</title><script>var t='<p>no</p>'</script></head><body><!-- x > y -->"
            "<p>One <b>two</b></p><a href='/next'>three</a></body></html>")
    pages = spark.createDataFrame([(1, "http://a.example/", page), (2, None, None)], "page_id long, url string, html string")
    got = {(r["page_id"], r["record_type"]): r for r in derivatives.derived_records(pages).collect()}
    headers, text = derivatives.parse_record(bytes(got[1, "conversion"]["record"]))
    assert text.decode() == "One two\nthree" and headers["WARC-Block-Digest"] == derivatives.digest(text)
    assert headers["WARC-Date"] == "1970-01-01T00:00:00Z"
    assert got[1, "conversion"]["refers_to"] == got[1, "metadata"]["refers_to"] == headers["WARC-Refers-To"]
    fields = derivatives.parse_record(bytes(got[1, "metadata"]["record"]))[1].decode().split("\r\n")
    assert "title: A & B" in fields and "outlink: /next" in fields
    assert f"source-payload-digest: {derivatives.digest(page.encode())}" in fields
    assert len(got) == 4 and got[2, "conversion"]["content_length"] == 0
