"""Operators over documents: small hand-built tables against direct recomputation, odd rows included."""

from __future__ import annotations

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from cyclelens.llm import batches, licenses, mixture, packing, rules, simhash, tokens

DOCS = "doc_id long, text string, source string, score string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(1, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Invented texts: null, empty, blank, repeated, very long, and a column named like a result."""
    rng = random.Random(3)
    base = words(rng, 80)
    texts = [None, "", " \n\t ", "One", "one", base, base, base.upper(), base + " x", words(rng, 30_000), "Ä ß é 中文 🙂"]
    texts += [words(rng, rng.randint(1, 300)) for _ in range(60)]
    rows = [(i, t, "ab"[i % 2] if i % 7 else None, "kept") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[5], (None, base, "a", "kept"), (None, None, None, None)], DOCS)


def direct_fingerprint(text: str | None) -> int:
    found = (text or "").encode().lower().split()
    shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(odd_docs):
    rows = [r for r in simhash.near_duplicates(odd_docs).collect() if r.doc_id is not None]
    texts = {r.doc_id: r.text for r in odd_docs.collect() if r.doc_id is not None}
    prints = {i: direct_fingerprint(t) for i, t in texts.items()}
    assert len(rows) == len(texts) + 1
    component = {i: i for i in texts}
    for _ in texts:
        for a, b in itertools.combinations(texts, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                component[a] = component[b] = min(component[a], component[b])
    assert {(r.doc_id, r.fp % 2**64, r.component_id) for r in rows} == {(i, prints[i], component[i]) for i in texts}


def test_crowded_variants_are_linked_exactly(spark):
    rng = random.Random(1)
    centre = rng.getrandbits(63)
    prints = {centre ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for _ in range(400)}
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fp long"))
    found = {r.node: r.component for r in simhash.connected_components(links).collect()}
    expected = {p: p for p in prints}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(prints, 2):
            if (a ^ b).bit_count() <= 2 and expected[a] != expected[b]:
                expected[a] = expected[b] = min(expected[a], expected[b])
                changed = True
    assert {p: found.get(p, p) for p in prints} == expected


def test_shared_variants_are_not_collected_on_the_driver(spark, capsys):
    shared = simhash._shared_variants(spark.range(1000).select(F.xxhash64("id").alias("fp")).distinct())
    shared.collect()  # adaptive execution settles the joins while it runs
    shared.explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_one_document_of_each_group_stays(odd_docs):
    kept = simhash.first_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert ids.count(None) == 0 and ids.count(5) == 1 and not {6, 7} & set(ids)


def test_texts_that_share_an_id_each_stay(spark):
    rng = random.Random(8)
    one, two, three = (words(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (2, one), (None, three), (None, three), (None, one)]  # invented texts
    kept = simhash.first_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(kept) == 3 and {tuple(r) for r in kept} == {(1, one), (1, two), (None, three)}


def test_rule_measurements(odd_docs):
    extra = "a b c a b c a\n#x|\n\n#x|\n a  b"
    df = odd_docs.select("doc_id", "text").unionByName(odd_docs.sparkSession.createDataFrame([(900, extra)], "doc_id long, text string"))
    texts = {r.doc_id: r.text or "" for r in df.collect() if r.doc_id is not None}
    for r in rules.rule_verdicts(df).where("doc_id IS NOT NULL").collect():
        found = [w.decode() for w in texts[r.doc_id].encode().split()]
        windows = list(zip(found, found[1:], found[2:]))
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        lines = [x for x in texts[r.doc_id].split("\n") if x.encode().split()]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found),
            sum(map(len, found)),
            sum(texts[r.doc_id].count(c) for c in rules.SYMBOLS),
            len(lines) - len(set(lines)),
            len(covered),
        )
        assert r.base_failed == (len(found) < 50 or 100 * len(covered) > 50 * len(found))
        assert not (r.kept and r.base_failed)


def test_ablation_counts_failures(odd_docs):
    entries = rules.ledger(odd_docs)
    counts = {r.rule: (r.failing, r.only_this_rule) for r in rules.ablation(entries, 1).collect()}
    bits = [r.failed for r in entries.collect()]
    assert counts["too_few_words"] == (sum(b & 1 for b in bits), sum(b & 3 == 1 for b in bits))


def test_source_targets_share_the_excess(spark):
    sizes = [("a", 100), ("b", 1000), ("c", 1000), ("d", 10), (None, 400), ("e", 0)]
    found = mixture.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()
    order = sorted(sizes, key=lambda s: (s[0] is None, s[0] or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, (s, _) in enumerate(order)}
    capped, target = set(), {}
    while True:
        left = 1.5 * sum(n for _, n in sizes) - sum(2 * n for s, n in sizes if s in capped)
        total = sum(weight[s] for s, _ in sizes if s not in capped)
        target = {s: 2 * n if s in capped else left * weight[s] / total for s, n in sizes}
        above = {s for s, n in sizes if target[s] > 2 * n}
        if not above:
            break
        capped |= above
    assert {r.source: r.target for r in found} == pytest.approx(target)


def test_mix_meets_targets_and_limits(odd_docs):
    rows = mixture.taken_words(odd_docs, block_words=64).collect()
    assert len(rows) == odd_docs.count()
    assert all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for source in ("a", "b", None):
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 1
    assert sorted(map(str, rows)) == sorted(map(str, mixture.taken_words(odd_docs, block_words=64).collect()))


def test_schedule_is_even(spark):
    targets = spark.createDataFrame([("a", 50_000.0), ("b", 30_000.0), ("c", 20_000.0)], "source string, target double")
    slots = sorted(mixture.slot_schedule(targets, 100).collect())
    assert [s.slot for s in slots] == list(range(1000))
    for end in range(100, 1001, 100):
        share = Counter(s.source for s in slots[:end])
        assert abs(share["a"] - end * 0.5) <= 4 and abs(share["b"] - end * 0.3) <= 4
    assert [s.turn for s in slots if s.source == "b"] == list(range(sum(s.source == "b" for s in slots)))


def test_ids_equal_the_tokenizer(odd_docs):
    whole = Tokenizer.from_file(tokens.tokenizer_path())
    encode = tokens.text_encoder(tokens.tokenizer_path())
    texts = [r.text or "" for r in odd_docs.collect()] + ["Don't, STOP... <|endoftext|>x ΑΣ é \x85 a b 12,5 it's."]
    for text in texts:
        assert encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids


def test_ids_equal_the_tokenizer_on_any_characters():
    path = tokens.tokenizer_path()
    whole, encode = Tokenizer.from_file(path), tokens.text_encoder(path)
    rng = random.Random(11)
    letters = [chr(c) for c in [*range(1, 0x250), *range(0x300, 0x330), *range(0x370, 0x500), 0x1E97, 0x3000, 0xFB01, 0x1F600] if c != 0xAD]
    plain = list("aeinrstTHE  ..,'!-<|>09")
    texts = ["DENİZLİ, İ", "<|ENDOFTEXT|> <|endoftext|>x", "T̈ ẗ,", "ΟΔΟΣ. ΣΑΣ", "Don't 'S can'T'"]
    texts += ["".join(rng.choice(plain if rng.random() < 0.7 else letters) for _ in range(40)) for _ in range(5000)]
    for text, expected in zip(texts, whole.encode_batch(texts, add_special_tokens=False), strict=True):
        assert encode(text).tolist() == expected.ids, text


def test_packing_places_every_token(odd_docs):
    rows = packing.pack_documents(odd_docs, capacity=256).collect()
    encode = tokens.text_encoder(tokens.tokenizer_path())
    expected = Counter()
    for r in odd_docs.collect():
        for piece, ids in enumerate(tokens.document_ids(encode, r.text, 256)):
            expected[r.doc_id, piece, piece * 256, len(ids), zlib.crc32(ids.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == expected
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= packing.lower_bound(np.array([r.length for r in rows]), 256) + 2


def test_partitions_with_gaps_exchange_pieces(spark, monkeypatch):
    monkeypatch.setattr(packing, "PARTITION_PIECES", 300)
    rng = random.Random(5)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    packed = packing.pack_pieces(spark.createDataFrame([(n,) for n in lengths], "length long"), 100).collect()
    assert sorted(r.length for r in packed) == sorted(lengths)
    assert len({r.sequence_id for r in packed}) <= 1.02 * packing.lower_bound(np.array(lengths), 100)


def test_token_batches_round_trip(odd_docs):
    encode = tokens.text_encoder(tokens.tokenizer_path())
    found = Counter()
    for row in batches.token_batches(odd_docs, capacity=128).collect():
        assert len(row.input_ids) == len(row.position_ids) == 128 and row.cu_seqlens[-1] == row.n_tokens
        for doc, piece, start, end in zip(row.doc_ids, row.pieces, row.cu_seqlens, row.cu_seqlens[1:]):
            assert row.position_ids[start:end] == list(range(end - start))
            found[doc, piece, tuple(row.input_ids[start:end])] += 1
    assert found == Counter(
        (r.doc_id, k, tuple(ids.tolist()))
        for r in odd_docs.collect()
        for k, ids in enumerate(tokens.document_ids(encode, r.text, 128))
    )


def test_licence_statements(spark, odd_docs):
    texts = {  # invented statements
        1: ("Licensed under the Apache License, Version 2.0.", "apache-2.0", ""),
        2: ("CC-BY cc by-nc 4.0. All rights reserved", "cc-by,reserved", "cc-by,reserved"),
        3: ("under the GNU General Public License, version 3 or later", "gpl", "gpl"),
        4: ("SPDX-License-Identifier: MIT", "mit", ""),
        5: ("an apache helicopter and a mit student", "", ""),
    }
    df = spark.createDataFrame([(i, t) for i, (t, _, _) in texts.items()], "doc_id long, text string")
    for r in licenses.license_scan(df).collect():
        assert set(texts[r.doc_id][1].split(",")) <= set(r.labels.split(",")), r
        assert r.base_labels == texts[r.doc_id][2] and 0 <= r.score <= 1
    two = licenses.license_scan(df.where("doc_id = 2")).first()
    assert (two.n_words, two.n_base, two.first_word, two.last_word) == (10, 3, 0, 7)
    assert licenses.license_scan(odd_docs).count() == odd_docs.count()


def test_keywords_drop_no_licence_statement(monkeypatch):
    stated = {
        "Licensed under the GPL v3.": "gpl-3.0",
        "Licensed under GPL v2.0": "gpl-2.0",
        "released under the LGPL v2.1": "lgpl-2.1",
        "It may be redistributed under the GPL": "gpl",
        "relicensed under apache2": "apache-2.0",
        "the FreeBSD license": "bsd-2-clause",
    }
    assert {text: licenses.scan(text)[5] for text in stated} == stated
    names = "apache2|apache v1.1|mit|isc|freebsd|gplv2|gpl3|lgpl v3|lesser general public license 2.1|agpl3|cc by-nc-sa 4.0|mpl2|cddl"
    names += "|creative commons attribution sharealike|open data commons database license|public domain|server side public license"
    forms = ("SPDX-License-Identifier: {}", "redistributed under {}", "republished in the {}", "see the {} license", "{} licence")
    texts = [*stated, *(form.format(name) for name in names.split("|") for form in forms)]
    quick = [licenses.scan(text) for text in texts]
    monkeypatch.setattr(licenses, "SIGNATURES", {"": [rule for rules in licenses.SIGNATURES.values() for rule in rules]})
    monkeypatch.setattr(licenses, "STATEMENT_PARTS", ("",))
    assert quick == [licenses.scan(text) for text in texts]


def test_everyday_sentences_have_no_licence():
    sentences = (  # made-up sentences that name things which also name a licence
        "The library is available in Python",
        "The talk is available to MIT students",
        "The director took some artistic license with the plot",
        "It was published in the public interest and distributed under Apache helicopters",
        "Results were released under MIT supervision",
        "See the license plate of the BSD van",
        "a driver's license and a fishing licence",
        "published in PHP and PostgreSQL magazines",
    )
    assert {text: licenses.scan(text)[5] for text in sentences} == dict.fromkeys(sentences, "")
    stated = {
        "Licensed under MIT.": "mit",
        "released under the MIT license": "mit",
        "dedicated to the public domain": "public-domain",
        "under the terms of the Artistic License 2.0": "artistic-2.0",
        "distributed under the Artistic License": "artistic-2.0",
    }
    assert {text: licenses.scan(text)[5] for text in stated} == stated


def test_base_phrases_match_a_direct_search():
    rng = random.Random(8)
    words = "cc by CC-BY, general public license All rights reserved x é 1".split(" ")
    for _ in range(300):
        text = " ".join(rng.choice(words) for _ in range(rng.randrange(40)))
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())
        places = [i for phrase in licenses.BASE_PHRASES for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        assert licenses.scan(text)[:4] == (len(found), len(places), min(places, default=None), max(places, default=None))


def test_licences_are_known_by_their_own_wording():
    gnu = "under the terms of the GNU {}General Public License as published by the Free Software Foundation; either version {} of the "
    gnu += "License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted. "
    texts = {
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation '
        'files (the "Software"), to deal in the Software without restriction': "mit",
        bsd: "bsd",
        bsd + "Neither the name of the owner nor the names of its contributors may be used to endorse or promote products derived "
        "from this software": "bsd,bsd-3-clause",
        gnu.format("", 2): "gpl,gpl-2.0",
        gnu.format("", 3): "gpl,gpl-3.0",
        gnu.format("Affero ", 3): "agpl-3.0,gpl",
        gnu.format("Lesser ", "2.1"): "gpl,lgpl-2.1",
        "either version 2 of the License, or any later version": "gpl-2.0",
        "https://creativecommons.org/licenses/by-nc-sa/4.0/": "cc-by-nc-sa",
    }
    assert {text: licenses.scan(text)[5] for text in texts} == texts
    for _, _, keyword, wording in licenses.NOTICES:
        assert keyword in wording


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    for result in (
        simhash.near_duplicates(none),
        simhash.first_of_each_group(none),
        rules.rule_verdicts(none),
        mixture.taken_words(none),
        mixture.mixed_documents(none),
        packing.pack_documents(none),
        batches.token_batches(none),
        licenses.license_scan(none),
    ):
        assert result.count() == 0
