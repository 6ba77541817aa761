"""Each operator against a plain version of its rule, on small tables with odd rows. All texts are made up."""

import hashlib
import math
import textwrap
from collections import Counter
from pathlib import Path

import numpy as np
import pyspark
import pytest
import xxhash
from pyspark.sql import functions as F

from encore.functions import components
from encore.llm import (
    decontamination, language_model, licenses, line_dedup, mixing, ngram_trie, quality, search, sharding, simhash,
    token_files,
)

SCHEMA = "doc_id long, text string, source string, row string, size int, slice int, hits int"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve"
TEXTS = [
    (1, f"Before. {PASSAGE.title()}! After", "b"), (2, PASSAGE.rsplit(" ", 3)[0], "a"), (3, "", "a"), (4, None, None),
    (5, "É é tiny\tword\n\n  spaced  out ", "c"), (6, "long word " * 4000, "a"), (7, f"x {PASSAGE}", "b"), (7, f"x {PASSAGE}", "b"),
    (None, "no id at all", "a"), (9, "blue-green", "b"), (10, "only blue here", None),
]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows, and other columns named like those the operators add."""
    return spark.createDataFrame([(*row, "r", 1, 2, 3) for row in TEXTS], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(rows):
    return {r.doc_id: r for r in rows}


def test_decontamination(spark, docs, empty):
    benchmark = spark.createDataFrame(
        [(30, PASSAGE), (4, PASSAGE), (5, "Blue"), (6, None), (7, "--"), (None, "green")], "item_id long, text string")
    for part_words in (10 ** 6, 5):
        found = by_id(decontamination.benchmark_hits(docs, benchmark, part_words).collect())
        assert (found[1].n_words, found[1].hits, found[1].items) == (14, list(range(1, 13)), [4, 30])
        assert found[2].hits == [] and found[3].n_words == found[4].n_words == 0
        assert (found[9].hits, found[9].items) == ([0, 1], [5]) and found[10].hits == [1]
        assert decontamination.benchmark_hits(docs, benchmark, part_words).count() == len(TEXTS)
    clean = decontamination.remove_contaminated(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in clean.collect()) == [0, 2, 3, 4, 5, 6]
    cut = by_id(decontamination.remove_passages(docs, benchmark).collect())
    assert cut[1].text == "Before. ! After" and cut[9].text == "" and cut[5].text == TEXTS[4][1] and cut[4].text is None
    assert decontamination.benchmark_hits(empty, benchmark).count() == 0
    assert decontamination.remove_contaminated(docs, benchmark.limit(0)).count() == len(TEXTS)


def test_quality_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    good, links, sizes = rng.normal(size=7), rng.normal(size=(2, 2)), np.array([3, 4])
    found, pairs = quality.marginals(good, links, sizes)
    want, want_pairs = np.zeros(7), np.zeros((2, 2))
    for start, size in ((0, 3), (3, 4)):
        paths = [[n >> i & 1 for i in range(size)] for n in range(2 ** size)]
        weights = np.array([math.exp(sum(good[start + i] * y for i, y in enumerate(p)) + sum(links[a, b] for a, b in zip(p, p[1:])))
                            for p in paths])
        for path, weight in zip(paths, weights / weights.sum()):
            want[start:start + size] += weight * np.array(path)
            for a, b in zip(path, path[1:]):
                want_pairs[a, b] += weight
    assert np.allclose(found, want) and np.allclose(pairs, want_pairs)


def test_quality_on_held_out_labels(spark, docs, sf001):
    scored = quality.run_quality_classifier(spark, sf001)
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    held_out = scored.filter("held_out").join(labels, "doc_id")
    assert held_out.filter("predicted = quality").count() >= 0.95 * held_out.count()
    field = quality.fit([b"A fine line.\nAnother one.", b"!!! ###\n$$$ %%%"] * 5, [1, 0] * 5)
    scores = [r[0] for r in docs.select(quality.quality_score(docs, field)).collect()]
    assert all(0 <= s <= 1 for s in scores) and len(scores) == len(TEXTS)
    assert list(quality.fit([], []).scores([b"", b"x"])) == [0.5, 0.5]


def test_sharding(spark, docs, empty):
    rows = sharding.records(docs, 64)
    first = sharding.even_map(spark, 64, 3)
    sizes = spark.createDataFrame([(i, 10 + i % 7 * 5 + 400 * (i == 3), 1) for i in range(64)], "virtual_slot long, bytes long, rows long")
    second = sharding.rebalance(first, sizes, 3)
    moved = first.join(second.withColumnRenamed("shard", "to"), "virtual_slot")
    assert moved.count() == 64 and moved.filter("shard != to").count() < 24
    loads = [r[0] for r in second.join(sizes, "virtual_slot").groupBy("shard").agg(F.sum("bytes")).select("sum(bytes)").collect()]
    assert max(loads) - min(loads) <= 40
    assert {r.shard for r in sharding.rebalance(second, sizes, 2).collect()} == {0, 1}
    placed = sharding.place(rows, second).collect()
    for shard in {r.shard for r in placed}:
        slots = sorted(r.slot for r in placed if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert len(placed) == len(TEXTS) and by_id(placed)[5].size == len(TEXTS[4][1].encode()) + 1
    assert sharding.place(sharding.records(empty, 64), first).count() == 0


def test_search_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_CANDIDATES", 7)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 2)
    rng = np.random.default_rng(2)
    vectors = {i: [int(x) for x in rng.integers(-2, 3, 4)] for i in range(40)} | {40: [0, 0, 0, 0], 41: [1]}
    rows = [*vectors.items(), (3, vectors[3]), (50, None), (51, [1, None]), (None, [9, 9, 9, 9])]
    got = search.top_k(spark.createDataFrame(rows, "vec_id long, vector array<long>"), F.col("vec_id") % 5 == 0, 3).collect()
    want = [(q, rank, i, -s) for q in vectors if q % 5 == 0 for rank, (s, i) in enumerate(
        sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:3], 1)]
    assert sorted(map(tuple, got)) == want


def test_token_files_round_trip(spark, docs, empty):
    from tokenizers import Tokenizer
    import os
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = token_files.token_digests(docs).orderBy("start").collect()
    start = 0
    for row, (_, text, _) in zip(rows, sorted(TEXTS, key=lambda r: (r[0] is not None, r[0] or 0))):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), token_files.zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert len(rows) == len(TEXTS) and token_files.token_digests(empty).count() == 0
    words = token_files.WordTokenizer(plain.to_str())
    for text in ("a<|endoftext|> b", "<|endoftext|>", "one.\nTwo's $$$ x\n\ny", "1st,  2nd; né.\n", " a\n b\t. c_d?! ", "中文 word…"):
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids
    signs = np.array(["a", "Bé", "'s", " ", " ", "  ", "\n", "\t", ".", "$", "7", "\u0301", "中", "\0", "\x0b", "\u3000", "\xa0", "½"])
    for text in map("".join, (np.random.default_rng(i).choice(signs, 1 + i % 9) for i in range(5000))):
        assert words.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    rng = np.random.default_rng(3)
    for size in (1, 2, 1023, 1024, 5000):
        for top in (1, 2 ** 16, 2 ** 32):
            ids = rng.integers(0, top, size, dtype=np.uint64).astype(np.uint32)
            assert (token_files.unpack(*token_files.pack(ids)) == ids).all()


def test_line_dedup(spark, empty):
    rows = [(i, f"own {i}\n  Shared line \n\nclose {i % 9}" + "\nnearly" * (i < 9), f"s{i}") for i in range(30)] + [(99, None, None)]
    got = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, site string"), "site").collect())
    assert got[3].text == "own 3\n\nclose 3\nnearly" and (got[3].n_lines, got[3].n_removed) == (5, 1)
    assert got[99].text is None and len(got) == 31
    assert line_dedup.remove_boilerplate(empty, "source").count() == 0


def test_boilerplate_equals_plain_counts(spark):
    """Random lines, one of them in every document, with missing sites."""
    rng = np.random.default_rng(8)
    rows = [(i, "\n".join(["everywhere", *(f" line {int(k)} " for k in rng.geometric(0.03, 8)), ""]), None if i % 7 == 0 else f"s{i % 23}") for i in range(600)]
    sites = {}
    for _, text, site in rows:
        for line in text.split("\n"):
            sites.setdefault(line.strip(), set()).add(site)
    gone = {line for line, found in sites.items() if line and len(found - {None}) >= 10}
    got = by_id(line_dedup.remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, site string"), "site").collect())
    assert 5 < len(gone) < len(sites) - 5
    assert {i: r.text for i, r in got.items()} == {i: "\n".join(x for x in text.split("\n") if x.strip() not in gone) for i, text, _ in rows}


def test_passages_mostly_in_one_source(spark, tmp_path):
    """Twenty documents share each passage, 12 to 16 of them in one source; a copied document is in three sources."""
    rows = [(100 * p + i, f"own {p} {i}\nshared passage {p}", "large" if i < 12 + p else f"s{i}") for p in range(5) for i in range(20)]
    rows += [(900 + i, "a copied document", f"s{i}") for i in range(3)]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents.parquet"))
    got = by_id(line_dedup.run_line_dedup(spark, str(tmp_path)).collect())
    assert {i: r.text for i, r in got.items()} == {i: text.split("\n")[0] for i, text, _ in rows}


def test_licenses(spark, docs):
    mit = "Copyright (c) 2020 Somebody\n\n" + licenses.TEXTS["MIT"].upper().replace(",", " , ")
    rows = [(1, mit), (2, "Text.\nReleased under the MIT Licence!\nMore."), (3, "MIT is a school"), (4, None), (5, "")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "MIT", True, 0), (2, "MIT", False, 1)]
    assert licenses.find_licenses(docs, licenses.known_texts(spark)).count() == 0


def test_licence_files(spark):
    """Each licence as a file of its own: with and without title, and with lines broken elsewhere. The holder is made up."""
    titles = {key: (licenses.TITLES.get(key) or licenses.NAMES[key])[0] for key in licenses.TEXTS}
    rows, want = [], {}
    for key, text in licenses.TEXTS.items():
        terms = text.split("END OF TERMS")[0].split("Exhibit A - Source")[0]
        wrapped = ["\n\n".join(part if "Copyright (C)" in part else textwrap.fill(part, width, break_on_hyphens=False)
                               for part in terms.split("\n\n")) for width in (50, 63, 71, 400)]
        for body in (text, terms, *wrapped):
            for head in ("", "Copyright (c) 2020 Somebody\n\n", f"{titles[key]}\n\nCopyright Somebody\nAll rights reserved.\n\n"):
                want[len(rows)] = key
                rows.append((len(rows), head + body))
    pyspark_licenses = Path(pyspark.__file__).parent / "licenses"
    for name, key in (("d3.min.js", "ISC"), ("jquery", "MIT"), ("join", "BSD-3-Clause"), ("cloudpickle", "BSD-3-Clause")):
        want[len(rows)] = key
        rows.append((len(rows), (pyspark_licenses / f"LICENSE-{name}.txt").read_text()))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark))
    assert {r.doc_id: r.license for r in found.filter("whole_text").collect()} == want


def test_long_holder_names(spark):
    """The clause that protects a holder's name, whatever its length. The holder is made up."""
    text = licenses.TEXTS["BSD-3-Clause"]
    start = text.lower().index("neither the name of") + len("neither the name of")
    end = text.lower().index("nor the names of")
    rows = [(n, f"{text[:start]} {'Example Institute of Long Names and ' * n}Others {text[end:]}") for n in (0, 1, 30)]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark))
    assert {(r.doc_id, r.license) for r in found.filter("whole_text").collect()} == {(n, "BSD-3-Clause") for n in (0, 1, 30)}


def test_licence_headers(spark):
    apache = """# Licensed under the Apache License, Version 2.0 (the "License");
# you may not use this file except in compliance with the License.
# You may obtain a copy of the License at
#
#     http://www.apache.org/licenses/LICENSE-2.0
import os"""
    gpl = """/* A program.
 *
 * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version.
 *
 * More. */"""
    rows = [(1, apache), (2, gpl), (3, apache.split("\n")[0] + "\nimport os")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), licenses.known_texts(spark)).collect()
    assert sorted(map(tuple, found)) == [(1, "Apache-2.0", False, 1), (2, "GPL-3.0", False, 0), (3, "Apache-2.0", False, 1)]


def test_language_model(spark, docs):
    train = [t for i, t, _ in TEXTS if i != 10]
    counts = Counter(w for t in train for w in [*(t or "").encode().lower().split(), b"\n"])
    total, distinct = sum(counts.values()), len(counts)
    got = language_model.score_texts(docs, F.coalesce(F.col("doc_id") != 10, F.lit(True))).collect()
    for (doc_id, text, _), row in zip(sorted(TEXTS, key=lambda r: r[0] or 0), sorted(got, key=lambda r: r.doc_id or 0)):
        words = [*(text or "").encode().lower().split(), b"\n"]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words), sum(w in counts for w in words), total)
        assert row.base_score == pytest.approx(base) and row.score < 0


def test_model_keeps_its_order_in_parts(spark, tmp_path):
    """However many n-grams a part may hold, scores are those of one trie of all n-grams."""
    rng = np.random.default_rng(6)
    texts = [" ".join("".join(rng.choice(list("abcde"), rng.integers(1, 7))) for _ in range(200)) for _ in range(20)]
    counts = language_model.corpus_counts(spark.createDataFrame([(t,) for t in texts], "text string")).cache()
    grams = counts.filter("gram IS NOT NULL").toPandas()
    keys, times = grams["gram"].to_numpy().astype(np.uint64), grams["n"].to_numpy().astype(float)
    ngram_trie.save(ngram_trie.build_levels(keys, times, language_model.ORDER), str(tmp_path / "trie"))
    asked = np.unique(np.concatenate([keys, keys ^ np.uint64(3), keys ^ np.uint64(1 << 24), rng.integers(0, 2 ** 48, 99).astype(np.uint64)]))
    want = ngram_trie.Trie(str(tmp_path / "trie"), language_model.ORDER).log10(asked)
    for part_grams in (10 ** 6, 100):
        model = language_model.train(counts, language_model.ORDER, part_grams)
        assert model.order == language_model.ORDER and np.abs(model(asked) - want).mean() < 0.01  # one byte a value


def test_trie_of_a_part_is_exact(tmp_path, monkeypatch):
    """With values kept in full, a part's trie gives its n-grams exactly what the trie of all n-grams gives."""
    monkeypatch.setattr(ngram_trie, "_quantised", lambda logs, counted: (np.arange(len(logs)), logs))
    rng = np.random.default_rng(7)
    keys, times = np.unique(language_model.byte_grams([["".join(rng.choice(list("abcd"), 5)).encode() for _ in range(900)]], 6)[0], return_counts=True)
    times = times.astype(float)
    pairs, place = np.unique(keys & np.uint64(65535), return_inverse=True)
    asked = np.unique(np.concatenate([keys, keys ^ np.uint64(3), keys ^ np.uint64(1 << 24), keys ^ np.uint64(1 << 40)]))
    ngram_trie.save(ngram_trie.build_levels(keys, times, 6), str(tmp_path / "all"))
    want = ngram_trie.Trie(str(tmp_path / "all"), 6).log10(asked)
    for part in np.unique(language_model._part(keys, 5)):
        own, mine = language_model._part(keys, 5) == part, language_model._part(asked, 5) == part
        ngram_trie.save(ngram_trie.build_levels(keys[own], times[own], 6, (pairs, np.bincount(place, times))), str(tmp_path / f"{part}"))
        assert np.allclose(ngram_trie.Trie(str(tmp_path / f"{part}"), 6).log10(asked[mine]), want[mine], atol=1e-9)


def test_trie_probabilities_add_up(tmp_path):
    grams, _ = language_model.byte_grams([b"the cat sat on the mat".split(), [], b"the dog".split()], 4)
    levels = ngram_trie.build_levels(*[x.astype(t) for x, t in zip(np.unique(grams, return_counts=True), (np.uint64, float))], 4)
    ngram_trie.save(levels, str(tmp_path / "trie"))
    trie = ngram_trie.Trie(str(tmp_path / "trie"), 4)
    for context in (b"the", b"\n\n\n", b"qqq", b"qth"):
        every = np.arange(256, dtype=np.uint64) | np.uint64(int.from_bytes(context) << 8)
        assert (10 ** trie.log10(every)).sum() == pytest.approx(1, abs=0.01)
    values = np.sort(np.random.default_rng(4).integers(0, 10 ** 5, 3000))
    assert (ngram_trie.RisingNumbers.of(values)[np.arange(3000)] == values).all()


def test_fingerprints(docs):
    def slow(text):
        words = (text or "").encode().lower().split()
        shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        return value - (1 << 64) * (value >> 63)

    got = simhash.fingerprints(docs).collect()
    assert Counter(r.fingerprint for r in got) == Counter(slow(t) for _, t, _ in TEXTS)


def test_near_links_connect_what_is_within_two_bits(spark):
    rng = np.random.default_rng(5)
    base = [int(x) for x in rng.integers(-2 ** 63, 2 ** 63 - 1, 60)] + [0, -1, -2 ** 63]
    values = set(base)
    for value in base:  # chains of steps of one to three bits
        for _ in range(4):
            for bit in rng.choice(64, rng.integers(1, 4), replace=False):
                value ^= (1 << int(bit)) if bit < 63 else -(1 << 63)
            values.add(value)
    points = spark.createDataFrame([(v,) for v in values], "fingerprint long").withColumn("point", simhash._grid_point(F.col("fingerprint")))
    links = simhash.near_links(points)
    assert all(((r.a ^ r.b) & (2 ** 64 - 1)).bit_count() <= 2 for r in links.collect())
    got = {r.node: r.component for r in components.connected_components(links).collect()}
    component = {v: v for v in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            least = min(component[b] for b in values if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2)
            changed |= least < component[a]
            component[a] = min(least, component[a])
    assert {v: got.get(v, v) for v in values} == component


def test_one_document_of_each_group_stays(docs, empty):
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 2, 3, 5, 6, 7, 9, 10]
    assert simhash.drop_near_duplicates(empty).count() == 0


def test_mixing(spark, docs, empty):
    rows = [(i, "w " * (i % 13 + 1), s) for i, s in enumerate(["a"] * 30 + ["b"] * 900 + ["c"] * 900 + [None] * 500)]
    mixed = mixing.schedule(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    sources = mixed.groupBy("source_size", "target").agg(F.sum(F.col("size") * F.col("copies")).alias("taken")).collect()
    total = sum(r.source_size for r in sources)
    assert sum(r.target for r in sources) == pytest.approx(total) and len(sources) == 4
    assert all(abs(r.taken - r.target) <= 26 and r.target <= 3 * r.source_size for r in sources)
    assert mixed.filter("copies > 3").count() == 0
    once, again = (sorted(mixing.schedule(d).collect(), key=str) for d in (docs, docs.repartition(5)))
    assert len(once) == len(TEXTS) and once == again
    mix = mixing.mix(docs)
    assert mix.columns == docs.columns and mix.count() >= 1
    assert mixing.schedule(empty).count() == 0 and mixing.mix(empty).count() == 0


def test_item_digest(spark, sf001):
    rows = decontamination.run_benchmark_decontamination(spark, sf001)
    assert rows.filter(~F.col("contaminated")).first().items_sha256 == hashlib.sha256(b"").hexdigest()
    assert rows.filter("contaminated").count() > 0
