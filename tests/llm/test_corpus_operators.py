"""The text corpus operators against plain versions, on small rows made up here: odd texts, copies, nulls and ties."""

import collections
import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from fareline.llm import chat, html_text, katz, licenses, minhash, mixing, pieces, quality, simhash, substrings
from fareline.llm.components import connected_components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    """Random texts over few words, so that runs repeat, with copies, odd spaces, an enormous word, nulls and empty texts."""
    r = random.Random(11)
    texts = [" ".join(r.choices(["a", "b", "Cé", "d.", "e"], k=r.randint(0, 70))) for _ in range(120)]
    texts += texts[:20] + ["", None, " \t\n", "x" * 30_000, "one two three\x0bfour\n\none two", "a b " * 4000]
    return [(i, t, r.choice(["en", None]), r.choice(["s1", "s2", None])) for i, t in enumerate(texts)] + [(None, "a b Cé d. e a b Cé", "en", "s1")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The rows with further columns whose names clash with those that operators make."""
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    return frame.withColumns({"id": F.lit("x"), "row": F.lit(1), "size": F.lit(None).cast("int"), "fingerprint": F.lit(0)}).repartition(5)


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.where("false")


def words(text):
    return WORD.findall(text or "")


def test_quality_measures_match_plain_counts(docs, rows, nothing):
    found = {r.doc_id: r for r in quality.assess(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept").collect()}
    for i, text, *_ in rows:
        w = words(text)
        windows = [tuple(w[k : k + 5]) for k in range(len(w) - 4)]
        counts = collections.Counter(windows)
        covered = {k + j for k, x in enumerate(windows) if counts[x] > 1 for j in range(5)}
        lines = [line for line in (text or "").split("\n") if words(line)]
        failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
        expected = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered), failed)
        assert tuple(found[i])[1:7] == expected, i
        assert not (failed and found[i].kept)
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(nothing).count() == 0


def test_quality_drops_symbol_soup_and_keeps_prose(spark):
    r = random.Random(2)
    names = ["".join(r.choices("abcdefghij", k=6)) for _ in range(2000)]
    prose = [" ".join(r.choice(["the", "of", "and", *r.choices(names, k=4)]) for _ in range(200)) + "." for _ in range(60)]
    soup = [" ".join(w + "***" for w in r.choices(names, k=200)) for _ in range(6)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(prose + soup)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(60))


def test_quality_judges_short_texts_too(spark):
    r = random.Random(5)
    names = ["".join(r.choices("abcdefghij", k=6)) for _ in range(2000)]

    def prose(n):
        return " ".join(["the", *r.sample(names, 2), "of", *r.sample(names, 2), "and", *r.sample(names, 2)][i % 9] for i in range(n)) + "."

    # Made-up symbol soup.
    soup = [" ".join(w + "$$$" for w in r.sample(names, n)) for n in (30, 60)]
    texts = [prose(200) for _ in range(30)] + [prose(n) for n in (15, 30, 60)] + soup
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == set(range(33))


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_bit_sliced_comparison_finds_all_near_pairs(radius):
    r = random.Random(radius)
    groups = []
    for size in (2, 64, 65, 300):
        base, group = r.getrandbits(64), set()
        while len(group) < size:
            group.add(base ^ sum(1 << b for b in r.sample(range(64), r.randint(0, 4))))
        groups.append(np.array(sorted(group), np.uint64).view(np.int64))
    a, b = simhash.near_links(groups, radius)
    expected = {frozenset((x, y)) for g in groups for x, y in combinations(g.tolist(), 2) if ((x ^ y) & (2**64 - 1)).bit_count() <= radius}
    assert {frozenset(p) for p in zip(a.tolist(), b.tolist(), strict=True)} == expected
    assert len(a) == len(expected)


def test_near_duplicate_groups_match_all_pairs(docs, rows, nothing):
    prints = [(i, simhash.text_fingerprint(t, 3)) for i, t, *_ in rows]
    root = list(range(len(prints)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(prints)), 2):
        if (prints[i][1] ^ prints[j][1]).bit_count() <= 2:
            root[find(i)] = find(j)
    groups = collections.defaultdict(list)
    for k, (i, _) in enumerate(prints):
        groups[find(k)].append(i)
    expected = {i: min((x for x in g if x is not None), default=None) for g in groups.values() for i in g}
    found = simhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component_id for r in found} == expected and len(found) == len(rows)
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)
    assert simhash.near_duplicates(nothing).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.root for r in found} == {i: 0 for i in range(61)} | {i: 100 for i in range(100, 160)}
    assert len(found) == 61 + 60


def test_fingerprint_likeness_estimates_shared_shingles():
    r = random.Random(4)
    for share in (0.0, 0.3, 0.7):
        errors = []
        for _ in range(40):
            a = [str(r.random()) for _ in range(400)]
            b = a[: int(400 * share)] + [str(r.random()) for _ in range(400 - int(400 * share))]
            x, y = ({tuple(t[i : i + 5]) for i in range(396)} for t in (a, b))
            errors.append(minhash._likeness(minhash.text_fingerprint(" ".join(a)), minhash.text_fingerprint(" ".join(b))) - len(x & y) / len(x | y))
        assert abs(np.mean(errors)) < 0.03 and max(map(abs, errors)) < 0.17
    assert minhash.text_fingerprint(None) == "" and minhash._likeness("", "") == 1.0
    assert minhash._likeness("", minhash.text_fingerprint("a")) == 0.0


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_removed_words_match_a_scan_of_all_windows(docs, rows, nothing, monkeypatch, crowd):
    monkeypatch.setattr(substrings, "GROUP_STRETCHES", crowd)
    seen, expected = set(), {}
    for i, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        w, gone = words(text), set()
        for k in range(len(w) - 7):
            if tuple(w[k : k + 8]) in seen:
                gone.update(range(k, k + 8))
            seen.add(tuple(w[k : k + 8]))
        expected[i] = (len(w), len(gone), [x for k, x in enumerate(w) if k not in gone])
    found = substrings.remove_repeats(docs, window=8).collect()
    assert {r.row.doc_id: (r.n_words, r.n_removed, words(r.row.text)) for r in found} == expected
    assert substrings.remove_repeats(docs).select("row.*").columns == docs.columns
    assert substrings.remove_repeats(nothing).count() == 0


def test_rows_that_occur_twice_keep_their_text(spark):
    whole, start = " ".join(f"w{i}" for i in range(60)), " ".join(f"w{i}" for i in range(30))
    rows = [(1, whole), (1, whole), (2, f"{start} x y"), (2, f"{start} x y"), (3, f"{start} x z")]
    for parts in (1, 5):
        docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(parts)
        found = substrings.remove_repeats(docs).select("row.*", "n_removed").collect()
        assert sorted(map(tuple, found)) == [(1, whole, 0), (1, whole, 0), (2, "x y", 30), (2, "x y", 30), (3, "z", 31)]


def test_main_text_of_pages():
    page = """<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><a href=/>Home</a></nav>
    <div class="ad">Buy this</div><article><h1>Fish &amp; chips</h1><p>First  <b>par</b>t.<p>Second&nbsp;part.
    <section id="comments"><p>I liked it</section></article><footer>&copy; me</footer>"""
    assert html_text.main_text(page) == "Fish & chips First part. Second part."
    loose = "<div><a>a</a><a>b</a></div><p>" + "Long text without an article. " * 5 + "<p>" + "More of it. " * 9 + "<ul><li><a>x</a><li><a>y</a></ul>"
    assert html_text.main_text(loose).startswith("Long text") and html_text.main_text(loose).endswith("More of it.")
    body = "<p>" + "The body of this page stands in a plain division. " * 4
    teaser = f"<article><p>Read this too</article><div class=text>{body}{body}</div>"
    assert html_text.main_text(teaser).count("plain division") == 8
    named = f'<article>{body}<p class="share-price">Up 3 %<p class="search-results">Found it<div class="share-bar">Tweet</div><ul><li><a>One</a><li><a>Two</a><li><a>Three</a></ul><ul><li>See <a>this</a></ul></article>'
    assert html_text.main_text(named).endswith("division. Up 3 % Found it See this")
    assert html_text.main_text(None) == html_text.main_text("") == html_text.main_text("<p>") == ""


def test_conversations_survive_formatting(spark):
    # Made-up turns that imitate the template's own marks.
    r, template = random.Random(3), chat.Template()
    parts = ["\\", "<s>", "</s>", "[INST]", "[/INST]", "<", "s>", "[", "<<SYS>>", "[ROLE]", "[TEXT]", "x", "\n"]
    turns = [(c, t, r.choice(["user", "assistant", "system", "tool", None]), "".join(r.choices(parts, k=r.randint(0, 8))) or None) for c in range(60) for t in range(r.randint(1, 6))]
    found = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    for row in found:
        said = [(role or "", text or "") for c, _, role, text in turns if c == row.conv_id]
        assert template.parse("".join(s.text for s in row.segments)) == said
        assert [template.unescape(s.text) for s in row.segments if s.loss] == [t for role, t in said if role == "assistant"]
    assert chat.follows_order(["system", "user", "assistant"]) and not chat.follows_order(["user", "user", "assistant"])


def test_licence_rules_need_their_sentences_in_order(spark):
    s = licenses.SENTENCES
    bsd = [s["bsd-grant"], s["bsd-source"], s["bsd-binary"]]
    texts = {
        1: ". ".join(x.upper() for x in bsd) + ".",
        2: ".\n\n".join([*bsd, s["bsd-no-endorsement"]]),
        3: ". ".join(reversed(bsd)),
        4: "Some prose.\nReleased under the MIT License.\nAll rights reserved.",
        5: None,
        6: "",
    }
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()}
    assert found == {1: ["BSD-2-Clause"], 2: ["BSD-3-Clause"], 3: [], 4: ["MIT notice", "All rights reserved"], 5: [], 6: []}


def test_original_licence_notices_are_found(spark):
    apache = """Copyright 2020 Somebody

   Licensed under the Apache License, Version 2.0 (the "License");
   you may not use this file except in compliance with the License.
   You may obtain a copy of the License at

       http://www.apache.org/licenses/LICENSE-2.0

   Unless required by applicable law or agreed to in writing, software"""
    gnu = """    This program is free software{mark} you can redistribute it and/or modify
    it under the terms of the GNU {kind}General Public License as published by
    the Free Software Foundation{then} either version {version} of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,"""
    mpl = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    isc = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
    texts = {
        apache: ["Apache-2.0 header"],
        apache.replace("\n", "\n# "): ["Apache-2.0 header"],
        apache.replace("\n", "\n * "): ["Apache-2.0 header"],
        gnu.format(mark=":", kind="", then=",", version=3): ["GPL-3.0-or-later"],
        gnu.format(mark=";", kind="", then=";", version=2): ["GPL-2.0-or-later"],
        gnu.format(mark=";", kind="Lesser ", then=";", version=2.1): ["LGPL-2.1-or-later"],
        gnu.format(mark=":", kind="Affero ", then=",", version=3): ["AGPL-3.0-or-later"],
        "                    GNU GENERAL PUBLIC LICENSE\n                       Version 3, 29 June 2007\n\n Copyright": ["GPL-3.0 text"],
        mpl: ["MPL-2.0"],
        isc: ["ISC"],
        "This work is licensed under a Creative Commons\nAttribution 4.0 International License.": ["CC-BY-4.0"],
        "The text is licensed under CC BY-SA 4.0.": ["CC-BY-SA-4.0"],
        "Nobody had released under the MIT License. Some rights reserved, not all rights reserved yet.": [],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.licenses for r in licenses.find_licenses(docs).collect()}
    assert found == dict(enumerate(texts.values()))


def test_mixture_meets_its_targets(spark, nothing):
    r = random.Random(8)
    sources = ["a"] * 600 + ["b"] * 90 + ["c"] * 200 + [None] * 110
    docs = spark.createDataFrame([(i, s, r.choice([0, 5, 20, 60])) for i, s in enumerate(sources)], "doc_id long, source string, n int")
    found = mixing.mix(docs, F.col("n")).select("row.*", "size", "source_size", "target", "places").collect()
    assert len(found) == len(sources)
    total = sum(x.n for x in found)
    targets = {x.source: x.target for x in found}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [x for x in found if x.source == source]
        assert target <= 2 * own[0].source_size + 1e-6 and sum(x.n for x in own) == own[0].source_size
        assert abs(sum(len(x.places) * x.n for x in own) - target) <= 60
    assert max(len(x.places) for x in found) <= 2
    again = mixing.mix(docs.repartition(7), F.col("n")).select("row.*", "places").collect()
    assert {x.doc_id: x.places for x in again} == {x.doc_id: x.places for x in found}
    assert mixing.mix(nothing, F.length("text")).count() == 0


def test_pieces_restore_texts_and_are_most_probable(docs, rows, nothing):
    scores = {"▁": -3.0, "▁a": -2.0, "a": -4.0, "b": -3.5, "▁b": -3.6, "▁b▁": -9.0, "C": -6.0, "d": -5.0, ".": -2.5, "d.": -7.5, "x": -5.0, "xx": -9.0, "xxx": -14.0}
    vocabulary = pieces.Vocabulary({p: (i + 256, s) for i, (p, s) in enumerate(scores.items())}, tuple(range(256)))
    odd = {1001: "a▁b \uffff ▁", 1002: "xb" * 500_000, 1003: " " * 1000 + "a" + "\n" * 1000, 1004: "only once"}
    texts = {i: t or "" for i, t, *_ in rows} | odd
    every = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(odd.items()), "doc_id long, text string"))
    encoded = pieces.encode(every, vocabulary).withColumn("restored", pieces.decode(F.col("pieces"), vocabulary)).collect()
    assert {r.doc_id: r.restored for r in encoded} == texts
    found = {r.doc_id: r.pieces for r in encoded}
    by_id = {i: s for i, s in vocabulary.pieces.values()}
    assert found.keys() == texts.keys()
    for i, ids in found.items():
        best = 0.0
        for unit in pieces.units(texts[i]) if texts[i] else []:
            reach = [0.0]
            for end in range(1, len(unit) + 1):
                ways = [reach[end - n] + scores[unit[end - n : end]] for n in (1, 2, 3) if n <= end and unit[end - n : end] in scores]
                reach.append(max(ways, default=-math.inf) if unit[end - 1] in scores else max([*ways, reach[end - 1]]))
            best += reach[-1]
        assert sum(by_id.get(p, 0.0) for p in ids) == pytest.approx(best)
    assert pieces.encode(nothing, vocabulary).count() == 0


def test_text_scores_are_probabilities(spark, monkeypatch):
    r = random.Random(6)
    names = [f"w{i}" for i in range(40)]
    texts = [" ".join(r.choices(names, weights=[1 / (i + 1) for i in range(40)], k=r.randint(0, 30))) for _ in range(150)]
    # One-word texts over all known words, one unknown word and the empty text: what can follow a start.
    probes = [*names, "never-seen"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(1000 + i, w) for i, w in enumerate(probes)] + [(2000, None), (2001, "")]
    rows += [(3000 + i, f"{w} {x}") for i, (w, x) in enumerate((w, x) for w in ("w0", "never-seen") for x in probes)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    results = []
    for chars in (10**9, 500):
        monkeypatch.setattr(katz, "BUCKET_CHARS", chars)
        results.append({x.doc_id: x for x in katz.score_texts(docs, F.col("doc_id") < 150).collect()})
    whole, cut = results
    assert all(whole[i].score == pytest.approx(cut[i].score, rel=1e-9) for i in whole)
    assert whole[2000].score == whole[2001].score and whole[2000].n_tokens == 1
    counts = collections.Counter(w for t in texts for w in [*t.split(), ""])
    n, v = sum(counts.values()), len(counts)
    for i, text in rows:
        base = sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in [*(text or "").split(), ""])
        assert whole[i].base_score == pytest.approx(base) and whole[i].train_tokens == n
    # A text's probability never exceeds that of any beginning of it followed by anything.
    assert sum(10 ** whole[1000 + i].score for i in range(len(probes))) + 10 ** whole[2000].score < 1


def test_word_probabilities_sum_to_one():
    seen = katz.Discounts((0, 30, 12, 7, 4, 3, 2))
    counts = np.array([1] * 30 + [2] * 12 + [3] * 7 + [4] * 4 + [5] * 3 + [6, 6, 50])
    model = katz.Words(int(counts.sum()), len(counts), seen)
    assert model.probability(counts).sum() + model.probability(np.zeros(1, int))[0] == pytest.approx(1)


def test_continuations_of_every_word_sum_to_one(spark):
    r = random.Random(12)
    names = [f"w{i}" for i in range(12)]
    # After "often" only frequent pairs are seen, so nothing is discounted there.
    texts = ["often w0", "often w1"] * 9 + [" ".join(r.choices(names, k=r.randint(1, 9))) for _ in range(40)]
    vocabulary = [*names, "often", "never-seen"]
    # P(h w) / P(u w) = P(w | h) / P(w) * P(h | start) / P(u | start), u unknown: after it, words go by themselves.
    probes = [f"{h} {w}" for h in vocabulary for w in vocabulary] + vocabulary
    docs = spark.createDataFrame(list(enumerate([*texts, *probes])), "doc_id long, text string")
    found = {x.doc_id: 10**x.score for x in katz.score_texts(docs, F.col("doc_id") < len(texts)).collect()}
    chance = {text: found[len(texts) + i] for i, text in enumerate(probes)}
    counts = collections.Counter(w for t in texts for w in [*t.split(), ""])
    seen = katz.Discounts(tuple(sum(c == n for c in counts.values()) if n else 0 for n in range(katz.DISCOUNTED + 2)))
    alone = dict(zip([*vocabulary, ""], katz.Words(sum(counts.values()), len(counts), seen).probability(np.array([counts[w] for w in [*vocabulary, ""]])), strict=True))
    starts = {u: chance[u] for u in vocabulary}
    for h in [*names, "often"]:
        # The end is a continuation too: P(h) = P(h | start) * P(end | h).
        ratios = {w: chance[f"{h} {w}"] / chance[f"never-seen {w}"] * alone[w] for w in vocabulary}
        ratios[""] = starts[h] / starts["never-seen"] * alone[""]
        # All are too large by P(h | start) / P(u | start), which the unknown word after the start gives away.
        start = chance_after_start(texts, h, counts, seen)
        assert sum(ratios.values()) == pytest.approx(start), h


def chance_after_start(texts, word, counts, seen):
    """P(word | start) / P(unknown | start), from plain counts of first words."""
    first = collections.Counter(t.split()[0] for t in texts)
    pairs = collections.Counter(p for t in texts for p in zip(["", *t.split()], [*t.split(), ""]))
    factors = katz.Discounts(tuple(sum(c == n for c in pairs.values()) if n else 0 for n in range(katz.DISCOUNTED + 2)))
    words = katz.Words(sum(counts.values()), len(counts), seen)
    covered = words.probability(np.array([counts[w] for w in first])).sum()
    kept = {w: float(factors.of(np.array([n]))[0]) for w, n in first.items()}
    freed = len(texts) - sum(kept.values())
    among, weight = katz.after_words(np.array([len(texts)]), np.array([freed]), np.array([covered]))

    def after_start(w):
        return kept[w] / among[0] if w in first else weight[0] * words.probability(np.array([counts[w]]))[0]

    return after_start(word) / after_start("never-seen")
