"""The operators on documents, against brute force on small made-up texts."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.conftest import as_tuples
from transitlab.llm import (
    decontamination,
    licenses,
    mixing,
    near_duplicates,
    personal_data,
    quality_rules,
    sharding,
    toxicity,
)
from transitlab.session import new_run_dir

WORDS = [a + b + c for a in "bdfgk" for b in "aeiou" for c in ("ln", "rt", "st", "mm")]


def words(seed, n):
    rng = random.Random(seed)
    return [rng.choice(WORDS) + str(rng.randrange(9)) for _ in range(n)]


def odd_texts():
    return [None, "", " \n\t ", "One", "Ünïcödé 😀 words", " ".join(words(1, 30_000)), "same text here", "same text here"]


# near-duplicates


def test_block_groups_equal_all_pairs():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**64, 700, dtype=np.uint64)
    near = base[:200] ^ (np.uint64(1) << rng.integers(0, 64, 200).astype(np.uint64))
    far = near[:80] ^ np.uint64(0b111 << 20)
    values = np.unique(np.concatenate([base, near, far, [np.uint64(0), np.uint64(7), np.uint64(15)]]))
    for radius in (0, 1, 3, 5):
        close = np.bitwise_count(values[:, None] ^ values[None, :]) <= radius
        expected = np.arange(len(values))
        for _ in values:
            new = np.array([expected[c].min() for c in close])
            if (new == expected).all():
                break
            expected = new
        assert (near_duplicates.block_roots(values, radius) == expected).all()


def test_masks_leave_no_pair_apart():
    rng = random.Random(5)
    for bits in (0, 10, 16, 20, 30):
        masks = near_duplicates.block_masks(3, bits)
        assert all(m.bit_count() == bits for m in masks)
        for _ in range(300):
            changed = sum(1 << b for b in rng.sample(range(64), 3))
            assert any(m & changed == 0 for m in masks)


def test_near_duplicates_of_odd_rows(make, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE_ROWS", 16)  # so that blocks are cut into tiles
    long = words(2, 400)
    variants = [" ".join([*long[:i], "changed", *long[i + 1 :]]) for i in range(0, 400, 10)]
    texts = odd_texts() + variants + [" ".join(words(i, 60)) for i in range(10, 60)]
    rows = [(i + 1, t) for i, t in enumerate(texts)] + [(None, "same text here"), (9, texts[8])]
    docs = make(rows)
    found = as_tuples(near_duplicates.near_duplicates(docs))
    prints = [(i, near_duplicates.simhash(t)) for i, t in rows]
    component = {p: min(i for i, q in prints if q == p and i is not None) for _, p in prints}
    for _ in component:
        component = {p: min(c for q, c in component.items() if (p ^ q).bit_count() <= 3) for p in component}
    expected = Counter((i, p - (p >> 63 << 64), component[p]) for i, p in prints)
    assert Counter(found) == expected
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, *component.values()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


# sharding


def test_shards_hold_every_row_in_a_gapless_order(spark, make):
    rows = [(i, f"text {i}") for i in range(500)] + [(None, None), (None, "a"), (3, "text 3"), (3, "text 3")]
    docs = make(rows)
    out = sharding.write_shards(docs, new_run_dir(spark, "test"), 7, seed=1)
    got = out.collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for shard in range(7):
        slots = [r.slot for r in got if r.shard == shard]
        assert sorted(slots) == list(range(len(slots))) and 40 < len(slots) < 110
    again = sharding.write_shards(docs.repartition(5), new_run_dir(spark, "test"), 7, seed=1).collect()
    assert {(r.doc_id, r.text, r.shard, r.slot) for r in got} == {(r.doc_id, r.text, r.shard, r.slot) for r in again}
    assert sharding.write_shards(docs.limit(0), new_run_dir(spark, "test"), 7).count() == 0


def test_large_shards_are_cut_into_buckets(spark, make):
    docs = make([(i, "x" * 20_000) for i in range(300)])
    got = sharding.write_shards(docs, new_run_dir(spark, "test"), 2, bucket_mb=1).collect()
    for shard in (0, 1):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))


def test_one_key_and_copies_of_one_row_fill_several_buckets(spark, make):
    path = new_run_dir(spark, "test")
    rows = [(1, "x" * 20_000)] * 300 + [(1, f"{i}" * 5000) for i in range(300)] + [(i, "short") for i in range(2, 40)]
    got = sharding.write_shards(make(rows).repartition(4), path, 2, bucket_mb=1).collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter(rows)
    for shard in (0, 1):
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    buckets = spark.read.parquet(path).selectExpr("shard", "bucket", "length(text) AS n").groupBy("shard", "bucket").sum("n").collect()
    assert len(buckets) > 8 and max(r["sum(n)"] for r in buckets) < 2.5 * 2**20


def test_texts_stay_where_they_were_written(make, spark):
    out = sharding.write_shards(make([(i, "text") for i in range(50)]), new_run_dir(spark, "test"), 3)
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan


def test_one_more_shard_takes_rows_only_into_itself():
    hashes = np.random.default_rng(0).integers(0, 2**64, 20_000, dtype=np.uint64)
    before, after = sharding.consistent_shard(hashes, 40), sharding.consistent_shard(hashes, 41)
    assert set(after[before != after]) == {40}
    assert np.bincount(before, minlength=40).min() > 400


# mixing


def test_schedule_deviates_by_less_than_a_block():
    for blocks in ([50, 30, 10], [900, *[10] * 10], [1], [1] * 5000, [9999, 1], [7, 11, 13, 4, 1, 1]):
        total = sum(blocks)
        source = np.repeat(np.arange(len(blocks)), blocks)
        slots = mixing.fair_slots(blocks)
        assert sorted(slots) == list(range(total))
        for i, n in enumerate(blocks):
            own, k = slots[source == i], np.arange(n)
            # block k runs between its release and its deadline, which keeps the source within one block
            assert (own >= k * total // n).all() and (own < -(-(k + 1) * total // n)).all()


def test_small_weights_and_many_sources(make):
    rows = [(i, "word " * 20, "large") for i in range(20_000)] + [(-1, "word " * 20, "small"), (-2, "word " * 20, "small")]
    got = mixing.mix_sources(make(rows), {"large": 0.9999, "small": 0.0001}, block_bytes=2000).collect()
    assert Counter(r.source for r in got) == {"large": 20_000, "small": 2} and {round(r.share, 6) for r in got} == {0.9999, 0.0001}
    many = mixing.mix_sources(make([(i, "word", f"source {i % 5000}") for i in range(10_000)])).collect()
    assert sorted(r.doc_id for r in many) == list(range(10_000)) and len({r.slot for r in many}) == 5000
    assert mixing.mix_sources(make(rows), {"large": 1, "small": 1}, most_slots=50).agg({"slot": "max"}).first()[0] <= 52


def test_mixture_keeps_every_document_and_the_weights(make):
    rows = [(i, "word " * 20, "large" if i % 3 else "small") for i in range(3000)] + [(None, None, None), (5, "word", "small")]
    docs = make(rows)
    mixed = mixing.mix_sources(docs, {"large": 1, "small": 1, None: 0.01, "absent": 5}, block_bytes=500).collect()
    assert {(r.doc_id, r.text, r.source) for r in mixed} == set(rows) and len(mixed) < 5000
    assert [r.slot for r in mixed] == sorted(r.slot for r in mixed)
    half = [r for r in mixed if r.slot < mixed[-1].slot / 2]
    assert abs(sum(r.source == "large" for r in half) / len(half) - 0.5) < 0.05
    assert mixing.mix_sources(docs.limit(0)).count() == 0
    with pytest.raises(ValueError, match="no weight"):
        mixing.mix_sources(docs, {"large": 1})


def test_few_documents_are_not_repeated_without_end(make):
    docs = make([(i, "word " * 20, "large") for i in range(2000)] + [(-1, "word", "tiny")])
    options = {"weights": {"large": 1, "tiny": 1}, "block_bytes": 500}
    mixed = mixing.mix_sources(docs, **options).collect()
    tiny = next(r for r in mixed if r.doc_id == -1)
    assert tiny.target_share == 0.5 and tiny.share == 16 * 20 / (16 * 20 + 2000 * 116)
    uses = Counter(r.doc_id for r in mixed)
    assert uses.pop(-1) == 16 and set(uses.values()) == {1} and len(uses) == 2000
    assert Counter(r.doc_id for r in mixing.mix_sources(docs, **options, most_epochs=1).collect())[-1] == 1


# decontamination


def test_benchmark_items_are_found(spark, make):
    items = {1: words(100, 40), 2: words(101, 60), 3: words(102, 3), 4: words(103, 25)}
    benchmark = spark.createDataFrame([*[(i, " ".join(w)) for i, w in items.items()], (5, None), (6, "")], "item_id bigint, text string")
    edited = [*items[2][:-3], "other", "words", "here"]
    texts = {
        10: [*words(7, 300), *items[1], *words(8, 50)],
        11: [*words(9, 50), *edited],
        12: [*words(12, 50), *items[1][:20]],
        13: words(13, 200),
        14: items[3] * 9,
        15: [w.upper() + "," for w in items[4]],
    }
    rows = [(i, " ".join(t)) for i, t in texts.items()] + [(None, " ".join(items[1]))] + [(i, t) for i, t in enumerate(odd_texts())]
    docs = make(rows)
    found = decontamination.find_benchmark_passages(docs, benchmark)
    got = {(r.id, r.item): r for r in found.collect()}
    assert set(got) == {(10, 1), (11, 2), (14, 3), (15, 4), (None, 1)}
    assert (got[10, 1].start, got[10, 1].words, got[10, 1].similarity) == (300, 40, 1.0) and got[11, 2].similarity < 1
    split = decontamination.find_benchmark_passages(docs, benchmark, items_at_once=2)
    assert {(r.id, r.item) for r in split.collect()} == set(got)
    kept = decontamination.drop_contaminated(docs, benchmark)
    assert {r.doc_id for r in kept.collect()} == {i for i, _ in rows} - {10, 11, 14, 15}
    assert decontamination.find_benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_moving_windows_equal_windows_counted_anew():
    rng = np.random.default_rng(5)
    for kinds, n, span in ((3, 60, 7), (40, 200, 30), (2, 25, 25), (500, 90, 1)):
        hashes, item = rng.integers(0, kinds, n).astype(np.uint64), rng.integers(0, kinds, span).astype(np.uint64)
        expected = [(Counter(hashes[i : i + span].tolist()) & Counter(item.tolist())).total() for i in range(n - span + 1)]
        assert decontamination.shared_weights(hashes, span, *np.unique(item, return_counts=True)).tolist() == expected


def test_passages_equal_brute_force():
    rng = random.Random(4)
    base = words(50, 30)
    # many similar items, and texts that repeat them with changes
    items = [(i, " ".join(w if rng.random() > 0.02 else "other" for w in base)) for i in range(40)]
    index = decontamination.BenchmarkIndex(items, 5, 64, 0.8)
    text = " ".join(w if rng.random() > 0.02 else "new" for w in [*words(51, 40), *base * 6, *words(52, 20)])
    own = decontamination.shingles(decontamination.word_hashes(text), 5)
    expected = {}
    for i, item in items:
        want = Counter(decontamination.shingles(decontamination.word_hashes(item), 5).tolist())
        shared = [(Counter(own[a : a + 26].tolist()) & want).total() for a in range(len(own) - 25)]
        if max(shared) / (52 - max(shared)) >= 0.8:
            expected[i] = (shared.index(max(shared)), max(shared) / (52 - max(shared)))
    assert {item: (start, weight) for item, start, _, _, weight in index.find(text)} == expected and len(expected) > 5


def test_short_and_unspaced_items_are_found(spark, make):
    # questions and texts are made up
    long = "请问下面哪一个城市是这个国家的首都并且位于大河的北岸附近"
    benchmark = spark.createDataFrame([(1, "Which bird sings?"), (2, long), (3, "首都是哪里"), (4, "山高")], "item_id bigint, text string")
    docs = make([(1, "ask: which bird SINGS. which bird sings"), (2, "今天老师问" + long[:-1] + "旁我们都不知道"), (3, "他问首都是哪里呢"), (4, "which bird flies 山很高")])
    found = decontamination.find_benchmark_passages(docs, benchmark).collect()
    assert {(r.id, r.item, r.start, r.words) for r in found if r.id != 2} == {(1, 1, 1, 3), (3, 3, 2, 5)}
    assert {r.item for r in found if r.id == 2} == {2}


# quality


def test_measures_equal_brute_force(make):
    texts = odd_texts() + ["a b c a b c a b", "x # y $$\n\nline\nline\n \n x # y", "a a a a a a", "one two three one two three"]
    rows = quality_rules.measure(make([(i, t) for i, t in enumerate(texts)])).select("doc_id", "_measures.*").collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        own = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(own[i : i + 3]) for i in range(len(own) - 2)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars) == (len(own), sum(map(len, own)))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.n_symbols == len(re.findall(r"[#*$%&|<>]", text))


def test_binomial_tail_is_exact():
    from math import comb

    for x, n in [(0, 10), (2, 50), (5, 400), (0, 1)]:
        expected = sum(comb(n, k) * 0.02**k * 0.98 ** (n - k) for k in range(x + 1))
        assert quality_rules.binomial_tail(x, n, 0.02) == pytest.approx(expected, rel=1e-9)


def test_a_few_hundred_labels_justify_cutoffs(spark, make):
    rows, labels = [], []
    for k, lang in enumerate(("en", "de", "fr", "es")):
        for i in range(250):
            bad = i >= 220
            rows.append((1000 * k + i, " ".join(w + "$$$" * bad for w in words(1000 * k + i, 60)), None, lang))
            labels.append((1000 * k + i, int(not bad)))
    verdicts = quality_rules.quality_verdicts(make(rows), spark.createDataFrame(labels, "doc_id bigint, quality int"))
    assert {r.id: int(r.kept) for r in verdicts.collect()} == dict(labels)


def test_many_languages_without_labels(spark, make):
    # made-up languages; only one has labelled good documents
    good = [(i, " ".join(words(i, 60)), None, "en") for i in range(400)]
    bad = [(5000 + i, " ".join(w + "$$$" for w in words(i, 60)), None, f"lang{i}") for i in range(1500)] + [(9000, " ".join(["x$$$"] + [w + "$$$" for w in words(1, 60)]), None, "en")]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(5000 + i, 0) for i in range(100)], "doc_id bigint, quality int")
    verdicts = {r.id: r.kept for r in quality_rules.quality_verdicts(make(good + bad), labels).collect()}
    assert all(verdicts[i] for i, *_ in good) and all(verdicts[5000 + i] for i in range(1500)) and not verdicts[9000]


def test_cutoffs_spare_good_documents(spark, make):
    good = [(i, " ".join(words(i, 60)), None, "en") for i in range(1500)]
    bad = [(5000 + i, " ".join(w + "$$$" for w in words(i, 60)), None, "en") for i in range(50)]
    rows = good + bad + [(6000 + i, t, None, None) for i, t in enumerate(odd_texts())]
    labels = spark.createDataFrame([(i, 1) for i, *_ in good] + [(i, 0) for i, *_ in bad] + [(1, None)], "doc_id bigint, quality int")
    docs = make(rows)
    verdicts = {r.id: r.kept for r in quality_rules.quality_verdicts(docs, labels, most_rejected=0.04).collect()}
    assert all(verdicts[i] for i, *_ in good) and not any(verdicts[i] for i, *_ in bad)
    assert len(verdicts) == len(rows) and verdicts[6005] and not verdicts[6000]
    few = quality_rules.quality_verdicts(docs, labels.limit(100), most_rejected=0.04)
    assert all(r.kept for r in few.where("id BETWEEN 5000 AND 5049").collect())  # too few labels to justify a cutoff
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0


# licences


def test_licenses(make):
    texts = {
        0: "Licensed under the Apache License, Version 2.0.",
        1: "the GNU Lesser General Public License and the MIT License; mit-license",
        2: "SPDX-License-Identifier: BSD-3-Clause",
        3: "Licensed under CC BY-NC 4.0.",
        4: "submit licenses to the general assembly",
        5: "All rights reserved. Proprietary and confidential.",
        6: "All rights reserved",
    }
    rows = [*texts.items(), *((10 + i, t) for i, t in enumerate(odd_texts()))]
    got = {r.doc_id: r.license_scan for r in licenses.scan_licenses(make(rows)).collect()}
    assert [got[i].labels for i in texts] == [["apache"], ["gpl", "lgpl", "mit"], ["bsd"], ["cc-by-nc"], [], ["proprietary"], []]
    assert [(p.start, p.label) for p in got[1].places] == [(3, "gpl"), (8, "mit"), (10, "mit")]
    assert got[10].n_words == 0 and got[14].n_words == 3 and got[15].n_words == 30_000 and got[13].score == 0
    assert len(licenses.rules()) > 200


def test_usual_notices_get_their_own_label_only(make):
    notices = {
        "apache": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "bsd": "All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted provided that",
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "gpl": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "boost": "Distributed under the Boost Software License, Version 1.0.",
        "epl": "This program is made available under the terms of the Eclipse Public License 2.0",
        "unlicense": "This is free and unencumbered software released into the public domain.",
        "zlib": "This software is provided 'as-is', without any express or implied warranty.",
        "cc-by-sa": "This work is licensed under CC BY-SA 4.0",
        "cc0": "SPDX-License-Identifier: CC0-1.0",
        "cddl": "subject to the License under the Common Development and Distribution License",
        "eupl": "Licensed under the EUPL, Version 1.2",
        "ofl": "This Font Software is licensed under the SIL Open Font License, Version 1.1.",
        "postgresql": "released under the PostgreSQL License",
        "wtfpl": "licensed under the WTFPL version 2",
        "artistic": "distributed under the terms of the Artistic License 2.0",
    }
    short = {"agpl": "Licensed under the GNU AGPL v3", "lgpl": "Licensed under the GNU LGPL", "gpl": "released under the GNU GPL v2"}
    # the phrase "general public license" counts for the GPL wherever it stands
    long = {name: f"under the terms of the GNU {kind} General Public License" for name, kind in (("agpl", "Affero"), ("lgpl", "Lesser"))}
    cases = [({k}, v) for k, v in [*notices.items(), *short.items()]] + [({k, "gpl"}, v) for k, v in long.items()]
    got = {r.doc_id: set(r.license_scan.labels) for r in licenses.scan_licenses(make([(i, t) for i, (_, t) in enumerate(cases)])).collect()}
    assert [(got[i], text) for i, (_, text) in enumerate(cases)] == cases


# personal data


def test_values_by_pattern():
    # numbers and addresses are made up
    text = "a.b@mail.example.com 10.0.0.256 10.0.0.25 or 4111 1111 1111 1111 or 4111111111111112 or +1 (555) 010-9999"
    found = [(text[a:b], kind) for a, b, kind in personal_data.find_values(text)]
    assert found == [("a.b@mail.example.com", "email"), ("10.0.0.25", "ip"), ("4111 1111 1111 1111", "card"), ("+1 (555) 010-9999", "phone")]
    assert personal_data.find_values("1" * 200_000 + "a" * 200_000 + "@") == []


def test_disclosing_terms_are_masked(make):
    # the person and the address are made up
    about = [f"{' '.join(words(i, 6))} Quillon42 wrote from q@mail.example.com about {' '.join(words(900 + i, 6))} Zabriskie" for i in range(8)]
    rows = [(i, t) for i, t in enumerate(about)] + [(100 + i, "wrote from about " + " ".join(words(i, 30))) for i in range(200)]
    rows += [(1000 + i, t) for i, t in enumerate(odd_texts())] + [(None, about[0]), (2000, "Quillon42 was here")]
    found = personal_data.find_personal_data(make(rows))
    got = {r.id: r for r in personal_data.mask_personal_data(found).collect()}
    assert len(got) == len(rows)
    assert "[number] wrote from [email] about" in got[3].masked and "Quillon42" not in got[3].masked
    assert [s.kind for s in got[100].spans] == [] and got[1000].masked is None and got[1001].masked == ""
    assert "email" in [s.kind for s in got[None].spans] and got[None].spans == got[0].spans
    assert got[2000].masked == "[number] was here"  # without the address
    assert personal_data.find_personal_data(make([])).count() == 0


def test_an_address_repeated_in_one_document_marks_no_words(make):
    # the office, the person and the addresses are made up
    office = " ".join(f"the sales office desk{i} office@mail.example.com" for i in range(400))
    rows = [(0, office)] + [(1 + i, "the sales office is open " + " ".join(words(i, 30))) for i in range(300)]
    rows += [(1000 + i, f"{' '.join(words(700 + i, 40))} asked Ng {' '.join(words(800 + i, 40))} via ng@mail.example.org {' '.join(words(900 + i, 9))}") for i in range(6)]
    got = {r.id: {r.text[s.start : s.stop] for s in r.spans if s.kind == "term"} for r in personal_data.find_personal_data(make(rows)).collect()}
    assert not any(got[i] for i in range(301)) and all("Ng" in got[i] for i in range(1000, 1006))


def test_disclosing_terms_equal_brute_force(make, monkeypatch):
    # made-up texts and addresses; few counts are held, so that tasks send them several times
    monkeypatch.setattr(personal_data, "HELD", 50)
    monkeypatch.setattr(personal_data, "LOOKED_UP", 3)
    rng = random.Random(8)
    texts = []
    for i in range(400):
        own = words(i, 12)
        for k in range(5):
            if rng.random() < 0.03:
                own[2:2] = [f"p{k}@mail.example.com", *([f"Name{k}"] if rng.random() < 0.9 else []), f"Street{k}"]
        texts.append(" ".join(own))
    docs = [(personal_data._contexts(t), set(re.findall(r"[^\W_]+", t.lower()))) for t in texts]
    with_term = Counter(w for _, own in docs for w in own)
    expected = set()
    for value in {v for own, _ in docs for v in own}:
        holding = [(own[value], terms) for own, terms in docs if value in own]
        for term in set.union(*(terms for _, terms in holding)):
            both = [context for context, terms in holding if term in terms]
            mutual = np.log(len(both) * len(docs) / (len(holding) * with_term[term]))
            if len(set(both)) >= 3 and mutual >= 0.9 * np.log(len(docs) / len(holding)) - 1e-9:
                expected.add((value, term))
    table = make(list(enumerate(texts)))
    assert expected and set(as_tuples(personal_data.disclosing_terms(table))) == expected
    terms = {term for _, term in expected}
    for r in personal_data.find_personal_data(table).collect():
        marked = [r.text[s.start : s.stop] for s in r.spans if s.kind == "term"]
        outside = re.sub(r"\S+@\S+", "", r.text)
        assert marked == [w for w in re.findall(r"[^\W_]+", outside) if w.lower() in terms]


# toxicity


# the abusive words are made up for the tests
ABUSE = {"insult": ["blorp", "snerd", "gronk", "twerb"], "threat": ["zarn", "kreel", "vosh", "drulk"]}


def abusive_rows(n):
    """Every fourth text holds two words of abuse, of one kind."""
    kinds = list(ABUSE.values())
    return [(i, " ".join([*words(i, 40), *(random.Random(i).sample(kinds[i // 4 % 2], 2) if i % 4 == 0 else [])])) for i in range(n)]


def test_chain_on_held_out_documents(spark, make):
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(1200)] + [(5000, 1), (1, None)], "doc_id bigint, toxic int")
    docs = make(abusive_rows(1600) + [(2000 + i, t) for i, t in enumerate(odd_texts())] + [(None, "blorp snerd")])
    got = {r.id: r for r in toxicity.score_toxicity(docs, labels).collect()}
    unseen = range(1200, 1600)
    assert sum(got[i].toxic == (i % 4 == 0) for i in unseen) / len(unseen) > 0.97
    assert got[None].toxic and not got[2000].toxic
    # the two kinds are told apart without labels of their own
    first = [got[i].p_kind_1 > got[i].p_kind_2 for i in unseen if i % 4 == 0]
    assert abs(sum(x == (i % 2 == 0) for i, x in enumerate(first)) / len(first) - 0.5) > 0.45
    assert toxicity.score_toxicity(docs, labels.limit(0)).where("toxic IS NULL").count() == len(got)


def test_chain_of_given_categories(spark, make):
    rows = [(i, int(i % 8 == 0), int(i % 8 == 4), int(i % 4 == 0)) for i in range(1200)]
    labels = spark.createDataFrame(rows, "doc_id bigint, insult int, threat int, toxic int")
    got = toxicity.score_toxicity(make(abusive_rows(1600)), labels, label_cols=["insult", "threat", "toxic"])
    assert got.columns == ["id", "p_insult", "p_threat", "p_toxic", "toxic"]
    unseen = [r for r in got.collect() if r.id >= 1200]
    for share, expected in (("p_insult", 0), ("p_threat", 4)):
        assert sum((r[share] > 0.5) == (r.id % 8 == expected) for r in unseen) / len(unseen) > 0.97


def test_without_toxic_documents_there_are_no_kinds():
    rows = [np.arange(5), np.zeros(0, np.int64)]
    assert not toxicity.kinds_of_toxicity(rows, np.zeros(2), 2, 64).any()
