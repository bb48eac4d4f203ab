"""Corpus operators on small tables, odd rows included."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelake.llm import (decontamination, host_rules, language, licences, line_runs, mixing, page_text, quotes,
                           token_files)
from pricelake.session import fresh_dir
from tests.llm.frames import WORDS, no_documents, odd_documents

ITEM = "Seven wise owls sat in a row, and each one counted the moons of a distant planet."


def test_edit_distance_against_a_full_table():
    rng = random.Random(2)
    for _ in range(300):
        pattern = "".join(rng.choices("abc", k=rng.randint(1, 12)))
        text = "".join(rng.choices("abc", k=rng.randint(0, 25)))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.closest_part(pattern, text) == (min(row), row.index(min(row)))


def test_leaks(spark, monkeypatch):
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "short"), (4, " ".join(WORDS))], "item_id long, text string")
    near = f"{' '.join(WORDS[:9])} {ITEM.replace('owls', 'owl').upper()} the end"
    far = ITEM.replace("owls", "hens").replace("moons", "rings").replace("planet", "island")
    docs = odd_documents(spark).select("doc_id", "text").union(
        spark.createDataFrame([(20, near), (21, far)], "doc_id long, text string"))
    for block in (decontamination.BLOCK_CHARS, 10):
        monkeypatch.setattr(decontamination, "BLOCK_CHARS", block)
        found = sorted(tuple(r) for r in decontamination.find_leaks(docs, items).collect())
        assert [(r[0], r[1], *r[3:]) for r in found] == [
            (1, 4, 0, 0, len(WORDS) - 1), (2, 4, 0, 0, len(WORDS) - 1), (20, 1, 1, 9, 25)]
    assert decontamination.find_leaks(no_documents(spark), items).count() == 0
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_short_items_are_found(spark):
    items = spark.createDataFrame([(1, "What is the capital of France?"), (2, "he is in"), (3, "中国的首都是哪里？"), (4, "?!")],
                                  "item_id long, text string")
    docs = spark.createDataFrame([(1, "Q: what is the capital of France? Paris"), (2, "what is the capitol of France"),
                                  (3, "she is in, and he is inside; he is in"), (4, "请问中国的首都是哪里？北京")],
                                 "doc_id long, text string").withColumn("item_id", F.lit("x")).withColumn("edits", F.lit(0))
    found = sorted(tuple(r) for r in decontamination.find_leaks(docs, items).collect())
    assert found == [(1, 1, 29, 0, 1, 6), (2, 1, 29, 1, 0, 5), (3, 2, 8, 0, 7, 9), (4, 3, 24, 0, 0, 0)]


def test_leaks_against_comparing_every_item():
    rng = random.Random(9)
    for _ in range(300):
        text = " ".join("".join(rng.choices("ab", k=rng.randint(1, 4))) for _ in range(rng.randint(1, 25)))
        items = []
        for k in range(6):
            at = rng.randrange(len(text))
            item = list(text[at: at + rng.randint(1, 60)].strip() or "b")
            for _ in range(rng.randint(0, 4)):
                item[rng.randrange(len(item))] = rng.choice("abc")
            items.append((k, decontamination.plain("".join(item)) or "a"))
        expected = set()
        for k, item in items:
            slack = decontamination.edits_allowed(len(item), 0.1)
            if slack:
                near = decontamination.closest_part(item, text)[0]
                expected |= {(k, near)} if near <= slack else set()
            elif f" {item} " in f" {text} ":
                expected.add((k, 0))
        assert {(m[0], m[2]) for m in decontamination.matches_in(text, tuple(items), 0.1)} == expected


def test_measures_of_a_text():
    words = "a b c d e".split()
    text = " ".join(words * 2 + ["é#"]) + "\n\nx\nx\n \n"
    n_words, chars, symbols, dup_lines, lines, repeated = host_rules.measure_text(text.encode())
    assert (n_words, chars, symbols, dup_lines, lines) == (13, 14, 1, 1, 3)
    windows = Counter(tuple(text.split()[i:i + 5]) for i in range(9))
    assert repeated == 10 and max(windows.values()) == 2


def test_hosts_with_mostly_bad_documents_are_rejected(spark):
    good, bad = " ".join(WORDS), "too short"
    rows = [(i, bad if i % 10 else good, "http://www.Bad.example/x") for i in range(100)]
    rows += [(100 + i, good, "good.example") for i in range(100)]
    rows += [(200 + i, good if i % 10 else bad, f"h{i % 20}.example") for i in range(200)] + [(999, bad, "rare.example")]
    rows += [(1000, good, "rare.example")]
    found = {r["doc_id"]: r for r in host_rules.judge_documents(
        spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert not found[0]["base_failed"] and not found[0]["kept"] and found[0]["host"] == "bad.example"
    assert found[100]["kept"] and found[1000]["kept"] and not found[999]["kept"]
    rates = found[999]["base_failed_rate"]
    assert 0.0 < rates < 0.5 or found[1000]["kept"]


def test_rules_on_odd_documents(spark):
    assert host_rules.judge_documents(odd_documents(spark)).count() == 11
    assert host_rules.judge_documents(no_documents(spark)).count() == 0


def test_token_files_round_trip(spark):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs, folder = odd_documents(spark), f"{fresh_dir(spark, 'test')}/tokens"
    manifest = token_files.write_token_files(docs.repartition(4), folder, file, 2)
    found = sorted((tuple(r) for r in token_files.read_token_files(spark, folder).collect()), key=lambda r: r[1])
    known = Tokenizer.from_file(file)
    start = 0
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    for row, (doc, at, n, crc) in zip(rows, found, strict=True):
        ids = np.array([*known.encode(row["text"] or "", add_special_tokens=False).ids, 2], "<u4")
        assert (doc, at, n, crc) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert manifest.agg({"n_tokens": "sum"}).first()[0] == start
    empty = f"{fresh_dir(spark, 'test')}/tokens"
    token_files.write_token_files(no_documents(spark), empty, file, 2)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_pieces_are_coded_as_in_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        coder = token_files.Coder(f.read())
    rng = random.Random(7)
    texts = ["".join(rng.choices("ab1 \n\t.,#-'s\x85\xa0\x1cé\u3000—  ", k=rng.randint(0, 14))) for _ in range(5000)]
    assert coder.by_piece
    whole = [ids.tobytes() for ids in coder._ids(texts, "<u2")]
    assert coder.code(texts, "<u2") == whole and coder.code(texts, "<u2") == whole


def test_water_filling(spark):
    sources = spark.createDataFrame([("a", 10, 8.0), ("b", 100, 1.0), ("c", 100, 1.0)],
                                    "source string, size long, weight double")
    got = {r["source"]: r["target"] for r in mixing.fill_targets(sources, 210, 3).collect()}
    assert got == {"a": 30.0, "b": 90.0, "c": 90.0}
    assert {r["target"] for r in mixing.fill_targets(sources, 9999, 3).collect()} == {30.0, 300.0}


def test_end_marks_written_out_are_one_token():
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(file, encoding="utf-8") as f:
        coder = token_files.Coder(f.read())
    known, mark, rng = Tokenizer.from_file(file), "<|endoftext|>", random.Random(8)
    texts = [mark, f"{mark} start", f"end {mark} of", f"the end{mark}", f" {mark}{mark}  {mark} ", "<|endoftext|", "a"]
    texts += ["".join(rng.choices([mark, " ", "  ", "\n", "end", "<|", "é", "."], k=12)) for _ in range(500)]
    for text, ids in zip(texts, coder.code(texts, "<u4")):
        assert np.frombuffer(ids, "<u4").tolist() == known.encode(text, add_special_tokens=False).ids


def test_mix_of_few_long_documents_is_near_its_targets(spark):
    rng = random.Random(4)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 2000), "ab"[i % 2]) for i in range(120)],
                                 "doc_id long, text string, source string")
    rows = mixing.plan_mix(docs, mixing.rotating_weights(docs, (5.0, 2.0))).collect()
    for source in "ab":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 0.02 * own[0]["target"]


def test_mix_meets_its_targets(spark):
    rng = random.Random(3)
    docs = spark.createDataFrame([(i, "w " * rng.randint(1, 60), rng.choice("aaaaabcd")) for i in range(3000)],
                                 "doc_id long, text string, source string")
    weights = mixing.rotating_weights(docs, (5.0, 2.0, 1.0))
    plan = mixing.plan_mix(docs, weights)
    rows = plan.collect()
    for source in "abcd":
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 30
        assert max(r["copies"] for r in own) - min(r["copies"] for r in own) <= 1
        assert all(r["copies"] <= 3 for r in own)
    again = mixing.plan_mix(docs.repartition(7), weights)
    assert sorted((r["doc_id"], r["copies"]) for r in rows) == sorted((r["doc_id"], r["copies"]) for r in again.collect())
    assert mixing.repeat_documents(docs, plan).count() == sum(r["copies"] for r in rows)


def test_mix_of_odd_documents(spark):
    docs = odd_documents(spark)
    assert mixing.plan_mix(docs, mixing.rotating_weights(docs, (5.0, 2.0, 1.0))).count() == 11
    none = no_documents(spark)
    assert mixing.plan_mix(none, mixing.rotating_weights(none, (1.0,))).count() == 0


def test_pages():
    html = ("<head><title>no</title></head><h1>Top</h1><p>One &amp; <b>two<p>Three<br>four"
            "<ul><li>a<li>b<ol><li>x</ol></ul><p hidden>no<table><tr><th>Name<th>Qty<tr><td>Pear<td>10</table>"
            "<pre>  x\n y</pre><script>no</script><div style='display: none'>no</div>end")
    assert page_text.visible_text(html) == (
        "Top\n\nOne & two\n\nThree\nfour\n\n- a\n- b\n  1. x\n\nName | Qty\nPear | 10\n\n  x\n y\n\nend")
    assert page_text.visible_text(None) is None and page_text.visible_text("") == ""
    assert page_text.visible_text("</p></td><td>a<b" + "<i>" * 5000 + "deep") .endswith("deep")


def test_pages_without_the_end_of_their_head():
    head = "<html><head><meta charset=utf-8><title>no</title>\n<style>no</style>\n"
    for rest in ("<body>Text<p>more", "Text<p>more", "<div>Text</div><p>more", "</head><body>Text<p>more"):
        assert page_text.visible_text(head + rest) == "Text\n\nmore"


def test_formulas_and_drawings():
    html = ("<p>So <math><semantics><mrow><mi>a</mi><mo>=</mo><mn>2</mn></mrow><annotation>no</annotation></semantics>"
            "</math> holds.<p><svg><title>no</title><desc>no</desc><defs><text>no</text></defs><path d='M0'/>"
            "<text>Sales</text><text>Costs</text></svg>")
    assert page_text.visible_text(html) == "So a=2 holds.\n\nSales Costs"


def test_cells_over_several_rows():
    html = ("<table><tbody><tr><td rowspan=2>A<td>b<td rowspan=0>c<tr><td>d<tr><td>E<td>f"
            "<tbody><tr><td>G<td>h<td>i</table>")
    assert page_text.visible_text(html) == "A | b | c\n  | d |\nE | f |\nG | h | i"


def test_hidden_and_folded_parts():
    page = ("<details><summary>More</summary>folded <b>away</b></details><details open><summary>Less</summary>open</details>"
            "<div style='visibility: hidden'>gone <p style='visibility:visible'>back</p></div>"
            "<form><input type=submit value=Send><input value=typed></form>")
    assert page_text.visible_text(page).split() == ["More", "Less", "open", "back", "Send"]


def test_work_and_text_of_a_page_are_bounded():
    n = 100_000
    assert page_text.visible_text("<div>x" * n).count("x") == n
    pages = ["<p><table><tr><td>" + "<div>x" * n, "<ul><li>x" * n, "<b>x" * n, "<blockquote>x" * n,
             "<table><tr><td>" + "x" * 30_000 + "<td>y" + "<tr><td>a<td>b" * 1000,
             "<table><tr>" + "<td>a" * 1000 + "x<br>" * 10_000,
             "<table>" + "<tr><td colspan=1000>a<td>b" * 10_000,
             "<table><tr>" + "<td rowspan=0>a" * 1000 + "<tr><td>b" * 50_000]
    for page in pages:
        text = page_text.visible_text(page)
        assert len(text) < 12 * len(page) and text.count("x") == page.count("x")


def test_one_long_cell_leaves_the_others_aligned():
    page = "<table><tr><td>" + "long " * 50 + "<td>1<tr><td>ab<td>2<tr><td>abcd<td>3<tr><td>a<td>4<tr><td>b<td>5</table>"
    ends = [line.index("|") for line in page_text.visible_text(page).split("\n")]
    assert len(set(ends[1:])) == 1 and ends[0] > ends[1]


def test_pages_frame(spark):
    pages = spark.createDataFrame([(1, "<p>a"), (2, None), (1, "<p>a")], "page_id long, html string")
    assert sorted((r[0], r[1]) for r in page_text.render_pages(pages).collect() if r[1]) == [(1, "a"), (1, "a")]


def _later_copies(texts, min_words):
    """Lines to delete, by comparing every place with all earlier ones that it doesn't overlap."""
    seen, gone = [], []
    for text in texts:
        lines = [(i, x.strip(), len(x.split())) for i, x in enumerate((text or "").split("\n")) if x.strip()]
        drop = set()
        for s in range(len(lines)):
            for other, q in seen:
                k = 0
                end = s if other is lines else len(other)
                while s + k < len(lines) and q + k < end and other[q + k][1] == lines[s + k][1]:
                    k += 1
                if sum(x[2] for x in lines[s:s + k]) >= min_words:
                    drop |= {x[0] for x in lines[s:s + k]}
            seen.append((lines, s))
        gone.append(len(drop))
    return gone


def test_repeated_runs(spark):
    rng = random.Random(4)
    texts = ["\n".join(rng.choice(["a", "b b", "c c c", "", "d d"]) for _ in range(rng.randint(0, 25))) for _ in range(60)]
    texts += [texts[3], "\n".join(["z z z"] * 10), texts[7], "\n".join(["z z z"] * 10)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = line_runs.drop_repeated_runs(docs, min_words=9).orderBy("doc_id").collect()
    assert [r["n_removed"] for r in found] == _later_copies(texts, 9)
    assert all(len(r["text"].split("\n")) >= r["n_lines"] - r["n_removed"] for r in found)


def test_repeated_runs_of_odd_documents(spark):
    rows = {r["doc_id"]: r for r in line_runs.drop_repeated_runs(odd_documents(spark), min_words=20).collect()}
    assert rows[1]["n_removed"] == 0 and rows[2]["text"] == "" and rows[3]["text"] is None
    assert line_runs.drop_repeated_runs(no_documents(spark)).count() == 0


def test_licences(spark):
    bsd = [licences.SENTENCES[k][0] + "." for k in ("BsdPermit", "BsdSource", "BsdBinary")]
    texts = ["Some text.\nReleased under the MIT License.\nMore text.", "\n * ".join(bsd).upper(),
             "Licensed under the Apache License, Version 2.0. All rights reserved.", bsd[1], None, "", "no licence"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r["licences"], r["n_unmatched"]) for r in licences.scan_licences(docs).orderBy("doc_id").collect()]
    assert got[:4] == [(["MIT"], 0), (["BSD-2-Clause"], 0), (["Apache-2.0", "all-rights-reserved"], 0), ([], 1)]
    assert all(found == [] for found, _ in got[4:])
    assert licences.scan_licences(odd_documents(spark)).count() == 11


GPL_NOTICE = """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.

This program is distributed in the hope that it will be useful,
but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
GNU General Public License for more details."""

MIT_NOTICE = """/*
 * Permission is hereby granted, free of charge, to any person obtaining a copy
 * of this software and associated documentation files (the "Software"), to deal
 * in the Software without restriction, including without limitation the rights
 * to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
 * copies of the Software, and to permit persons to whom the Software is
 * furnished to do so, subject to the following conditions:
 *
 * The above copyright notice and this permission notice shall be included in all
 * copies or substantial portions of the Software.
 */"""


def test_licences_across_lines(spark):
    texts = ["a | b | c\nReleased under the MIT License.\nmore", GPL_NOTICE, MIT_NOTICE,
             "It is not released under the MIT License."]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = [(r["sentence_ids"], r["licences"]) for r in licences.scan_licences(docs).orderBy("doc_id").collect()]
    assert got == [(["MITRef"], ["MIT"]), (["GPL-3.0-or-laterFree", "GnuHope"], ["GPL-3.0-or-later"]),
                   (["MitGrant", "MitNotice"], ["MIT"]), ([], [])]


def test_more_licences(spark):
    gpl2 = GPL_NOTICE.replace("version 3", "version 2")
    texts = {
        gpl2: ["GPL-2.0-or-later"],
        gpl2.replace("GNU General", "GNU Lesser General").replace("version 2", "version 2.1"): ["LGPL-2.1-or-later"],
        GPL_NOTICE.replace("GNU General", "GNU Affero General"): ["AGPL-3.0-or-later"],
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy of the MPL was "
        "not distributed with this\nfile, You can obtain one at https://mozilla.org/MPL/2.0/.": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies.": ["ISC"],
        "Published under CC0 1.0.": ["CC0-1.0"],
        "Licensed under the GNU General Public License, version 2 or later": ["GPL-2.0-or-later"],
        "# SPDX-License-Identifier: (GPL-2.0+ WITH Classpath-exception-2.0) OR Zlib\nx = 1": ["GPL-2.0-or-later", "Zlib"],
        "<!-- SPDX-License-Identifier: MIT-->": ["MIT"],
    }
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = licences.scan_licences(docs).orderBy("doc_id").collect()
    assert [r["licences"] for r in got] == list(texts.values())
    assert all(r["n_unmatched"] == 0 for r in got)
    own = licences.scan_licences(docs.limit(1), sentences={"Hope": ["in the hope"]}, rules=[("Own", ["Hope"])]).first()
    assert own["licences"] == ["Own"]


def test_threads(spark):
    # Invented chat turns.
    rows = [(1, 0, "Where is the key? I need it."), (1, 1, "> Where is the\n> key? I need it.\nOn the hook."),
            (1, 2, ">> Where is the key?\n> On the hook.\nThanks!"), (1, 3, "> I need it.\nTake mine."),
            (1, 4, "Something else."), (2, 1, "> On the hook.\nWho said so?"), (2, 2, None), (None, 1, "Lost.")]
    got = {(r["conv_id"], r["turn"]): r for r in quotes.build_threads(
        spark.createDataFrame([(*r, "user") for r in rows], "conv_id long, turn long, text string, role string")).collect()}
    assert [(got[1, t]["thread"], got[1, t]["depth"], got[1, t]["parent"]) for t in range(5)] == [
        (0, 0, None), (0, 1, 0), (0, 2, 1), (0, 1, 0), (4, 0, None)]
    assert got[1, 2]["text"] == "Thanks!" and got[2, 1]["parent"] is None and got[2, 2]["text"] is None
    assert len(got) == len(rows)


def _texts(spark, texts):
    rows = [(1, turn, text, "user", [1]) for turn, text in texts.items()]
    found = quotes.build_threads(spark.createDataFrame(
        rows, "conv_id long, turn long, text string, role string, lines array<int>"))
    return {r["turn"]: r["text"] for r in found.collect()}


def test_what_people_wrote_stays(spark):
    # Invented chat turns.
    assert _texts(spark, {0: "As Goethe wrote:\nall is near.", 1: ">>> print(1)\nprints one.",
                          2: "Ann wrote:\n\n> As Goethe wrote:\n> all is near.\nWhere?\nBob wrote:\nnothing",
                          3: "> Never said.\n>> Where?\nYes."}) == {
        0: "As Goethe wrote:\nall is near.", 1: ">>> print(1)\nprints one.", 2: "Where?\nBob wrote:\nnothing",
        3: "> Never said.\nYes."}


def test_very_many_marks_and_parts(spark):
    assert _texts(spark, {1: ">" * 1_000_000 + " x", 2: "> " * 500_000})[1].endswith("> x")
    docs = spark.createDataFrame([(1, "SPDX-License-Identifier: " + "a-" * 500_000 + "b"),
                                  (2, "SPDX-License-Identifier: MIT" + " AND MIT" * 100_000)], "doc_id long, text string")
    found = {r["doc_id"]: r["licences"] for r in licences.scan_licences(docs).collect()}
    assert len(found[1][0]) == 1_000_001 and found[2] == ["MIT"]
    assert _texts(spark, {}) == {}


def _parents(spark, texts):
    rows = [(1, turn, text, "user") for turn, text in texts.items()]
    found = quotes.build_threads(spark.createDataFrame(rows, "conv_id long, turn long, text string, role string"))
    return {r["turn"]: r["parent"] for r in found.collect()}


def test_deeper_quotes_lead_past_a_missing_message(spark):
    # Invented chat turns; turn 1 is missing and turn 3 has no text.
    assert _parents(spark, {0: "Where is the key?", 2: ">> Where is the key?\n> On the hook.\nThanks!", 3: None,
                            4: ">>> Thanks!\n>> You are welcome.\n> Bye.\nWait."}) == {0: None, 2: 0, 3: None, 4: 2}


def test_a_repeated_message_is_quoted_from_its_latest_turn(spark):
    # Invented chat turns.
    assert _parents(spark, {1: "Shall I?", 2: "Yes, go on.", 5: "And now?", 6: "Yes, go on.", 7: "> Yes, go on.\nFine.",
                            8: "Yes, go on."})[7] == 6
    assert _parents(spark, {2: "Yes, please go on. Tell me.", 6: "Yes, please go on.",
                            7: "> Yes, please go on. Tell me.\nFine."})[7] == 2


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    parts = {"x": ["ka", "ko", "ri", "sa"], "y": ["ble", "ing", "tor", "est"]}
    rows = [(" ".join("".join(rng.choices(own, k=rng.randint(1, 4))) for _ in range(80)), lang)
            for lang, own in parts.items() for _ in range(60)]
    return spark.createDataFrame(rows, "text string, lang string")


def test_languages(spark, labelled):
    train, held_out = labelled.randomSplit([0.7, 0.3], 1)
    model = language.fit_language_model(train)
    rows = held_out.collect()
    told, sure = model.predict([r["text"] for r in rows])
    assert np.mean([a == r["lang"] for a, r in zip(told, rows)]) > 0.95
    assert ((0 <= sure) & (sure <= 1)).all()
    told, sure = model.predict([None, "", "12 ½²!", "Karisa!", "kasa " * 30 + "bleing " * 10])
    assert told == ["und", "und", "und", "x", "x"] and sure[0] == 0 and 0.6 < sure[4] < 0.9


def test_messages_between_blocks_are_exact():
    rng = np.random.default_rng(0)
    lengths, trans = np.array([1, 64, 65, 200]), np.exp(rng.normal(size=(3, 3)))
    scores = rng.normal(size=(lengths.sum(), 3)).astype(np.float32)
    got, done = language.document_posteriors(scores, lengths, trans), 0
    for row, n in zip(got, lengths):
        emit = np.exp(scores[done:done + n].astype(float))[None]
        ahead, back = language.run_chain(emit, np.ones((1, n), bool), trans, *np.ones((2, 1, 3)))
        chance = (ahead * back)[0]
        assert np.allclose((chance / chance.sum(axis=1, keepdims=True)).mean(axis=0), row, atol=1e-5)
        done += n


def test_language_of_odd_documents(spark):
    docs = odd_documents(spark)
    told = docs.select(language.language_column(language.fit_language_model(docs), docs["text"]).alias("t"))
    assert told.count() == 11
    unlearnt = language.fit_language_model(no_documents(spark))
    assert unlearnt.predict(["text"])[0] == ["und"]
