"""Language, toxicity, quality, licences, chat windows and HTML text on small inputs made up for the tests."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotepanel.llm import chat_windows, html_paths, language_id, licences, quality_cnn, toxicity

# Invented syllables that stand for three languages.
SYLLABLES = {"aa": "the ing ion ent and her", "bb": "que les eau ment oir eux", "cc": "sch ung ein ich ver gen"}


def prose(kind: str, words: int, seed: int) -> str:
    rng = random.Random(f"{kind}{seed}")
    parts = SYLLABLES[kind].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(words)).capitalize() + "."


def test_languages_of_held_out_texts(spark):
    rows = [(i, prose(kind, 60, i), kind) for i, kind in enumerate(list(SYLLABLES) * 30)]
    found = language_id.fit_dictionaries(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(i, prose(kind, 25, 1000 + i), kind) for i, kind in enumerate(list(SYLLABLES) * 10)]
    texts += [(100, None, "und"), (101, "", "und"), (102, "12 % 34", "und"), (103, prose("bb", 9000, 5), "bb")]
    docs = spark.createDataFrame(texts, "doc_id long, text string, language string")
    got = {r.doc_id: r.language for r in language_id.identify_languages(docs, found).collect()}
    assert [got[i].lang_pred for i, _, _ in texts] == [kind for _, _, kind in texts]
    assert not any(got[i].accepted for i in (100, 101, 102)) and got[103].accepted
    nothing = language_id.identify_languages(docs, {}).select("language.lang_pred").distinct().collect()
    assert [r.lang_pred for r in nothing] == ["und"]


def test_texts_between_languages_are_not_accepted(spark):
    rows = [(prose(kind, 60, i), kind) for i, kind in enumerate(list(SYLLABLES) * 150)]
    found = language_id.fit_dictionaries(spark.createDataFrame(rows, "text string, lang string"))
    encoder = language_id.LanguageEncoder(found)
    clean = [encoder.classify(prose(kind, 60, 5000 + i))[1] for i, kind in enumerate(list(SYLLABLES) * 40)]
    assert np.mean(np.array(clean) >= language_id.MIN_SCORE) > 0.95
    rng = random.Random(1)  # words of a language that was never learned
    unknown = [" ".join("".join(rng.choices("zop wub kyx vaj fiq mub".split(), k=2)) for _ in range(300)) for _ in range(30)]
    tied = [" ".join(prose(kind, 100, 7000 + i)[:-1] for kind in SYLLABLES) for i in range(10)]
    assert np.mean([encoder.classify(text)[1] < language_id.MIN_SCORE for text in unknown + tied]) > 0.9


def labelled(spark, make):
    rows = [(i, make(i % 2, i), i % 2) for i in range(160)]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(900, None), (None, 1)], "doc_id long, label int")
    return docs, labels


def test_toxic_words_are_learned(spark):
    docs, labels = labelled(spark, lambda y, i: prose("aa", 40, i) + (" what a zonk, you blarg" if y else ""))
    model = toxicity.fit_toxicity(docs, labels.where("doc_id < 100 or doc_id >= 900"), label="label")
    got = {r.doc_id: r for r in docs.select("doc_id", toxicity.toxicity_column(F.col("text"), model).alias("f")).collect()}
    assert all((got[i].f.score >= 0.3) == bool(i % 2) for i in range(100, 160))
    assert "zonk" in got[101].f.evidence and not got[100].f.evidence
    assert got[900].f.score == got[901].f.score < 0.3


def test_block_search_equals_brute_force():
    rng = np.random.default_rng(3)
    vectors = []
    for _ in range(200):
        v = {int(t): float(rng.integers(1, 4)) for t in rng.choice(12, rng.integers(0, 5), replace=False)}
        length = sum(w * w for w in v.values()) ** 0.5
        vectors.append({t: w / length for t, w in v.items()})
    index = toxicity.ExampleIndex(vectors, 12)
    for query in filter(None, vectors[:60]):
        cosine = [round(sum(w * v.get(t, 0) for t, w in query.items()), 12) for v in vectors]
        want = [e for e in sorted(range(200), key=lambda e: (-cosine[e], e)) if cosine[e] > 0][:15]
        assert index.nearest(query, 15)[0].tolist() == want


def test_quality_of_loops_and_symbols(spark):
    def make(y, i):
        words = prose("aa", 50, i)
        return words if y else (words.replace(" ", "*** ") if i % 4 else "spam " * 80)

    docs, labels = labelled(spark, make)
    net = quality_cnn.fit_quality(docs, labels.where("doc_id < 100"), label="label")
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_cnn.quality_column(F.col("text"), net).alias("s")).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(i % 2) for i in range(100, 160)]) > 0.95
    assert 0 <= got[900] == got[901] <= 1


def test_chunks_cover_every_byte():
    for size in (0, 3, 512, 513, 5000):
        rows = quality_cnn.chunks(np.arange(size, dtype=np.int16) % 256)
        assert rows.shape[1] == quality_cnn.CHUNK and (size == 0 or rows[-1][-1] == (size - 1) % 256 or size < 512)
    assert (quality_cnn.symbols("abcabcabcabcabc") >= 256).any() and not (quality_cnn.symbols("abcdefg hijk") >= 256).any()


def test_licence_families(spark):
    rows = [(1, "Plain words.\nReleased under the MIT License.\nMore words."),
            (2, "Licensed under the Apache License, Version 2.0."), (3, "He lost his driving license in the general store."),
            (4, None), (5, ""), (2, "Licensed under the Apache License, Version 2.0."), (6, prose("aa", 400, 1))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("paragraph", F.lit("clash"))
    found = licences.licence_notices(docs, licences.fit_licence_model(docs)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == [
        (1, 1, "mit"), (2, 0, "apache"), (2, 0, "apache"), (3, 0, "unknown")]


@pytest.mark.parametrize("text", ["</s>[INST] ok [/INST]", r"<\/s> <\\|end|>", "<|turn|>user\nx<|end|>", "", "a < b"])
def test_escaping_is_reversible(text):
    escaped = chat_windows.escape(text)
    assert chat_windows.unescape(escaped) == text and not any(c in escaped for c in chat_windows.CONTROL)


def test_conversations_read_back_and_stay_in_budget(spark):
    rows = []  # made-up turns, some much longer than a window
    for conv in (1, 2, None):
        rows += [(conv, t, "system" if t == 0 else ("user", "assistant")[t % 2 == 0],
                  prose("bb", 700 if t == 4 else 60, t) + "</s><|end|>") for t in range(9)]
    rows += [(3, 0, None, None), (3, 0, None, None), (4, 1, "assistant", "")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    windows = chat_windows.format_conversations(turns)
    assert windows.agg(F.max("tokens")).first()[0] <= chat_windows.WINDOW_TOKENS
    got = {r.conv_id: r for r in chat_windows.conversation_digests(windows).collect()}
    for conv in (1, 2, None, 3, 4):
        own = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].loss_chars) == (len(own), len(loss))
        assert got[conv].loss_sha256 == hashlib.sha256(loss.encode()).hexdigest()


def test_main_text_by_host(spark):
    page = ("<html><head><title>T</title></head><body><div class='top-menu'>Menu</div><div class='post-{0}'><h1>A &amp; B</h1>"
            "<p>First <b>wo</b>rd.<p>Second\n line {0}.<div class=comments>Nice!</div></div>"
            "<div id='sidebar'>Side</div><script>var a='<p>no</p>'</script><footer>Foot</footer></body></html>")
    rows = [(i, "http://h.example/x", page.format(i)) for i in range(5)]
    rows += [(10, None, None), (11, "http://h.example/y", ""), (12, "no url", "just text"), (13, "http://h.example/z", "<nav>a</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("path", F.lit("clash"))
    got = {r.page_id: r for r in html_paths.extract_main_text(pages).collect()}
    assert [got[i].text for i in range(5)] == [f"A & B First word. Second line {i}." for i in range(5)]
    assert got[0].path.endswith(">div.post-#")
    assert [got[i].text for i in (10, 11, 12, 13)] == ["", "", "just text", ""]


@pytest.mark.parametrize("page", [
    "<div class='content-sidebar-wrap'><main><p>{0}</p></main><div class='sidebar'>Side</div></div>",
    "<div class='page-with-sidebar'><article><p>{0}</p></article><div id='comments'><article class='comment'>Nice!</article></div></div>",
    "<form id='page'><div class='social-layout'><div class='text'><p>{0}</p></div><div class='share'>Share</div></div></form>",
    "<div class='sidebar-left'><h1>{0}</h1><div class='widget'>Side</div></div><div class='cookie'>Cookies</div>",
    "<article><p>{0}</p></article><div class='comments'><div>" + "Nice! " * 90 + "</div></div>",
])
def test_wrappers_named_after_a_sidebar_keep_the_main_text(page):
    text = prose("aa", 30, 1)
    assert html_paths.Page(page.format(text)).text(None) == text


@pytest.mark.parametrize("page", [
    "<div class='text'><p>Opening.</p><ul><li>{0}</li></ul></div>",
    "<div class='text'><p>Opening.</p><blockquote><p>{0}</p></blockquote></div>",
    "<div class='top'><h1>Opening.</h1></div><div class='text'><p>{0}</p></div>",
    "<div class='top'><h1>Opening.</h1></div><article><p>{0}</p></article>",
    "<div class='lead'><p>Opening.</p></div><div class='text'><p>{0}</p></div>",
])
def test_text_beside_the_largest_container_is_kept(page):
    text = prose("aa", 90, 1)
    found = html_paths.Page(f"<body><nav>Menu</nav>{page.format(text)}<footer>Foot</footer></body>")
    assert found.text(None) == f"Opening. {text}"
    assert all(found.text(path) == f"Opening. {text}" for path in found.paths)


def test_wrapped_licence_notices(spark):
    notices = {
        "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
               "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
               "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of "
               "the Software.",
        "bsd": "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
               "the following conditions\nare met:",
        "gpl": "# This program is free software: you can redistribute it and/or modify\r\n# it under the terms of the GNU General "
               "Public License as published by\r\n# the Free Software Foundation, either version 3 of the License, or\r\n# (at "
               "your option) any later version.",
        "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v.\n2.0. If a copy was not given"}
    rows = [(f, f"{prose('aa', 20, 1)}\nSome words\nwithout an end\n\n{notice}\n\nMore.") for f, notice in notices.items()]
    rows += [("two", "Released under the MIT License\nLicensed under CC BY 4.0"), ("no", "He lost his driving\nlicense there")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    found = licences.licence_notices(docs, licences.fit_licence_model(docs)).collect()
    assert sorted((r.doc_id, r.paragraph_no, r.family) for r in found) == sorted(
        [(f, 4, f) for f in notices] + [("two", 0, "mit"), ("two", 1, "cc-by"), ("no", 0, "unknown")])


def test_licences_in_other_words_and_denied(spark):
    notices = {  # none of these sentences is among the wordings learned from
        "This library comes to you under the GNU Lesser General Public License": "lgpl",
        "The server is offered under the AGPL-3.0": "agpl", "Made available under the terms of the ISC licence": "isc",
        "Dedicated to the public under CC0 1.0": "cc0", "// SPDX-License-Identifier: Apache-2.0": "apache",
        "# SPDX-License-Identifier: MIT": "mit", "Distributed under GPLv3": "gpl",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "The code is available under the terms of the MIT license": "mit",
        "You can use it under the GPL, version 2 or later. It was not easy to write.": "gpl",
        "These tools are not released under the MIT License": "unknown",
        "Code in this folder is not covered by the Apache License": "unknown",
        "She read a long paper about the GNU General Public License": "unknown"}
    docs = spark.createDataFrame(list(notices.items()), "text string, doc_id string")
    found = licences.licence_notices(docs, licences.fit_licence_model(docs.limit(0))).collect()
    assert {r.paragraph: r.family for r in found} == notices and len(found) == len(notices)


def test_licence_threshold_has_the_fewest_errors():
    assert licences.best_threshold([]) == licences.best_threshold([(0.2, False), (0.9, True)]) == 0.5
    assert 0.7 < licences.best_threshold([(0.2, False), (0.7, False), (0.9, True)]) < 0.9
    assert 0.1 < licences.best_threshold([(0.1, False), (0.3, True), (0.9, True)]) < 0.3


@pytest.mark.parametrize("words", [20, 600, 3000])
def test_every_window_repeats_the_system_turn(spark, words):
    # Made-up turns of plain words.
    rule = " ".join(["rule"] * words)
    rows = [(1, 0, "system", rule)] + [(1, t, ("assistant", "user")[t % 2], f"turn{t} " * 60) for t in range(1, 30)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat_windows.format_conversations(turns).orderBy("window").collect()
    assert len(windows) > 3 and all(w.tokens <= chat_windows.WINDOW_TOKENS for w in windows)
    start = f"<|turn|>system\n{' '.join(['rule'] * min(words, 700))}"
    later = [w for w in windows if f"<|more|>system" not in w.text]
    assert len(later) > 3 and all(w.text.startswith(start) for w in later)
    if words == 20:  # with room left, the last turns are repeated too
        assert all(w.text[:w.new_from].count("<|turn|>") > 1 for w in later[1:])


def test_signs_without_letters_have_no_language():
    encoder = language_id.LanguageEncoder({"en": b"the and of to in", "de": b"der die das und zu"})
    assert [encoder.classify(t)[0] for t in ("½", "² ³", "12 34", "", None)] == ["und"] * 5
    assert encoder.classify("½ the")[0] in ("en", "de")


def test_sections_of_an_article_may_be_named_after_anything():
    body = "Some words of the article that go on for a while. " * 4
    page = f"""<body><nav>Menu</nav><article><h1>Title</h1><p>{body}</p><section id='form-validation'><p>One.</p></section>
        <div id='search-trees'>Two.</div><p class='social-history'>Three.</p><h2 id='related'>Four</h2>
        <div class='ad'>Buy</div><div class='share-buttons'>Share</div><div id='comments'><p>First!</p></div>
        <aside>More</aside><p>{body}</p></article><div class='related-posts'>Others</div></body>"""
    text = html_paths.Page(page).text(None)
    assert text == " ".join(["Title", body.strip(), "One. Two. Three. Four", body.strip()])
