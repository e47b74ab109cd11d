"""Licence notices in documents: a trained paragraph classifier confirmed against templates.

A multinomial logistic regression over word n-grams learns licence families
from notices, and the unknown class from corpus paragraphs and from sentences
that mention or deny a licence without granting one.  Notices are made by rule
from wordings and licence names.  A family counts only if it outweighs the
unknown class by a threshold set on wordings kept out of the fit, and the
paragraph holds a name of the family or most word shingles of its standard text.
Wrapped lines are joined first, and only sentences with licence words are
judged.  Scoring uses DataFrame and MLlib transformations alone.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.session import materialize

UNKNOWN = "unknown"
SHINGLE_WORDS = 5
MIN_SHARE = 0.8
#: Corpus paragraphs read as examples of the unknown class.
UNKNOWN_PARAGRAPHS = 2000

#: Names of licences by family, long and short.
NAMES = {
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL", "AGPLv3", "AGPL-3.0"),
    "apache": ("Apache License", "Apache License, Version 2.0", "Apache Software License", "Apache 2.0"),
    "bsd": ("BSD License", "BSD 3-Clause License", "BSD-2-Clause", "BSD-3-Clause", "BSD-style license"),
    "cc-by": ("Creative Commons Attribution", "CC BY", "CC BY 4.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "CC BY-NC", "CC BY-NC 4.0"),
    "cc-by-nc-nd": ("Creative Commons Attribution-NonCommercial-NoDerivatives", "CC BY-NC-ND", "CC BY-NC-ND 4.0"),
    "cc-by-nc-sa": ("Creative Commons Attribution-NonCommercial-ShareAlike", "CC BY-NC-SA", "CC BY-NC-SA 4.0"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND", "CC BY-ND 4.0"),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA", "CC BY-SA 4.0"),
    "cc0": ("Creative Commons Zero", "CC0", "CC0 1.0 Universal"),
    "epl": ("Eclipse Public License", "EPL-2.0", "EPL 1.0"),
    "gpl": ("GNU General Public License", "GNU General Public License, version 3", "GNU GPL", "GPL", "GPLv2", "GPLv3"),
    "isc": ("ISC License",),
    "lgpl": ("GNU Lesser General Public License", "GNU Library General Public License", "GNU LGPL", "LGPL", "LGPLv3",
             "LGPL-2.1"),
    "mit": ("MIT License", "MIT/X11 License", "Expat License", "MIT-licensed"),
    "mpl": ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL 2.0"),
    "unlicense": ("The Unlicense", "Unlicense"),
}
#: Names that are common words or institutions too; they count only after one of ``LEADS``.
SHORT_NAMES = {"apache": "Apache", "bsd": "BSD", "isc": "ISC", "mit": "MIT", "mpl": "MPL"}
LEADS = ("under", "under the", "identifier", "license")
#: Standard texts that grant a licence, some without its name.
TEXTS = {
    "apache": ("Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except "
               "in compliance with the License",),
    "bsd": ("Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met",),
    "cc0": ("To the extent possible under law, the author has waived all copyright and related or neighboring rights "
            "to this work",),
    "gpl": ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation",),
    "isc": ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",),
    "lgpl": ("This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
             "Lesser General Public License as published by the Free Software Foundation",),
    "mit": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files",),
    "mpl": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",),
    "unlicense": ("This is free and unencumbered software released into the public domain",),
}
#: What notices say was done with a work; "under" and a licence follow.
DONE = ("available", "distributed", "licensed", "published", "released")
#: Wordings that grant the named licence.
GRANTS = ("{}", "License: {}", "SPDX-License-Identifier: {}", "Licensed under {}", "Licensed under the {}",
          "Released under the {}", "Released under {}", "This work is licensed under a {} International License",
          "Distributed under the terms of the {}", "Use of this source code is governed by a {}",
          "The files are subject to the {}", "Dual licensed under the {}", "You may use it under the {}",
          *(f"{work} {done} under the {{}}" for work in ("This text is", "The files are") for done in DONE))
#: Wordings that name a licence without granting it.
DENIALS = ("The {} does not apply to this file", "It cannot be used under the {}", "This isn't licensed under {}",
           "The {} was written many years ago", "She compared the {} with other licenses", "An article about the {}",
           "Unlike programs under the {} this one is sold", "He asked whether the {} allows this",
           "Many people have read the {}", "What does the {} say", "It has never been licensed under the {}",
           "Nobody may use it under the {}",
           *(f"{work} {no} {done} under the {{}}" for work in ("This text is", "The files are")
             for no in ("not", "never", "no longer") for done in DONE))
#: Wordings kept out of the fit; they set the threshold between a family and the unknown class.
KEPT_OUT_GRANTS = ("The code is offered under the terms of the {}", "Shared under the {}",
                   "All parts of it are covered by the {}", "You can copy these pages under the {}", "Source code: {}")
KEPT_OUT_DENIALS = ("The project was never offered under the {}", "These pages are not covered by the {}",
                    "Lawyers wrote about the {} for years", "The book is not shared under {}",
                    "He has seen an article on the {}")
#: Sentences with licence words that grant nothing.
MENTIONS = (
    "She renewed her driving license at the office last week",
    "The restaurant lost its license to serve alcohol",
    "The copyright on the novel expired long ago",
    "All rights reserved", "The software company sells a license for every user",
    "The general public was not permitted to enter", "You need permission to use the source of this river",
    "The license fee rose again this year", "Version 2.0 of the program was released under pressure",
    "The Apache people of the south-west", "Researchers at MIT released a study",
)
#: Every notice has one of these in its lower-case text, or a short name after "under"; no other paragraph can be one.
STEMS = ("licens", "licenc", "permis", "permit", "public domain", "waived all", "creative commons", "gpl", "cc by", "cc-by",
         "cc0", "mpl 2", "mpl-2", "epl-2", "epl 1", "bsd-2", "bsd-3", "apache 2", "apache-2")
UNDER_SHORT_NAME = r"under[\s\x01]+(?:the[\s\x01]+)?(?:" + "|".join(SHORT_NAMES.values()).lower() + r")\b"
#: Between two sentences of a paragraph.
SENTENCE_END = r"(?<=[.!?])\s+(?=\p{Lu})"
#: Stands for a line end within a paragraph.
JOINT = "\x01"
#: Words that open a notice on a line of its own.
OPENINGS = ("Distributed under", "Licensed under", "Permission is", "Permission to", "Published under",
            "Redistribution and", "Released under", "SPDX-License-Identifier", "This Source", "This program",
            "This software", "This work", "Use of")
#: A line goes on in the next one unless it ends a sentence, or the next is blank or opens a notice.
_GOES_ON = (r"([^\s.!?]|\bv\.)[^\S\r\n]*+\R(?![^\w\r\n]*+(?:" + "|".join(OPENINGS)
            + r")\b)(?![^\S\r\n]*+(?:\R|\z))")


def names_licence(text: Column) -> Column:
    """Whether ``text`` has a licence word; plain searches in text lowered once, as most texts have none."""
    return F.exists(F.array(F.lower(text)), lambda low: reduce(
        or_, [low.contains(stem) for stem in STEMS]) | (low.contains("under") & low.rlike(UNDER_SHORT_NAME)))


def words_of(text: Column) -> Column:
    """Lower-case runs of letters and digits, "licence" spelled "license"."""
    plain = F.replace(F.lower(text), F.lit("licence"), F.lit("license"))
    return F.array_remove(F.split(plain, r"[^\p{L}\p{N}]+"), "")


def runs_of(words: Column, length: int) -> Column:
    """All runs of ``length`` words, joined by spaces; the whole text if it is shorter."""
    last = F.greatest(F.size(words) - length + 1, F.lit(1))
    return F.transform(F.sequence(F.lit(1), last), lambda at: F.array_join(F.slice(words, at, length), " "))


def _terms(paragraphs: DataFrame) -> DataFrame:
    words = words_of(F.col("paragraph"))
    return (paragraphs.withColumn("words", words)
            .withColumn("terms", F.concat(*[runs_of(F.col("words"), n) for n in (1, 2, 3)])))


def _joined_lines(text: Column) -> Column:
    """Paragraphs and blank lines of ``text``, with ``JOINT`` in place of the line ends within a paragraph."""
    return F.split(F.regexp_replace(F.translate(text, JOINT, " "), _GOES_ON, f"$1{JOINT}"), "\\R", -1)


def _paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Paragraphs of all texts with their number among paragraphs and blank lines."""
    return (docs.select(F.col(doc_id).alias("id"),
                        F.posexplode_outer(_joined_lines(F.col(text))).alias("paragraph_no", "paragraph"))
            .where(F.trim("paragraph") != ""))


def _named_paragraphs(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """Paragraphs with a licence word, numbered by their first line in the document."""
    parts = (docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).where(names_licence(F.col("text")))
             .select("id", _joined_lines(F.col("text")).alias("parts")))
    named = F.filter(F.transform("parts", lambda part, at: F.struct(at.alias("at"), part.alias("part"))),
                     lambda x: names_licence(x["part"]))

    def first_line(at: Column) -> Column:
        before = F.array_join(F.slice("parts", 1, at), "")
        return at + F.length(before) - F.length(F.translate(before, JOINT, ""))

    numbered = F.transform(named, lambda x: F.struct(first_line(x["at"]).alias("paragraph_no"), F.translate(
        x["part"], JOINT, " ").alias("paragraph")))
    return parts.select("id", F.inline(numbered))


def _worded(wordings: tuple[str, ...], family: str | None = None) -> list[tuple[str, str]]:
    """Every licence name in each of the ``wordings``, as (``family`` or the name's own, paragraph)."""
    names = [(of, name) for of, names in NAMES.items() for name in names]
    names += [(of, name) for of, name in SHORT_NAMES.items() if family is None]
    return [(family or of, wording.format(name)) for of, name in names for wording in wordings
            if name not in SHORT_NAMES.values() or "under" in wording or "Identifier" in wording]


def labelled_notices(spark: SparkSession) -> DataFrame:
    """Examples of every ``family`` and of the unknown class, a few thousand short paragraphs made by rule."""
    texts = [(family, text) for family, texts in TEXTS.items() for text in texts]
    # standard texts also stand in the middle of running text
    texts += [(family, f"{text} see the file") for family, text in texts]
    rows = _worded(GRANTS) + texts + _worded(DENIALS, UNKNOWN) + [(UNKNOWN, mention) for mention in MENTIONS]
    return spark.createDataFrame(rows, "family string, paragraph string")


def fit_licence_model(docs: DataFrame, text: str = "text", unknown: int = UNKNOWN_PARAGRAPHS) -> PipelineModel:
    """Train on :func:`labelled_notices` and on up to ``unknown`` paragraphs of ``docs`` without licence words.

    Only n-grams of the notices are features, so other words of a paragraph
    change nothing.  The kept-out wordings set the model's thresholds.
    """
    spark = docs.sparkSession
    notices = labelled_notices(spark)
    plain = materialize(_paragraphs(docs.withColumn("_none", F.lit(None).cast("string")), "_none", text)
                        .where(~names_licence(F.col("paragraph"))).select(F.lit(UNKNOWN).alias("family"), "paragraph")
                        .orderBy(F.xxhash64("paragraph"), "paragraph").limit(unknown))
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=1.0).fit(_terms(notices))
    labels = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(notices)
    rows = _terms(notices.withColumn("weight", F.lit(1.0)).unionByName(plain.withColumn("weight", F.lit(0.2))))
    regression = LogisticRegression(regParam=0.0005, maxIter=60, weightCol="weight", family="multinomial")
    # a few thousand short rows: one partition spares each of the many steps a shuffle
    fitted = regression.fit(vocabulary.transform(labels.transform(rows)).coalesce(1))
    model = PipelineModel([vocabulary, labels.setHandleInvalid("keep"), fitted])
    kept_out = spark.createDataFrame(
        [(True, p) for _, p in _worded(KEPT_OUT_GRANTS)] + [(False, p) for _, p in _worded(KEPT_OUT_DENIALS, UNKNOWN)],
        "grants boolean, paragraph string")
    least = best_threshold([tuple(r) for r in _compared(kept_out, model).select("weight", "grants").collect()])
    fitted.setThresholds([1 - least if family == UNKNOWN else least for family in labels.labels])
    return model


def best_threshold(judged: list[tuple[float, bool]]) -> float:
    """The weight from which a family counts: fewest errors on ``judged`` (weight, grants a licence), then nearest 0.5."""
    weights = sorted({w for w, _ in judged})
    steps = [0.5, *[(a + b) / 2 for a, b in zip(weights, weights[1:])]]
    matching, other = (np.sort([w for w, y in judged if y == kind]) for kind in (True, False))
    errors = np.searchsorted(matching, steps) + other.size - np.searchsorted(other, steps)
    return min(zip(errors.tolist(), [abs(s - 0.5) for s in steps], steps, strict=True))[2]


def _compared(paragraphs: DataFrame, model: PipelineModel) -> DataFrame:
    """Add each paragraph's likeliest ``family``, its ``probability``, ``weight`` against unknown and ``template_share``."""
    vocabulary, labels, regression = model.stages
    chances = vector_to_array("probability")
    of_family = F.array(*[F.struct(F.get(chances, n).alias("probability"), F.lit(family).alias("family"))
                          for n, family in enumerate(labels.labels) if family != UNKNOWN])
    naming = F.filter(F.split("paragraph", SENTENCE_END), names_licence)
    judged = paragraphs.withColumns({"whole": F.col("paragraph"), "paragraph": F.array_join(naming, " ")})
    scored = regression.transform(vocabulary.transform(_terms(judged))).withColumns(
        {"likeliest": F.array_max(of_family), "unknown": F.get(chances, labels.labels.index(UNKNOWN))})
    scored = scored.withColumns({"family": F.col("likeliest.family"), "probability": F.col("likeliest.probability"),
                                 "paragraph": F.col("whole"), "shingles": runs_of(F.col("words"), SHINGLE_WORDS),
                                 "line": F.concat(F.lit(" "), F.array_join("words", " "), F.lit(" "))})

    def share(text: str) -> Column:
        shingles = _shingles(text)
        return F.size(F.array_intersect("shingles", F.array(*map(F.lit, shingles)))) / F.lit(len(shingles))

    def template_share(family: str) -> Column:
        names = [_plain(name) for name in NAMES[family]]
        names += [f"{lead} {_plain(SHORT_NAMES[family])}" for lead in LEADS if family in SHORT_NAMES]
        named = F.col("line").rlike(f" (?:{'|'.join(names)}) ")
        return F.when(named, 1.0).otherwise(F.greatest(F.lit(0.0), F.lit(0.0), *map(share, TEXTS.get(family, ()))))

    best = reduce(lambda rest, family: F.when(F.col("family") == family, template_share(family)).otherwise(rest),
                  NAMES, F.lit(0.0))
    return scored.withColumns(
        {"template_share": best, "weight": F.col("probability") / (F.col("probability") + F.col("unknown"))})


def licence_notices(docs: DataFrame, model: PipelineModel, doc_id: str = "doc_id", text: str = "text",
                    min_share: float = MIN_SHARE) -> DataFrame:
    """Paragraphs of ``docs`` that grant or name a licence.

    Columns: the id, ``paragraph_no`` (its first line, from 0), ``family`` (``unknown`` where
    the classifier or the templates don't confirm one), ``probability``,
    ``template_share`` (1 where a name of the family stands, else the share of its
    standard text's word shingles) and ``paragraph``.  A paragraph that denies a
    licence is ``unknown``; one that grants several gives the likeliest.  Paragraphs without a licence word give no row, nor do
    null and empty texts; repeated documents give their rows each.
    """
    compared = _compared(_named_paragraphs(docs, doc_id, text), model)
    least = model.stages[2].getThresholds()[model.stages[1].labels.index(next(iter(NAMES)))]
    confirmed = (F.col("template_share") >= min_share) & (F.col("weight") >= least)
    return compared.select(F.col("id").alias(doc_id), "paragraph_no",
                           F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"),
                           "probability", "template_share", "paragraph")


def _plain(notice: str) -> str:
    """The words of ``notice``, cut as :func:`words_of` does, with single spaces."""
    return " ".join("".join(c if c.isalnum() else " " for c in notice.lower()).split())


def _shingles(text: str) -> list[str]:
    """Distinct word shingles of a standard text, cut as :func:`runs_of` does."""
    words = _plain(text).split()
    return sorted({" ".join(words[at:at + SHINGLE_WORDS]) for at in range(max(1, len(words) - SHINGLE_WORDS + 1))})
