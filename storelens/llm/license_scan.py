"""License notices found by an exact set-similarity join with known templates.

A paragraph matches a template when it holds enough of the template's distinct
words. Words are ordered by how many paragraphs of the corpus hold them. A
match must hold one of the template's rarest words, so only these are joined;
sizes and positions rule out most of what is left before whole sets decide.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.session import stored
from storelens.sources.tables import read_table

#: Phrases that name a license, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Sentences of common license notices, and the license's label.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0": "apache",
    "This program is free software: you can redistribute it and/or modify it under the terms of the "
    "GNU General Public License": "gpl",
    "This work is licensed under the GNU General Public License": "gpl",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    "associated documentation files": "mit",
    "Released under the MIT License": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "Licensed under CC BY NC 4.0": "cc-by-nc",
    "Licensed under CC BY SA 4.0": "cc-by-sa",
}
#: A match holds at least so many hundredths of the template's distinct words.
CONTAINED = 90

# Only 0-9, A-Z, a-z and bytes of non-ASCII letters make words.
_to_words = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
_paragraph = re.compile(rb"\n[ \t\r]*\n")


def words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters and digits and of other than ASCII characters."""
    return text.translate(_to_words).split()


def phrase_places(found: list[bytes], phrase: list[bytes]) -> list[int]:
    """Where the words of ``phrase`` stand in a row."""
    places, at = [], -1
    for _ in range(found.count(phrase[0])):
        at = found.index(phrase[0], at + 1)
        if found[at:at + len(phrase)] == phrase:
            places.append(at)
    return places


def scan_licenses(docs: DataFrame, templates: dict[str, str] = TEMPLATES, percent: int = CONTAINED) -> DataFrame:
    """Licenses named or quoted in each row of ``docs(doc_id, text, ...)``.

    Columns: doc_id, n_words, n_base (places of the phrases), first_word,
    last_word (their smallest and largest start, or null), base_labels,
    labels (with those of matching templates) and score (the largest share of
    a matching template's words that one paragraph holds, else 0). A null
    text is empty and has no labels.
    """
    spark = docs.sparkSession
    phrases = {label: [w.encode() for w in p.split()] for p, label in PHRASES.items()}
    sets = [sorted(set(words(t.encode()))) for t in templates]
    number = {w: i for i, w in enumerate(sorted({w for s in sets for w in s}))}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                found = words(text or b"")
                at = {label: phrase_places(found, p) for label, p in phrases.items() if p[0] in found}
                places = [i for x in at.values() for i in x]
                parts = _paragraph.split(text or b"")
                held = [sorted({number[w] for w in (found if len(parts) == 1 else words(p)) if w in number}) for p in parts]
                rows.append((row, doc, len(found), len(places), min(places, default=None), max(places, default=None),
                             sorted(k for k, v in at.items() if v), [h for h in held if h]))
                row += 1
            if rows:
                columns = [*zip(*rows)]
                kinds = [pa.int64()] * 6 + [pa.list_(pa.string()), pa.list_(pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    names = ["row", "doc_id", "n_words", "n_base", "first_word", "last_word", "base", "paragraphs"]
    rows = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        scan, "row long, doc_id long, n_words long, n_base long, first_word long, last_word long, base array<string>, "
        "paragraphs array<array<int>>"), "license-words")
    blocks = rows.select("row", F.posexplode("paragraphs").alias("block", "words"))
    # At most a few hundred words occur in templates; their order fits every worker.
    counts = {r["word"]: r["n"] for r in blocks.select(F.explode("words").alias("word")).groupBy("word").agg(
        F.count("*").alias("n")).collect()}
    order = {w: i for i, w in enumerate(sorted(number.values(), key=lambda w: (counts.get(w, 0), w)))}
    rare = []
    for (_, label), held in zip(templates.items(), sets):
        ranks = sorted(order[number[w]] for w in held)
        need = -(-percent * len(ranks) // 100)
        rare += [(label, ranks, need, r, i) for i, r in enumerate(ranks[:len(ranks) - need + 1])]
    rare = spark.createDataFrame(rare, "label string, template array<int>, need int, word int, place int")
    by_number = F.array(*[F.lit(order[i]) for i in range(len(order))])
    blocks = blocks.withColumn("ranks", F.array_sort(F.transform("words", lambda w: F.get(by_number, w))))
    found = blocks.select("row", "ranks", F.posexplode("ranks").alias("at", "word")).join(F.broadcast(rare), "word").where(
        "size(ranks) >= need and 1 + least(size(ranks) - at, size(template) - place) - 1 >= need - place")
    both = F.size(F.array_intersect("ranks", "template"))
    found = found.where(both >= F.col("need")).groupBy("row").agg(
        F.collect_set("label").alias("more"), F.max(both / F.size("template")).alias("score"))
    joined = lambda c: F.array_join(F.array_sort(c), ",")
    return rows.drop("paragraphs").join(found, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", joined("base").alias("base_labels"),
        joined(F.array_union("base", F.coalesce("more", F.array().cast("array<string>")))).alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licenses named or quoted in all documents."""
    return scan_licenses(read_table(spark, root, "documents"))
