"""License names and notices in texts, found by diagonal voting.

All pairs of adjacent words of the texts are joined to their places in a small table of
templates. A match at word ``a`` of a text and word ``b`` of a template votes for the
diagonal ``a - b``: a true copy of the template puts its votes on one diagonal, chance
matches scatter. Words left out or put in shift the rest of a copy to a diagonal nearby,
so neighbouring diagonals are merged. Each merged span is then verified by the share of
the template that it covers, in little more room than the template takes.

Words are runs of letters, digits and all characters beyond ASCII, with A-Z lower-cased.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadlens.llm.text import SIGNS, mix, text_slices, word_hashes
from roadlens.session import materialize, read_table

#: Names of licenses and their labels. A name counts wherever all its words stand in a row.
NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Sentences by which authors put a work under a license, by label.
NOTICES = {
    "agpl": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation",
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-nc": "Licensed under CC BY-NC 4.0",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc0": "has waived all copyright and related or neighboring rights to this work",
    "gpl": "it under the terms of the GNU General Public License as published by the Free Software Foundation",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "lgpl": "it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License",
}

#: Votes that a diagonal needs to belong to a copy, and words by which diagonals of one copy may differ.
VOTES, SHIFT = 3, 8
#: Least share of a notice's word pairs that a copy covers, and most room it takes, in lengths of the notice.
SHARE, ROOM = 0.7, 1.5

#: Word pairs of all templates together that are copied to each executor. With more, the join shuffles.
BROADCAST = 100_000


def _pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word together with the next one, and the index of each text's first word (plus the end)."""
    words, firsts = word_hashes(data, offsets, SIGNS)
    return mix(words[:-1] * np.uint64(0xD6E8FEB86659FD93) + words[1:]).view(np.int64), firsts


def _template_pairs(spark: SparkSession, names: Mapping[str, str], notices: Mapping[str, str]) -> DataFrame:
    """Word pairs of all templates: ``pair``, ``place``, ``label``, ``is_name``, ``size`` (pairs of the template), ``template``."""
    rows = []
    for number, (text, label, is_name) in enumerate([(text, label, True) for text, label in names.items()]
                                                    + [(text, label, False) for label, text in notices.items()]):
        data = np.frombuffer(text.encode(), np.uint8)
        pairs = _pairs(data, np.array([0, len(data)]))[0].tolist()
        if not pairs:
            raise ValueError(f"a template needs two words or more: {text!r}")
        rows += [(pair, place, label, is_name, len(pairs), number) for place, pair in enumerate(pairs)]
    table = spark.createDataFrame(rows, "pair long, place int, label string, is_name boolean, size int, template int")
    return F.broadcast(table) if len(rows) <= BROADCAST else table


def _text_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each text one row with its id and number of words (as ``at``), and one row for each of its word pairs."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        ids = batch.column(0)
        for first, last, data, offsets in text_slices(batch.column(1)):
            pairs, firsts = _pairs(data, offsets)
            rows, n = np.arange(row, row + last - first), np.diff(firsts)
            row += last - first
            yield pa.record_batch([pa.array(rows), ids.slice(first, last - first), pa.array(n), pa.nulls(last - first, pa.int64())],
                                  ["row", "doc_id", "at", "pair"])
            inside = np.ones(len(pairs), bool)
            borders = firsts[1:-1] - 1
            inside[borders[(borders >= 0) & (borders < len(pairs))]] = False  # no pair reaches into the next text
            at = (np.arange(int(n.sum())) - np.repeat(firsts[:-1], n))[:len(pairs)][inside]
            owner, pairs = np.repeat(rows, n)[:len(inside)][inside], pairs[inside]
            for k in range(0, len(pairs), 1 << 16):
                some = slice(k, k + (1 << 16))
                yield pa.record_batch([pa.array(owner[some]), pa.nulls(len(at[some]), ids.type), pa.array(at[some]), pa.array(pairs[some])],
                                      ["row", "doc_id", "at", "pair"])
    pa.default_memory_pool().release_unused()  # the worker stays for other tasks


def _names(votes: DataFrame) -> DataFrame:
    """Places where every word pair of a name votes for one diagonal."""
    return votes.where(F.col("is_name") & (F.size("places") == F.col("size"))).select(
        "row", "is_name", "label", F.col("diagonal").alias("first"), (F.col("diagonal") + F.col("size")).alias("last"), F.lit(1.0).alias("share"))


def _notices(votes: DataFrame) -> DataFrame:
    """Verified copies of notices; of copies that overlap, those covered most completely."""
    line = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(line) > SHIFT, F.lit(True))
    merged = (votes.where(~F.col("is_name") & (F.size("places") >= VOTES)).withColumn("apart", apart.cast("int"))
              .withColumn("copy", F.sum("apart").over(line)).groupBy("row", "template", "label", "is_name", "size", "copy")
              .agg(F.min(F.col("diagonal") + F.array_min("places")).alias("first"), F.max(F.col("diagonal") + F.array_max("places") + 1).alias("last"),
                   (F.size(F.array_distinct(F.flatten(F.collect_list("places")))) / F.col("size")).alias("share"))
              .where((F.col("share") >= SHARE) & (F.col("last") - F.col("first") <= ROOM * (F.col("size") + 1))))
    along = Window.partitionBy("row").orderBy("first", "last", "template")
    reached = F.max("last").over(along.rowsBetween(Window.unboundedPreceding, -1))
    spot = Window.partitionBy("row", "spot")
    return (merged.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int")).withColumn("spot", F.sum("new").over(along))
            .withColumn("best", F.max("share").over(spot)).where("share = best").select("row", "is_name", "label", "first", "last", "share"))


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """One row per input row: ``doc_id``, ``n_words`` and ``found``, the license names and notices in its text.

    ``names`` maps phrases to labels, ``notices`` labels to sentences; both need two words
    or more. An entry of ``found`` has its first and last word (counted from 0), ``label``,
    ``is_name`` and ``share``, the part of the template that it covers. Names are found
    word for word, also where they overlap; notices may differ by some words.

    A null text counts as empty and has no words. Rows with a null or repeated id are all
    returned. An empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    pairs = rows.mapInArrow(_text_pairs, f"row long, doc_id {rows.schema['doc_id'].dataType.simpleString()}, at long, pair long")
    # Each task numbers its own rows, which holds as only one attempt of a task gets written.
    hits = materialize(pairs.join(_template_pairs(docs.sparkSession, names, notices), "pair", "left")
                       .where(F.col("pair").isNull() | F.col("template").isNotNull()), "license-votes")
    votes = (hits.where(F.col("template").isNotNull()).withColumn("diagonal", F.col("at") - F.col("place"))
             .groupBy("row", "template", "label", "is_name", "size", "diagonal").agg(F.collect_set("place").alias("places")))
    found = _names(votes).unionByName(_notices(votes))
    found = found.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last", "label", "is_name", "share"))).alias("found"))
    return (hits.where(F.col("template").isNull()).select("row", "doc_id", F.col("at").alias("n_words")).join(found, "row", "left")
            .select("doc_id", "n_words", F.coalesce("found", F.array().cast(found.schema["found"].dataType)).alias("found")))


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses of every document: how often and where they are named, and all labels with the best share of a template."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    named = F.filter("found", lambda x: x["is_name"])
    labels = lambda entries: F.array_join(F.array_sort(F.array_distinct(F.transform(entries, lambda x: x["label"]))), ",")
    start = lambda least: least(F.transform(named, lambda x: x["first"]))
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"), start(F.array_min).alias("first_word"), start(F.array_max).alias("last_word"),
        labels(named).alias("base_labels"), labels(F.col("found")).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))
