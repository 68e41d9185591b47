"""Finding licence notices in texts, with DataFrame functions only.

Texts and notices are cut into overlapping windows of four words, and each window gets two
MinHash bands of three minima.  Text windows start at every second word and notice windows at every
word, so a notice of five words or more always holds a whole text window that equals one
of its own, which collides for certain; windows with other words rarely do.  Notices retrieved this way are
then verified exactly, by the share of their five-word shingles that the text contains.  Where another
licence's notice says nearly the same, as other versions do, the text must also contain the shingles that differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from pictor.llm.text import let
from pictor.tables import read_table

# Common notices by SPDX identifier.
NOTICES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use "
        "this file except in compliance with the License. You may obtain a copy of the "
        "License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "MIT": (
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files (the \"Software\"), to deal in the "
        "Software without restriction",
    ),
    "GPL-3.0": (
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License version 3 as published by the Free Software "
        "Foundation",
    ),
    "GPL-2.0": (
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
        "This program is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU General Public License version 2 as published by the Free Software "
        "Foundation",
    ),
    "LGPL-2.0": (
        "This work is licensed under the GNU Library General Public License, version 2.",
        "This library is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Library General Public License as published by the Free Software "
        "Foundation; either version 2 of the License",
    ),
    "LGPL-2.1": (
        "This work is licensed under the GNU Lesser General Public License, version 2.1.",
        "This library is free software; you can redistribute it and/or modify it under the "
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation; either version 2.1 of the License",
    ),
    "LGPL-3.0": (
        "This work is licensed under the GNU Lesser General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU Lesser General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "AGPL-3.0": (
        "This work is licensed under the GNU Affero General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the "
        "terms of the GNU Affero General Public License as published by the Free Software "
        "Foundation, either version 3 of the License",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "CC-BY-4.0": (
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    ),
    "CC-BY-SA-4.0": (
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ),
    "CC-BY-NC-4.0": (
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
}
SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
WINDOW_WORDS = 4
STEP_WORDS = 2
BANDS = 2
MINIMA = 3


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words; anything but letters and digits separates them."""
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z0-9\x{80}-\x{10FFFF}]+")
    return F.transform(F.filter(words, lambda w: w != ""), lambda w: F.xxhash64(w))


def _starts(words: Column, length: int, step: int = 1) -> Column:
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last, F.lit(step))).otherwise(
        F.array().cast("array<int>"))


def _shingles(words: Column) -> Column:
    return F.array_distinct(F.transform(
        _starts(words, SHINGLE_WORDS),
        lambda i: F.xxhash64(*(words[i + j] for j in range(SHINGLE_WORDS)))))


def _band_keys(words: Column, step: int) -> Column:
    """The MinHash band keys of all windows; combining with a constant reorders the hashes."""
    def constant(k: int) -> Column:
        return F.lit((k * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF) - (1 << 63))

    def key(i: Column, band: int) -> Column:
        minima = (F.least(*(words[i + j].bitwiseXOR(constant(band * MINIMA + m + 1))
                            for j in range(WINDOW_WORDS))) for m in range(MINIMA))
        return F.xxhash64(F.lit(band), *minima)

    def band_keys(band: int) -> Column:
        return F.transform(_starts(words, WINDOW_WORDS, step), lambda i: key(i, band))

    return F.array_distinct(F.concat(*map(band_keys, range(BANDS))))


def notice_table(spark: SparkSession, notices: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per notice: its licence, number, band keys and shingles."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    frame = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)],
                                  "notice int, license string, notice_text string")
    words = frame.withColumn("notice_words", _word_hashes(F.col("notice_text")))
    return words.select("notice", "license", _band_keys(F.col("notice_words"), 1).alias("keys"),
                        _shingles(F.col("notice_words")).alias("notice_shingles"))


def _differences(row: Row, known: list[Row]) -> list[list[int]]:
    """For each other licence's notice that nearly contains this one, the shingles it lacks."""
    own = set(row["notice_shingles"])
    missing = {tuple(sorted(own.difference(other["notice_shingles"])))
               for other in known if other["license"] != row["license"]}
    return [list(part) for part in sorted(missing) if part and (len(own) - len(part)) / len(own) >= MIN_CONTAINMENT]


def scan(docs: DataFrame, notices: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Rows (doc_id, license, containment), one for each licence that a document names.

    ``containment`` is the share of the best notice's shingles that the text holds, at least
    0.8.  Null, empty and very short texts name no licence.  Rows with one ``doc_id`` are
    taken as parts of one document.  Notices need at least five words.  They are a fixed
    list, so their keys are a constant of the plan and no text is shuffled.
    """
    table = notice_table(docs.sparkSession, NOTICES if notices is None else notices)
    known = table.collect()
    all_keys = sorted({key for row in known for key in row["keys"]})
    if not all_keys:
        return docs.select("doc_id", F.lit("").alias("license"), F.lit(0.0).alias("containment")
                           ).where(F.lit(False))

    def share(shingles: Column, notice: list[int]) -> Column:
        return F.size(F.array_intersect(shingles, F.lit(notice))) / F.lit(float(len(notice)))

    def containment(row: Row, hits: Column, shingles: Column) -> Column:
        named = F.arrays_overlap(hits, F.lit(row["keys"]))
        for part in _differences(row, known):
            named = named & (share(shingles, part) >= MIN_CONTAINMENT)
        return F.when(named, share(shingles, row["notice_shingles"])).otherwise(0.0)

    def verified(hits: Column, words: Column) -> Column:
        """A struct for each licence with a retrieved notice that the text contains."""
        def best(shingles: Column) -> Column:
            return F.array(*(F.struct(F.lit(name).alias("license"), F.greatest(F.lit(0.0), *(
                containment(row, hits, shingles) for row in known if row["license"] == name
            )).alias("containment")) for name in sorted({row["license"] for row in known})))
        return F.when(F.size(hits) > 0, F.filter(
            let(_shingles(words), best), lambda found: found["containment"] >= MIN_CONTAINMENT))

    found = let(_word_hashes(F.col("text")), lambda words: let(
        F.array_intersect(_band_keys(words, STEP_WORDS), F.lit(all_keys)),
        lambda hits: verified(hits, words)))
    return docs.select("doc_id", F.inline_outer(found)).where("license IS NOT NULL").groupBy(
        "doc_id", "license").agg(F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that each document's text names."""
    return scan(read_table(spark, folder, "documents"))
