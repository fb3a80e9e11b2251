"""Detect licenses with an exact set-similarity join between text blocks and license templates.

Uses the filters from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008), applied to
containment: the fraction of a template's distinct words that appear in a block.
"""

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opslake.llm.columns import document_key, words
from opslake.operators.frames import with_sql_columns, summarize


@dataclass(frozen=True)
class LicenseTemplate:
    """Text that identifies a license. A ``verbatim`` template only matches as an exact phrase."""

    label: str
    text: str
    verbatim: bool = False


# Names commonly used to refer to licenses.
LICENSE_NAMES = (
    LicenseTemplate("gpl", "GNU General Public License", verbatim=True),
    LicenseTemplate("apache", "Apache License", verbatim=True),
    LicenseTemplate("cc-by", "CC BY", verbatim=True),
    LicenseTemplate("mit", "MIT License", verbatim=True),
)

# Short statements that restrict reuse, and the opening words of the standard notices of common licenses.
LICENSE_NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved", verbatim=True),
    LicenseTemplate("cc-by-nc", "CC BY-NC", verbatim=True),
    LicenseTemplate("cc-by-nd", "CC BY-ND", verbatim=True),
    LicenseTemplate("cc-by-sa", "CC BY-SA", verbatim=True),
    LicenseTemplate(
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "cc-by",
        "This work is licensed under a Creative Commons Attribution 4.0 International License",
    ),
    LicenseTemplate(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = LICENSE_NAMES + LICENSE_NOTICES,
    min_percent: int = 80,
) -> DataFrame:
    """Find all text blocks that contain at least ``min_percent`` of a template's words.

    Blocks are twice the length of the longest template and overlap by half, so any template-length passage fits
    entirely in one block. Verbatim templates require full containment and are then located exactly within the block.

    Returns ``doc_id``, ``n_words`` and ``matches``. Each match has a ``label`` and ``containment``, and matches are
    sorted by ``start``: the zero-based word offset of the block, or of the phrase itself if ``verbatim``. Null or
    empty texts have no matches. Rows with the same id and text produce a single result.

    Scans the corpus twice, to count words and to probe. Only matches and one key per document are shuffled.
    """
    tokenized_templates = _tokenize_templates(docs.sparkSession, templates)
    phrases = [row.phrase for row in tokenized_templates.collect()]
    stride = max(map(len, phrases))
    sorted_vocabulary = F.lit(
        _sort_by_frequency(docs, {word for phrase in phrases for word in phrase})
    )

    # array_intersect preserves the order of its first argument, so both sides are sorted by ascending frequency.
    template_sets = with_sql_columns(
        tokenized_templates.withColumn(
            "wanted", F.array_intersect(sorted_vocabulary, "phrase")
        ),
        needed=f"int((size(wanted) * if(verbatim, 100, {min_percent}) + 99) DIV 100)",
    )
    # Prefix filter: a block with none of the template's rarest words cannot reach the required overlap.
    prefixes = template_sets.selectExpr(
        "*", "explode(slice(wanted, 1, size(wanted) - needed + 1)) AS prefix_word"
    )
    block_expr = f"slice(words, block_start + 1, {2 * stride}) AS block"
    probes = (
        docs.select(document_key().alias("doc"), words().alias("words"))
        .selectExpr(
            "*",
            f"explode(sequence(0, greatest(size(words) - 1, 0), {stride})) AS block_start",
        )
        .selectExpr("doc", "size(words) AS n_words", "block_start", block_expr)
        .withColumn("present", F.array_intersect(sorted_vocabulary, "block"))
        .selectExpr("*", "posexplode_outer(present) AS (word_rank, word)")
    )
    length_filter = "size(present) >= needed"
    positional_filter = "size(present) - word_rank >= needed"
    overlap_expr = "array_intersect(wanted, present)"
    # A pair can join on several words. Verify and keep it only on the rarest one to avoid duplicates.
    overlap_filter = f"get({overlap_expr}, 0) = word AND size({overlap_expr}) >= needed"
    join_condition = F.expr(
        f"word = prefix_word AND {length_filter} AND {positional_filter} AND {overlap_filter}"
    )
    # Always keep each document's first probe, which avoids a third scan to recover unmatched documents.
    pairs = probes.join(F.broadcast(prefixes), join_condition, "left").where(
        "label IS NOT NULL OR (block_start = 0 AND coalesce(word_rank, 0) = 0)"
    )

    offsets_expr = f"filter(sequence(0, {stride - 1}), place -> slice(block, place + 1, size(phrase)) = phrase)"
    block_matches = pairs.selectExpr(
        "doc",
        "bigint(n_words) AS n_words",
        "block_start",
        "label",
        "verbatim",
        f"size({overlap_expr}) / size(wanted) AS containment",
        f"explode_outer(CASE WHEN verbatim THEN {offsets_expr} WHEN NOT verbatim THEN array(0) END) AS place",
    )
    match_struct = (
        "struct(bigint(block_start + place) AS start, label, containment, verbatim)"
    )
    matches_expr = (
        f"sort_array(collect_set({match_struct}) FILTER (WHERE place IS NOT NULL))"
    )
    return summarize(block_matches, ["doc", "n_words"], matches=matches_expr).select(
        "doc.doc_id", "n_words", "matches"
    )


def _tokenize_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = F.array(
        *(F.struct(*map(F.lit, astuple(template))) for template in templates)
    )
    templates_df = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rows))
        .toDF("label", "text", "verbatim")
    )
    return templates_df.select("label", "verbatim", words().alias("phrase"))


def _sort_by_frequency(docs: DataFrame, vocabulary: set[str]) -> list[str]:
    """Return the template vocabulary sorted by ascending corpus frequency."""
    occurrences = docs.select(F.explode(words()).alias("word")).where(
        F.col("word").isin(sorted(vocabulary))
    )
    counts = dict(occurrences.groupBy("word").count().collect())
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))
