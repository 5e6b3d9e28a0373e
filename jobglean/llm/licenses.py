"""Detect license notices in documents using exact phrase matching and a set-similarity join with notice templates.

A block is a sliding window of words, 25% longer than a template. It matches if it contains enough of the template's
distinct words, in any order. This catches notices that are reworded, rewrapped or mixed with names and years. The join
is exact and uses the PPJoin filters (Xiao et al., 2008) with words ordered by corpus frequency.
All matching runs in the JVM.
"""

import json
import re
import string
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobglean.sources.folders import ensure_checkpoint_dir

# Maps phrases that explicitly name a license to their labels.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
    "later version."
)
# (label, standard notice text) pairs: full notices first, then the one-line forms.
TEMPLATES = (
    ("agpl", _GNU_NOTICE.format("Affero General")),
    (
        "apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        'software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS '
        "OF ANY KIND, either express or implied. See the License for the specific language governing permissions and "
        "limitations under the License.",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met: Redistributions of source code must retain the above copyright notice, "
        "this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the "
        "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
        "other materials provided with the distribution.",
    ),
    ("gpl", _GNU_NOTICE.format("General")),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    ("lgpl", _GNU_NOTICE.format("Lesser General")),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of "
        "the Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
        "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled "
        "binary, for any purpose, commercial or non-commercial, and by any means.",
    ),
    ("agpl", "GNU Affero General Public License"),
    ("all-rights-reserved", "All rights reserved"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "SPDX-License-Identifier: Apache-2.0"),
    (
        "apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided",
    ),
    ("bsd", "SPDX-License-Identifier: BSD"),
    ("cc-by", "Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    (
        "cc-by-nc",
        "Creative Commons Attribution-NonCommercial 4.0 International License",
    ),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    (
        "cc-by-nd",
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    ("gpl", "SPDX-License-Identifier: GPL"),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    ),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mpl",
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

# A word is a run of ASCII letters, digits and any non-ASCII characters.
_WORD = "[a-z0-9\x80-\U0010ffff]+"
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_Templates = list[tuple[str, list[str]]]


def _group_templates(
    templates: Iterable[tuple[str, str]], max_group_words: int
) -> Iterator[_Templates]:
    """Yield one or more groups of (label, words). Only a single-template group may exceed ``max_group_words``."""
    group, n_words = [], 0
    for label, text in templates:
        if label is not None and (
            words := re.findall(_WORD, (text or "").translate(_ASCII_LOWER))
        ):
            if group and n_words + len(words) > max_group_words:
                yield group
                group, n_words = [], 0
            group.append((label, words))
            n_words += len(words)
    yield group


def _phrase_starts(phrase: list[str]) -> Column:
    """Return the start positions of exact matches of ``phrase``, using the ``tokens`` and ``positions`` columns."""

    def is_phrase_start(position: Column, index: Column) -> Column:
        is_contiguous = (
            F.get("positions", index + len(phrase) - 1) == position + len(phrase) - 1
        )
        return is_contiguous & (
            F.slice("tokens", index + 1, len(phrase)) == F.lit(phrase)
        )

    return F.when(
        F.array_contains("tokens", phrase[-1]), F.filter("positions", is_phrase_start)
    ).otherwise(F.array())


def _scan(docs: DataFrame, templates: _Templates) -> DataFrame:
    """Tokenize each text and return ``n_words``, the ``tokens`` in the template vocabulary and their ``positions``."""
    vocabulary = sorted({word for _, words in templates for word in words})
    words = F.col("words")
    positions = F.filter(
        F.sequence(F.lit(0), F.size(words)), lambda i: F.get(words, i).isin(vocabulary)
    )
    return (
        docs.select(
            F.struct("doc_id", F.xxhash64("text").alias("fingerprint")).alias("key"),
            F.regexp_extract_all(
                F.lower(F.coalesce("text", F.lit(""))), F.lit(_WORD), 0
            ).alias("words"),
        )
        .withColumn("positions", positions)
        .select(
            "key",
            F.size(words).cast("long").alias("n_words"),
            "positions",
            F.transform("positions", lambda position: words[position]).alias("tokens"),
        )
        .checkpoint()
    )


def _matching_blocks(
    tokenized_docs: DataFrame, templates: _Templates, percent: int
) -> DataFrame:
    """Return ``(key, match, positions)`` for each block with at least ``percent``% of a template's distinct words."""
    token_counts = dict(
        tokenized_docs.select(F.explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )

    def sort_by_freq(words: Iterable[str]) -> list[str]:
        return sorted(set(words), key=lambda word: (token_counts.get(word, 0), word))

    template_records = [
        dict(
            label=label,
            template=sort_by_freq(words),
            needed=-(-percent * len(set(words)) // 100),
            size=len(words),
        )
        for label, words in templates
    ]
    schema = "array<struct<label string, template array<string>, needed int, size int>>"
    min_overlap = F.col("needed")
    width = F.col("width")
    index = F.col("index")
    start = F.col("start")
    # Prefix filter: a block that meets the overlap threshold must contain one of the template's rarest words.
    prefixes = (
        tokenized_docs.sparkSession.range(1, numPartitions=1)
        .select(F.inline(F.from_json(F.lit(json.dumps(template_records)), schema)))
        .withColumn("width", F.ceil(F.col("size") * 1.25).cast("int"))
        .select(
            "*",
            F.posexplode(
                F.slice("template", 1, F.size("template") - min_overlap + 1)
            ).alias("place", "token"),
        )
    )

    def is_in_window(other_index: Column) -> Column:
        return (
            F.abs(F.get("positions", other_index) - F.get("positions", index)) < width
        )

    def get_word_at(other_index: Column) -> Column:
        return F.struct(
            F.get("positions", other_index).alias("position"),
            F.get("tokens", other_index).alias("token"),
        )

    # Only blocks that start with a template word need to be checked.
    def is_candidate_start(word: Column) -> Column:
        return (word["position"] <= F.col("hit")) & F.array_contains(
            "template", word["token"]
        )

    nearby_words = F.transform(
        F.filter(F.sequence(index - width, index + width), is_in_window), get_word_at
    )
    starts = F.filter("nearby", is_candidate_start)
    block = F.filter(
        "nearby", lambda word: word["position"].between(start, start + width - 1)
    )
    token_order = F.split(
        F.lit(" ".join(sort_by_freq(word for _, words in templates for word in words))),
        " ",
    )
    candidates = (
        tokenized_docs.select(
            "key", "tokens", "positions", F.posexplode("tokens").alias("index", "token")
        )
        .join(F.broadcast(prefixes), "token")
        .select(
            "key",
            *prefixes.columns,
            F.get("positions", index).alias("hit"),
            nearby_words.alias("nearby"),
        )
        .withColumn(
            "start",
            F.explode(F.when(F.size("nearby") >= min_overlap, starts["position"])),
        )
        .withColumn("block", F.explode(F.array(block)))
        .withColumn("words", F.array_intersect(token_order, F.col("block.token")))
    )

    # Positional filter: in a match, enough words follow the rarest shared word in both the template and the block.
    max_overlap = F.least(
        F.size("template") - F.col("place"),
        F.size("words") - F.array_position("words", F.col("token")) + 1,
    )
    match = F.struct(
        "label", "shared", (F.size("shared") / F.size("template")).alias("containment")
    )
    positions = F.filter(
        "block", lambda word: F.array_contains("template", word["token"])
    )["position"]
    return (
        candidates.filter(
            (F.size("words") >= min_overlap) & (max_overlap >= min_overlap)
        )
        .withColumn("shared", F.array_intersect("template", "words"))
        .filter(F.size("shared") >= min_overlap)
        .select("key", match.alias("match"), positions.alias("positions"))
    )


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: DataFrame | Sequence[tuple[str, str]] = TEMPLATES,
    percent: int = 90,
    max_group_words: int = 20_000,
) -> DataFrame:
    """Detect the licenses named or quoted in each row of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``n_words``, ``n_base`` (the number of exact matches of ``phrases``), ``first_word`` and
    ``last_word`` (0-based start positions of the first and last phrase match, or null), ``base_labels`` (phrase
    labels), ``labels`` (phrase and template labels) and ``score`` (1 for a phrase match, otherwise the highest
    containment, or 0). A template matches if a block contains at least ``percent``% of its distinct words. Labels are
    deduplicated, sorted and comma-separated. A match is suppressed if its words are a strict subset of an overlapping
    match's words, so CC BY-NC suppresses CC BY; equal matches are both kept.

    ``templates`` is a DataFrame or list of (label, text) of any size; entries with a null or no words are ignored.
    Templates are broadcast in groups of ``max_group_words`` words, and each group is matched against all documents.

    Each input row produces one output row, including duplicates and rows with a null doc_id. Null text is treated as
    empty, and long texts are scanned in full. Other columns are ignored, and empty input returns no rows.
    """
    phrase_words = [
        (label, re.findall(_WORD, phrase.translate(_ASCII_LOWER)))
        for phrase, label in phrases.items()
    ]
    if not (phrases and all(words for _, words in phrase_words)):
        raise ValueError("Give phrases that have words")
    ensure_checkpoint_dir(docs.sparkSession)
    if isinstance(templates, DataFrame):
        templates = templates.select("label", "text").toLocalIterator()
    group_matches = []
    for group in _group_templates(templates, max_group_words):
        tokenized_docs = _scan(docs, phrase_words + group)
        group_matches.append(_matching_blocks(tokenized_docs, group, percent))

    def flag_subsumed(block: Column) -> Column:
        shared_words = block["match"]["shared"]
        larger_matches = F.filter(
            "rivals", lambda other: F.size(other) > F.size(shared_words)
        )
        is_subsumed = F.exists(
            larger_matches,
            lambda other: F.size(F.array_except(shared_words, other)) == 0,
        )
        return F.struct(block.alias("block"), is_subsumed.alias("outdone"))

    template_matches = (
        reduce(DataFrame.unionByName, group_matches)
        .distinct()
        .withColumn("block", F.struct("match", F.array_min("positions").alias("start")))
        .select("key", "block", F.explode("positions").alias("position"))
        .groupBy("key", "position")
        .agg(
            F.collect_set("block").alias("blocks"),
            F.collect_set("block.match.shared").alias("rivals"),
        )
        .select("key", F.inline(F.transform("blocks", flag_subsumed)))
        .groupBy("key", "block")
        .agg(F.bool_or("outdone").alias("outdone"))
        .filter(~F.col("outdone"))
        .groupBy("key")
        .agg(
            F.collect_set("block.match.label").alias("quoted"),
            F.max("block.match.containment").alias("containment"),
        )
    )

    starts = F.flatten("starts")
    phrase_labels = (
        F.when(F.size(F.col("starts")[i]) > 0, label)
        for i, (label, _) in enumerate(phrase_words)
    )
    all_labels = F.array_union("named", F.coalesce("quoted", "named"))
    return (
        tokenized_docs.withColumn(
            "starts", F.array([_phrase_starts(words) for _, words in phrase_words])
        )
        .select(
            "key",
            "n_words",
            F.size(starts).cast("long").alias("n_base"),
            F.array_min(starts).cast("long").alias("first_word"),
            F.array_max(starts).cast("long").alias("last_word"),
            F.array_distinct(F.array_compact(F.array(*phrase_labels))).alias("named"),
        )
        .join(template_matches, "key", "left")
        .select(
            "key.doc_id",
            "n_words",
            "n_base",
            "first_word",
            "last_word",
            F.array_join(F.sort_array("named"), ",").alias("base_labels"),
            F.array_join(F.sort_array(all_labels), ",").alias("labels"),
            F.when(F.col("n_base") > 0, 1.0)
            .otherwise(F.coalesce("containment", F.lit(0.0)))
            .alias("score"),
        )
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses named or quoted in each document."""
    return scan_licenses(spark.read.parquet(f"{data_dir}/documents.parquet"))
