"""Finds licence notices in documents with SQL functions only.

The five-word shingles of a text are grouped into overlapping windows, and each window gets a few
MinHash values.  Notices are treated alike, with a window at every shingle, so a stretch of a notice
of ``WINDOW + STEP - 1`` shingles always holds a whole window of the text and agrees in all values.
Notices shorter than that are looked up by single shingles, which are windows of length one.  One
equal value makes a notice a candidate; it is confirmed if the text contains enough of its shingles.
Notices of fewer than five words are searched for as they are.

Covered are Apache 2.0, BSD (2, 3 and 4 clauses, or none named), Boost 1.0, CC0 1.0, Creative Commons
BY, BY-SA, BY-NC, BY-ND, BY-NC-SA and BY-NC-ND (2.0 to 4.0), Eclipse 1.0 and 2.0, GPL 2 and 3, LGPL
2.1 and 3, AGPL 3, the GNU Free Documentation License, ISC, MIT, Mozilla 1.1 and 2.0, Unlicense and
zlib.  Other licences and other wordings can be given as ``notices``.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marthouse.llm.storage import table

WIDTH, WINDOW, STEP = 5, 8, 4
#: Masks of the permutations; two windows of similarity 0.8 agree in one value 998 times in 1,000.
MASKS = (0x0, 0x5A3C96E1D2B4870F, 0x2F81C7A45E9B06D3, 0x71E60B9D3C58FA24)

#: The end of the SPDX tag's name, so that long identifiers stay within four shingles and have to match in full.
_TAG = "License-Identifier: "


def _gnu(short: str, full: str, version: str) -> dict[str, tuple[str, ...]]:
    """Wordings short enough that another version or another GNU licence misses more than a fifth of the shingles."""
    v, published = version.removesuffix(".0"), f"terms of the GNU {full} License as published by the Free Software Foundation"
    return {f"{short}-{version}": (
        f"the GNU {full} License version {v}", f"the GNU {full} License v{v}", f"version {v} of the GNU {full} License",
        *(f"under {the}{short}{v_}{v}" for the in ("", "the ", "the GNU ") for v_ in ("v", " v", " version ")), f"{_TAG}{short}-{version}"),
        f"{short}-{version} header": (f"{published}, either version {v} of the License", f"{published}, version {v} of the License")}


def _creative_commons(short: str, full: str, version: str) -> dict[str, tuple[str, ...]]:
    return {f"CC-{short}-{version}": (
        f"a Creative Commons {full} {version}", f"the Creative Commons {full} {version}",
        f"under CC {short} {version}", f"under a CC {short} {version}", f"under the CC {short} {version}", f"{_TAG}CC-{short}-{version}")}


#: Notices by licence, as they are commonly written; a licence may have several wordings.
NOTICES: dict[str, str | tuple[str, ...]] = {
    "Apache-2.0": ("under the Apache License, Version 2.0", "under the Apache License 2.0", "under the Apache 2.0 License",
                   "under the Apache-2.0 License", "under Apache 2.0", "under Apache License 2.0", f"{_TAG}Apache-2.0"),
    "Apache-2.0 header": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
        in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software
        distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations
        under the License.""",
    "BSD": ("under the BSD License", "under a BSD License", "under a BSD-style license"),
    "BSD-2-Clause": ("under the BSD 2-Clause License", "under the 2-Clause BSD License", "under the Simplified BSD License",
                     "under the BSD-2-Clause", f"{_TAG}BSD-2-Clause"),
    # Only with two clauses does the disclaimer follow the second one.
    "BSD-2-Clause text": "other materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT",
    "BSD-3-Clause": ("under the BSD 3-Clause License", "under the 3-Clause BSD License", "under the New BSD License",
                     "under the Modified BSD License", "under the Revised BSD License", "under the BSD-3-Clause", f"{_TAG}BSD-3-Clause"),
    # The text with four clauses has this one too and gets both names.
    "BSD-3-Clause text": """nor the names of its contributors may be used to endorse or promote products derived from this
        software without specific prior written permission""",
    "BSD-4-Clause text": """All advertising materials mentioning features or use of this software must display the following
        acknowledgement""",
    "BSL-1.0": ("under the Boost Software License, Version 1.0", "under the Boost Software License 1.0", f"{_TAG}BSL-1.0"),
    "CC0-1.0": ("under CC0", "under the CC0", "under a CC0", "under Creative Commons Zero", "under the Creative Commons Zero",
                "under the Creative Commons CC0", "CC0 1.0 Universal", f"{_TAG}CC0-1.0",
                "has waived all copyright and related or neighboring rights to",
                "has dedicated the work to the public domain by waiving all of his or her rights to the work worldwide"),
    "EPL-1.0": ("the Eclipse Public License v1.0", "the Eclipse Public License, Version 1.0", "the Eclipse Public License 1.0", f"{_TAG}EPL-1.0"),
    "EPL-2.0": ("the Eclipse Public License v2.0", "the Eclipse Public License v. 2.0", "the Eclipse Public License, Version 2.0",
                "the Eclipse Public License 2.0", f"{_TAG}EPL-2.0"),
    "GFDL": ("under the terms of the GNU Free Documentation License", "under the GNU Free Documentation License", "under the GFDL"),
    "ISC": ("under the ISC License", "terms of the ISC License", f"{_TAG}ISC"),
    "ISC text": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "MIT": ("under the MIT License", "under an MIT License", "under MIT License", "terms of the MIT License", f"{_TAG}MIT"),
    "MIT text": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following
        conditions: The above copyright notice and this permission notice shall be included in all copies or
        substantial portions of the Software.""",
    "MPL-1.1": ("subject to the Mozilla Public License Version 1.1", "under the Mozilla Public License 1.1", f"{_TAG}MPL-1.1"),
    "MPL-2.0": ("the terms of the Mozilla Public License, v. 2.0", "the Mozilla Public License, version 2.0",
                "the Mozilla Public License 2.0", "the Mozilla Public License v2.0", "under the MPL 2.0", "under MPL 2.0", f"{_TAG}MPL-2.0"),
    "Unlicense": ("under the Unlicense", f"{_TAG}Unlicense"),
    "Unlicense text": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled
        binary, for any purpose, commercial or non-commercial, and by any means.""",
    "Zlib": ("under the zlib License", f"{_TAG}Zlib"),
    "Zlib text": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors
        be held liable for any damages arising from the use of this software.""",
    **_gnu("GPL", "General Public", "2.0"), **_gnu("GPL", "General Public", "3.0"),
    **_gnu("LGPL", "Lesser General Public", "2.1"), **_gnu("LGPL", "Lesser General Public", "3.0"),
    **_gnu("AGPL", "Affero General Public", "3.0"),
}
for _version in ("2.0", "2.5", "3.0", "4.0"):
    for _short, _full in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
                          ("BY-ND", "Attribution-NoDerivatives" if _version == "4.0" else "Attribution-NoDerivs"),
                          ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
                          ("BY-NC-ND", "Attribution-NonCommercial-" + ("NoDerivatives" if _version == "4.0" else "NoDerivs"))):
        NOTICES |= _creative_commons(_short, _full, _version)

SHINGLES = f"""transform(sequence(1, greatest(size(words) - {WIDTH - 1}, 1)), i -> xxhash64(slice(words, i, {WIDTH})))"""
#: The words of a text with one space before and after each.
PLAIN = r"concat(' ', trim(regexp_replace(replace(lower(coalesce(text, '')), 'licence', 'license'), '[^\\p{L}\\p{N}]+', ' ')), ' ')"
WORDS = "split(trim(plain), ' ')"


def _keys(step: int) -> str:
    values = ", ".join(f"array_min(transform(slice(shingles, i, {WINDOW}), s -> s ^ {mask}L))" for mask in MASKS)
    return f"flatten(transform(sequence(1, greatest(size(shingles) - {WINDOW - 1}, 1), {step}), i -> array({values})))"


def _array(items: list[str], kind: str) -> str:
    return f"cast(array({', '.join(items)}) as array<{kind}>)"


def _longs(values: Iterable[int]) -> str:
    return _array([f"{v}L" if v > -2**63 else "-9223372036854775807L - 1L" for v in sorted(set(values))], "bigint")


def _templates(spark: SparkSession, notices: Mapping[str, str | Sequence[str]]) -> tuple[str, str, str]:
    """SQL literals: phrases of fewer than five words, longer notices with retrieval values and shingles, and all these values."""
    wordings = [(name, text) for name, texts in sorted(notices.items()) for text in ([texts] if isinstance(texts, str) else texts)]
    rows = (spark.createDataFrame(wordings, "name string, text string").withColumn("plain", F.expr(PLAIN))
            .withColumn("words", F.expr(WORDS)).withColumn("shingles", F.expr(SHINGLES))
            .withColumn("keys", F.expr(f"if(size(shingles) < {WINDOW + STEP - 1}, shingles, {_keys(1)})")).collect())
    name = lambda r: "'{}'".format(r["name"].replace("\\", "\\\\").replace("'", "\\'"))
    short, long = ([r for r in rows if (len(r["words"]) < WIDTH) == brief] for brief in (True, False))
    return (_array([f"named_struct('name', {name(r)}, 'plain', '{r['plain']}')" for r in short], "struct<name:string,plain:string>"),
            _array([f"named_struct('name', {name(r)}, 'keys', {_longs(r['keys'])}, 'shingles', {_longs(r['shingles'])})" for r in long],
                   "struct<name:string,keys:array<bigint>,shingles:array<bigint>>"),
            _longs(k for r in long for k in r["keys"]))


def licence_notices(docs: DataFrame, notices: Mapping[str, str | Sequence[str]] = NOTICES, percent: int = 80) -> DataFrame:
    """``doc_id`` and ``licences``, the names of the notices of which a text holds ``percent`` of the shingles.

    ``notices`` is a stated set that becomes part of the plan; a name may have several wordings, of
    which one is enough.  Case, punctuation and the spelling of "licence" don't count.  Every row of
    ``docs`` has a row; null, empty and wordless texts have an empty array.  A notice with fewer than
    five words has to stand in the text word for word.
    """
    phrases, templates, every = _templates(docs.sparkSession, notices)
    read = (docs.select("doc_id", F.expr(PLAIN).alias("plain"))
            .select("doc_id", F.expr(f"transform(filter({phrases}, p -> contains(plain, p.plain)), p -> p.name)").alias("brief"),
                    F.expr(WORDS).alias("words"))
            .select("doc_id", "brief", F.expr(SHINGLES).alias("shingles"))
            .select("doc_id", "brief", "shingles", F.expr(f"array_intersect({every}, concat(shingles, {_keys(STEP)}))").alias("keys")))
    return read.select("doc_id", F.expr(f"""array_sort(array_distinct(concat(brief, if(size(keys) = 0, cast(array() as array<string>),
        transform(filter({templates}, t -> arrays_overlap(t.keys, keys)
            and 100 * size(array_intersect(t.shingles, shingles)) >= {percent} * size(t.shingles)), t -> t.name)))))""").alias("licences"))


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """The licence notices in every document."""
    return licence_notices(table(spark, folder, "documents"))
