"""Licences in texts, recognised from their sentences.

Notices are known by their sentences. Comment marks are taken from the lines
of a text first, so that a notice reads on over wrapped lines. Each sentence of a text is normalised
and mapped to the identifier of a known licence sentence, if it is one. A
licence applies where the identifiers of its notice follow each other in the
text's sequence of identifiers; sentences that belong to no notice, such as
copyright lines, don't interrupt it. Everything is column expressions, row by
row, without a shuffle.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: What comments put before and after the words of a line, in most languages.
COMMENT_MARKS = r"(?m)^[ \t]*(?:/\*+|\*+/?|//+|#+|--+|;+|%+|<!--|\.\.)(?=\s|$)[ \t]?|[ \t]*(?:\*+/|-->)[ \t]*$"
#: A sentence ends at closing punctuation or decoration before white space, and at a blank line.
SENTENCE_END = r"(?<=[.!?:|*&%$#])\s+|\n\s*\n"
#: Words of a notice that start a new sentence wherever they stand, such as after a copyright line without a full stop.
OPENING_WORDS = 3
NOT_WORD = r"[^\p{L}\p{N}]+"

_BSD_START = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
    "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
    "documentation and/or other materials provided with the distribution. "
)
_BSD_END = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."
)

#: Licences and the wordings of their notices.
NOTICES = {
    "BSD-2-Clause": [_BSD_START + _BSD_END],
    "BSD-3-Clause": [
        f"{_BSD_START}3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
        f"derived from this software without specific prior written permission. {_BSD_END}"
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies."
    ],
    "MPL-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this "
        "file, You can obtain one at https://mozilla.org/MPL/2.0/."
    ],
    "AGPL-3.0-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-SA-4.0": ["This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "This project is licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "This project is licensed under the MIT License.",
        "This project is licensed under the MIT License - see the LICENSE file for details.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice "
        "shall be included in all copies or substantial portions of the Software.",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as "
        "published by the Free Software Foundation.",
    ],
    "GPL-2.0-or-later": [
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."
    ],
    "LGPL-2.1-or-later": [
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."
    ],
    "LGPL-3.0-or-later": [
        "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "GPL-3.0-or-later": [
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
        "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
    ],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0."],
    "all rights reserved": ["All rights reserved."],
}


def notice_sentences(notice: str) -> list[str]:
    """Normalised sentences; parts without a letter, such as the numbers of a list, are none."""
    parts = (re.sub(r"[\W_]+", " ", part.lower()).strip() for part in re.split(SENTENCE_END, notice))
    return [part for part in parts if re.search("[a-z]", part)]


def sentence_break(notices: dict[str, list[str]]) -> str:
    """Where sentences end, and where a known notice begins."""
    openings = {r"\s+".join(map(re.escape, text.split()[:OPENING_WORDS])) for texts in notices.values() for text in texts}
    return rf"{SENTENCE_END}|\s+(?={'|'.join(sorted(openings))})"


def compile_rules(notices: dict[str, list[str]]) -> tuple[dict[str, int], list[tuple[str, list[int]]]]:
    """Identifiers of all known sentences, and each licence with the identifiers of a notice in order."""
    known: dict[str, int] = {}
    rules = []
    for licence, texts in notices.items():
        for text in texts:
            rules.append((licence, [known.setdefault(s, len(known) + 1) for s in notice_sentences(text)]))
    return known, rules


def sentence_ids(text: Column, known: dict[str, int], ends: str = SENTENCE_END) -> Column:
    """Identifiers of the known sentences of a text, in order; ``ends`` matches what lies between sentences."""
    table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
    shortest = min(map(len, known))
    long_enough = F.filter(F.split(F.regexp_replace(F.coalesce(text, F.lit("")), COMMENT_MARKS, ""), ends), lambda s: F.length(s) >= shortest)
    found = F.transform(long_enough, lambda s: F.element_at(table, F.trim(F.regexp_replace(F.lower(s), NOT_WORD, " "))))
    return F.filter(found, lambda i: i.isNotNull())


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Per document: ``doc_id``, its ``sentence_ids`` and the ``licenses`` whose notices it holds.

    Both lists are empty for null and empty texts and texts without a notice.
    Repeated rows are judged each; an empty table gives no rows; other columns
    of ``docs`` are ignored. Texts of any length are read whole.
    """
    known, rules = compile_rules(notices)
    marked = docs.select("doc_id", sentence_ids(F.col("text"), known, sentence_break(notices)).alias("sentence_ids"))
    sequence = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    matched = [F.when(sequence.contains(f" {' '.join(map(str, ids))} "), F.lit(licence)) for licence, ids in rules]
    return marked.withColumn("licenses", F.array_distinct(F.array_compact(F.array(*matched))))
