"""Recognising licences by their sentences.

Texts are cut into sentences, each sentence brought to a plain form and looked
up among known licence sentences. The identifiers found, in their order in the
text, are then matched against rules: a licence is recognised where the
identifiers of one of its rules follow each other, longer rules first.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.words import text_blocks

#: Known sentences in plain form (lower case, words only) and their identifiers.
SENTENCES = {
    "released under the mit license": "mit-notice",
    "licensed under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction": "mit-grant",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied": "as-is",
    "licensed under the apache license version 2 0": "apache-2-notice",
    "licensed under the apache license version 2 0 the license": "apache-2-notice",
    "you may not use this file except in compliance with the license": "apache-compliance",
    "you may obtain a copy of the license at": "apache-copy",
    "this work is licensed under the gnu general public license version 3": "gpl-3-notice",
    "this program is free software": "free-software",
    "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation": "gpl-terms",
    "either version 2 of the license or at your option any later version": "version-2-or-later",
    "either version 3 of the license or at your option any later version": "version-3-or-later",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "bsd-grant",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-no-endorsement",
    "licensed under cc by nc 4 0": "cc-by-nc-4-notice",
    "licensed under cc by 4 0": "cc-by-4-notice",
    "licensed under cc by sa 4 0": "cc-by-sa-4-notice",
    "all rights reserved": "all-rights-reserved",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "mit-grant",
    "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial portions of the software": "mit-condition",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "as-is",
    "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "bsd-no-endorsement",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "isc-grant",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "0bsd-grant",
    "this source code form is subject to the terms of the mozilla public license v": "mpl-2-notice",
    "mozilla public license version 2 0": "mpl-2-title",
    "apache license version 2 0 january 2004": "apache-2-title",
    "apache license version 2 0 january 2004 http www apache org licenses": "apache-2-title",
    "apache license version 2 0 january 2004 https www apache org licenses": "apache-2-title",
    "this is free and unencumbered software released into the public domain": "unlicense-grant",
    "this library is free software": "free-software",
    "gnu general public license version 2 june 1991": "gpl-2-title",
    "gnu general public license version 3 29 june 2007": "gpl-3-title",
    "gnu lesser general public license version 2 1 february 1999": "lgpl-2.1-title",
    "gnu lesser general public license version 3 29 june 2007": "lgpl-3-title",
    "gnu affero general public license version 3 19 november 2007": "agpl-3-title",
    "either version 2 1 of the license or at your option any later version": "version-2.1-or-later",
}
#: Licences by the sentence identifiers that must follow each other, in the order they are tried.
RULES = [
    ("GPL-2.0-or-later", ["free-software", "gpl-terms", "version-2-or-later"]),
    ("GPL-3.0-or-later", ["free-software", "gpl-terms", "version-3-or-later"]),
    ("Apache-2.0", ["apache-2-notice", "apache-compliance", "apache-copy"]),
    ("MIT", ["mit-grant", "mit-condition", "as-is"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-no-endorsement"]),
    ("BSD-2-Clause", ["bsd-grant"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-notice"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("All-Rights-Reserved", ["all-rights-reserved"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("MPL-2.0", ["mpl-2-notice"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("Unlicense", ["unlicense-grant"]),
    ("GPL-2.0-only", ["gpl-2-title"]),
    ("GPL-3.0-only", ["gpl-3-title"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]),
    ("LGPL-3.0-only", ["lgpl-3-title"]),
    ("AGPL-3.0-only", ["agpl-3-title"]),
]
# The GNU notices have the version after a semicolon, as a sentence of its own, or after a comma.
for _name, _title, _versions in [("GPL", "general", ["2", "3"]), ("LGPL", "lesser general", ["2.1", "3"]), ("AGPL", "affero general", ["3"])]:
    _terms = f"you can redistribute it and or modify it under the terms of the gnu {_title} public license as published by the free software foundation"
    SENTENCES[_terms] = f"{_name.lower()}-terms"
    for _version in _versions:
        _whole = f"{_name.lower()}-{_version}-or-later"
        SENTENCES[f"{_terms} either version {_version.replace('.', ' ')} of the license or at your option any later version"] = _whole
        for _start in (["free-software"], []):
            for _rest in ([f"{_name.lower()}-terms", f"version-{_version}-or-later"], [_whole]):
                RULES.append((f"{_name}-{_version if '.' in _version else _version + '.0'}-or-later", _start + _rest))
RULES.sort(key=lambda rule: -len(rule[1]))
#: Licences as notices name them, in words only, and the sentence identifier of such a notice.
NAMES = {
    "mit": "mit-notice",
    "mit license": "mit-notice",
    "apache 2 0": "apache-2-notice",
    "apache 2 0 license": "apache-2-notice",
    "apache license 2 0": "apache-2-notice",
    "apache license v2 0": "apache-2-notice",
    "apache license version 2 0": "apache-2-notice",
    "bsd 2 clause license": "bsd-2-notice",
    "bsd 3 clause license": "bsd-3-notice",
    "isc license": "isc-notice",
    "mozilla public license 2 0": "mpl-2-notice",
    "mozilla public license version 2 0": "mpl-2-notice",
}
RULES += [("BSD-2-Clause", ["bsd-2-notice"]), ("BSD-3-Clause", ["bsd-3-notice"]), ("ISC", ["isc-notice"])]
#: A notice says what is put under a licence, and may point to the file with its text.
NOTICE = re.compile(r"(?:.* )?(?:licensed|released|distributed|published|available|provided) under (?:the )?(?:terms of )?(?:the )?(.+?)(?: see .*)?")
#: The BSD licences name their holder in this sentence.
HOLDER = re.compile(r"^neither the names? of .+ nor the names of (?:its|their|any|the) contributors")
SENTENCE_END = re.compile(r"[.;:!?]+(?:\s+|$)|\n\s*\n")
NOT_WORD = re.compile(r"[^a-z0-9]+")
LINE_MARK = re.compile(r"\n[ \t]*(?:#+|//+|\*+|--+)?[ \t]*")
LONGEST = max(map(len, SENTENCES)) * 2
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+-]+)")


def plain(sentence: str) -> str:
    """Lower case, words only, and any holder's name as in the licence's template."""
    return HOLDER.sub("neither the name of the copyright holder nor the names of its contributors", NOT_WORD.sub(" ", sentence.lower()).strip())


def identifier(sentence: str) -> str | None:
    """The identifier of a known sentence, or of a notice that names a known licence."""
    words = plain(sentence)
    notice = None if words in SENTENCES or " under " not in f" {words}" else NOTICE.fullmatch(words)
    if notice and " not " not in f" {words} ":
        return NAMES.get(notice[1])
    return SENTENCES.get(words)


def licence_sentences(text: str) -> list[str]:
    """Identifiers of the known sentences in the order they occur.

    A sentence may run over lines, comment marks at their start left out, or
    stand on a line of its own without a full stop.
    """
    found = []
    for sentence in SENTENCE_END.split(text):
        whole = identifier(LINE_MARK.sub(" ", sentence)) if len(sentence) <= LONGEST else None
        if whole:
            found.append(whole)
        elif "\n" in sentence:
            found += [s for line in sentence.split("\n") if len(line) <= LONGEST and (s := identifier(line))]
    return found


def match_rules(sentences: list[str]) -> tuple[list[str], list[str]]:
    """(licences, sentences no rule took): at each place the first rule whose identifiers follow there wins."""
    licences, left, i = [], [], 0
    while i < len(sentences):
        name, rule = next(((n, r) for n, r in RULES if sentences[i : i + len(r)] == r), (None, sentences[i : i + 1]))
        if name is None:
            left += rule
        elif name not in licences:
            licences.append(name)
        i += len(rule)
    return licences, left


def scan_licences(docs: DataFrame) -> DataFrame:
    """The licences that each text names or quotes, one row per input row.

    Returns doc_id, licences (in the order found, SPDX tags last), sentences
    (identifiers of all known sentences) and unmatched (those that belong to no
    rule). Null and empty texts have empty lists.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            columns: list[list[list[str]]] = [[], [], []]
            for raw in texts:
                text = raw.decode()
                sentences = licence_sentences(text)
                licences, left = match_rules(sentences)
                licences += [tag for tag in dict.fromkeys(SPDX.findall(text)) if tag not in licences]
                for column, value in zip(columns, (licences, sentences, left)):
                    column.append(value)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, pa.list_(pa.string())) for c in columns)], ["doc_id", "licences", "sentences", "unmatched"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, licences array<string>, sentences array<string>, unmatched array<string>")
