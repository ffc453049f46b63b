"""Licences named or quoted in texts, recognised sentence by sentence."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from eventlens.llm.common import documents, numbered

# Parts of licence texts and notices, as regular expressions over normalised sentences:
# no comment marks, quotes, brackets, commas, colons or semicolons, single spaces. {v}
# stands for a version. Those that end in "-named" count after words such as "licensed
# under" in the same sentence.
SENTENCES = {
    "apache-named": r"apache (?:software )?(?:license )?(?:version |v\.? ?)?{v}",
    "apache-comply": r"you may not use this file except in compliance with the license",
    "apache-copy": r"you may obtain a copy of the license at",
    "apache-as-is": r"unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": r"redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution",
    "bsd-names": r"the names? of .{1,300}? may (?:not )?be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-named": r"(?:(?P<clauses>[23])-clause )?bsd license",
    "cc-named": r"cc[ -](?P<terms>by(?:-nc)?(?:-sa|-nd)?)[ -]{v}",
    "cc-spelled": r"licensed under (?:a|the) creative commons (?P<words>attribution(?:-noncommercial)?(?:-sharealike|-noderiv(?:ative)?s)?) {v}",
    "cc0-named": r"(?:cc0|creative commons zero)\b",
    "cc0-waiver": r"to the extent possible under law .{1,300}? (?:waived|dedicated) all copyright and related (?:and|or) neighbou?ring rights to",
    "gpl-named": r"(?:gnu (?P<kind>lesser |library |affero )?general public license|(?:gnu )?(?P<letter>[al]?)gpl)[ -]?(?:version |v\.? ?)?{v}",
    "gpl-free": r"free software you can redistribute it and/or modify it under the terms of the gnu (?P<kind>lesser |library |affero )?general public license as published by the free software foundation either version {v} of the license or(?: at your option)? any later version",
    "isc-grant": r"permission to use copy modify and(?:/or)? distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "isc-named": r"isc license",
    "mit-named": r"mit license",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction .{0,600}?subject to the following conditions",
    "mit-notice": r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": r"the software is provided as is without warranty of any kind express or implied",
    "mpl-named": r"mozilla public license (?:version |v\.? ?)?{v}",
    "spdx": r"spdx-license-identifier (?P<spdx>{id}(?: (?-i:OR|AND|WITH) {id})*)",
    "unlicense": r"this is free and unencumbered software released into the public domain",
    "unlicense-named": r"the unlicense\b",
}
# Which runs of sentences make which licence; the first rule that fits a place wins.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-named",)),
    ("Apache-{v}", ("apache-named", "apache-comply", "apache-copy", "apache-as-is")),
    ("Apache-{v}", ("apache-named", "apache-comply")),
    ("Apache-{v}", ("apache-named",)),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD{clauses}", ("bsd-named",)),
    ("{kind}GPL-{v}-or-later", ("gpl-free",)),
    ("{kind}GPL-{v}", ("gpl-named",)),
    ("CC-{terms}-{v}", ("cc-named",)),
    ("CC-{words}-{v}", ("cc-spelled",)),
    ("CC0-1.0", ("cc0-named",)),
    ("CC0-1.0", ("cc0-waiver",)),
    ("ISC", ("isc-grant",)),
    ("ISC", ("isc-named",)),
    ("MPL-{v}", ("mpl-named",)),
    ("{spdx}", ("spdx",)),
    ("Unlicense", ("unlicense",)),
    ("Unlicense", ("unlicense-named",)),
)
_TERMS = {"attribution": "BY", "noncommercial": "NC", "sharealike": "SA", "noderivatives": "ND", "noderivs": "ND"}
_HINT = re.compile(r"licen[cs]e|permission|redistribution|warrant|public domain|neighbou?ring", re.I)
_UNDER = re.compile(r"\b(?:released|licen[cs]e[ds]|distributed?|redistribute|available|subject)\b.{0,80}?\b(?:under|to)\b", re.I)
# Comment marks at the start and end of lines, and bare ones on lines of their own.
_MARKS = re.compile(r"^[ \t]*(?:/?\*+/?|//+!?|#+|--+|;+|%+|<!--+|>+)(?=\s|$)|[ \t](?:\*+/?|--+>|#+)[ \t]*$", re.M)
_END = re.compile(r"(?<=[.!?])(?<!\sv\.)\s+|\n\s*\n", re.I)
_VERSION = r"(?P<v>\d+(?:\.\d+)*)"
_ID = r"[\w+-]+(?:\.[\w+-]+)*"


class SentenceRules:
    """The compiled ``SENTENCES`` and ``RULES``."""

    def __init__(self) -> None:
        self._known = {
            name: re.compile(r"\b" + text.replace("{v}", _VERSION).replace("{id}", _ID), re.I) for name, text in SENTENCES.items()
        }

    def sentence(self, text: str) -> list[tuple[str, dict[str, str]]]:
        """The identifiers in a sentence, in order, each with its variable parts."""
        whole = re.sub(r"\s+", " ", re.sub(r"[\"'`“”‘’()\[\],;:]", "", text)).strip()
        under, found = _UNDER.search(whole), []
        for name, known in self._known.items():
            if under or not name.endswith("-named"):
                for hit in known.finditer(whole, under.end() if name.endswith("-named") else 0):
                    found.append((hit.start(), name, {k: v for k, v in hit.groupdict().items() if v}))
        return [(name, parts) for _, name, parts in sorted(found, key=lambda f: f[0])]

    def licences(self, text: str) -> tuple[list[str], list[str]]:
        """The licences in a text, in order, and the identifiers they were read from.
        Unknown sentences between known ones are skipped."""
        found = [s for part in _END.split(_MARKS.sub("", text)) if _HINT.search(part) or _UNDER.search(part) for s in self.sentence(part)]
        names, out, at = [name for name, _ in found], [], 0
        while at < len(found):
            for licence, run in RULES:
                if tuple(names[at : at + len(run)]) == run:
                    parts = {k: v for _, more in found[at : at + len(run)] for k, v in more.items()}
                    out.extend(re.split(" (?:OR|AND) ", self._name(licence, parts)))
                    at += len(run)
                    break
            else:
                at += 1
        return list(dict.fromkeys(out)), names

    @staticmethod
    def _name(licence: str, parts: dict[str, str]) -> str:
        kind = {"lesser ": "L", "library ": "L", "affero ": "A"}.get(parts.get("kind", "").lower(), parts.get("letter", "").upper())
        words = "-".join(_TERMS[w] for w in parts.get("words", "").lower().split("-") if w)
        clauses = f"-{parts['clauses']}-Clause" if "clauses" in parts else ""
        terms = parts.get("terms", "").upper()
        return licence.format(v=parts.get("v", ""), kind=kind, words=words, clauses=clauses, terms=terms, spdx=parts.get("spdx", ""))


def recognise_licences(docs: DataFrame) -> DataFrame:
    """For every row of ``docs``: ``row`` (its number), ``doc_id``, the ``licences`` its
    whole text names or quotes (each once, in order) and the ``sentences`` they were
    recognised by. Null and empty texts have none. Other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = SentenceRules()
        for batch in batches:
            found = [rules.licences(t) if t and (_HINT.search(t) or _UNDER.search(t)) else ([], []) for t in batch.column(2).to_pylist()]
            lists = [pa.array([f[i] for f in found], pa.list_(pa.string())) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *lists], ["row", "doc_id", "licences", "sentences"])

    return numbered(docs, "doc_id", "text").mapInArrow(
        run, "row long, doc_id long, licences array<string>, sentences array<string>"
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return recognise_licences(documents(spark, folder)).select("doc_id", "licences", "sentences")
