"""Licences that a text states, recognised by the sentences of their notices.

Known licence sentences are searched for as sequences of words in the whole
text, so neither line breaks nor the marks of lists, comments and tables
matter.  The identifiers found, in order, are matched against rules:
a licence is stated where its sentences follow one another.  Longer rules go
first and use up their sentences, so the shorter licence inside a longer one
isn't reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# How a reference to a licence starts, and the names that can follow, by SPDX name.
_REFERENCES = [f"{verb} {under}" for verb in ("licensed", "released", "distributed", "available", "published", "provided")
               for under in ("under", "under the", "under the terms of the", "under a", "under an")]
_NAMES = {
    "Apache-2.0": ["apache license version 2 0", "apache license 2 0", "apache 2 0 license", "apache 2 0"],
    "BSD-2-Clause": ["bsd 2 clause license", "2 clause bsd license", "simplified bsd license"],
    "BSD-3-Clause": ["bsd 3 clause license", "3 clause bsd license", "new bsd license", "modified bsd license"],
    "BSL-1.0": ["boost software license version 1 0", "boost software license 1 0"],
    "CC0-1.0": ["cc0", "cc0 1 0", "cc0 1 0 universal", "creative commons zero v1 0 universal"],
    "EPL-2.0": ["eclipse public license 2 0", "eclipse public license v 2 0", "eclipse public license version 2 0",
                "eclipse public license v2 0"],
    "ISC": ["isc license"],
    "MIT": ["mit license", "mit licence"],
    "MPL-1.1": ["mozilla public license version 1 1", "mozilla public license 1 1"],
    "MPL-2.0": ["mozilla public license version 2 0", "mozilla public license v 2 0", "mozilla public license 2 0",
                "mpl 2 0"],
    "Unlicense": ["unlicense"],
}
for _code, _words in {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives",
                      "BY-NC": "attribution noncommercial", "BY-NC-SA": "attribution noncommercial sharealike",
                      "BY-NC-ND": "attribution noncommercial noderivatives"}.items():
    for _version, _area in (("2.0", "generic"), ("2.5", "generic"), ("3.0", "unported"), ("4.0", "international")):
        _short, _number = f"cc {_code.lower().replace('-', ' ')}", _version.replace(".", " ")
        _NAMES[f"CC-{_code}-{_version}"] = [
            f"{_short} {_number}", f"creative commons {_words} {_number}", f"creative commons {_words} {_number} {_area}"]

# The GNU licences and their versions.
_GNU = {"GPL": ("general", ("2.0", "3.0")), "LGPL": ("lesser general", ("2.1", "3.0")),
        "AGPL": ("affero general", ("3.0",))}
_GNU_NOTICES: dict[str, list[str]] = {}
for _code, (_kind, _versions) in _GNU.items():
    for _version in _versions:
        _number = _version.removesuffix(".0").replace(".", " ")
        _full, _later = f"gnu {_kind} public license", "or at your option any later version"
        _names = [f"{_full}{v} {n}" for v in (" version", " v", "") for n in {_number, _version.replace(".", " ")}]
        _names += [f"{x}{_version.removesuffix('.0').replace('.', ' ')}" for x in (
            f"{_full} v", f"gnu {_code.lower()} v", f"{_code.lower()} v", f"gnu {_code.lower()} version ",
            f"{_code.lower()} version ")]
        _NAMES[f"{_code}-{_version}-only"] = _names
        _NAMES[f"{_code}-{_version}-or-later"] = [f"{x} {y}" for x in _names for y in (
            "or later", "or any later version", _later)]
        _terms = f"modify it under the terms of the {_full}"
        _by = "as published by the free software foundation"
        _GNU_NOTICES[f"{_code}-{_version}-or-later"] = [
            f"{_terms} {_by} {either}version {_number} of the license {later}"
            for either in ("either ", "") for later in (_later, "or any later version")]
        _GNU_NOTICES[f"{_code}-{_version}-only"] = [
            f"{_terms} {_by} version {_number} of the license", f"{_terms} version {_number} {_by}",
            f"{_terms} {_by} version {_number}"]

# Known licence sentences in lower case without punctuation, by identifier.  Where a
# notice names a program or an owner, its sentence starts after the name.
SENTENCES = {
    "AllRights": ["all rights reserved"],
    "ApacheUse": ["you may not use this file except in compliance with the license"],
    "ApacheCopy": ["you may obtain a copy of the license at http www apache org licenses license 2 0",
                   "you may obtain a copy of the license at https www apache org licenses license 2 0"],
    "ApacheAsIs": ["unless required by applicable law or agreed to in writing software distributed under the license "
                   "is distributed on an as is basis without warranties or conditions of any kind either express or "
                   "implied"],
    "BsdPermit": ["redistribution and use in source and binary forms with or without modification are permitted "
                  "provided that the following conditions are met"],
    "BsdSource": ["redistributions of source code must retain the above copyright notice this list of conditions and "
                  "the following disclaimer"],
    "BsdBinary": ["redistributions in binary form must reproduce the above copyright notice this list of conditions "
                  "and the following disclaimer in the documentation and or other materials provided with the "
                  "distribution"],
    "BsdEndorse": ["nor the names of its contributors may be used to endorse or promote products derived from this "
                   "software without specific prior written permission"],
    "Cc0Waiver": ["has waived all copyright and related or neighboring rights to",
                  "have dedicated all copyright and related and neighboring rights to this software to the public "
                  "domain worldwide"],
    "GnuHope": ["distributed in the hope that it will be useful but without any warranty without even the implied "
                "warranty of merchantability or fitness for a particular purpose"],
    "IscGrant": [f"permission to use copy modify and {x}distribute this software for any purpose with or without fee "
                 "is hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies" for x in ("or ", "")],
    "MitGrant": ["permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions"],
    "MitNotice": ["the above copyright notice and this permission notice shall be included in all copies or "
                  "substantial portions of the software"],
    "Mpl2Subject": ["subject to the terms of the mozilla public license v 2 0"],
    "Mpl2Copy": [f"if a copy of the mpl was not distributed with this file you can obtain one at {x} mozilla org mpl 2 0"
                 for x in ("http", "https")],
    "UnlicenseGrant": ["this is free and unencumbered software released into the public domain"],
} | {f"{name}Ref": [f"{start} {x}" for start in _REFERENCES for x in forms] for name, forms in _NAMES.items()} | {
    f"{name}Free": forms for name, forms in _GNU_NOTICES.items()}
SENTENCES["Apache-2.0Ref"] += [f"{x} the license" for x in SENTENCES["Apache-2.0Ref"]] + [
    "licenses this file to you under the apache license version 2 0 the license"]

# Licences (SPDX names where there is one) and their sentences in order.
RULES = [
    ("Apache-2.0", ["Apache-2.0Ref", "ApacheUse", "ApacheCopy", "ApacheAsIs"]),
    ("BSD-3-Clause", ["BsdPermit", "BsdSource", "BsdBinary", "BsdEndorse"]),
    ("BSD-2-Clause", ["BsdPermit", "BsdSource", "BsdBinary"]),
    ("MIT", ["MitGrant", "MitNotice"]),
    ("MPL-2.0", ["Mpl2Subject", "Mpl2Copy"]),
    *[(name, [f"{name}Free", "GnuHope"]) for name in _GNU_NOTICES],
    *[(name, [f"{name}Free"]) for name in _GNU_NOTICES],
    *[(name, [f"{name}Ref"]) for name in _NAMES],
    ("CC0-1.0", ["Cc0Waiver"]),
    ("ISC", ["IscGrant"]),
    ("MPL-2.0", ["Mpl2Subject"]),
    ("Unlicense", ["UnlicenseGrant"]),
    ("all-rights-reserved", ["AllRights"]),
]

# A licence line for programs to read: names, joined by AND, OR and WITH.  Groups
# repeat without going back (*+), which takes no stack however long a line is.
_SPDX_NAME = r"[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*+\+?"
_SPDX_LINE = rf"SPDX-License-Identifier:[ \t]*((?:\([ \t]*)*+{_SPDX_NAME}(?:[ \t)]+(?:AND|OR|WITH)[ \t(]+{_SPDX_NAME})*+)"

# Before a known sentence these words turn its meaning round.
_DENIALS = " not | never | longer "


def _any_of(forms: Iterable[str]) -> str:
    """Pattern for the longest of ``forms`` that stands at a place.  Forms that
    begin alike share their first words, so each word is compared once."""
    heads: dict[str, set[str]] = {}
    for form in forms:
        first, _, rest = form.partition(" ")
        heads.setdefault(first, set()).add(rest)
    ways = []
    for first, rests in sorted(heads.items()):
        longer = _any_of(rests - {""}) if rests - {""} else ""
        ways.append(first + (f"(?: {longer})?" if longer and "" in rests else f" {longer}" if longer else ""))
    return ways[0] if len(ways) == 1 else f"(?:{'|'.join(ways)})"


def sentence_ids(text: Column, sentences: Mapping[str, Iterable[str]] = SENTENCES) -> Column:
    """Identifiers of the known licence sentences of a text, in order."""
    names = {form: name for name, forms in sentences.items() for form in forms}
    known = F.str_to_map(F.lit("\n".join(f"{form}\t{name}" for form, name in names.items())), F.lit("\n"), F.lit("\t"))
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text), F.lit(" ")), r"[^\p{L}\p{N}]+", " ")
    found = F.regexp_extract_all(words, F.lit(f" (?<!{_DENIALS})({_any_of(names)})(?= )"), F.lit(1))
    return F.coalesce(F.transform(found, lambda s: known[s]), F.array().cast("array<string>"))


def spdx_names(text: Column) -> Column:
    """Licences that the SPDX lines of a text name, without exceptions; old
    names of GNU licences are given in their present form."""
    lines = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(_SPDX_LINE), F.lit(1)), " AND "),
                             rf"\bWITH[ \t(]+{_SPDX_NAME}|\b(?:AND|OR|NONE|NOASSERTION)\b", " ")
    names = F.transform(F.regexp_extract_all(lines, F.lit(_SPDX_NAME), F.lit(0)), lambda x: F.regexp_replace(
        F.regexp_replace(x, r"^([AL]?GPL-[\d.]+)\+$", "$1-or-later"), r"^([AL]?GPL-[\d.]+)$", "$1-only"))
    return F.coalesce(names, F.array().cast("array<string>"))


def match_rules(ids: Column, rules: Iterable[tuple[str, Iterable[str]]] = RULES) -> Column:
    """``licences`` that the identifiers state, each once, in the order of the
    rules, and ``rest``, the identifiers that no rule used."""
    known = F.array(*[F.struct(F.lit(name).alias("name"), F.lit("".join(f"<{s}>" for s in parts)).alias("parts"))
                      for name, parts in rules])
    start = F.struct(F.array().cast("array<string>").alias("licences"),
                     F.array_join(F.transform(ids, lambda s: F.concat(F.lit("<"), s, F.lit(">"))), "").alias("rest"))
    return F.aggregate(known, start, lambda done, rule: F.struct(
        F.when(F.contains(done["rest"], rule["parts"]), F.array_union(done["licences"], F.array(rule["name"])))
         .otherwise(done["licences"]).alias("licences"),
        F.replace(done["rest"], rule["parts"], F.lit(" ")).alias("rest")))


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  sentences: Mapping[str, Iterable[str]] = SENTENCES,
                  rules: Iterable[tuple[str, Iterable[str]]] = RULES) -> DataFrame:
    """One row for each document: ``id_col``, ``sentence_ids``, ``licences``
    and ``n_unmatched``, the known sentences that are part of no whole licence.

    ``sentences`` and ``rules`` have the form of ``SENTENCES`` and ``RULES``.
    Licences that SPDX lines name are reported whether a rule knows them or
    not.  Null and empty texts state nothing.  Repeated rows are scanned each;
    other columns are ignored.
    """
    text = F.col(text_col)
    found = docs.select(F.col(id_col), sentence_ids(text, sentences).alias("sentence_ids"),
                        spdx_names(text).alias("named"))
    return (found.withColumn("matched", match_rules(F.col("sentence_ids"), rules))
                 .select(id_col, "sentence_ids", F.array_union("matched.licences", "named").alias("licences"),
                         F.regexp_count("matched.rest", F.lit("<")).alias("n_unmatched")))
