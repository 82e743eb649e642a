"""Find licence statements in documents by recognising their sentences, with built-in functions only."""

import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences of licence texts and notices by identifier, some in several wordings. Only words count, not marks
#: or line ends. A wording with a capital first must begin a sentence or line, one with a stop last must end it.
SENTENCES: dict[str, str | tuple[str, ...]] = {
    "apache-notice": ("Licensed under the Apache License, Version 2.0.", "is licensed under the Apache License, Version 2.0."),
    "apache-header": 'under the Apache License, Version 2.0 (the "License")',
    "apache-may-not-use": "you may not use this file except in compliance with the License",
    "apache-obtain-copy": "you may obtain a copy of the License at",
    "apache-title": "Apache License Version 2.0, January 2004",
    "mit-notice": ("Released under the MIT License.", "Licensed under the MIT License.", "is licensed under the MIT License."),
    "mit-grant": (
        "permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
        "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
        "persons to whom the Software is furnished to do so, subject to the following conditions"
    ),
    "mit-keep-notice": (
        "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"
    ),
    "isc-grant": tuple(
        f"permission to use, copy, modify, {also} distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies"
        for also in ("and/or", "and")
    ),
    "bsd-grant": (
        "redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
        "following conditions are met"
    ),
    "bsd-source": "redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer",
    "bsd-binary": (
        "redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
        "disclaimer in the documentation and/or other materials provided with the distribution"
    ),
    "bsd-no-endorsement": (
        "nor the names of its contributors may be used to endorse or promote products derived from this software without "
        "specific prior written permission"
    ),
    "mpl2-notice": "subject to the terms of the Mozilla Public License, v. 2.0",
    "mpl2-title": "Mozilla Public License Version 2.0.",
    "all-rights-reserved": "All rights reserved.",
}
#: Ordered rules: a licence is found where its sentences follow one another among the recognised ones.
#: Where two rules match and one contains the other, the longer one counts.
RULES = {
    "BSD-3-Clause": ["bsd-grant", "bsd-source", "bsd-binary", "bsd-no-endorsement"],
    "BSD-2-Clause": ["bsd-grant", "bsd-source", "bsd-binary"],
    "MIT text": ["mit-grant", "mit-keep-notice"],
    "MIT notice": ["mit-notice"],
    "ISC": ["isc-grant"],
    "Apache-2.0 text": ["apache-title"],
    "Apache-2.0 header": ["apache-header"],
    "Apache-2.0 notice": ["apache-notice"],
    "MPL-2.0 text": ["mpl2-title"],
    "MPL-2.0": ["mpl2-notice"],
}
#: GNU licences: short name, version, full name and the date in the title of the text.
GNU = [
    ("GPL", "2", "GNU General Public License", "June 1991"),
    ("GPL", "3", "GNU General Public License", "29 June 2007"),
    ("LGPL", "2.1", "GNU Lesser General Public License", "February 1999"),
    ("LGPL", "3", "GNU Lesser General Public License", "29 June 2007"),
    ("AGPL", "3", "GNU Affero General Public License", "19 November 2007"),
]
for _short, _version, _name, _date in GNU:
    _key, _id = f"{_short.lower()}{_version}", f"{_short}-{_version if '.' in _version else _version + '.0'}"
    _terms = f"under the terms of the {_name} as published by the Free Software Foundation"
    _later = f"version {_version} of the License, or (at your option) any later version"
    SENTENCES |= {
        f"{_key}-notice": f"This work is licensed under the {_name}, version {_version}.",
        f"{_key}-or-later": (f"{_terms}, either {_later}", f"{_terms}, {_later}"),
        f"{_key}-only": (
            f"{_terms}, version {_version} of the License.",
            f"{_terms}, version {_version}.",
            f"under the terms of the {_name} version {_version} as published by the Free Software Foundation.",
        ),
        f"{_key}-title": f"{_name} Version {_version}, {_date}",
    }
    RULES |= {f"{_id}-or-later": [f"{_key}-or-later"], f"{_id}-only": [f"{_key}-only"], f"{_id} notice": [f"{_key}-notice"], f"{_id} text": [f"{_key}-title"]}
#: Creative Commons licences by the code of their terms; 3.0 says NoDerivs.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _code, _name in CREATIVE_COMMONS.items():
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported")):
        _full = f"Creative Commons {_name if _version == '4.0' else _name.replace('Derivatives', 'Derivs')} {_version} {_reach}"
        _key = f"cc-{_code.lower()}-notice" if _version == "4.0" else f"cc-{_code.lower()}-3-notice"
        SENTENCES[_key] = (f"licensed under CC {_code} {_version}.", *(f"licensed under {a}{_full}" for a in ("a ", "the ", "")), f"this {_full} Public License")
        RULES[f"CC-{_code}-{_version}"] = [_key]
RULES["All rights reserved"] = ["all-rights-reserved"]


def normalised_sentences(text: Column) -> Column:
    """The sentences of a text in lower case, with one space for every run of other characters than letters and digits.

    A sentence ends at a blank line, at a stop, colon or semicolon before white
    space, at a list number, and at a line end after which a capital, digit or
    list mark follows; other line ends are only wrapped text.
    """
    parts = F.split(text, r"\n\s*\n|[.:;!?][\"')]*\s+|\n\s*(?:\(?[0-9]{1,2}[.)]|[*\-])\s+|\n(?=\s*[\p{Lu}\p{Nd}])")
    return F.transform(parts, lambda s: F.trim(F.regexp_replace(F.lower(s), r"[^\p{L}\p{Nd}]+", " ")))


def _words(wording: str) -> str:
    return " ".join(re.findall(r"[^\W_]+", wording.lower()))


def _pattern(wordings: Iterable[str]) -> str:
    """Finds the wordings in sentences joined by bars. Bars inside a wording do not count, so wrapped lines do not matter."""
    longest_first = sorted(wordings, key=lambda w: -len(_words(w)))
    found = (
        (r"(?<=\|)" if w[0].isupper() else "") + _words(w).replace(" ", "[ |]+") + (r"(?=\|)" if w[-1] == "." else "(?=[ |])") for w in longest_first
    )
    return rf"(?<=[ |])(?:{'|'.join(found)})"


def _telling_words(wordings: Iterable[str]) -> list[str]:
    """A few long words such that every wording contains one of them."""
    left, chosen = [_words(w) for w in wordings], []
    while left:
        longest = max(left[0].split(), key=len)
        known = sorted({w for w in left[0].split() if len(w) >= min(9, len(longest))})
        chosen.append(max(known, key=lambda w: sum(w in other for other in left)))
        left = [other for other in left if chosen[-1] not in other]
    return chosen


def find_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    sentences: Mapping[str, str | tuple[str, ...]] = SENTENCES,
    rules: Mapping[str, list[str]] = RULES,
) -> DataFrame:
    """Return ``id_col, sentence_ids, licenses`` for every row of ``docs``.

    ``sentence_ids`` lists the known sentences in text order, ``licenses`` the
    rules they match, in the order of ``rules``. A rule matches where its
    sentences follow one another with no other known sentence between them.
    Both are empty for texts without a known sentence and for null texts.
    Everything happens within a row: no shuffle, and copies or hot sources do
    not matter. Further columns of ``docs`` are not read.
    """
    known = {wording: name for name, each in sentences.items() for wording in ([each] if isinstance(each, str) else each)}
    names = F.create_map(*(F.lit(x) for wording, name in known.items() for x in (_words(wording), name)))
    plausible = F.col("text").rlike(f"(?i)(?:{'|'.join(_telling_words(known))})")
    joined = F.concat(F.lit("|"), F.array_join(normalised_sentences(F.col("text")), "|"), F.lit("|"))
    passages = F.regexp_extract_all(joined, F.lit(_pattern(known)), F.lit(0))
    found = F.transform(passages, lambda p: F.element_at(names, F.regexp_replace(p, "[ |]+", " ")))
    none = F.array().cast("array<string>")
    listed = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select("id", F.when(plausible, found).otherwise(none).alias("sentence_ids"))

    line = F.concat(F.lit("|"), F.array_join("sentence_ids", "|"), F.lit("|"))
    matched = []
    for name, steps in rules.items():
        longer = [r for r in rules.values() if len(r) > len(steps) and "|".join(steps) in "|".join(r)]
        rest = line
        for other in sorted(longer, key=len, reverse=True):
            rest = F.replace(rest, F.lit("|" + "|".join(other) + "|"), F.lit("||"))
        matched.append(F.when(rest.contains("|" + "|".join(steps) + "|"), F.lit(name)))
    return listed.select(F.col("id").alias(id_col), "sentence_ids", F.array_compact(F.array(*matched)).alias("licenses"))
