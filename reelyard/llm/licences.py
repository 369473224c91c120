"""Licence notices in texts, recognised by their sentences.

A text is cut into sentences and each is normalised: lower case, letters and digits only,
single blanks.  Sentences known from licence notices become identifiers; all others fall away.
Names of holders and programs, and words like "released under" and "distributed under the terms
of", are first made alike.  The sequence of identifiers is then compared with the rules, in their order: a rule names a
licence and the sentences that state it.  Sentences that a rule has used are not used again,
so a full notice is not also reported as the shorter one that it contains.

Everything is a column expression; no row moves and no Python runs on the workers.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sentences of public licence notices, as published.
SENTENCES = {
    "mit-named": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "apache-named": "Licensed under the Apache License, Version 2.0.",
    "apache-comply": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-warranty": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.",
    "apache-language": "See the License for the specific language governing permissions and limitations under the License.",
    "apache-text": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl3-named": "This work is licensed under the GNU General Public License, version 3.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-warranty": "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.",
    "gpl-details": "See the GNU General Public License for more details.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "cc-by-nc-4-named": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-named": "Licensed under CC BY 4.0.",
    "cc-by-sa-4-named": "Licensed under CC BY-SA 4.0.",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "bsd-author": "The name of the author may not be used to endorse or promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following acknowledgement:",
    "lgpl-details": "See the GNU Lesser General Public License for more details.",
    "lgpl2-details": "See the GNU Library General Public License for more details.",
    "agpl-details": "See the GNU Affero General Public License for more details.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "0bsd": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.",
    "cc0": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "epl2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "zlib": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:",
}

# Longer rules stand before shorter ones that they contain.
RULES = [
    ("Apache-2.0", ["apache-comply", "apache-copy", "apache-warranty", "apache-language"]),
    ("Apache-2.0", ["apache-comply"]),
    ("Apache-2.0", ["apache-named"]),
    ("Apache-2.0", ["apache-text"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-named"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-or-later", ["gpl3-later", "gpl-warranty", "gpl-details"]),
    ("GPL-3.0-or-later", ["gpl3-later"]),
    ("GPL-2.0-or-later", ["gpl2-later", "gpl-warranty", "gpl-details"]),
    ("GPL-2.0-or-later", ["gpl2-later"]),
    ("GPL-3.0-only", ["gpl3-named"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-author"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-named"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-named"]),
    ("CC-BY-4.0", ["cc-by-4-named"]),
    ("CC-BY-4.0", ["cc-by-4-long"]),
    ("MPL-2.0", ["mpl2"]),
    ("ISC", ["isc"]),
    ("ISC", ["isc-and"]),
    ("0BSD", ["0bsd"]),
    ("CC0-1.0", ["cc0"]),
    ("Unlicense", ["unlicense"]),
    ("EPL-2.0", ["epl2"]),
    ("EPL-1.0", ["epl1"]),
    ("Zlib", ["zlib"]),
]

# What stands after "Licensed under", by SPDX name.
NAMED = {
    "MIT": ["MIT License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "GPL-2.0-only": ["GNU General Public License, version 2", "GNU General Public License v2.0", "GNU GPLv2", "GPLv2"],
    "GPL-3.0-only": ["GNU General Public License, version 3", "GNU General Public License v3.0", "GNU GPLv3", "GPLv3"],
    "LGPL-2.1-only": ["GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License v2.1", "GNU LGPLv2.1", "LGPLv2.1"],
    "LGPL-3.0-only": ["GNU Lesser General Public License, version 3", "GNU Lesser General Public License v3.0", "GNU LGPLv3", "LGPLv3"],
    "AGPL-3.0-only": ["GNU Affero General Public License, version 3", "GNU Affero General Public License v3.0", "GNU AGPLv3", "AGPLv3"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
    "EPL-1.0": ["Eclipse Public License v1.0", "Eclipse Public License 1.0"],
    "EPL-2.0": ["Eclipse Public License v2.0", "Eclipse Public License 2.0"],
    "Artistic-2.0": ["Artistic License 2.0"],
    "CC0-1.0": ["CC0 1.0", "CC0 1.0 Universal", "Creative Commons CC0 1.0 Universal License"],
}
for _short, _long in {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}.items():
    NAMED[f"CC-{_short}-4.0"] = [f"CC {_short} 4.0", f"Creative Commons {_long} 4.0 International License"]
    NAMED[f"CC-{_short}-3.0"] = [f"CC {_short} 3.0", f"Creative Commons {_long} 3.0 Unported License"]

# The notices of the Free Software Foundation differ in the licence, its version and one sign.  The licences
# themselves open with title, version and date, and end with the notice as an example.
for _spdx, _title, _version, _date, _details in [
    ("GPL-2.0", "General Public License", "2", "June 1991", "gpl-details"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007", "gpl-details"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991", "lgpl2-details"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999", "lgpl-details"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007", "lgpl-details"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007", "agpl-details"),
]:
    _opening = f"{_spdx} text"
    SENTENCES[_opening] = f"GNU {_title} Version {_version}, {_date}"
    for _sign in ",;":
        _grant = f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {_title} as published by the Free Software Foundation{_sign}"
        for _kind, _which in (("or-later", f"either version {_version} of the License, or (at your option) any later version."), ("only", f"version {_version} of the License.")):
            _key = f"{_spdx}-{_kind}{_sign}"
            SENTENCES[_key] = f"{_grant} {_which}"
            RULES.insert(0, (f"{_spdx}-only", [_opening, _key, "gpl-warranty", _details]))
            RULES += [(f"{_spdx}-{_kind}", [_key, "gpl-warranty", _details]), (f"{_spdx}-{_kind}", [_key])]
    RULES.append((f"{_spdx}-only", [_opening]))

for _spdx, _names in NAMED.items():
    for _name in _names:
        SENTENCES[f"under {_name}"] = f"Licensed under the {_name}."
        RULES.append((_spdx, [f"under {_name}"]))
for _spdx in sorted({licence for licence, _ in RULES}):
    SENTENCES[f"tag {_spdx}"] = f"SPDX-License-Identifier {_spdx}"
    RULES.append((_spdx, [f"tag {_spdx}"]))

#: Every known sentence holds one of these words, so a text without them has no notice.
HINTS = "(?i)licen[cs]e|copyright|permi(t|ssion)|warrant|redistribut|public domain|advertising materials"
# A sentence ends with a sign and white space; list marks before the next one go with it.
_ENDS = r"(?<=[.:;!?])\s+(?:[0-9a-z*-][.)]?\s+)?"
_LINES = r"\s*[\r\n]+\s*"
# So does a paragraph, such as a copyright line before the licence.
_PARAGRAPH = r"\r?\n[ \t]*\r?\n\s*"
_LEADERS = r"(?m)^[ \t]*(?://+|#+|\*+|--+|;+)[ \t]*"
# A holder's name may have stops, so it is replaced before the text is cut.
_HOLDER = r"neither the names? of [^:;]{1,300}?\s+nor the names of (?:its|their|any|other|the)\s+contributors"
_SAME_HOLDER = "neither the name of the copyright holder nor the names of its contributors"
# Parts of normalised sentences that vary, and what stands for them.
_VARIABLE = [
    (r"\bhttps\b", "http"),
    (r"^(?:(?:this|the) [a-z]+ (?:is|are) )?(?:licen[cs]ed|released|distributed|published|(?:made )?available) under (?:the terms of )?(?:the |an? )?", "licensed under "),
    (r" see (?:the )?[a-z ]{0,60}\bfile(?: for (?:more |full )?(?:details|information))?$", ""),
    (r"^.{1,100} is free software$", "this program is free software"),
    (r"^.{1,100} is distributed in the hope that it will be useful but without any warranty$", "this program is distributed in the hope that it will be useful but without any warranty"),
    (r"^to the extent possible under law .{1,200} ha(?:s|ve) waived all copyright and related or neighboring rights to .{1,200}$", "to the extent possible under law all rights are waived"),
]


def _pieces(text: str) -> list[str]:
    """A known sentence may itself have inner stops; they are sentences of their own in a text."""
    pieces = [" ".join(re.findall(r"[a-z0-9]+", piece)) for piece in re.split(r"(?<=[.:;!?])\s+", re.sub(_HOLDER, _SAME_HOLDER, text.lower()))]
    for pattern, same in _VARIABLE:
        pieces = [re.sub(pattern, same, piece) for piece in pieces]
    return pieces


def _known() -> tuple[dict[str, int], dict[str, list[int]]]:
    numbers: dict[str, int] = {}
    return numbers, {name: [numbers.setdefault(p, len(numbers) + 1) for p in _pieces(text)] for name, text in SENTENCES.items()}


def _identifiers(text: Column, ends: str) -> Column:
    """The identifiers of the known sentences, in order, each as ``<number>``."""
    numbers, _ = _known()
    entries = [F.lit(x) for sentence, number in numbers.items() for x in (sentence, f"<{number}>")]

    def normalised(sentence: Column) -> Column:
        sentence = F.trim(F.regexp_replace(sentence, "[^a-z0-9]+", " "))
        for pattern, same in _VARIABLE:
            sentence = F.regexp_replace(sentence, pattern, same)
        return sentence

    normal = F.transform(F.split(F.regexp_replace(F.lower(text), _HOLDER, _SAME_HOLDER), ends), normalised)
    known = F.filter(normal, lambda s: s.isin(*numbers))
    return F.array_join(F.transform(known, lambda s: F.element_at(F.create_map(*entries), s)), "")


def _licences(sequence: Column) -> Column:
    _, sentences = _known()
    rules = F.array(
        *[F.struct(F.lit(name).alias("licence"), F.lit("".join(f"<{n}>" for s in parts for n in sentences[s])).alias("parts")) for name, parts in RULES]
    )
    start = F.struct(sequence.alias("rest"), F.array().cast("array<string>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        hit = F.contains(state["rest"], rule["parts"])
        return F.struct(
            F.when(hit, F.replace(state["rest"], rule["parts"], F.lit("|"))).otherwise(state["rest"]).alias("rest"),
            F.when(hit, F.concat(state["found"], F.array(rule["licence"]))).otherwise(state["found"]).alias("found"),
        )

    return F.aggregate(rules, start, apply, lambda state: state["found"])


def scan_licences(docs: DataFrame) -> DataFrame:
    """``doc_id, licences, sentences`` of every row of ``docs``.

    ``licences`` are the SPDX names of the notices found, sorted, each once; ``sentences`` counts
    the known sentences.  Texts without a notice and null texts have an empty array and 0.
    A notice may be wrapped over lines, with comment marks before them, or stand on a line of
    its own after text without a full stop.  Other columns are ignored.
    """
    hinted = docs.select("doc_id", F.when(F.col("text").rlike(HINTS), F.col("text")).alias("text"))
    flowing = F.regexp_replace(F.regexp_replace(F.regexp_replace("text", _LEADERS, ""), _PARAGRAPH, ". "), r"\s+", " ")
    read = hinted.select("doc_id", _identifiers(flowing, _ENDS).alias("flow"), _identifiers(F.col("text"), _LINES).alias("lines"))
    found = F.array_sort(F.array_distinct(F.concat(_licences(F.col("flow")), _licences(F.col("lines")))))
    count = F.greatest(*[F.regexp_count(c, F.lit("<")) for c in ("flow", "lines")])
    return read.select(
        "doc_id",
        F.when(F.coalesce(F.length("flow") + F.length("lines"), F.lit(0)) > 0, found).otherwise(F.array().cast("array<string>")).alias("licences"),
        F.coalesce(count, F.lit(0)).alias("sentences"),
    )
