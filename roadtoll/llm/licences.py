"""Licence recognition from known sentences and ordered rules.

Each sentence of a document is normalised and looked up among known licence
sentences.  A rule names a licence by the identifiers of its sentences in
order; it matches where they follow one another among a document's known
sentences, whatever other text stands between.  Everything runs as DataFrame
operations, row by row.

Covered are the full texts, usual file headers and short notices of MIT, ISC,
BSD (2 and 3 clauses), Apache 2.0, GPL 2 and 3, LGPL 2, 2.1 and 3, AGPL 3,
MPL 2.0, EPL 1.0 and 2.0, Boost 1.0, zlib, CC0 1.0, the Unlicense and the six
Creative Commons 4.0 licences, their SPDX identifiers, and "All rights
reserved."  A text that states another licence gives no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Identifier and text of each known sentence, as the licences state them.
SENTENCES = {
    "apache-note": "Licensed under the Apache License, Version 2.0.",
    "apache-grant": 'Licensed under the Apache License, Version 2.0 (the "License");',
    "apache-condition": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "mit-note": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated '
                 'documentation files (the "Software"), to deal in the Software without restriction, including without '
                 'limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the '
                 'Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial portions "
                  "of the Software.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
                 "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
                 "the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
                  "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
                  "following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "gpl3-note": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software:",
    "gpl3-terms": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
                  "Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "cc-by-nc-note": "Licensed under CC BY-NC 4.0.",
    "cc-by-note": "Licensed under CC BY 4.0.",
    "cc-by-sa-note": "Licensed under CC BY-SA 4.0.",
    "reserved": "All rights reserved.",
}

# Other common wordings of the sentences above.
WORDINGS = [
    ("mit-notice", "The above copyright notice and this permission notice (including the next paragraph) shall be included in all "
                   "copies or substantial portions of the Software."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby "
                  "granted, provided that the above copyright notice and this permission notice appear in all copies."),
]

# Licence and its sentences in order.  A rule is tried before those whose sentences are a part of its own.
RULES = [
    # The copyright line above these licences often ends in "All rights reserved."
    ("BSD-3-Clause", ["reserved", "bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["reserved", "bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["reserved", "mit-grant", "mit-notice"]),
    ("ISC", ["reserved", "isc-grant"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("Apache-2.0", ["apache-grant", "apache-condition", "apache-copy"]),
    ("Apache-2.0", ["apache-grant", "apache-condition"]),
    ("Apache-2.0", ["apache-note"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-note"]),
    ("MIT", ["mit-licensed"]),
    ("ISC", ["isc-grant"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl3-terms"]),
    ("GPL-3.0", ["gpl3-note"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-note"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-note"]),
    ("CC-BY-4.0", ["cc-by-note"]),
    ("proprietary", ["reserved"]),
]

# Full texts: sentences or headings that only the licence itself has.
_TEXTS = {
    "apache-title": "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
    "gpl2-title": "GNU GENERAL PUBLIC LICENSE Version 2, June 1991",
    "gpl3-title": "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "lgpl2-title": "GNU LIBRARY GENERAL PUBLIC LICENSE Version 2, June 1991",
    "lgpl2.1-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999",
    "lgpl3-title": "GNU LESSER GENERAL PUBLIC LICENSE Version 3, 29 June 2007",
    "agpl3-title": "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007",
    "mpl-grant": "Each Contributor hereby grants You a world-wide, royalty-free, non-exclusive license:",
    "mpl-form": "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
    "epl-terms": 'THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE ("AGREEMENT").',
    "epl1-title": "Eclipse Public License - v 1.0",
    "epl2-title": "Eclipse Public License - v 2.0",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
                   "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
                   "execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties "
                   "to whom the Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
                  "alter it and redistribute it freely, subject to the following restrictions:",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-purpose": "Statement of Purpose",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
}
SENTENCES |= _TEXTS
WORDINGS += [("apache-title", "Apache License Version 2.0, January 2004 https://www.apache.org/licenses/"),
             ("apache-title", "Apache License Version 2.0, January 2004")]
_TEXT_RULES = [
    ("Apache-2.0", ["apache-title", "apache-grant", "apache-condition", "apache-copy"]),
    ("Apache-2.0", ["apache-title"]),
    ("MPL-2.0", ["mpl-grant", "mpl-form"]),
    ("MPL-2.0", ["mpl-grant"]),
    ("MPL-2.0", ["mpl-form"]),
    ("EPL-1.0", ["epl1-title", "epl-terms"]),
    ("EPL-2.0", ["epl2-title", "epl-terms"]),
    ("BSL-1.0", ["boost-grant"]),
    ("Zlib", ["zlib-grant"]),
    ("CC0-1.0", ["cc0-title", "cc0-purpose"]),
    ("Unlicense", ["unlicense-release"]),
]

# The GNU licences end in a sample of their own file header, which belongs to the text there and states the licence elsewhere.
_HEADER_RULES = []
for _licence, _id, _name, _version in (
        ("GPL-2.0", "gpl2", "General", "2"), ("GPL-3.0", "gpl3", "General", "3"), ("LGPL-2.0", "lgpl2", "Library General", "2"),
        ("LGPL-2.1", "lgpl2.1", "Lesser General", "2.1"), ("LGPL-3.0", "lgpl3", "Lesser General", "3"), ("AGPL-3.0", "agpl3", "Affero General", "3")):
    _terms = f"you can redistribute it and/or modify it under the terms of the GNU {_name} Public License"
    _family, _later = f"{_name.split()[0].lower()}-terms", f"later-than-{_version}"
    _either = f"either version {_version} of the License, or (at your option) any later version."
    SENTENCES |= {f"{_id}-terms": f"{_terms} as published by the Free Software Foundation, {_either}", _later: _either,
                  _family: f"{_terms} as published by the Free Software Foundation;",
                  f"{_id}-only": f"{_terms} version {_version} as published by the Free Software Foundation."}
    WORDINGS += [(f"{_id}-terms", f"{_terms} as published by the Free Software Foundation, version {_version} of the License, or (at your option) any later version.")]
    _headers = [[*free, *terms] for free in (["gpl-free"], []) for terms in ([f"{_id}-terms"], [_family, _later])]
    _TEXT_RULES += [(_licence, [f"{_id}-title", *header]) for header in _headers] + [(_licence, [f"{_id}-title"])]
    _HEADER_RULES += [(f"{_licence}-or-later", header) for header in _headers]
    _HEADER_RULES += [(_licence, ["gpl-free", f"{_id}-only"]), (_licence, [f"{_id}-only"])]

# Names by which short notices call the licences; the first is the SPDX identifier.
NAMES = {
    "MIT": ["MIT", "MIT License"],
    "ISC": ["ISC", "ISC License"],
    "BSD-2-Clause": ["BSD-2-Clause", "BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD-3-Clause", "BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "Apache-2.0": ["Apache-2.0", "Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "MPL-2.0": ["MPL-2.0", "Mozilla Public License 2.0", "Mozilla Public License, version 2.0", "Mozilla Public License, v2.0"],
    "EPL-1.0": ["EPL-1.0", "Eclipse Public License 1.0", "Eclipse Public License, version 1.0", "Eclipse Public License v1.0"],
    "EPL-2.0": ["EPL-2.0", "Eclipse Public License 2.0", "Eclipse Public License, version 2.0", "Eclipse Public License v2.0"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["Zlib", "zlib License"],
    "CC0-1.0": ["CC0-1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0 Universal"],
    "Unlicense": ["Unlicense", "The Unlicense"],
}
for _family, _name, _versions in (("GPL", "General", ("2.0", "3.0")), ("LGPL", "Lesser General", ("2.1", "3.0")), ("AGPL", "Affero General", ("3.0",))):
    for _version in _versions:
        _short = _version.removesuffix(".0")
        _names = [f"GNU {_name} Public License{join}{_short}" for join in (", version ", " v", " ")] + [f"{_family}v{_short}", f"GNU {_family}v{_short}"]
        NAMES |= {f"{_family}-{_version}-or-later": [f"{_family}-{_version}-or-later", *(f"{name} or later" for name in _names)],
                  f"{_family}-{_version}": [f"{_family}-{_version}", f"{_family}-{_version}-only", *_names]}
for _parts, _name in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-NC-SA", "-NonCommercial-ShareAlike"),
                      ("BY-ND", "-NoDerivatives"), ("BY-NC-ND", "-NonCommercial-NoDerivatives")):
    _name = f"Creative Commons Attribution{_name} 4.0 International"
    NAMES[f"CC-{_parts}-4.0"] = [f"CC-{_parts}-4.0", f"{_name} License", f"{_name} Public License"]
    SENTENCES[f"cc-{_parts.lower()}-terms"] = ("By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and "
                                               f'conditions of this {_name} Public License ("Public License").')
    _TEXT_RULES.append((f"CC-{_parts}-4.0", [f"cc-{_parts.lower()}-terms"]))

# What stands before the name in a short notice, once normalised.
NOTICE = "^(?:(?:this [a-z]+ is )?(?:licensed|released|distributed) under (?:the |an? )?(?:terms of the )?|spdx license identifier )"
_NOTICE_RULES = [(licence, [f"{licence.lower()}-notice"]) for licence in NAMES]
RULES = _TEXT_RULES + RULES[:-1] + _HEADER_RULES + _NOTICE_RULES + RULES[-1:]

# Every known sentence holds one of these; texts without any are not split into sentences.
MARKS = "(?i)licen[sc]e|permi|redistribut|free software|unencumbered|cc0|rights reserved|(?:released|distributed) under"


# A line that stands by itself even where no blank line follows.
OWN_LINE = "(?im)^[^\\p{L}\\n]*(?:copyright[ \\t]*(?:\\(c\\)|©|[\\d\\[<{])|(?:\\(c\\)|©)[ \\t]*\\d|SPDX-License-Identifier:)[^\\n]*$"
# Sentences end at their closing mark or at a line without letters and digits, such as a blank one or a bare comment sign.
SENTENCE_END = "(?<=[.:;!?])(?<!License-Identifier:)\\s+|\\n[^\\p{L}\\p{N}\\n]*\\n"


def normalised(sentence: Column) -> Column:
    """Small letters and digits, words separated by single spaces; the holder that a BSD licence names is left out."""
    words = F.trim(F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " "))
    return F.regexp_replace(words, "^(?:neither the name .*)?nor the names of (?:its|any|the) contributors", "nor the names of its contributors")


def find_licences(docs: DataFrame) -> DataFrame:
    """One row for each licence that a text of ``docs`` (doc_id, text) states.

    Columns: doc_id, licence, sentences (identifiers of the rule that
    matched), statements (how often it matched).  Null texts state none; rows
    are independent, so equal rows give equal results.
    """
    known = F.create_map(*(x for name, text in [*SENTENCES.items(), *WORDINGS] for x in (normalised(F.lit(text)), F.lit(name))))
    names = F.create_map(*(x for licence, names in NAMES.items() for name in names for x in (normalised(F.lit(name)), F.lit(f"{licence.lower()}-notice"))))

    def known_id(sentence: Column) -> Column:
        words = normalised(sentence)
        named = F.when(words.rlike(NOTICE), F.try_element_at(names, F.regexp_replace(words, NOTICE, "")))
        return F.coalesce(F.try_element_at(known, words), named)

    # A heading without a full stop runs into the sentence after it, so a sentence's last line also counts by itself.
    sentences = F.split(F.regexp_replace("text", OWN_LINE, "\n\n$0\n\n"), SENTENCE_END)
    ids = F.transform(sentences, lambda s: F.coalesce(known_id(s), known_id(F.substring_index(s, "\n", -1))))
    rules = F.array(*(F.struct(F.lit(name).alias("licence"), F.lit(f" {'  '.join(ids)} ").alias("pattern")) for name, ids in RULES))
    start = F.struct(F.col("ids").alias("rest"), F.array().cast("array<struct<licence: string, pattern: string, statements: int>>").alias("found"))

    def apply(state: Column, rule: Column) -> Column:
        rest = F.replace(state["rest"], rule["pattern"], F.lit("|"))
        times = ((F.length(state["rest"]) - F.length(rest)) / (F.length(rule["pattern"]) - 1)).cast("int")
        hit = F.array(F.struct(rule["licence"].alias("licence"), rule["pattern"].alias("pattern"), times.alias("statements")))
        return F.struct(rest.alias("rest"), F.when(times > 0, F.concat(state["found"], hit)).otherwise(state["found"]).alias("found"))

    # Known sentences as " a  b  c ": each has its own two spaces, so patterns match whole identifiers only.
    marked = (docs.select("doc_id", "text").where(F.col("text").rlike(MARKS))
              .select("doc_id", F.filter(ids, lambda i: i.isNotNull()).alias("ids")).where(F.size("ids") > 0)
              .select("doc_id", F.concat(F.lit(" "), F.array_join("ids", "  "), F.lit(" ")).alias("ids")))
    return (marked.select("doc_id", F.explode(F.aggregate(rules, start, apply, lambda state: state["found"])).alias("rule"))
            .select("doc_id", "rule.licence", F.split(F.trim("rule.pattern"), " +").alias("sentences"), "rule.statements"))
