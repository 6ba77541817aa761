"""Finding licences by the digest of their canonical text.

Two copies of a licence differ in case, punctuation, line breaks, copyright lines and spelling. The
canonical form takes these away, so that equal licences have equal digests. Each document as a whole
and each of its paragraphs and lines is then looked up among the digests of known licence texts and notices.
"""

from __future__ import annotations

import re
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.text import documents, text_hash

#: Names of licences as notices write them, by SPDX identifier.
NAMES = {
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "New BSD License"],
    "CC-BY-4.0": ["CC BY 4.0", "Creative Commons Attribution 4.0 International License"],
    "CC-BY-NC-4.0": ["CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "CC-BY-SA-4.0": ["CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"],
    "GPL-2.0": ["GNU General Public License, version 2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GPLv3"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3", "LGPLv3"],
    "MIT": ["MIT License"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0"],
}
#: What stands before the name in a notice.
OPENINGS = ["", "Licensed under", "Released under", "Distributed under", "Available under", "This work is licensed under",
            "This file is licensed under", "This project is licensed under", "This software is licensed under"]
#: Title lines of the texts, besides the names above.
TITLES = {
    "Apache-2.0": ["Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/", "Apache License\nVersion 2.0, January 2004"],
    "BSD-2-Clause": ["BSD 2-Clause \"Simplified\" License", "2-Clause BSD License", "BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause \"New\" or \"Revised\" License", "3-Clause BSD License", "BSD License"],
    "GPL-2.0": ["GNU GENERAL PUBLIC LICENSE\nVersion 2, June 1991"],
    "GPL-3.0": ["GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "ISC": ["ISC License", "ISC License (ISC)"],
    "LGPL-3.0": ["GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007"],
    "MIT": ["MIT License (MIT)"],
    "MPL-2.0": ["Mozilla Public License\nVersion 2.0"],
} | {f"CC-{key}-4.0": [f"{start}{name} 4.0 International{end}" for start in ("", "Creative Commons ") for end in ("", " Public License")]
     for key, name in (("BY", "Attribution"), ("BY-NC", "Attribution-NonCommercial"), ("BY-SA", "Attribution-ShareAlike"))}
_FOLDER = Path(__file__).parent / "license_texts"
#: Whole licence texts, without title.
TEXTS = {key: (_FOLDER / f"{key}.txt").read_text("utf-8") for key in sorted({*NAMES, *TITLES})}
_APACHE_HEADER = """the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at"""
#: Standard headers of source files: the paragraph that names the licence.
HEADERS = [
    ("Apache-2.0", f"Licensed under {_APACHE_HEADER}"),
    ("Apache-2.0", f"""Licensed to the Apache Software Foundation (ASF) under one or more contributor license agreements. See the NOTICE
file distributed with this work for additional information regarding copyright ownership. The ASF licenses this file to You
under {_APACHE_HEADER}"""),
    *[("MPL-2.0", f"""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not
distributed with this file, You can obtain one at http://{site}mozilla.org/MPL/2.0/.""") for site in ("", "www.")],
    *[(key, f"""{what} is free software; you can redistribute it and/or modify it under the terms of the GNU {name} as published by
the Free Software Foundation; {version}""")
      for key, name, number in (("GPL-2.0", "General Public License", 2), ("GPL-3.0", "General Public License", 3),
                                ("LGPL-3.0", "Lesser General Public License", 3))
      for what in ("This program", "This library", "This file", "This software")
      for version in (f"either version {number} of the License, or (at your option) any later version.",
                      f"version {number} of the License.", f"version {number}.")],
]
#: Addresses that editions of the GNU licences give for their publisher.
ADDRESSES = ["51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA",
             "675 Mass Ave, Cambridge, MA 02139, USA"]
#: Spellings that licence comparison treats as the same word, lower-case.
SPELLINGS = {
    "acknowledgement": "acknowledgment", "analogue": "analog", "authorisation": "authorization", "authorised": "authorized",
    "copyright owner": "copyright holder", "https": "http", "favour": "favor", "fulfilment": "fulfillment", "initialise": "initialize", "licence": "license",
    "licenced": "licensed", "modelled": "modeled", "non commercial": "noncommercial", "organisation": "organization",
    "per cent": "percent", "recognised": "recognized", "sub license": "sublicense", "utilisation": "utilization",
    "whilst": "while",
}


#: A copyright line, lower-case. Licences speak of copyright too, and where their lines break differs between copies, so
#: a line must have a year or sign as well, or open a paragraph.
_COPYRIGHT = (r'(?m)^(?:(?<=\A|\n\r?\n)[^\p{L}\p{N}\n"“]*copyright\b|[^\p{L}\p{N}\n]*(?:'
              r'copyright\s*(?:\(c\)|©|[^\p{L}\p{N}\n]*(?:\d{4}|year\b|yyyy))|\(c\)\s*(?:copyright|\d{4})|©|all rights reserved)).*$')


def canonical(text: Column) -> Column:
    """Lower case, no copyright lines, one space for every run of other signs than letters and digits,
    one spelling for each word, and no holder's name in the clause of BSD licences that protects it."""
    text = F.regexp_replace(F.lower(text), _COPYRIGHT, "")
    text = F.concat(F.lit(" "), F.regexp_replace(text, r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for other, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {other} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(text, " neither the name of .*?nor the names of ", " neither the name nor the names of "))


def known_digests(texts: DataFrame) -> DataFrame:
    """(digest, license) for known texts (license, text); a text with two licences keeps the first by name."""
    return texts.select(canonical(F.col("text")).alias("text"), "license").filter("text != ''") \
        .select(F.sha2("text", 256).alias("digest"), "license") \
        .groupBy("digest").agg(F.min("license").alias("license"))


def _editions(key: str) -> set[str]:
    """The forms in which copies have a licence's text: with and without what stands before and after its terms."""
    text = TEXTS[key]
    forms = {text}
    if key.startswith("CC-"):
        opening, closing = ((_FOLDER / f"CC-{part}.txt").read_text("utf-8") for part in ("opening", "closing"))
        name = next(title for title in TITLES[key] if title.startswith("Creative") and title.endswith("License"))
        forms = {f"{before}{text}{after}" for before in ("", f"{name}\n\n", f"{opening}\n{name}\n\n") for after in ("", closing)}
    elif key.startswith("BSD-"):
        forms.add(re.sub(r"(?m)^\d\.", "*", text))
    for end in ("END OF TERMS AND CONDITIONS", "Exhibit A - Source"):
        if end in text:
            terms = text[:text.index(end)]
            forms |= {terms, terms + end} if end.startswith("END") else {terms}
    # an address may be broken over two lines
    return {re.sub(r"\s+".join(map(re.escape, ADDRESSES[0].split())), address, form) for form in forms for address in ADDRESSES}


def known_texts(spark: SparkSession) -> DataFrame:
    """(license, text) of the licence texts, their titles and the notices this module knows."""
    notices = [(key, f"{opening} {the}{name}{end}") for key, names in NAMES.items() for name in names
               for opening in OPENINGS for the in ("", "the ") for end in ("", ' (the "License")')]
    titles = {key: [f"{the}{title}" for title in [*NAMES.get(key, []), *TITLES.get(key, [])] for the in ("", "The ")] for key in TEXTS}
    texts = [(key, f"{title}\n\n{text}") for key in TEXTS for text in _editions(key) for title in ("", *titles[key])]
    # the titles of both BSD licences are alike, so a title alone tells only what no other licence is called
    uses = Counter(title for names in titles.values() for title in names)
    alone = [(key, title) for key, names in titles.items() for title in names if uses[title] == 1]
    opened = [(key, TEXTS[key].split("\n\n")[0]) for key in TEXTS if key.startswith("CC-")]
    return spark.createDataFrame([*texts, *alone, *opened, *HEADERS, *notices], "license string, text string")


def find_licenses(docs: DataFrame, texts: DataFrame) -> DataFrame:
    """(doc_id, license, whole_text, n_lines) for each licence in a document.

    whole_text says that the document is the licence and nothing else, n_lines how many of its lines
    are. A paragraph of several lines, such as the header of a source file, counts as found with no line. Null, empty and blank texts hold no licence. Rows equal in doc_id and text give one result.
    """
    # digests are made inside the array: as a column of their own the join's null filter would make them again
    def digests(texts: Column, whole: Column, line: Column) -> Column:
        return F.transform(texts, lambda text: F.struct(
            F.sha2(canonical(text), 256).alias("digest"), whole.alias("whole"), line.alias("line")))

    one_line = ~F.contains("text", F.lit("\n"))
    lines = F.when(one_line, F.array().cast("array<string>")).otherwise(F.split("text", "\n"))
    paragraphs = F.when(one_line, F.array().cast("array<string>")).otherwise(F.split("text", r"\n[^\p{L}\p{N}\n]*\n"))
    paragraphs = F.when(F.size(paragraphs) > 1, F.filter(paragraphs, lambda part: F.contains(part, F.lit("\n")))) \
        .otherwise(F.array().cast("array<string>"))
    found = docs.filter(F.col("text").isNotNull()).select("doc_id", text_hash(docs).alias("text_hash"), F.explode(F.concat(
        digests(F.array("text"), F.lit(True), one_line), digests(lines, F.lit(False), F.lit(True)),
        digests(paragraphs, F.lit(False), F.lit(False)))).alias("passage")) \
        .select("doc_id", "text_hash", "passage.*").join(known_digests(texts), "digest")
    return found.groupBy("doc_id", "text_hash", "license").agg(
        F.max("whole").alias("whole_text"), F.count_if("line").alias("n_lines")).drop("text_hash")


def run_license_scan(spark: SparkSession, location: str) -> DataFrame:
    """The licences that documents consist of or mention in a line of their own."""
    return find_licenses(documents(spark, location), known_texts(spark))
