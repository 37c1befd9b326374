"""Licence scans: digests of canonical texts looked up among those of known licences, standard headers and SPDX lines."""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.shared import documents

#: One-line notices and the licences they name.
NOTICES = {
    "Released under the MIT License.": "MIT",
    "Licensed under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
    "Licensed under CC BY 4.0.": "CC-BY-4.0",
    "Licensed under CC BY-SA 4.0.": "CC-BY-SA-4.0",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
}
_GNU = {
    "GNU General Public License": {"1": "GPL-1.0", "2": "GPL-2.0", "3": "GPL-3.0"},
    "GNU Library General Public License": {"2": "LGPL-2.0"},
    "GNU Lesser General Public License": {"2.1": "LGPL-2.1", "3": "LGPL-3.0"},
    "GNU Affero General Public License": {"3": "AGPL-3.0"},
}
_CREATIVE = {"": "", "-ShareAlike": "-SA", "-NonCommercial": "-NC", "-NoDerivatives": "-ND", "-NonCommercial-ShareAlike": "-NC-SA", "-NonCommercial-NoDerivatives": "-NC-ND"}
#: The naming part of standard headers, which may run over several lines, and the licences they name.
HEADERS = {
    'under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License': "Apache-2.0",
    "subject to the terms of the Mozilla Public License, v. 2.0": "MPL-2.0",
    "subject to the Mozilla Public License Version 1.1": "MPL-1.1",
} | {
    f"{name} {words}": licence
    for name, versions in _GNU.items()
    for version, licence in versions.items()
    for words in (
        f"as published by the Free Software Foundation, either version {version} of the License",
        f"as published by the Free Software Foundation, version {version} of the License",
        f"version {version} as published by the Free Software Foundation",
    )
} | {f"licensed under {a} Creative Commons Attribution{kind} 4.0 International License": f"CC-BY{short}-4.0" for kind, short in _CREATIVE.items() for a in ("a", "the")}
#: Headings that short licences go by.
TITLES = {
    "MIT": ("MIT License", "The MIT License", "The MIT License (MIT)"),
    "ISC": ("ISC License", "The ISC License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "The BSD 2-Clause License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "The BSD 3-Clause License"),
    "Zlib": ("zlib License", "The zlib License"),
}
_ID = r"\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*"
_SPDX = rf"SPDX-License-Identifier:[ \t]*({_ID}(?:[ \t]+(?:AND|OR|WITH)[ \t]+{_ID})*)"
#: Spellings that count as the same, after case and punctuation are gone.
SPELLINGS = {
    " licence": " license",
    " sub license": " sublicense",
    " sub licence": " sublicense",
    " non infringement": " noninfringement",
    " acknowledgement": " acknowledgment",
    " merchantibility": " merchantability",
    " copyright owner ": " copyright holder ",
}


def canonical(text: Column) -> Column:
    """``text`` without copyright lines, in lower case, with one blank for each run of punctuation and white space."""
    kept = F.regexp_replace(text, r"(?im)^\W*(?:copyright\b|©)[^\n]*(?:\d{4}|<year>|\(c\)|©)[^\n]*$", "")
    words = F.concat(F.lit(" "), F.regexp_replace(F.lower(kept), r"[^\p{L}\p{N}]+", " "), F.lit(" "))
    for old, new in SPELLINGS.items():
        words = F.replace(words, F.lit(old), F.lit(new))
    words = F.regexp_replace(words, r" neither the names? of .{1,200}? nor the names of (?:its|any) contributors ", " neither the name of the owner nor the names of its contributors ")
    return F.trim(words)


def digest(text: Column) -> Column:
    """SHA-256 of the canonical form."""
    return F.sha2(canonical(text), 256)


def _editions(text: str, licence: str) -> set[str]:
    """``text`` as it is commonly handed on: with a heading, without the appendix, with an earlier address or a filled-in owner."""
    found = {text, text.replace("Copyright [yyyy] [name of copyright owner]", "")}
    found |= {t[: m.start()] for t in found for m in re.finditer("END OF TERMS AND CONDITIONS", t)} | {t[: m.end()] for t in found for m in re.finditer("END OF TERMS AND CONDITIONS", t)}
    found |= {re.sub(r"51 Franklin St(reet)?, Fifth Floor, Boston,? MA\s+02110-1301,?\s+USA", "59 Temple Place, Suite 330, Boston, MA 02111-1307 USA", t) for t in found}
    found |= {t.replace("https://", "http://") for t in found}
    if licence.startswith("BSD"):
        found |= {t.replace("COPYRIGHT HOLDERS AND", "REGENTS AND").replace("COPYRIGHT HOLDER OR", "REGENTS OR") for t in found}
        found |= {re.sub(r"(?m)^\d\. ", "", t) for t in found}
    if licence in TITLES:
        found |= {f"All rights reserved.\n{t}" for t in found}
        found |= {f"{title}\n{t}" for title in TITLES[licence] for t in found}
    return found


def known_licences(spark: SparkSession) -> DataFrame:
    """``(digest, licence)`` of the full texts beside this module, in their common editions, and of the one-line notices."""
    files = sorted((Path(__file__).parent / "licences").glob("*.txt"))
    texts = [(t, p.stem) for p in files for t in sorted(_editions(p.read_text(), p.stem))]
    return spark.createDataFrame([*texts, *NOTICES.items()], "text string, licence string").select(digest(F.col("text")).alias("digest"), "licence").distinct()


def _spdx(text: Column) -> Column:
    """The licences in the SPDX lines of ``text``, without exceptions and the marks for later versions."""
    terms = F.regexp_replace(F.array_join(F.regexp_extract_all(text, F.lit(_SPDX), F.lit(1)), " "), r"\bWITH\s+\S+|\b(?:AND|OR)\s|[()]", " ")
    names = F.regexp_replace(terms, r"(?:-only|-or-later|\+)(?=\s|$)", "")
    return F.filter(F.split(F.trim(names), r"\s+"), lambda x: x != "")


def scan_licences(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, digest, licence, notices`` for every row of ``docs``.

    ``licence`` is the known licence that the entire text is, else null;
    ``notices`` are the licences that the text names, each once: those of entire
    lines in order, then those of standard headers and of SPDX lines.  Null
    texts have a null digest and no notices.  ``known`` holds a catalogue of
    licences, a table that does not grow with the documents.
    """
    catalogue = known.dropDuplicates(["digest"]).collect()
    lookup = F.create_map(*[F.lit(x) for row in catalogue for x in (row["digest"], row["licence"])])
    lines = F.transform(F.split("text", "\n"), lambda line: lookup[digest(line)])
    plain = docs.select("doc_id", "text", canonical(F.col("text")).alias("plain"))
    headers = F.array(*[F.when(F.contains("plain", canonical(F.lit(words))), F.lit(licence)) for words, licence in HEADERS.items()])
    none = F.array().cast("array<string>")
    named = F.concat(lines, F.when(F.contains("plain", F.lit("license")), headers).otherwise(none), F.when(F.contains("text", F.lit("SPDX-")), _spdx(F.col("text"))).otherwise(none))
    notices = F.coalesce(F.array_distinct(F.filter(named, lambda x: x.isNotNull())), none)
    rows = plain.select("doc_id", F.sha2("plain", 256).alias("digest"), notices.alias("notices"))
    return rows.join(F.broadcast(known.dropDuplicates(["digest"])), "digest", "left").select("doc_id", "digest", "licence", "notices")


def licences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents."""
    return scan_licences(documents(spark, folder), known_licences(spark))
