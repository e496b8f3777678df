"""Finding documents under a known licence by looking up digests of canonical text.

A text is made canonical by lower-casing it, leaving out copyright notices and punctuation, and writing equivalent spellings
alike. Where its lines break makes no difference to an entire text. The whole document and each of its lines are then looked up among the digests of known licences and notices. Only entire
texts count: a sentence that merely mentions a licence does not match.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that mean the same in a licence, British or older ones first.
EQUIVALENTS = [
    ("licence", "license"),
    ("sub-license", "sublicense"),
    ("non-commercial", "noncommercial"),
    ("organisation", "organization"),
    ("authorised", "authorized"),
    ("favour", "favor"),
    ("fulfilment", "fulfillment"),
    ("merchantibility", "merchantability"),
    ("https://", "http://"),
]

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

_BSD_2 = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
in the documentation and/or other materials provided with the distribution.
"""

_BSD_3 = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived
from this software without specific prior written permission.
"""

_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT
NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE
COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION)
HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""

# (SPDX identifier, entire text of the licence or of a notice that names it)
KNOWN_LICENCES = [
    ("MIT", _MIT),
    ("MIT", "MIT License\n" + _MIT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "SPDX-License-Identifier: MIT"),
    ("ISC", _ISC),
    ("ISC", "ISC License\n" + _ISC),
    ("ISC", "SPDX-License-Identifier: ISC"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Released under the Apache License, Version 2.0."),
    ("Apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "SPDX-License-Identifier: GPL-3.0-only"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("BSD-2-Clause", _BSD_2 + _BSD_END),
    ("BSD-2-Clause", "BSD 2-Clause License\n" + _BSD_2 + _BSD_END),
    ("BSD-3-Clause", _BSD_2 + _BSD_3 + _BSD_END),
    ("BSD-3-Clause", "BSD 3-Clause License\n" + _BSD_2 + _BSD_3 + _BSD_END),
]
# Longer licences, in files named after their identifiers.
_FILES = sorted((f for f in files(__package__).joinpath("licence_texts").iterdir() if f.name.endswith(".txt")), key=lambda f: f.name)
KNOWN_LICENCES += [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in _FILES]
# The Apache licence often comes without its appendix.
KNOWN_LICENCES += [(name, text.split("APPENDIX:")[0]) for name, text in KNOWN_LICENCES if "APPENDIX:" in text]


# How entire licences go on after the copyright notice.
OPENINGS = ["permission is hereby granted", "permission to use copy", "redistribution and use in", "everyone is permitted to copy"]


def _notice_start(known: list[tuple[str, str]]) -> str:
    """Pattern of a copyright mark, unless it goes on as in the wording of a known licence ("copyright holders be")."""
    texts = [re.sub(r"[^a-z0-9]+", " ", text.lower()) for _, text in known]
    wording = {m for text in texts for m in re.findall(r"(?=\b((?:copyright|c) [a-z]+ [a-z]+)\b)", text)}
    return rf"(?=copyright\b|c\b|©)(?!(?:{'|'.join(sorted(wording)).replace(' ', '[ \n]')})\b)"


_START, _OPENING = _notice_start(KNOWN_LICENCES), rf"(?=\b(?:{'|'.join(OPENINGS).replace(' ', '[ \n]')})\b)"
# Paragraphs are parted by ¶. A notice that starts a line ends with it or where the licence opens. One within a line was joined to the licence
# by wrapping and may go on in the next lines of the paragraph. Either may name any number of holders.
LINE_NOTICE = rf"(?m)^{_START}(?:[^\n¶]*?{_OPENING}|[^\n¶]*)"
JOINED_NOTICE = rf"(?<=[^\n¶] ){_START}[^¶]*?{_OPENING}"
# A line that ends with a comma goes on in the next one, as long lists of holders do.
CONTINUED = r",[ \t\r]*\n(?=[ \t]*[^\s])"


def canonical_lines(text: Column) -> Column:
    """The text's lines that have a letter or digit, without copyright notices, in canonical form."""
    text = F.regexp_replace(F.lower(text), CONTINUED, ", ")
    for other, usual in EQUIVALENTS:
        text = F.replace(text, F.lit(other), F.lit(usual))
    text = F.regexp_replace(F.regexp_replace(text, r"[^\p{L}\p{N}\n©]+", " "), " ?\n ?", "\n")
    text = F.regexp_replace(F.regexp_replace(F.trim(text), r"\ball[ \n]rights[ \n]reserved\b", ""), r"\n *\n\s*", "\n¶\n")
    # Without an opening there is nothing to look for behind each mark.
    text = F.when(text.rlike(_OPENING), F.regexp_replace(text, JOINED_NOTICE, "")).otherwise(text)
    text = F.translate(F.regexp_replace(F.trim(text), LINE_NOTICE, ""), "¶", "\n")
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line))
    return F.filter(lines, lambda line: line != "")


def text_digest(lines: Column) -> Column:
    return F.sha2(F.array_join(lines, " "), 256)


def known_digests(spark: SparkSession, known: list[tuple[str, str]]) -> DataFrame:
    """Distinct rows (license, digest) of (identifier, entire text) pairs."""
    rows = spark.createDataFrame(known, "license string, text string")
    return rows.select("license", text_digest(canonical_lines(F.col("text"))).alias("digest")).distinct()


def licensed_documents(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Licences of every document: (doc_id, licenses, n_notices, whole_text).

    ``licenses`` lists the identifiers found, in order, and is empty where none is. ``n_notices`` counts the matching texts, and
    ``whole_text`` tells whether the entire document is a licence. ``known`` has the digests to look up, a list of
    published licences that does not grow with the documents. Only ``doc_id`` (unique) and ``text`` are read. Null, empty and
    blank texts have no licence. An empty table gives no rows.
    """
    lines = docs.where("text is not null").select("doc_id", canonical_lines(F.col("text")).alias("lines"))
    whole = F.struct(text_digest(F.col("lines")).alias("digest"), F.lit(True).alias("whole"))
    parts = F.transform("lines", lambda line: F.struct(F.sha2(line, 256).alias("digest"), F.lit(False).alias("whole")))
    parts = F.when(F.size("lines") > 1, F.concat(F.array(whole), parts)).when(F.size("lines") == 1, F.array(whole))
    found = lines.select("doc_id", F.explode(parts).alias("part")).select("doc_id", "part.*").join(F.broadcast(known), "digest")
    found = found.groupBy("doc_id").agg(
        F.sort_array(F.collect_set("license")).alias("licenses"),
        F.count("*").alias("n_notices"),
        F.max("whole").alias("whole_text"),
    )
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id",
        F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
        F.coalesce("n_notices", F.lit(0)).alias("n_notices"),
        F.coalesce("whole_text", F.lit(False)).alias("whole_text"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences and notices found in the ``documents`` table."""
    return licensed_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), known_digests(spark, KNOWN_LICENCES))
