"""Find known licence texts in documents by the digest of their canonical form.

The canonical form ignores case, punctuation, white space, copyright lines and
equivalent spellings. Looked up as entire texts are the document as a whole,
each of its lines, and runs of words as long as a known text that begins there,
however they are wrapped. A short notice must fill whole lines; one that is merely
quoted inside a line is no match. Only DataFrame functions are used.
"""

from __future__ import annotations

import json
import re
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagwave.llm.tables import literal_table

# Usual one-line notices, by SPDX identifier. The full texts are in the folder license_texts.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("BSD-3-Clause", "Released under the BSD 3-Clause License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
]

# Spellings that count as equal: British or long form, and the form kept.
SPELLINGS = [("licence", "license"), ("organisation", "organization"), ("authorised", "authorized"),
             ("favour", "favor"), ("acknowledgement", "acknowledgment"), ("sub license", "sublicense"),
             ("non commercial", "noncommercial"), ("copyright holder", "copyright owner")]

PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~\t\r\v\f –—‘’“”"
# A line of a licence text may begin with these words too, depending on how it is wrapped.
COPYRIGHT_LINE = (r"^\s*(copyright\b(?!\W*$|[-,.]|\s+(holder|owner|notice|interest|law|licen[cs]e|statement|permission|treaty|doctrine|"
                  r"(and|on|are|if|the (software|library))\b))|\(c\)(?!\s*$|\s+(you|under)\b)|©|all rights reserved)")
# The terms of a full text, without title, preamble and advice on how to apply them.
TERMS = re.compile(r"^\W*(?:\d\. )?((?:TERMS AND CONDITIONS|Definitions|Statement of Purpose|This version of the GNU Lesser|Permission is hereby|"
                   r"Redistribution and use).*?)(?=END OF TERMS AND CONDITIONS|^Exhibit A - |\Z)", re.S | re.M)
NOTICE_WORDS, FIRST_WORDS = 40, 8


def _respelled(text: Column, spellings: list[tuple[str, str]] = SPELLINGS) -> Column:
    for spelling, kept in spellings:
        text = F.replace(text, F.lit(spelling), F.lit(kept))
    return text


def canonical_lines(text: Column) -> Column:
    """The canonical form of each line that has words and states no copyright."""
    lines = F.filter(F.split(F.lower(text), "\n"), lambda line: ~line.rlike(COPYRIGHT_LINE))

    def canonical(line: Column) -> Column:
        return _respelled(F.trim(F.regexp_replace(F.translate(line, PUNCTUATION, " " * len(PUNCTUATION)), " {2,}", " ")))
    return F.filter(F.transform(lines, canonical), lambda line: line != "")


def _joined(lines: Column) -> Column:
    """Canonical lines as one text; spellings of two words may be split between lines."""
    return _respelled(F.array_join(lines, " "), [pair for pair in SPELLINGS if " " in pair[0]])


def canonical_text(text: Column) -> Column:
    """The canonical form of a text as a whole."""
    return _joined(canonical_lines(text))


def full_texts() -> list[tuple[str, str]]:
    """The standard licence texts by SPDX identifier: each as a whole, its terms alone, and these with bullets for numbers."""
    rows = []
    for file in sorted(resources.files("tagwave.llm").joinpath("license_texts").iterdir(), key=lambda f: f.name):
        text = file.read_text("utf-8")
        terms = TERMS.search(text)[1]
        rows += [(file.name.removesuffix(".txt"), t) for t in (text, terms, re.sub(r"(?m)^\s*\d+\. ", "", terms))]
    return rows


def known_texts(spark: SparkSession) -> DataFrame:
    """The usual notices and the standard licence texts: license and text."""
    return literal_table(spark, NOTICES + full_texts(), "license string, text string")


def _runs(lines: Column, text: Column, forms: DataFrame) -> Column:
    """The parts of a text that may be known: notices on whole lines, and runs as long as a known text whose first words they share."""
    words = F.split("form", " ")
    rows = forms.select(F.array_join(F.slice(words, 1, FIRST_WORDS), " ").alias("first"), F.size(words).alias("n"),
                        F.when(F.size(words) < NOTICE_WORDS, F.col("form")).alias("notice")).distinct().collect()
    notices = F.from_json(F.lit(json.dumps([r["notice"] for r in rows if r["notice"]])), "array<string>")
    starts = F.from_json(F.lit(json.dumps([{"first": r["first"], "n": r["n"]} for r in rows if not r["notice"]])),
                         "array<struct<first:string,n:int>>")
    wrapped = F.concat(F.lit("\n"), F.array_join(lines, "\n"), F.lit("\n"))
    on_lines = F.filter(notices, lambda notice: F.contains(text, notice) & F.rlike(
        wrapped, F.concat(F.lit("\n"), F.replace(notice, F.lit(" "), F.lit("[ \n]")), F.lit("\n"))))

    def runs(words: Column, start: Column) -> Column:
        at = F.filter(F.sequence(F.lit(1), F.size(words)), lambda i: (
            (F.element_at(words, i) == F.substring_index(start["first"], " ", 1)) & (i + start["n"] <= F.size(words) + 1)
            & (F.array_join(F.slice(words, i, F.lit(FIRST_WORDS)), " ") == start["first"])))
        return F.transform(at, lambda i: F.array_join(F.slice(words, i, start["n"]), " "))

    found = F.filter(starts, lambda start: F.contains(text, start["first"]))
    # The array of one element splits the text once for each known text, not for each word.
    long = F.transform(found, lambda start: F.flatten(F.transform(F.array(F.split(text, " ")), lambda words: runs(words, start))))
    return F.concat(on_lines, F.flatten(long))


def scan_licenses(docs: DataFrame, known: DataFrame) -> DataFrame:
    """One row per doc_id: the licences found, and whether the document is nothing but a licence.

    ``known`` has license and text; rows with a null or without words are
    ignored. ``licenses`` is sorted and empty where nothing was found, also for
    null and empty texts. Rows with equal doc_id are taken together, those with a null one as well. The first
    words of all known texts are held in memory.
    """
    forms = known.select("license", canonical_text(F.col("text")).alias("form")).where("form != ''").dropna()
    digests = forms.select("license", F.sha2("form", 256).alias("digest")).distinct()
    lines = docs.select("doc_id", canonical_lines(F.col("text")).alias("lines")).withColumn("joined", _joined(F.col("lines")))
    parts = F.concat("lines", _runs(F.col("lines"), F.col("joined"), forms))
    units = lines.select("doc_id", F.explode(F.concat(
        F.transform(parts, lambda part: F.struct(part.alias("form"), F.lit(False).alias("whole"))),
        F.array(F.struct(F.col("joined").alias("form"), F.lit(True).alias("whole"))))).alias("unit"))
    hits = (units.select("doc_id", "unit.whole", F.sha2("unit.form", 256).alias("digest")).join(digests, "digest")
            .groupBy("doc_id").agg(F.array_sort(F.collect_set("license")).alias("licenses"), F.max("whole").alias("whole")))
    d, h = docs.select("doc_id").distinct().alias("d"), hits.alias("h")
    return (d.join(h, F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")), "left")
            .select("d.doc_id", F.coalesce("licenses", F.array().cast("array<string>")).alias("licenses"),
                    F.coalesce("whole", F.lit(False)).alias("only_license")))
