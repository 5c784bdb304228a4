"""Licence notices and whole licences in documents, by digests of their canonical wording.

Canonical text is lower-case, has one spelling for words with several, no
punctuation, and no copyright lines, which differ between users of the same
licence.  A document's lines, paragraphs and whole text are hashed and joined
to the digests of known notices, so a notice counts only if it is the entire
passage.  A licence of several paragraphs is also found inside a longer text,
where the digests of all its paragraphs follow each other.  The full texts and
the usual file headers of common licences lie in ``license_texts``, named by
licence.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Common licence notices by SPDX name, as authors put them into files.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").'),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC0-1.0", "Released under CC0 1.0 Universal."),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0-only", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MPL-2.0", "This work is licensed under the Mozilla Public License, version 2.0."),
    ("proprietary", "All rights reserved."),
)

#: Spellings that mean the same, as patterns over lower-case text without punctuation.  A line may break at any space.
SPELLINGS = (
    (r"\blicenc(e|es|ed|ing)\b", "licens$1"),
    (r"\bsub\slicens", "sublicens"),
    (r"\bcreative\scommons\sattribution\snoncommercial\b", "cc by nc"),
    (r"\bcreative\scommons\sattribution\b", "cc by"),
    (r"\bgnu\sgpl\b", "gnu general public license"),
    (r"\b(v|ver)\s?(?=[0-9])", "version "),
    (r"\bhttps\b", "http"),
    # Titles, numbers of clauses and names of holders differ between copies of the same short licence.
    (r"(?m)^(the )?(mit|isc|((new|modified|revised|simplified) )?bsd( [23] clause)?( new or revised| simplified)?) license( mit| isc)?$", ""),
    (r"(?m)^boost software license version 1 0( august 17th 2003)?$", ""),
    (r"(?m)^[0-9] (?=redistributions\s(of|in)\s|neither\sthe\sname)", ""),
    (r"(?s)\bneither\sthe\snames?\sof\s.{1,200}?\scontributors\smay\b", "neither name may"),
    (r"(?s)\bthis\ssoftware\sis\sprovided\sby\s.{1,200}?\sas\sis\b", "this software is provided as is"),
    (r"(?s)\bin\sno\sevent\sshall\s.{1,200}?\sbe\sliable\b", "in no event shall anyone be liable"),
    # Before a grant, these words belong to the copyright line.
    (r"\ball\srights\sreserved\s+(?=redistribution\sand\suse\s|permission\s(is|to)\s)", ""),
    # The foundation has moved, and the advice after the terms is often left out.
    (r"\b(51\sfranklin|59\stemple|675\smass)\s[\p{L}\p{N}\s]{1,80}?\busa\b", ""),
    (r"(?s)\bend of terms and conditions\s+(appendix )?how to apply .*?"
     r"(limitations\sunder\sthe\slicense|why\snot\slgpl\shtml|instead\sof\sthis\slicense|that\ss\sall\sthere\sis\sto\sit)\b",
     "end of terms and conditions"),
)
#: Words that occur in every text for which the spellings matter.
NAMES_LICENSE = "licen|creative commons|gnu|redistribution and use|permission to use"
#: A line that only names a copyright holder, not one of a sentence on copyright or of a list's item (c).
COPYRIGHT_LINES = (
    r"(?m)^[^\p{L}\p{N}\n(©]*(copyright\b(?!\W+(and|are|also|disclaimer|doctrines|holders?|if|interests?|laws?|license|line|notices?|on|or"
    r"|owners?|ownership|patent|permission|resulting|statement|the|those|treaty)\b)|\(c\)(?!\W+(representations|the|under|you)\b)|©).*$")


def known_notices() -> tuple[tuple[str, str], ...]:
    """The short notices, and the texts and file headers in ``license_texts``."""
    files = sorted((resources.files(__package__) / "license_texts").iterdir(), key=lambda file: file.name)
    return NOTICES + tuple(
        (file.name.removesuffix(".txt").removesuffix(".header"), file.read_text("utf-8")) for file in files if file.name.endswith(".txt"))


def with_passages(texts: DataFrame) -> DataFrame:
    """Replace ``text`` by ``passages``: its canonical lines, paragraphs of several lines, and last the whole.

    ``paragraphs`` holds all paragraphs in order, if there are several and the text may
    name a licence.  Each step is a projection of its own, so that none is
    computed twice.
    """
    keys = [column for column in texts.columns if column != "text"]
    worded = F.regexp_replace(F.regexp_replace(F.lower("text"), COPYRIGHT_LINES, ""), r"[^\p{L}\p{N}\n]+", " ")
    plain = texts.select(*keys, worded.alias("text"))
    # Only texts that may name a licence need the slower rules and the paragraphs.
    plain = plain.select(*keys, "text", F.col("text").rlike(NAMES_LICENSE).alias("named"))
    spelled = F.trim(F.regexp_replace("text", " ?\n ?", "\n"))
    for pattern, replacement in SPELLINGS:
        spelled = F.regexp_replace(spelled, pattern, replacement)
    plain = plain.select(*keys, "named", F.when(F.col("named"), spelled).otherwise(F.col("text")).alias("text"))
    lines = plain.select(*keys, "named", F.transform(F.split("text", "\n"), lambda line: F.trim(line)).alias("lines"))
    blocks = lines.select(*keys, "named", "lines", F.filter(F.transform(
        F.split(F.array_join("lines", "\n"), "\n\n+"), lambda block: F.trim(block, F.lit("\n"))), lambda block: block != "").alias("blocks"))
    none = F.array().cast("array<string>")
    several = F.size("blocks") > 1
    longer = F.filter("blocks", lambda block: block.contains("\n"))
    whole = F.when(several, F.array(F.array_join("blocks", "\n"))).otherwise(none)

    def merged(passages: Column) -> Column:
        return F.transform(passages, lambda passage: F.regexp_replace(passage, r"\s+", " "))

    return blocks.select(
        *keys, F.concat(F.filter("lines", lambda line: line != ""), merged(F.concat(longer, whole))).alias("passages"),
        merged(F.when(F.col("named") & several, F.col("blocks")).otherwise(none)).alias("paragraphs"))


def passage_digests(texts: DataFrame) -> DataFrame:
    """A row for each passage: its ``digest``, and ``place`` if it is one of the text's paragraphs in order.

    ``alone`` marks the whole text, and ``n`` is the number of its paragraphs.
    """
    keys = [column for column in texts.columns if column != "text"]
    passages = with_passages(texts)
    last = F.size("passages") - 1
    alone = F.transform("passages", lambda passage, at: F.struct(passage.alias("passage"), (at == last).alias("alone"), F.lit(-1).alias("place")))
    ordered = F.transform("paragraphs", lambda passage, at: F.struct(passage.alias("passage"), F.lit(False).alias("alone"), at.alias("place")))
    # An outer explode: Spark would otherwise filter on the array first, and so compute it twice.
    rows = passages.select(*keys, F.size("paragraphs").alias("n"), F.explode_outer(F.concat(alone, ordered)).alias("row"))
    # Never NULL: a join's test for NULL would be moved below the projections, and repeat all of their work.
    return rows.select(*keys, "n", "row.alone", "row.place", F.coalesce(F.sha2("row.passage", 256), F.lit("")).alias("digest"))


def known_digests(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """The digest of each notice as a whole, and those of its paragraphs with their ``place``, computed like those of documents."""
    rows = F.array(*[F.struct(F.lit(number).alias("notice"), F.lit(name).alias("license"), F.lit(text).alias("text"))
                     for number, (name, text) in enumerate(notices)])
    digests = passage_digests(spark.range(1).select(F.inline(rows)))
    return digests.filter(F.col("alone") | (F.col("place") >= 0)).select(
        "digest", "license", "notice", F.col("place").alias("nth"), F.when(F.col("alone"), 1).otherwise(F.col("n")).alias("needed"))


def find_licenses(docs: DataFrame, notices: tuple[tuple[str, str], ...] | None = None) -> DataFrame:
    """One row for each document and licence: how many of its passages are that licence's notice.

    ``whole_text`` tells whether the document is nothing but the notice.
    ``notices`` are names and texts, by default all of ``known_notices``.
    Documents without a known notice, empty and NULL texts have no row; rows
    that share a ``doc_id`` are counted together.
    """
    digests = passage_digests(docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row_id")))
    # The digests are those of the given notices, a list of bounded length.
    known = F.broadcast(known_digests(docs.sparkSession, known_notices() if notices is None else notices))
    alike = digests.join(known, "digest").filter((F.col("place") < 0) == (F.col("nth") < 0))
    # Paragraphs that belong together are equally far from their places in the notice.
    found = alike.groupBy("doc_id", "row_id", "license", "notice", (F.col("place") - F.col("nth")).alias("shift"), (F.col("place") < 0).alias("single")).agg(
        F.count("*").alias("times"), F.max("needed").alias("needed"), F.max("n").alias("n"), F.bool_or("alone").alias("alone"))
    # A text that is nothing but the notice has been counted as a whole.
    complete = F.col("single") | ((F.col("times") == F.col("needed")) & (F.col("n") > F.col("needed")))
    return found.filter(complete).groupBy("doc_id", "license").agg(
        F.sum(F.when(F.col("single"), F.col("times")).otherwise(1)).alias("n_passages"), F.bool_or("alone").alias("whole_text"))
