"""License scans: exact phrases, and notices found by a set-similarity join.

Phrases are places where given words stand in a row.  Notices are found by the share
of a template's words that stand close together, whatever the line ends between them.
Template words are ordered by how many documents have them, rarest first, so a window
that holds enough of a template must share one of its first few words; the words around
each of these are compared with the template.  All work is done by built-in expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Wording of common licence notices and the label of each.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "licensed under cc by sa 4 0": "cc-by-sa-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd-text",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "all rights reserved no part of this publication may be reproduced": "all-rights-reserved",
    # Whole license texts, without their titles and copyright lines.
    """permission is hereby granted free of charge to any person obtaining a copy of this software and associated
    documentation files the software to deal in the software without restriction including without limitation the
    rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
    persons to whom the software is furnished to do so subject to the following conditions the above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the software the software is
    provided as is without warranty of any kind express or implied including but not limited to the warranties of
    merchantability fitness for a particular purpose and noninfringement in no event shall the authors or copyright
    holders be liable for any claim damages or other liability whether in an action of contract tort or otherwise
    arising from out of or in connection with the software or the use or other dealings in the software""": "mit-full",
    """permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
    granted provided that the above copyright notice and this permission notice appear in all copies the software is
    provided as is and the author disclaims all warranties with regard to this software including all implied
    warranties of merchantability and fitness in no event shall the author be liable for any special direct indirect
    or consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action
    of contract negligence or other tortious action arising out of or in connection with the use or performance of
    this software""": "isc-full",
    """redistribution and use in source and binary forms with or without modification are permitted provided that the
    following conditions are met 1 redistributions of source code must retain the above copyright notice this list of
    conditions and the following disclaimer 2 redistributions in binary form must reproduce the above copyright notice
    this list of conditions and the following disclaimer in the documentation and or other materials provided with the
    distribution this software is provided by the copyright holders and contributors as is and any express or implied
    warranties including but not limited to the implied warranties of merchantability and fitness for a particular
    purpose are disclaimed in no event shall the copyright holder or contributors be liable for any direct indirect
    incidental special exemplary or consequential damages including but not limited to procurement of substitute goods
    or services loss of use data or profits or business interruption however caused and on any theory of liability
    whether in contract strict liability or tort including negligence or otherwise arising in any way out of the use
    of this software even if advised of the possibility of such damage""": "bsd-2-clause-full",
}
MIN_CONTAINMENT = 0.9
WINDOW = 1.5  # words in which a notice may stand, as a multiple of its own
# All ASCII characters but letters and digits separate words.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]++"


def spaced(text: Column) -> Column:
    """The words of a text in lower case, each with a space on both sides.

    Phrases written alike are then found as plain text, and neighbours share no character.
    The kelvin sign would become the letter k and is kept apart.
    """
    words = F.trim(F.regexp_replace(F.lower(F.replace(text, F.lit("\u212a"), F.lit("\ufffd"))), GAP, "  "))
    return F.when(words == "", "").otherwise(F.concat(F.lit(" "), words, F.lit(" ")))


def n_words(words: Column) -> Column:
    """The number of words in a ``spaced`` text."""
    spaces = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(" "), F.lit("")))
    return (spaces / 2).cast("long")


def phrase_places(words: Column, phrases: dict[str, str]) -> Column:
    """Per phrase in a ``spaced`` text a struct of label, number of places, and the first and last
    word number; null where a text lacks the phrase.  No phrase may begin with its own end."""
    def places(phrase: str, label: str) -> Column:
        plain = f" {'  '.join(phrase.split())} "
        left = F.octet_length(words) - F.octet_length(F.replace(words, F.lit(plain), F.lit("")))
        last = n_words(words) - n_words(F.substring_index(words, plain, -1)) - len(phrase.split())
        return F.when(F.contains(words, F.lit(plain)), F.struct(
            F.lit(label).alias("label"), (left / len(plain)).cast("long").alias("n"),
            n_words(F.substring_index(words, plain, 1)).alias("first"), last.alias("last")))

    return F.filter(F.array(*(places(p, x) for p, x in phrases.items())), lambda x: x.isNotNull())


def words_of(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z0-9]+"), F.lit(0))


def similar_notices(docs: DataFrame, notices: dict[str, str] = NOTICES,
                    min_containment: float = MIN_CONTAINMENT) -> DataFrame:
    """(doc_id, notice_labels, containment): every label for which words of the text
    in a row, half as many again as the notice has, hold at least that share of its distinct words."""
    vocabulary = sorted({w for n in notices for w in n.split()})
    known = F.array(*map(F.lit, vocabulary))
    frequency = {w: 0 for w in vocabulary} | {r["word"]: r["n"] for r in (
        docs.select(F.explode(F.array_intersect(words_of(F.col("text")), known)).alias("word"))
        .groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect())}  # no longer than the vocabulary
    order = {w: i for i, w in enumerate(sorted(vocabulary, key=lambda w: (frequency[w], w)))}

    index, first_words = [], set()
    for notice, label in notices.items():
        ranks = sorted(order[w] for w in set(notice.split()))
        need = math.ceil(min_containment * len(ranks))
        window = math.ceil(WINDOW * len(notice.split()))
        index += [(rank, label, window, need, ranks) for rank in ranks[:len(ranks) - need + 1]]
        first_words |= set(ranks[:len(ranks) - need + 1])
    templates = F.broadcast(docs.sparkSession.createDataFrame(
        index, "rank int, label string, window int, need int, ranks array<int>"))

    seeds = "|".join(w for w in vocabulary if order[w] in first_words)
    pattern = f"(?i)(?<![a-z0-9])(?:{seeds})(?![a-z0-9])"
    rank_of = F.create_map(*(F.lit(x) for pair in order.items() for x in pair))
    held = F.transform(
        F.filter(F.transform(words_of(F.col("text")), lambda w, i: F.struct(i.alias("at"), w.alias("word"))),
                 lambda h: h["word"].isin(vocabulary)),
        lambda h: F.struct(h["at"].alias("at"), rank_of[h["word"]].alias("rank")))
    reach = max(row[2] for row in index)

    def surroundings(held: Column) -> Column:
        """Each seed with the template words on both sides that a window with it can hold."""
        return F.filter(F.transform(held, lambda h, i: F.when(h["rank"].isin(first_words), F.struct(
            h["at"].alias("at"), h["rank"].alias("rank"),
            F.slice(held, F.greatest(i - reach + 2, F.lit(1)), 2 * reach).alias("near")))), lambda x: x.isNotNull())

    # As the item of an array, the list of words is made once and not again for each seed.
    seeds_of = F.transform(F.array(held), surroundings)[0]
    pairs = (docs.filter(F.col("text").rlike(pattern)).select("doc_id", F.explode(seeds_of).alias("seed"))
             .select("doc_id", "seed.*").join(templates, "rank"))

    def shared_from(start: Column) -> Column:
        """How many distinct words of the template the window from a place on holds."""
        inside = F.filter("near", lambda x: (x["at"] >= start) & (x["at"] < start + F.col("window")))
        return F.size(F.array_intersect(F.col("ranks"), F.transform(inside, lambda x: x["rank"])))

    starts = F.filter("near", lambda x: (x["at"] <= F.col("at")) & (x["at"] > F.col("at") - F.col("window")))
    enough = F.size(F.array_intersect("ranks", "near.rank")) >= F.col("need")
    shared = F.when(enough, F.array_max(F.transform(starts, lambda x: shared_from(x["at"]))))
    return (pairs.select("doc_id", "label", "need", F.size("ranks").alias("size"), shared.alias("shared"))
            .filter("shared >= need").groupBy("doc_id").agg(
                F.collect_set("label").alias("notice_labels"), F.max(F.col("shared") / F.col("size")).alias("containment")))


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and notices of every text (doc_id, text).

    Columns: doc_id, n_words, n_base (places of phrases), first_word, last_word (null
    without a place), base_labels, labels (with those of notices) and score, 1 for an
    exact phrase, else the containment of the best notice.  A null text is empty.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    words = F.col("words")
    found = docs.select("doc_id", spaced(F.col("text")).alias("words")).select(
        "doc_id", n_words(words).alias("n_words"), phrase_places(words, PHRASES).alias("places"))
    notices = similar_notices(docs).withColumnRenamed("doc_id", "_doc_id")
    labels = F.array_sort(F.array_distinct("places.label"))
    every = F.array_sort(F.array_union(labels, F.coalesce("notice_labels", F.array().cast("array<string>"))))
    return (found.join(notices, F.col("doc_id").eqNullSafe(F.col("_doc_id")), "left").select(
        "doc_id", "n_words", F.aggregate("places.n", F.lit(0).cast("long"), lambda a, n: a + n).alias("n_base"),
        F.array_min("places.first").alias("first_word"), F.array_max("places.last").alias("last_word"),
        F.array_join(labels, ",").alias("base_labels"), F.array_join(every, ",").alias("labels"),
        F.when(F.size("places") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score")))


def license_scan(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(documents(spark, corpus_dir))
