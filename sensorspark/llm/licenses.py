"""License notices in text, by an exact set-similarity join with templates.

A text is read as overlapping blocks of words.  A block matches a template
when it holds enough of the template's distinct words.  Words are ordered by
how often they occur in the whole corpus, rarest first: a block that matches
must hold one of the template's first few words, so only those are looked
up, and the length and position filters drop most of what they find before
the sets are compared.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.sources.tables import table_path

#: What stands between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that count wherever their words stand next to each other.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Usual wording of notices; a block may word them a little differently.
NOTICES = {
    "licensed under the apache license version 2.0": "apache-2.0",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the gnu general public license version 3": "gpl-3.0",
    "licensed under the gnu lesser general public license": "lgpl",
    "licensed under cc by nc 4.0": "cc-by-nc-4.0",
    "licensed under cc by sa 4.0": "cc-by-sa-4.0",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "subject to the terms of the mozilla public license": "mpl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
#: Words from one block to the next; a block holds twice as many, so that
#: every run of up to this many words lies in one block.
STRIDE = 24


def _lowered(word: Column) -> Column:
    return F.translate(word, UPPER, LOWER)


def _inline(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """A small table of literals that the plan holds itself."""
    structs = [F.struct(*[F.lit(v).alias(k) if not isinstance(v, list)
                          else F.array(*map(F.lit, v)).alias(k) for k, v in row.items()])
               for row in rows]
    return spark.range(1).select(F.inline(F.array(*structs)))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES,
                  notices: dict[str, str] = NOTICES, threshold: float = 0.9) -> DataFrame:
    """License labels of each document's whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (places where a phrase's words
    stand consecutively), ``first_word`` and ``last_word`` (smallest and
    largest start of such a place), ``base_labels`` (of the phrases), ``labels``
    (of phrases and notices) and ``score``: the largest share of a template's
    distinct words found in one block, 0 if no template reached ``threshold``.

    Null and empty texts have no words and no labels.  Rows that repeat a
    ``doc_id`` are summed up in one row.  Other columns are ignored; no rows
    give no rows.  Templates hold at most ``STRIDE`` words.
    """
    spark = docs.sparkSession
    templates = [(text.replace(".", " ").split(), label, exact)
                 for source, exact in ((phrases, True), (notices, False))
                 for text, label in source.items()]
    if any(len(words) > STRIDE for words, _, _ in templates):
        raise ValueError(f"a template holds more than {STRIDE} words")
    known = sorted({w for words, _, _ in templates for w in words})

    words = docs.select("doc_id", F.array_remove(F.split(
        F.coalesce(F.col("text").cast("string"), F.lit("")), BETWEEN), "").alias("words"))
    # An empty word before the others stands for the text itself, also if it holds none.
    placed = words.select("doc_id", "words", F.posexplode(F.concat(F.array(F.lit("")), "words")).alias("at", "word"))
    placed = placed.withColumn("at", F.col("at") - 1)
    found = (placed.where(F.lower("word").isin(known)).groupBy(_lowered(F.col("word")).alias("word"))
             .count().collect())  # at most one row per word of the templates
    often = {r["word"]: r["count"] for r in found}
    order = sorted(known, key=lambda w: (often.get(w, 0), w))

    index = []
    for words_, label, exact in templates:
        distinct = sorted(set(words_), key=order.index)
        needed = len(distinct) if exact else ceil(threshold * len(distinct))
        index += [{"token": token, "label": label, "exact": exact, "needed": needed,
                   "template": distinct, "phrase": words_,
                   "offset": words_.index(token) if exact else -1}
                  for token in distinct[:len(distinct) - needed + 1]]
    text_itself = F.col("at") < 0
    probes = sorted({row["token"] for row in index})
    block = F.floor(F.col("at") / STRIDE).cast("int")
    begin = F.greatest(block - 1, F.lit(0)) * STRIDE
    # One row for each text, and one for each word that may begin a match, with the words around it.
    rows = (placed.where(text_itself | F.lower("word").isin(probes))
            .select("doc_id", "at", _lowered(F.col("word")).alias("token"), begin.alias("begin"),
                    F.slice("words", begin + 1, 3 * STRIDE).alias("near"),
                    F.when(text_itself, F.size("words")).alias("n_words"))
            .join(F.broadcast(_inline(spark, index)), "token", "left"))
    start = F.col("at") - F.col("offset")
    blocks = F.when(F.col("label").isNull(), F.array(F.lit(0))).when(
        F.col("exact"), F.array(F.floor(start / STRIDE).cast("int"))).otherwise(
        F.when(block > 0, F.array(block - 1, block)).otherwise(F.array(block)))
    rows = rows.withColumn("block", F.explode(blocks))

    def lowered_slice(first: Column, length: Column | int) -> Column:
        return F.transform(F.slice("near", first - F.col("begin") + 1, length), _lowered)

    inside = F.col("label").isNotNull() & (F.col("block") >= 0)
    rows = rows.withColumn("held", F.when(inside, F.array_intersect(  # rarest first, as `order` is
        F.array(*map(F.lit, order)), lowered_slice(F.col("block") * STRIDE, 2 * STRIDE))))
    shared = F.array_intersect("template", "held")
    left_in_block = F.size("held") - F.array_position("held", F.col("token")) + 1
    left_in_template = F.size("template") - F.array_position("template", F.col("token")) + 1
    matches = (inside & (F.size("held") >= F.col("needed"))
               & (F.least(left_in_block, left_in_template) >= F.col("needed"))
               & (F.element_at(shared, 1) == F.col("token")) & (F.size(shared) >= F.col("needed")))
    stands = F.col("exact") & (start >= 0) & (
        lowered_slice(F.greatest(start, F.col("begin")), F.size("phrase")) == F.col("phrase"))
    rows = rows.select(
        "doc_id", "n_words", "label", start.alias("start"),
        F.coalesce(matches & stands, F.lit(False)).alias("base"),
        F.coalesce(matches & (~F.col("exact") | stands), F.lit(False)).alias("hit"),
        (F.size(shared) / F.size("template")).alias("share"))

    def joined(condition: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")

    base = F.col("base")
    return rows.groupBy("doc_id").agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.col("hit")).alias("labels"),
        F.coalesce(F.max(F.when(F.col("hit"), F.col("share"))), F.lit(0.0)).alias("score"))


def license_scan(spark: SparkSession, root: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(spark.read.parquet(table_path(root, "documents")))
