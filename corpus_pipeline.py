"""From raw documents to token files, in five stages.

Each stage takes ``(spark, docs, sf_dir)``: the documents that the stage before
kept, and the folder with the tables they came from.  All but the last return
documents with the columns they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorspark.llm import decontaminate, language, mixing, simhash, tokens
from sensorspark.session import staged
from sensorspark.sources.tables import table_path


#: Languages of the corpus: those of its benchmark and its vocabulary.
LANGUAGES = ["en"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose text is in one of ``LANGUAGES``; fill in the language where it is missing.

    The text decides, not the given language.  Where nothing tells languages
    apart, all documents with a letter stay.
    """
    rest = F.struct([c for c in docs.columns if c != "text"]).alias("_rest")  # its names may clash with the result's
    found = language.identify_languages(docs.select("doc_id", "text", rest), language.fit_languages(docs),
                                        ["_rest", "text"])
    told = F.when(F.col("lang_pred") != language.UNKNOWN, F.col("lang_pred"))
    columns = {c: F.col("_rest")[c] for c in docs.columns} | {"text": F.col("text")}
    columns["lang"] = F.coalesce(columns["lang"], told)
    wanted = F.col("text").rlike(r"\p{L}") & F.coalesce(told.isin(LANGUAGES), F.lit(True))
    return found.where(wanted).select([columns[c].alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows are told apart by a key of their own, as a ``doc_id`` may repeat or be missing.
    """
    keyed = staged(docs.withColumn("_row", F.monotonically_increasing_id()), "keyed-rows")
    groups = simhash.near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    kept = (groups.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
            .groupBy("component_id").agg(first.alias("_row")).select("_row"))
    # A bit for each row, so the texts need not be shuffled to meet the rows that stay.
    place, bit = F.bitmap_bucket_number("_row"), F.bitmap_bit_position("_row")
    bits = staged(kept.groupBy(place.alias("_place")).agg(F.bitmap_construct_agg(bit).alias("_bits")), "kept-rows")
    octet = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return (keyed.withColumn("_place", place).join(F.broadcast(bits), "_place")
            .where(F.getbit(octet, bit % 8) == 1).select(docs.columns))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item.

    They are told apart by their text, as a ``doc_id`` may repeat or be missing.
    """
    key = F.xxhash64("text")
    leaks = decontaminate.find_leaks(docs.select(key.alias("doc_id"), "text"),
                                     spark.read.parquet(table_path(sf_dir, "benchmark")))
    # Written first, so that Spark knows its size when it picks the join.
    leaks = staged(leaks.select(F.col("doc_id").alias("_text")).distinct(), "leaks")
    return docs.withColumn("_text", key).join(leaks, "_text", "left_anti").select(docs.columns)


def mix_domains(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the domains meet their target weights."""
    rates = mixing.mixing_rates(docs, spark.read.parquet(table_path(sf_dir, "labels")))
    changed = staged(rates.where("copies != 1").select("doc_id", F.col("copies").alias("_copies")), "copies")
    copies = F.coalesce("_copies", F.lit(1)).cast("int")
    return (docs.join(changed, "doc_id", "left").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
            .select(docs.columns))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write packed token files; returns where each document lies in them."""
    return tokens.tokenise(docs)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_domains),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each result is written and read again."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
