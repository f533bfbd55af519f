"""A training corpus from raw documents: filter, deduplicate three ways, and pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables_dir) and works on all
documents the step before it kept; ``run`` writes every step's result once and reads it
back, so a lost executor repeats at most one step.

Ids may be null or repeat. The first step therefore gives each row a unique key, as the last
column, and the deduplicating steps keep, drop and compare rows by it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.llm import exact_dedup, jaccard, packing, quality, substring_dedup
from homelens.llm.queries import GOOD_QUALITY, labelled_for_training, vocabulary_file
from homelens.session import scratch_path


def free_name(docs: DataFrame, name: str) -> str:
    """The name, lengthened until no column has it."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def by_id(key: str) -> Column:
    """Orders rows by id, null ids last and equal ids by row key; no two rows are equal."""
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col(key).alias("key"))


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the threshold, and number the rows that stay."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    sample = labelled_for_training(docs.select("doc_id", "text", "n_chars"), labels)
    score = free_name(docs, "score")
    scored = quality.score_documents(docs, quality.train(sample, length_column="n_chars"), length_column="n_chars", score_column=score)
    key = F.monotonically_increasing_id().alias(free_name(docs, "row_key"))
    return scored.filter(F.col(score) >= GOOD_QUALITY).select(*(F.col(f"`{c}`") for c in docs.columns), key)


def drop_equal_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of equal texts keep one row, that with the smallest id.

    A row without an id stays only if no equal text has one; of rows with equal ids and
    texts one stays.
    """
    key = docs.columns[-1]
    rows = exact_dedup.exact_duplicates(docs.select(by_id(key).alias("place"), "text"), id_column="place")
    return _keep(docs, rows.filter("kept").select(F.col("place.key").alias(key)))


def drop_similar_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of similar texts keep one row, that with the smallest id.

    A row without an id stays only if no text of its group has one; of rows with equal ids
    in a group one stays.
    """
    key = docs.columns[-1]
    groups = jaccard.similar_documents(docs.select(key, "text"), id_column=key).select(key, "component_id")
    first = docs.select("doc_id", key).join(groups, key).groupBy("component_id").agg(F.min(by_id(key)).alias("place"))
    return _keep(docs, first.select(F.col("place.key").alias(key)))


def _keep(docs: DataFrame, keys: DataFrame) -> DataFrame:
    return docs.join(keys, docs.columns[-1], "left_semi").select(*(F.col(f"`{c}`") for c in docs.columns))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove passages of 13 words or more that an earlier row holds, whatever the ids are."""
    places = {name: f"c{i}" for i, name in enumerate(docs.columns)}  # free of the names that the operator adds
    plain = docs.toDF(*places.values())
    cleaned = substring_dedup.remove_repeated_passages(plain, id_column=places[docs.columns[-1]], text_column=places["text"])
    length = F.length(places["text"]).cast("long")
    return cleaned.select(*((length if name == "n_chars" else F.col(place)).alias(name) for name, place in places.items()))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents into training sequences of 2,048 tokens."""
    return packing.pack_documents(docs, vocabulary_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_equal_texts),
    ("similar documents", drop_similar_texts),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir`` and return the packed sequences."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name.replace(' ', '-')}")
        result = stage(spark, docs, tables_dir)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
