"""Each corpus operator applied to a whole table of a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelens.llm import (
    embedding_dedup,
    exact_dedup,
    jaccard,
    lexical_search,
    line_dedup,
    mixing,
    packing,
    piece_encoding,
    pseudo_likelihood,
    quality,
    sharding,
    substring_dedup,
    whitening,
)

SHARDS = 40
GOOD_QUALITY = 0.7


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def cleaned_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that an earlier line of the corpus nearly equals."""
    documents = _table(spark, tables_dir, "documents")
    return line_dedup.remove_repeated_lines(documents).select("doc_id", "n_lines", "n_removed", "text")


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as vocabulary pieces, with the text decoded from them again."""
    path = vocabulary_file("piece_bpe_32k.model")
    encoded = piece_encoding.encode_documents(_table(spark, tables_dir, "documents"), path)
    return piece_encoding.decode_documents(encoded, path).withColumn("n_tokens", F.size("token_ids"))


def pseudo_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's score under a two-sided word model trained on all of them."""
    return pseudo_likelihood.score_documents(_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in one of 40 shards of near-equal size."""
    placed = sharding.assign_shards(_table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), F.col("shard").cast("int").alias("shard"),
        "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def cleaned_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's word counts and digest after repeated 13-word passages are removed."""
    cleaned = substring_dedup.remove_repeated_passages(_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_words", "n_removed", "kept_sha256")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every piece of every document in training sequences of 2,048 tokens."""
    return packing.pack_documents(_table(spark, tables_dir, "documents"), vocabulary_file("word_bpe_49k.json")).drop("token_ids")


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector with its near-duplicates of the same label."""
    return embedding_dedup.embedding_duplicates(_table(spark, tables_dir, "embeddings"))


def equal_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the newest one of equal text."""
    return exact_dedup.exact_duplicates(_table(spark, tables_dir, "documents"), keep_largest=True)


def similar_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the group of similar ones that it belongs to."""
    return jaccard.similar_documents(_table(spark, tables_dir, "documents"))


def labelled_for_training(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of documents with quality labels, none of them held out for testing."""
    return quality.training_sample(documents, labels.select("doc_id", "quality").filter(~held_out(F.col("doc_id"))))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, told by the checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learned from three quarters of the labels."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text", "n_chars")
    model = quality.train(labelled_for_training(documents, _table(spark, tables_dir, "labels")), length_column="n_chars")
    return quality.score_documents(documents, model, length_column="n_chars").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= GOOD_QUALITY).cast("int").alias("predicted")
    )


def best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return lexical_search.search_documents(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's eight leading principal components, scaled to variance one, a row each.

    ``deviation`` is null where it does not fit 64 bits, which takes billions of rows.
    """
    whitened = whitening.whiten(_table(spark, tables_dir, "embeddings"))
    return whitened.select(
        "vec_id",
        "n",
        F.col("deviation").try_cast("bigint").alias("deviation"),
        "identity_error",
        "explained",
        F.posexplode("whitened").alias("place", "whitened"),
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "whitened",
        F.col("explained")[F.col("place")].alias("explained"),
        "identity_error",
    )


def mixed_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the words that a mix of all sources takes from it."""
    return mixing.mix_documents(_table(spark, tables_dir, "documents")).drop("copies")
