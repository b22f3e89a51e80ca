"""Jobs on whole tables of a data folder: each reads its table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalink.llm import (archives, centroids, lattice, minhash, mixture, mtree, packing, probing, quality, repeats,
                          sharding, spellings, weak_labels)
from catalink.sources.tables import read_table


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Word and character counts of every document, and whether the quality rules keep it."""
    return quality.judged(read_table(spark, root, "documents"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return minhash.near_duplicates(read_table(spark, root, "documents"))


def repeats_removed(spark: SparkSession, root: str) -> DataFrame:
    """Every document's words left after passages of earlier documents are taken out."""
    return repeats.cleared(read_table(spark, root, "documents")).drop("kept_text")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Every page as its archive record tells it, after writing all pages to archives."""
    packages = archives.write_archives(read_table(spark, root, "pages"), archives.archive_folder(spark))
    return archives.read_archives(packages).drop("payload")


def shard_placement(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.placed(read_table(spark, root, "documents").select("doc_id"), "doc_id")


def weakly_supervised_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document by a classifier that learns from weak labels."""
    return weak_labels.scored(read_table(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return packing.packed(read_table(spark, root, "documents"), vocabulary("word_bpe_49k.json")).drop("ids")


def training_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the training mixture takes, and when."""
    return mixture.planned(read_table(spark, root, "documents"))


def language_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability of every document under a subword lattice fitted to the training documents."""
    return lattice.scored(read_table(spark, root, "documents"), vocabulary("piece_bpe_32k.model"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all vectors."""
    vectors = read_table(spark, root, "embeddings")
    return mtree.nearest(vectors, vectors.filter(F.col("vec_id") % 20 == 0))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every vector, and how close it lies to its centroid."""
    return centroids.clustered(read_table(spark, root, "embeddings"))


def close_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Ten close vectors for every hundredth vector, found by hashing."""
    vectors = read_table(spark, root, "embeddings")
    return probing.neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))


def spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Every frequent word of the documents with the word that it is a variant of."""
    return spellings.variants(read_table(spark, root, "documents"))


def vocabulary(name: str) -> str:
    """Path of a tokenizer file in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
