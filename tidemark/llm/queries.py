"""Predefined corpus jobs. Each takes a SparkSession and a table directory, and processes its full input table."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm import (
    decontamination,
    extraction,
    language,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    sharding,
    token_files,
    toxicity,
)
from tidemark.session import materialize, new_scratch_path
from tidemark.sources.tables import read_table

# Sources are sorted by name and assigned the weights 5, 2, 1 round-robin. The mix is the same size as the corpus.
SOURCE_MIX_CONFIG = mixing.MixConfig(
    mixing.round_robin_weights([5, 2, 1]), share=1.0, max_epochs=3
)
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7


def hash_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the documents to shards of at most 64 MiB of text, then read back each document's shard and size in bytes."""
    sharded_df = sharding.assign_shards(read_table(spark, sf_dir, "documents"))
    written_df = sharding.write_shards(sharded_df, new_scratch_path(spark, "shards"))
    return written_df.select(
        "doc_id",
        "shard",
        F.zeroifnull(F.octet_length("text")).cast("long").alias("n_bytes"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report overlap metrics for each one's best-matching item."""
    docs = read_table(spark, sf_dir, "documents")
    items = decontamination.prepare_benchmark_items(
        read_table(spark, sf_dir, "benchmark")
    )
    leaks_df = decontamination.find_leaks(spread(docs), items)
    best_match = F.max(
        F.struct("question_overlap", "answer_overlap", "score", "item_id")
    ).alias("evidence")
    joined_df = docs.select("doc_id").join(
        leaks_df.groupBy("doc_id").agg(best_match), "doc_id", "left"
    )
    return joined_df.select(
        "doc_id", F.col("evidence").isNotNull().alias("contaminated"), "evidence.*"
    )


def projected_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every twentieth embedding."""
    embeddings_df = read_table(spark, sf_dir, "embeddings")
    return neighbours.find_nearest_neighbours(
        embeddings_df,
        embeddings_df.where("vec_id % 20 = 0"),
        neighbours.SearchConfig(k=20),
    )


def huffman_token_files(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, read them back, and return each document's offset, token count and checksum.

    ``tokenizer_dir`` defaults to the TOKENIZER_DIR environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    docs = spread(read_table(spark, sf_dir, "documents"))
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(docs, path, tokenizer_path, end_id=0)
    decoded_df = token_files.TokenFileReader(spark, path).documents()
    return decoded_df.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def page_articles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each page, removing navigation, ads and other site boilerplate."""
    pages_df = extraction.extract_main_text(spread(read_table(spark, sf_dir, "pages")))
    return pages_df.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the language of every document. A quarter of the documents are held out of training for evaluation."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    is_held_out = _assign_fold(4) == 2
    model = language.fit_language_model(docs.where(~is_held_out))
    predictions_df = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.identify("text").alias("best")
    )
    return predictions_df.select(
        "doc_id", "held_out", F.col("best.language").alias("lang_pred"), "best.score"
    )


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cluster near-duplicate documents (five-word shingles, similarity 0.8). ``class_id`` is the cluster's lowest id."""
    clusters_df = near_duplicates.find_duplicate_classes(
        spread(read_table(spark, sf_dir, "documents"))
    )
    return clusters_df.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability of being good with a weakly supervised model, and flag the ones to keep."""
    docs = spread(read_table(spark, sf_dir, "documents"))
    scored_df = docs.select(
        "doc_id", quality.fit_quality_model(docs).score("text").alias("score")
    )
    return scored_df.withColumn("keep", F.col("score") >= quality.MIN_SCORE)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of a third of the documents are held out for evaluation.

    ``predicted`` uses a fixed global threshold. ``flagged`` uses the per-language ``threshold``.
    """
    docs = spread(read_table(spark, sf_dir, "documents"))
    is_held_out = _assign_fold(3) == 1
    labels_df = read_table(spark, sf_dir, "labels").where(~is_held_out)
    score = toxicity.fit_toxicity_model(docs, labels_df).score("text")
    scored_df = docs.select(
        F.col("doc_id").alias("key"),
        F.col("lang").alias("language"),
        score.alias("score"),
    )
    scored_df = materialize(
        scored_df.join(
            toxicity.deduplicate_labels(labels_df), "key", "left"
        ).withColumnRenamed("key", "doc_id")
    )
    return toxicity.calibrate_thresholds(scored_df, default=TOXICITY_THRESHOLD).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "threshold",
        (F.col("score") >= F.col("threshold")).alias("flagged"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words each document contributes to the mix, including repeats, alongside its source's size and target."""
    docs = read_table(spark, sf_dir, "documents")
    sizes_df = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    sizes_df = materialize(
        sizes_df.withColumn("number", F.monotonically_increasing_id())
    )
    spans_df = mixing.mix_sources(sizes_df, SOURCE_MIX_CONFIG, F.col("size")).spans()
    per_document = spans_df.groupBy(
        "row.number", "row.doc_id", "size", "source_size", "target", "source"
    )
    return per_document.agg(F.sum("n_tokens").alias("taken")).select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def spread(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if ``df`` has at most half that many partitions, else return it unchanged."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() <= parallelism // 2
        else df
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
