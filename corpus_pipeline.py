"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage writes its output as Parquet to the shared scratch directory, and the next stage reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm import decontamination, mixing, near_duplicates, quality, sharding
from tidemark.llm.queries import SOURCE_MIX_CONFIG, spread
from tidemark.session import new_scratch_path, temporary_tables
from tidemark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(spread(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the first in each cluster of exact and near duplicates."""
    return near_duplicates.drop_near_duplicates(spread(docs))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain an item from the benchmark table in ``sf_dir``."""
    benchmark_items = decontamination.prepare_benchmark_items(
        read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(spread(docs), benchmark_items)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source meets its target share of the word count."""
    return mixing.mix_sources(
        docs, SOURCE_MIX_CONFIG, mixing.word_count("text")
    ).documents()


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add a ``shard`` column and partition the rows by it."""
    return sharding.partition_by_shard(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir`` and return the sharded corpus."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_path(spark, "corpus")
    for stage_name, stage in STAGES:
        with temporary_tables():
            output_df = stage(spark, docs, sf_dir)
            output_df.write.parquet(f"{scratch_dir}/{stage_name}")
        docs = spark.read.schema(output_df.schema).parquet(
            f"{scratch_dir}/{stage_name}"
        )
    return docs
