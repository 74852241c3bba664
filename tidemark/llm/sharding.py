"""Size-bounded sharding using extendible hashing.

A bucket contains the rows whose key hashes share the same first ``depth`` bits. Starting from a single bucket, only
those over the byte limit are split on their next bit. As the corpus grows, only the shards that overflow change, and a
key's shard can be looked up in the directory without reading any data.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.joins import lookup_join
from tidemark.session import materialize

MAX_SHARD_BYTES = 64 << 20
HASH_BITS = 62

_SPARE_BITS = 3
_BITS_PER_ROUND = 12


@dataclass(frozen=True)
class BucketDirectory:
    """A directory that maps hashes to buckets.

    ``buckets`` has one row per non-empty bucket: ``depth``, ``prefix``, ``n_bytes``, ``n_rows`` and ``largest_row``.
    The directory is indexed by the first ``index_bits`` bits. This equals the maximum depth, unless a few very large
    rows force their buckets to split far deeper than expected for the corpus size; those buckets then share a slot.
    """

    buckets: DataFrame
    index_bits: int
    greatest_depth: int
    has_overflow: bool

    def slots(self) -> DataFrame:
        """Return each ``slot`` with the bucket it points to. Each unused index bit doubles a bucket's slot count."""
        unused_bits = f"{self.index_bits} - depth"
        slot_range = f"sequence(shiftleft(prefix, {unused_bits}), shiftleft(prefix + 1, {unused_bits}) - 1)"
        shared_slot = f"array(shiftright(prefix, -({unused_bits})))"
        return self.buckets.selectExpr(
            f"explode(if({unused_bits} >= 0, {slot_range}, {shared_slot})) AS slot", "*"
        )


def key_hash(key: Column | str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - HASH_BITS)


def build_directory(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> BucketDirectory:
    """Split buckets until each fits in ``max_bytes`` or has a single hash. Only per-prefix aggregates are shuffled."""
    if max_bytes < 1:
        raise ValueError("A shard must be allowed at least one byte.")
    pending_df = materialize(
        docs.select(key_hash(key).alias("hash"), _size(text).alias("size"))
    )
    total_bytes = pending_df.agg(F.sum("size")).first()[0] or 0
    expected_bits = min(
        (total_bytes // max_bytes).bit_length() + _SPARE_BITS, HASH_BITS
    )
    leaf_dfs, depths = [], range(expected_bits + 1)
    while True:
        split_df = materialize(_split_buckets(pending_df, depths, max_bytes))
        leaf_dfs.append(split_df.where("NOT splits").drop("splits"))
        oversized_df = split_df.where(f"splits AND depth = {depths[-1]}").select(
            "prefix"
        )
        if oversized_df.isEmpty():
            break
        pending_df = materialize(
            lookup_join(
                pending_df.withColumn("prefix", _hash_prefix(depths[-1])),
                oversized_df,
                "prefix",
            )
        )
        depths = range(depths.stop, min(depths.stop + _BITS_PER_ROUND, HASH_BITS + 1))
    buckets_df = reduce(DataFrame.unionByName, leaf_dfs)
    is_overflow = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
    max_depth, has_overflow = buckets_df.agg(
        F.max("depth"), F.bool_or(is_overflow)
    ).first()
    return BucketDirectory(
        buckets_df,
        min(max_depth or 0, expected_bits),
        max_depth or 0,
        bool(has_overflow),
    )


def assign_shards(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add a ``shard`` column containing ``h`` followed by the bucket's prefix bits, such as ``h0110``.

    A row's size is the UTF-8 byte length of its text, or zero if the text is null or empty. Null keys are hashed like
    any other. Rows with the same key, including duplicates, share a shard; if they alone exceed the limit, they are
    split into overflow shards such as ``h0110-3-0``. Only a single oversized row, which gets its own shard, can exceed
    the limit. Empty input produces no shards. Other columns pass through, but an existing ``shard`` is replaced.
    """
    return _add_shard_column(
        docs, build_directory(docs, max_bytes, key, text), max_bytes, key, text
    )


def partition_by_shard(
    docs: DataFrame,
    max_bytes: int = MAX_SHARD_BYTES,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Assign shards as in ``assign_shards``, then repartition so each shard's rows are contiguous in one partition.

    A shard's partition id is its first slot, so it streams to its own file without a sort. Only if shards share a slot
    does this fall back to hash partitioning by shard name and sorting within partitions.
    """
    directory = build_directory(docs, max_bytes, key, text)
    sharded_df = _add_shard_column(docs, directory, max_bytes, key, text)
    index_bits = directory.index_bits
    if directory.has_overflow or directory.greatest_depth > index_bits:
        return sharded_df.repartition("shard").sortWithinPartitions("shard")
    first_slot = F.expr(
        f"int(conv(rpad(replace(shard, 'h', '0'), {index_bits + 1}, '0'), 2, 10))"
    )
    return sharded_df.repartitionById(1 << index_bits, first_slot)


def write_shards(sharded_df: DataFrame, path: str) -> DataFrame:
    """Write each shard as one Parquet file under ``path/shard=<name>/``, and return the written rows."""
    sharded_df.repartition("shard").write.partitionBy("shard").parquet(path)
    return sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(path)


def _add_shard_column(
    docs: DataFrame, directory: BucketDirectory, max_bytes: int, key: str, text: str
) -> DataFrame:
    hashed_df = docs.select(
        F.struct("*").alias("row"),
        key_hash(key).alias("hash"),
        F.col(text).alias("text"),
    )
    joined_df = lookup_join(
        hashed_df.withColumn("slot", _hash_prefix(directory.index_bits)),
        directory.slots(),
        "slot",
    )
    joined_df = joined_df.where(_hash_prefix("depth") == F.col("prefix"))
    sharded_df = joined_df.withColumn(
        "shard", F.expr("concat('h', lpad(bin(prefix), depth, '0'))")
    )
    if directory.has_overflow:
        is_overflow = (F.col("n_bytes") > max_bytes) & (F.col("n_rows") > 1)
        sharded_df = sharded_df.where(~is_overflow).unionByName(
            _assign_overflow_shards(sharded_df.where(is_overflow), max_bytes)
        )
    return sharded_df.select(
        F.col("row").withField("shard", F.col("shard")).alias("row")
    ).select("row.*")


def _size(text: str) -> Column:
    return F.zeroifnull(F.octet_length(text)).cast("long")


def _hash_prefix(depth: int | str) -> Column:
    return F.expr(f"shiftright(hash, {HASH_BITS} - {depth})")


def _split_buckets(df: DataFrame, depths: range, max_bytes: int) -> DataFrame:
    """Return the buckets created at the given depths, with a ``splits`` flag on those that need further splitting."""
    prefix_stats_df = df.groupBy(_hash_prefix(depths[-1])).agg(
        F.sum("size").alias("n_bytes"),
        F.count("*").alias("n_rows"),
        F.max("size").alias("largest_row"),
        F.min("hash").alias("hash"),
        F.max("hash").alias("last_hash"),
    )
    exploded_df = prefix_stats_df.withColumn(
        "depth", F.explode(F.sequence(F.lit(depths[0]), F.lit(depths[-1])))
    )
    buckets_df = exploded_df.groupBy(
        "depth", _hash_prefix("depth").alias("prefix")
    ).agg(
        F.sum("n_bytes").alias("n_bytes"),
        F.sum("n_rows").alias("n_rows"),
        F.max("largest_row").alias("largest_row"),
        (F.min("hash") < F.max("last_hash")).alias("divisible"),
    )
    sibling_window = Window.partitionBy("depth", F.shiftright("prefix", 1))
    parent_can_split = F.col("divisible") | (F.count("*").over(sibling_window) > 1)
    is_created = (F.col("depth") == 0) | (
        parent_can_split & (F.sum("n_bytes").over(sibling_window) > max_bytes)
    )
    needs_split = F.col("divisible") & (F.col("n_bytes") > max_bytes)
    return (
        buckets_df.withColumns({"created": is_created, "splits": needs_split})
        .where("created")
        .drop("created", "divisible")
    )


def _assign_overflow_shards(df: DataFrame, max_bytes: int) -> DataFrame:
    """Split rows with the same hash into size-bounded shards, per input partition so no single task processes them all."""
    row_idx = (
        F.row_number().over(
            Window.partitionBy("hash", "origin").orderBy(F.xxhash64("text"))
        )
        - 1
    )
    overflow_idx = F.expr(f"place div greatest(1, {max_bytes} div largest_row)")
    indexed_df = df.withColumn("origin", F.spark_partition_id()).withColumn(
        "place", row_idx
    )
    return indexed_df.withColumn(
        "shard", F.concat_ws("-", "shard", "origin", overflow_idx)
    ).drop("origin", "place")
