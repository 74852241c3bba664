"""Source mixing to target weights with Sainte-Laguë apportionment, using only DataFrame operations.

The mix consists of fixed-size token blocks. Each block is allocated to the source with the highest quotient
``target / (2 * blocks allocated + 1)``, and consecutive blocks form a shard, so every shard has integer quotas close
to the targets. A source fills its blocks from its documents, concatenated in a seeded order: the seed determines the
contents of each block, and therefore what is selected. An exhausted source starts its next epoch.

Targets are computed on one row per source, and quotas on a few rows per source and shard. Document-level steps are
partitioned into hash slices, so no task has to process an entire source.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.session import materialize, get_parallelism

type Weights = Callable[[Column], Column]

_ORDER_BITS = 31
_SLICES_PER_TASK = 4


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. The mix is ``share`` times the corpus size and uses a document at most ``max_epochs`` times."""

    weights: Weights
    share: float = 1.0
    max_epochs: int = 3
    block_tokens: int = 64
    shard_blocks: int = 1 << 17
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.share < 0
            or min(self.max_epochs, self.block_tokens, self.shard_blocks) < 1
        ):
            raise ValueError(
                "The share must not be negative, and epochs, blocks and shards must be at least 1."
            )


@dataclass(frozen=True)
class MixPlan:
    """The token allocation that a ``MixConfig`` produces for a corpus.

    ``quotas`` holds the number of ``blocks`` per ``source`` and ``shard``, and the index of the ``first_block``.
    ``placed`` holds each input ``row`` as a struct, with its ``size``, its ``start`` offset within its source, and that
    source's ``source_size``, ``target`` and ``drawn`` token counts.
    """

    recipe: MixConfig
    quotas: DataFrame
    placed: DataFrame

    def spans(self) -> DataFrame:
        """Return the exact mix as spans of ``n_tokens`` from ``first_token``, per ``row``, ``epoch`` and ``shard``.

        A row with no selected tokens appears once, with a null shard and 0 tokens.
        """
        block_tokens = self.recipe.block_tokens
        # Bin both sides by ``stretch`` (about one quota long) to turn the range join into an equi-join.
        quotas_df = self.quotas.selectExpr(
            "source AS quota_source",
            "shard",
            f"first_block * {block_tokens} AS quota_start",
            f"(first_block + blocks) * {block_tokens} AS quota_end",
            "stretch",
        ).withColumn(
            "quota_stretch",
            F.expr(
                "explode(sequence(quota_start div stretch, (quota_end - 1) div stretch))"
            ),
        )
        epochs_expr = "if(size > 0 AND start < drawn, sequence(0, (drawn - start - 1) div source_size), array(0))"
        doc_ranges_df = (
            self.placed.withColumn("epoch", F.explode(F.expr(epochs_expr)))
            .withColumn("use_start", F.expr("epoch * source_size + start"))
            .withColumn(
                "use_end", F.expr("greatest(use_start, least(use_start + size, drawn))")
            )
            .withColumn(
                "use_stretch",
                F.expr("explode(sequence(use_start div stretch, use_end div stretch))"),
            )
        )
        overlap_start = "greatest(use_start, quota_start)"
        overlap_end = "least(use_end, quota_end)"
        join_condition = f"source <=> quota_source AND use_stretch = quota_stretch AND {overlap_start} < {overlap_end}"
        joined_df = doc_ranges_df.join(
            quotas_df.drop("stretch"),
            F.expr(f"{join_condition} AND {overlap_start} div stretch = use_stretch"),
            "left",
        )
        return joined_df.where("shard IS NOT NULL OR use_start = use_end").selectExpr(
            "row",
            "source",
            "size",
            "source_size",
            "target",
            "epoch",
            "shard",
            f"{overlap_start} - use_start AS first_token",
            f"{overlap_end} - {overlap_start} AS n_tokens",
        )

    def documents(self) -> DataFrame:
        """Return the mix as whole rows, repeating each once per epoch in which its middle token is selected."""
        num_copies = F.expr(
            "if(size > 0, (drawn - start - size div 2 - 1 + source_size) div source_size, 0)"
        )
        return self.placed.select(
            F.inline(F.array_repeat("row", num_copies.cast("int")))
        )


def word_count(text_col: Column | str) -> Column:
    """Count the words separated by ASCII whitespace. Returns 0 for null."""
    return F.zeroifnull(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "long"
    )


def named_weights(weights: Mapping[str | None, float], others: float = 0.0) -> Weights:
    """Assign weights by source name, defaulting to ``others``. The ``None`` key matches the null source."""
    return lambda source: F.coalesce(
        *(
            F.when(source.eqNullSafe(F.lit(name)), float(weight))
            for name, weight in weights.items()
        ),
        F.lit(others),
    )


def round_robin_weights(weights: Sequence[float]) -> Weights:
    """Assign weights round-robin to the sources in code-point order, with the null source last."""
    return lambda source: F.array(*(F.lit(float(weight)) for weight in weights))[
        (F.row_number().over(Window.orderBy(source.asc_nulls_last())) - 1)
        % len(weights)
    ]


def mix_sources(
    docs_df: DataFrame,
    config: MixConfig,
    token_count: Column,
    source_col: str = "source",
    id_col: str = "doc_id",
) -> MixPlan:
    """Plan the mix of ``docs_df``, where each row has ``token_count`` tokens. The result is independent of partitioning.

    The null source is treated like any other. Rows with a null or zero token count, and sources without a positive
    weight, are never selected. Duplicate rows, and rows with null or duplicate ids, are counted separately. A long row
    can span multiple blocks and shards. Tied quotients go to the source that sorts first. Empty input returns an empty
    mix. All input columns, whatever their names, are preserved in the ``row`` struct.
    """
    num_slices = _SLICES_PER_TASK * get_parallelism(docs_df.sparkSession)
    rows_df = docs_df.select(
        F.struct("*").alias("row"),
        F.col(source_col).alias("source"),
        F.greatest(token_count.cast("long"), F.lit(0)).alias("size"),
        F.shiftrightunsigned(F.xxhash64(F.lit(config.seed), id_col), 1).alias("order"),
    ).withColumn(
        "slice",
        F.shiftright(F.shiftright("order", 63 - _ORDER_BITS) * num_slices, _ORDER_BITS),
    )
    slice_sizes_df = materialize(
        rows_df.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    )
    sources_df = compute_capped_targets(
        slice_sizes_df.groupBy("source").agg(F.sum("slice_size").alias("source_size")),
        config,
    )
    sources_df = materialize(sources_df.withColumn("stretch", _stretch(config)))
    quotas_df = materialize(compute_shard_quotas(sources_df, config))

    allocated_df = quotas_df.groupBy("source").agg(
        (F.sum("blocks") * config.block_tokens).alias("won")
    )
    drawn_tokens = F.least(
        F.zeroifnull("won"), F.col("source_size") * config.max_epochs
    )
    sources_df = _join_on_source(sources_df, allocated_df).withColumn(
        "drawn", drawn_tokens
    )
    slice_offsets_df = slice_sizes_df.withColumn(
        "slice_start", _exclusive_cumsum("slice_size", ["source"], ["slice"])
    )
    joined_df = _join_on_source(
        rows_df, _join_on_source(slice_offsets_df, sources_df), "slice"
    )
    start_offset = F.col("slice_start") + _exclusive_cumsum(
        "size", ["source_key", "slice"], ["order", "size"]
    )
    columns = [
        "row",
        "source",
        "size",
        start_offset.alias("start"),
        "source_size",
        "target",
        "drawn",
        "stretch",
    ]
    return MixPlan(config, quotas_df, joined_df.select(*columns))


def compute_capped_targets(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and the overall ``total`` by weight, redistributing any excess over a cap.

    This is water-filling: sources reach their caps in order of cap per unit of weight. Capping each prefix of that
    order gives a candidate level (tokens per unit of weight), and the largest candidate is the level at which
    iterative redistribution would converge.
    """
    global_window = Window.partitionBy()
    fill_window = Window.orderBy(F.try_divide("cap", "weight"), "source")
    weighted_df = sources_df.withColumn(
        "weight", F.greatest(config.weights(F.col("source")), F.lit(0.0))
    )
    weighted_df = weighted_df.withColumn(
        "cap", F.expr(f"if(weight > 0, source_size * {config.max_epochs}, 0)")
    )
    remaining_tokens = F.sum("source_size").over(global_window) * config.share - (
        F.sum("cap").over(fill_window) - F.col("cap")
    )
    remaining_weight = F.sum("weight").over(global_window) - (
        F.sum("weight").over(fill_window) - F.col("weight")
    )
    levels_df = weighted_df.withColumn(
        "level", F.try_divide(remaining_tokens, remaining_weight)
    )
    targets_df = levels_df.withColumn(
        "target", F.least(F.col("weight") * F.max("level").over(global_window), "cap")
    )
    return targets_df.select(
        "source",
        "source_size",
        "target",
        F.round(F.sum("target").over(global_window)).alias("total"),
    )


def compute_shard_quotas(sources_df: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of blocks allocated to each source in each shard, without enumerating the blocks.

    Let H be the cumulative block count at the end of a shard (``house``, the house size in apportionment). Among n
    sources, one with share p gets between p(H - n/2) and p(H + n/2) blocks, rounded, so only a few candidate quotients
    per source need to be ranked for each shard. A source's allocation never decreases as H grows, so a shard's quota is
    the difference between consecutive cumulative allocations.
    """
    source_shards_df = (
        sources_df.where("target > 0 AND total > 0")
        .withColumn("n_sources", F.count("*").over(Window.partitionBy()))
        .withColumn(
            "all_blocks",
            F.expr(f"greatest(1, bigint(round(total / {config.block_tokens})))"),
        )
        .repartition("source")
        .withColumn(
            "shard",
            F.expr(f"explode(sequence(0, (all_blocks - 1) div {config.shard_blocks}))"),
        )
        .withColumn(
            "house", F.expr(f"least((shard + 1) * {config.shard_blocks}, all_blocks)")
        )
        .withColumn(
            "share", F.col("target") / F.sum("target").over(Window.partitionBy("shard"))
        )
        .withColumn(
            "sure", F.expr("greatest(0, floor(share * (house - n_sources / 2)))")
        )
        .withColumn(
            "open", F.col("house") - F.sum("sure").over(Window.partitionBy("shard"))
        )
    )
    candidates_df = source_shards_df.withColumn(
        "held", F.expr("explode(sequence(sure, ceil(share * (house + n_sources / 2))))")
    )
    quotient = F.col("target") / (2 * F.col("held") + 1)
    rank = F.row_number().over(
        Window.partitionBy("shard").orderBy(quotient.desc(), F.asc_nulls_last("source"))
    )
    cumulative_df = (
        candidates_df.withColumn("wins", rank <= F.col("open"))
        .groupBy("shard", "source", "stretch")
        .agg((F.first("sure") + F.count_if("wins")).alias("won"))
        .withColumn(
            "first_block",
            F.lag("won", 1, 0).over(Window.partitionBy("source").orderBy("shard")),
        )
    )
    quotas_df = cumulative_df.selectExpr(
        "shard", "source", "first_block", "won - first_block AS blocks", "stretch"
    )
    return quotas_df.where("blocks > 0")


def _stretch(config: MixConfig) -> Column:
    """Return the range join bin size: roughly the number of tokens that a source contributes to one shard."""
    num_shards = F.greatest(
        F.col("total") / (config.block_tokens * config.shard_blocks), F.lit(1)
    )
    return F.greatest(F.ceil(F.col("target") / num_shards), F.lit(config.block_tokens))


def _exclusive_cumsum(
    value_col: str, partition_cols: list[str], order_cols: list[str]
) -> Column:
    window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return F.sum(value_col).over(window) - F.col(value_col)


def _join_on_source(
    left_df: DataFrame, right_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Left join on ``source`` (null-safe) and any extra join keys."""
    keyed_left_df, keyed_right_df = (
        df.withColumn("source_key", F.struct("source")) for df in (left_df, right_df)
    )
    return keyed_left_df.join(
        keyed_right_df.drop("source"), ["source_key", *extra_keys], "left"
    )
