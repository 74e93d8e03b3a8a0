"""Mix data sources according to target weights into shuffled shards for sequential reading.

Each source's documents are shuffled once per pass (epoch) and split into blocks of roughly equal
word count until the source's target is met. A hypergeometric splitting tree assigns the blocks to
shards, and each shard is shuffled independently. Planning uses only word counts and runs in Spark
expressions.

Documents are sampled whole, so a source deviates from its target by at most half a document. A null
source is treated as a separate source. Null texts and texts without words are never sampled. Rows
with the same doc_id and source are treated as one document and sampled together. The mix is
deterministic for a given seed, regardless of partitioning. Extra columns pass through unchanged and
cannot cause name collisions. Texts are only counted and moved, so a long text needs no memory
beyond its own row. Empty input gives empty output.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    posexplode,
    regexp_count,
    sequence,
    size,
    sort_array,
    struct,
    xxhash64,
)

from factorloom.llm.hypergeometric import split_quotas
from factorloom.llm.tables import materialize, row_as_struct
from factorloom.llm.words import WORD_PATTERN, text_or_empty
from factorloom.operators.joins import lookup_join
from factorloom.operators.ordering import with_global_row_number, with_running_totals
from factorloom.session import get_task_count

_DOCUMENT_KEY = ["doc_id", "source"]


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The mix contains `budget` times the corpus word count, with at most `max_passes` passes over any
    source. `weights` are assigned round-robin to the sources, sorted by code point with nulls last.
    `sources_per_row` limits the row size in the splitting tree and does not affect the probability
    distribution of shard assignments.
    """

    weights: Sequence[float] = (3, 1, 2)
    budget: float = 1.5
    max_passes: int = 2
    block_words: int = 8192
    shard_blocks: int = 256
    sources_per_row: int = 256
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.weights, default=0) <= 0:
            raise ValueError(f"Weights must be positive: {self.weights}")


class MixPlan:
    """Sampling plan with per-document `sizes`, per-source `targets` and one `draws` row per sample."""

    def __init__(self, docs: DataFrame, config: MixConfig = MixConfig()):
        self.docs = docs
        word_count = F.sum(regexp_count(text_or_empty(), lit(WORD_PATTERN))).alias(
            "size"
        )
        self.sizes = materialize(
            docs.groupBy(*_DOCUMENT_KEY).agg(word_count), "document-sizes"
        )
        self.targets = materialize(
            compute_source_targets(self.sizes, config), "source-targets"
        )
        blocks, self.n_shards = _assign_blocks_to_shards(self.targets, config)
        samples = lookup_join(
            _sample_documents(self.sizes, self.targets, config),
            blocks,
            ["source", "block"],
        )
        shuffle_key = xxhash64(lit(config.seed), "shard", "pass", *_DOCUMENT_KEY).alias(
            "place"
        )
        self.draws = materialize(
            samples.select(*_DOCUMENT_KEY, "pass", "shard", shuffle_key), "draws"
        )

    def usage(self) -> DataFrame:
        """Return each document's size, source size and target, sampled word count and shards."""
        shards = sort_array(collect_list("shard")).alias("shards")
        doc_shards = self.draws.groupBy(*_DOCUMENT_KEY).agg(shards)
        doc_usage = lookup_join(self.sizes, doc_shards, _DOCUMENT_KEY, "left")
        shards = coalesce("shards", array().cast("array<int>"))
        return lookup_join(doc_usage, self.targets, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * size(shards)).alias("taken"),
            "source",
            shards.alias("shards"),
        )

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once for each time they were sampled.

        Each partition contains complete, shuffled shards.
        """
        sampled = lookup_join(
            self.docs.select(*_DOCUMENT_KEY, row_as_struct()), self.draws, _DOCUMENT_KEY
        )
        sharded = sampled.repartitionById(
            min(self.n_shards, get_task_count(sampled.sparkSession)), "shard"
        )
        return sharded.sortWithinPartitions("shard", "place", *_DOCUMENT_KEY).select(
            "row.*"
        )


def compute_source_targets(sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Return each source with its 1-based `number`, and its `source_size` and `target` in words.

    Uses water-filling: any shortfall from a source capped by `max_passes` is redistributed to the
    others by weight. Sources are exhausted in order of words per unit weight, so a single running
    total is enough to find the final level.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = with_global_row_number(sources, [asc_nulls_last("source")], "number")
    weight_index = ((col("number") - 1) % len(config.weights)).cast("int")
    weighted = numbered.withColumns(
        {
            "weight": get(
                lit([float(weight) for weight in config.weights]), weight_index
            ),
            "supply": col("source_size") * config.max_passes,
        }
    )
    order_by = [col("supply") / col("weight"), "number"]
    totals = with_running_totals(weighted, [], order_by, ["source_size", "weight"])
    word_budget = config.budget * col("source_size_total")
    capped_words = config.max_passes * col("source_size_before")
    remaining_weight = col("weight_total") - col("weight_before")
    words_per_weight = (
        totals.agg(F.max((word_budget - capped_words) / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(col("weight") * words_per_weight, col("supply").cast("double"))
    return weighted.select("source", "number", "source_size", target.alias("target"))


def _sample_documents(
    sizes: DataFrame, targets: DataFrame, config: MixConfig
) -> DataFrame:
    """Sample documents up to each source's target by concatenating its shuffled passes.

    Each document is assigned to the block that contains its midpoint.
    """
    passes = sequence(lit(1), ceil(col("target") / col("source_size")).cast("int"))
    candidates = lookup_join(sizes.where("size > 0"), targets, ["source"]).select(
        *_DOCUMENT_KEY, "size", "target", explode(passes).alias("pass")
    )
    shuffle_key = xxhash64(lit(config.seed), "pass", "doc_id")
    with_offsets = with_running_totals(
        candidates, ["source"], ["pass", shuffle_key, "doc_id"], ["size"]
    )
    midpoint = col("size_before") + col("size") / 2
    sampled = with_offsets.where(midpoint < col("target"))
    return sampled.select(
        *_DOCUMENT_KEY, "pass", floor(midpoint / config.block_words).alias("block")
    )


def _assign_blocks_to_shards(
    targets: DataFrame, config: MixConfig
) -> tuple[DataFrame, int]:
    """Return the (source, block, shard) assignments and the number of shards."""
    quotas = targets.withColumn("quota", ceil(col("target") / config.block_words))
    n_blocks = quotas.agg(F.sum("quota")).first()[0] or 1
    n_shards = -(-n_blocks // config.shard_blocks)
    ordered_quotas = sort_array(collect_list(struct("number", "quota"))).quota
    groups = quotas.groupBy(
        expr(f"(number - 1) div {config.sources_per_row}").alias("group")
    )
    leaves = split_quotas(
        groups.agg(ordered_quotas.alias("quotas")), n_shards, config.seed
    )

    first_block = col("range.firsts")
    quota = col("range.quotas")
    source_range = posexplode(arrays_zip("firsts", "quotas")).alias("i", "range")
    ranges = leaves.select("group", "shard", source_range).where(quota > 0)
    source_number = col("group") * config.sources_per_row + col("i") + 1
    ranges = lookup_join(
        ranges.withColumn("number", source_number), targets, ["number"]
    )
    block = explode(sequence(first_block, first_block + quota - 1)).alias("block")
    return ranges.select("source", "shard", block), n_shards
