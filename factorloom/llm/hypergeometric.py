"""Allocate blocks from several sources to shards as a uniform shuffle would, in Spark expressions.

After a uniform random shuffle, the per-source block counts in the first half follow a multivariate
hypergeometric distribution, and the same holds recursively within each half. Sampling these splits
down a binary tree gives every shard its exact quota per source without reading the blocks.

With very many sources, the counts do not fit in one row, so sources are divided into groups. The
groups share a single sample, which is split between the two halves of all groups, then between the
quarters, and so on down to each group. Every group recomputes the splits along its own path from
the same seeds, so all groups agree without a Spark shuffle, and the distribution does not depend on
how the sources are grouped.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    call_function,
    ceil,
    col,
    collect_list,
    concat,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    log,
    sequence,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from factorloom.llm.words import evaluate_once
from factorloom.operators.joins import lookup_join

_LEVELS_PER_STAGE = 6
_NODE_SCHEMA = """struct<
    shard: int, width: int, quotas: array<long>, firsts: array<long>, totals: array<long>
>"""


def split_quotas(groups: DataFrame, n_shards: int, seed: int) -> DataFrame:
    """Split each `group`'s `quotas` (block counts per source) across shards.

    Returns the columns `group`, `shard`, `quotas` and `firsts`. Groups must be numbered from 0, and
    `groups` is scanned several times. A shard receives quotas[i] blocks of the group's source i,
    starting at offset firsts[i]. These ranges are disjoint and cover all blocks, and shard sizes
    differ by at most one block. A shard that receives no blocks from a group has no row for it.
    """
    quotas = col("quotas")
    offsets = col("firsts")
    left_quotas = col("left")
    totals = col("totals")
    left_totals = col("halves")
    node_key = group, shard, width = col("group"), col("shard"), col("width")
    zeros = transform(quotas, lambda quota: quota * 0)
    root_columns = {"shard": lit(0), "width": lit(n_shards), "firsts": zeros}
    nodes = _add_ancestor_totals(groups).withColumns(root_columns)
    for level in range(1, (n_shards - 1).bit_length() + 1):
        left_width = shiftright(width, 1)
        ancestor_draws = _sample_ancestor_draws(
            totals, floor(totals[0] * left_width / width), seed, *node_key
        )
        source_draws = _sample_multivariate_hypergeometric(
            quotas, element_at(totals, -1), element_at(left_totals, -1), seed, *node_key
        )
        right_quotas = zip_with(quotas, left_quotas, _subtract)
        right_offsets = zip_with(offsets, left_quotas, _add)
        children = [
            (shard, left_width, left_quotas, offsets, left_totals),
            (
                shard + left_width,
                width - left_width,
                right_quotas,
                right_offsets,
                zip_with(totals, left_totals, _subtract),
            ),
        ]
        nodes = (
            nodes.withColumn("halves", evaluate_once(ancestor_draws))
            .withColumn("left", evaluate_once(source_draws))
            .select(
                group,
                inline(
                    array(*[struct(*child).cast(_NODE_SCHEMA) for child in children])
                ),
            )
            .where(array_max(quotas) > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes = nodes.repartition(group, shard)
    return nodes.drop("width", "totals")


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample how many of the `successes` among `total` items are drawn, seeded by `rng_key`.

    Uses the Gumbel-max trick: the outcome with the highest log probability plus Gumbel noise is an
    exact sample. By Hoeffding's inequality, outcomes outside the scanned range have a total
    probability below e ** -50.
    """
    mean = successes.cast("double") * draws / greatest(total, lit(1))
    radius = 5 * sqrt(least(successes, draws)) + 1
    low = greatest(floor(mean - radius), draws - (total - successes), lit(0))
    high = least(ceil(mean + radius), successes, draws)

    def make_state(log_p: Column, best: Column) -> Column:
        return struct(log_p.alias("log_p"), best.alias("best"))

    def add_gumbel_noise(log_p: Column, k: Column) -> Column:
        uniform = (shiftrightunsigned(xxhash64(rng_key, k), 12) + 0.5) / 2**52
        return struct((log_p - log(-log(uniform))).alias("bid"), k.alias("k"))

    def update_state(acc: Column, k: Column) -> Column:
        numerator = (successes - k + 1.0) * (draws - k + 1.0)
        log_p = acc.log_p + log(numerator / k / (total - successes - draws + k))
        return make_state(log_p, greatest(acc.best, add_gumbel_noise(log_p, k)))

    remaining_outcomes = F.slice(sequence(low, high), 2, (high - low).cast("int"))
    return aggregate(
        remaining_outcomes,
        make_state(lit(0.0), add_gumbel_noise(lit(0.0), low)),
        update_state,
    ).best.k


def _add_ancestor_totals(groups: DataFrame) -> DataFrame:
    """Add `totals`, the block counts along the path from the root (all groups) to each group."""
    tree_height = (groups.agg(F.max("group")).first()[0] or 0).bit_length()
    group_total = aggregate("quotas", lit(0).cast("long"), _add).alias("own")
    heights = explode(sequence(lit(0), lit(tree_height))).alias("height")
    ancestors = groups.select("group", group_total, heights).withColumn(
        "set", expr("`group` >> height")
    )
    ancestor_totals = ancestors.groupBy("height", "set").agg(
        F.sum("own").alias("total")
    )
    path_totals = sort_array(collect_list(struct("height", "total")), asc=False).total
    paths = lookup_join(ancestors, ancestor_totals, ["height", "set"]).groupBy("group")
    return groups.join(paths.agg(path_totals.alias("totals")), "group")


def _sample_ancestor_draws(
    totals: Column, draws: Column, seed: int, group: Column, *node_key: Column
) -> Column:
    """Sample how many of a node's draws go to each ancestor of a group, and to the group itself."""

    def sample_child(acc: Column, child_total: Column) -> Column:
        parent_total = element_at(totals, size(acc))
        parent_draws = element_at(acc, -1)
        child_index = call_function("shiftright", group, size(totals) - size(acc) - 1)
        is_left = child_index % 2 == 0
        rng_key = xxhash64(
            lit(f"{seed} sets"), *node_key, size(acc), shiftright(child_index, 1)
        )
        left_draws = sample_hypergeometric(
            parent_total,
            when(is_left, child_total).otherwise(parent_total - child_total),
            parent_draws,
            rng_key,
        )
        child_draws = transform(
            array(left_draws), lambda k: when(is_left, k).otherwise(parent_draws - k)
        )
        return concat(acc, child_draws)

    return aggregate(F.slice(totals, 2, size(totals)), array(draws), sample_child)


def _sample_multivariate_hypergeometric(
    quotas: Column, total: Column, draws: Column, seed: int, *node_key: Column
) -> Column:
    """Sample each source's count in turn, conditioned on the counts of the preceding sources."""

    def make_state(total: Column, draws: Column, counts: Column) -> Column:
        return struct(total.alias("total"), draws.alias("draws"), counts.alias("taken"))

    def update_state(acc: Column, quota: Column) -> Column:
        rng_key = xxhash64(lit(seed), *node_key, size(acc.taken))
        # Bind the sample to a lambda variable via a one-element array so it is evaluated only once.
        sample = array(sample_hypergeometric(acc.total, quota, acc.draws, rng_key))
        remaining_total = acc.total - quota
        return transform(
            sample,
            lambda k: make_state(
                remaining_total, acc.draws - k, array_append(acc.taken, k)
            ),
        )[0]

    return aggregate(
        quotas, make_state(total, draws, array().cast("array<long>")), update_state
    ).taken


def _add(a: Column, b: Column) -> Column:
    return a + b


def _subtract(a: Column, b: Column) -> Column:
    return a - b
