"""Prefix trie over conversation turns, for measuring the savings from deduplicating prefixes.

Each node is a distinct prefix of turns. Its ID is derived from the sum of the turns' 128-bit
hashes, each covering the turn's depth, role and text. Running sums therefore identify every prefix
without collecting a conversation in one task, and only hashes and counts are shuffled after the
initial sort.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    conv,
    count,
    length,
    lit,
    max_by,
    regexp_count,
    sha2,
    shiftright,
    sort_array,
    spark_partition_id,
    substring,
    zeroifnull,
)

from factorloom.llm.rollup import compute_subtree_totals
from factorloom.llm.tables import materialize
from factorloom.llm.words import WORD_PATTERN, text_digest, text_or_empty
from factorloom.operators.joins import lookup_join
from factorloom.operators.ordering import with_global_row_number, with_running_totals

_DIGEST_HALVES = ("high", "low")
_SUBTREE_METRICS = ("n_leaves", "saved_tokens")
# Conversation IDs are collected in runs of at most 2 ** _RUN_BITS.
_RUN_BITS = 16


class PrefixTrie:
    """Prefix trie built from rows of conv_id, turn, role and text. Other columns are ignored.

    `nodes` has one row per `node`, with its `parent`, its `depth` and:
    - `n_convs` and `conv_id`: the count and minimum ID of the conversations with this prefix;
    - `parent_conv_id`: the parent's conv_id;
    - `n_children`: the number of direct children;
    - `n_leaves`: the number of leaves in its subtree, including the node itself if it is a leaf;
    - `saved_tokens`: the number of words in its subtree that duplicate the same turn of an earlier
      conversation.

    `ends` maps each conv_id to its terminal `node`.

    Turns are ordered by `turn` (nulls first), then by role and text. Duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null conv_id form one
    conversation. Each text is stored once, in its own row, regardless of length. `conv_ids` may
    list additional conversations, which have no turns and end at the root. With no conversations,
    the trie has no nodes, not even a root.
    """

    def __init__(
        self, turns: DataFrame, conv_ids: DataFrame | None = None, band_height: int = 8
    ):
        if band_height < 2:
            raise ValueError(f"A band must span at least two depths, not {band_height}")
        self.turns = _index_turns(turns)
        prefixes = materialize(_build_prefix_rows(self.turns, conv_ids), "trie-visits")
        self.ends = prefixes.groupBy("conv_id").agg(
            max_by("node", "depth").alias("node")
        )

        nodes = materialize(_aggregate_nodes(prefixes), "trie-nodes")
        max_depth = nodes.agg(F.max("depth")).first()[0] or 0
        totals = compute_subtree_totals(
            prefixes, nodes, _SUBTREE_METRICS, max_depth, band_height
        )
        parents = nodes.selectExpr("node as parent", "conv_id as parent_conv_id")
        rolled_up = nodes.drop(*_SUBTREE_METRICS).join(totals, "node")
        self.nodes = lookup_join(rolled_up, parents, ["parent"], "left")

    def with_texts(self) -> DataFrame:
        """Return one row per node (distinct prefix), with the role and text of its last turn."""
        texts = self.turns.select("conv_id", "depth", "role", "text")
        return lookup_join(self.nodes, texts, ["conv_id", "depth"], "left")

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with `ends_sha256`, a digest of the conv_ids that end at each node.

        The IDs are sorted in ascending order and joined with commas. SHA-256 is sequential, so a
        single task must read all of a node's IDs. They are sorted and serialized upstream, then
        streamed through that task in runs of bounded size.
        """
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        runs = self.ends.dropna().groupBy(
            "node", shiftright("conv_id", _RUN_BITS).alias("run")
        )
        digests = (
            runs.agg(ids.alias("ids"))
            .repartition("node")
            .sortWithinPartitions("node", "run")
            .mapInArrow(_digest_runs, "node binary, ends_sha256 string")
        )
        return self.nodes.join(digests, "node", "left").fillna(
            sha256().hexdigest(), "ends_sha256"
        )


def _index_turns(turns: DataFrame) -> DataFrame:
    """Add 1-based `depth`, `digest` and `n_words` columns.

    Range partitioning distributes even a single conversation across tasks.
    """
    rows = turns.select(
        col("conv_id").cast("long"),
        "turn",
        coalesce("role", lit("")).alias("role"),
        text_or_empty().alias("text"),
        # Salt the sort key to spread duplicate rows across tasks. Their order does not matter.
        spark_partition_id().alias("origin"),
    )
    numbered = with_global_row_number(rows, rows.columns, "place")
    starts = numbered.groupBy("conv_id").agg(F.min("place").alias("start"))
    derived_cols = {
        "digest": F.hex(text_digest(concat_ws(":", length("role"), "role", "text"))),
        "n_words": regexp_count("text", lit(WORD_PATTERN)),
    }
    joined = lookup_join(numbered.withColumns(derived_cols), starts, ["conv_id"])
    return joined.withColumn("depth", col("place") - col("start") + 1)


def _build_prefix_rows(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """Return conv_id, depth, node, parent and n_words for every prefix, including the empty one."""
    hex_digest = sha2(concat_ws(":", "depth", "digest"), 256)
    halves = [
        conv(substring(hex_digest, 1 + 16 * i, 16), 16, 10)
        .cast("decimal(20)")
        .alias(name)
        for i, name in enumerate(_DIGEST_HALVES)
    ]
    hashed = turns.select("conv_id", "depth", "n_words", *halves)
    running_totals = with_running_totals(hashed, ["conv_id"], ["depth"], _DIGEST_HALVES)
    prefixes = running_totals.select(
        "conv_id",
        "depth",
        _node_id(*[col(f"{name}_before") + col(name) for name in _DIGEST_HALVES]).alias(
            "node"
        ),
        _node_id(*[col(f"{name}_before") for name in _DIGEST_HALVES]).alias("parent"),
        "n_words",
    )
    all_conv_ids = prefixes.where("depth = 1").select("conv_id")
    if conv_ids is not None:
        all_conv_ids = all_conv_ids.union(conv_ids.select("conv_id")).distinct()
    root_cols = {"depth": lit(0), "node": _node_id(lit(0), lit(0)), "n_words": lit(0)}
    return prefixes.unionByName(
        all_conv_ids.withColumns(root_cols), allowMissingColumns=True
    )


def _node_id(*sums: Column) -> Column:
    return text_digest(concat_ws(",", *sums))


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    """Return one row per node, with its own contribution to the subtree metrics."""
    nodes = prefixes.groupBy("node", "parent", "depth", "n_words").agg(
        F.min("conv_id").alias("conv_id"), count("*").alias("n_convs")
    )
    children = nodes.groupBy(col("parent").alias("node")).agg(
        count("*").alias("n_children")
    )
    return nodes.join(children, "node", "left").select(
        "node",
        "parent",
        "conv_id",
        "depth",
        "n_convs",
        zeroifnull("n_children").alias("n_children"),
        col("n_children").isNull().cast("long").alias("n_leaves"),
        ((col("n_convs") - 1) * col("n_words")).alias("saved_tokens"),
    )


def _digest_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(runs: Iterator[dict]) -> str:
        hasher = sha256(next(runs)["ids"].encode())
        for run in runs:
            hasher.update(f",{run['ids']}".encode())
        return hasher.hexdigest()

    by_node = groupby(
        (run for batch in batches for run in batch.to_pylist()), lambda r: r["node"]
    )
    rows = ({"node": node, "ends_sha256": hash_ids(runs)} for node, runs in by_node)
    yield from (pa.RecordBatch.from_pylist(chunk) for chunk in batched(rows, 10_000))
