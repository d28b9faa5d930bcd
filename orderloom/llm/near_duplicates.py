"""Near-duplicate document clustering using MinHash LSH, Bayesian pruning and exact verification.

1. Documents with identical shingle sets collapse into one node, so exact duplicates add no further cost.
2. Nodes whose signatures match in a band are assigned to the same bucket.
3. Each bucket's first node is compared with its other members, which connects most near duplicates.
4. In buckets that still span several components, nodes outside the largest are compared with all members.
5. Templated texts create hot buckets without being near duplicates. Candidate pairs among them come from
   prefix filtering on their rarest shingles instead, which skips the common template shingles. This
   filter is exact (Xiao et al., 2008).

Every pair of nodes in a bucket ends up connected, compared or proven dissimilar, so bucket sizes need no cap.
Comparisons run in tiles of bounded size. Candidate pairs never leave a task; only a spanning forest is emitted.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    ddl_to_arrow_schema,
    apply_text_udf,
    build_record_batch,
    row_key,
    text_of,
    expand_struct,
)
from orderloom.llm.minhash import BAND_BITS, TILE_KEY, MinHash, rebatch_by_tile
from orderloom.operators.components import reduce_to_stars
from orderloom.operators.skew import join_skewed, deduplicate_by_key, spread
from orderloom.workspace import materialize

DEFAULT_METHOD = MinHash()
# Approximate number of members per block. A long document counts once per ``_SHINGLES_PER_UNIT`` shingles.
BLOCK_UNITS = 512
_SHINGLES_PER_UNIT = 1024
_UNITS_SQL = f"n_shingles DIV {_SHINGLES_PER_UNIT} + 1 AS units"

_SIGNATURE_SCHEMA = "n_shingles bigint, digest binary, signature binary"
_EDGES_SCHEMA = "node bigint, other bigint"


def _representative_order() -> Column:
    """Return the sort key for choosing a group's representative: ``doc_id`` (nulls last), then content."""
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key", "node")


def _deduplicate_shingle_sets(signatures_df: DataFrame) -> DataFrame:
    """Keep the first row per shingle set. Spark also applies the limit before the shuffle, which avoids hot keys."""
    rank = F.row_number().over(
        Window.partitionBy("digest").orderBy(_representative_order())
    )
    return (
        signatures_df.where("n_shingles > 0")
        .withColumn("rank", rank)
        .where("rank = 1")
        .drop("rank")
    )


def _find_colliding_buckets(shingle_sets: DataFrame, method: MinHash) -> DataFrame:
    """Return one row per member of each multi-member bucket, with the bucket's size and first node."""
    band_bytes = (
        f"substring(signature, band * {method.band_hashes} + 1, {method.band_hashes})"
    )
    bands_df = shingle_sets.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(method.bands - 1)))
    ).selectExpr(
        f"xxhash64({band_bytes}) << {BAND_BITS} | band AS bucket", "node", _UNITS_SQL
    )
    bucket_stats = bands_df.groupBy("bucket").agg(
        F.count("*").alias("members"),
        F.sum("units").alias("all_units"),
        F.min("node").alias("first_node"),
    )
    return join_skewed(bands_df, bucket_stats.where("members > 1"), ["bucket"], "inner")


def _use_first_nodes_as_pivots(members: DataFrame) -> DataFrame:
    return members.selectExpr(
        "*", "node AS label", "node = first_node AS leads", "1L AS lead_units"
    )


def _add_component_labels(nodes: DataFrame, stars: DataFrame) -> DataFrame:
    """Add ``label``, the smallest node ID in each node's connected component."""
    return (
        nodes.join(stars, "node", "left")
        .withColumn("label", F.coalesce("parent", "node"))
        .drop("parent")
    )


def _use_outliers_as_pivots(members: DataFrame, *clique_cols: str) -> DataFrame:
    """Return the members of unresolved buckets, marking those outside the largest clique as pivots (``leads``).

    Two members need no comparison if they share a ``label`` or a non-null value in any of ``clique_cols``.
    """
    cliques_sql = ", ".join(
        f"struct({kind} AS kind, {name} AS id)"
        for kind, name in enumerate(("label", *clique_cols))
    )
    with_cliques = members.selectExpr(
        "*", f"filter(array({cliques_sql}), clique -> clique.id IS NOT NULL) AS own"
    ).drop(*clique_cols)
    clique_sizes = (
        with_cliques.withColumn("clique", F.explode("own"))
        .groupBy("bucket", "clique")
        .agg(F.sum("units").alias("units"))
    )
    largest_cliques = clique_sizes.groupBy("bucket").agg(
        F.expr("max(struct(units, clique)).clique AS largest"),
        F.expr("sum(units) FILTER (WHERE clique.kind = 0) AS all_units"),
        F.expr("sum(units) FILTER (WHERE clique.kind = 0) - max(units) AS lead_units"),
    )
    unresolved_df = join_skewed(
        with_cliques, largest_cliques.where("lead_units > 0"), ["bucket"], "inner"
    )
    return materialize(
        unresolved_df.selectExpr(
            "* EXCEPT (own, largest)", "NOT array_contains(own, largest) AS leads"
        )
    )


def _bucket_by_rare_shingles(hot_nodes: DataFrame, method: MinHash) -> DataFrame:
    """Bucket each node by those of its rarest shingles that also occur in another of the ``hot_nodes``.

    This is prefix filtering: with shingles sorted by frequency, the first one a matching pair shares lies
    in a short prefix of both sets, and in an even shorter prefix of the smaller set. Two nodes need no
    comparison at a shingle that is ``late`` (past the shorter prefix) for both, or if they have the same
    ``previous`` shingle.
    """
    with_shingles = expand_struct(
        hot_nodes,
        apply_text_udf(method.shingle_lists, "shingles array<bigint>", "text"),
    )
    node_shingles = materialize(with_shingles.select("node", "shingles")).select(
        "node", F.explode("shingles").alias("shingle")
    )
    shared_shingles = join_skewed(
        node_shingles,
        node_shingles.groupBy("shingle").count().where("count > 1"),
        ["shingle"],
        "inner",
    )
    sorted_shingles = shared_shingles.groupBy("node").agg(
        F.expr("sort_array(collect_list(struct(count, shingle))).shingle AS shared")
    )
    # Minimum overlap required for a match: with any set, and with a set that is at least as large.
    min_overlap, min_overlap_if_smaller = (
        f"(n_shingles * {numerator} - 1) DIV {denominator} + 1"
        for numerator, denominator in (
            (method.percent, 100),
            (2 * method.percent, 100 + method.percent),
        )
    )
    prefix_sql = (
        f"slice(shared, 1, int(greatest(size(shared) - ({min_overlap}) + 1, 0)))"
    )
    entry_sql = f"""struct(shingle << {BAND_BITS} AS bucket, get(shared, at - 1) AS previous,
        if(size(shared) - at < {min_overlap_if_smaller}, 0L, NULL) AS late)"""
    return sorted_shingles.join(hot_nodes.drop("text"), "node").selectExpr(
        "node",
        "label",
        _UNITS_SQL,
        f"inline(transform({prefix_sql}, (shingle, at) -> {entry_sql}))",
    )


def _plan_remaining_comparisons(
    members: DataFrame, candidates: DataFrame, method: MinHash, block_units: int
) -> DataFrame:
    """Apply ``_use_outliers_as_pivots``, rebucketing nodes by shingle where a bucket's outliers exceed one block."""
    labelled_df = materialize(members.select("bucket", "node", "label", "units"))
    unresolved_df = _use_outliers_as_pivots(labelled_df)
    hot_members = unresolved_df.where(f"lead_units > {block_units}").select(
        "node", "label"
    )
    if hot_members.isEmpty():
        return unresolved_df
    hot_nodes = materialize(hot_members.distinct())
    # Hot nodes also stay in their band buckets, where they are compared only with non-hot nodes.
    by_band = labelled_df.join(
        hot_nodes.selectExpr("node", "0L AS late"), "node", "left"
    )
    by_shingle = _bucket_by_rare_shingles(
        candidates.drop("signature").join(hot_nodes, "node"), method
    )
    return _use_outliers_as_pivots(
        materialize(by_shingle.unionByName(by_band, allowMissingColumns=True)),
        "late",
        "previous",
    )


def _tiles(members: DataFrame, block_units: int) -> DataFrame:
    """Assign each bucket's members to tiles so that each pivot (``leads``) is paired with every other member once."""
    with_block_counts = members.selectExpr(
        "*",
        f"(lead_units - 1) DIV {block_units} + 1 AS lead_blocks",
        f"(all_units - lead_units - 1) DIV {block_units} + 1 AS other_blocks",
    )
    block_pairs = with_block_counts.selectExpr(
        "bucket",
        "node",
        "label",
        "if(leads, pmod(xxhash64(node), lead_blocks), lead_blocks + pmod(xxhash64(node), other_blocks)) AS block",
        "explode(sequence(0L, lead_blocks + if(leads, other_blocks, 0) - 1)) AS partner",
    )
    return block_pairs.selectExpr(
        "* EXCEPT (partner)",
        "least(block, partner) AS low_block",
        "greatest(block, partner) AS high_block",
    )


def _find_edges(tiles: DataFrame, candidates: DataFrame, method: MinHash) -> DataFrame:
    """Prune each tile's pairs by signature, then join in the texts of the remaining candidates and verify them."""
    schema = ddl_to_arrow_schema(_EDGES_SCHEMA)

    def partition_by_tile(df: DataFrame) -> DataFrame:
        return spread(df, *TILE_KEY).sortWithinPartitions(*TILE_KEY, "block")

    def prune_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_tile(batches):
            keep_mask = np.zeros(len(batch), bool)
            for left, right in method.survivors(batch):
                keep_mask[left] = keep_mask[right] = True
            yield batch.filter(keep_mask)

    def verify_candidates(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            build_record_batch(schema, *method.links(batch))
            for batch in rebatch_by_tile(batches)
        )

    with_signatures = tiles.join(
        candidates.select("node", "n_shingles", "signature"), "node"
    )
    pruned_df = partition_by_tile(with_signatures).mapInArrow(
        prune_candidates, with_signatures.schema
    )
    return partition_by_tile(
        pruned_df.join(candidates.select("node", "text"), "node")
    ).mapInArrow(verify_candidates, _EDGES_SCHEMA)


def _find_components(
    shingle_sets: DataFrame, texts: DataFrame, method: MinHash, block_units: int
) -> DataFrame:
    """Return each non-root ``node`` with the root (smallest node) of its connected component as ``parent``."""
    members = materialize(_find_colliding_buckets(shingle_sets, method))
    colliding_sets = shingle_sets.select(
        "node", "row_key", "n_shingles", "signature"
    ).join(members, "node", "left_semi")
    candidates = materialize(
        colliding_sets.join(deduplicate_by_key(texts, ["row_key"]), "row_key").drop(
            "row_key"
        )
    )
    stars = reduce_to_stars(
        _find_edges(
            _tiles(_use_first_nodes_as_pivots(members), block_units), candidates, method
        )
    )
    unresolved_df = _plan_remaining_comparisons(
        _add_component_labels(members.where("members > 2"), stars),
        candidates,
        method,
        block_units,
    )
    return reduce_to_stars(
        _find_edges(_tiles(unresolved_df, block_units), candidates, method).union(stars)
    )


def find_near_duplicates(
    docs: DataFrame, method: MinHash = DEFAULT_METHOD, block_units: int = BLOCK_UNITS
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_key`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the row's connected component, and ``kept`` marks the
    single representative row with that ID.

    Texts that are null or contain no words never match. Rows with the same ``doc_id`` are distinguished
    by content, and only one of a set of identical rows is kept. A null ``doc_id`` sorts last. Other
    columns are ignored. Empty input returns an empty result. Texts are never truncated, so each must
    fit in a task's memory.
    """
    texts = docs.select(
        "doc_id", row_key("text").alias("row_key"), text_of().alias("text")
    )
    signatures_df = expand_struct(
        texts, apply_text_udf(method.sign, _SIGNATURE_SCHEMA, "text")
    ).drop("text")
    nodes = materialize(
        signatures_df.withColumn("node", F.monotonically_increasing_id())
    )
    shingle_sets = materialize(_deduplicate_shingle_sets(nodes))

    labelled_df = _add_component_labels(
        shingle_sets,
        _find_components(shingle_sets, texts.drop("doc_id"), method, block_units),
    )
    representatives = labelled_df.groupBy("label").agg(
        F.min(_representative_order()).alias("head")
    )
    representatives_by_digest = join_skewed(
        labelled_df.select("digest", "label"), representatives, ["label"]
    )
    return (
        join_skewed(nodes, representatives_by_digest, ["digest"])
        .withColumn("head", F.coalesce("head", _representative_order()))
        .selectExpr(
            "doc_id",
            "n_shingles",
            "head.doc_id AS component_id",
            "node = head.node AS kept",
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, method: MinHash = DEFAULT_METHOD
) -> DataFrame:
    """Deduplicate ``docs``, returning each row that ``find_near_duplicates`` keeps once, with all its columns.

    Null and empty texts are not duplicates of each other. Rows with the same ``doc_id`` and text collapse to one.
    Other columns pass through regardless of their names. Empty input returns an empty result.
    """
    kept_keys = find_near_duplicates(docs, method).where("kept").select("row_key")
    keyed_df = docs.select(F.struct("*").alias("row"), row_key("text").alias("row_key"))
    return (
        deduplicate_by_key(keyed_df, ["row_key"])
        .join(kept_keys, "row_key", "left_semi")
        .select("row.*")
    )
