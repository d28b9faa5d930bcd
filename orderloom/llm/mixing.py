"""Mix sources to target weights, interleaving them so that the weights hold throughout the output.

Each source's documents are shuffled and split into blocks with a fixed number of words. Slot ``i`` of the
schedule takes the ``i``-th van der Corput point and is assigned to the source whose cumulative weight
interval contains that point; a source's ``k``-th slot then receives its ``k``-th block. The first
``2 ** n`` points cover every multiple of ``2 ** -n`` exactly once, so the totals are exact, and any
contiguous range of slots is within a few blocks of the target proportions.

Sources, slots and blocks are all DataFrames, since there may be very many sources or one very large one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.llm.frames import (
    WORD_PATTERN,
    row_key,
    text_of,
    add_exclusive_prefix_sum,
)
from orderloom.operators.skew import join_skewed, deduplicate_by_key, number_rows
from orderloom.workspace import materialize

# The range join of points to sources is binned into cells of 2 ** 8 points, so a point is compared with at most that many sources.
_CELL_BITS = 8


@dataclass(frozen=True)
class MixPlan:
    """Plan for a data mix. It references documents by ``row_no`` and stores no text.

    ``documents``: ``row_no``, ``doc_id``, ``row_key``, ``source`` and ``size`` of every input row.
    ``sources``: ``source``, ``source_size``, ``weight`` and ``target``, with sizes and targets in words.
    ``segments``: each row places ``length`` words of a document, beginning at word ``start``, at ``offset``
    in the block at ``slot``, for a given ``epoch``. Slots define the order, but are not consecutive.
    """

    documents: DataFrame
    sources: DataFrame
    segments: DataFrame

    def usage(self) -> DataFrame:
        """Return each input row's ``doc_id``, ``size``, ``source_size``, ``target``, words ``taken`` and ``source``.

        ``first_slot`` is the first slot that samples from the row, or null if it is never sampled.
        """
        usage_df = self.segments.groupBy("row_no").agg(
            F.sum("length").alias("taken"), F.min("slot").alias("first_slot")
        )
        joined_df = join_skewed(
            self.documents.join(usage_df, "row_no", "left"), self.sources, ["source"]
        )
        return joined_df.selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
            "first_slot",
        )

    def whole_documents(self, docs_df: DataFrame) -> DataFrame:
        """Return each row of the planned ``docs_df`` once per epoch that samples at least half of its words.

        Rows are sorted by their start position in the schedule. Only the last document of a source can be
        partially sampled. Rows with the same ``doc_id``, ``text`` and ``source`` are interchangeable.
        """
        first_position = F.min(F.struct("slot", "offset")).alias("place")
        doc_epochs_df = self.segments.groupBy("row_no", "epoch").agg(
            F.sum("length").alias("taken"), first_position
        )
        selected_df = (
            doc_epochs_df.join(self.documents, "row_no")
            .where("2 * taken >= size")
            .select("row_key", "place.*")
        )
        keyed_df = docs_df.select(
            F.struct("*").alias("row"), row_key("text", "source").alias("row_key")
        )
        return (
            deduplicate_by_key(keyed_df, ["row_key"])
            .join(selected_df, "row_key")
            .orderBy("slot", "offset")
            .select("row.*")
        )


def assign_cyclic_weights(docs_df: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources in ``docs_df``, sorted by code point with nulls last."""
    sources_df = (
        docs_df.select("source").distinct().withColumn("unnamed", F.isnull("source"))
    )
    ranked_df = add_exclusive_prefix_sum(
        sources_df, F.lit(0), ["unnamed", "source"], F.lit(1), "rank"
    )
    weight_array = F.array(*(F.lit(float(weight)) for weight in weights))
    return ranked_df.select(
        "source",
        F.get(weight_array, (F.col("rank") % len(weights)).cast("int")).alias("weight"),
    )


def _allocate_budget(
    sources_df: DataFrame, budget: float | None, max_epochs: int
) -> DataFrame:
    """Allocate the budget by weight, redistributing the excess until no source exceeds its cap."""
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    words_per_weight = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= weight * words_per_weight)
        total_words, capped_words, uncapped_weight = sources_df.select(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_words_per_weight = (
            ((total_words if budget is None else budget) - capped_words)
            / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_words_per_weight <= words_per_weight:
            return sources_df.withColumn(
                "target", F.least(cap.cast("double"), weight * words_per_weight)
            )
        words_per_weight = next_words_per_weight


def van_der_corput(slot_col: str, bits: int) -> Column:
    """Reverse a slot's bits to get its point in the base-2 van der Corput sequence, scaled by ``2 ** bits``."""
    return F.expr(
        " | ".join(
            [
                "0L",
                *(
                    f"((({slot_col} >> {bit}) & 1) << {bits - 1 - bit})"
                    for bit in range(bits)
                ),
            ]
        )
    )


def _build_schedule(allocations_df: DataFrame) -> DataFrame:
    """Return one row per used ``slot``, with its source's ``first_point`` and its rank within that source as ``block``."""
    total_blocks = allocations_df.select(F.sum("blocks")).first()[0] or 0
    bits = max(total_blocks - 1, 0).bit_length()
    slots_df = (
        allocations_df.sparkSession.range(1 << bits)
        .toDF("slot")
        .withColumn("point", van_der_corput("slot", bits))
    )
    cells_expr = f"explode(sequence(first_point >> {_CELL_BITS}, (first_point + blocks - 1) >> {_CELL_BITS})) AS cell"
    assigned_df = (
        slots_df.withColumn("cell", F.shiftright("point", _CELL_BITS))
        .join(allocations_df.selectExpr("first_point", "blocks", cells_expr), "cell")
        .where("point >= first_point AND point < first_point + blocks")
        .select("slot", "first_point")
    )
    return number_rows(
        assigned_df,
        ["first_point"],
        ["slot"],
        [F.shiftright("slot", bits // 2)],
        "block",
    )


def _split_into_blocks(
    documents_df: DataFrame, allocations_df: DataFrame, block_words: int, seed: int
) -> DataFrame:
    """Reshuffle each source for every epoch and split its first ``quota`` words into blocks."""
    doc_epochs_df = join_skewed(
        documents_df.where("size > 0"), allocations_df, ["source"], "inner"
    ).selectExpr(
        "first_point",
        "quota",
        "row_no",
        "doc_id",
        "row_key",
        "size",
        "explode(sequence(0, epochs - 1)) AS epoch",
    )
    hashed_df = doc_epochs_df.withColumn(
        "draw", F.xxhash64("row_key", "epoch", F.lit(seed))
    ).drop("row_key")
    positioned_df = add_exclusive_prefix_sum(
        hashed_df,
        F.col("first_point"),
        ["epoch", "draw", "row_no"],
        F.col("size"),
        "position",
    )
    return (
        positioned_df.where("position < quota")
        .withColumn("stop", F.expr("least(position + size, quota)"))
        .withColumn(
            "block",
            F.expr(
                f"explode(sequence(position DIV {block_words}, (stop - 1) DIV {block_words}))"
            ),
        )
        .withColumn("first", F.expr(f"greatest(position, block * {block_words})"))
        .selectExpr(
            "first_point",
            "block",
            f"first % {block_words} AS offset",
            "row_no",
            "doc_id",
            "epoch",
            "first - position AS start",
            f"least(stop, (block + 1) * {block_words}) - first AS length",
        )
    )


def plan_mix(
    docs_df: DataFrame,
    weights_df: DataFrame,
    budget: float | None = None,
    max_epochs: int = 3,
    block_words: int = 2048,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``budget`` words (default: the total in ``docs_df``) from ``source`` and ``weight`` rows.

    Each source is used for at most ``max_epochs`` epochs, and any shortfall is redistributed among the
    others by weight. Each source contributes its target, rounded to the nearest word. The plan depends on
    the rows and ``seed``, not on partitioning.

    A null ``text`` has no words, and documents without words are never sampled. A null ``source`` is
    treated like any other source. Sources with a missing or non-positive weight are excluded, and weights
    for a duplicated source are summed. Every row is a separate document, even if its ``doc_id`` is
    null or duplicated. Other columns are ignored. An empty input produces an empty mix.
    Each text is processed whole regardless of length, and must fit in a single task.
    """
    if max_epochs < 1 or block_words < 1:
        raise ValueError("A mix needs at least one epoch and one word per block.")
    documents_df = materialize(
        docs_df.select(
            F.monotonically_increasing_id().alias("row_no"),
            "doc_id",
            row_key("text", "source").alias("row_key"),
            "source",
            F.regexp_count(text_of(), F.lit(WORD_PATTERN)).cast("bigint").alias("size"),
        )
    )
    combined_df = documents_df.selectExpr("source", "size", "0D AS weight").unionByName(
        weights_df.selectExpr(
            "source", "0L AS size", "greatest(double(weight), 0D) AS weight"
        )
    )
    totals_df = combined_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum("weight").alias("weight")
    )
    sources_df = _allocate_budget(materialize(totals_df), budget, max_epochs)

    quotas_df = sources_df.withColumn("quota", F.round("target").cast("bigint")).where(
        "quota > 0"
    )
    block_counts_df = quotas_df.selectExpr(
        "source",
        "quota",
        "int((quota - 1) DIV source_size + 1) AS epochs",
        f"(quota - 1) DIV {block_words} + 1 AS blocks",
    )
    allocations_df = materialize(
        add_exclusive_prefix_sum(
            block_counts_df, F.lit(0), ["source"], F.col("blocks"), "first_point"
        )
    )
    segments_df = _build_schedule(allocations_df).join(
        _split_into_blocks(documents_df, allocations_df, block_words, seed),
        ["first_point", "block"],
    )
    return MixPlan(documents_df, sources_df, segments_df.drop("first_point", "block"))
