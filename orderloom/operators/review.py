"""Merge review decisions into routed items."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.catalog import get_names_by_product_id
from orderloom.operators.matching import REVIEW
from orderloom.operators.skew import join_skewed, collect_in_order
from orderloom.schemas import ITEM_KEY

# True for items whose match was rejected in review.
IS_OVERRULED_SQL = "state IN ('corrected', 'dropped')"


def current_decisions(decisions: DataFrame) -> DataFrame:
    """Return the latest decision and the ``decision_count`` for each item. Also supports streaming DataFrames.

    Only ``drop`` decisions and ``assign`` decisions with a ``product_id`` are considered.
    """
    latest_sql = "max_by(struct(decision_id, verdict, product_id, quantity, decided_at), struct(decided_at, decision_id))"
    return (
        decisions.where(
            "verdict = 'drop' OR (verdict = 'assign' AND product_id IS NOT NULL)"
        )
        .groupBy(*ITEM_KEY)
        .agg(F.expr(f"{latest_sql} AS latest"), F.expr("count(*) AS decision_count"))
        .select(*ITEM_KEY, "latest.*", "decision_count")
    )


def with_assigned_product(lines: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join each indexed line to its latest decision, setting ``assigned_id`` if that decision assigns a product."""
    latest_decisions = current_decisions(decisions).selectExpr(
        *ITEM_KEY,
        "decision_id",
        "decided_at",
        "if(verdict = 'assign', product_id, NULL) AS assigned_id",
        "if(verdict = 'assign', quantity, NULL) AS assigned_quantity",
    )
    return lines.join(latest_decisions, list(ITEM_KEY), "left")


def apply_decisions(items: DataFrame, decisions: DataFrame) -> DataFrame:
    """Set the post-review ``state``, ``product_id`` and ``quantity`` of routed items.

    The state is ``confirmed``, ``corrected`` or ``dropped`` for items with a decision, and otherwise ``open``
    or ``auto`` depending on the route. Open and dropped items have a null ``product_id``. Pre-review values
    are preserved in ``matched_id`` and ``ordered_quantity``. Duplicate decisions do not affect the result.
    """
    state_sql = f"""CASE WHEN decision_id IS NULL THEN if(route = '{REVIEW}', 'open', 'auto')
                     WHEN assigned_id IS NULL THEN 'dropped'
                     WHEN assigned_id = product_id THEN 'confirmed' ELSE 'corrected' END AS state"""
    return (
        with_assigned_product(items, decisions)
        .selectExpr(
            "*", state_sql, "product_id AS matched_id", "quantity AS ordered_quantity"
        )
        .withColumns(
            {
                "product_id": F.expr("if(state = 'auto', product_id, assigned_id)"),
                "quantity": F.coalesce("assigned_quantity", "quantity"),
            }
        )
        .drop("assigned_id", "assigned_quantity")
    )


def find_orphaned_decisions(decisions: DataFrame, items: DataFrame) -> DataFrame:
    """Return decisions that reference nonexistent items, with a ``reason`` column."""
    return join_skewed(
        decisions, items.select(*ITEM_KEY), ITEM_KEY, "left_anti"
    ).withColumn("reason", F.lit("unknown_item"))


def rebuild_orders(reviewed_items: DataFrame, catalog: DataFrame) -> DataFrame:
    """Aggregate the output of ``apply_decisions`` into nested orders, each with an ``outcome``.

    An order is ``held`` if any item is open, ``cancelled`` if all items are dropped, and otherwise
    ``released``. ``items`` excludes open and dropped items, while ``prices`` excludes only dropped ones.
    Corrected items use the name of the assigned product.
    """
    join_keys = ["catalog_id", "product_id"]
    joined = join_skewed(
        reviewed_items,
        get_names_by_product_id(catalog).withColumnRenamed("name", "assigned_name"),
        join_keys,
    )
    items = joined.withColumns(
        {
            "matched_name": F.expr(
                "if(state = 'corrected', assigned_name, matched_name)"
            ),
            "prices": F.expr("if(state = 'dropped', 0D, price)"),
            "open_count": F.expr("double(state = 'open')"),
            "dropped_count": F.expr("double(state = 'dropped')"),
        }
    )
    item_struct = F.struct(
        "idx", "product_id", "matched_name", "original_input", "quantity"
    )
    accepted_item = F.when(~F.col("state").isin("open", "dropped"), item_struct)
    orders = collect_in_order(
        items,
        ["doc_id"],
        "idx",
        accepted_item,
        "items",
        ["prices", "open_count", "dropped_count"],
    )
    return orders.selectExpr(
        "doc_id",
        """CASE WHEN open_count > 0 THEN 'held' WHEN dropped_count = size(items) THEN 'cancelled'
                ELSE 'released' END AS outcome""",
        "prices",
        "bigint(open_count) AS open_count",
        "bigint(dropped_count) AS dropped_count",
        "array_compact(items) AS items",
    )
