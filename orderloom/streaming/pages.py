"""Streaming job that buffers OCR pages until their document is complete."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.pages import html_table_rows, find_oversized_tables
from orderloom.operators.skew import join_skewed, build_key_filter
from orderloom.sinks.batches import BatchedTable
from orderloom.sinks.outputs import Outputs
from orderloom.streaming.landing import StreamingQueryChain, Landing, deduplicate_stream
from orderloom.workspace import run_concurrently

_PAGE_KEY = ["doc_id", "page_no"]


def page_tallies(pages_df: DataFrame) -> DataFrame:
    """Aggregate deduplicated pages into five statistics per document, regardless of its page count."""
    return pages_df.groupBy("doc_id").agg(
        F.expr("int(count(*)) AS pages_seen"),
        F.expr("max(page_count) AS pages_expected"),
        F.expr("count_if(page_no > 0) AS numbered_pages"),
        F.expr("max(page_no) AS last_page"),
        F.expr("sum(row_count) AS row_count"),
    )


def page_status(stats_df: DataFrame, pages_table: BatchedTable) -> DataFrame:
    """Return whether each document has all pages up to its maximum ``page_count``, and its ``row_count`` if so.

    The aggregates in ``stats_df`` are sufficient unless a document has more pages than expected, since an
    extra page may mask a missing one. ``pages_table`` is read only for those documents.
    """
    ambiguous_df = stats_df.where(
        "pages_expected BETWEEN 1 AND numbered_pages - 1"
    ).select("doc_id", "pages_expected")
    if ambiguous_df.isEmpty():
        counts_df = stats_df.withColumn("due_pages", F.lit(None))
    else:
        pages_df = join_skewed(
            build_key_filter(ambiguous_df, "doc_id")(pages_table.read()),
            ambiguous_df,
            ["doc_id"],
            "inner",
        )
        in_range_df = pages_df.groupBy("doc_id").agg(
            F.expr("count_if(page_no BETWEEN 1 AND pages_expected) AS due_pages")
        )
        counts_df = stats_df.join(in_range_df, "doc_id", "left")
    in_range_sql = (
        "coalesce(due_pages, if(last_page = pages_expected, numbered_pages, 0))"
    )
    status_df = counts_df.withColumn(
        "complete", F.expr(f"{in_range_sql} > 0 AND {in_range_sql} = pages_expected")
    )
    return status_df.selectExpr(
        "doc_id",
        "pages_seen",
        "pages_expected",
        "complete",
        "if(complete, row_count, NULL) AS row_count",
    )


def stream_page_assembly(landing: Landing, outputs: Outputs) -> StreamingQueryChain:
    """Publish a document's rows to ``extract/raw_rows`` once all of its pages have arrived.

    The first query parses each page once, stages its rows in ``extract/seen_rows`` and commits the page to
    ``parsed/pages``. The second maintains ``page_tallies`` in streaming state and publishes the rows, so a
    document of any size is distributed across tasks and can stay pending indefinitely. ``extract/page_status``
    tracks each document's progress. If a later page raises the expected page count, the rows are retracted.
    Each micro-batch rewrites only the buckets of the documents for which it contains pages.
    """
    batches = outputs.batches("parsed")
    pages_table = outputs["parsed/pages"]
    staging_table = outputs["extract/seen_rows"]

    def parse_pages(pages_df: DataFrame, batch_id: int) -> None:
        if batch_id in batches:
            return
        new_rows_df = staging_table.upsert(html_table_rows(pages_df, strict=False))
        counts_df = new_rows_df.groupBy(*_PAGE_KEY).agg(F.count("*").alias("row_count"))
        with batches.adding(batch_id) as batch:
            run_concurrently(
                outputs.spark,
                lambda: pages_table.write(
                    pages_df.join(counts_df, _PAGE_KEY, "left").fillna(
                        0, ["row_count"]
                    ),
                    batch,
                ),
                lambda: outputs["rejects/tables"].upsert(
                    find_oversized_tables(new_rows_df)
                ),
            )

    def publish_complete_documents(stats_df: DataFrame, batch_id: int) -> None:
        status_df = outputs["extract/page_status"].upsert(
            page_status(stats_df, pages_table)
        )
        complete_df = status_df.where("complete").select("doc_id")
        rows_df = join_skewed(
            staging_table.read(near=complete_df).where("cells IS NOT NULL"),
            complete_df,
            ["doc_id"],
            "left_semi",
        )
        outputs["extract/raw_rows"].upsert(rows_df, replacing=stats_df.select("doc_id"))

    def start_stats_query(pages_df: DataFrame) -> StreamingQuery:
        return landing.start(
            "page_tallies", page_tallies(pages_df), publish_complete_documents, outputs
        )

    pages_df = deduplicate_stream(
        landing.deliveries("ocr_pages").drop("texts"), _PAGE_KEY
    )
    return landing.follow(
        landing.start("page_rows", pages_df, parse_pages, outputs),
        pages_table,
        start_stats_query,
    )
