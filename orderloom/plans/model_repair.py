"""Transform-stage jobs that query a language model or process its logged replies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators import prompts, replies
from orderloom.operators.headers import merge_header_saves
from orderloom.operators.inference import TextModel, complete_prompts
from orderloom.operators.line_schema import STANDARD_SCHEMA
from orderloom.operators.lines import cast_amount_cells
from orderloom.operators.reply_audit import FAITHFUL, audit_replies
from orderloom.operators.skew import join_skewed
from orderloom.operators.tables import unfold_rows
from orderloom.operators.validation import VALID
from orderloom.plans.table_lines import build_named_rows, build_triaged_rows
from orderloom.schemas import LINE_KEY
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize, run_concurrently


def query_model_with_cache(
    requests: DataFrame,
    model: TextModel,
    outputs: Outputs,
    concurrency: int | None = None,
) -> DataFrame:
    """Add the model's ``reply`` or ``error`` to rows with a caller-defined ``prompt`` column.

    Each distinct prompt is sent once and its reply is cached. A rerun with the same outputs sends
    only new or previously failed prompts. Failed prompts are stored as rejects until they are retried.
    """
    requests = materialize(requests)
    cache = outputs["model/completions"]
    responses = complete_prompts(
        cache.missing(requests.select("prompt").distinct()), model, concurrency
    )
    responses = materialize(responses.withColumn("replied_at", F.current_timestamp()))
    cache.append(responses.where("error IS NULL"))
    failures = outputs["rejects/prompts"].replace(responses.where("error IS NOT NULL"))
    return join_skewed(requests, cache.read().union(failures), ["prompt"])


def complete_faulty_rows(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: TextModel,
    template: str,
    concurrency: int | None = None,
) -> DataFrame:
    """Send a custom prompt to ``model`` for each invalid table row, and save the replies and failures.

    ``template`` may reference ``{row_class}`` and any of the seven line columns, such as ``{quantity}``.
    """
    invalid_rows = build_triaged_rows(Inputs(spark, input_dir)).where(
        F.col("row_class") != VALID
    )
    requests = invalid_rows.select(
        *LINE_KEY, prompts.fill_template(template).alias("prompt")
    )
    responses = query_model_with_cache(
        requests, model, Outputs.at(spark, output_dir), concurrency
    )
    return responses.select(*LINE_KEY, "prompt", "reply", "error")


def _read_logged_replies(spark: SparkSession, input_dir: str) -> DataFrame:
    return Inputs(spark, input_dir).read("model_replies")


def _build_all_prompts(triaged: DataFrame, inputs: Inputs) -> DataFrame:
    document_prompts = prompts.build_goods_prompts(inputs.read("text_lines"))
    document_prompts = document_prompts.union(
        prompts.build_header_prompts(inputs.deliveries("raw_headers"))
    )
    return prompts.build_row_prompts(triaged).unionByName(
        document_prompts, allowMissingColumns=True
    )


def save_table_lines(
    triaged: DataFrame, reply_log: DataFrame, outputs: Outputs
) -> DataFrame:
    """Repair triaged rows using logged replies and save them as typed lines; record unrepaired rows as rejects."""
    repaired = materialize(replies.repair_rows(triaged, reply_log))
    unrepaired = repaired.where("source = 'unrepaired'").withColumn(
        "cells", F.array(*STANDARD_SCHEMA.names)
    )
    saved_lines, _ = run_concurrently(
        outputs.spark,
        lambda: outputs["transform/table_lines_by_model"].replace(
            cast_amount_cells(repaired)
        ),
        lambda: outputs["rejects/unrepaired_rows"].replace(unrepaired),
    )
    return saved_lines


def _save_text_lines(reply_log: DataFrame, outputs: Outputs) -> DataFrame:
    latest_replies = materialize(replies.get_latest_goods_replies(reply_log))
    saved_lines, _ = run_concurrently(
        outputs.spark,
        lambda: outputs["transform/text_lines_by_model"].replace(
            cast_amount_cells(replies.explode_goods_lines(latest_replies))
        ),
        lambda: outputs["rejects/unparsed_documents"].replace(
            latest_replies.where("winner IS NULL")
        ),
    )
    return saved_lines


def repair_with_model(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    model: TextModel,
    concurrency: int | None = None,
) -> DataFrame:
    """Use ``model`` to realign rows, fill missing cells, parse photo text and normalize headers.

    Log the replies with the ``model_replies`` schema and save the lines and headers parsed from
    them. Return one row per document with its header and its line counts by source.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    triaged = materialize(build_triaged_rows(inputs))
    responses = query_model_with_cache(
        _build_all_prompts(triaged, inputs), model, outputs, concurrency
    )
    reply_id = F.xxhash64("doc_id", "task", "row_pos", "sub_pos")
    reply_log = outputs["model/replies"].replace(
        responses.withColumn("reply_id", reply_id)
    )
    table_lines, text_lines, headers = run_concurrently(
        spark,
        lambda: save_table_lines(triaged, reply_log, outputs),
        lambda: _save_text_lines(reply_log, outputs),
        lambda: outputs["transform/headers_by_model"].replace(
            replies.parse_header_replies(reply_log)
        ),
    )
    line_sources = table_lines.select("doc_id", "source").union(
        text_lines.selectExpr("doc_id", "'model'")
    )
    count_exprs = {
        f"{source}_lines": F.count_if(F.col("source") == source)
        for source in ("kept", "model", "unrepaired")
    }
    line_counts = line_sources.groupBy("doc_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    return line_counts.join(headers.drop("reply_id"), "doc_id", "full").fillna(
        0, list(count_exprs)
    )


def model_prompts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return all prompts that ``repair_with_model`` would send, so inference can be run externally."""
    inputs = Inputs(spark, input_dir)
    return _build_all_prompts(build_triaged_rows(inputs), inputs)


def clean_table_lines_by_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair invalid table rows using logged model replies and save the lines; record unrepaired rows for retry."""
    inputs = Inputs(spark, input_dir)
    return save_table_lines(
        build_triaged_rows(inputs),
        inputs.read("model_replies"),
        Outputs.at(spark, output_dir),
    )


def clean_text_lines_by_model(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the goods lists in logged model replies as typed lines; record documents with no usable reply as rejects."""
    return _save_text_lines(
        _read_logged_replies(spark, input_dir), Outputs.at(spark, output_dir)
    )


def normalize_header_by_model(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse the customer, order date and status from logged model replies."""
    return replies.parse_header_replies(_read_logged_replies(spark, input_dir))


def extract_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the JSON value from each logged reply, ignoring any surrounding text."""
    return replies.extract_json(_read_logged_replies(spark, input_dir)).select(
        "reply_id", "kind", "json_text", "element_count"
    )


def extract_fenced_json(spark: SparkSession, input_dir: str) -> DataFrame:
    """Extract the JSON value from each logged reply's Markdown code fence, falling back to the whole reply."""
    return replies.extract_fenced_json(_read_logged_replies(spark, input_dir)).select(
        "reply_id", "fenced", "kind", "json_text"
    )


def reply_to_row(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each logged row-repair reply into the seven line columns."""
    return replies.parse_row_replies(_read_logged_replies(spark, input_dir)).drop(
        "replied_at"
    )


def model_reply_health(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report how often model calls failed or returned unusable text, per task and day."""
    return replies.summarize_reply_health(_read_logged_replies(spark, input_dir))


def audit_model_replies(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each logged reply against its source data and reject replies that hallucinate or omit values.

    Replies that pass are saved to ``model/faithful_replies``, a drop-in replacement for the ``model_replies`` input.
    """
    inputs = Inputs(spark, input_dir)
    outputs = Outputs.at(spark, output_dir)
    rows = unfold_rows(build_named_rows(inputs.read("raw_rows")))
    header_fields = merge_header_saves(inputs.deliveries("raw_headers"))
    audited = materialize(
        audit_replies(
            inputs.read("model_replies"),
            rows,
            inputs.deliveries("text_lines"),
            header_fields,
        )
    )
    run_concurrently(
        spark,
        lambda: outputs["model/faithful_replies"].replace(
            audited.where(F.col("verdict") == FAITHFUL)
        ),
        lambda: outputs["rejects/replies"].replace(
            audited.where(F.col("verdict") != FAITHFUL)
        ),
    )
    return audited.select("reply_id", "doc_id", "task", "verdict", "invented", "lost")
