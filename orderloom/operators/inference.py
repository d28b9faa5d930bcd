"""Batch inference with a caller-supplied function, such as an OCR engine or a language model."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructType

from orderloom.functions.text import trim_space
from orderloom.operators.skew import spread

MODEL_FAILED = "model_failed"

# A task flushes its buffered results to the JVM once they reach this size, regardless of the batch's row count.
MAX_RESULT_BYTES = 1 << 20

TextModel = Callable[[str], str]


def call_per_row(
    df: DataFrame,
    input_column: str,
    func: Callable[[Any], Any],
    result_type: str,
    concurrency: int | None = None,
) -> DataFrame:
    """Apply ``func`` to each value of ``input_column``, replacing that column with ``result`` and a ``failure`` message.

    A call that raises or returns the wrong type fails only its own row. ``concurrency`` sets the number
    of tasks, and therefore the maximum number of concurrent calls; if omitted, rows are not repartitioned.
    Calls are slow and may be non-deterministic, so materialize the result before reusing it.
    """
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)
    passthrough_fields = [field for field in df.schema if field.name != input_column]

    def try_call(value: pa.Scalar) -> tuple[pa.Array, str | None]:
        try:
            return pa.array([func(value.as_py())], arrow_type), None
        except Exception as exc:
            return pa.nulls(1, arrow_type), repr(exc)

    def append_results(
        input_batch: pa.RecordBatch, outcomes: list[tuple]
    ) -> pa.RecordBatch:
        results, failures = zip(*outcomes)
        output_batch = input_batch.drop_columns(input_column).append_column(
            "result", pa.concat_arrays(results)
        )
        return output_batch.append_column("failure", pa.array(failures, pa.string()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buffer, buffer_bytes = [], 0
            for num_processed, (result, failure) in enumerate(
                map(try_call, batch[input_column]), 1
            ):
                buffer.append((result, failure))
                if (
                    buffer_bytes := buffer_bytes + result.get_total_buffer_size()
                ) >= MAX_RESULT_BYTES or num_processed == len(batch):
                    yield append_results(
                        batch[num_processed - len(buffer) : num_processed], buffer
                    )
                    buffer, buffer_bytes = [], 0

    if concurrency:
        df = spread(
            df, *(field.name for field in passthrough_fields), tasks=concurrency
        )
    return df.mapInArrow(
        process_partition,
        StructType(passthrough_fields)
        .add("result", spark_type)
        .add("failure", "string"),
    )


def complete_prompts(
    prompts: DataFrame, model: TextModel, concurrency: int | None = None
) -> DataFrame:
    """Call the model once per distinct ``prompt`` and return ``prompt, reply, error, failure``. Replies are trimmed."""
    distinct_prompts = spread(
        prompts.select("prompt").distinct(), "prompt", tasks=concurrency
    )
    return call_per_row(
        distinct_prompts.selectExpr("prompt", "prompt AS question"),
        "question",
        model,
        "string",
    ).select(
        "prompt",
        trim_space("result").alias("reply"),
        F.when(F.col("result").isNull(), MODEL_FAILED).alias("error"),
        "failure",
    )
