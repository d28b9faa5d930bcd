"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output, and the input directory. All but the
last preserve their input columns. Extra columns may have any name, texts are never truncated as
long as they fit in a task, and an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import jobs, mixing, near_duplicates, packing, pii, toxicity
from orderloom.llm.pii_examples import generate_synthetic_examples
from orderloom.workspace import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scored 0.7 or higher by a toxicity model trained on the labelled documents in ``sf_dir``.

    Null text is scored as an empty string. Duplicate rows are either all kept or all dropped.
    """
    return toxicity.drop_toxic(docs, jobs.train_toxicity_model(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the smallest id per cluster.

    Null and empty texts never count as near-duplicates, null ids sort last, and duplicate rows are reduced to one.
    """
    return near_duplicates.drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, and recompute ``n_chars`` where both it and the text are non-null.

    No rows are dropped: nulls stay null, and duplicate rows are redacted identically.
    """
    redacted = pii.redact_pii(docs, pii.train_pii(generate_synthetic_examples(spark)))
    if "n_chars" not in docs.columns:
        return redacted
    updated_n_chars = F.nvl2(
        "n_chars", F.coalesce(F.length("text"), "n_chars"), F.col("n_chars")
    )
    return redacted.withColumn("n_chars", updated_n_chars)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document appears zero to three times with its original id.

    Null is treated as a separate source, and duplicate rows as separate documents. Texts with no words are dropped.
    """
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    ).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents' token ids as chunks packed into sequences of 2,048 tokens.

    Null or empty text yields only the end-of-document id. Duplicate rows are each packed.
    """
    # The mixing stage already shuffled and interleaved the sources; redistributing the documents would undo that.
    return packing.pack_documents(docs, already_mixed=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing intermediate results as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)
