"""Jobs that run each corpus operator on a full input table and report one compact row per item.

The input directory contains ``documents.parquet`` (``doc_id``, ``text``, ``source``), ``labels.parquet``
(``doc_id``, ``toxic``), ``pages.parquet`` (``page_id``, ``url``, ``html``) and ``embeddings.parquet``
(``vec_id``, ``embedding``). Each job reads only what it needs. Reports contain checksums instead of
texts and token ids, so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import (
    mixing,
    near_duplicates,
    packing,
    pii,
    quality,
    sharding,
    spelling_variants,
    token_files,
    toxicity,
    vector_duplicates,
    warc,
    whitening,
)
from orderloom.llm.fingerprints import add_fingerprints
from orderloom.llm.frames import large_literal
from orderloom.llm.minhash import MinHash
from orderloom.llm.pii_examples import generate_synthetic_examples
from orderloom.llm.pii_patterns import PII_KINDS
from orderloom.llm.projections import CollisionCounting
from orderloom.workspace import new_scratch_path

# Weights assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (1, 2, 3)


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the holdout set, the third of ids whose labels are reserved for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def train_toxicity_model(spark: SparkSession, input_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    labels_df = (
        read_table(spark, input_dir, "labels")
        .select("doc_id", "toxic")
        .where(~is_held_out())
    )
    return toxicity.train_toxicity(read_table(spark, input_dir, "documents"), labels_df)


def shard_documents(spark: SparkSession, input_dir: str, shards: int = 24) -> DataFrame:
    """Assign each document a shard and slot, so that shard row counts differ by at most one.

    ``size`` is the text's size in bytes plus 8 for its id. ``law`` names the quantity being balanced.
    With bounded loads a row's shard depends on the other rows, so ``grown_shard``, its assignment after
    adding one more shard, is null.
    """
    sharded_df = sharding.assign_shards(
        read_table(spark, input_dir, "documents").select("doc_id", "text"), shards
    )
    return sharded_df.selectExpr(
        "doc_id",
        "octet_length(coalesce(text, '')) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
        "home_shard",
    )


def check_quality(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's basic metrics, whether it fails on length or repetition, and whether it passes all rules."""
    metrics = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    checked_df = quality.apply_rules(
        read_table(spark, input_dir, "documents"), report=metrics
    )
    return checked_df.selectExpr(
        "doc_id",
        *metrics,
        "n_words < 50 OR 2 * n_repeat_words > n_words AS base_failed",
        "kept",
    )


def fingerprint_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each document's fingerprint for comparison with later versions."""
    return add_fingerprints(read_table(spark, input_dir, "documents")).select(
        "doc_id", "n_paragraphs", "fingerprint"
    )


def pack_sequences(
    spark: SparkSession, input_dir: str, capacity: int = 2048
) -> DataFrame:
    """Pack documents into sequences of ``capacity`` tokens and report the position of each document piece."""
    pieces_df = packing.pack_documents(
        read_table(spark, input_dir, "documents"), capacity, end_id=0
    )
    return pieces_df.selectExpr(
        "doc_id",
        "piece",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "sequence_id",
        "offset",
    )


def group_near_duplicates(
    spark: SparkSession, input_dir: str, shingle_words: int = 4
) -> DataFrame:
    """Label each document with the smallest id in its near-duplicate group, and flag the one with that id as kept."""
    groups_df = near_duplicates.find_near_duplicates(
        read_table(spark, input_dir, "documents"), MinHash(shingle_words)
    )
    return groups_df.selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def rate_toxicity(
    spark: SparkSession, input_dir: str, threshold: float = toxicity.DEFAULT_THRESHOLD
) -> DataFrame:
    """Report each document's toxicity score, prediction and toxic spans, and whether its label was held out."""
    scored_df = toxicity.score_toxicity(
        read_table(spark, input_dir, "documents"),
        train_toxicity_model(spark, input_dir),
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= threshold).cast("int").alias("predicted"),
        F.expr(
            "array_join(transform(toxic_spans, span -> concat_ws(':', span.start, span.end)), ',') AS spans"
        ),
    )


def mix_sources(spark: SparkSession, input_dir: str) -> DataFrame:
    """Plan a mix by ``SOURCE_WEIGHTS`` and report each document's sampled word count, first slot and source target."""
    docs_df = read_table(spark, input_dir, "documents")
    return mixing.plan_mix(
        docs_df, mixing.assign_cyclic_weights(docs_df, SOURCE_WEIGHTS)
    ).usage()


def find_personal_data(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a checksum of the pattern-matched spans."""
    pii_df = pii.find_pii(
        read_table(spark, input_dir, "documents"),
        pii.train_pii(generate_synthetic_examples(spark)),
    )
    pattern_spans = "filter(pii_spans, span -> span.found_by = 'pattern')"

    def format_spans(spans_expr: str) -> str:
        return f"array_join(transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter({pattern_spans}, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PII_KINDS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('pii_spans')} AS spans",
    )


def archive_pages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages to ``<output_dir>/warc``, then read them back and report each payload's size and digest."""
    warc_dir = f"{output_dir or new_scratch_path(spark, 'output')}/warc"
    records_df = warc.read_records(
        warc.write_archives(read_table(spark, input_dir, "pages"), warc_dir), warc_dir
    )
    digests_df = records_df.selectExpr(
        "* EXCEPT (url, payload)",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
    )
    resolved_df = warc.resolve_revisits(digests_df, ["payload_bytes", "payload_digest"])
    return resolved_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def export_token_ids(
    spark: SparkSession, input_dir: str, output_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write token ids to ``<output_dir>/token_ids``, then read them back and summarize them per document."""
    token_dir = f"{output_dir or new_scratch_path(spark, 'output')}/token_ids"
    index = token_files.write_token_files(
        read_table(spark, input_dir, "documents"), token_dir, end_id
    )
    stored_df = token_files.read_token_files(index, token_dir)
    return stored_df.selectExpr(
        "doc_id", "start", "length(ids) DIV 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def group_duplicate_embeddings(
    spark: SparkSession, input_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Report each embedding's cosine near-duplicate count, its group's smallest id, and whether it has that id."""
    embeddings_df = read_table(spark, input_dir, "embeddings")
    return vector_duplicates.find_duplicate_vectors(
        embeddings_df, CollisionCounting(threshold)
    )


def whiten_embeddings(
    spark: SparkSession,
    input_dir: str,
    components: int = 8,
    scale: int = 1024,
    zero_point: int = 100_000,
) -> DataFrame:
    """Return one row per embedding and leading ``component``, with its ``whitened`` value and fit metrics.

    Entries are quantized to fixed point as ``floor(scale * entry) + zero_point``, so that sums over the ``n``
    vectors are exact. This makes ``deviation`` an exact checksum: ``n`` squared times a vector's squared
    distance from the mean, or null on bigint overflow. A vector is dropped if any of its entries cannot be
    quantized, or if ``fit_whitening`` excludes it.
    """
    quantize_expr = f"if(abs(double(entry)) < {2**62 / scale}D, floor({scale} * double(entry)) + {zero_point}, NULL)"
    vectors_df = read_table(spark, input_dir, "embeddings").selectExpr(
        "vec_id", f"transform(embedding, entry -> {quantize_expr}) AS embedding"
    )
    model = whitening.fit_whitening(vectors_df, components)
    count = F.lit(model.count).cast("bigint")
    sums = large_literal(list(map(int, model.sums)), "array<bigint>")
    diffs = F.zip_with(
        "embedding",
        sums,
        lambda entry, total: F.try_subtract(F.try_multiply(count, entry), total),
    )
    deviation = F.aggregate(
        diffs,
        F.expr("0L"),
        lambda acc, diff: F.try_add(acc, F.try_multiply(diff, diff)),
    )
    whitened_df = whitening.whiten(vectors_df, model).select(
        "vec_id", deviation.alias("deviation"), "whitened"
    )
    return whitened_df.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        count.alias("n"),
        "deviation",
        "whitened",
        F.get(large_literal(model.explained.tolist(), "array<double>"), "place").alias(
            "explained"
        ),
        F.lit(whitening.identity_error(vectors_df, model))
        .cast("double")
        .alias("identity_error"),
    )


def group_spelling_variants(
    spark: SparkSession, input_dir: str, min_length: int = 5
) -> DataFrame:
    """Map each recurring word to the more frequent spelling it is likely a variant of, and to that spelling's root."""
    words_df = spelling_variants.extract_words(
        read_table(spark, input_dir, "documents"), min_length
    )
    return spelling_variants.group_spellings(words_df, min_length)
