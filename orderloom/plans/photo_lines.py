"""End-to-end and single-step transform jobs that convert photo OCR fragments into clean order lines."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators import goods_text, layout
from orderloom.operators.cleaning import clean_fragments
from orderloom.operators.variants import collect_character_map
from orderloom.sinks.outputs import Outputs
from orderloom.sources.inputs import Inputs
from orderloom.workspace import materialize


def clean_text_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert photo text fragments into typed order lines and save them."""
    inputs = Inputs(spark, input_dir)
    lines = clean_fragments(inputs.read("text_lines"), inputs.read("text_variants"))
    return Outputs.at(spark, output_dir)["transform/text_lines"].replace(lines)


def clean_layout_lines(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Like ``clean_text_lines``, but for pages whose OCR output is word bounding boxes instead of fragments."""
    inputs = Inputs(spark, input_dir)
    layout_lines = layout.group_words_into_lines(
        layout.extract_word_boxes(inputs.read("ocr_layout"))
    )
    lines = clean_fragments(
        materialize(layout.convert_to_text_lines(layout_lines)),
        inputs.read("text_variants"),
    )
    return Outputs.at(spark, output_dir)["transform/layout_lines"].replace(lines)


def collect_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Collect each photo's fragments in reading order, as the input to a single model call."""
    return goods_text.collect_text(Inputs(spark, input_dir).read("text_lines"))


def correct_typos(spark: SparkSession, input_dir: str) -> DataFrame:
    """Correct the OCR character errors listed in ``text_variants`` in each fragment."""
    inputs = Inputs(spark, input_dir)
    return goods_text.correct_typos(
        inputs.read("text_lines"),
        collect_character_map(inputs.read("text_variants"), "typo"),
    )


def group_goods_fragments(spark: SparkSession, input_dir: str) -> DataFrame:
    """Concatenate the corrected fragments into one string per item."""
    inputs = Inputs(spark, input_dir)
    return goods_text.group_fragments(
        inputs.read("text_lines"), inputs.read("text_variants")
    )


def parse_goods_text(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse each item's text into code, name, quantity, unit, unit price and subtotal."""
    return goods_text.parse_items(group_goods_fragments(spark, input_dir)).drop(
        "first_pos"
    )
