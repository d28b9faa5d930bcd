"""A language model's logged replies as repaired rows, order lines and headers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.dates import utc_day
from orderloom.functions.json_text import (
    between_outer_brackets,
    decode_json,
    has_fence,
    inside_fence,
)
from orderloom.operators.headers import HEADER_KEYS, STATUS_WORDS
from orderloom.operators.line_schema import STANDARD
from orderloom.operators.validation import MISALIGNED, MISSING
from orderloom.schemas import LINE_KEY

REALIGN = "realign"
FILL = "fill"
GOODS = "goods"
HEADER = "header"


def repair_task() -> Column:
    """The task that a triaged row calls for; null for a valid row."""
    return F.expr(
        f"CASE row_class WHEN '{MISALIGNED}' THEN '{REALIGN}' WHEN '{MISSING}' THEN '{FILL}' END"
    )


def _with_json(replies: DataFrame, candidate: Column, keys: list[str]) -> DataFrame:
    found = replies.withColumn("candidate", candidate).withColumn(
        "json", decode_json("candidate", keys)
    )
    json_text = "if(json.kind IS NULL, NULL, candidate) AS json_text"
    return found.selectExpr("* EXCEPT (candidate, json)", "json.*", json_text)


def extract_json(replies: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add the ``json_text`` between a reply's outer brackets and the fields of ``decode_json``.

    Nothing is repaired: text that is not strict JSON gives nulls.
    """
    return _with_json(replies, between_outer_brackets("reply"), keys or [])


def extract_fenced_json(replies: DataFrame) -> DataFrame:
    """As ``extract_json``, for the text inside a Markdown fence or, unless ``fenced``, the whole reply."""
    reply = F.col("reply")
    return _with_json(
        replies.withColumn("fenced", has_fence(reply)), inside_fence(reply), []
    )


def _cells(members: str, if_absent: str) -> list[str]:
    """SQL for the seven cells from the decoded ``members`` of an object."""
    return [
        f"if({members}[{at}].type = 'absent', {if_absent}, {members}[{at}].text) AS {name}"
        for at, name in enumerate(STANDARD.names)
    ]


def _latest(payload: str, usable: str = "true") -> Column:
    """The ``reply_id`` and ``payload`` of a group's newest usable reply, as ``winner``."""
    return F.expr(
        f"max_by(struct(reply_id, {payload}), if({usable}, struct(replied_at, reply_id), NULL)) AS winner"
    )


def reply_rows(replies: DataFrame) -> DataFrame:
    """The seven cells that each usable row repair proposes. A key that the model left out gives ``0``."""
    decoded = extract_json(
        replies.where(F.col("task").isin(REALIGN, FILL)), STANDARD.titles
    )
    usable = decoded.where(
        f"get(objects, 0).position = 0 AND (kind = 'object' OR task = '{REALIGN}')"
    )
    cells = _cells("objects[0].members", if_absent="'0'")
    return usable.selectExpr(
        "reply_id", "doc_id", "task", "row_pos", "sub_pos", *cells, "replied_at"
    )


def repair_rows(triaged: DataFrame, replies: DataFrame) -> DataFrame:
    """Replace each faulty row by the newest usable reply for it, unchecked.

    ``source`` is ``kept`` for a valid row, ``model`` for a replaced one and otherwise ``unrepaired``.
    """
    winners = (
        reply_rows(replies)
        .groupBy(*LINE_KEY, "task")
        .agg(_latest(", ".join(STANDARD.names)))
    )
    return (
        triaged.withColumn("task", repair_task())
        .join(winners, [*LINE_KEY, "task"], "left")
        .selectExpr(
            *LINE_KEY,
            *(
                f"if(winner IS NULL, {name}, winner.{name}) AS {name}"
                for name in STANDARD.names
            ),
            "row_class",
            "CASE WHEN task IS NULL THEN 'kept' WHEN winner IS NULL THEN 'unrepaired' ELSE 'model' END AS source",
            "winner.reply_id",
        )
    )


def goods_replies(replies: DataFrame) -> DataFrame:
    """Per document asked about its goods, the ``reply_count`` and the newest list as ``winner``, if any."""
    decoded = extract_json(replies.where(F.col("task") == GOODS), STANDARD.titles)
    return decoded.groupBy("doc_id").agg(
        _latest("objects", "kind = 'array'"), F.count("*").alias("reply_count")
    )


def goods_lines(documents: DataFrame) -> DataFrame:
    """One line of text cells per object in the winning lists of ``goods_replies``."""
    entries = documents.selectExpr(
        "doc_id", "winner.reply_id", "posexplode(winner.objects) AS (idx, entry)"
    )
    return entries.selectExpr(
        "doc_id", "idx", *_cells("entry.members", if_absent="NULL"), "reply_id"
    )


def reply_headers(replies: DataFrame) -> DataFrame:
    """Each document's header from its newest usable reply. Only the two known statuses are let through."""
    fields = list(HEADER_KEYS)
    decoded = extract_json(replies.where(F.col("task") == HEADER), fields)
    winners = decoded.groupBy("doc_id").agg(
        _latest("get(objects, 0).members AS members", "kind = 'object'")
    )
    values = [
        f"if(winner.members[{at}].type = 'string', winner.members[{at}].text, NULL) AS {field}"
        for at, field in enumerate(fields)
    ]
    status = F.col("status")
    headers = winners.selectExpr("doc_id", *values, "winner.reply_id")
    return headers.withColumn("status", F.when(status.isin(*STATUS_WORDS), status))


def reply_health(replies: DataFrame) -> DataFrame:
    """Per task and UTC day: how many calls failed, gave JSON, or gave something else."""
    return (
        extract_json(replies)
        .groupBy("task", utc_day("replied_at").alias("reply_day"))
        .agg(
            F.expr("count(*) AS calls"),
            F.expr("count(DISTINCT doc_id) AS doc_count"),
            F.expr("count(error) AS failed"),
            F.expr("count_if(error IS NULL AND kind IS NOT NULL) AS parsed"),
            F.expr("count_if(error IS NULL AND kind IS NULL) AS unparsed"),
        )
    )
