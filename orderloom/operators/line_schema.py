"""The columns of an order line and the rules for their cells. Supply your own to read other forms."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import CHINESE, product_codes, tokens

Rule = Callable[[Column], Column]


def matches(pattern: str) -> Rule:
    """A rule that a cell passes if the Java regular expression is found in it."""
    return lambda cell: cell.rlike(pattern)


def at_most(characters: int) -> Rule:
    """A rule on a cell's length in code points."""
    return lambda cell: F.length(cell) <= characters


is_short_number = matches(r"\A\p{Nd}{1,4}\z")
is_unsigned_number = matches(r"\A(\p{Nd}++\.?\p{Nd}*+|\.\p{Nd}++)\z")
has_letter = matches(r"\p{L}")
has_chinese = matches(CHINESE)


@dataclass(frozen=True)
class LineColumn:
    """One column: its ``name`` here, its printed ``title`` and the ``rule`` for a non-null cell.

    ``parts`` cuts the cell into one piece per product. A row holds several products if a column
    with ``reveals_split`` has several parts. A label is then numbered instead of being cut.
    """

    name: str
    title: str
    rule: Rule
    parts: Callable[[Column], Column] = tokens
    reveals_split: bool = True
    is_label: bool = False

    def passes(self) -> Column:
        """Whether this column's cell is null or meets the rule; never null."""
        cell = F.col(self.name)
        return cell.isNull() | self.rule(cell).eqNullSafe(True)


@dataclass(frozen=True)
class LineSchema:
    """The columns of a goods table, left to right."""

    columns: tuple[LineColumn, ...]

    def __getitem__(self, name: str) -> LineColumn:
        return self.columns[self.names.index(name)]

    @property
    def names(self) -> list[str]:
        """The column names."""
        return [column.name for column in self.columns]

    @property
    def titles(self) -> list[str]:
        """The printed titles."""
        return [column.title for column in self.columns]

    def with_rule(self, name: str, rule: Rule) -> "LineSchema":
        """This schema with another rule for one column."""
        changed = replace(self[name], rule=rule)
        return LineSchema(
            tuple(changed if column.name == name else column for column in self.columns)
        )

    def with_column(self, column: LineColumn) -> "LineSchema":
        """This schema with one more column on the right."""
        return LineSchema((*self.columns, column))


# The standard goods table. ``price`` is the line's subtotal.
STANDARD = LineSchema(
    (
        LineColumn("line_no", "項次", is_short_number, is_label=True),
        LineColumn("code", "品號", has_letter, parts=product_codes),
        LineColumn("name", "品名", has_chinese, reveals_split=False),
        LineColumn("quantity", "數量", is_unsigned_number),
        LineColumn("unit", "單位", at_most(4)),
        LineColumn("unit_price", "單價", is_unsigned_number),
        LineColumn("price", "小計", is_unsigned_number),
    )
)
