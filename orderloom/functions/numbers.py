"""Parse numbers from order cells using built-in Spark expressions. Cell text is never executed as code."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderloom.functions.text import WHITE_SPACE

# Full-width digits and operator variants, with their ASCII equivalents.
WIDE_DIGITS = "０１２３４５６７８９"
ASCII_DIGITS = "0123456789"
WRITTEN_OPERATORS = "×xX＋－（）"
ASCII_OPERATORS = "***+-()"

# Longer cells are treated as free text or noise rather than quantities.
MAX_EXPRESSION_LENGTH = 200

# Maximum allowed difference between quantity * unit price and the subtotal.
AMOUNT_TOLERANCE = 0.01

# Fast path: nearly every cell matches this and only needs a cast.
_PLAIN_NUMBER = r"r'\A[0-9]{1,20}(\.[0-9]{1,20})?\z'"

# Most remaining cells are words, which this pattern rejects early.
_INVALID_LETTER = r"r'[\p{L}&&[^xX]]'"

# Evaluates arithmetic as a fold over the tokens of ``text``. The state holds ``total + term``, the
# pending operator ``op`` (null if no operand is expected) and a stack of states for the enclosing
# parentheses. An unexpected token or a division by zero produces a null that propagates to the result.
_ARITHMETIC_SQL = r"""
aggregate(
  regexp_extract_all(text, r'[0-9]+\.?[0-9]*|\.[0-9]+|[^ ]', 0),
  CAST((0, 1, '*', array()) AS STRUCT<total: DOUBLE, term: DOUBLE, op: STRING,
                                      enclosing: ARRAY<STRUCT<total: DOUBLE, term: DOUBLE, op: STRING>>>),
  (s, token) -> CASE
    WHEN s.op IS NOT NULL THEN CASE token
      WHEN '+' THEN s
      WHEN '-' THEN struct(s.total, -s.term AS term, s.op, s.enclosing)
      WHEN '(' THEN struct(0D AS total, 1D AS term, '*' AS op,
                           concat(array(struct(s.total, s.term, s.op)), s.enclosing) AS enclosing)
      ELSE struct(s.total,
                  if(s.op = '*', s.term * try_cast(token AS DOUBLE),
                     try_divide(s.term, try_cast(token AS DOUBLE))) AS term,
                  string(NULL) AS op, s.enclosing)
      END
    WHEN token IN ('+', '-') THEN struct(s.total + s.term AS total, if(token = '-', -1D, 1D) AS term,
                                         '*' AS op, s.enclosing)
    WHEN token IN ('*', '/') THEN struct(s.total, s.term, token AS op, s.enclosing)
    WHEN token = ')' AND size(s.enclosing) > 0 THEN struct(
      s.enclosing[0].total AS total,
      if(s.enclosing[0].op = '*', s.enclosing[0].term * (s.total + s.term),
         try_divide(s.enclosing[0].term, s.total + s.term)) AS term,
      string(NULL) AS op, slice(s.enclosing, 2, size(s.enclosing)) AS enclosing)
    END,
  s -> if(s.op IS NULL AND size(s.enclosing) = 0, s.total + s.term, NULL))
"""


def _clean_cell_sql(column: str) -> str:
    """Return SQL that removes thousands separators from the cell and trims whitespace."""
    return f"btrim(replace(`{column}`, ','), '{WHITE_SPACE}')"


def _normalize_operators_sql(column: str) -> str:
    return f"translate({_clean_cell_sql(column)}, '{WRITTEN_OPERATORS}', '{ASCII_OPERATORS}')"


def _to_double_sql(text_sql: str) -> str:
    return (
        f"try_cast(translate({text_sql}, '{WIDE_DIGITS}', '{ASCII_DIGITS}') AS DOUBLE)"
    )


def number_text(column: str) -> Column:
    """Normalize a cell as ``evaluate`` does: remove commas, trim whitespace and convert operators to ASCII."""
    return F.expr(_normalize_operators_sql(column))


def _evaluate_sql(column: str) -> str:
    return rf"""
        CASE WHEN `{column}` RLIKE {_PLAIN_NUMBER} THEN try_cast(`{column}` AS DOUBLE)
        WHEN `{column}` NOT RLIKE {_INVALID_LETTER} THEN transform(array({_normalize_operators_sql(column)}), text -> CASE
          WHEN length(text) > {MAX_EXPRESSION_LENGTH} THEN NULL
          WHEN text RLIKE r'\A[0-9０-９]+\z' THEN {_to_double_sql("text")}
          WHEN text RLIKE r'\A[0-9.+*/() -]+\z' THEN {_ARITHMETIC_SQL}
          END)[0]
        END"""


def evaluate(column: str) -> Column:
    """Evaluate a cell containing a number or an arithmetic expression such as ``3×12``; null otherwise.

    Supports ``+ - * /``, unary signs and parentheses, evaluated as doubles with standard operator
    precedence.
    """
    return F.expr(_evaluate_sql(column))


def evaluate_each(column: str) -> Column:
    """Apply ``evaluate`` to every cell in an array column."""
    return F.expr(f"transform(`{column}`, cell -> {_evaluate_sql('cell')})")


def _is_empty_sql(column: str) -> str:
    return rf"{_clean_cell_sql(column)} RLIKE r'(?i)\A(nan)?\z'"


def _is_decimal_sql(column: str) -> str:
    return rf"{_clean_cell_sql(column)} RLIKE r'\A[+-]?([0-9０-９]++\.?[0-9０-９]*+|\.[0-9０-９]++)\z'"


def is_filled(column: str) -> Column:
    """Return whether a numeric cell is populated, i.e. not null, blank or ``nan``."""
    return F.expr(f"`{column}` IS NOT NULL AND NOT {_is_empty_sql(column)}")


def infer_cell_type(column: str) -> Column:
    """Classify a cell as ``empty``, ``int``, ``float`` or ``text``; null for a null cell."""
    return F.expr(f"""
        CASE WHEN {_is_empty_sql(column)} THEN 'empty'
             WHEN {_is_decimal_sql(column)} THEN if(contains(`{column}`, '.'), 'float', 'int')
             WHEN `{column}` IS NOT NULL THEN 'text' END""")


def parse_cell_number(column: str) -> Column:
    """Parse a cell as a number without evaluating arithmetic; 0 if it is empty, null if it is text."""
    return F.expr(
        f"""
        CASE WHEN `{column}` RLIKE {_PLAIN_NUMBER} THEN try_cast(`{column}` AS DOUBLE)
             WHEN {_is_empty_sql(column)} THEN 0D
             WHEN {_is_decimal_sql(column)} THEN {_to_double_sql(_clean_cell_sql(column))} END"""
    )


def deterministic_sum_sql(amount: str) -> str:
    """Return SQL that sums doubles independently of row order, using decimal arithmetic suited to money.

    Amounts are summed as decimals with scale 15. Values too large for that are summed as doubles.
    """
    fits_decimal = f"abs({amount}) < 1e12"
    return f"double(sum(CAST(if({fits_decimal}, {amount}, 0) AS DECIMAL(28, 15)))) + sum(if(NOT {fits_decimal}, {amount}, 0))"
