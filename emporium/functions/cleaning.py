"""Column expressions that clean raw values: null spellings, casts and timestamp layouts.

Every function returns a ``Column`` built from Spark built-ins, so cleaning runs
inside whole-stage code generation and never calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Spellings of a missing value in messages read into bronze.
BRONZE_NULL_TOKENS = ("nan", "None", "NaT", "")

# Spellings of a missing value in messages kept by the operational store.
OPERATIONAL_NULL_TOKENS = ("nan", "NaN", "None", "NaT", "none", "null", "NULL", "")

# Accepted timestamp layouts, tried in this order; the first that fits the whole text wins.
# Single pattern letters also accept unpadded fields, as strptime does. Each layout has the
# shape of text it can parse, checked first so that text of another shape never reaches the
# parser (a failed parse costs far more than a regular-expression test).
TIMESTAMP_LAYOUTS = ("yyyy-M-d H:m:s", "yyyy-M-d'T'H:m:s", "yyyy-M-d")
TIMESTAMP_SHAPES = (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
                    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}T[0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}$",
                    r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")

# Substrings that make a column date-like, then text-like, when coercing by name.
DATE_NAME_MARKERS = ("date", "timestamp", "approved_at")
TEXT_NAME_MARKERS = ("_id", "prefix", "city", "state", "name", "status", "type", "title", "message")
TEXT_NAME_EXCLUDE = "length"

# The misspelt product columns of the source and their corrected names.
PRODUCT_RENAMES = {
    "product_name_lenght": "product_name_length",
    "product_description_lenght": "product_description_length",
}

PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullify_tokens(c: Column | str, tokens=OPERATIONAL_NULL_TOKENS) -> Column:
    """Null when the whole text is one of ``tokens`` (case-sensitive, no trimming)."""
    c = _col(c)
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def parse_timestamp(c: Column | str, layouts=TIMESTAMP_LAYOUTS, shapes=TIMESTAMP_SHAPES) -> Column:
    """A ``timestamp_ntz`` read with the first layout that fits the whole text, else null."""
    c = _col(c)
    attempts = [F.when(c.rlike(shape), F.try_to_timestamp(c, F.lit(fmt))) for fmt, shape in zip(layouts, shapes)]
    return F.coalesce(*attempts).cast(T.TimestampNTZType())


# A decimal number as people write it, or one of the names of special values; not 9d, 1.5f or 0x1p3.
DECIMAL_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*([eE][+-]?[0-9]+)?|\.[0-9]+([eE][+-]?[0-9]+)?|(?i:nan|inf|infinity))\s*$"


def truncating_int(c: Column | str) -> Column:
    """Text read as a decimal number and truncated toward zero ('46.0' -> 46, '-3.9' -> -3)."""
    return as_double(c).try_cast("int")


def as_double(c: Column | str) -> Column:
    """Text read as a decimal number; 'NaN' reads as NaN; unreadable gives null."""
    c = _col(c)
    return F.when(c.cast("string").rlike(DECIMAL_TEXT), c.try_cast("double"))


def is_plain_integer(c: Column | str) -> Column:
    """True when the text is an optionally signed run of digits that fits an int."""
    c = _col(c)
    return c.rlike(PLAIN_INTEGER) & c.try_cast("int").isNotNull()


def name_kind(name: str) -> str:
    """'date', 'text' or 'numeric', decided from a column's name."""
    low = name.lower()
    if any(m in low for m in DATE_NAME_MARKERS):
        return "date"
    if any(m in low for m in TEXT_NAME_MARKERS) and TEXT_NAME_EXCLUDE not in low:
        return "text"
    return "numeric"


def coerce_by_name(c: Column | str, name: str, dtype: T.DataType | None = None) -> Column:
    """Coerce one column by its name: text nulls -> 'Unknown', numbers null/NaN -> 0, dates parsed or null."""
    c = _col(c)
    kind = name_kind(name)
    if kind == "date":
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            return c.cast(T.TimestampNTZType())
        if isinstance(dtype, T.DateType):
            return c.cast(T.TimestampNTZType())
        return parse_timestamp(c.cast("string"))
    if kind == "text":
        return F.coalesce(c.cast("string"), F.lit("Unknown"))
    num = c.try_cast("double") if not isinstance(dtype, T.NumericType) else c.cast("double")
    return F.when(num.isNull() | F.isnan(num), F.lit(0.0)).otherwise(num)


def whole_number(c: Column | str) -> Column:
    """A double truncated toward zero to an int; null and NaN stay null."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("int")).otherwise(c.try_cast("int"))
