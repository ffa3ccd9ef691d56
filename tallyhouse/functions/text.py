"""String comparison helpers that ignore case and padding, but not accents or other whitespace."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column


def normalize_code(col: ColumnOrName) -> Column:
    """Lowercase a categorical value, such as a room type, and trim trailing spaces."""
    return F.lower(F.rtrim(col))


def normalize_label(col: ColumnOrName) -> Column:
    """Lowercase free text and trim surrounding spaces; return null if the result is empty."""
    return F.nullif(F.lower(F.trim(col)), F.lit(""))


def is_one_of(col: ColumnOrName, values: Iterable[str]) -> Column:
    """Check membership in `values`, ignoring case and trailing spaces; null input returns null."""
    return normalize_code(col).isin([value.lower() for value in values])


def stored_length(col: ColumnOrName) -> Column:
    """Return the length used for column size limits: code points, excluding trailing spaces."""
    return F.length(F.rtrim(col))


def concat_values(*cols: ColumnOrName) -> Column:
    """Concatenate columns of any type, treating nulls as empty strings."""
    return F.concat_ws("", *[as_column(col).cast("string") for col in cols])
