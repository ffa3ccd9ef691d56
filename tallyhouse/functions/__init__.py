"""Column expressions for dates, text and money. All run in the JVM, without Python UDFs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do; Columns pass through."""
    return F.col(col) if isinstance(col, str) else col
