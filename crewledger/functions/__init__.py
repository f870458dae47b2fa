"""Column expressions for text, dates, exact decimals, and pay and ledger formulas."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, returning an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def alias_columns(**columns: ColumnOrName) -> list[Column]:
    """Alias each column to its keyword: ``select(*alias_columns(Department="ass_attribute1"))``."""
    return [as_column(column).alias(name) for name, column in columns.items()]
