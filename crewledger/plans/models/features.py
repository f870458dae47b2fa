"""Feature vectors for the models."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, concat_ws, datediff, greatest, lit

from crewledger.functions import ColumnOrName

# Maximum size of a Spark vector. The default vocabulary size would drop the rarest traits.
_MAX_VOCAB_SIZE = 2**31 - 1


def traits(*columns: str) -> Column:
    """Build an array of ``column=value`` tokens. Null is treated as its own category."""
    return array(
        *[concat_ws("=", lit(name), col(name).cast("string")) for name in columns]
    )


def years_since(start: ColumnOrName, as_of_date: Column) -> Column:
    """Return the years from ``start`` to ``as_of_date``, or 0 if ``start`` is later or null."""
    return greatest(datediff(as_of_date, start), lit(0)) / 365.25


def fit_encoder(df: DataFrame, numeric_cols: Sequence[str]) -> PipelineModel:
    """Fit a pipeline that encodes ``traits`` and ``numeric_cols`` as a ``features`` vector."""
    vectorizer = CountVectorizer(
        inputCol="traits",
        outputCol="indicators",
        vocabSize=_MAX_VOCAB_SIZE,
        binary=True,
    )
    assembler = VectorAssembler(
        inputCols=["indicators", *numeric_cols], outputCol="features"
    )
    return Pipeline(stages=[vectorizer, assembler]).fit(df)
