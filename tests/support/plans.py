"""Helpers for inspecting query plans."""

import io
from contextlib import redirect_stdout

from pyspark.sql import DataFrame


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()
