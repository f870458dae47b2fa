"""Helpers for joining and filtering documents by a small set of ids selected by an operator."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from crewledger.operators.sizing import MAX_BROADCAST_IDS, broadcast_if_small


def join_by_doc_id(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Pack each row of ``df`` into a ``row`` struct and join a narrow lookup table on ``doc_id``.

    The lookup table is counted and, if small enough, broadcast to avoid shuffling ``df``.
    """
    packed = df.select("doc_id", struct("*").alias("row"))
    return packed.join(broadcast_if_small(lookup_df, MAX_BROADCAST_IDS), "doc_id", how)


def filter_by_id(df: DataFrame, ids: DataFrame, how: str = "semi") -> DataFrame:
    """Keep rows whose ``doc_id`` is in ``ids``, or exclude them with ``how="anti"``."""
    return join_by_doc_id(df, ids.select("doc_id"), how).select("row.*")
