"""Ledger mappings from a pay element or balance to its account and debit/credit side."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from crewledger.functions.ledger import split_account
from crewledger.operators.lookups import lookup_rows
from crewledger.sources.tables import Tables


def ledger_mappings(tables: Tables) -> DataFrame:
    """Return all mappings in every language, including disabled ones.

    ``header_memo`` holds the name of the mapped element or balance.
    """
    return lookup_rows(tables.lookup_values, tables.site.ledger_lookup).select(
        "lookup_code",
        "language",
        col("meaning").alias("header_memo"),
        col("description").alias("account_text"),
        *split_account("description"),
        "tag",
    )


def balance_mappings(tables: Tables) -> DataFrame:
    """Return the balance mappings, with ``balance_name`` as the join key."""
    mappings = ledger_mappings(tables).where(
        col("lookup_code").like(tables.site.balance_codes)
    )
    return mappings.withColumn("balance_name", col("header_memo"))


def element_mappings(tables: Tables) -> DataFrame:
    """Return the pay element mappings, with ``element_name`` as the join key."""
    mappings = ledger_mappings(tables).where(
        ~col("lookup_code").like(tables.site.balance_codes)
    )
    return mappings.withColumn("element_name", col("header_memo"))
