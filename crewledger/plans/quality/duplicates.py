"""Entity resolution for detecting duplicate person records."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    explode,
    length,
    lit,
    overlay,
    sequence,
    sha2,
    transform,
    unhex,
)

from crewledger.functions import alias_columns
from crewledger.functions.text import empty_to_null, fold_text
from crewledger.operators.components import connected_components, build_group_edges
from crewledger.operators.joins import union_all
from crewledger.operators.ranking import greatest_per_key
from crewledger.operators.skew import with_group_aggregates
from crewledger.operators.temporal import START
from crewledger.plans.staff import email_addresses
from crewledger.settings import PLACEHOLDER_EMAIL
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.workspace import materialize

_BLOCKING_KEYS = ["date_of_birth", "first_name"]


def duplicate_people(
    spark: SparkSession,
    source: Source,
    ignored_emails: Sequence[str] = (PLACEHOLDER_EMAIL,),
) -> DataFrame:
    """Cluster people whose latest records match, directly or transitively.

    Two records match if they share a home email address, or have the same birth date and first
    name and surnames within edit distance 1. Case and surrounding spaces are ignored. To avoid
    pairwise comparison, each rule generates match keys and links all records that share a key.
    """
    latest = greatest_per_key(open_tables(spark, source).people, ["person_id"], [START])
    normalized_columns = alias_columns(
        first_name=empty_to_null(fold_text("first_name")),
        surname=empty_to_null(fold_text("last_name")),
        emails=transform(email_addresses("H1"), fold_text),
    )
    people = materialize(
        latest.select("person_id", "date_of_birth", *normalized_columns)
    )

    emails = people.select("person_id", explode("emails").alias("email"))
    emails = emails.where(~col("email").isin("", *ignored_emails))
    names = people.drop("emails").dropna()
    edges = union_all(
        [
            build_group_edges(emails, ["email"], "person_id"),
            build_group_edges(names, [*_BLOCKING_KEYS, "surname"], "person_id"),
            build_group_edges(
                _surname_patterns(names), [*_BLOCKING_KEYS, "gap", "rest"], "person_id"
            ),
        ]
    )
    clusters = connected_components(edges).select(
        *alias_columns(person_id="node", cluster_id="component")
    )
    aggregates = {"cluster_size": count("*")}
    return with_group_aggregates(clusters, ["cluster_id"], aggregates, ["person_id"])


def _surname_patterns(names: DataFrame) -> DataFrame:
    """Expand each surname into match patterns: ``rest`` with an optional character at ``gap``.

    Two surnames share a pattern if and only if they are within edit distance 1. Only blocks with
    multiple spellings are included, with one representative person per spelling.
    """
    distinct_names = names.groupBy(*_BLOCKING_KEYS, "surname").agg(
        F.min("person_id").alias("person_id")
    )
    spellings = with_group_aggregates(
        distinct_names,
        _BLOCKING_KEYS,
        {"spellings": count("*")},
        ["surname"],
        col("spellings") > 1,
    )
    deletion_variant = overlay("surname", lit(""), "gap", 1)
    return (
        spellings.withColumn(
            "gap", explode(sequence(lit(1), length("surname") + 1))
        ).withColumn(
            "rest", explode(array_distinct(array("surname", deletion_variant)))
        )
        # Hash each pattern to bound the key size for very long names.
        .withColumn("rest", unhex(sha2("rest", 256)))
    )
