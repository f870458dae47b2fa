"""Clustering and recommendation models for benefit choices.

Both models run on distinct baskets, weighted by the number of people who hold each one. There are
far fewer baskets than people, and everyone with the same basket gets the same result. Baskets stay
sparse, so the cost scales with the number of elements held rather than the size of the catalogue.
"""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    size,
)

from crewledger.operators.joins import union_all
from crewledger.operators.ranking import top_per_key
from crewledger.operators.sizing import broadcast_if_small
from crewledger.operators.skew import salted_join
from crewledger.operators.temporal import START, as_of_snapshot
from crewledger.plans.benefits.catalogue import benefit_baskets
from crewledger.plans.models.features import fit_encoder
from crewledger.settings import RUN_DATE, YEAR_BEFORE_RUN
from crewledger.sources.tables import Source, open_tables
from crewledger.storage.workspace import materialize

_ELEMENT_ID = "element_type_id"
_SCORE_SCALE = 1e9


def benefit_segments(
    spark: SparkSession,
    source: Source,
    run_date: date = RUN_DATE,
    segments: int = 5,
    attempts: int = 3,
) -> DataFrame:
    """Cluster people by the benefits they hold, using the best of ``attempts`` k-means runs.

    ``distance`` is the squared distance from a person's basket to their segment's centroid.
    """
    tables = open_tables(spark, source)
    person_baskets = materialize(
        benefit_baskets(as_of_snapshot(tables.element_entries, run_date), tables)
    )
    output_cols = (
        "person_id",
        size("basket").alias("benefits_held"),
        "segment",
        "distance",
    )
    if person_baskets.isEmpty():
        return person_baskets.withColumns(
            {"segment": lit(0), "distance": lit(0.0)}
        ).select(*output_cols)

    baskets = _count_people_per_basket(person_baskets).withColumn(
        "traits", col("basket").cast("array<string>")
    )
    # Sort so that each seed picks the same initial centroids on every run.
    encoded_baskets = materialize(
        fit_encoder(baskets, []).transform(baskets).orderBy("basket")
    )
    k_means = KMeans(k=segments, weightCol="people", predictionCol="segment")
    models = [
        k_means.fit(encoded_baskets, {k_means.seed: seed}) for seed in range(attempts)
    ]
    clustered_baskets = min(
        models, key=lambda model: model.summary.trainingCost
    ).transform(encoded_baskets)
    distances = _compute_centroid_distances(
        materialize(clustered_baskets.select("basket", "people", "segment"))
    )
    return salted_join(person_baskets, distances, ["basket"], ["person_id"]).select(
        *output_cols
    )


def benefit_suggestions(
    spark: SparkSession, source: Source, cut_off: date = YEAR_BEFORE_RUN, count: int = 3
) -> DataFrame:
    """Recommend the top ``count`` new benefits per person, based on those taken by the cut-off.

    An element's score is its overall adoption rate plus, for each element already held, the amount
    by which the rate among that element's holders differs from the overall rate. Elements that
    never co-occur with a held element are ranked by popularity as a fallback.
    """
    tables = open_tables(spark, source)
    past_entries = tables.element_entries.where(col(START) <= cut_off)
    person_baskets = materialize(benefit_baskets(past_entries, tables))
    person_count, max_basket_size = person_baskets.select(
        F.count("*"), F.max(size("basket"))
    ).first()
    baskets = _count_people_per_basket(person_baskets)
    basket_items = baskets.withColumn("held", explode("basket"))
    holder_counts = materialize(
        basket_items.groupBy("held").agg(F.sum("people").alias("holders"))
    )
    popularity = holder_counts.select(
        col("held").alias(_ELEMENT_ID),
        _to_fixed_point(col("holders") / person_count).alias("share"),
    )
    conditional_probs = (
        basket_items.withColumn(_ELEMENT_ID, explode("basket"))
        .groupBy("held", _ELEMENT_ID)
        .agg(F.sum("people").alias("together"))
        .join(holder_counts, "held")
        .select(
            "held",
            _ELEMENT_ID,
            _to_fixed_point(col("together") / col("holders")).alias("chance"),
        )
    )

    # Take extra candidates so that enough remain after excluding those already in a basket.
    most_popular = popularity.orderBy(desc("share"), _ELEMENT_ID).limit(
        count + (max_basket_size or 0)
    )
    fallbacks = explode(most_popular.select(collect_list(_ELEMENT_ID)).scalar())
    related_items = basket_items.join(
        broadcast_if_small(materialize(conditional_probs)), "held"
    )
    score = F.sum("chance") - (size("basket") - 1) * F.max("share")
    scores = (
        union_all([related_items, baskets.withColumn(_ELEMENT_ID, fallbacks)])
        .where(~array_contains("basket", col(_ELEMENT_ID)))
        .join(broadcast_if_small(popularity), _ELEMENT_ID)
        .groupBy("basket", _ELEMENT_ID)
        .agg(score.alias("score"), F.max("share").alias("share"))
    )
    rank_order = [desc("score"), desc("share"), _ELEMENT_ID]
    top_suggestions = top_per_key(
        scores, ["basket"], rank_order, count, "suggestion_rank"
    )
    person_suggestions = salted_join(
        person_baskets, top_suggestions, ["basket"], ["person_id"]
    )
    return person_suggestions.select("person_id", "suggestion_rank", _ELEMENT_ID)


def _count_people_per_basket(person_baskets: DataFrame) -> DataFrame:
    return person_baskets.groupBy("basket").agg(F.count("*").alias("people"))


def _to_fixed_point(probability: Column) -> Column:
    """Scale a probability to an integer so that scores don't depend on summation order."""
    return F.round(probability * _SCORE_SCALE).cast("long")


def _compute_centroid_distances(clustered_baskets: DataFrame) -> DataFrame:
    """Compute each basket's squared ``distance`` to its centroid, keeping the baskets sparse."""
    basket_items = clustered_baskets.withColumn("held", explode("basket"))
    segment_sizes = clustered_baskets.groupBy("segment").agg(
        F.sum("people").alias("size")
    )
    centroids = (
        basket_items.groupBy("segment", "held")
        .agg(F.sum("people").alias("holders"))
        .join(segment_sizes, "segment")
        .select("segment", "held", (col("holders") / col("size")).alias("mean"))
    )
    centroids = materialize(centroids)
    mean = col("mean")
    squared_norms = centroids.groupBy("segment").agg(
        F.sum(mean * mean).alias("if_empty")
    )
    return (
        basket_items.join(
            broadcast_if_small(centroids.join(squared_norms, "segment")),
            ["segment", "held"],
        )
        .groupBy("basket", "segment")
        .agg(
            greatest(F.max("if_empty") + F.sum(1 - 2 * mean), lit(0.0)).alias(
                "distance"
            )
        )
    )
