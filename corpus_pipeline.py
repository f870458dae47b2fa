"""Pipeline that turns raw documents into token files for a training mixture.

Each stage takes the output of the previous stage and the directory containing the other tables.
"""

from pyspark.sql import DataFrame, SparkSession

from crewledger.llm.decontamination import benchmark_overlap
from crewledger.llm.mixing import apply_mixture
from crewledger.llm.near_duplicates import drop_near_duplicates
from crewledger.llm.queries import read_table, store_training_tokens, training_mixture
from crewledger.llm.toxicity import THRESHOLD, toxicity, train_toxicity_model
from crewledger.storage.workspace import IterationCheckpointer


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows flagged as toxic by a model trained on ``labels``. Keep null and empty texts."""
    model = train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity(spark, "text", model)["score"] < THRESHOLD)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% five-word shingle similarity).

    Texts with no words and rows with a null id are not clustered and are always kept.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a passage from ``benchmark``. Keep null and empty texts.

    The whole document is dropped because the text around a test question often leaks its answer.
    """
    overlap = benchmark_overlap("text", read_table(spark, sf_dir, "benchmark"))
    return docs.where(overlap["n_hit"] == 0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones to match their mixture weights.

    Upsampled copies keep the original id. Rows with no tokens or a null id are never sampled.
    """
    return apply_mixture(docs, training_mixture(docs))


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write all documents to token files and return the location of each one.

    A null or empty text is written as just the end-of-document token id.
    """
    return store_training_tokens(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each stage's output to Parquet.

    Extra columns pass through unchanged, and an empty input produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpointer = IterationCheckpointer()
    for _, stage in STAGES:
        docs = checkpointer.store(stage(spark, docs, sf_dir))
    return docs
