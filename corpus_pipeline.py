"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Every stage takes the session, the previous stage's output, and the directory containing the
corpus tables. Columns pass through unchanged, and the last stage adds `shard` and `slot`. An
empty input produces an empty output.
"""

from __future__ import annotations

import uuid
from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from tasklane.llm.decontamination import drop_contaminated
from tasklane.llm.jaccard_join import drop_near_duplicates
from tasklane.llm.mixing import cyclic_weights, mix_documents
from tasklane.llm.quality import drop_low_quality, fit_quality_model
from tasklane.llm.queries import N_SHARDS, SOURCE_WEIGHTS, WORD_BUDGET, read_table
from tasklane.llm.sharding import assign_shards, write_shards
from tasklane.session import build_session, get_shared_folder


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier fit on `labels`, including null and empty texts."""
    return drop_low_quality(
        docs, fit_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact and near duplicates.

    Rows with no words or no id are never grouped, so they are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a `benchmark` item. Rows with a null text or id are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice so every source, including null, meets its word target.

    Documents with no words do not count toward a target and are dropped.
    """
    return mix_documents(docs, cyclic_weights(SOURCE_WEIGHTS), WORD_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every row, including duplicates and nulls, a shard by id and a unique slot."""
    return assign_shards(docs, N_SHARDS, tie_breakers=["text"])


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in a new shared directory."""
    staging_dir = f"{get_shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.parquet(f"{staging_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line or under spark-submit."""
    parser = ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "corpus", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the shards")
    options = parser.parse_args()
    with build_session("corpus pipeline") as spark:
        write_shards(run(spark, options.corpus), options.output)


if __name__ == "__main__":
    main()
