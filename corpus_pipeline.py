"""Build shuffled training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillworks.llm import decontamination, mixing, quality, sharding, simhash
from tillworks.llm.frames import stored
from tillworks.llm.queries import SHARDS, plan_standard_mix
from tillworks.sources.scratch import ScratchSpace
from tillworks.sources.tables import read_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or outliers for their language and source."""
    return quality.drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents so that each source reaches its target share of words."""
    return mixing.sample_documents(docs, plan_standard_mix(docs))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including upsampled copies, using a deterministic shuffle."""
    return sharding.assign_shards(docs, SHARDS)


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is materialized; only the final one is retained."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with ScratchSpace(spark) as scratch:
        for stage in intermediate_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return stored(final_stage(spark, docs, sf_dir))
