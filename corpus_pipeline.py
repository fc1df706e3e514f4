"""Build a sharded training mix from raw documents: filter, deduplicate, decontaminate, mix, shard.

Each stage takes the Spark session, the previous stage's output, and the data directory that holds
the labels and the benchmark. Every stage passes extra columns through, regardless of their names,
and returns an empty DataFrame for empty input. Texts are never truncated.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.llm import queries
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.frames import pack
from tillwise.llm.jaccard_join import drop_near_duplicates
from tillwise.llm.mixing import mix_sources, explode_copies
from tillwise.llm.quality import grade_quality
from tillwise.llm.sharding import assign_hilbert_shards
from tillwise.sources.scratch import materialize, release_materialized


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not to be low quality.

    Null and blank texts are dropped. Duplicate rows all get the same result.
    """
    model = queries.train_quality_model(spark, sf_dir)
    scored_df = grade_quality(pack(docs, text="text"), model, queries.FLUENT_BUT_TOXIC)
    return scored_df.filter("keep").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest ID per cluster.

    Repeated rows are also deduplicated. Documents with null text are kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with 5% or more benchmark overlap. Documents with no words are kept."""
    benchmark_df = queries.read_corpus_table(spark, sf_dir, "benchmark")
    flagged_df = find_contamination(pack(docs, text="text"), benchmark_df)
    return flagged_df.filter("NOT contaminated").select("row.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero to three times so that sources match their target weights.

    Null is treated as a separate source, and a document with no words is included once.
    """
    packed_df = pack(docs, doc_id="doc_id", text="text", source="source")
    return explode_copies(mix_sources(packed_df, queries.cyclic_weights)).select(
        "row.*"
    )


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row a unique (``shard``, ``slot``) pair and sort each partition by it.

    Duplicate rows get distinct pairs, and null metadata sorts first. Existing ``shard``, ``slot``
    and ``curve_index`` columns are overwritten.
    """
    sharded_df = assign_hilbert_shards(
        docs, queries.SHARD_DIMENSIONS, queries.NUM_SHARDS, size_col="n_chars"
    )
    return sharded_df.sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_to_weights),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on ``documents``, materializing each result as Parquet in shared storage."""
    docs = queries.read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, previous_docs = materialize(stage(spark, docs, sf_dir)), docs
        release_materialized(previous_docs)
    return docs
