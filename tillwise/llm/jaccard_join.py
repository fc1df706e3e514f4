"""Detect near-duplicate texts with a self-join on the Jaccard similarity of their word n-grams.

The method is Bayesian candidate pruning (Satuluri and Parthasarathy, 2012):

1. Identical texts are deduplicated into one node with a MinHash signature. Nodes that match on a
   band of the signature share an LSH bucket and become candidate pairs.
2. The signatures of each candidate pair are compared a few values at a time. The pair is pruned
   once the posterior probability that it reaches the threshold falls below the tolerance.
3. Only the texts of the remaining pairs are shuffled, and their n-grams are compared exactly.

A hot bucket is split into slices, and each pair of slices forms a tile of bounded size (see
`jaccard_tiles`). Before tiling, its nodes are compared with one center node. Those similar enough to
it form a core, whose pairs need no comparison, so a large group of near-duplicates takes linear time.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sha2,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillwise.llm.components import connected_components
from tillwise.llm.frames import pack, batched_text_udf, unpack
from tillwise.llm.jaccard_tiles import (
    TILE_KEYS,
    JaccardSimilarity,
    prune,
    sketch,
    verify,
)
from tillwise.operators.skew import join_lookup
from tillwise.sources.scratch import materialize, release_materialized

# Target size of a bucket slice, in words. Each text counts as at least _MIN_WORDS words.
WORDS_PER_SLICE = 2**19
_MIN_WORDS = 2**10

_BUCKET_KEYS = ["band", "bucket"]


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    words_per_slice: int = WORDS_PER_SLICE,
) -> DataFrame:
    """Add ``class_id`` (the cluster id) and ``n_links`` (the number of other rows with similar text).

    A cluster is a connected component of linked rows, identified by its smallest id. There are no
    false positives. The false negative rate per link is about 1e-7 with the default ``similarity``.

    Identical texts are always linked, so duplicate rows link to each other. A text shorter than an
    n-gram is treated as a single n-gram, a text without words links only to identical texts, and a
    null text links to nothing. Long texts are not truncated. ``class_id`` is null only if every id
    in the cluster is null. Empty input returns an empty result.
    """
    # By the triangle inequality, texts within half the maximum distance of a center are all linked.
    core_threshold = (1 + similarity.threshold) / 2
    clustered_df = _assign_clusters(
        docs, similarity, core_threshold, id_col, text_col, words_per_slice
    )
    output_cols = {
        "class_id": coalesce("leader.id", "id"),
        "n_links": zeroifnull("links"),
    }
    return unpack(clustered_df.withColumns(output_cols), *output_cols)


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each cluster (see `cluster_near_duplicates`).

    Ties on id are broken by a content hash, and exact duplicate rows are kept once.
    Each row with a null text forms its own cluster and is kept.
    """
    # Link counts are not needed here, so any text linked to a center can join its core.
    clustered_df = _assign_clusters(
        docs, similarity, similarity.threshold, id_col, text_col
    )
    is_leader = (col("digest") == col("leader.digest")) & col("id").eqNullSafe(
        col("leader.id")
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    leaders_df = clustered_df.filter(is_leader).groupBy("digest").agg(min_hash_row)
    singletons_df = clustered_df.filter(col("leader").isNull())
    return singletons_df.select("row.*").union(leaders_df.select("row.*"))


def _assign_clusters(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    core_threshold: float,
    id_col: str,
    text_col: str,
    words_per_slice: int = WORDS_PER_SLICE,
) -> DataFrame:
    """Return the packed rows with ``leader`` and ``links`` columns, both null for unmatched rows."""
    texts = docs.select(col(id_col).alias("id"), col(text_col).alias("text"))
    texts = texts.dropna(subset="text").withColumn("digest", _text_digest("text"))
    nodes = _deduplicate_texts(texts, similarity.width)
    bucket_members = _assign_buckets(nodes, words_per_slice)
    cores = _find_dense_cores(
        bucket_members, nodes, texts, replace(similarity, threshold=core_threshold)
    )
    tile_links_df = _linked(
        _assign_tiles(bucket_members, cores), nodes, texts, similarity
    )

    links_df = tile_links_df.unionByName(cores, allowMissingColumns=True)
    leaders_df = connected_components(links_df.select("name", "first_name"))
    clusters_df = materialize(
        nodes.filter("copies > 1")
        .selectExpr("name", "name AS leader", "copies - 1 AS links")
        .union(links_df.select("name", "name", "links"))
        .union(leaders_df.withColumn("links", lit(0)))
        .groupBy(col("name.digest").alias("digest"))
        .agg(F.min("leader").alias("leader"), F.sum("links").alias("links"))
    )
    release_materialized(nodes, bucket_members, cores, tile_links_df)
    packed_df = pack(docs, id=id_col, digest=_text_digest(text_col))
    return join_lookup(packed_df, clusters_df, ["digest"], row_key="id")


def _text_digest(text: str) -> Column:
    return unhex(substring(sha2(col(text).cast("string"), 256), 1, 32))


def _deduplicate_texts(texts: DataFrame, width: int) -> DataFrame:
    """Materialize one row per distinct text.

    ``name`` sorts by the text's smallest id (nulls last), and ``node`` is a compact surrogate key.
    """
    sketch_udf = batched_text_udf(
        partial(sketch, width), "n_words bigint, signature array<bigint>"
    )
    distinct_df = (
        texts.select("id", "digest", sketch_udf("text").alias("sketch"))
        .groupBy("digest")
        .agg(
            F.min("id").alias("id"),
            count("*").alias("copies"),
            first("sketch").alias("one"),
        )
    )
    sort_key = struct(isnull("id").alias("nameless"), "id", "digest").alias("name")
    node_id = monotonically_increasing_id().alias("node")
    return materialize(distinct_df.select(node_id, sort_key, "copies", "one.*"))


def _assign_buckets(nodes: DataFrame, words_per_slice: int) -> DataFrame:
    """Materialize one row per node and shared bucket. ``load`` is the node's fraction of a slice."""
    load = F.least(greatest("n_words", lit(_MIN_WORDS)) / words_per_slice, lit(1.0))
    banded_df = nodes.filter("n_words > 0").select(
        "node", load.alias("load"), posexplode("signature").alias(*_BUCKET_KEYS)
    )
    bucket_stats_df = banded_df.groupBy(_BUCKET_KEYS).agg(
        count("*").alias("nodes"), ceil(F.sum("load")).alias("slices")
    )
    # Materialize the bucket statistics so that AQE can split a skewed bucket in the join.
    return materialize(
        banded_df.join(materialize(bucket_stats_df.filter("nodes > 1")), _BUCKET_KEYS)
    )


def _find_dense_cores(
    bucket_members: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    core_similarity: JaccardSimilarity,
) -> DataFrame:
    """Find hot-bucket nodes within ``core_similarity`` of their center, with in-core link counts.

    A node's center is the member of its hot buckets whose own hot buckets have the most nodes in total.
    """
    hot_members_df = bucket_members.filter("slices > 1")
    if hot_members_df.isEmpty():
        output_exprs = (
            "node",
            "node AS core",
            "name",
            "name AS first_name",
            "copies AS links",
        )
        return materialize(nodes.limit(0).selectExpr(*output_exprs))

    total_bucket_size = F.sum("nodes").over(Window.partitionBy("node")).alias("company")
    centers = hot_members_df.select("*", total_bucket_size).groupBy(_BUCKET_KEYS)
    centers = materialize(centers.agg(F.max(struct("company", "node")).alias("centre")))
    # Each tile pairs a center (slice 0) with a slice of the nodes from one of its buckets.
    center_tiles_df = (
        join_lookup(hot_members_df, centers, _BUCKET_KEYS, row_key="node")
        .groupBy("node")
        .agg(F.max(struct("centre", "nodes", "bucket", "slices")).alias("via"))
        .selectExpr("node", "via.*", "1 + pmod(hash(node), via.slices) AS high_slice")
        .selectExpr(
            "0 AS band",
            "bucket",
            "0 AS low_slice",
            "high_slice",
            "stack(2, centre.node, 0L, node, high_slice) AS (node, slice)",
        )
        .distinct()
        .withColumn("core", col("slice"))
    )
    core_members_df = _linked(center_tiles_df, nodes, texts, core_similarity).filter(
        "slice > 0"
    )
    core_sizes_df = materialize(
        core_members_df.groupBy("first_node").agg(F.sum("copies").alias("rows"))
    )
    return materialize(
        join_lookup(
            core_members_df, core_sizes_df, ["first_node"], row_key="node"
        ).selectExpr(
            "node", "first_node AS core", "name", "first_name", "rows - copies AS links"
        )
    )


def _assign_tiles(bucket_members: DataFrame, cores: DataFrame) -> DataFrame:
    """Replicate each node to every tile in which it is compared with nodes outside its own core.

    The largest core of a hot bucket takes the last slices, which are not paired with each other.
    """
    members_df = join_lookup(
        bucket_members, cores.select("node", "core"), ["node"], row_key="band"
    )
    core_loads_df = (
        members_df.filter("slices > 1")
        .groupBy(*_BUCKET_KEYS, "core")
        .agg(F.sum("load").alias("load"))
    )
    largest_core = F.max(when(isnotnull("core"), struct("load", "core")))
    slice_counts_df = core_loads_df.groupBy(_BUCKET_KEYS).agg(
        largest_core["core"].alias("main_core"),
        ceil(largest_core["load"]).alias("core_slices"),
        ceil(F.sum("load") - largest_core["load"]).alias("other_slices"),
    )
    in_main_core = col("core") == col("main_core")
    slice_hash = F.hash("node", "band")
    num_other_slices = coalesce("other_slices", "slices")
    slice_id = when(
        in_main_core, num_other_slices + pmod(slice_hash, "core_slices")
    ).otherwise(pmod(slice_hash, num_other_slices))
    num_tiles = when(in_main_core, num_other_slices).otherwise(
        num_other_slices + zeroifnull("core_slices")
    )
    return (
        join_lookup(
            members_df, materialize(slice_counts_df), _BUCKET_KEYS, row_key="node"
        )
        .filter(num_tiles > 0)
        .withColumns(
            {"slice": slice_id, "met": explode(sequence(lit(0), num_tiles - 1))}
        )
        .select(
            *_BUCKET_KEYS,
            F.least("slice", "met").alias("low_slice"),
            greatest("slice", "met").alias("high_slice"),
            "node",
            "slice",
            coalesce("core", bitwise_not("node")).alias("core"),
        )
    )


def _linked(
    tiles: DataFrame, nodes: DataFrame, texts: DataFrame, least: JaccardSimilarity
) -> DataFrame:
    """Prune each tile's candidate pairs, join the remaining texts, and materialize verified links."""
    signatures_df = _partition_by_tile(
        tiles.join(nodes.select("node", "signature"), "node")
    )
    candidates_df = materialize(
        signatures_df.mapInArrow(partial(prune, least), signatures_df.schema)
    )

    candidate_nodes_df = nodes.join(candidates_df, "node", "semi").select(
        "node", "name.digest", "name", "copies"
    )
    candidate_texts_df = join_lookup(
        texts, materialize(candidate_nodes_df), ["digest"], row_key="id", how="inner"
    )
    candidate_texts_df = candidate_texts_df.select(
        "node", "name", "copies", "text"
    ).dropDuplicates(["node"])
    tile_texts_df = _partition_by_tile(
        candidates_df.join(candidate_texts_df, "node"), "name"
    )
    output_schema_df = tile_texts_df.selectExpr(
        "node",
        "name",
        "copies",
        "slice",
        "node first_node",
        "name first_name",
        "copies links",
    )
    links_df = materialize(
        tile_texts_df.mapInArrow(partial(verify, least), output_schema_df.schema)
    )
    release_materialized(candidates_df)
    return links_df


def _partition_by_tile(rows: DataFrame, *extra_sort_cols: str) -> DataFrame:
    return rows.repartition(*TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, "slice", *extra_sort_cols
    )
