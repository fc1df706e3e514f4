"""Jobs that run each corpus operator on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality,
toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id,
embedding).
"""

from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha1,
    sha2,
    size,
    sort_array,
    when,
)

from tillwise.llm import warc
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.hamming_search import find_nearest_neighbors, binary_quantize
from tillwise.llm.html_extraction import extract_main_text
from tillwise.llm.jaccard_join import cluster_near_duplicates
from tillwise.llm.license_templates import BASE_NAME_TEMPLATES
from tillwise.llm.licenses import scan_licenses
from tillwise.llm.mixing import Source, mix_sources
from tillwise.llm.quality import QualityModel, fit_quality, grade_quality
from tillwise.llm.sharding import assign_hilbert_shards, write_shards
from tillwise.llm.toxicity import fit_toxicity, score_toxicity
from tillwise.sources.scratch import resolve_output_folder
from tillwise.sources.tables import table_path

# Ordinal grades derived from a document's quality and toxicity labels.
JUNK, FLUENT_BUT_TOXIC, CLEAN = GRADES = range(3)

NUM_SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "n_chars")


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table with all of its columns."""
    return spark.read.parquet(table_path(folder, name))


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set, which is excluded from training."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model on the labels outside the holdout set, mapped to `GRADES`."""
    fluent_grade = when(col("toxic") == 1, FLUENT_BUT_TOXIC).otherwise(CLEAN)
    grade = when(col("quality") == 0, JUNK).when(col("quality") == 1, fluent_grade)
    labels = read_corpus_table(spark, folder, "labels").filter(~is_held_out())
    documents = read_corpus_table(spark, folder, "documents")
    return fit_quality(documents, labels.select("doc_id", grade.alias("grade")), GRADES)


def cyclic_weights(sources: Sequence[Source]) -> dict[Source, int]:
    """Assign the weights 1, 2, 3 to the sources in round-robin order."""
    return dict(zip(sources, cycle((1, 2, 3))))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main text of each web page and its length in code points."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document mentions or quotes.

    The base columns count and locate mentions of the MIT, Apache and GPL licenses by name.
    ``labels`` lists every license found, and ``score`` is the coverage of the best match, or 0.
    """
    scanned_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    base_names = [template.name for template in BASE_NAME_TEMPLATES]
    base_matches = F.filter("matches", lambda match: match.template.isin(base_names))

    def format_labels(labels_col: str) -> Column:
        return array_join(sort_array(array_distinct(labels_col)), ",")

    return scanned_df.select(
        "doc_id", "n_words", "matches", base_matches.alias("base")
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels("base.label").alias("base_labels"),
        format_labels("matches.label").alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the ``k`` nearest neighbors of each vector whose id is divisible by 100.

    Vectors are compared by the Hamming distance between their sign bits.
    """
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codes = vectors.select(
        col("vec_id").alias("id"), binary_quantize("embedding").alias("code")
    )
    return find_nearest_neighbors(codes.filter(col("id") % 100 == 0), codes, k)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels outside the holdout set."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels").filter(~is_held_out())
    scored_df = score_toxicity(documents, fit_toxicity(documents, labels))
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", "predicted"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources using `cyclic_weights` and count words sampled per document, including copies."""
    mixed_df = mix_sources(
        read_corpus_table(spark, data_dir, "documents"), cyclic_weights
    )
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark contamination, with a digest of the matched item ids."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return find_contamination(
        documents, read_corpus_table(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("bigint").alias("n_hit"),
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def shard_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents to `NUM_SHARDS` shards of equal row counts and return the assignments.

    Writes the Parquet table ``shards``. ``size`` is the stored text's byte length (0 if null) plus
    16 bytes of framing. Sharding is not stable as the shard count grows, so ``grown_shard`` is null.
    """
    documents = read_corpus_table(spark, data_dir, "documents")
    path = f"{resolve_output_folder(spark, output_dir, 'shard_documents')}/shards"
    sharded_df = assign_hilbert_shards(
        documents, SHARD_DIMENSIONS, NUM_SHARDS, size_col="n_chars"
    )
    text_bytes = coalesce("text", lit("")).cast("binary")
    return write_shards(sharded_df, path).select(
        "doc_id",
        (length(text_bytes).cast("bigint") + 16).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and how many documents share 80% of its 5-grams."""
    clusters_df = cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents")
    )
    return clusters_df.select("doc_id", "class_id", "n_links")


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of grading above `JUNK`, and keep flag."""
    documents = read_corpus_table(spark, data_dir, "documents")
    graded_df = grade_quality(
        documents, train_quality_model(spark, data_dir), FLUENT_BUT_TOXIC
    )
    held_out = is_held_out().alias("held_out")
    return graded_df.select(
        "doc_id", held_out, "expected_grade", "tail_probability", "keep"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive the web pages, then read them back and return metadata for each page.

    Writes the WARC files to the new folder ``archives``, storing duplicates as revisit records.
    """
    path = f"{resolve_output_folder(spark, output_dir, 'archive_pages')}/archives"
    warc.write_warc(
        warc.pages_to_warc_records(read_corpus_table(spark, data_dir, "pages")), path
    )
    return warc.read_pages(
        spark,
        path,
        payload_bytes=length("payload").cast("bigint"),
        payload_digest=warc.base32(sha1("payload")),
    ).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
