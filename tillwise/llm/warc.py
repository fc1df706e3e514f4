"""Write web pages to WARC files with deduplicated payloads, and read them back."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    inline,
    length,
    lit,
    lpad,
    map_from_arrays,
    md5,
    regexp_replace,
    struct,
    substring,
    to_json,
    translate,
    try_element_at,
    when,
)

from tillwise.functions import ColumnOrName
from tillwise.llm.warc_source import FILE_BYTES, PARTITION_BYTES, WarcDataSource
from tillwise.operators.skew import join_lookup
from tillwise.sources import folders
from tillwise.sources.scratch import materialize

PAGE_ID_HEADER = "Page-ID"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_PREFIX = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
_MIN_PARTITION_BYTES = 2**22


def read_warc(
    spark: SparkSession,
    path: str,
    condition: Column | str = "true",
    payloads: bool = True,
    partition_bytes: int | None = None,
) -> DataFrame:
    """Read the records matching ``condition`` from a ``.warc`` or ``.warc.gz`` file or folder.

    The schema is `warc_source.SCHEMA`; keys in ``other_headers`` are lowercase. Predicates on
    header columns are pushed down and applied before payloads are decoded. If ``payloads`` is
    false, no payload is decoded. By default, partitions are small enough to use every core. A
    corrupt record fails the job.
    """
    if partition_bytes is None:
        bytes_per_core = (
            folders.size(spark, path) // spark.sparkContext.defaultParallelism
        )
        partition_bytes = min(
            max(bytes_per_core, _MIN_PARTITION_BYTES), PARTITION_BYTES
        )
    reader = _register_data_source(spark).read.format(WarcDataSource.name())
    records = reader.load(
        path, payloads=payloads, partitionBytes=partition_bytes
    ).filter(condition)
    # Spark 4.1 reuses the filters last pushed to a Python data source for every later use of the
    # same DataFrame. A generator blocks further pushdown, so the result is safe to filter and reuse.
    return records.select(inline(array(struct("*"))))


def write_warc(
    records: DataFrame, path: str, compress: bool = True, file_bytes: int = FILE_BYTES
) -> None:
    """Write records with the `read_warc` schema to the new folder ``path``.

    Headers are omitted for null or missing columns. Each task rolls over to a new file after
    ``file_bytes``. The folder is published only once complete, and files from failed task attempts
    remain hidden in it.
    """
    spark = _register_data_source(records.sparkSession)
    with folders.publishing(spark, path) as staging_path:
        writer = records.write.format(WarcDataSource.name()).mode("append")
        writer.save(staging_path, compress=compress, fileBytes=file_bytes)


def pages_to_warc_records(
    pages: DataFrame,
    least_revisit_bytes: int = 0,
    date: str = UNKNOWN_DATE,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Convert each page to a record for `write_warc`. Other columns are ignored.

    Identical payloads of at least ``least_revisit_bytes`` are deduplicated. The page with the
    largest id becomes the response record, with ties broken by largest URL and nulls sorting
    lowest. The others become revisit records with no payload. Null HTML is treated as an empty
    payload, and long pages are not truncated. Duplicate rows produce duplicate records. Empty input
    returns an empty result.
    """
    page = struct(col(id_col).alias("id"), col(url_col).cast("string").alias("url"))
    payload = coalesce(col(html_col).cast("string"), lit("")).cast("binary")
    hashed_df = pages.select(
        page.alias("page"), payload.alias("payload"), F.sha1(payload).alias("sha1")
    )
    duplicates_df = (
        hashed_df.filter(length("payload") >= least_revisit_bytes)
        .groupBy("sha1")
        .agg(F.max("page").alias("original"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    is_revisit = col("original").isNotNull() & ~col("original").eqNullSafe(col("page"))
    other_headers = {
        PAGE_ID_HEADER: col("page.id").cast("string"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("original.url")),
    }
    return join_lookup(
        hashed_df, materialize(duplicates_df), ["sha1"], row_key="page"
    ).select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _make_record_id("page").alias("record_id"),
        lit(date).alias("date"),
        col("page.url").alias("target_uri"),
        when(is_revisit, _make_record_id("original")).alias("refers_to"),
        concat(lit("sha1:"), base32(col("sha1"))).alias("payload_digest"),
        lit("application/http; msgtype=response").alias("content_type"),
        map_from_arrays(lit(list(other_headers)), array(*other_headers.values())).alias(
            "other_headers"
        ),
        concat(lit(_HTTP_HEADER_PREFIX), length("payload")).alias("http_head"),
        when(~is_revisit, col("payload")).alias("payload"),
    )


def read_pages(spark: SparkSession, path: str, **payload_exprs: Column) -> DataFrame:
    """Read the responses and revisits under ``path``, resolving each revisit to its response.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to`` (a revisit's original page id) and
    one column per expression in ``payload_exprs``, which defaults to ``payload`` itself. The
    expressions are evaluated before the join, so selecting only a digest never shuffles payloads.
    A revisit whose response is missing gets nulls.
    """
    payload_exprs = payload_exprs or {"payload": col("payload")}
    page_id = try_element_at("other_headers", lit(PAGE_ID_HEADER.lower())).try_cast(
        "bigint"
    )
    page_cols = page_id.alias("page_id"), col("target_uri").alias("url"), "record_type"
    payload_cols = [expr.alias(name) for name, expr in payload_exprs.items()]

    responses = read_warc(spark, path, col("record_type") == "response")
    responses = materialize(responses.select(*page_cols, "record_id", *payload_cols))
    revisits = read_warc(spark, path, col("record_type") == "revisit", payloads=False)
    revisits = materialize(
        revisits.select(*page_cols, col("refers_to").alias("record_id"))
    )
    originals = responses.join(
        revisits.select("record_id").distinct(), "record_id", "semi"
    )
    originals = originals.select(
        "record_id", col("page_id").alias("refers_to"), *payload_exprs
    )
    originals = materialize(originals.dropDuplicates(["record_id"]))
    resolved_revisits = join_lookup(
        revisits, originals, ["record_id"], row_key="page_id"
    )
    return resolved_revisits.unionByName(responses, allowMissingColumns=True).drop(
        "record_id"
    )


def base32(sha1: ColumnOrName) -> Column:
    """Convert a hexadecimal SHA-1 digest to uppercase Base32 (RFC 4648)."""
    chunks = (
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    )
    digits = string.digits + string.ascii_uppercase[:22]
    return translate(concat(*chunks), digits, string.ascii_uppercase + "234567")


def _make_record_id(page_col: str) -> Column:
    """Build a deterministic, name-based UUID so reruns and task retries write the same records."""
    digest = md5(concat(to_json(page_col), col("sha1")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _register_data_source(spark: SparkSession) -> SparkSession:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    return spark
