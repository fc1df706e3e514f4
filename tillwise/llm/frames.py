"""DataFrame helpers shared by the corpus operators."""

import uuid
from collections.abc import Callable

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from tillwise.functions import ColumnOrName, to_column
from tillwise.llm.arrays import slice_by_size
from tillwise.sources.scratch import materialize

# Texts are processed in batches of about this size to keep temporary arrays small.
MAX_BATCH_BYTES = 2**20
_MIN_ROW_BYTES = 64


def pack(df: DataFrame, **inputs: ColumnOrName) -> DataFrame:
    """Select ``inputs`` and nest the original columns in a ``row`` struct to avoid name clashes."""
    input_cols = (to_column(value).alias(name) for name, value in inputs.items())
    return df.select(struct("*").alias("row"), *input_cols)


def unpack(df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the columns nested by `pack` and add ``result_cols``, overwriting on name clashes."""
    temp_col = f"results_{uuid.uuid4().hex}"
    flat_df = df.select("row.*", struct(*result_cols).alias(temp_col)).drop(
        *result_cols
    )
    return flat_df.withColumns(
        {name: col(temp_col)[name] for name in result_cols}
    ).drop(temp_col)


def with_tiebreaker(packed_df: DataFrame) -> DataFrame:
    """Add a ``serial`` sort key to the output of `pack`, unique even among duplicate rows.

    The result is materialized so that later passes and task retries see the same values. Only
    identical rows can swap order between runs.
    """
    row_hash = xxhash64(col("row").cast("string"))
    row_id = monotonically_increasing_id()
    tiebreaker = struct(row_hash.alias("content"), row_id.alias("number"))
    return materialize(packed_df.withColumn("serial", tiebreaker))


def batched_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func(texts, *other_columns)``, which operates on Arrow arrays, as a UDF.

    ``func`` receives batches of about `MAX_BATCH_BYTES`, and individual texts are never split.
    Columns not passed to the UDF stay in the JVM.
    """

    def apply_in_batches(texts: pa.Array, *others: pa.Array) -> pa.Array:
        sizes = pc.binary_length(texts).fill_null(0).to_numpy() + _MIN_ROW_BYTES
        batches = list(slice_by_size(sizes, MAX_BATCH_BYTES)) or [slice(0)]
        return pa.concat_arrays(
            [func(*(values[batch] for values in (texts, *others))) for batch in batches]
        )

    udf = arrow_udf(apply_in_batches, result_type)
    return lambda text, *others: udf(to_column(text).cast("string"), *others)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str,
    text_col: str,
    label_col: str,
    max_rows: int,
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by ID hash, returning ``text`` and ``label``.

    Rows with a null ID, label or text are dropped. Rows are deduplicated by ID, keeping the maximum
    label and text, and then by text, keeping the maximum label.
    """
    labels_df = labels.select(
        col(id_col).alias("id"), col(label_col).cast("int").alias("label")
    )
    deduplicated_df = (
        labels_df.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    sample_df = deduplicated_df.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts_df = docs.select(
        col(id_col).alias("id"), col(text_col).alias("text")
    ).dropna()
    return (
        texts_df.join(broadcast(sample_df), "id")
        .groupBy("id", "label")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(F.max("label").alias("label"))
    )
