import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count_if, spark_partition_id, when

from tests.comparing import assert_same_rows
from tillwise.operators.running import number_rows, with_running_columns
from tillwise.session import overriding


@pytest.mark.parametrize("size", [0, 1, 45, 3000])
@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_columns_match_python_reference(spark, size, keys):
    rng = random.Random(size)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, None, "", f"k{rng.randrange(200)}"]),
            rng.choice([None, dt.date(2023, 1, 1), dt.date(2023, 1, 1 + n % 9)]),
            n,
            rng.choice([None, 1, -7, n]),
        )
        for n in range(size)
    ]

    def get_group_key(row):
        return repr(row[: len(keys)])

    expected = []
    sorted_rows = sorted(
        rows, key=lambda row: (get_group_key(row), row[1] or dt.date.min, -row[2])
    )
    for _, group_rows in groupby(sorted_rows, get_group_key):
        group_rows = list(group_rows)
        running_sum = 0
        previous_value = None
        group_total = sum(row[3] or 0 for row in group_rows)
        for row in group_rows:
            running_sum += row[3] or 0
            expected.append((*row, running_sum, group_total, previous_value))
            previous_value = row[3]

    df = spark.createDataFrame(rows, "key string, day date, n int, value int")
    actual_df = with_running_columns(
        df,
        keys,
        ["day", -col("n")],
        sums={"so_far": "value"},
        totals={"whole": "value"},
        previous={"before": "value"},
    )
    assert actual_df.columns == [*df.columns, "so_far", "whole", "before"]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_hot_key_is_spread_across_partitions(spark, keys):
    num_rows = 60_000
    df = spark.range(num_rows).withColumn(
        "key", when(col("id") % 2 == 0, -1).otherwise(col("id") % 999)
    )
    conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overriding(spark, conf):
        numbered_df = number_rows(df, keys, ["id"], "nth")
        partition_sizes = (
            numbered_df.groupBy(spark_partition_id())
            .agg(count_if(col("nth") > 0))
            .collect()
        )
    assert sum(size for _, size in partition_sizes) == num_rows
    assert max(size for _, size in partition_sizes) < num_rows / 10
