"""Test the shared DataFrame operations and task helpers."""

from contextlib import ExitStack

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.test_layout import LARGE_TABLE_CONF
from touchline.llm import tables
from touchline.llm.arrays import factorise_hashes, mix64
from touchline.llm.shards import pack, unpack_ragged
from touchline.session import temporary_setting


def test_join_aggregate_uses_skew_join_for_hot_key(spark):
    skewed_df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id, -1) AS key", "xxhash64(id) AS value"
    )
    with ExitStack() as stack:
        for setting in LARGE_TABLE_CONF.items():
            stack.enter_context(temporary_setting(spark, *setting))
        joined_df = tables.join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        )
        assert len(joined_df.toArrow()) == 60_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_exclude_keys_filters_without_broadcast_above_row_limit(spark, monkeypatch):
    monkeypatch.setattr(tables, "BROADCAST_ROWS", 1)
    with temporary_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        filtered_df = tables.exclude_keys(
            spark.range(5).toDF("unwanted"), col("unwanted"), spark.range(1, 4)
        )
        assert sorted(filtered_df.collect()) == [(0,), (4,)]
    assert (
        "Broadcast" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    )


def test_factorise_hashes_is_exact_when_only_low_bits_differ():
    hashes = np.append(
        mix64(np.arange(5_000, dtype=np.uint64) % 3_000),
        np.arange(40, 0, -1).astype(np.uint64),
    )
    for subset in (hashes, hashes[:0]):
        for actual, expected in zip(
            factorise_hashes(subset),
            np.unique(subset, return_inverse=True),
            strict=True,
        ):
            assert actual.tolist() == expected.tolist()


@pytest.mark.parametrize("kind", [np.uint64, np.int64, np.float64])
def test_pack_and_unpack_round_trip(kind):
    values = np.array([0, 3, 70_000, 5, 2**62, 1, 1], kind)
    offsets = np.array([0, 3, 4, 7])
    assert [array.tolist() for array in unpack_ragged(pack(values, offsets), kind)] == [
        values.tolist(),
        offsets.tolist(),
    ]
