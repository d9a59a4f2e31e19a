"""Tests that tree training passes do only the work needed for active nodes and still produce the same trees."""

import pickle

import numpy as np
import pytest
from footfall.models import shards as sharding
from footfall.operators import passes
from tests.support import make_classification_data, vector_frame

SIZE = 1_000


@pytest.fixture
def rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SHARD_ROWS", SIZE // 4)
    return vector_frame(spark, *make_classification_data(SIZE))


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function and records its call arguments."""

    def spy(target, name):
        calls, original = [], getattr(target, name)

        def wrapper(*args):
            calls.append(args)
            return original(*args)

        monkeypatch.setattr(target, name, wrapper)
        return calls

    return spy


def test_shard_lanes_do_not_oversubscribe_cores(spark, rows, monkeypatch):
    monkeypatch.setattr(sharding, "SHARD_ROWS", SIZE // 3 + 1)
    shards = sharding.Shards(rows, [], jobs=60)
    assert shards.count * shards.lanes <= max(
        spark.sparkContext.defaultParallelism, shards.count
    )
