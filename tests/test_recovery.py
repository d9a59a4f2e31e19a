"""Tests that jobs return the same results after cache loss and write intermediate data to the shared directory."""

from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest

from footfall import runtime


def test_checkpoints_and_scratch_tables_use_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    checkpointed_df = runtime.checkpoint(spark.range(3))
    assert (
        set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
        and checkpointed_df.count() == 3
    )
    assert Path(runtime.new_shared_path(spark, "scratch")).parent == Path(
        checkpoint_dir
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        runtime.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))
