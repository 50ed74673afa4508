"""Scratch folders are removed, and nothing else."""

from __future__ import annotations

import os

from tierlake.session import fresh_folder, remove_scratch


def test_only_own_folders_go(spark, tmp_path):
    remove_scratch(spark)
    used, unused = fresh_folder(spark, "a"), fresh_folder(spark, "b")
    spark.range(3).write.parquet(used)
    spark.range(3).write.parquet(f"{tmp_path}/other")
    assert remove_scratch(spark) == 1 and remove_scratch(spark) == 0
    assert not os.path.exists(used.removeprefix("file:")) and not os.path.exists(unused.removeprefix("file:"))
    assert spark.read.parquet(f"{tmp_path}/other").count() == 3
