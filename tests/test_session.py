"""Intermediate tables: written for good, or removed with the block that needs them."""

from __future__ import annotations

import os

import pytest

from basketlens.session import checkpoint, temporary_tables, write_table


def folder_of(df) -> str:
    return os.path.dirname(df.inputFiles()[0].removeprefix("file:").replace("///", "/"))


def test_temporary_tables_are_removed(spark):
    kept = folder_of(checkpoint(spark.range(3)))
    with temporary_tables(spark):
        outer = folder_of(checkpoint(spark.range(4)))
        with temporary_tables(spark):
            inner = folder_of(spark.read.parquet(write_table(spark.range(5))))
            assert os.path.isdir(inner)
        assert os.path.isdir(outer) and not os.path.exists(inner)
    assert os.path.isdir(kept) and not os.path.exists(outer)


def test_tables_of_a_failed_block_are_removed(spark):
    with pytest.raises(RuntimeError, match="half way"):
        with temporary_tables(spark):
            folder = folder_of(checkpoint(spark.range(3)))
            raise RuntimeError("half way")
    assert not os.path.exists(folder)
