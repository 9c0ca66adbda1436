"""Tests for the physical plan properties that determine how the jobs scale."""

import re

import pytest

from halfstar.models.bias import ItemTotals
from halfstar.queries import holdouts
from halfstar.queries.inputs import history
from halfstar.settings import SHRINKAGE_GRID
from tests.helpers import physical_plan


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_stratified_split_result_needs_no_shuffle_sort_or_hashing(spark, small_data):
    assert not re.search(
        "Exchange|Sort|Window|md5",
        physical_plan(holdouts.stratified_split(spark, small_data)),
    )


def test_shrinkage_grid_uses_one_scan_and_one_shuffle(spark, small_data):
    train_df = history(spark, small_data)
    plan = physical_plan(ItemTotals.of(train_df).user_effects(train_df, SHRINKAGE_GRID))
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (1, 1)
