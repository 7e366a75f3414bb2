"""Saved models are found by name, and score rows that came after them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rebuyer.models import registry
from rebuyer.plans import jobs


def test_runs_of_a_name(spark, scratch):
    with pytest.raises(LookupError):
        registry.find_run(spark, scratch, "weekly")
    first, unfinished, other = (registry.new_run(scratch, n) for n in ("weekly", "weekly", "daily"))
    for run in (first, other):
        registry.finish_run(spark, run)
    assert registry.find_run(spark, scratch, "weekly") == first, "an unfinished run does not count"
    second = os.path.join(scratch, "weekly", "99999999-later")
    registry.finish_run(spark, second)
    assert registry.find_run(spark, scratch, "weekly") == second
    assert registry.find_run(spark, scratch, "weekly", os.path.basename(first)) == first
    assert registry.complete_runs(spark, scratch, "daily") == [os.path.basename(other)]
    with pytest.raises(LookupError):
        registry.find_run(spark, scratch, "weekly", os.path.basename(unfinished))
