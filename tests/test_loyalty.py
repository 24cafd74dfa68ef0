"""Retention against SQL, and the return model against counting earlier sales."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from innkeep.plans import loyalty
from innkeep.plans.common import keyed_sales
from tests.oracle import assert_same


@pytest.mark.parametrize("name", ["member_cohort_retention", "repeat_member_share_weekly"])
def test_matches_sql(spark, small_dir, name):
    assert assert_same(getattr(loyalty, name)(spark, small_dir), small_dir, getattr(loyalty, f"{name.upper()}_SQL")) > 0


def ranking(score: np.ndarray, came: np.ndarray) -> float:
    """Share of pairs in which the one who came scores higher; ties count half."""
    yes, no = score[came], np.sort(score[~came])
    return float((np.searchsorted(no, yes, "left") + np.searchsorted(no, yes, "right")).mean() / 2 / len(no))


def test_return_model_ranks_members_as_well_as_their_sales(spark, medium_dir):
    start, end = dt.datetime(2023, 8, 1), dt.datetime(2023, 9, 1)
    earlier, came = {}, set()
    for r in keyed_sales(spark, medium_dir, ("timestamp",)).where("timestamp is not null").collect():
        if r.timestamp < start:
            earlier[r.member_key] = earlier.get(r.member_key, 0) + 1
        elif r.timestamp < end:
            came.add(r.member_key)
    found = {r.member_key: r.p_return for r in loyalty.member_return_model(spark, medium_dir).collect()}
    assert found.keys() == earlier.keys() and all(0 <= p <= 1 for p in found.values())
    keys = list(found)
    returned = np.array([k in came for k in keys])
    model, count = (ranking(np.array([x[k] for k in keys], dtype=float), returned) for x in (found, earlier))
    print(f"model {model:.3f}, sales {count:.3f}, {returned.sum()} of {len(keys)} came")
    assert model >= count - 0.02 - 1 / min(returned.sum(), (~returned).sum()) ** 0.5


def test_return_model_without_examples(spark, small_dir):
    assert loyalty.member_return_model(spark, small_dir, "1990-01-01").count() == 0
