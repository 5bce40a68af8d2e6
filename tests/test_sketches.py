"""Approximate column profiles stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from marginfold.operators import sketches
from tests.helpers import to_sorted_rows


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def labelled(folder):
    return pd.read_parquet(f"{folder}/labelled_passengers.parquet")


def test_estimate_modes_when_cardinality_exceeds_sketch_capacity(spark):
    df = spark.range(300_000).selectExpr(
        "string(id) AS unique", "if(id % 500 = 0, 'common', string(id)) AS mixed"
    )
    mixed, unique = to_sorted_rows(sketches.estimate_modes(df, ["unique", "mixed"]))
    assert unique == ("unique", 300_000, "0", 1)
    assert mixed[2] == "common" and mixed[3] == pytest.approx(600, abs=90)
