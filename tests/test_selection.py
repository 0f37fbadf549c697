"""Exact quantiles from brackets equal those of all values in order."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendscope.operators.selection import quantile_by


@pytest.mark.parametrize("fraction", [0.0, 0.25, 0.5, 0.9, 1.0])
@pytest.mark.parametrize("accuracy", [20, 10_000])
def test_quantiles_equal_sorting(spark, fraction, accuracy):
    rng = np.random.default_rng(7)
    groups = {"wide": np.exp(rng.normal(0, 9, 3001)), "tied": np.repeat([1.5, 2.5, 9.0], [700, 1, 699]),
              "two": [4.0, 1.0], "one": [3.0], None: rng.normal(size=500)}
    rows = [(name, float(value)) for name, values in groups.items() for value in values] + [("one", None)]
    found = quantile_by(spark.createDataFrame(rows, "g string, v double"), ["g"], "v", fraction,
                        also=[F.max("v").alias("most")], accuracy=accuracy)
    got = {row.g: (row.n, row.most, row.quantile) for row in found.collect()}
    assert set(got) == set(groups)
    for name, values in groups.items():
        assert got[name][:2] == (len(values), max(values))
        assert got[name][2] == pytest.approx(np.quantile(values, fraction), rel=1e-12)


def test_no_rows_give_no_groups(spark):
    assert quantile_by(spark.createDataFrame([], "g string, v double"), ["g"], "v", 0.5).count() == 0
