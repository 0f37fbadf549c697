"""Gaps in registers and the market cube on small made-up rows."""

import datetime as dt
from itertools import groupby

import pytest

from fixtures import batches_table, loan, loans_table, market_loans
from lendscope.operators.gaps import number_gaps
from lendscope.plans import filings, market


def test_dropped_and_never_sent_loans(spark):
    day = dt.datetime(2013, 1, 5, tzinfo=dt.timezone.utc)
    batches = batches_table(spark, [(1, 2012, "A", 1, day), (2, 2012, "A", 2, day), (3, 2012, "B", 1, day)])
    loans = loans_table(spark, [
        *[loan(2012, "A", number, 1) for number in (1, 3, 4, 4, 9)],         # replaced
        *[loan(2012, "A", number, 2) for number in (2, 2, 6, 3_000_000)],    # current
        loan(2012, "A", 5, 99), *[loan(2012, "B", number, 3) for number in (7, 8)]])
    found = sorted(map(tuple, filings.register_gaps_df(loans, batches).collect()))
    assert found == [(2012, "A", 1, 3, 5, 3, 3), (2012, "A", 1, 7, 2_999_999, 2_999_993, 1)]


@pytest.mark.parametrize("block", [1, 3, 7, 1000])
def test_gaps_do_not_depend_on_blocks(spark, block):
    present = {-4, -3, 2, 3, 8, 9, 10, 30, 31, 50}
    known = {-9, -1, 0, 4, 15, 16, 17, 29, 49, 60}
    rows = [("r", n, n in present) for n in present | known] + [("only known", 1, False), ("single", 5, True)]
    numbers = spark.createDataFrame(rows, "register string, number long, present boolean")
    found = sorted(tuple(row)[1:] for row in number_gaps(numbers, ["register"], "number", "present", block).collect())
    runs = [[n for n in run] for missing, run in groupby(range(-4, 51), lambda n: n not in present) if missing]
    assert found == [(run[0], run[-1], len(run), len(known & set(run))) for run in runs]


def test_cube_counts_lenders_once_and_leaves_nulls_out_of_their_mixes_only(spark):
    cube = {tuple(row)[:4]: tuple(row)[4:] for row in market.market_cube_df(market_loans(spark)).collect()}
    assert cube[None, None, None, None] == (10, 1970, 3)
    assert cube[2014, None, None, None] == (4, 970, 3)
    assert cube[None, "VA", None, None] == (7, 1500, 2)
    assert cube[2013, "VA", "Loudoun", "Refinance"] == (1, 0, 1)
    assert sum(value[0] for key, value in cube.items() if key[1] and key[0] is key[2] is key[3] is None) == 9
    assert market.market_cube_df(market_loans(spark).limit(0)).count() == 0
