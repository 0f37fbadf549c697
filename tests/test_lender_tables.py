"""Lender names over years, entries and exits, and the spread over states, on small made-up tables."""

from fixtures import loan, loans_table, table
from lendscope.plans import lenders
from lendscope.sources.schema import INSTITUTIONS


def panel(spark, rows):
    return table(spark, INSTITUTIONS, [
        {"as_of_year": year, "respondent_id": lender, "agency_code": 1, "respondent_name_ts": name}
        for year, lender, name in rows])


def rows(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_a_lender_keeps_the_name_of_its_latest_named_year(spark):
    names = panel(spark, [(2012, "A", "Old Bank"), (2013, "A", " new b\xe4nk "), (2013, "A", "NEW B\xc4NK"),
                          (2013, "A", "Newer"), (2014, "A", "  "), (2014, "A", None), (2012, "B", None)])
    loans = loans_table(spark, [loan(2015, "A", 1), loan(2015, "C", 1), loan(2015, "C", 2)])
    assert rows(lenders.lender_dimension_df(names, loans)) == [
        ("A", 1, "NEW B\xc4NK", 3, 2012, 2014), ("B", 1, None, 0, 2012, 2012), ("C", 1, None, 0, None, None)]


def test_entries_and_exits_compare_consecutive_years(spark):
    loans = loans_table(spark, [
        loan(2012, "A", 1, state="VA"), loan(2012, "B", 1, state="VA"), loan(2012, "B", 2, state="VA"),
        loan(2012, "A", 2, state="TX"),                                  # TX has no lender in 2013
        loan(2013, "A", 1, state="VA"), loan(2013, "C", 1, state="VA"),
        loan(2013, "C", 1, state="MD"), loan(2013, "C", 2, state=None), loan(2013, "D", 1, state="VA",
                                                                             conventional_conforming_flag="y"),
        loan(2015, "A", 1, state="VA")])                                 # nothing in 2014
    assert rows(lenders.lender_entry_exit_df(loans)) == [
        (2012, "TX", 1, None, None, None, None), (2012, "VA", 2, None, None, None, None),
        (2013, "MD", 1, 1, 1, 0, 0), (2013, "VA", 2, 1, 1, 1, 2), (2015, "VA", 1, None, None, None, None)]


def test_the_largest_state_of_a_lender(spark):
    names = panel(spark, [(2012, "A", "Bank"), (2012, "B", "Bank"), (2012, "C", None)])
    loans = loans_table(spark, [loan(2012, "A", 1, state="va "), loan(2012, "B", 1, state="VA"),
                                loan(2012, "A", 2, state="MD"), loan(2012, "B", 2, state=" "),
                                loan(2012, "B", 3, state="MD"), loan(2012, "C", 1, state="MD")])
    assert rows(lenders.lender_state_footprint_df(loans, names)) == [(2012, "Bank", 4, 2, "MD", 50.0)]


def test_years_of_the_cross_tab_are_the_callers(spark):
    names = panel(spark, [(2016, "A", "Bank"), (2017, "A", "Bank")])
    loans = loans_table(spark, [loan(2016, "A", 1, state="VA"), loan(2017, "A", 1, state="VA")])
    wide = lenders.top_lenders_year_pivot_df(loans, names, years=[2016, 2017, 2018])
    assert wide.columns[2:] == ["y2016", "y2017", "y2018"] and rows(wide) == [("VA", "Bank", 1, 1, None)]
