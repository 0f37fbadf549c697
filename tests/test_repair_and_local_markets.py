"""Repairs of the loan table and reports on local markets, on small made-up rows."""

from fixtures import loan, loans_table
from lendscope.plans import local_markets, repair


def test_states_and_flags_are_cleaned_or_filled(spark):
    flags = {"conventional_status": "Conventional", "conforming_status": "Conforming"}
    place = {"county_code": "001", "county_name": "Fairfax"}
    rows = [
        loan(2012, "A", 1, state="VA", state_code="51", **place),
        loan(2012, "A", 2, state=" va\t", state_code="51", conventional_conforming_flag=" y"),
        loan(2012, "A", 3, state=" \n", state_code="51", conventional_conforming_flag=None, **flags),
        loan(2012, "A", 4, state=None, conventional_conforming_flag="", conventional_status="FHA",
             conforming_status="Jumbo", **place),
        # The code is used by two states, and the place lies in another metro area.
        loan(2012, "A", 5, state="MD", state_code="24"), loan(2012, "A", 6, state="DC", state_code="24"),
        loan(2012, "A", 7, state=None, state_code="24", msa_md="1", conventional_conforming_flag=None, **place),
    ]
    found = repair.repair_state_and_flag_df(loans_table(spark, rows + rows[-1:]))
    assert sorted((r.sequence_number, r.state, r.state_source, r.conventional_conforming_flag, r.flag_source)
                  for r in found.collect()) == [
        (1, "VA", "given", "Y", "given"), (2, "VA", "cleaned", "Y", "cleaned"), (3, "VA", "filled", "Y", "filled"),
        (4, "VA", "filled", "N", "filled"), (5, "MD", "given", "Y", "given"), (6, "DC", "given", "Y", "given"),
        (7, None, None, None, None), (7, None, None, None, None)]


def test_missing_incomes_come_from_the_closest_large_group(spark):
    def row(number, income, state="VA", county="Fairfax", year=2012):
        return loan(year, "A", number, state=state, county_name=county, loan_purpose_description="Purchase",
                    applicant_income_000=income)

    rows = [row(1, "10"), row(2, " 20 "), row(3, "NA"), row(4, "90", county="Loudoun"), row(5, None, "va ", "Loudoun"),
            row(6, "1,250", state=None), row(7, "n/a", year=2013)]
    found = repair.fill_missing_incomes_df(loans_table(spark, rows), least=2).collect()
    assert sorted((r.sequence_number, r.income, r.income_source) for r in found) == [
        (1, 10, "known"), (2, 20, "known"), (3, 15, "county"), (4, 90, "known"), (5, 20, "state"),
        (6, 20, "year"), (7, None, None)]


def test_mergers_exactly_at_a_threshold_are_left_out(spark):
    def market(county, **lenders):
        return [loan(2012, lender, number, state="VA", county_name=county)
                for lender, count in lenders.items() for number in range(count)]

    # Shares of 10% and 10% raise the index by exactly 200; A takes part with both.
    rows = market("Fairfax", A=80, B=10, C=10) + market("Loudoun", **{f"L{n}": 1 for n in range(20)})
    found = local_markets.merger_screen_df(loans_table(spark, rows)).collect()
    assert sorted((r.county_name, r.respondent_id_a, r.respondent_id_b, r.market_loans) for r in found) == [
        ("Fairfax", "A", "B", 100), ("Fairfax", "A", "C", 100)]
    assert all(abs(r.hhi - 6600) < 1e-6 and abs(r.hhi_increase - 1600) < 1e-6 for r in found)


def test_peers_have_half_to_twice_the_loans(spark):
    # Lender: loans, of which in lower-income neighbourhoods.
    lenders = {"A": (1, 1), "B": (2, 0), "C": (4, 1), "D": (5, 5), "E": (11, 3)}
    rows = [loan(2012, lender, number, state="VA", tract_to_msa_md_income_pct="79.9" if number < low else "80")
            for lender, (count, low) in lenders.items() for number in range(count)]
    found = {r.respondent_id: (r.n_peers, r.percent, r.peer_percent)
             for r in local_markets.lender_peer_comparison_df(loans_table(spark, rows)).collect()}
    assert found == {"A": (1, 100, 0), "B": (2, 0, 40), "C": (2, 25, 71.43), "D": (1, 100, 25), "E": (0, 27.27, None)}


def test_homes_count_once_for_each_tract(spark):
    def row(number, tract, homes, purpose="Purchase", flag="Y"):
        return loan(2012, "A", number, state="VA", county_name="Fairfax", census_tract_number=tract,
                    number_of_owner_occupied_units=homes, loan_purpose_description=purpose,
                    conventional_conforming_flag=flag)

    rows = [row(1, "1", "300"), row(2, "1", "400", flag="N"), row(3, "2", "100", "Refinance"), row(4, "2", "NA"),
            row(5, "3", "NA"), row(6, None, "900")]
    (found,) = local_markets.lending_rate_by_county_df(loans_table(spark, rows)).collect()
    assert tuple(found)[3:] == (2, 500, 2, 1, 4, 2)


def test_empty_tables_give_no_rows(spark):
    none = loans_table(spark, [])
    for report in (repair.repair_state_and_flag_df, repair.fill_missing_incomes_df, local_markets.merger_screen_df,
                   local_markets.lending_rate_by_county_df, local_markets.lender_peer_comparison_df):
        assert report(none).count() == 0
