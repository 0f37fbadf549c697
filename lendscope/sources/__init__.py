"""Reading, landing and exporting the loan, lender-panel and filing tables."""
