"""Named jobs, for running any report or check by name from the command line.

Each entry is a function of ``(spark, base_dir)`` returning a DataFrame.
"""

from __future__ import annotations

from lendscope.streaming import queries as streaming
from lendscope.plans import (
    approx, cleaning, filings, lenders, local_markets, market, metrics, prepare, publishing, quality, repair,
)

JOBS = {
    # market size and share
    "state_volume_share": market.state_volume_share,
    "state_volume_share_selected": market.state_volume_share_selected,
    "state_amount_share": market.state_amount_share,
    "state_amount_share_selected": market.state_amount_share_selected,
    "state_market_summary": market.state_market_summary,
    "state_volume_change": market.state_volume_change,
    "purpose_by_state": market.purpose_by_state,
    "purpose_by_state_preview": market.purpose_by_state_preview,
    "purpose_running_total": market.purpose_running_total,
    "purpose_by_year": market.purpose_by_year,
    "income_ratio_by_state": market.income_ratio_by_state,
    "loan_type_mix_by_state": market.loan_type_mix_by_state,
    "tract_income_band_mix": market.tract_income_band_mix,
    "market_cube": market.market_cube,
    "publish_market_reports": publishing.publish_market_reports,
    "distinct_states": market.distinct_states,
    "distinct_years": market.distinct_years,
    # any-column metrics
    "metrics_by_county": metrics.metrics_by_county,
    "metrics_by_metro": metrics.metrics_by_metro,
    "metrics_by_purpose": metrics.metrics_by_purpose,
    "metrics_wide": metrics.metrics_wide,
    "top_groups_by_count": metrics.top_groups_by_count,
    # lenders
    "top_lenders_by_year": lenders.top_lenders_by_year,
    "top_lenders_by_year_selected": lenders.top_lenders_by_year_selected,
    "top_lenders_year_pivot": lenders.top_lenders_year_pivot,
    "lender_running_total": lenders.lender_running_total,
    "top_lenders_by_purpose": lenders.top_lenders_by_purpose,
    "top_lenders_by_purpose_selected": lenders.top_lenders_by_purpose_selected,
    "top_lenders_purpose_pivot": lenders.top_lenders_purpose_pivot,
    "top_lender_counts": lenders.top_lender_counts,
    "lender_count_by_state_year": lenders.lender_count_by_state_year,
    "lender_share_by_state_year": lenders.lender_share_by_state_year,
    "lender_concentration": lenders.lender_concentration,
    "unmatched_loans": lenders.unmatched_loans,
    "lender_name_variants": lenders.lender_name_variants,
    "lender_dimension": lenders.lender_dimension,
    "lender_entry_exit": lenders.lender_entry_exit,
    "lender_state_footprint": lenders.lender_state_footprint,
    "merger_screen": local_markets.merger_screen,
    "lender_peer_comparison": local_markets.lender_peer_comparison,
    "lending_rate_by_county": local_markets.lending_rate_by_county,
    # cleaning and profiling
    "clean_loan_measures": cleaning.clean_loan_measures,
    "coerce_numeric": cleaning.coerce_numeric,
    "coercion_failures": cleaning.coercion_failures,
    "missing_markers": cleaning.missing_markers,
    "fill_missing_incomes": repair.fill_missing_incomes,
    "repair_state_and_flag": repair.repair_state_and_flag,
    "numeric_summary": cleaning.numeric_summary_query,
    "null_counts": cleaning.null_counts_query,
    # quality
    "iqr_outliers": quality.iqr_outlier_loans,
    "zscore_outliers": quality.zscore_outlier_loans,
    "mad_repair": quality.mad_repaired_amounts,
    "income_iqr_outliers": quality.income_iqr_outliers,
    "amount_percentiles": quality.amount_percentiles,
    "amount_population_stats": quality.amount_population_stats,
    "duplicate_loan_keys": quality.duplicate_loan_keys,
    "duplicate_institution_keys": quality.duplicate_institution_keys,
    "recheck_quality_after_append": quality.recheck_quality_after_append,
    "conforming_limit_check": quality.conforming_limit_check,
    # preparation and export
    "ingest_loan_records": prepare.ingest_loan_records,
    "ingest_institutions": prepare.ingest_institutions,
    "land_csv_files": prepare.land_csv_files,
    "enrich_loans": prepare.enrich_loans,
    "prepare_enriched_loans": prepare.prepare_enriched_loans,
    "loan_size_deciles": prepare.loan_size_deciles,
    "decile_edges": prepare.decile_edges,
    "decile_mix_by_state": prepare.decile_mix_by_state,
    "json_records": prepare.json_records,
    "export_state_selection": prepare.export_state_selection,
    "export_loans_json_by_state": prepare.export_loans_json_by_state,
    "export_loans_json_selected": prepare.export_loans_json_selected,
    # filings
    "apply_resubmissions": filings.apply_resubmissions,
    "unique_loan_register": filings.unique_loan_register,
    "market_revision_history": filings.market_revision_history,
    "validate_filing_batches": filings.validate_filing_batches,
    "late_filing_report": filings.late_filing_report,
    "late_filing_effect": filings.late_filing_effect,
    "filing_summary": filings.filing_summary,
    "incremental_batch_load": filings.incremental_batch_load,
    "resubmission_changes": filings.resubmission_changes,
    "register_gaps": filings.register_gaps,
    # approximate versions for very large inputs
    "approx_loan_size_deciles": approx.approx_loan_size_deciles,
    "approx_amount_quartiles_by_state_year": approx.approx_amount_quartiles_by_state_year,
    "approx_distinct_lenders_by_state": approx.approx_distinct_lenders_by_state,
    "approx_median_income_by_state": approx.approx_median_income_by_state,
    # streaming
    "streaming_state_volume": streaming.streaming_state_volume,
    "streaming_daily_arrivals": streaming.streaming_daily_arrivals,
    "streaming_duplicate_keys": streaming.streaming_duplicate_keys,
    "streaming_current_loans": streaming.streaming_current_loans,
}
