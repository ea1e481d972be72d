"""Production reports against their reference SQL, on the small and the odd data."""

import pytest

from snapgrid.plans import production_reports as pr
from snapgrid.plans.oracles import oracle_queries
from tests.compare import assert_same_rows

SQL = oracle_queries()

JOBS = {
    "facility_month_summary": pr.facility_month_summary_job,
    "rejections_by_cap": pr.rejections_by_cap_job,
    "unmapped_pairs": pr.unmapped_pairs_job,
    "unmapped_pairs_trend": pr.unmapped_pairs_trend_job,
    "rejection_rate_trend": pr.rejection_rate_trend_job,
    "top_rejected_procedures": pr.top_rejected_procedures_job,
    "top_facilities_by_month": pr.top_facilities_by_month_job,
    "year_to_date_production": pr.year_to_date_production_job,
    "rolling_three_month_production": pr.rolling_three_month_production_job,
    "care_level_pivot_by_facility": pr.care_level_pivot_by_facility_job,
    "monthly_care_level_totals": pr.monthly_care_level_totals_job,
    "rule_coverage_by_facility": pr.rule_coverage_by_facility_job,
    "procedure_rejection_rates": pr.procedure_rejection_rates_job,
    "production_after_deactivation": pr.production_after_deactivation_job,
    "same_month_production_staff": pr.same_month_production_staff_job,
    "late_resubmissions": pr.late_resubmissions_job,
    "guard_single_month": pr.guard_single_month_job,
    "batch_file_profile": pr.batch_file_profile_job,
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, odd, name):
    if name not in SQL:
        pytest.skip("no reference SQL")
    assert_same_rows(JOBS[name](spark, odd), odd, SQL[name])
