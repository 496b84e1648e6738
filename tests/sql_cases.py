"""Pairs of (job, expected-result SQL) checked against DuckDB."""

from kpiflow.plans import advertising as ad
from kpiflow.plans import advertising_sql as ad_sql
from kpiflow.plans import audience, engagement_sql, scorecard
from kpiflow.plans import insurance as ins
from kpiflow.plans import insurance_sql as ins_sql
from kpiflow.plans import profiling as prof
from kpiflow.plans import profiling_sql as prof_sql

CASES = {
    "campaign_attributes": (ad.campaign_attributes, ad_sql.CAMPAIGN_ATTRIBUTES_SQL),
    "ad_group_attributes": (ad.ad_group_attributes, ad_sql.AD_GROUP_ATTRIBUTES_SQL),
    "ad_attributes": (ad.ad_attributes, ad_sql.AD_ATTRIBUTES_SQL),
    "campaign_name_split": (ad.campaign_name_split, ad_sql.CAMPAIGN_NAME_SPLIT_SQL),
    "ad_hierarchy_dim": (ad.ad_hierarchy_dim, ad_sql.HIERARCHY_DIM_SQL),
    "ad_lines_current": (ad.current_lines, ad_sql.CURRENT_LINES_SQL),
    "ad_daily_table": (ad.daily, ad_sql.DAILY_TABLE_SQL),
    "ad_monthly_rollup": (ad.ad_monthly_rollup, ad_sql.MONTHLY_ROLLUP_SQL),
    "ad_monthly_kpis": (ad.monthly, ad_sql.MONTHLY_KPIS_SQL),
    "ad_monthly_kpis_roi_fraction": (ad.ad_monthly_kpis_roi_fraction, ad_sql.MONTHLY_KPIS_ROI_FRACTION_SQL),
    "ad_rolling_kpis_calendar": (ad.ad_rolling_kpis_calendar, ad_sql.ROLLING_KPIS_CALENDAR_SQL),
    "ad_monthly_reconcile": (ad.ad_monthly_reconcile, ad_sql.MONTHLY_RECONCILE_SQL),
    "ad_join_quality_report": (ad.ad_join_quality_report, ad_sql.JOIN_QUALITY_REPORT_SQL),
    "late_line_report": (ad.late_lines, ad_sql.LATE_LINE_REPORT_SQL),
    "platform_monthly_kpis": (ad.platform_monthly_kpis, ad_sql.PLATFORM_MONTHLY_KPIS_SQL),
    "brand_type_monthly_kpis": (ad.brand_type_monthly_kpis, ad_sql.BRAND_TYPE_MONTHLY_KPIS_SQL),
    "audience_platform_performance": (ad.audience_platform_performance, ad_sql.AUDIENCE_PLATFORM_PERFORMANCE_SQL),
    "video_quartile_retention": (ad.video_quartile_retention, ad_sql.VIDEO_QUARTILE_RETENTION_SQL),
    "campaign_conversion_rates": (ad.campaign_conversion_rates, ad_sql.CAMPAIGN_CONVERSION_RATES_SQL),
    "top_ads_by_ctr": (ad.top_ads_by_ctr, ad_sql.TOP_ADS_BY_CTR_SQL),
    "campaign_cumulative_spend": (ad.campaign_cumulative_spend, ad_sql.CAMPAIGN_CUMULATIVE_SPEND_SQL),
    "ad_spend_month_over_month": (ad.ad_spend_month_over_month, ad_sql.AD_SPEND_MONTH_OVER_MONTH_SQL),
    "ad_lifetime_summary": (ad.ad_lifetime_summary, ad_sql.AD_LIFETIME_SUMMARY_SQL),
    "campaign_group_spend_share": (ad.campaign_group_spend_share, ad_sql.CAMPAIGN_GROUP_SPEND_SHARE_SQL),
    "placement_mix": (ad.placement_mix, ad_sql.PLACEMENT_MIX_SQL),
    "ad_metrics_null_counts": (prof.ad_metrics_null_counts, prof_sql.AD_METRICS_NULL_COUNTS_SQL),
    "policy_type_dim": (ins.policy_type_dim, ins_sql.POLICY_TYPE_DIM_SQL),
    "policy_level_dim": (ins.policy_level_dim, ins_sql.POLICY_LEVEL_DIM_SQL),
    "policy_state_dim": (ins.policy_state_dim, ins_sql.POLICY_STATE_DIM_SQL),
    "clv_band_shares": (ins.clv_band_shares, ins_sql.CLV_BAND_SHARES_SQL),
    "clv_bands_contiguous": (ins.clv_bands_contiguous, ins_sql.CLV_BANDS_CONTIGUOUS_SQL),
    "policy_state_summary": (ins.policy_state_summary, ins_sql.STATE_SUMMARY_SQL),
    "policy_response_rates": (ins.policy_response_rates, ins_sql.RESPONSE_RATES_SQL),
    "policy_segment_value": (ins.policy_segment_value, ins_sql.SEGMENT_VALUE_SQL),
    "policy_duplicate_customers": (ins.policy_duplicate_customers, ins_sql.DUPLICATE_CUSTOMERS_SQL),
    "policy_null_counts": (prof.policy_null_counts, prof_sql.POLICY_NULL_COUNTS_SQL),
    "policy_value_frequencies": (prof.policy_value_frequencies, prof_sql.POLICY_VALUE_FREQUENCIES_SQL),
    "policy_top_values": (prof.policy_top_values, prof_sql.POLICY_TOP_VALUES_SQL),
    "ad_lines_valid": (ad.valid_lines, ad_sql.VALID_LINES_SQL),
    "ad_quarantine_summary": (ad.ad_quarantine_summary, ad_sql.QUARANTINE_SUMMARY_SQL),
    "ad_daily_conform_check": (ad.ad_daily_conform_check, ad_sql.DAILY_CONFORM_CHECK_SQL),
    "ad_frequency_capping_report": (audience.ad_frequency_capping_report, engagement_sql.FREQUENCY_CAPPING_SQL),
    "campaign_audience_overlap": (audience.campaign_audience_overlap, engagement_sql.AUDIENCE_OVERLAP_SQL),
    "ad_spend_outliers": (ad.ad_spend_outliers, engagement_sql.SPEND_OUTLIERS_SQL),
    "policy_retention_report": (ins.policy_retention_report, engagement_sql.RETENTION_SQL),
    "policy_records_passed": (ins.policy_passed, ins_sql.PASSED_RECORDS_SQL),
}

# Jobs that write and read back; they take an output folder.
WRITING_CASES = {
    "campaign_scorecard": (scorecard.campaign_scorecard, engagement_sql.SCORECARD_SQL),
    "ad_metrics_quarantine": (ad.ad_metrics_quarantine, ad_sql.QUARANTINE_SQL),
    "ad_monthly_platform_publish": (ad.ad_monthly_platform_publish, ad_sql.MONTHLY_KPIS_SQL),
    "policy_star_split": (ins.policy_star_split, ins_sql.STAR_FACT_SQL),
    "policy_snapshot": (ins.policy_snapshot, ins_sql.SNAPSHOT_SQL),
    "policy_customer_metrics": (ins.policy_customer_metrics, ins_sql.CUSTOMER_METRICS_SQL),
    "policy_quarantine": (ins.policy_quarantine, ins_sql.QUARANTINE_SQL),
}
