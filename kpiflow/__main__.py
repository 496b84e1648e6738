"""Run one job from the command line.

    python -m kpiflow <job> --root <raw tables folder> [--out <folder>] [--run-date YYYY-MM-DD]
    spark-submit --py-files kpiflow.zip kpiflow/__main__.py ad_raw_to_tables --root s3://... --out s3://...

Jobs that publish write under ``--out`` themselves; for the others ``--out`` receives the result
as Parquet. Without ``--out`` the first rows are printed.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import SparkSession

from kpiflow.plans import advertising, attribution, audience, engagement, insurance, pipelines, profiling, scorecard

JOBS = {
    **{
        name: getattr(advertising, name)
        for name in [
            "campaign_attributes",
            "ad_group_attributes",
            "ad_attributes",
            "campaign_name_split",
            "ad_hierarchy_dim",
            "ad_lines_current",
            "ad_daily_table",
            "ad_monthly_rollup",
            "ad_monthly_kpis",
            "ad_monthly_kpis_roi_fraction",
            "ad_monthly_platform_publish",
            "ad_rolling_kpis_calendar",
            "ad_monthly_reconcile",
            "ad_metrics_quarantine",
            "ad_quarantine_summary",
            "ad_daily_conform_check",
            "ad_join_quality_report",
            "platform_monthly_kpis",
            "brand_type_monthly_kpis",
            "audience_platform_performance",
            "video_quartile_retention",
            "campaign_conversion_rates",
            "top_ads_by_ctr",
            "campaign_cumulative_spend",
            "ad_spend_month_over_month",
            "ad_lifetime_summary",
            "campaign_group_spend_share",
            "placement_mix",
            "spend_percentiles_by_platform",
            "active_ads_approx",
            "ad_spend_outliers",
        ]
    },
    **{
        name: getattr(engagement, name)
        for name in ["ad_reach_frequency", "ad_return_on_ad_spend", "landing_page_engagement", "ad_last_touch_attribution"]
    },
    "ad_frequency_capping_report": audience.ad_frequency_capping_report,
    "campaign_audience_overlap": audience.campaign_audience_overlap,
    "platform_multi_touch_attribution": attribution.platform_multi_touch_attribution,
    "campaign_scorecard": scorecard.campaign_scorecard,
    "late_line_report": advertising.late_lines,
    "ad_lines_valid": advertising.valid_lines,
    **{
        name: getattr(insurance, name)
        for name in [
            "policy_star_split",
            "policy_star_split_strict",
            "policy_type_dim",
            "policy_level_dim",
            "policy_state_dim",
            "policy_snapshot",
            "policy_customer_metrics",
            "clv_band_shares",
            "clv_bands_contiguous",
            "policy_state_summary",
            "policy_response_rates",
            "policy_segment_value",
            "policy_quarantine",
            "policy_clv_quantiles",
            "policy_duplicate_customers",
            "policy_customer_dim",
            "policy_customer_history",
            "policy_retention_report",
            "policy_delivery_drift",
            "offer_response_propensity",
        ]
    },
    "policy_records_passed": insurance.policy_passed,
    **{
        name: getattr(profiling, name)
        for name in [
            "ad_metrics_null_counts",
            "ad_metrics_summary_stats",
            "ad_metrics_distinct_counts",
            "policy_null_counts",
            "policy_summary_stats",
            "policy_value_frequencies",
            "policy_top_values",
            "table_preview",
        ]
    },
    "ad_raw_to_tables": pipelines.ad_raw_to_tables,
    "policy_raw_to_tables": pipelines.policy_raw_to_tables,
}


def parse(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="kpiflow", description="Run one kpiflow job.")
    p.add_argument("job", choices=sorted(JOBS))
    p.add_argument("--root", required=True, help="folder holding the raw tables (<name>.parquet or <name>.csv)")
    p.add_argument("--out", help="output folder")
    p.add_argument("--run-date", help="run date YYYY-MM-DD for dated jobs")
    p.add_argument("--show", type=int, default=20, help="rows to print when no output folder is given")
    return p.parse_args(argv)


def run(spark: SparkSession, args: argparse.Namespace):
    job = JOBS[args.job]
    params = inspect.signature(job).parameters
    kwargs = {}
    if args.run_date and "run_date" in params:
        kwargs["run_date"] = args.run_date
    writes_itself = "out" in params
    if args.out and writes_itself:
        kwargs["out"] = args.out
    result = job(spark, args.root, **kwargs)
    if args.out and not writes_itself:
        result.write.mode("overwrite").parquet(args.out)
    return result


def main(argv: list[str] | None = None) -> int:
    args = parse(sys.argv[1:] if argv is None else argv)
    spark = SparkSession.builder.appName(f"kpiflow-{args.job}").getOrCreate()
    result = run(spark, args)
    if not args.out:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
