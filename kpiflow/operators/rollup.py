"""Monthly rollup of the daily campaign table, ratio KPIs and rolling three-row KPIs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.dates import month_index
from kpiflow.functions.numbers import MONEY, money_sum, ratio, round_half_up
from kpiflow.operators.rolling import DEFAULT_BLOCK_ROWS, rolling_range, rolling_rows
from kpiflow.sources.schemas import MONTHLY_KEYS, MONTHLY_KPI_COLUMNS, SEGMENT_KEYS, SEGMENT_ORDER

# Default ROI factor: conversions per hundred units of spend.
ROI_FACTOR = 100
# Rows of the segment before each row that the rolling KPIs take in.
PRECEDING_ROWS = 2


def valid_metrics(df: DataFrame) -> Column:
    """The delivery filter of every monthly report: impressions > 0, clicks >= 0, spend >= 0.

    A NULL in any of the three fails the comparison and drops the row.
    """
    return (F.col("impressions") > 0) & (F.col("clicks") >= 0) & (F.col("spend") >= 0)


def keep_valid(df: DataFrame) -> DataFrame:
    return df.where(valid_metrics(df))


def with_year_month(df: DataFrame, date_col: str = "date") -> DataFrame:
    d = F.col(date_col).cast("date")
    return df.withColumn("year", F.year(d)).withColumn("month", F.month(d))


def sum_metrics(metrics: Sequence[str] = ("impressions", "clicks", "spend", "conversions", "completed")) -> list[Column]:
    """Sums that skip NULLs (NULL when all are NULL); counts as bigint, money summed exactly."""
    out = []
    for m in metrics:
        if m == "spend":
            out.append(money_sum("spend").alias("spend"))
        else:
            out.append(F.sum(F.col(m).cast("bigint")).alias(m))
    return out


def monthly_rollup(daily: DataFrame, keys: Sequence[str] = MONTHLY_KEYS) -> DataFrame:
    """Sum valid daily rows per ad attributes and calendar month.

    NULL keys form their own groups. The aggregate is partial per input partition before the
    shuffle, so a hot ad costs one row per map task, not its line count.
    """
    rows = with_year_month(keep_valid(daily))
    return rows.groupBy(*keys, "year", "month").agg(*sum_metrics())


def ratio_kpis(df: DataFrame, roi_factor: float = ROI_FACTOR, cpm_divide_first: bool = False) -> DataFrame:
    """CTR, CPC, CPA, ROI, CPM and completion_rate from summed columns; unrounded, NULL on a
    zero or NULL divisor. ``roi_factor`` 1 gives conversions per unit of spend;
    ``cpm_divide_first`` computes CPM as spend / impressions * 1000."""
    if cpm_divide_first:
        cpm = ratio("spend", "impressions") * F.lit(1000.0)
    else:
        cpm = ratio(F.col("spend") * F.lit(1000.0), "impressions")
    if roi_factor == 1:
        roi = ratio("conversions", "spend")
    else:
        roi = ratio(F.col("conversions") * F.lit(roi_factor), "spend")
    return df.withColumns(
        {
            "CTR": ratio("clicks", "impressions"),
            "CPC": ratio("spend", "clicks"),
            "CPA": ratio("spend", "conversions"),
            "ROI": roi,
            "CPM": cpm,
            "completion_rate": ratio("completed", "impressions"),
        }
    )


def rolling_kpis(df: DataFrame, preceding: int = PRECEDING_ROWS, block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """CTR_3m, CPA_3m, ROI_3m (means rounded to 4), spend_3m (sum rounded to 2) and
    conversions_3m over the row and the ``preceding`` rows before it in its segment.

    Segment: platform, marca, tipo, audience, ad_type (NULL equals NULL); order: year, month,
    campaign_id, ad_group_name, ad_name with NULLs first. Monthly spend is summed as an exact
    decimal, so spend_3m does not depend on the order of addition.
    """
    aggregates = {
        "CTR_3m": lambda w: round_half_up(F.avg("CTR").over(w), 4),
        "CPA_3m": lambda w: round_half_up(F.avg("CPA").over(w), 4),
        "ROI_3m": lambda w: round_half_up(F.avg("ROI").over(w), 4),
        "spend_3m": lambda w: F.round(F.sum(F.col("spend").try_cast(MONEY)).over(w), 2).cast("double"),
        "conversions_3m": lambda w: F.sum("conversions").over(w),
    }
    return rolling_rows(df, SEGMENT_KEYS, SEGMENT_ORDER, aggregates, preceding, block_rows)


def calendar_rolling_kpis(df: DataFrame, months: int = 3) -> DataFrame:
    """Rolling KPIs over true calendar months: every row of the segment whose month index lies
    in [m - months + 1, m], other ads of the same month included."""
    idx = month_index("year", "month")
    sums = {
        "_ctr_s": F.col("CTR"),
        "_ctr_n": F.when(F.col("CTR").isNotNull(), F.lit(1)),
        "_cpa_s": F.col("CPA"),
        "_cpa_n": F.when(F.col("CPA").isNotNull(), F.lit(1)),
        "_roi_s": F.col("ROI"),
        "_roi_n": F.when(F.col("ROI").isNotNull(), F.lit(1)),
        "_spend_s": F.col("spend").try_cast(MONEY),
        "_conv_s": F.col("conversions"),
    }
    framed = rolling_range(df, SEGMENT_KEYS, idx, sums, -(months - 1))
    return framed.withColumns(
        {
            "CTR_3m": round_half_up(F.try_divide(F.col("_ctr_s"), F.col("_ctr_n")), 4),
            "CPA_3m": round_half_up(F.try_divide(F.col("_cpa_s"), F.col("_cpa_n")), 4),
            "ROI_3m": round_half_up(F.try_divide(F.col("_roi_s"), F.col("_roi_n")), 4),
            "spend_3m": F.round(F.col("_spend_s"), 2).cast("double"),
            "conversions_3m": F.col("_conv_s").cast("bigint"),
        }
    ).drop(*sums)


def monthly_kpis(
    daily: DataFrame,
    run_date: dt.date | str,
    roi_factor: float = ROI_FACTOR,
    cpm_divide_first: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """The published monthly table: rollup, six ratio KPIs, five rolling KPIs and the freshness
    date (run_date minus one day), in published column order."""
    rolled = monthly_rollup(daily)
    return finish_monthly_kpis(rolled, run_date, roi_factor, cpm_divide_first, block_rows)


def finish_monthly_kpis(
    rolled: DataFrame,
    run_date: dt.date | str,
    roi_factor: float = ROI_FACTOR,
    cpm_divide_first: bool = False,
    block_rows: int = DEFAULT_BLOCK_ROWS,
) -> DataFrame:
    """Ratio and rolling KPIs over an already summed monthly table."""
    with_ratios = ratio_kpis(rolled, roi_factor, cpm_divide_first)
    rolled_kpis = rolling_kpis(with_ratios, block_rows=block_rows)
    return rolled_kpis.withColumn("last_updated_date", freshness_date(run_date)).select(*MONTHLY_KPI_COLUMNS)


def freshness_date(run_date: dt.date | str) -> Column:
    """The last day that a run on ``run_date`` covers."""
    return F.date_sub(F.lit(str(run_date)).cast("date"), 1)
