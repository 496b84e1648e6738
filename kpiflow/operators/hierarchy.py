"""Campaign hierarchy: name attributes, the flat ad dimension and the daily campaign table.

The hierarchy is a snowflake: report line -> ad -> ad group -> campaign. The three dimension
tables are joined to each other first (they are small next to the report lines), so the line
table is joined once, to one flat ad dimension. Spark picks the join strategy from measured
sizes: with adaptive execution a dimension is broadcast only when its shuffle output is under
the broadcast threshold, and otherwise the join stays a sort-merge join whose skewed partitions
(an always-on ad) are split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiflow.functions.tokens import joined, token, token_count
from kpiflow.sources.schemas import DAILY_TABLE_COLUMNS, METRIC_COLUMNS


def campaign_attributes(campaigns: DataFrame) -> DataFrame:
    """campaign_id, campaign_name (tokens 0 and 1 joined by '_'), marca (token 2), tipo (token 3)."""
    name = F.col("campaign_name")
    return campaigns.select(
        "campaign_id",
        joined(name).alias("campaign_name"),
        token(name, 2).alias("marca"),
        token(name, 3).alias("tipo"),
    )


def campaign_name_split(campaigns: DataFrame, parts: tuple[str, ...] = ("prefijo", "nombre", "marca", "tipo")) -> DataFrame:
    """The source name unchanged beside one column per positional part."""
    name = F.col("campaign_name")
    return campaigns.select(
        "campaign_id", "campaign_name", *[token(name, i).alias(p) for i, p in enumerate(parts)]
    )


def ad_group_attributes(ad_groups: DataFrame) -> DataFrame:
    """ad_group_id, campaign_id, ad_group_name (e.g. Group_40), audience (token 2)."""
    name = F.col("ad_group_name")
    return ad_groups.select(
        "ad_group_id",
        "campaign_id",
        joined(name).alias("ad_group_name"),
        token(name, 2).alias("audience"),
    )


def ad_attributes(ads: DataFrame) -> DataFrame:
    """ad_id, ad_group_id, platform, ad_name (e.g. Ad_7), ad_type (token 2)."""
    name = F.col("ad_name")
    return ads.select(
        "ad_id",
        "ad_group_id",
        "platform",
        joined(name).alias("ad_name"),
        token(name, 2).alias("ad_type"),
    )


def hierarchy_dim(ads: DataFrame, ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per ad with its own, its group's and its campaign's attributes.

    campaign_id comes from the group, so it is NULL when the group is missing; marca and tipo
    are NULL when the campaign is missing. Ids are unique in each dimension, so the left joins
    keep exactly one row per ad.
    """
    a = ad_attributes(ads)
    g = ad_group_attributes(ad_groups)
    c = campaign_attributes(campaigns).drop("campaign_name")
    return (
        a.join(g, "ad_group_id", "left")
        .join(c, "campaign_id", "left")
        .select(
            "ad_id",
            "ad_name",
            "ad_type",
            "platform",
            "ad_group_id",
            "ad_group_name",
            "audience",
            "campaign_id",
            "marca",
            "tipo",
        )
    )


def daily_table(current_lines: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The daily campaign table: each current line with its hierarchy attributes.

    A line matches the ad with the same ad_id and exactly the same platform text; NULL matches
    nothing. Unmatched lines keep their metrics with NULL attributes. Ids and the date are
    published as text, as the downstream monthly job and the catalog table declare them.
    """
    h = hierarchy.withColumnRenamed("ad_id", "_h_ad_id").withColumnRenamed("platform", "_h_platform")
    joined_df = current_lines.join(
        h,
        (current_lines["ad_id"] == h["_h_ad_id"]) & (current_lines["platform"] == h["_h_platform"]),
        "left",
    )
    out = {
        "line_id": F.col("line_id"),
        "campaign_id": F.col("campaign_id").cast("string"),
        "ad_group_id": F.col("ad_group_id").cast("string"),
        "ad_group_name": F.col("ad_group_name"),
        "ad_id": current_lines["ad_id"].cast("string"),
        "ad_name": F.col("ad_name"),
        "platform": current_lines["platform"],
        "date": F.col("date").cast("string"),
        "marca": F.col("marca"),
        "tipo": F.col("tipo"),
        "audience": F.col("audience"),
        "ad_type": F.col("ad_type"),
    }
    for m in METRIC_COLUMNS:
        out[m] = current_lines[m]
    return joined_df.select([out[name].cast(t).alias(name) for name, t in DAILY_TABLE_COLUMNS])


def join_quality_report(current_lines: DataFrame, ads: DataFrame, ad_groups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Broken links and unparsable names across the hierarchy, one row per check.

    Every check is a single aggregate over one table; the link checks are left joins on unique
    dimension keys, so no check multiplies rows.
    """
    ad_keys = ads.select(F.col("ad_id").alias("_ad"), F.col("platform").alias("_ad_platform"))
    lines = current_lines.select("ad_id", "platform").join(
        ad_keys, current_lines["ad_id"] == ad_keys["_ad"], "left"
    )
    line_checks = lines.agg(
        F.count_if(F.col("_ad").isNull()).alias("line_unknown_ad"),
        F.count_if(
            F.col("_ad").isNotNull()
            & ~F.coalesce(F.col("platform") == F.col("_ad_platform"), F.lit(False))
        ).alias("line_platform_mismatch"),
        F.count("*").alias("_lines"),
    )
    group_keys = ad_groups.select(F.col("ad_group_id").alias("_g"))
    ad_checks = (
        ads.join(group_keys, ads["ad_group_id"] == group_keys["_g"], "left")
        .agg(
            F.count_if(F.col("_g").isNull()).alias("ad_unknown_group"),
            F.count_if(F.coalesce(token_count("ad_name") < 3, F.lit(True))).alias("ad_name_short"),
            F.count("*").alias("_ads"),
        )
    )
    campaign_keys = campaigns.select(F.col("campaign_id").alias("_c"))
    group_checks = (
        ad_groups.join(campaign_keys, ad_groups["campaign_id"] == campaign_keys["_c"], "left")
        .agg(
            F.count_if(F.col("_c").isNull()).alias("group_unknown_campaign"),
            F.count_if(F.coalesce(token_count("ad_group_name") < 3, F.lit(True))).alias("group_name_short"),
            F.count("*").alias("_groups"),
        )
    )
    campaign_checks = campaigns.agg(
        F.count_if(F.coalesce(token_count("campaign_name") < 4, F.lit(True))).alias("campaign_name_short"),
        F.count("*").alias("_campaigns"),
    )
    parts = [
        _check_rows(line_checks, [("line_unknown_ad", "_lines"), ("line_platform_mismatch", "_lines")]),
        _check_rows(ad_checks, [("ad_unknown_group", "_ads"), ("ad_name_short", "_ads")]),
        _check_rows(group_checks, [("group_unknown_campaign", "_groups"), ("group_name_short", "_groups")]),
        _check_rows(campaign_checks, [("campaign_name_short", "_campaigns")]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _check_rows(single_row: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Turn one aggregate row of failing counts into one row per check."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("check"),
                    F.col(name).cast("bigint").alias("failing"),
                    F.col(total).cast("bigint").alias("total"),
                )
                for name, total in checks
            ]
        )
    ).alias("c")
    return single_row.select(stacked).select(
        "c.check", "c.failing", "c.total", F.try_divide(F.col("c.failing"), F.col("c.total")).alias("share")
    )
