"""Service descriptions and the specialty suffix of a visit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.config import AuditConfig
from oncaudit.functions.text import fold, text_match_folded


def like_contains(c: Column | str, text: str) -> Column:
    """Case-insensitive substring test; NULL for NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(c).contains(text.lower())


def classify_specialty(service: Column, subgroup: Column, cfg: AuditConfig) -> Column:
    """First matching specialty rule's suffix, else the empty string."""
    expr = None
    for kind, text, suffix in cfg.specialty_rules:
        cond = (text_match_folded(service, text) if kind == "group"
                else like_contains(subgroup, text))
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(suffix)) if expr is None else expr.when(cond, F.lit(suffix))
    return F.lit("") if expr is None else expr.otherwise(F.lit(""))


def service_lookup(services: DataFrame, groups: DataFrame, subgroups: DataFrame,
                   cfg: AuditConfig) -> DataFrame:
    """Each service with its group and subgroup descriptions and specialty.

    The subgroup is attached only where the group description exists and is
    not the excluded group; otherwise it stays NULL and the service row is
    kept.  The lookup tables are small and fixed, so this whole result is a
    candidate for broadcasting.
    """
    s = services.alias("s")
    g = groups.select(F.col("group_code").alias("g_code"),
                      F.col("description").alias("service"))
    sg = subgroups.select(F.col("subgroup_code").alias("sg_code"),
                          F.col("description").alias("service_subgroup"))
    joined = s.join(g, F.col("s.group_code") == F.col("g_code"), "left")
    gate = (F.col("service").isNotNull()
            & (fold("service") != cfg.excluded_subgroup_group.lower()))
    joined = joined.join(sg, (F.col("s.subgroup_code") == F.col("sg_code")) & gate, "left")
    return joined.select(
        F.col("s.service_id").alias("service_id"),
        F.col("s.group_code").alias("group_code"),
        F.col("s.subgroup_code").alias("subgroup_code"),
        "service", "service_subgroup",
        classify_specialty(F.col("service"), F.col("service_subgroup"), cfg).alias("specialty"),
    )
