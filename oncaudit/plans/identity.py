"""Patient identity and care episodes derived from visits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.operators.components import connected_components
from oncaudit.operators.episodes import episodes
from oncaudit.plans.audit import location_filter, type_status_filter
from oncaudit.sources.tables import Sources


def patient_identity_components(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Client records linked, transitively, by a shared record number or chart.

    One row per client: the smallest client id of its component and the
    numbers of distinct clients, record numbers and charts in it.
    """
    v = src.visits.filter(F.col("client_id").isNotNull())
    by_mrn = v.filter(F.col("mrn").isNotNull()).select("client_id", F.col("mrn").alias("attr")).distinct()
    by_chart = v.filter(F.col("chart_id").isNotNull()) \
        .select("client_id", F.col("chart_id").cast("string").alias("attr")).distinct()
    comp = connected_components(v.select("client_id"), [by_mrn, by_chart], "client_id")
    n_clients = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_clients"))
    n_mrns = by_mrn.join(comp, "client_id").select("component", "attr").distinct() \
        .groupBy("component").agg(F.count(F.lit(1)).alias("n_mrns"))
    n_charts = by_chart.join(comp, "client_id").select("component", "attr").distinct() \
        .groupBy("component").agg(F.count(F.lit(1)).alias("n_charts"))
    sizes = n_clients.join(n_mrns, "component", "left").join(n_charts, "component", "left")
    return comp.join(sizes, "component").select(
        "client_id", F.col("component").alias("component_id"), "n_clients",
        F.coalesce("n_mrns", F.lit(0)).cast("long").alias("n_mrns"),
        F.coalesce("n_charts", F.lit(0)).cast("long").alias("n_charts"))


def screening_episodes(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each client's eligible visits split into lookback-length screening episodes."""
    v = src.visits.filter(location_filter(cfg) & type_status_filter(cfg)) \
        .select("client_id", "visit_id", "admit_ts")
    out = episodes(v, "client_id", "admit_ts", cfg.lookback_days)
    return out.select("client_id", "visit_id", "admit_ts", "episode_no", "episode_start")
