"""Source data checks: rows the audit silently drops, repeats or cannot read.

The audit's inner joins drop orphan rows and rows whose client differs
from the visit's; repeated value rows multiply counts.  These queries count
and list such rows so that data owners can fix them at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.functions.text import fold
from oncaudit.operators.dedup import row_copies
from oncaudit.plans.audit import location_filter, period_filter, type_status_filter
from oncaudit.sources.tables import Sources


def unlisted_answer_labels(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Checklist answers matching no configured label, counted by item and folded text."""
    from oncaudit.plans.steps import label_table
    items = [ch.item_id for ch in cfg.checklists]
    links = src.observation_links.filter(F.col("item_id").isin(items)).select("link_id", "item_id")
    v = src.list_values.join(links, "link_id").select("item_id", fold("answer").alias("folded"))
    labels = F.broadcast(label_table(v.sparkSession, cfg))
    unlisted = v.join(labels, (v.item_id == labels.item_id) & (v.folded == labels.label), "left_anti")
    return unlisted.groupBy("item_id", "folded").agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_answer_rows(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """List value rows stored more than once, with their number of copies."""
    return row_copies(src.list_values, ["link_id", "client_id", "answer", "created_ts"], min_copies=2)


def answer_client_mismatch(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """List values whose client differs from their document's client."""
    links = src.observation_links.select("link_id", "document_id")
    docs = src.clinical_documents.select("document_id", F.col("client_id").alias("document_client_id"))
    j = src.list_values.join(links, "link_id").join(docs, "document_id")
    return j.filter(F.col("client_id") != F.col("document_client_id")).select(
        "link_id", "document_id", F.col("client_id").alias("answer_client_id"),
        "document_client_id", "answer")


def integrity_offenders(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every offending source row: check name, source table and the row as JSON."""
    v, d, lk, lv, obs = (src.visits, src.clinical_documents, src.observation_links,
                         src.list_values, src.observations)

    def rows(df: DataFrame, check: str, table: str) -> DataFrame:
        return df.select(F.lit(check).alias("check_name"), F.lit(table).alias("source_table"),
                         F.to_json(F.struct(*df.columns)).alias("row"))

    vk = v.select(F.col("visit_id").alias("_vid"), F.col("client_id").alias("_vclient"))
    doc_visit_missing = d.join(vk, d.visit_id == vk._vid, "left_anti")
    doc_client_differs = d.join(vk, d.visit_id == vk._vid).filter(
        F.col("client_id") != F.col("_vclient")).select(*d.columns)
    dk = d.select(F.col("document_id").alias("_did"), F.col("client_id").alias("_dclient"))
    link_document_missing = lk.join(dk, lk.document_id == dk._did, "left_anti")
    lkk = lk.select(F.col("link_id").alias("_lid"), F.col("document_id").alias("_ldoc"))
    value_link_missing = lv.join(lkk, lv.link_id == lkk._lid, "left_anti")
    value_client_differs = lv.join(lkk, lv.link_id == lkk._lid).join(
        dk, F.col("_ldoc") == F.col("_did")).filter(
        F.col("client_id") != F.col("_dclient")).select(*lv.columns)
    text_links = lk.filter(F.col("item_id") == cfg.comment_item)
    ok = obs.select(F.col("observation_id").alias("_oid"))
    text_observation_missing = text_links.join(
        ok, text_links.observation_id == ok._oid, "left_anti")
    # Every copy of a row beyond its first.
    value_repeated = row_copies(lv, lv.columns, min_copies=2) \
        .withColumn("_copy", F.explode(F.sequence(F.lit(2).cast("long"), F.col("copies")))).select(*lv.columns)
    visit_number_null = v.filter(F.col("visit_number").isNull())
    visit_status_null = v.filter(F.col("visit_status").isNull())
    eligible = v.filter(location_filter(cfg) & type_status_filter(cfg)
                        & period_filter("admit_ts", cfg.start, cfg.end))
    eligible = eligible.join(src.locations.select("location_id").distinct(), "location_id", "left_semi")
    eligible_without_display = eligible.join(
        src.location_displays.select("location_id").distinct(), "location_id", "left_anti")
    parts = [
        rows(doc_visit_missing, "doc_visit_missing", "clinical_documents"),
        rows(doc_client_differs, "doc_client_differs", "clinical_documents"),
        rows(link_document_missing, "link_document_missing", "observation_links"),
        rows(value_link_missing, "value_link_missing", "list_values"),
        rows(value_client_differs, "value_client_differs", "list_values"),
        rows(text_observation_missing, "text_observation_missing", "observation_links"),
        rows(value_repeated, "value_repeated", "list_values"),
        rows(visit_number_null, "visit_number_null", "visits"),
        rows(visit_status_null, "visit_status_null", "visits"),
        rows(eligible_without_display, "eligible_without_display", "visits"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


CHECK_NAMES = ("doc_visit_missing", "doc_client_differs", "link_document_missing",
               "value_link_missing", "value_client_differs", "text_observation_missing",
               "value_repeated", "visit_number_null", "visit_status_null",
               "eligible_without_display")


QUARANTINE_SCHEMA = "source_table string, row string, check_name string"


def source_integrity_check(src: Sources, quarantine_path: str,
                           cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Write offending rows to ``quarantine_path`` and count them per check.

    The quarantine table is partitioned by check name and replaced on every
    run; the sources are only read.  Counts come from the written table, so
    the checks run once.
    """
    spark = src.visits.sparkSession
    integrity_offenders(src, cfg).write.mode("overwrite").partitionBy("check_name") \
        .parquet(quarantine_path)
    written = spark.read.schema(QUARANTINE_SCHEMA).parquet(quarantine_path)
    counts = written.groupBy("check_name").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(c,) for c in CHECK_NAMES], "check_name string")
    return names.join(F.broadcast(counts), "check_name", "left").select(
        "check_name", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"))
