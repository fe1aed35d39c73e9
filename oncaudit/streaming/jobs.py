"""Streaming audit results that stay current while list answers arrive.

``list_values`` is the only streamed table; visits, documents, links and the
lookups are static.  Each job runs its stream with an ``availableNow``
trigger (process what has arrived, then stop) and returns the current
result table.  Run again, it resumes from its checkpoint: only new files
are read and nothing is counted twice.  Lateness never drops a row, since
no aggregation depends on event time: state holds one row per output key,
so it grows with the result, not with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.operators.eav import NAMED, document_links
from oncaudit.plans.audit import V5, Audit
from oncaudit.sources.tables import Sources
from oncaudit.streaming.common import (
    batch_writer, latest_per_key, list_values_stream, run_available, static_table,
)

SCORE_SCHEMA = ("patient string, mrn string, visit_number string, clinic string, "
                "specialty string, document_name string, created_ts timestamp_ntz, score string")


def _score_links(audit: Audit, visit_keys: DataFrame) -> DataFrame:
    cfg = audit.cfg
    return document_links(visit_keys, audit.src.clinical_documents, audit.src.observation_links,
                          (cfg.score_item,), cfg.document_name, rule=NAMED)


def visit_scores_stream(spark: SparkSession, src: Sources, stream_dir: str, job_path: str,
                        cfg: AuditConfig = DEFAULT_CONFIG,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Distinct per-visit distress scores, updated from streamed list answers."""
    audit = Audit(src, cfg, shared=False)

    def build():
        keys = audit.cohort.select("visit_id", "client_id", "chart_id", "arc_type").distinct()
        links = _score_links(audit, keys).select("visit_id", "client_id", "link_id",
                                                 "document_name", "created_ts")
        return audit.cohort.select("visit_id", *V5).join(links, "visit_id").drop("visit_id")

    static = static_table(spark, f"{job_path}/static", build)
    stream = list_values_stream(spark, stream_dir, max_files_per_trigger) \
        .select("link_id", "client_id", "answer")
    rows = stream.join(static, ["link_id", "client_id"]).select(
        *V5, "document_name", "created_ts", F.rtrim("answer").alias("score")).dropDuplicates()
    q = (rows.writeStream.format("parquet").outputMode("append")
         .option("checkpointLocation", f"{job_path}/checkpoint")
         .trigger(availableNow=True).start(f"{job_path}/table"))
    run_available(q)
    return spark.read.schema(SCORE_SCHEMA).parquet(f"{job_path}/table")


def clinic_daily_screens_stream(spark: SparkSession, src: Sources, stream_dir: str, job_path: str,
                                cfg: AuditConfig = DEFAULT_CONFIG,
                                max_files_per_trigger: int | None = None) -> DataFrame:
    """Score answers per clinic and day of the answer, late rows counted on their own day."""
    audit = Audit(src, cfg, shared=False)

    def build():
        keys = audit.cohort.select("visit_id", "client_id", "chart_id", "arc_type").distinct()
        links = _score_links(audit, keys).select("visit_id", "client_id", "link_id")
        # One static row per cohort row and link: repeated cohort rows count again.
        return audit.cohort.select("visit_id", "clinic").join(links, "visit_id").drop("visit_id")

    static = static_table(spark, f"{job_path}/static", build)
    stream = list_values_stream(spark, stream_dir, max_files_per_trigger) \
        .filter(F.col("created_ts").isNotNull())
    counts = stream.join(static, ["link_id", "client_id"]) \
        .groupBy("clinic", F.to_date("created_ts").alias("day")) \
        .agg(F.count("answer").alias("n_scores"))
    q = (counts.writeStream.outputMode("update")
         .option("checkpointLocation", f"{job_path}/checkpoint")
         .foreachBatch(batch_writer(f"{job_path}/updates"))
         .trigger(availableNow=True).start())
    run_available(q)
    return latest_per_key(spark, f"{job_path}/updates", "clinic string, day date, n_scores long",
                          ["clinic", "day"], ["n_scores"])


def lookback_weights(audit: Audit) -> DataFrame:
    """Per score link of a history visit: each patient whose lookback covers it, and how often.

    weight = the number of cohort rows of that mrn on the same client whose
    window contains the history visit.  Cohort rows are totalled per
    (mrn, client, date) and spread over the days their window covers, so
    the join to history visits is an equality join on (client, day).
    """
    cfg = audit.cfg
    anchors = audit.cohort.groupBy("mrn", "client_id", "admit_date").agg(F.count(F.lit(1)).alias("_n"))
    covered = anchors.select(
        "mrn", "client_id", "_n", F.lit(False).alias("_edge"),
        F.explode(F.sequence(F.lit(-cfg.lookback_days), F.lit(cfg.lookahead_days - 1))).alias("_k"),
        "admit_date")
    covered = covered.select("mrn", "client_id", "_n", "_edge",
                             F.date_add("admit_date", F.col("_k")).alias("_day"))
    edge = anchors.select("mrn", "client_id", "_n", F.lit(True).alias("_edge"),
                          F.date_add("admit_date", cfg.lookahead_days).alias("_day"))
    cover = covered.unionByName(edge)
    hist = audit.history.select("visit_id", "client_id", "admit_ts") \
        .filter(F.col("admit_ts").isNotNull()) \
        .withColumn("_day", F.to_date("admit_ts")) \
        .withColumn("_midnight", F.col("admit_ts") == F.to_date("admit_ts").cast("timestamp_ntz"))
    j = hist.join(cover, ["client_id", "_day"]).filter(~F.col("_edge") | F.col("_midnight"))
    w = j.groupBy("visit_id", "client_id", "mrn").agg(F.sum("_n").alias("weight"))
    keys = audit.history.select("visit_id", "client_id", "chart_id", "arc_type")
    links = _score_links(audit, keys).select("visit_id", "client_id", "link_id")
    return links.join(w, ["visit_id", "client_id"]).select("link_id", "client_id", "mrn", "weight")


def lookback_count_stream(spark: SparkSession, src: Sources, stream_dir: str, job_path: str,
                          cfg: AuditConfig = DEFAULT_CONFIG,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-patient lookback screen counts, raised by every answer as it arrives."""
    audit = Audit(src, cfg, shared=False)
    static = static_table(spark, f"{job_path}/static", lambda: lookback_weights(audit))
    stream = list_values_stream(spark, stream_dir, max_files_per_trigger) \
        .select("link_id", "client_id", "answer")
    sums = stream.join(static, ["link_id", "client_id"]).groupBy("mrn").agg(
        F.sum("weight").alias("n_all"),
        F.sum(F.when(F.col("answer").isNotNull(), F.col("weight")).otherwise(0)).alias("n"))
    q = (sums.writeStream.outputMode("update")
         .option("checkpointLocation", f"{job_path}/checkpoint")
         .foreachBatch(batch_writer(f"{job_path}/updates"))
         .trigger(availableNow=True).start())
    run_available(q)
    latest = latest_per_key(spark, f"{job_path}/updates", "mrn string, n_all long, n long",
                            ["mrn"], ["n_all", "n"])
    return latest.filter(F.col("n_all") > 0).select("mrn", F.col("n").cast("long").alias("n"))


ROW_COLS = ["link_id", "client_id", "answer", "created_ts"]
QUARANTINE_SCHEMA = ("link_id bigint, client_id bigint, answer string, "
                     "created_ts timestamp_ntz, copies long, status string")


def _status(df: DataFrame, links: DataFrame) -> DataFrame:
    known = links.select("link_id").distinct().withColumn("_known", F.lit(True))
    j = df.join(known, "link_id", "left")
    return j.withColumn("status", F.when(F.col("_known").isNull(), "orphan_link")
                        .when(F.col("answer").isNull(), "null_answer").otherwise("ok")).drop("_known")


def answer_quarantine_stream(spark: SparkSession, src: Sources, stream_dir: str, job_path: str,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Validate streamed answers: good rows once to a clean table, others to quarantine.

    Two queries read the stream: one keeps each distinct row's number of
    copies, the other emits each distinct row the first time it is seen and
    routes it by status.  The returned table has every distinct row with its
    copies and status.
    """
    links = static_table(spark, f"{job_path}/static",
                         lambda: src.observation_links.select("link_id").distinct())
    stream = list_values_stream(spark, stream_dir, max_files_per_trigger)
    counts = stream.groupBy(*ROW_COLS).agg(F.count(F.lit(1)).alias("copies"))
    counts_path = f"{job_path}/counts"

    def write_counts(df: DataFrame, batch_id: int) -> None:
        _status(df, links).write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")

    q1 = (counts.writeStream.outputMode("update")
          .option("checkpointLocation", f"{job_path}/checkpoint_counts")
          .foreachBatch(write_counts).trigger(availableNow=True).start())

    def route(df: DataFrame, batch_id: int) -> None:
        routed = _status(df, links)
        routed.filter(F.col("status") == "ok").drop("status") \
            .write.mode("overwrite").parquet(f"{job_path}/clean/batch={batch_id}")
        routed.filter(F.col("status") != "ok") \
            .write.mode("overwrite").parquet(f"{job_path}/quarantine/batch={batch_id}")

    q2 = (stream.dropDuplicates(ROW_COLS).writeStream.outputMode("append")
          .option("checkpointLocation", f"{job_path}/checkpoint_rows")
          .foreachBatch(route).trigger(availableNow=True).start())
    run_available(q1)
    run_available(q2)
    # Grouping treats NULL keys as equal, so rows with NULL answers keep one count.
    return latest_per_key(spark, counts_path, QUARANTINE_SCHEMA, ROW_COLS, ["copies", "status"])
