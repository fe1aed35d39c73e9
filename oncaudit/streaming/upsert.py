"""A one-row-per-visit screening status table, merged as documentation arrives.

Clinical documents and list answers arrive over time.  Every run finds the
rows that no earlier run has applied, whatever their time, by a digest of the
row and its number of copies, and takes them in batches in ``created_ts`` order
(NULL times last).  After each batch the job finds every visit whose status may
change and recomputes only those:

* visits that are new to the table;
* visits of a client that received an answer, since the lookback goes by client;
* visits linked with those, through any number of steps, by a shared client,
  patient (mrn) or visit number, since the first screen and the counts attach by
  mrn and the report joins visit results by visit number.

A status depends on nothing but the cohort and its answers.  Both are read once a
run, each answer with the batch that completes it and each visit with the batches
that may change it, so a batch only picks its rows from them.  The recomputation
runs the ordinary audit over those rows, and the new rows replace the old ones by
``visit_id`` (update or insert).  Every batch writes a new version of the
table with the digests that it applied, and then a commit marker; a restarted
job continues after the last committed batch, so no batch is applied twice or
lost.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.operators.components import connected_components
from oncaudit.operators.eav import CHART, NAMED
from oncaudit.plans.audit import Audit
from oncaudit.sources.tables import Sources
from oncaudit.sources.workdir import checkpointed, exists

STATUS_SCHEMA = ("visit_id bigint, visit_number string, mrn string, "
                 "screened int, completed int, n_rows bigint")


def visit_status(audit: Audit) -> DataFrame:
    """Screened, completed and report-row count per cohort visit."""
    r = audit.report_rows(with_visit_id=True)
    return r.groupBy("visit_id").agg(
        F.min(F.struct(F.col("VisitNumber").alias("visit_number"), F.col("MedRecNum").alias("mrn"))).alias("visit"),
        F.max("ScreenedInLast45DaysCalc").cast("int").alias("screened"),
        F.max("StressScreenCompleted").cast("int").alias("completed"),
        F.count(F.lit(1)).alias("n_rows")).select("visit_id", "visit.*", "screened", "completed", "n_rows")


ARRIVING = ("clinical_documents", "list_values")
APPLIED_SCHEMA = "source string, digest bigint, copies bigint"
# Up to so many clients (8 bytes each) are sent to every task, to leave out other clients' answers before a shuffle.
FEW_CLIENTS = 500_000


def _digests(src: Sources) -> DataFrame:
    """Every different row of the arriving tables, with its number of copies and arrival time."""
    parts = [src[t].select(F.lit(t).alias("source"), F.xxhash64(*src[t].columns).alias("digest"), "created_ts")
             for t in ARRIVING]
    return parts[0].unionByName(parts[1]).groupBy("source", "digest") \
        .agg(F.count(F.lit(1)).alias("copies"), F.min("created_ts").alias("created_ts"))


def yearly_bounds(pending: DataFrame) -> list[dt.datetime]:
    """1 January of every year between the earliest and the latest of the waiting rows."""
    lo, hi = pending.agg(F.min("created_ts"), F.max("created_ts")).first()
    return [] if lo is None else [dt.datetime(y, 1, 1) for y in range(lo.year + 1, hi.year + 1)]


def _batch(bounds: list[dt.datetime], time: str = "created_ts") -> Column:
    """Number of the batch that a waiting row belongs to: by time, NULL times last."""
    number = sum((F.when(F.col(time) >= F.lit(b), 1).otherwise(0) for b in bounds), F.lit(0))
    return F.when(F.col(time).isNull(), len(bounds) + 1).otherwise(number)


def batched_answers(src: Sources, cfg: AuditConfig, pending: DataFrame, bounds: list[dt.datetime],
                    everything: bool) -> DataFrame:
    """The audit's answers with ``batch``, the one that brings the later of document and value.

    Answers that earlier runs applied have -1.  With ``everything`` no row was
    applied yet, and the times alone tell the batch.
    """
    a = Audit(src, cfg, shared=False).answers
    if everything:
        document, value = _batch(bounds), _batch(bounds, "value_created_ts")
    else:
        docs, waits = src.clinical_documents, pending.select("source", "digest", "_batch")
        docs = docs.select("document_id", F.xxhash64(*docs.columns).alias("digest")) \
            .join(waits.filter(F.col("source") == "clinical_documents"), "digest") \
            .groupBy("document_id").agg(F.max("_batch").alias("_document"))
        values = waits.filter(F.col("source") == "list_values").select("digest", F.col("_batch").alias("_value"))
        a = a.withColumn("digest", F.xxhash64("link_id", "client_id", "answer", "value_created_ts")) \
            .join(docs, "document_id", "left").join(values, "digest", "left")
        document, value = F.coalesce("_document", F.lit(-1)), F.coalesce("_value", F.lit(-1))
    # Free text has no arriving value: it comes with its document.
    batch = F.when(F.col("item_id") == cfg.comment_item, document).otherwise(F.greatest(document, value))
    return a.select("visit_id", "client_id", "admit_ts", "document_name", "created_ts", NAMED, CHART,
                    "item_id", "answer", batch.alias("batch"))


def with_turns(cohort: DataFrame, answers: DataFrame, known: DataFrame, first: int) -> DataFrame:
    """The cohort with ``turns``, the batches after which a visit's status may change.

    Visits that are not ``known`` to the table have their turn in batch ``first``.
    """
    client = F.coalesce("client_id", F.lit(-1)).alias("_client")
    rows = cohort.select(client, "visit_id", "mrn", "visit_number")
    shared = [rows.select("_client", F.col(c).alias("attr")).filter(F.col("attr").isNotNull()).distinct()
              for c in ("mrn", "visit_number")]
    linked = checkpointed(connected_components(rows, shared, "_client"))
    changes = answers.filter(F.col("batch") >= 0).select(client, "batch") \
        .unionByName(rows.join(known, "visit_id", "left_anti").select("_client", F.lit(first).alias("batch"))).distinct()
    turns = linked.join(changes, "_client").groupBy("component").agg(F.collect_set("batch").alias("turns"))
    return cohort.withColumn("_client", client).join(linked.join(turns, "component").drop("component"), "_client").drop("_client")


def upsert_visit_status(spark: SparkSession, src: Sources, job_path: str,
                        cfg: AuditConfig = DEFAULT_CONFIG,
                        bounds: list[dt.datetime] | None = None) -> DataFrame:
    """Merge all rows that have arrived since the last run; return the table's last version."""
    last = -1
    while exists(spark, f"{job_path}/commits/{last + 1}/_SUCCESS"):
        last += 1

    def saved(what: str, version: int, schema: str) -> DataFrame:
        if version < 0:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{job_path}/{what}/v={version}")

    pending = _digests(src)
    if last >= 0:
        # A row's latest number of copies counts.
        applied = spark.read.schema(f"{APPLIED_SCHEMA}, v int").parquet(f"{job_path}/applied").filter(F.col("v") <= last) \
            .groupBy("source", "digest").agg(F.max_by("copies", "v").alias("_copies"))
        pending = pending.join(applied, ["source", "digest"], "left") \
            .filter(F.col("_copies").isNull() | (F.col("_copies") != F.col("copies"))).drop("_copies")
    pending = checkpointed(pending)
    bounds = yearly_bounds(pending) if bounds is None else sorted(bounds)
    pending = pending.withColumn("_batch", _batch(bounds))
    batches = sorted(r[0] for r in pending.select("_batch").distinct().collect())
    cohort, known = Audit(src, cfg).cohort, saved("status", last, STATUS_SCHEMA).select("visit_id")
    if not batches and not cohort.join(known, "visit_id", "left_anti").isEmpty():
        batches = [0]  # only visits are new
    if batches:
        answers = checkpointed(batched_answers(src, cfg, pending, bounds, everything=last < 0))
        cohort = checkpointed(with_turns(cohort, answers, known, batches[0]))
    for k in batches:
        audit = Audit(src, cfg)
        audit.cohort = cohort.filter(F.array_contains("turns", k)).drop("turns")
        audit.answers = answers.filter(F.col("batch") <= k).drop("batch")
        clients = audit.cohort.select("client_id").distinct()
        if clients.count() <= FEW_CLIENTS:
            audit.answers = audit.answers.join(F.broadcast(clients), "client_id", "left_semi")
        status = visit_status(audit)
        if last >= 0:
            status = saved("status", last, STATUS_SCHEMA).join(audit.cohort, "visit_id", "left_anti").unionByName(status)
        last += 1
        status.write.mode("overwrite").parquet(f"{job_path}/status/v={last}")
        pending.filter(F.col("_batch") == k).select("source", "digest", "copies") \
            .write.mode("overwrite").parquet(f"{job_path}/applied/v={last}")
        spark.createDataFrame([(last,)], "batch int").write.mode("overwrite").parquet(f"{job_path}/commits/{last}")
    return saved("status", last, STATUS_SCHEMA)
