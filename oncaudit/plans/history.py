"""What was known about a visit's screening at any past time.

The history is a table of validity periods. It is kept beside the answers that it
was made from, so that a later run only works on visits with answers it has not
seen, wherever on the time line they belong: periods are split, corrected or
closed as needed, and all other visits stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.functions.text import decode_yes_no, text_to_int
from oncaudit.plans.audit import Audit
from oncaudit.plans.restatement import known_from
from oncaudit.sources.tables import Sources
from oncaudit.sources.versions import read_version, save_version
from oncaudit.sources.workdir import checkpointed

RESULTS = ["score", "attested", "declined"]
ANSWER_SCHEMA = "visit_id long, known_ts timestamp_ntz, score int, attested int, declined int"
HISTORY_SCHEMA = "visit_id long, valid_from timestamp_ntz, valid_to timestamp_ntz, score int, attested int, declined int"


def _highest(rows: DataFrame) -> DataFrame:
    """One row per visit and time, with the highest of each result."""
    return rows.groupBy("visit_id", "known_ts").agg(*[F.max(c).alias(c) for c in RESULTS])


def known_answers(audit: Audit) -> DataFrame:
    """The readable screening answers of cohort visits, by the time from which they were known."""
    cfg, item = audit.cfg, F.col("item_id")
    yes_no = decode_yes_no("answer", lenient=True)
    rows = audit.answers.join(audit.cohort.select("visit_id").distinct(), "visit_id", "left_semi").select(
        "visit_id", known_from().alias("known_ts"),
        F.when(item == cfg.score_item, text_to_int("answer", lenient=True)).alias("score"),
        F.when(item == cfg.attestation_item, yes_no).alias("attested"),
        F.when(item == cfg.declined_item, yes_no).alias("declined"))
    return _highest(rows.filter(F.col("known_ts").isNotNull() & F.coalesce(*RESULTS).isNotNull()))


def validity_periods(answers: DataFrame) -> DataFrame:
    """The longest periods in which a visit's highest answers so far stay the same."""
    line = Window.partitionBy("visit_id").orderBy("known_ts")
    so_far = line.rowsBetween(Window.unboundedPreceding, 0)
    state = F.struct(*[F.max(c).over(so_far).alias(c) for c in RESULTS])
    rows = answers.select("visit_id", "known_ts", state.alias("_state"))
    changes = rows.withColumn("_before", F.lag("_state").over(line)).filter(~F.col("_state").eqNullSafe(F.col("_before")))
    return changes.select("visit_id", F.col("known_ts").alias("valid_from"), F.lead("known_ts").over(line).alias("valid_to"), "_state.*")


def update_status_history(src: Sources, path: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bring the history under ``path`` up to date with the sources and return it.

    The history is stored before the answers it covers: a run that fails in
    between is repeated by the next one, with the same result.
    """
    spark = src.visits.sparkSession
    seen = read_version(spark, f"{path}/answers", ANSWER_SCHEMA)
    history = read_version(spark, f"{path}/history", HISTORY_SCHEMA)
    new = checkpointed(known_answers(Audit(src, cfg, items=cfg.screening_items)).subtract(seen))
    if new.isEmpty():
        return history
    changed = new.select("visit_id").distinct()
    answers = checkpointed(_highest(seen.unionByName(new)))
    history = save_version(history.join(changed, "visit_id", "left_anti").unionByName(
        validity_periods(answers.join(changed, "visit_id", "left_semi"))), f"{path}/history")
    save_version(answers, f"{path}/answers")
    return history
