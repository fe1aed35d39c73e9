"""Monthly audits as they stood at month end against what is known now.

Both states come from one pass over all months: every answer carries the time
from which it was known, and each visit's status is worked out twice, from all
answers and from those known before the month closed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.functions.text import day_start, decode_yes_no
from oncaudit.operators.windows import day_window_least
from oncaudit.plans.audit import V5, Audit
from oncaudit.sources.tables import Sources

NEVER = "timestamp_ntz'9999-12-31 00:00:00'"


def known_from() -> Column:
    """When an answer can first have been seen: its document and its value are both stored."""
    both = F.col("created_ts").isNotNull() & F.col("value_created_ts").isNotNull()
    return F.when(both, F.greatest("created_ts", "value_created_ts"))


def late_documentation_restatement(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits of each month of the period whose screened status changed after the month closed.

    A visit admitted at midnight on the first also belongs to the month before.
    Answers and documents without a creation time count as arrived later, and
    unreadable yes/no text as no answer.
    """
    audit = Audit(src, cfg, items=cfg.screening_items)
    own = F.trunc("admit_date", "month")
    at_turn = F.col("admit_ts") == day_start(own)
    month = F.explode(F.when(at_turn, F.array(own, F.add_months(own, -1))).otherwise(F.array(own)))
    visits = audit.cohort.select("visit_id", "client_id", "admit_date", *V5, month.alias("month")) \
        .filter(F.col("month").between(F.lit(cfg.start.replace(day=1)), F.lit(cfg.end)))
    close = day_start(F.add_months("month", 1))
    answers = audit.answers.withColumn("_known", F.coalesce(known_from(), F.expr(NEVER)))

    def both_states(value: Column) -> list[Column]:
        """The highest value now and at close."""
        return [F.max(value).alias("_now"), F.max(F.when(F.col("_known") < close, value)).alias("_closed")]

    # Scores in the lookback windows count for all visits of the patient in the month.
    scores = answers.filter((F.col("item_id") == cfg.score_item) & F.col("answer").isNotNull()).select("client_id", "admit_ts", "_known")
    earliest = day_window_least(scores, visits.select("client_id", F.col("admit_date").alias("anchor_date")),
                                "client_id", "admit_ts", "_known", cfg.lookback_days, cfg.lookahead_days) \
        .withColumnRenamed("anchor_date", "admit_date")
    patients = visits.filter(F.col("mrn").isNotNull()).join(earliest, ["client_id", "admit_date"]) \
        .groupBy("month", "mrn").agg(*both_states(F.lit(1)))
    numbered = visits.filter(F.col("visit_number").isNotNull())
    by_patient = numbered.select("month", "visit_number", "mrn").distinct().join(patients, ["month", "mrn"], "left") \
        .select("month", "visit_number", "_now", "_closed")

    decoded = decode_yes_no("answer", lenient=True)
    item = F.col("item_id")
    value = F.when(item == cfg.score_item, F.when(F.col("answer").isNotNull(), 1)) \
        .when(item == cfg.declined_item, F.when(decoded == 1, 1)).when(item == cfg.attestation_item, decoded)
    # Of attestations the highest counts, and only if it is 1; of the others any.
    by_answer = numbered.join(answers.select("visit_id", "item_id", "answer", "_known"), "visit_id") \
        .withColumn("_value", value).groupBy("month", *V5, "item_id").agg(*both_states(F.col("_value"))) \
        .select("month", "visit_number", "_now", "_closed")
    screened = [F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(n)
                for c, n in (("_closed", "screened_at_close"), ("_now", "screened_now"))]
    return by_patient.unionByName(by_answer).groupBy("month", "visit_number").agg(*screened) \
        .filter("screened_at_close <> screened_now")
