"""What happens after a distress screen: follow-up visits, waiting times, overdue screens, care pathways."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.functions.text import decode_yes_no, fold, text_to_int
from oncaudit.operators.eav import NAMED
from oncaudit.operators.timeline import around
from oncaudit.plans.audit import Audit
from oncaudit.sources.tables import Sources
from oncaudit.sources.workdir import checkpointed

FIRST_DAY, LAST_DAY = dt.date(2023, 1, 1), dt.date(2025, 12, 31)
SEVERE = (9, 10)


def visit_scores(audit: Audit, *aggregates) -> DataFrame:
    """Per visit, its highest readable score as ``score``, and further aggregates of ``value``."""
    value = text_to_int("answer", "score", lenient=True)
    return audit.item_answers(audit.cfg.score_item, NAMED).select("visit_id", value.alias("value")) \
        .filter(F.col("value").isNotNull()).groupBy("visit_id").agg(F.max("value").alias("score"), *aggregates)


def severe_distress_follow_up(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG, start: dt.date = FIRST_DAY,
                              end: dt.date = LAST_DAY, days: int = 45) -> DataFrame:
    """For each visit with a severe score, the patient's visits and next score within ``days``.

    A follow-up is later than the visit by at most ``days`` times 24 hours.
    """
    audit = Audit(src, cfg.with_period(start, end), shared=False)
    severe = F.max(F.when(F.col("value").between(*SEVERE), F.col("value"))).alias("severe")
    visits = checkpointed(audit.cohort.filter(F.col("mrn").isNotNull()).select("visit_id", "mrn", "admit_ts").distinct()
                          .join(visit_scores(audit, severe), "visit_id", "left"))
    events = visits.groupBy("mrn", "admit_ts").agg(F.count(F.lit(1)).alias("n"), F.max("score").alias("score"))
    found = visits.filter(F.col("severe").isNotNull()) \
        .select("visit_id", "mrn", "admit_ts", F.col("severe").alias("score"),
                (F.col("admit_ts") + F.expr(f"interval {days} days")).alias("_until"))
    times = found.select("mrn", "admit_ts").unionByName(found.select("mrn", F.col("_until").alias("admit_ts")))
    looked_up = around(times, events, ["mrn"], "admit_ts", "n", "score")
    at_end = looked_up.select("mrn", F.col("admit_ts").alias("_until"), F.col("n_until").alias("_n_end"))
    in_time = F.col("next.ts") <= F.col("_until")
    return found.join(looked_up, ["mrn", "admit_ts"]).join(at_end, ["mrn", "_until"]).select(
        "visit_id", "mrn", "admit_ts", "score", (F.col("_n_end") - F.col("n_until")).alias("n_visits"),
        F.when(in_time, F.col("next.ts")).alias("next_ts"), F.when(in_time, F.col("next.value")).alias("next_score"))


def time_to_next_screen(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG, start: dt.date = FIRST_DAY,
                        end: dt.date = LAST_DAY) -> DataFrame:
    """Per clinic, the share of patients still waiting for their next screen after so many days.

    A product-limit estimate: waits without a next screen are cut off the day
    after ``end`` and count as at risk until then.
    """
    audit = Audit(src, cfg.with_period(start, end), shared=False)
    screens = checkpointed(audit.cohort.filter(F.col("mrn").isNotNull()).select("visit_id", "mrn", "clinic", "admit_date")
                           .join(visit_scores(audit), "visit_id", "left_semi").select("mrn", "clinic", "admit_date").distinct())
    # One row a patient and day at most, whatever the number of screens.
    dates = screens.select("mrn", "admit_date").distinct().withColumn(
        "_next", F.lead("admit_date").over(Window.partitionBy("mrn").orderBy("admit_date")))
    cut_off = F.lit(end + dt.timedelta(days=1))
    lengths = screens.join(dates, ["mrn", "admit_date"]) \
        .groupBy("clinic", F.datediff(F.coalesce("_next", cut_off), "admit_date").alias("day")) \
        .agg(F.count(F.lit(1)).alias("_waits"), F.count("_next").alias("n_next"))
    line = Window.partitionBy("clinic").orderBy("day")
    at_risk = lengths.withColumn("at_risk", F.sum("_waits").over(line.rowsBetween(0, Window.unboundedFollowing)))
    return at_risk.filter("n_next > 0").select(
        "clinic", "day", "at_risk", "n_next",
        F.product(1 - F.col("n_next") / F.col("at_risk")).over(line.rowsBetween(Window.unboundedPreceding, 0)).alias("still_waiting"))


def screened_visits(audit: Audit) -> DataFrame:
    """The ``visit_id`` of visits with a readable score, a highest attestation of 1 or a declined screen."""
    cfg, item = audit.cfg, F.col("item_id")
    decoded = decode_yes_no("answer", lenient=True)
    scored = F.count(F.when(item == cfg.score_item, text_to_int("answer", "score", lenient=True)))
    attested = F.max(F.when(item == cfg.attestation_item, decoded))
    declined = F.count(F.when((item == cfg.declined_item) & (decoded == 1), 1))
    return audit.answers.filter(NAMED).groupBy("visit_id").agg(scored.alias("_scored"), attested.alias("_attested"), declined.alias("_declined")) \
        .filter("_scored > 0 OR _attested = 1 OR _declined > 0").select("visit_id")


def daily_overdue_screens(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG, start: dt.date = FIRST_DAY,
                          end: dt.date = LAST_DAY) -> DataFrame:
    """Per clinic and day of the configured period, patients in care and those of them overdue for a screen.

    A patient is in care at a clinic from a visit there until ``lookback_days``
    later, and overdue while no visit of these days, at any clinic, was screened.
    ``start`` and ``end`` bound the visits that are looked at.  Between two dates of
    a patient nothing changes, so each such stretch counts once where it begins
    and once where it ends, and running totals give the days.
    """
    audit = Audit(src, cfg.with_period(start, end), items=cfg.screening_items)
    days = cfg.lookback_days
    visits = audit.cohort.select("visit_id", "mrn", "clinic", "admit_date")
    known = visits.filter(F.col("mrn").isNotNull())
    seen = known.filter(F.col("clinic").isNotNull()).select("mrn", "clinic", "admit_date").distinct()
    screened = known.join(screened_visits(audit), "visit_id", "left_semi").select("mrn", "admit_date").distinct()

    events = seen.select("*", F.col("admit_date").alias("_seen"), F.lit(None).cast("date").alias("_screened")).unionByName(
        seen.select("mrn", "clinic").distinct().join(screened, "mrn")
        .select("*", F.lit(None).cast("date").alias("_seen"), F.col("admit_date").alias("_screened")))
    # One row for each patient, clinic and date, so a window holds no more than the calendar.
    dates = events.groupBy("mrn", "clinic", "admit_date").agg(F.max("_seen").alias("_seen"), F.max("_screened").alias("_screened"))
    line = Window.partitionBy("mrn", "clinic").orderBy("admit_date")
    until_now = line.rowsBetween(Window.unboundedPreceding, 0)
    stretches = dates.select(
        "clinic", F.greatest("admit_date", F.lit(cfg.start)).alias("_from"),
        F.date_add(F.max("_screened").over(until_now), days + 1).alias("_due"),
        F.least(F.date_sub(F.lead("admit_date").over(line), 1), F.date_add(F.max("_seen").over(until_now), days), F.lit(cfg.end)).alias("_to"),
        F.max("_seen").over(until_now).isNotNull().alias("_in_care")).filter("_in_care AND _from <= _to")
    overdue_from = F.greatest("_from", "_due")
    is_overdue = (overdue_from <= F.col("_to")).cast("int")
    changes = stretches.select("clinic", F.explode(F.array(
        F.struct(F.col("_from").alias("day"), F.lit(1).alias("patients"), F.lit(0).alias("overdue")),
        F.struct(overdue_from.alias("day"), F.lit(0).alias("patients"), is_overdue.alias("overdue")),
        F.struct(F.date_add("_to", 1).alias("day"), F.lit(-1).alias("patients"), (-is_overdue).alias("overdue")))).alias("c")) \
        .groupBy("clinic", "c.day").agg(F.sum("c.patients").alias("_patients"), F.sum("c.overdue").alias("_overdue"))
    calendar = visits.select("clinic").dropna().distinct() \
        .withColumn("day", F.explode(F.sequence(F.lit(cfg.start), F.lit(cfg.end))))
    so_far = Window.partitionBy("clinic").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, ["clinic", "day"], "left").select(
        "clinic", "day", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(n)
                           for c, n in (("_patients", "n_patients"), ("_overdue", "n_overdue"))])


def care_pathways(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG, start: dt.date = FIRST_DAY, end: dt.date = LAST_DAY,
                  least_percent: int = 5) -> DataFrame:
    """Sequences of services that at least ``least_percent`` of the patients passed through in this order.

    Pathways grow by one service at a time.  Each patient keeps only the earliest
    time at which a pathway can be completed, since whatever follows a later
    completion also follows that one; the next visit to each service after any
    visit is looked up once for all steps.
    """
    visits = checkpointed(Audit(src, cfg.with_period(start, end), shared=False).cohort
                          .select("mrn", fold("service").alias("service"), "admit_ts").dropna().distinct())
    patients = visits.select("mrn").distinct().count()

    def frequent(followed: DataFrame) -> DataFrame:
        return followed.groupBy("steps").agg(F.count(F.lit(1)).alias("n_patients")) \
            .filter(F.col("n_patients") * 100 >= least_percent * patients)

    followed = visits.groupBy("mrn", "service").agg(F.min("admit_ts").alias("admit_ts")) \
        .select("mrn", F.array("service").alias("steps"), "admit_ts")
    level = checkpointed(frequent(followed))
    found = level
    # Services are a short fixed list, of which each frequent one takes a share of the patients.
    services = [r[0][0] for r in level.select("steps").collect()]
    offered = F.explode(F.array(*[F.lit(s) for s in services]).cast("array<string>")).alias("service")
    events = visits.filter(F.col("service").isin(services)).withColumn("n", F.lit(1))
    times = events.select("mrn", "admit_ts").distinct().select("mrn", "admit_ts", offered)
    onward = checkpointed(around(times, events, ["mrn", "service"], "admit_ts", "n", "n").filter(F.col("next").isNotNull())
                          .select("mrn", "admit_ts", "service", F.col("next.ts").alias("_then")))
    while not level.isEmpty():
        followed = followed.join(level.select("steps"), "steps", "left_semi").join(onward, ["mrn", "admit_ts"]) \
            .filter(F.element_at("steps", -1) != F.col("service")) \
            .select("mrn", F.concat("steps", F.array("service")).alias("steps"), F.col("_then").alias("admit_ts"))
        followed = checkpointed(followed)
        level = checkpointed(frequent(followed))
        found = found.unionByName(level)
    return found
