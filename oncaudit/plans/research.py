"""Screening data for researchers, without anything that identifies a patient."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.plans.audit import Audit
from oncaudit.plans.follow_up import visit_scores
from oncaudit.sources.tables import Sources
from oncaudit.sources.versions import read_version, save_version
from oncaudit.sources.workdir import checkpointed

CODE_SCHEMA = "mrn string, patient_code string"


def patient_codes(patients: DataFrame, path: str) -> DataFrame:
    """The code of every ``mrn``, from the table at ``path``, which only grows.

    Patients without a code get a random one, which nothing in the sources can
    lead to; codes given earlier stay.
    """
    known = read_version(patients.sparkSession, path, CODE_SCHEMA)
    new = checkpointed(patients.select("mrn").filter(F.col("mrn").isNotNull()).distinct().join(known, "mrn", "left_anti"))
    if new.isEmpty():
        return known
    return save_version(known.unionByName(new.withColumn("patient_code", F.expr("uuid()"))), path)


def deidentified_screening_extract(src: Sources, codes_path: str, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per cohort visit: patient code, day since the patient's first visit, service, score, problems.

    The table of codes at ``codes_path`` must be kept apart from the extract.
    Problems are the reported checklist problems of the visit's number, NULL if it
    answered no checklist.
    """
    audit = Audit(src, cfg, items=(cfg.score_item, *[ch.item_id for ch in cfg.checklists]))
    visits = audit.cohort.filter(F.col("mrn").isNotNull())
    first = visits.groupBy("mrn").agg(F.min("admit_date").alias("_first"))
    rows = visits.select("visit_id", "visit_number", "mrn", "admit_date", "service", "specialty").dropDuplicates(["visit_id"])
    names = F.create_map(*[F.lit(x) for ch in cfg.checklists for lab, col in ch.cells for x in (lab.lower().rstrip(" "), col)])
    ticked = F.flatten(F.concat(*[ch.name for ch in cfg.checklists]))
    answered = sum((F.size(ch.name) for ch in cfg.checklists), F.lit(0)) > 0
    problems = audit.visit_results.select(
        F.col("VisitNumber").alias("visit_number"),
        F.when(answered, F.array_sort(F.array_distinct(F.transform(ticked, lambda x: names[x])))).alias("problems"))
    return rows.join(patient_codes(visits, codes_path), "mrn").join(first, "mrn") \
        .join(visit_scores(audit), "visit_id", "left").join(problems, "visit_number", "left") \
        .select("patient_code", F.datediff("admit_date", "_first").alias("day_no"), "service", "specialty", "score", "problems")
