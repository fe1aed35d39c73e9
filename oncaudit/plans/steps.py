"""Single-step queries: each shows one operator of the audit on the sources.

They are the building blocks of :mod:`oncaudit.plans.audit`, exposed one by
one so that each can be run, inspected and checked on its own.  Every
function takes the sources (and a configuration where one matters) and
returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig
from oncaudit.functions.specialty import like_contains, service_lookup
from oncaudit.functions.text import (
    band_flag, date_add_days, decode_yes_no, fold, is_true, recode_sentinel,
    text_match_folded, text_to_int, timestamp_to_date,
)
from oncaudit.operators.dedup import distinct_rows, group_count
from oncaudit.operators.eav import CHART, NAMED, document_links, list_answers, text_answers
from oncaudit.operators.firsts import first_per_group
from oncaudit.operators.pivot import pivot_count
from oncaudit.operators.ranking import with_positions
from oncaudit.operators.windows import range_pairs
from oncaudit.plans.audit import (
    Audit, attach_first_screen, eligible_visits, location_filter, period_filter,
    type_status_filter,
)
from oncaudit.sources.staging import stage
from oncaudit.sources.tables import Sources

# -- filters and predicates ------------------------------------------------------


def filter_location_list(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits at the listed clinic locations (NULL location fails)."""
    return src.visits.filter(location_filter(cfg))


def filter_eq_neq(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Outpatient visits that are not cancelled, text folded; NULL fails."""
    return src.visits.filter(type_status_filter(cfg))


def filter_report_period(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits admitted from the period's first midnight to the midnight after its end."""
    return src.visits.filter(period_filter("admit_ts", cfg.start, cfg.end))


def null_logic(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The type-and-status test under three-valued logic, and its 0/1 form."""
    test = type_status_filter(cfg)
    return src.visits.select("visit_id", test.alias("eligible_3vl"),
                             is_true(test).alias("eligible"))


def like_contains_rules(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Substring tests behind the subgroup-based specialty rules."""
    return src.service_subgroups.select(
        "subgroup_code", "description",
        like_contains("description", "otolaryngology").alias("has_otolaryngology"),
        like_contains("description", "transplant").alias("has_transplant"))


def classify_specialty(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each service's group and subgroup descriptions and its specialty suffix."""
    return service_lookup(src.services, src.service_groups, src.service_subgroups, cfg) \
        .select("service_id", "service", "service_subgroup", "specialty")


def recode_archive_type(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visit archive type with the sentinel recoded."""
    return src.visits.select(
        "visit_id", "arc_type",
        recode_sentinel("arc_type", cfg.archive_sentinel, cfg.archive_sentinel_to)
        .alias("arc_type_recoded"))


def admit_dates(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Calendar date of each visit's admit time."""
    return src.visits.select("visit_id", "admit_ts",
                             timestamp_to_date("admit_ts").alias("admit_date"))


def lookback_bounds(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """First and last date of each visit's lookback window."""
    return src.visits.select(
        "visit_id", date_add_days("admit_ts", -cfg.lookback_days).alias("window_from"),
        date_add_days("admit_ts", cfg.lookahead_days).alias("window_to"))


# -- aggregates ----------------------------------------------------------------------


def distinct_answers(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """List value rows without repeats; NULLs equal, text exact."""
    return distinct_rows(src.list_values, ["link_id", "client_id", "answer", "created_ts"])


def answers_per_link(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Non-NULL answers recorded under each observation link."""
    return group_count(src.list_values, ["link_id"], "answer", "n_answers")


ITEM_COUNT_COLUMNS = ("n_score", "n_practical", "n_family", "n_emotional", "n_physical",
                      "n_attestation", "n_declined", "n_comment")


def items_per_document(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per document, how many links each questionnaire item has (0 when none)."""
    items = list(cfg.list_items) + [cfg.comment_item]
    return pivot_count(src.observation_links, ["document_id"], "item_id",
                       list(zip(items, ITEM_COUNT_COLUMNS)))


def first_document_per_visit(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each visit's earliest-created document (NULL times last, then lowest id)."""
    return first_per_group(src.clinical_documents, ["visit_id"],
                           [("created_ts", False), ("document_id", False)],
                           ["document_id", "document_name", "created_ts"])


# -- ordering ------------------------------------------------------------------------


def cohort_by_patient(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort rows in patient-name order, numbered from 1."""
    rows = Audit(src, cfg, shared=False).cohort.select("patient", "visit_id", "clinic")
    out = with_positions(rows, [F.col("patient").asc_nulls_first(), F.col("visit_id").asc(),
                                F.col("clinic").asc_nulls_first()])
    return out.select("pos", "patient", "visit_id", "clinic")


def patients_by_score_count(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Patients ranked by recorded distress scores, most first."""
    spp = Audit(src, cfg, shared=False).screens_per_patient
    out = with_positions(spp, [F.col("n").desc(), F.col("mrn").asc_nulls_first()])
    return out.select("pos", "mrn", "n")


# -- joins -------------------------------------------------------------------------------


def join_inner_dimensions(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Visits with their location, display names and service; unmatched visits drop."""
    j = src.visits.select("visit_id", "location_id", "service_id") \
        .join(src.locations, "location_id").join(src.location_displays, "location_id") \
        .join(src.services, "service_id")
    return j.select("visit_id", "location_id", "location_name", "display_name",
                    "service_id", "group_code", "subgroup_code")


def join_left_lookup(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each service with its optional group description."""
    g = src.service_groups.select(F.col("group_code").alias("_g"),
                                  F.col("description").alias("group_description"))
    return src.services.join(g, F.col("group_code") == F.col("_g"), "left") \
        .select("service_id", "group_code", "group_description")


def join_left_gated(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Subgroup attached only when the group is known and not the excluded one."""
    base = join_left_lookup(src, cfg).join(src.services.select("service_id", "subgroup_code"),
                                           "service_id")
    sg = src.service_subgroups.select(F.col("subgroup_code").alias("_sg"),
                                      F.col("description").alias("subgroup_description"))
    gate = (F.col("group_description").isNotNull()
            & (fold("group_description") != cfg.excluded_subgroup_group.lower()))
    return base.join(sg, (F.col("subgroup_code") == F.col("_sg")) & gate, "left") \
        .select("service_id", "group_description", "subgroup_code", "subgroup_description")


def join_eav_named(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every distress-score value reached by the named-document rule, per cohort row."""
    a = Audit(src, cfg, shared=False)
    return a.cohort_answers(cfg.score_item, NAMED).select(
        "visit_id", "clinic", "document_id", "link_id", "answer")


def join_eav_chart(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every physical-problem value reached by the chart rule, per cohort row."""
    a = Audit(src, cfg, shared=False)
    return a.cohort_answers(cfg.physical_item, CHART).select(
        "visit_id", "clinic", "document_id", "document_name", "link_id", "answer")


def join_eav_text(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Comment links with their free-text observation (no client check)."""
    links = src.observation_links.filter(F.col("item_id") == cfg.comment_item)
    return text_answers(links, src.observations).select(
        "link_id", "document_id", "observation_id", "value_text")


def join_range_lookback(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each cohort row paired with the client's eligible visits in its lookback window."""
    a = Audit(src, cfg, shared=False)
    anchors = a.cohort.select("visit_id", "clinic", "mrn", "client_id", "admit_date")
    hist = a.history.select("client_id", F.col("visit_id").alias("history_visit_id"),
                            F.col("admit_ts").alias("history_admit_ts"))
    pairs = range_pairs(anchors, hist, "client_id", "admit_date", "history_admit_ts",
                        cfg.lookback_days, cfg.lookahead_days)
    return pairs.select("visit_id", "clinic", "mrn", "history_visit_id", "history_admit_ts")


def _item_values(src: Sources, items: list[int]) -> DataFrame:
    links = src.observation_links.filter(F.col("item_id").isin(items)).select("link_id", "item_id")
    return src.list_values.join(links, "link_id")


# -- text conversion -------------------------------------------------------------------


def decode_yes_no_answers(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Yes/no answers of the attestation and declined questions as integers."""
    v = _item_values(src, [cfg.attestation_item, cfg.declined_item])
    return v.select("link_id", "item_id", "answer", decode_yes_no("answer").alias("decoded"))


def score_values(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Distress score answers converted to integers (blank is 0)."""
    v = _item_values(src, [cfg.score_item])
    return v.select("link_id", "answer", text_to_int("answer", "score").alias("value"))


def score_bands(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Severity band flags of every distress score answer."""
    v = score_values(src, cfg)
    names = ["band_0_4", "band_5_8", "band_9_10"]
    return v.select("link_id", "answer", "value",
                    *[band_flag("value", lo, hi).alias(n) for n, (_, lo, hi) in zip(names, cfg.bands)])


def label_table(spark: SparkSession, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """(item_id, label) for every configured checklist label (a few dozen rows)."""
    rows = [(ch.item_id, lab.lower().rstrip(" ")) for ch in cfg.checklists for lab in ch.all_labels]
    return spark.createDataFrame(rows, "item_id bigint, label string")


def checklist_labels(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Checklist answers mapped to their configured label (NULL when none matches)."""
    items = [ch.item_id for ch in cfg.checklists]
    v = _item_values(src, items).withColumn("_folded", fold("answer"))
    labels = F.broadcast(label_table(v.sparkSession, cfg).withColumnRenamed("item_id", "_item"))
    j = v.join(labels, (F.col("item_id") == F.col("_item")) & (F.col("_folded") == F.col("label")),
               "left")
    return j.select("link_id", "item_id", "answer", "label")


# -- staging and projection ---------------------------------------------------------------


def stage_cohort(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG,
                 name: str = "cohort_visits") -> DataFrame:
    """Stage the cohort under ``name`` twice (the second replaces the first) and read it back."""
    cohort = Audit(src, cfg, shared=False).cohort
    stage(cohort, name)
    stage(cohort, name)
    return cohort.sparkSession.table(name)


def project_report_headers(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Cohort rows under the report's header names."""
    c = Audit(src, cfg, shared=False).cohort
    return c.select(
        F.col("patient").alias("Patient"), F.col("mrn").alias("MedRecNum"),
        F.col("visit_number").alias("VisitNumber"), F.col("admit_ts").alias("DateofService"),
        F.col("provider_name").alias("ProviderDisplayName"), F.col("clinic").alias("CurrentLocation"),
        F.col("service").alias("Service"), F.col("service_subgroup").alias("ServiceSubGroup"),
        F.col("specialty").alias("Specailty"), F.col("type_code").alias("TypeCode"),
        F.col("care_level_code").alias("CareLevelCode"))


# -- flags on assembled rows ------------------------------------------------------------------


def compliance_flags(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Screened and missed flags of each assembled visit row."""
    s = Audit(src, cfg).visit_assembly
    screened = F.col("ScreenedInLast45DaysCalc")
    return s.select(
        F.col("VisitNumber").alias("visit_number"), F.col("MedRecNum").alias("mrn"),
        F.col("CurrentLocation").alias("clinic"), F.col("StressLvl").alias("score"),
        F.col("StressLvlCNT").alias("lookback_n"), F.col("ScreenedInLast45Days").alias("attested"),
        F.col("StressRefused").alias("declined"), screened.alias("screened"),
        (F.lit(1) - screened).cast("int").alias("missed"))


def comment_flags(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Comment present, and comment with no problem reported, per assembled row."""
    s = Audit(src, cfg).visit_assembly
    return s.select(
        F.col("VisitNumber").alias("visit_number"), F.col("MedRecNum").alias("mrn"),
        F.col("CurrentLocation").alias("clinic"), F.col("Distress_Screening_Comment").alias("comment"),
        "Practical_Problems", "Family_Problems", "Emotional_Problems",
        "Spiritual_Problems_spiritual_religious_concerns", "Physical_Problems",
        F.col("DistressScreeningCommented").alias("commented"),
        F.col("DistressCommentW_OProblem").alias("comment_without_problem"))


def first_screen_attachment(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """First screen (same clinic only) and positive screen count per cohort row."""
    return attach_first_screen(Audit(src, cfg, items=(cfg.score_item,))).select(
        "visit_id", "mrn", "clinic", "first_clinic", "first_specialty", "first_score", "patient_n")


def multiple_screens(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """1 where the patient has several scores and a first screen is attached, else NULL."""
    a = attach_first_screen(Audit(src, cfg, items=(cfg.score_item,)))
    multiple = F.when((F.col("patient_n") > 1) & F.col("first_score").isNotNull(), F.lit(1))
    return a.select("visit_id", "mrn", "clinic", "patient_n", "first_score",
                    multiple.cast("int").alias("multiple"))


def location_labels(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current and first-screen location labels per cohort row."""
    audit = Audit(src, cfg, items=(cfg.score_item,))
    a = attach_first_screen(audit)
    current = audit.location_label(F.col("clinic"), F.col("specialty"))
    first = F.when(F.col("first_clinic").isNull(), current).otherwise(
        audit.location_label(F.col("first_clinic"), F.col("first_specialty")))
    return a.select("visit_id", "clinic", "specialty", current.alias("current_location"),
                    first.alias("first_screen_location"))


def severity_bands(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """Bands of the first-screen score attached to each cohort row."""
    a = attach_first_screen(Audit(src, cfg, items=(cfg.score_item,)))
    value = text_to_int("first_score", "first screen score")
    names = ["band_0_4", "band_5_8", "band_9_10"]
    return a.select("visit_id", "clinic", "first_score",
                    *[band_flag(value, lo, hi).alias(n) for n, (_, lo, hi) in zip(names, cfg.bands)])


def screen_completed(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """1 where a first-screen score is attached to the cohort row, else 0."""
    a = attach_first_screen(Audit(src, cfg, items=(cfg.score_item,)))
    return a.select("visit_id", "clinic", "first_score",
                    F.when(F.col("first_score").isNotNull(), 1).otherwise(0).alias("completed"))


def questionnaire_answers_long(src: Sources, cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """All list answers of cohort rows with a flag per document-matching rule."""
    a = Audit(src, cfg, shared=False)
    keys = a.cohort.select("visit_id", "client_id", "chart_id", "arc_type").distinct()
    dl = document_links(keys, src.clinical_documents, src.observation_links,
                        cfg.list_items, cfg.document_name, rule="both")
    vals = list_answers(dl, src.list_values).drop("client_id")
    rows = a.cohort.select("visit_id", "clinic")
    return rows.join(vals, "visit_id").select(
        "visit_id", "clinic", "document_id", "link_id", "item_id", "answer",
        F.col(NAMED).alias("named"), F.col(CHART).alias("chart"))
