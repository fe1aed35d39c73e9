"""Runnable jobs: one function per query, taking a session and a source folder.

Each job loads the ten source tables from ``source_dir`` (``<table>.parquet``
files or folders) with their declared schemas and returns the query's
result as a lazy DataFrame over the whole tables, with the default
configuration (see :mod:`oncaudit.config`).  Jobs that keep state
(streaming, upserts, quarantine tables) keep it under the session's
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from oncaudit.config import DEFAULT_CONFIG
from oncaudit.plans import analytics, delivery, export, follow_up, history, identity, quality, research, restatement, steps
from oncaudit.plans.audit import Audit
from oncaudit.sources import job_dir, load_sources, scan_sources as _scan


def _src(spark: SparkSession, source_dir: str):
    return load_sources(spark, source_dir)


def _audit(spark: SparkSession, source_dir: str, shared: bool = False) -> Audit:
    return Audit(_src(spark, source_dir), DEFAULT_CONFIG, shared=shared)


# -- the audit and its stages ------------------------------------------------------------

def screening_audit_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 71-column distress-screening audit report for the default period."""
    return _audit(spark, source_dir, shared=True).report


def visit_assembly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct combinations of each cohort visit's screening results (65 columns)."""
    return _audit(spark, source_dir, shared=True).visit_assembly


def visit_cohort(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).cohort


def distress_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).distress_scores


def screens_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).screens_per_patient


def first_screen(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).first_screen


def lookback_screen_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).lookback_screen_count


def practical_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).checklist("practical")


def family_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).checklist("family")


def emotional_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).checklist("emotional")


def physical_problems(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).checklist("physical")


def screened_attestation(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).attestation


def screening_comments(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).comments


def screening_declined(spark: SparkSession, source_dir: str) -> DataFrame:
    return _audit(spark, source_dir).declined


# -- single steps ---------------------------------------------------------------------------

def _step(fn):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        return fn(_src(spark, source_dir), DEFAULT_CONFIG)
    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


def scan_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count and declared width of each source table, after schema checks."""
    return _scan(spark, source_dir)


stage_reuse = _step(steps.stage_cohort)
project_rename = _step(steps.project_report_headers)
filter_location_list = _step(steps.filter_location_list)
filter_eq_neq = _step(steps.filter_eq_neq)
filter_report_period = _step(steps.filter_report_period)
null_logic = _step(steps.null_logic)
like_contains = _step(steps.like_contains_rules)
classify_specialty = _step(steps.classify_specialty)
recode_sentinel = _step(steps.recode_archive_type)
timestamp_to_date = _step(steps.admit_dates)
date_add_days = _step(steps.lookback_bounds)
distinct_rows = _step(steps.distinct_answers)
group_count = _step(steps.answers_per_link)
pivot_count = _step(steps.items_per_document)
first_per_group = _step(steps.first_document_per_visit)
sort_by_patient = _step(steps.cohort_by_patient)
sort_by_count_desc = _step(steps.patients_by_score_count)
join_inner_dimensions = _step(steps.join_inner_dimensions)
join_left_lookup = _step(steps.join_left_lookup)
join_left_gated = _step(steps.join_left_gated)
join_eav_named = _step(steps.join_eav_named)
join_eav_chart = _step(steps.join_eav_chart)
join_eav_text = _step(steps.join_eav_text)
join_range_lookback = _step(steps.join_range_lookback)
decode_yes_no = _step(steps.decode_yes_no_answers)
text_to_int = _step(steps.score_values)
band_flag = _step(steps.score_bands)
text_match_folded = _step(steps.checklist_labels)
compliance_flags = _step(steps.compliance_flags)
comment_flags = _step(steps.comment_flags)
first_screen_attachment = _step(steps.first_screen_attachment)
multiple_screens = _step(steps.multiple_screens)
location_labels = _step(steps.location_labels)
severity_bands = _step(steps.severity_bands)
screen_completed = _step(steps.screen_completed)
questionnaire_answers_long = _step(steps.questionnaire_answers_long)

# -- summaries and checks ----------------------------------------------------------------------

clinic_monthly_compliance = _step(analytics.clinic_monthly_compliance)
provider_compliance = _step(analytics.provider_compliance)
problem_prevalence_by_clinic = _step(analytics.problem_prevalence_by_clinic)
problem_cooccurrence = _step(analytics.problem_cooccurrence)
severity_distribution_by_clinic = _step(analytics.severity_distribution_by_clinic)
missed_screen_worklist = _step(analytics.missed_screen_worklist)
patient_screening_timeline = _step(analytics.patient_screening_timeline)
documentation_lag_by_clinic = _step(analytics.documentation_lag_by_clinic)
approx_patients_per_clinic_month = _step(analytics.approx_patients_per_clinic_month)
approx_score_quantiles_by_clinic = _step(analytics.approx_score_quantiles_by_clinic)
approx_top_problem_labels = _step(analytics.approx_top_problem_labels)
unlisted_answer_labels = _step(quality.unlisted_answer_labels)
duplicate_answer_rows = _step(quality.duplicate_answer_rows)
answer_client_mismatch = _step(quality.answer_client_mismatch)
patient_identity_components = _step(identity.patient_identity_components)
screening_episodes = _step(identity.screening_episodes)
severe_distress_follow_up = _step(follow_up.severe_distress_follow_up)
time_to_next_screen = _step(follow_up.time_to_next_screen)
care_pathways = _step(follow_up.care_pathways)
daily_overdue_screens = _step(follow_up.daily_overdue_screens)
unticked_problem_comments = _step(analytics.unticked_problem_comments)
late_documentation_restatement = _step(restatement.late_documentation_restatement)


def report_sink(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivers the report of each month of the default year, and shows that a missing date gives none."""
    start, end = DEFAULT_CONFIG.start, DEFAULT_CONFIG.end
    periods = [*delivery.months(start.year), (None, end), (start, None)]
    path = job_dir(spark, "report_sink", source_dir) + "/reports"
    return delivery.deliver_reports(_src(spark, source_dir), periods, path, DEFAULT_CONFIG)


def questionnaire_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every questionnaire as one nested record, written to JSON files and read back from them."""
    return export.export_questionnaires(_src(spark, source_dir), job_dir(spark, "questionnaire_export", source_dir))


def visit_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity periods of the screening answers of each visit of 2023-2025, brought up to date by every run."""
    cfg = DEFAULT_CONFIG.with_period(dt.date(2023, 1, 1), dt.date(2025, 12, 31))
    path = job_dir(spark, "visit_status_history", source_dir)
    return history.update_status_history(_src(spark, source_dir), path, cfg)


def deidentified_screening_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits with scores and problems under patient codes that last from run to run."""
    path = job_dir(spark, "deidentified_screening_extract", source_dir) + "/patient_codes"
    return research.deidentified_screening_extract(_src(spark, source_dir), path, DEFAULT_CONFIG)


def source_integrity_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of offending source rows per check; the rows go to a quarantine table."""
    path = job_dir(spark, "source_integrity_check", source_dir) + "/quarantine"
    return quality.source_integrity_check(_src(spark, source_dir), path, DEFAULT_CONFIG)


# -- streaming ----------------------------------------------------------------------------------

def _stream_job(fn, name: str):
    def job(spark: SparkSession, source_dir: str) -> DataFrame:
        from oncaudit.streaming.common import stream_path
        path = job_dir(spark, name, source_dir)
        return fn(spark, _src(spark, source_dir), stream_path(spark, source_dir, None), path)
    job.__name__ = name
    job.__doc__ = fn.__doc__
    return job


def _streaming():
    from oncaudit.streaming import jobs as s
    return s


def streaming_visit_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-visit distress scores kept current from the list-answer stream."""
    return _stream_job(_streaming().visit_scores_stream, "streaming_visit_scores")(spark, source_dir)


def streaming_clinic_daily_screens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily score answers per clinic from the list-answer stream."""
    return _stream_job(_streaming().clinic_daily_screens_stream,
                       "streaming_clinic_daily_screens")(spark, source_dir)


def streaming_lookback_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient lookback screen counts kept current from the list-answer stream."""
    return _stream_job(_streaming().lookback_count_stream, "streaming_lookback_count")(spark, source_dir)


def streaming_answer_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Streamed answers validated into clean and quarantine tables, with copy counts."""
    s = _streaming()
    path = job_dir(spark, "streaming_answer_quarantine", source_dir)
    from oncaudit.streaming.common import stream_path
    return s.answer_quarantine_stream(spark, _src(spark, source_dir), stream_path(spark, source_dir, None), path)


def visit_screening_status_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One status row per visit of 2023-2025, merged batch by batch as records arrive."""
    from oncaudit.streaming.upsert import upsert_visit_status
    cfg = DEFAULT_CONFIG.with_period(dt.date(2023, 1, 1), dt.date(2025, 12, 31))
    path = job_dir(spark, "visit_screening_status_upsert", source_dir)
    return upsert_visit_status(spark, _src(spark, source_dir), path, cfg)


def missed_screen_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each visit of the period scored with its chance of a missed screen."""
    from oncaudit.plans.risk import missed_screen_risk
    return missed_screen_risk(_src(spark, source_dir), DEFAULT_CONFIG)
