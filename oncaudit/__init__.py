"""Distress-screening audit for oncology clinics, built on Spark DataFrames.

The package reads questionnaire answers held as entity-attribute-value rows
(visit -> clinical document -> observation link -> list value or free text),
selects a cohort of clinic visits, and derives per-visit screening status,
scores, problem checklists and compliance flags.

Layout:
    config      site configuration: locations, questionnaire items, labels
    sources     table schemas, loading, staging and sinks
    functions   Column expressions (text folding, decoding, bands)
    operators   domain-neutral DataFrame operators (EAV walk, pivots, ...)
    plans       the audit queries and reports built from the operators
    streaming   Structured Streaming jobs that keep results current
"""

from oncaudit.config import AuditConfig, DEFAULT_CONFIG

__all__ = ["AuditConfig", "DEFAULT_CONFIG"]
