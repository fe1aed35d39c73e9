"""The audit's queries, built from the sources, functions and operators.

audit          the audit stages and the report (:class:`~oncaudit.plans.audit.Audit`)
steps          single-step queries, one operator each
analytics      summaries of the report for clinic managers
quality        source data checks and the quarantine table
identity       patient identity components and screening episodes
risk           the missed-screen risk model
follow_up      what happens after a screen, and who is overdue for one
export         questionnaires as nested records
reference_sql  the same queries as DuckDB SQL, used by the tests
"""
