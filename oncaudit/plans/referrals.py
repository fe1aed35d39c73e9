"""Finding the patients of a referral list that has names but no record numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.operators.names import names_one_typo_apart, plain_name
from oncaudit.sources.tables import Sources


def patient_names(src: Sources) -> DataFrame:
    """Every different ``name`` and ``mrn``, names in plain form; rows lacking either are left out."""
    return src.visits.select(plain_name("patient_name").alias("name"), "mrn").filter("name <> '' AND mrn IS NOT NULL").distinct()


def misspelt_patient_links(referrals: DataFrame, src: Sources) -> DataFrame:
    """For each ``ref_name``, all patients with a name at most one typing error from it.

    ``typos`` is 0 where one of the patient's names equals the entry, else 1.
    """
    patients = patient_names(src)
    close = names_one_typo_apart(referrals.select("ref_name"), patients.select("name"))
    return close.join(patients, "name").groupBy("ref_name", "mrn").agg(F.min("typos").alias("typos"))
