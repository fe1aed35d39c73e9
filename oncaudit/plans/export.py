"""Questionnaires as nested records, for systems that don't know the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.operators.joins import left_join_chain
from oncaudit.sources.tables import Sources
from oncaudit.sources.versions import save_version

# One object a line; times keep their microseconds, and a line that can't be read fails the reader.
JSON_LINES = {"lineSep": "\n", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "mode": "FAILFAST"}


def questionnaires(src: Sources) -> DataFrame:
    """One row per document that has questions, with the questions and their answers in ``items``.

    Items ascend by ``link_id``.  Their ``answers`` are the distinct values stored
    for the document's client, in code point order, and ``text`` the free text.
    """
    documents = src.clinical_documents
    answers = src.list_values.filter(F.col("answer").isNotNull()).groupBy("link_id", "client_id") \
        .agg(F.array_sort(F.collect_set("answer")).alias("answers"))
    links = src.observation_links.join(documents.select("document_id", "client_id").distinct(), "document_id") \
        .join(answers, ["link_id", "client_id"], "left")
    texts = src.observations.select("observation_id", F.col("value_text").alias("text"))
    item = F.struct("link_id", "item_id", F.coalesce("answers", F.array().cast("array<string>")).alias("answers"), "text")
    items = left_join_chain(links, "observation_id", [texts]) \
        .groupBy("document_id").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return documents.select("document_id", "visit_id", "client_id", "chart_id", "arc_type", "document_name", "created_ts") \
        .join(items, "document_id")


def export_questionnaires(src: Sources, path: str) -> DataFrame:
    """Write all questionnaires to JSON files in a new folder under ``path``; returns the records in them."""
    return save_version(questionnaires(src), path, "json", **JSON_LINES)
