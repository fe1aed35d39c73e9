"""Walking entity-attribute-value questionnaires.

A questionnaire answer is reached from a visit through three tables: the
clinical document written on the visit, the observation link that puts one
question (item) on the document, and the stored value: one list value row
per ticked option, or one free-text observation.  Two rules match documents
to a visit:

* ``named``: same visit and client, and the document has the configured name
  (ignoring case and trailing spaces);
* ``chart``: same visit, client, chart and archive type, any name.

The walk is done once for a set of items and both rules, keeping a flag per
rule, so the document and link tables are read once however many questions
a report needs.  Every join is an equality join on a near-unique key
(visit, document, link), which spreads evenly over tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oncaudit.functions.text import text_match_folded

NAMED, CHART, ANY = "named", "chart", "any"


def document_links(visit_keys: DataFrame, documents: DataFrame, links: DataFrame,
                   items: Sequence[int], document_name: str,
                   chart_items: Sequence[int] = (), rule: str = ANY,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Links of ``items`` on documents matched to the given visits.

    ``visit_keys`` has visit_id, client_id, chart_id and arc_type (the
    visit's archive type as matched, already recoded).  Output: visit_id,
    client_id, document_id, document_name, created_ts, link_id, item_id,
    observation_id, named, chart.  With ``rule`` ``any``, items listed in
    ``chart_items`` keep links reached by the chart rule and other items
    links reached by the named rule; ``named``/``chart`` force one rule for
    all items; ``both`` keeps links reached by either rule.  ``carry`` names
    further visit columns to pass through.
    """
    vk = visit_keys.select("visit_id", "client_id",
                           F.col("chart_id").alias("_v_chart"),
                           F.col("arc_type").alias("_v_arc"), *carry)
    docs = documents.select(
        "document_id", "visit_id", "client_id", F.col("chart_id").alias("_d_chart"),
        F.col("arc_type").alias("_d_arc"), "document_name", "created_ts")
    named = F.coalesce(text_match_folded(F.col("document_name"), document_name), F.lit(False))
    chart = F.coalesce((F.col("_d_chart") == F.col("_v_chart"))
                       & (F.col("_d_arc") == F.col("_v_arc")), F.lit(False))
    m = vk.join(docs, on=["visit_id", "client_id"], how="inner") \
        .select("visit_id", "client_id", *carry, "document_id", "document_name", "created_ts",
                named.alias(NAMED), chart.alias(CHART))
    if rule == NAMED:
        m = m.filter(F.col(NAMED))
    elif rule == CHART:
        m = m.filter(F.col(CHART))
    else:
        m = m.filter(F.col(NAMED) | F.col(CHART))
    lk = links.filter(F.col("item_id").isin(list(items))) \
        .select("link_id", "document_id", "item_id", "observation_id")
    out = m.join(lk, on="document_id", how="inner")
    if rule == ANY:
        in_chart = F.col("item_id").isin(list(chart_items)) if chart_items else F.lit(False)
        out = out.filter(F.when(in_chart, F.col(CHART)).otherwise(F.col(NAMED)))
    return out


def list_answers(doc_links: DataFrame, list_values: DataFrame) -> DataFrame:
    """List values under the links whose client equals the visit's client.

    Adds ``answer`` and ``value_created_ts``; one row per stored value, so
    repeated value rows repeat.
    """
    lv = list_values.select("link_id", "client_id", "answer",
                            F.col("created_ts").alias("value_created_ts"))
    return doc_links.join(lv, on=["link_id", "client_id"], how="inner")


def text_answers(doc_links: DataFrame, observations: DataFrame) -> DataFrame:
    """Free-text observations of the links; no client check on the text."""
    obs = observations.select("observation_id", "value_text")
    return doc_links.filter(F.col("observation_id").isNotNull()) \
        .join(obs, on="observation_id", how="inner")


def all_answers(doc_links: DataFrame, list_values: DataFrame, observations: DataFrame,
                text_items: Sequence[int]) -> DataFrame:
    """List and free-text answers of the links in one join.

    Links of ``text_items`` are resolved through their observation id,
    other links through their link id with the visit's client required on
    the value.  Both value tables are brought to one shape (kind, key,
    client, answer, time) and joined once, so the links are shuffled once
    for both kinds.  Adds ``answer`` and ``value_created_ts``.
    """
    is_text = F.col("item_id").isin(list(text_items)) if text_items else F.lit(False)
    dl = doc_links.withColumn("_kind", is_text.cast("int")).withColumn(
        "_key", F.when(is_text, F.col("observation_id")).otherwise(F.col("link_id")))
    dl = dl.filter(F.col("_key").isNotNull())
    lv = list_values.select(F.lit(0).alias("_kind"), F.col("link_id").alias("_key"),
                            F.col("client_id").alias("_vclient"), "answer",
                            F.col("created_ts").alias("value_created_ts"))
    ob = observations.select(F.lit(1).alias("_kind"), F.col("observation_id").alias("_key"),
                             F.lit(None).cast("long").alias("_vclient"),
                             F.col("value_text").alias("answer"),
                             F.lit(None).cast("timestamp_ntz").alias("value_created_ts"))
    vals = lv.unionByName(ob)
    j = dl.join(vals, on=["_kind", "_key"], how="inner")
    j = j.filter((F.col("_kind") == 1) | (F.col("_vclient") == F.col("client_id")))
    return j.drop("_kind", "_key", "_vclient")
