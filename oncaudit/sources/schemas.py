"""Declared schemas of the ten source tables.

Ids are 16-digit numbers held as bigint, archive types are int, times are
timestamps without time zone and everything else is text.  Every column is
nullable; the audit never relies on a NOT NULL that the source does not
declare.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, I, S, TS = T.LongType(), T.IntegerType(), T.StringType(), T.TimestampNTZType()


def _schema(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "visits": _schema(
        ("visit_id", L), ("client_id", L), ("chart_id", L), ("mrn", S),
        ("visit_number", S), ("patient_name", S), ("provider_name", S),
        ("admit_ts", TS), ("location_id", L), ("service_id", L),
        ("type_code", S), ("visit_status", S), ("care_level_code", S),
        ("arc_type", I),
    ),
    "locations": _schema(("location_id", L), ("location_name", S)),
    "location_displays": _schema(("location_id", L), ("display_name", S)),
    "services": _schema(("service_id", L), ("group_code", S), ("subgroup_code", S)),
    "service_groups": _schema(("group_code", S), ("description", S)),
    "service_subgroups": _schema(("subgroup_code", S), ("description", S)),
    "clinical_documents": _schema(
        ("document_id", L), ("visit_id", L), ("client_id", L), ("chart_id", L),
        ("arc_type", I), ("document_name", S), ("created_ts", TS),
    ),
    "observation_links": _schema(
        ("link_id", L), ("document_id", L), ("item_id", L), ("observation_id", L),
    ),
    "list_values": _schema(
        ("link_id", L), ("client_id", L), ("answer", S), ("created_ts", TS),
    ),
    "observations": _schema(("observation_id", L), ("value_text", S)),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Fixed-size lookup tables; joins may broadcast them after a size check.
DIMENSIONS: tuple[str, ...] = (
    "locations", "location_displays", "services", "service_groups", "service_subgroups",
)
