"""Small hand-made source tables for case tests.

All names, numbers and answers here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from oncaudit.config import DEFAULT_CONFIG
from oncaudit.sources import SCHEMAS, sources_from_frames

CFG = DEFAULT_CONFIG.with_period(dt.date(2020, 3, 1), dt.date(2020, 3, 31))
LOC_A, LOC_B, LOC_M = CFG.locations[0], CFG.locations[1], CFG.locations[5]
LOC_UNLISTED = 7700000000000001
SVC_MED, SVC_SUR_ENT, SVC_SUR_TX, SVC_RAD_TX = 1, 2, 3, 4
ITEMS = {
    "score": CFG.score_item, "practical": CFG.practical_item, "family": CFG.family_item,
    "emotional": CFG.emotional_item, "physical": CFG.physical_item,
    "attestation": CFG.attestation_item, "declined": CFG.declined_item,
    "comment": CFG.comment_item,
}


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


@dataclass
class World:
    """Builder for the ten tables of one test case."""

    visits: list = field(default_factory=list)
    documents: list = field(default_factory=list)
    links: list = field(default_factory=list)
    values: list = field(default_factory=list)
    observations: list = field(default_factory=list)
    displays: list = field(default_factory=lambda: [
        (LOC_A, "Clinic A"), (LOC_B, "Clinic B"), (LOC_M, "MCC MultiD Clinic")])
    _next: int = 1000

    def _id(self) -> int:
        self._next += 1
        return self._next

    def visit(self, when: str, vn: str | None = "V-1", mrn: str | None = "M1", client: int = 1,
              chart: int = 11, loc: int = LOC_A, svc: int = SVC_MED, type_code: str = "Outpatient",
              status: str | None = "DSC", arc: int = 0) -> int:
        vid = self._id()
        self.visits.append((vid, client, chart, mrn, vn, f"Patient {mrn}", "Dr Test", ts(when),
                            loc, svc, type_code, status, "Onc", arc))
        return vid

    def document(self, visit_id: int, created: str, name: str = "Oncology Clinic Record",
                 client: int | None = None, chart: int | None = None, arc: int = 0) -> int:
        v = next(v for v in self.visits if v[0] == visit_id)
        did = self._id()
        self.documents.append((did, visit_id, v[1] if client is None else client,
                               v[2] if chart is None else chart, arc, name, ts(created)))
        return did

    def answer(self, doc_id: int, item: str, *answers: str | None, client: int | None = None) -> int:
        d = next(d for d in self.documents if d[0] == doc_id)
        lid = self._id()
        if item == "comment":
            oid = self._id()
            self.links.append((lid, doc_id, ITEMS[item], oid))
            for a in answers:
                self.observations.append((oid, a))
            return lid
        self.links.append((lid, doc_id, ITEMS[item], None))
        for a in answers:
            self.values.append((lid, d[2] if client is None else client, a, d[6]))
        return lid

    def sources(self, spark: SparkSession):
        data = {
            "visits": self.visits,
            "locations": [(LOC_A, "A"), (LOC_B, "B"), (LOC_M, "M"), (LOC_UNLISTED, "U")],
            "location_displays": self.displays,
            "services": [(SVC_MED, "MED", None), (SVC_SUR_ENT, "SUR", "ENT"),
                         (SVC_SUR_TX, "SUR", "TX"), (SVC_RAD_TX, "RAD", "TX")],
            "service_groups": [("MED", "Medicine"), ("SUR", "Surgery"), ("RAD", "Radiation Medicine")],
            "service_subgroups": [("ENT", "Adult Otolaryngology"), ("TX", "Solid Organ transplant")],
            "clinical_documents": self.documents,
            "observation_links": self.links,
            "list_values": self.values,
            "observations": self.observations,
        }
        return sources_from_frames({t: spark.createDataFrame(rows, SCHEMAS[t])
                                    for t, rows in data.items()})


def report_rows(spark: SparkSession, world: World, cfg=CFG, materialize: str = "persist") -> list[dict]:
    """The report's rows for the world; shared stages cached in memory (fast for tiny tables)."""
    from oncaudit.plans.audit import Audit
    audit = Audit(world.sources(spark), cfg, materialize=materialize)
    try:
        return [r.asDict() for r in audit.report.collect()]
    finally:
        audit.release()
