"""Site configuration of the audit.

Every site-specific value the audit depends on lives here: the clinic
locations, the questionnaire item ids, the answer vocabularies of the four
problem checklists, the specialty rules and the lookback length.  A site
builds its own :class:`AuditConfig`; the defaults describe the reference
oncology centre of the bundled tables.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace


# Checklist answer labels, in report order, as the questionnaire stores them.
PRACTICAL_LABELS = (
    "child care",
    "housing",
    "insurance/financial",
    "transportation",
    "work/school",
    "treatment decisions",
)
FAMILY_LABELS = (
    "dealing with children",
    "dealing with partner",
    "ability to have children",
    "family health issues",
)
EMOTIONAL_LABELS = (
    "depression",
    "fears",
    "nervousness",
    "sadness",
    "worry",
    "loss of interest in usual activities",
)
SPIRITUAL_LABEL = "spiritual/religious concerns"
PHYSICAL_LABELS = (
    "appearance",
    "substance abuse",
    "constipation",
    "diarrhea",
    "weight loss/gain",
    "eating",
    "indigestion",
    "bathing/dressing",
    "getting around",
    "breathing",
    "changes in urination",
    "fatigue",
    "feeling swollen",
    "fevers",
    "memory/concentration",
    "mouth sores",
    "nausea",
    "nose dry/congestion",
    "pain",
    "sexual",
    "skin dry/itchy",
    "sleep",
    "tingling in hands/feet",
)

# Specialty suffix rules, tried in order; the first match wins, else "".
# kind "group" compares the service group description for equality,
# kind "subgroup" tests whether the subgroup description contains the text.
SPECIALTY_RULES = (
    ("group", "Medicine", " - Medical Oncology"),
    ("group", "Neurology", " - Neurology Oncology"),
    ("subgroup", "Otolaryngology", " - Otolaryngology"),
    ("group", "Surgery", " - General Surgery"),
    ("group", "Pediatrics", " - Pediatrics"),
    ("subgroup", "Transplant", " - Transplant"),
)


def label_column(prefix: str, label: str) -> str:
    """Column name of a checklist cell: spaces and slashes become '_'."""
    return f"{prefix}_" + label.replace("/", "_").replace(" ", "_")


@dataclass(frozen=True)
class Checklist:
    """One problem checklist: its questionnaire item and its labels.

    ``extra`` holds labels that get a cell but stay out of the total (the
    spiritual concern of the emotional list).
    """

    name: str
    item_id: int
    total_column: str
    cell_prefix: str
    labels: tuple[str, ...]
    rule: str = "named"
    extra: tuple[tuple[str, str], ...] = ()

    @property
    def cells(self) -> list[tuple[str, str]]:
        """(label, column) pairs for every cell, counted ones first."""
        out = [(lab, label_column(self.cell_prefix, lab)) for lab in self.labels]
        return out + list(self.extra)

    @property
    def all_labels(self) -> tuple[str, ...]:
        return self.labels + tuple(lab for lab, _ in self.extra)

    @property
    def columns(self) -> list[str]:
        """Output columns in report order: the total, then each cell."""
        return [self.total_column] + [c for _, c in self.cells]


@dataclass(frozen=True)
class AuditConfig:
    """Everything site-specific about one audit run."""

    start: dt.date = dt.date(2024, 1, 1)
    end: dt.date = dt.date(2024, 12, 31)
    locations: tuple[int, ...] = (
        6100000400000011,
        6100000401000011,
        6100000402000011,
        6100000403000011,
        6100000404000011,
        6100000405000011,
        6100000406000011,
    )
    outpatient_type: str = "Outpatient"
    cancelled_status: str = "CAN"
    archive_sentinel: int = 99
    archive_sentinel_to: int = 0
    document_name: str = "Oncology Clinic Record"
    multidisciplinary_clinic: str = "MCC MultiD Clinic"
    excluded_subgroup_group: str = "Radiation Medicine"
    score_item: int = 4400000812340101
    practical_item: int = 4400000812340102
    family_item: int = 4400000812340103
    emotional_item: int = 4400000812340104
    physical_item: int = 4400000812340105
    attestation_item: int = 4400000812340106
    declined_item: int = 4400000812340107
    comment_item: int = 4400000812340108
    lookback_days: int = 45
    lookahead_days: int = 1
    # Unreadable yes/no and score text gives NULL instead of failing the run.
    lenient_text: bool = False
    specialty_rules: tuple[tuple[str, str, str], ...] = SPECIALTY_RULES
    bands: tuple[tuple[str, int, int], ...] = (
        ("Stresslvl_0_4", 0, 4),
        ("Stresslvl_5_8", 5, 8),
        ("Stresslvl_9_10", 9, 10),
    )
    checklists: tuple[Checklist, ...] = field(default=())

    def __post_init__(self) -> None:
        if not self.checklists:
            object.__setattr__(self, "checklists", default_checklists(self))

    def with_period(self, start: dt.date, end: dt.date) -> "AuditConfig":
        return replace(self, start=start, end=end, checklists=())

    @property
    def list_items(self) -> tuple[int, ...]:
        """Items answered by list values, in id order."""
        return (
            self.score_item,
            self.practical_item,
            self.family_item,
            self.emotional_item,
            self.physical_item,
            self.attestation_item,
            self.declined_item,
        )

    @property
    def screening_items(self) -> tuple[int, ...]:
        """Items that tell whether a visit was screened."""
        return (self.score_item, self.attestation_item, self.declined_item)

    @property
    def chart_items(self) -> tuple[int, ...]:
        """Items whose documents match by chart and archive type, any name."""
        return (self.physical_item, self.comment_item)

    def checklist(self, name: str) -> Checklist:
        for c in self.checklists:
            if c.name == name:
                return c
        raise KeyError(name)


def default_checklists(cfg: AuditConfig) -> tuple[Checklist, ...]:
    return (
        Checklist("practical", cfg.practical_item, "Practical_Problems",
                  "Practical_Problem", PRACTICAL_LABELS),
        Checklist("family", cfg.family_item, "Family_Problems",
                  "Family_Problem", FAMILY_LABELS),
        Checklist("emotional", cfg.emotional_item, "Emotional_Problems",
                  "Emotional_Problem", EMOTIONAL_LABELS,
                  extra=((SPIRITUAL_LABEL,
                          label_column("Spiritual_Problems", SPIRITUAL_LABEL)),)),
        Checklist("physical", cfg.physical_item, "Physical_Problems",
                  "Physical_Problem", PHYSICAL_LABELS, rule="chart"),
    )


DEFAULT_CONFIG = AuditConfig()
