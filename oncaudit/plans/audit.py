"""The distress-screening audit as Spark DataFrame plans.

:class:`Audit` builds every stage of the audit from the ten sources and a
configuration.  Stages are lazy; the ones read by several later stages (the
visit cohort and the questionnaire answers) are persisted once when
``shared`` is on, and :meth:`Audit.release` frees them.

Stage outline::

    visits ─► cohort ─────────────┐
    eligible visits (with the lookback margin) ─► answers (one EAV pass)
         answers ─► scores, checklists, attestation, declined, comments
         scores  ─► screens per patient, first screen
         answers ─► per-visit score counts ─► day-window sums ─► lookback
    cohort + all of the above ─► visit assembly ─► report (one row set)

The report keeps the row multiplicity of the audit's definition: a visit
gives one row per combination of its distinct scores, declined answers and
comments, and visits sharing a visit number see each other's rows.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oncaudit.config import DEFAULT_CONFIG, AuditConfig, Checklist
from oncaudit.functions.specialty import service_lookup
from oncaudit.functions.text import (
    band_flag, concat_strict, decode_yes_no, fold, recode_sentinel, row_total,
    text_match_folded, text_to_int, zero_or_null,
)
from oncaudit.operators.eav import (
    CHART, NAMED, all_answers, document_links, list_answers, text_answers,
)
from oncaudit.operators.firsts import first_per_group
from oncaudit.operators.joins import left_join_chain, split_null_keys, with_null_columns
from oncaudit.operators.pivot import pivot_any
from oncaudit.operators.windows import day_window_sums
from oncaudit.sources.tables import Sources
from oncaudit.sources.workdir import work_dir

# The five visit fields that key the per-visit results.
V5 = ["patient", "mrn", "visit_number", "clinic", "specialty"]

COHORT_COLUMNS = [
    "mrn", "visit_number", "admit_date", "patient", "clinic", "location_name",
    "type_code", "admit_ts", "provider_name", "service", "service_subgroup",
    "specialty", "visit_id", "chart_id", "client_id", "care_level_code", "arc_type",
]


def ts_at(d: dt.date) -> Column:
    """Midnight starting date ``d`` as a timestamp without zone."""
    return F.lit(dt.datetime(d.year, d.month, d.day)).cast("timestamp_ntz")


def period_filter(col: str, start: dt.date, end: dt.date) -> Column:
    """From midnight of ``start`` to the midnight after ``end``, both included.

    Written as a plain range on the stored column so that Parquet can skip
    row groups with it.
    """
    return F.col(col).between(ts_at(start), ts_at(end + dt.timedelta(days=1)))


def location_filter(cfg: AuditConfig) -> Column:
    return F.col("location_id").isin(list(cfg.locations))


def type_status_filter(cfg: AuditConfig) -> Column:
    """Outpatient and not cancelled, ignoring case and trailing spaces; NULL fails."""
    return (text_match_folded("type_code", cfg.outpatient_type)
            & (fold("visit_status") != F.lit(cfg.cancelled_status.lower())))


def eligible_visits(visits: DataFrame, cfg: AuditConfig) -> DataFrame:
    """Visits at listed locations that are outpatient and not cancelled, any date."""
    return visits.filter(location_filter(cfg) & type_status_filter(cfg))


class Audit:
    """All stages of one audit run over ``sources`` with configuration ``cfg``.

    ``items`` are the questionnaire items that shared answers are read for (all
    by default).  The assembly and the report need the screening items; they
    leave out the columns of checklists that are not read, and those about
    comments unless comments and all checklists are.
    """

    def __init__(self, sources: Sources, cfg: AuditConfig = DEFAULT_CONFIG,
                 shared: bool = True, materialize: str = "checkpoint",
                 items: tuple[int, ...] | None = None) -> None:
        self.src = sources
        self.cfg = cfg
        self.shared = shared
        self.materialize = materialize
        self.items = items or cfg.list_items + (cfg.comment_item,)
        self.checklists = [ch for ch in cfg.checklists if ch.item_id in self.items]
        self.has_comments = cfg.comment_item in self.items and len(self.checklists) == len(cfg.checklists)
        self._persisted: list[DataFrame] = []

    # -- housekeeping -----------------------------------------------------
    def _keep(self, df: DataFrame) -> DataFrame:
        """Materialise a stage that several later stages read.

        ``checkpoint`` (the default) writes it to the session's checkpoint
        folder: later plans start from the written rows, which keeps them
        short and survives the loss of any executor.  ``persist`` caches it
        instead (recomputed from lineage when blocks are lost).
        """
        if not self.shared:
            return df
        if self.materialize == "checkpoint":
            work_dir(df.sparkSession)
            return df.checkpoint(eager=True)
        df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._persisted.append(df)
        return df

    def within(self, start: dt.date, end: dt.date) -> "Audit":
        """The audit of a part of this one's period, from the same cohort and answers."""
        part = Audit(self.src, self.cfg.with_period(start, end), self.shared, self.materialize, self.items)
        part.cohort = self.cohort.filter(period_filter("admit_ts", start, end))
        part.answers = self.answers.filter(period_filter("admit_ts", *part.history_period))
        return part

    def release(self) -> None:
        """Free every persisted stage."""
        for df in self._persisted:
            df.unpersist()
        self._persisted.clear()

    # -- cohort -------------------------------------------------------------
    @cached_property
    def services(self) -> DataFrame:
        """Service descriptions and specialty per service (small, fixed lookup)."""
        return service_lookup(self.src.services, self.src.service_groups,
                              self.src.service_subgroups, self.cfg)

    @cached_property
    def cohort(self) -> DataFrame:
        """Eligible visits of the period at listed clinics, with their labels.

        Inner joins to the location, its display names and the service drop
        visits lacking any of them; a location with two display rows repeats
        its visits.  Spark broadcasts the lookups where they are small.
        """
        cfg = self.cfg
        v = self.src.visits.filter(
            location_filter(cfg) & period_filter("admit_ts", cfg.start, cfg.end)
            & type_status_filter(cfg))
        j = v.join(self.src.locations.select("location_id", "location_name"), "location_id") \
            .join(self.src.location_displays.select("location_id", "display_name"), "location_id") \
            .join(self.services.select("service_id", "service", "service_subgroup", "specialty"), "service_id")
        out = j.select(
            "mrn", "visit_number", F.to_date("admit_ts").alias("admit_date"),
            F.col("patient_name").alias("patient"), F.col("display_name").alias("clinic"),
            "location_name", "type_code", "admit_ts", "provider_name", "service",
            "service_subgroup", "specialty", "visit_id", "chart_id", "client_id",
            "care_level_code",
            recode_sentinel("arc_type", cfg.archive_sentinel, cfg.archive_sentinel_to).alias("arc_type"),
        )
        return self._keep(out)

    # -- questionnaire answers ---------------------------------------------
    @property
    def history_period(self) -> tuple[dt.date, dt.date]:
        """First and last day that a lookback window of the period can touch."""
        return (self.cfg.start - dt.timedelta(days=self.cfg.lookback_days),
                self.cfg.end + dt.timedelta(days=self.cfg.lookahead_days))

    @cached_property
    def history(self) -> DataFrame:
        """Eligible visits that can fall in a lookback window of a cohort visit.

        Any eligible visit admitted from the lookback margin before the
        period to one day after its last window end; no lookup tables.
        """
        return eligible_visits(self.src.visits, self.cfg).filter(period_filter("admit_ts", *self.history_period))

    def _visit_keys(self, visits: DataFrame) -> DataFrame:
        cfg = self.cfg
        return visits.select(
            "visit_id", "client_id", "chart_id", "admit_ts",
            recode_sentinel("arc_type", cfg.archive_sentinel, cfg.archive_sentinel_to).alias("arc_type"))

    def _cohort_visit_keys(self) -> DataFrame:
        return self.cohort.select("visit_id", "client_id", "chart_id", "arc_type").distinct()

    def _doc_links(self, visit_keys: DataFrame, items: tuple[int, ...],
                   carry: tuple[str, ...] = ()) -> DataFrame:
        cfg = self.cfg
        return document_links(visit_keys, self.src.clinical_documents,
                              self.src.observation_links, items, cfg.document_name,
                              chart_items=cfg.chart_items, carry=carry)

    @cached_property
    def answers(self) -> DataFrame:
        """List and text answers of the audit's items for the history visits.

        One pass over the document, link and value tables: history visits
        include every cohort visit, so the cohort's answers and the
        lookback's score counts come from the same read.
        """
        cfg = self.cfg
        dl = self._doc_links(self._visit_keys(self.history), self.items, carry=("admit_ts",))
        if cfg.comment_item not in self.items:
            return self._keep(list_answers(dl, self.src.list_values))
        return self._keep(all_answers(dl, self.src.list_values, self.src.observations,
                                      (cfg.comment_item,)))

    def item_answers(self, item: int, rule: str) -> DataFrame:
        """Per-visit answers of one item, reached by ``rule``."""
        if self.shared:
            a = self.answers
        else:
            dl = self._doc_links(self._cohort_visit_keys(), (item,))
            a = (text_answers(dl, self.src.observations).withColumnRenamed("value_text", "answer")
                 if item == self.cfg.comment_item else list_answers(dl, self.src.list_values))
        return a.filter((F.col("item_id") == item) & F.col(rule))

    def cohort_answers(self, item: int, rule: str) -> DataFrame:
        """Answers of one item joined to the cohort rows (bag) of their visit."""
        rows = self.cohort.select("visit_id", *V5)
        return rows.join(self.item_answers(item, rule).drop("client_id", "admit_ts"), on="visit_id", how="inner")

    # -- per-visit results ---------------------------------------------------
    @cached_property
    def distress_scores(self) -> DataFrame:
        """Distinct (visit fields, document name, creation time, score) rows."""
        a = self.cohort_answers(self.cfg.score_item, NAMED)
        return a.select(*V5, "document_name", "created_ts", F.rtrim("answer").alias("score")).distinct()

    def checklist(self, name: str) -> DataFrame:
        """0/1 cell per label and the total, per visit with any answer."""
        ch: Checklist = self.cfg.checklist(name)
        cells = [(lab.lower().rstrip(" "), col) for lab, col in ch.cells]
        counted = [c for _, c in ch.cells[: len(ch.labels)]]
        p = pivot_any(self.cohort_answers(ch.item_id, ch.rule), V5, fold("answer"), cells)
        return p.select(*V5, row_total(counted).cast("int").alias(ch.total_column), *[c for _, c in ch.cells])

    def _decoded(self, what: str) -> Column:
        return decode_yes_no("answer", f"{what} answer", self.cfg.lenient_text)

    @cached_property
    def attestation(self) -> DataFrame:
        """Highest decoded answer to 'screened in the last 45 days?' per visit."""
        return self.cohort_answers(self.cfg.attestation_item, NAMED).groupBy(*V5).agg(
            F.max(self._decoded("attestation")).cast("int").alias("attested"))

    @cached_property
    def declined(self) -> DataFrame:
        """Distinct decoded answers to 'declined screening' per visit."""
        return self.cohort_answers(self.cfg.declined_item, NAMED).select(
            *V5, self._decoded("declined").alias("declined")).distinct()

    @cached_property
    def comments(self) -> DataFrame:
        """Distinct (visit fields, document name, creation time, comment) rows."""
        return self.cohort_answers(self.cfg.comment_item, CHART).select(
            *V5, "document_name", "created_ts", F.col("answer").alias("comment")).distinct()

    @cached_property
    def visit_results(self) -> DataFrame:
        """Per visit number, the distinct values of each result, as lists.

        Answers are grouped once for all questions: first by visit fields, which
        the highest attestation and the ticked labels belong to, then by visit
        number, which holds one such group as a rule.  Columns: ``VisitNumber``,
        ``scores``, ``attested``, ``declined``, ``comments`` and, for each checklist,
        the lists of labels ticked together.  A question without answers has an
        empty list.
        """
        cfg = self.cfg
        item = F.col("item_id")
        yes_no = F.when(item == cfg.attestation_item, self._decoded("attestation")) \
            .when(item == cfg.declined_item, self._decoded("declined"))
        folded = item.isin([ch.item_id for ch in self.checklists])
        text = F.when(item == cfg.score_item, F.rtrim("answer")).when(folded, fold("answer")) \
            .when(item == cfg.comment_item, F.col("answer"))
        # A visit's answers travel as one row, so its fields are shuffled once and not with every answer.
        found = self.answers.groupBy("visit_id").agg(F.collect_set(F.struct("item_id", "answer")).alias("found"))
        rows = self.cohort.filter(F.col("visit_number").isNotNull()).select("visit_id", *V5).join(found, "visit_id")
        # Both groupings run inside the partitions of this one shuffle.
        groups = rows.select(*V5, "found").repartition("visit_number").select(*V5, F.inline("found")) \
            .select(*V5, F.struct("item_id", text.alias("text"), yes_no.alias("number")).alias("answer")) \
            .groupBy(*V5).agg(F.collect_set("answer").alias("all"))

        def of(question: int, field: str) -> Column:
            return F.transform(F.filter("all", lambda x: x["item_id"] == question), lambda x: x[field])

        lists = {"scores": of(cfg.score_item, "text"), "declined": of(cfg.declined_item, "number"),
                 "comments": of(cfg.comment_item, "text")}
        attested = of(cfg.attestation_item, "number")
        lists["attested"] = F.when(F.size(attested) > 0, F.array(F.array_max(attested))).otherwise(F.array().cast("array<int>"))
        for ch in self.checklists:
            labels = F.array(*[F.lit(lab.lower().rstrip(" ")) for lab in ch.all_labels])
            ticked = of(ch.item_id, "text")
            lists[ch.name] = F.when(F.size(ticked) > 0, F.array(F.array_sort(F.array_intersect(ticked, labels)))) \
                .otherwise(F.array().cast("array<array<string>>"))
        return groups.select(F.col("visit_number").alias("VisitNumber"), *[c.alias(n) for n, c in lists.items()]) \
            .groupBy("VisitNumber").agg(*[F.array_distinct(F.flatten(F.collect_list(n))).alias(n) for n in lists])

    # -- per-patient results -------------------------------------------------
    @cached_property
    def screens_per_patient(self) -> DataFrame:
        """Per mrn, the number of score rows with a non-NULL score."""
        return self.distress_scores.groupBy("mrn").agg(F.count("score").alias("n"))

    @cached_property
    def first_screen(self) -> DataFrame:
        """Clinic, specialty and score of each cohort patient's first screen.

        First is the lowest visit number as text (NULL first), then creation
        time, score, clinic and specialty (NULLs last); all three values come
        from that one row.  Found by aggregation, so a patient with very many
        visits is combined on the mappers.
        """
        firsts = first_per_group(
            self.distress_scores.filter(F.col("mrn").isNotNull()), ["mrn"],
            [("visit_number", True), ("created_ts", False), ("score", False),
             ("clinic", False), ("specialty", False)],
            ["clinic", "specialty", "score"])
        firsts = firsts.select("mrn", F.col("clinic").alias("first_clinic"),
                               F.col("specialty").alias("first_specialty"),
                               F.col("score").alias("first_score"))
        mrns = self.cohort.select("mrn").distinct()
        # Distinct mrns hold at most one NULL, so the join has no NULL-key pile-up.
        return mrns.join(firsts, "mrn", "left")

    @cached_property
    def history_scores(self) -> DataFrame:
        """Score values of history visits: client, the visit's admit time, answer."""
        if self.shared:
            a = self.item_answers(self.cfg.score_item, NAMED)
        else:
            dl = self._doc_links(self._visit_keys(self.history), (self.cfg.score_item,),
                                 carry=("admit_ts",)).filter(F.col(NAMED))
            a = list_answers(dl, self.src.list_values)
        return a.select("client_id", "admit_ts", "answer")

    @cached_property
    def lookback_screen_count(self) -> DataFrame:
        """Per mrn: score values in the lookback windows of all its cohort visits.

        Counts (cohort row, history visit, value) combinations without
        deduplication.  Score values are totalled per (client, day), added
        up over the window of each date with cohort visits, then multiplied
        by the number of cohort rows on each (mrn, client, date); no visit
        pairs are materialised.
        """
        cfg = self.cfg
        events = self.history_scores.select(
            "client_id", "admit_ts", F.lit(1).cast("long").alias("n_all"),
            F.col("answer").isNotNull().cast("long").alias("n_nn"))
        dates = self.cohort.select("client_id", F.col("admit_date").alias("anchor_date"))
        sums = day_window_sums(events, dates, "client_id", "admit_ts", ["n_all", "n_nn"],
                               cfg.lookback_days, cfg.lookahead_days) \
            .withColumnRenamed("anchor_date", "admit_date")
        anchors = self.cohort.groupBy("client_id", "admit_date", "mrn").agg(F.count(F.lit(1)).alias("_rows"))
        j = anchors.join(sums, ["client_id", "admit_date"])
        out = j.groupBy("mrn").agg(F.sum(F.col("_rows") * F.col("n_all")).alias("_all"),
                                   F.sum(F.col("_rows") * F.col("n_nn")).alias("n"))
        return out.filter(F.col("_all") > 0).select("mrn", F.col("n").cast("long").alias("n"))

    # -- assembly and report ---------------------------------------------------
    @cached_property
    def per_patient(self) -> DataFrame:
        """First screen, lookback count and positive screen count per cohort mrn.

        The first screen and the screen count come from one aggregation of
        the scores per mrn.
        """
        firsts = first_per_group(
            self.distress_scores.filter(F.col("mrn").isNotNull()), ["mrn"],
            [("visit_number", True), ("created_ts", False), ("score", False),
             ("clinic", False), ("specialty", False)],
            ["clinic", "specialty", "score"], extra={"_n": F.count("score")})
        firsts = firsts.select(
            "mrn", F.col("clinic").alias("first_clinic"), F.col("specialty").alias("first_specialty"),
            F.col("score").alias("first_score"),
            F.when(F.col("_n") > 0, F.col("_n")).alias("StresslvlCountReport"))
        lb = self.lookback_screen_count.select("mrn", F.col("n").alias("StressLvlCNT"))
        mrns = self.cohort.select("mrn").filter(F.col("mrn").isNotNull()).distinct()
        out = mrns.join(firsts, "mrn", "left").join(lb, "mrn", "left")
        return self._keep(out.select("mrn", "first_clinic", "first_specialty", "first_score",
                                     "StressLvlCNT", "StresslvlCountReport"))

    @cached_property
    def visit_assembly(self) -> DataFrame:
        """Distinct combinations of each visit's results, keyed by visit number.

        Every per-visit result attaches by visit number and every per-patient
        one by mrn (the first screen only at its own clinic).  One join brings
        the lists of a visit's distinct values; spreading each list over rows
        yields the distinct combinations directly.
        """
        c = self.cohort
        w = c.select(
            F.col("patient").alias("Patient"), F.col("mrn").alias("MedRecNum"),
            F.col("visit_number").alias("VisitNumber"), F.col("clinic").alias("CurrentLocation"),
            F.col("service").alias("Service"), F.col("specialty").alias("Specailty"),
            F.col("admit_ts").alias("DateofService"), F.col("type_code").alias("TypeCode"),
            F.col("care_level_code").alias("CareLevelCode"))
        pp = self.per_patient.withColumnRenamed("mrn", "MedRecNum")
        w = left_join_chain(w, "MedRecNum", [pp])
        at_clinic = F.col("first_clinic") == F.col("CurrentLocation")
        w = w.select(
            *[F.col(x) for x in ("Patient", "MedRecNum", "VisitNumber", "CurrentLocation", "Service",
                                 "Specailty", "DateofService", "TypeCode", "CareLevelCode",
                                 "StressLvlCNT", "StresslvlCountReport")],
            F.when(at_clinic, F.col("first_clinic")).alias("FirstEncounterClinic"),
            F.when(at_clinic, F.col("first_specialty")).alias("FirstEncounterSpecialty"),
            F.when(at_clinic, F.col("first_score")).alias("FirstScreen"))

        # Rows without a visit number have no results to join; hashed by it, they would all go to one task.
        numbered, unnumbered = split_null_keys(w, ["VisitNumber"])
        s = numbered.repartition("VisitNumber").distinct().join(self.visit_results, "VisitNumber", "left") \
            .unionByName(with_null_columns(unnumbered.distinct(), self.visit_results))
        named = {"scores": "StressLvl", "attested": "ScreenedInLast45Days", "declined": "StressRefused",
                 "comments": "Distress_Screening_Comment"}
        for name in [*named, *[ch.name for ch in self.checklists]]:
            s = s.withColumn(name, F.explode_outer(name))
        cells = {}
        for ch in self.checklists:
            for lab, col in ch.cells:
                cells[col] = F.array_contains(ch.name, lab.lower().rstrip(" ")).cast("int")
        s = s.withColumnsRenamed(named).withColumns(cells)
        s = s.withColumns({ch.total_column: row_total([c for _, c in ch.cells[:len(ch.labels)]]).cast("int")
                           for ch in self.checklists})

        screened = (F.coalesce(F.col("StressLvlCNT") > 0, F.lit(False))
                    | F.coalesce(F.col("ScreenedInLast45Days") == 1, F.lit(False))
                    | F.coalesce(F.col("StressRefused") == 1, F.lit(False))
                    | F.col("StressLvl").isNotNull())
        comment_cols = []
        if self.has_comments:
            commented = F.col("Distress_Screening_Comment").isNotNull()
            totals = [ch.total_column for ch in self.checklists]
            spiritual = [col for ch in self.checklists for _, col in ch.extra]
            no_problem = commented
            for t in totals + spiritual:
                no_problem = no_problem & zero_or_null(t)
            comment_cols = ["Distress_Screening_Comment",
                            F.when(commented, 1).otherwise(0).alias("DistressScreeningCommented"),
                            F.when(no_problem, 1).otherwise(0).alias("DistressCommentW_OProblem")]
        check_cols = [x for ch in self.checklists for x in ch.columns]
        return s.select(
            "Patient", "MedRecNum", "VisitNumber", "CurrentLocation", "Service", "Specailty",
            "DateofService", "TypeCode", "CareLevelCode", "StressLvl", "StressLvlCNT",
            F.when(screened, 1).otherwise(0).alias("ScreenedInLast45DaysCalc"),
            "StresslvlCountReport", *check_cols, *comment_cols, "ScreenedInLast45Days", "StressRefused",
            "FirstEncounterClinic", "FirstEncounterSpecialty", "FirstScreen")

    def location_label(self, clinic: Column, specialty: Column) -> Column:
        """The clinic, with the specialty appended at the multidisciplinary clinic."""
        multi = text_match_folded(clinic, self.cfg.multidisciplinary_clinic)
        return F.when(multi, concat_strict(clinic, specialty)).otherwise(clinic)

    @cached_property
    def report(self) -> DataFrame:
        """The 71-column screening audit report (see :data:`REPORT_COLUMNS`)."""
        return self.report_rows()

    def report_rows(self, with_visit_id: bool = False) -> DataFrame:
        """The report; with ``with_visit_id`` each row also names its cohort visit."""
        cfg = self.cfg
        extra = ["visit_id"] if with_visit_id else []
        v = self.cohort.select(*extra,
            F.col("patient").alias("Patient"), F.col("mrn").alias("MedRecNum"),
            F.col("visit_number").alias("VisitNumber"), F.col("admit_ts").alias("DateofService"),
            F.col("provider_name").alias("ProviderDisplayName"),
            F.col("clinic").alias("_clinic"), F.col("specialty").alias("Specailty"),
            F.col("service").alias("Service"), F.col("service_subgroup").alias("ServiceSubGroup"),
            F.col("type_code").alias("TypeCode"), F.col("care_level_code").alias("CareLevelCode"))
        answered = [x for ch in self.checklists for x in ch.columns]
        if self.has_comments:
            answered += ["DistressScreeningCommented", "Distress_Screening_Comment", "DistressCommentW_OProblem"]
        keep = ["VisitNumber", "StressLvl", "FirstScreen", "StressRefused", "ScreenedInLast45Days",
                "StressLvlCNT", "ScreenedInLast45DaysCalc", "StresslvlCountReport", *answered,
                "FirstEncounterClinic", "FirstEncounterSpecialty"]
        s = self.visit_assembly.filter(F.col("VisitNumber").isNotNull()).select(*keep)
        r = left_join_chain(v, "VisitNumber", [s])

        current = self.location_label(F.col("_clinic"), F.col("Specailty"))
        first_loc = F.when(F.col("FirstEncounterClinic").isNull(), current).otherwise(
            self.location_label(F.col("FirstEncounterClinic"), F.col("FirstEncounterSpecialty")))
        calc = F.coalesce(F.col("ScreenedInLast45DaysCalc"), F.lit(0))
        missed = F.when((calc == 0) & F.col("StressLvl").isNull(), 1).otherwise(0)
        multiple = F.when((F.col("StresslvlCountReport") > 1) & F.col("FirstScreen").isNotNull(),
                          F.lit(1)).cast("int")
        first_value = text_to_int(F.col("FirstScreen"), "first screen score")
        bands = [band_flag(first_value, lo, hi).alias(name) for name, lo, hi in cfg.bands]
        completed = F.when(F.col("FirstScreen").isNotNull(), 1).otherwise(0)
        return r.select(
            *extra, "Patient", "MedRecNum", "VisitNumber", "DateofService", "ProviderDisplayName",
            current.alias("CurrentLocation"), first_loc.alias("FirstScreenLocation"),
            "Service", "ServiceSubGroup", "Specailty", "TypeCode", "CareLevelCode",
            "StressLvl", "FirstScreen", "StressRefused", "ScreenedInLast45Days", "StressLvlCNT",
            missed.cast("int").alias("ScreenMissed"), calc.cast("int").alias("ScreenedInLast45DaysCalc"),
            multiple.alias("MultipleScreens"), *answered, *bands, completed.cast("int").alias("StressScreenCompleted"))


def report_columns(cfg: AuditConfig = DEFAULT_CONFIG) -> list[str]:
    """The report's column names in order."""
    return [
        "Patient", "MedRecNum", "VisitNumber", "DateofService", "ProviderDisplayName",
        "CurrentLocation", "FirstScreenLocation", "Service", "ServiceSubGroup", "Specailty",
        "TypeCode", "CareLevelCode", "StressLvl", "FirstScreen", "StressRefused",
        "ScreenedInLast45Days", "StressLvlCNT", "ScreenMissed", "ScreenedInLast45DaysCalc",
        "MultipleScreens", *[x for ch in cfg.checklists for x in ch.columns],
        "DistressScreeningCommented", "Distress_Screening_Comment", "DistressCommentW_OProblem",
        *[b[0] for b in cfg.bands], "StressScreenCompleted",
    ]


REPORT_COLUMNS = report_columns()


def screening_audit_report(sources: Sources, start: dt.date | None, end: dt.date | None,
                           cfg: AuditConfig = DEFAULT_CONFIG) -> DataFrame:
    """The audit report for the period ``start`` to ``end`` (both dates included).

    With a missing date no visit lies in the period, so the report is empty.
    This is the one call a user needs: it returns a lazy DataFrame.
    """
    if start is None or end is None:
        return Audit(sources, cfg, shared=False).report.limit(0)
    return Audit(sources, cfg.with_period(start, end)).report


def attach_first_screen(audit: Audit) -> DataFrame:
    """Each cohort row (bag) with its patient's first screen and screen count.

    The first screen attaches only where its clinic equals the row's clinic
    (exact comparison); the screen count only where it is above 0.
    """
    rows = audit.cohort.select("visit_id", "mrn", "clinic", "specialty")
    per = audit.first_screen.filter(F.col("mrn").isNotNull()).join(
        audit.screens_per_patient.filter(F.col("n") > 0).select("mrn", F.col("n").alias("patient_n")),
        "mrn", "left")
    j = left_join_chain(rows, "mrn", [per])
    at = F.col("first_clinic") == F.col("clinic")
    return j.select("visit_id", "mrn", "clinic", "specialty",
                    F.when(at, F.col("first_clinic")).alias("first_clinic"),
                    F.when(at, F.col("first_specialty")).alias("first_specialty"),
                    F.when(at, F.col("first_score")).alias("first_score"),
                    "patient_n")
