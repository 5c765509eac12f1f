"""Management analytics: summaries, occupancy, cohorts, contracts and data quality.

Same conventions as :mod:`clinicflow.plans.reports`: facts are reduced by key
(partial aggregation first), lookups are broadcast after a size check, and no
window runs over a whole fact table in one partition.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.config import DATA_CUT, DATA_CUT_TS, SPAN_START, wall_clock
from clinicflow.functions.metrics import (
    mean_payment,
    payments_by_person,
    with_default,
)
from clinicflow.operators.graph import connected_groups
from clinicflow.operators.ids import global_running_sum, previous_in_group
from clinicflow.operators.quantiles import exact_rank_quantiles
from clinicflow.plans.reports import running_contracts
from clinicflow.sources.tables import HospitalData


def month(c: str | Column) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def status_key(c: str = "estado") -> Column:
    """Status compared without case or outer white space."""
    return F.lower(F.regexp_replace(F.col(c), r"^\s+|\s+$", ""))


def _lines_with_appointment(h: HospitalData, *cita_cols: str) -> DataFrame:
    return h.detallecita().join(h.cita(*cita_cols).select("id_cita", *cita_cols), "id_cita")


def monthly_revenue_by_method(spark: SparkSession, base: str) -> DataFrame:
    """Revenue per calendar month of the appointment and payment method name."""
    h = HospitalData(spark, base)
    per_code = (_lines_with_appointment(h, "fechahora")
                .groupBy(month("fechahora").alias("mes"), "id_metodopago")
                .agg(F.sum("pago").alias("s"), F.count(F.lit(1)).alias("n")))
    return (
        per_code.join(h.codes("metodopago", "id_metodopago", "metodopago"), "id_metodopago")
        .groupBy("mes", "metodopago")
        .agg(F.sum("s").cast("decimal(20,2)").alias("totalrecaudado"),
             F.sum("n").cast("long").alias("lineas"))
    )


def patient_billing_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per person: appointments, lines, total and mean paid, last visit, prescription cost.

    Each fact table is read once and reduced before the next join:
    prescriptions to a cost per line, lines (with their cost) to one row per
    appointment, and only then the appointments to one row per person.
    """
    h = HospitalData(spark, base)
    line_cost = (
        h.receta().join(h.medicamento("id_medicamento", "preciounitario"), "id_medicamento")
        .groupBy("id_detallecita")
        .agg(F.sum(F.col("cantidad") * F.col("preciounitario")).alias("costo"))
    )
    per_cita = (
        h.detallecita().select("id_detallecita", "id_cita", "pago")
        .join(line_cost, "id_detallecita", "left")
        .groupBy("id_cita")
        .agg(F.sum("pago").alias("pagado"), F.count(F.lit(1)).alias("n_lineas"), F.sum("costo").alias("costo"))
    )
    per_person = (
        h.cita("id_persona", "fechahora").select("id_cita", "id_persona", "fechahora")
        .join(per_cita, "id_cita", "left")
        .groupBy("id_persona")
        .agg(F.count(F.lit(1)).alias("citas"), F.sum("n_lineas").alias("lineas"),
             F.sum("pagado").alias("total"), F.max("fechahora").alias("ultima_cita"),
             F.sum("costo").alias("costo_recetas"))
    )
    total = F.coalesce("total", F.lit(0)).cast("decimal(20,2)")
    lines = F.coalesce("lineas", F.lit(0)).cast("long")
    return (
        h.persona().select("id_persona").join(per_person, "id_persona", "left")
        .select(
            "id_persona",
            F.coalesce("citas", F.lit(0)).cast("long").alias("citas"),
            lines.alias("lineas"),
            total.alias("total"),
            mean_payment(total, lines).alias("promedio"),
            "ultima_cita",
            F.coalesce("costo_recetas", F.lit(0)).cast("decimal(31,2)").alias("costo_recetas"),
        )
    )


def doctor_activity_summary(spark: SparkSession, base: str, as_of=DATA_CUT) -> DataFrame:
    """Per doctor: appointments by status, distinct patients, stays, and contract at ``as_of``."""
    h = HospitalData(spark, base)
    appts = (
        h.cita().groupBy(F.col("id_medico").alias("id_personalmedico"))
        .agg(F.count(F.lit(1)).alias("citas"),
             F.count(F.when(F.col("estado") == "Realizada", 1)).alias("realizadas"),
             F.count(F.when(F.col("estado") == "Cancelada", 1)).alias("canceladas"),
             F.countDistinct("id_persona").alias("pacientes"))
    )
    stays = h.hospitalizacion().groupBy(F.col("id_medico").alias("id_personalmedico")).agg(
        F.count(F.lit(1)).alias("estancias"))
    contracted = (running_contracts(h.contratacion(), as_of).select("id_personalmedico")
                  .distinct().withColumn("contratado", F.lit(True)))
    zero = F.lit(0).cast("long")
    return (
        h.personalmedico().select("id_personalmedico")
        .join(appts, "id_personalmedico", "left").join(stays, "id_personalmedico", "left")
        .join(contracted, "id_personalmedico", "left")
        .select("id_personalmedico",
                *[F.coalesce(c, zero).alias(c) for c in
                  ("citas", "realizadas", "canceladas", "pacientes", "estancias")],
                F.coalesce("contratado", F.lit(False)).alias("contratado"))
    )


def _open_stays_by_room(h: HospitalData) -> DataFrame:
    return (h.hospitalizacion().where(F.col("fechaalta").isNull())
            .groupBy("id_habitacion").agg(F.count(F.lit(1)).alias("abiertas")))


def room_flag_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Rooms whose stored availability flag disagrees with their open stays."""
    h = HospitalData(spark, base)
    rooms = (h.habitacion().select("id_habitacion", "disponible")
             .join(_open_stays_by_room(h), "id_habitacion", "left")
             .withColumn("abiertas", F.coalesce("abiertas", F.lit(0)).cast("long")))
    problems = F.array(
        F.when(F.col("disponible") & (F.col("abiertas") > 0), F.lit("libre_con_estancia")),
        F.when(~F.col("disponible") & (F.col("abiertas") == 0), F.lit("ocupada_sin_estancia")),
        F.when(F.col("abiertas") > 1, F.lit("varias_abiertas")),
    )
    return (rooms.select("id_habitacion", F.explode(problems).alias("problema"), "disponible", "abiertas")
            .where(F.col("problema").isNotNull()))


def drug_demand_vs_stock(spark: SparkSession, base: str) -> DataFrame:
    """Per drug: prescriptions, units prescribed, units in stock and the shortfall."""
    h = HospitalData(spark, base)
    demand = h.receta().groupBy("id_medicamento").agg(
        F.count(F.lit(1)).alias("recetas"), F.sum("cantidad").alias("unidades_recetadas"))
    stock = (h.existencia().where(F.col("id_medicamento").isNotNull())
             .groupBy("id_medicamento").agg(F.sum("cantidad").alias("stock")))
    zero = F.lit(0).cast("long")
    out = (h.medicamento("id_medicamento", "nombre")
           .join(demand, "id_medicamento", "left").join(stock, "id_medicamento", "left")
           .select("id_medicamento", "nombre",
                   F.coalesce("recetas", zero).cast("long").alias("recetas"),
                   F.coalesce("unidades_recetadas", zero).cast("long").alias("unidades_recetadas"),
                   F.coalesce("stock", zero).cast("long").alias("stock")))
    return out.withColumn("faltante", F.greatest(F.col("unidades_recetadas") - F.col("stock"), zero))


def unit_inventory_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per unit code: drug rows, distinct drugs, stock, distinct equipment items, pieces."""
    h = HospitalData(spark, base)
    drug = F.col("id_medicamento").isNotNull()
    equip = F.col("id_equipamiento").isNotNull()
    agg = h.existencia().groupBy("id_unidad").agg(
        F.count(F.when(drug, 1)).alias("filas_medicamento"),
        F.countDistinct("id_medicamento").alias("medicamentos"),
        F.sum(F.when(drug, F.col("cantidad"))).alias("stock"),
        F.countDistinct("id_equipamiento").alias("equipos"),
        F.sum(F.when(equip, F.col("cantidad"))).alias("piezas"),
    )
    cols = ("filas_medicamento", "medicamentos", "stock", "equipos", "piezas")
    return (h.codes("unidad", "id_unidad", "unidad").join(agg, "id_unidad", "left")
            .select("id_unidad", "unidad",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols]))


def appointment_status_by_month(spark: SparkSession, base: str) -> DataFrame:
    """Appointments per month and stored status, with the status's share of the month."""
    h = HospitalData(spark, base)
    counts = h.cita("fechahora", "estado").groupBy(month("fechahora").alias("mes"), "estado").agg(
        F.count(F.lit(1)).alias("citas"))
    # the aggregated table has one row per (month, status): a window per month is small
    month_total = F.sum("citas").over(Window.partitionBy("mes"))
    return counts.select("mes", "estado", "citas", (F.col("citas") / month_total).cast("double").alias("proporcion"))


def _valid_stays(h: HospitalData) -> DataFrame:
    s = h.hospitalizacion()
    return s.where(F.col("fechaalta").isNull() | (F.col("fechaalta") >= F.col("fechaingreso")))


def _calendar(spark: SparkSession, start: date, end: date) -> DataFrame:
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start), F.lit(end), F.expr("INTERVAL 1 DAY"))).alias("dia"))


def daily_census(spark: SparkSession, base: str, start: date = SPAN_START, end: date = DATA_CUT) -> DataFrame:
    """Patients in hospital on each day, with admissions and discharges of the day.

    Each stay contributes +1 on its admission day and -1 on its discharge day
    (days before ``start`` fold into ``start``); a running sum over the
    calendar, whose length is set by the range and not by the data, gives the
    census.
    """
    h = HospitalData(spark, base)
    s = _valid_stays(h)
    lo = F.lit(start)
    events = s.select(
        F.explode(F.array(
            F.struct(F.greatest("fechaingreso", lo).alias("dia"), F.lit(1).alias("delta"),
                     (F.col("fechaingreso") >= lo).cast("int").alias("ing"), F.lit(0).alias("alt")),
            F.when(F.col("fechaalta").isNotNull(), F.struct(
                F.greatest("fechaalta", lo).alias("dia"), F.lit(-1).alias("delta"), F.lit(0).alias("ing"),
                (F.col("fechaalta") >= lo).cast("int").alias("alt"))),
        )).alias("e")
    ).where(F.col("e").isNotNull() & (F.col("e.dia") <= F.lit(end))).select("e.*")
    per_day = events.groupBy("dia").agg(
        F.sum("delta").alias("delta"), F.sum("ing").alias("ingresados"), F.sum("alt").alias("altas"))
    running = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, 0)
    return (
        _calendar(spark, start, end).join(F.broadcast(per_day), "dia", "left")
        .select("dia",
                F.coalesce("ingresados", F.lit(0)).cast("long").alias("ingresados"),
                F.sum(F.coalesce("delta", F.lit(0))).over(running).cast("long").alias("internados"),
                F.coalesce("altas", F.lit(0)).cast("long").alias("altas"))
    )


def length_of_stay_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    """Average and longest discharged stay (days) per doctor specialty name."""
    h = HospitalData(spark, base)
    stays = (h.hospitalizacion()
             .where(F.col("fechaalta").isNotNull() & (F.col("fechaalta") >= F.col("fechaingreso")))
             .select("id_medico", F.datediff("fechaalta", "fechaingreso").alias("dias")))
    per_doctor = stays.groupBy("id_medico").agg(
        F.count(F.lit(1)).alias("n"), F.sum("dias").alias("s"), F.max("dias").alias("mx"))
    specialty = h.personalmedico().select(F.col("id_personalmedico").alias("id_medico"), "id_especialidad")
    return (
        per_doctor.join(specialty, "id_medico")
        .join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
        .groupBy("especialidad")
        .agg(F.sum("n").cast("long").alias("estancias"),
             (F.sum("s") / F.sum("n")).cast("double").alias("promedio_dias"),
             F.max("mx").cast("int").alias("max_dias"))
    )


def readmissions_within_30_days(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    """Stays beginning within ``days`` after the same patient's previous discharge.

    The previous stay in (admission, stay id) order comes from a range-sliced
    "previous row" operator, so even a patient with a very long history is
    split over several tasks.
    """
    h = HospitalData(spark, base)
    s = previous_in_group(
        h.hospitalizacion().select("id_hospitalizacion", "id_paciente", "fechaingreso", "fechaalta"),
        "id_paciente", ["fechaingreso", "id_hospitalizacion"], ["id_hospitalizacion", "fechaalta"])
    gap = F.datediff("fechaingreso", "prev_fechaalta")
    return (s.where(F.col("prev_fechaalta").isNotNull() & (gap >= 0) & (gap <= days))
            .select("id_hospitalizacion", "id_paciente", F.col("prev_id_hospitalizacion").alias("id_anterior"),
                    gap.cast("int").alias("dias_desde_alta")))


def salary_cost_by_specialty(spark: SparkSession, base: str, as_of=DATA_CUT) -> DataFrame:
    """Running contracts at ``as_of`` per specialty: contracts, doctors and salary total."""
    h = HospitalData(spark, base)
    specialty = h.personalmedico().select("id_personalmedico", "id_especialidad")
    return (
        running_contracts(h.contratacion(), as_of)
        .join(specialty, "id_personalmedico")
        .join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
        .groupBy("especialidad")
        .agg(F.count(F.lit(1)).alias("contratos"),
             F.countDistinct("id_personalmedico").alias("medicos"),
             F.sum("salario").cast("decimal(20,2)").alias("salario_total"))
    )


def doctor_distinct_patients(spark: SparkSession, base: str) -> DataFrame:
    """Distinct patients per doctor over current appointments in any status."""
    h = HospitalData(spark, base)
    pairs = h.cita("id_medico", "id_persona").select(F.col("id_medico").alias("id_personalmedico"), "id_persona").distinct()
    counts = pairs.groupBy("id_personalmedico").agg(F.count(F.lit(1)).alias("pacientes"))
    return with_default(h.personalmedico(), "id_personalmedico", counts, "pacientes",
                        F.lit(0).cast("long"))


def overlapping_contracts(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of contracts of one doctor whose inclusive date ranges share a day.

    Output-sensitive and without per-doctor windows: contracts sorted by
    (doctor, start) get a global running count of starts; a contract overlaps
    exactly the later-starting contracts of its doctor whose start is on or
    before its end, a contiguous run of ranks found by placing its end in the
    same running count.  Only overlapping pairs are produced.
    """
    h = HospitalData(spark, base)
    c = (h.contratacion()
         .where(F.col("fechafin").isNull() | (F.col("fechafin") >= F.col("fechainicio")))
         .select("id_contratacion", "id_personalmedico", "fechainicio", "fechafin"))
    doc = "id_personalmedico"
    starts = c.select(doc, F.col("fechainicio").alias("t"), F.lit(0).alias("kind"), "id_contratacion")
    ends = c.where(F.col("fechafin").isNotNull()).select(
        doc, F.col("fechafin").alias("t"), F.lit(1).alias("kind"), "id_contratacion")
    cum = global_running_sum(starts.unionByName(ends), [doc, "t", "kind", "id_contratacion"],
                             (F.col("kind") == 0).cast("long"), "cum")
    per_doc = cum.where(F.col("kind") == 0).groupBy(doc).agg(
        (F.min("cum") - 1).alias("base"), F.count(F.lit(1)).alias("n"))
    pos = cum.join(per_doc, doc).withColumn("r", F.col("cum") - F.col("base"))
    ranks = pos.where(F.col("kind") == 0).select(doc, "id_contratacion", "r", "n")
    reach = pos.where(F.col("kind") == 1).select(doc, "id_contratacion", F.col("r").alias("last_r"))
    a = (ranks.join(reach, [doc, "id_contratacion"], "left")
         .withColumn("last_r", F.coalesce("last_r", "n"))
         .join(c.select("id_contratacion", F.col("fechainicio").alias("ia"), F.col("fechafin").alias("fa")),
               "id_contratacion"))
    pairs = a.where(F.col("last_r") > F.col("r")).select(
        doc, F.col("id_contratacion").alias("ida"), "ia", "fa",
        F.explode(F.sequence(F.col("r") + 1, F.col("last_r"))).alias("r"))
    b = (ranks.select(doc, "r", F.col("id_contratacion").alias("idb"))
         .join(c.select(F.col("id_contratacion").alias("idb"), F.col("fechainicio").alias("ib"),
                        F.col("fechafin").alias("fb")), "idb"))
    j = pairs.join(b, [doc, "r"])
    end = F.least("fa", "fb")  # least skips nulls: null only when both are open
    shared = F.datediff(end, F.greatest("ia", "ib")) + 1
    return j.select(
        doc,
        F.least("ida", "idb").alias("id_contratacion_a"),
        F.greatest("ida", "idb").alias("id_contratacion_b"),
        F.when(F.col("fa").isNull() & F.col("fb").isNull(), F.lit(None))
        .otherwise(shared).cast("int").alias("dias_comunes"),
    )


def duplicate_ci_persons(spark: SparkSession, base: str) -> DataFrame:
    """Persons whose identity number (as stored) is held by another person too."""
    h = HospitalData(spark, base)
    p = h.persona().where(F.col("ci").isNotNull()).select("id_persona", "ci")
    shared = p.groupBy("ci").agg(F.count(F.lit(1)).alias("personas")).where(F.col("personas") > 1)
    return p.join(shared, "ci").select("id_persona", "ci", "personas")


def active_contacts_as_of(spark: SparkSession, base: str, as_of=DATA_CUT) -> DataFrame:
    """Contact links in force on ``as_of`` with the contact value and its type name."""
    h = HospitalData(spark, base)
    d = F.lit(as_of)
    links = h.personacontacto().where(
        F.col("id_persona").isNotNull() & F.col("id_contacto").isNotNull()
        & (F.col("fechainicio") <= d) & (F.col("fechafin").isNull() | (F.col("fechafin") >= d)))
    return (links.join(h.codes("tipocontacto", "id_tipocontacto", "tipocontacto"), "id_tipocontacto", "left")
            .select("id_personacontacto", "id_persona", "numero", "tipocontacto"))


def cancellation_rate_by_doctor(spark: SparkSession, base: str, as_of_ts=DATA_CUT_TS) -> DataFrame:
    """Share of each doctor's past appointments that were cancelled (status normalised)."""
    h = HospitalData(spark, base)
    past = h.cita().where(F.col("fechahora") < wall_clock(as_of_ts))
    return (past.groupBy("id_medico")
            .agg(F.count(F.lit(1)).alias("citas"),
                 F.count(F.when(status_key() == "cancelada", 1)).alias("canceladas"))
            .withColumn("tasa", (F.col("canceladas") / F.col("citas")).cast("double")))


def _lines_by_specialty(h: HospitalData) -> DataFrame:
    doctors = h.personalmedico().select(F.col("id_personalmedico").alias("id_medico"), "id_especialidad")
    return _lines_with_appointment(h, "id_medico").join(doctors, "id_medico")


def payment_method_mix_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    """Payments per specialty and method name, with the method's share of the specialty."""
    h = HospitalData(spark, base)
    per_code = (_lines_by_specialty(h).groupBy("id_especialidad", "id_metodopago")
                .agg(F.sum("pago").alias("s")))
    named = (per_code
             .join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
             .join(h.codes("metodopago", "id_metodopago", "metodopago"), "id_metodopago")
             .groupBy("especialidad", "metodopago").agg(F.sum("s").cast("decimal(20,2)").alias("total")))
    # one row per (specialty, method name): a window per specialty is small
    spec_total = F.sum("total").over(Window.partitionBy("especialidad"))
    return named.select("especialidad", "metodopago", "total",
                        F.when(spec_total != 0, (F.col("total") / spec_total).cast("double")).alias("proporcion"))


def late_recorded_appointments(spark: SparkSession, base: str, hours: int = 72) -> DataFrame:
    """Distinct appointment rows per slot month, and those recorded over ``hours`` after the slot."""
    h = HospitalData(spark, base)
    # wall-clock difference: no time zone enters, so no daylight-saving shift
    late = (F.col("registrado") - F.col("fechahora")) > F.expr(f"INTERVAL '{hours}' HOUR")
    return (h.cita_rows().groupBy(month("fechahora").alias("mes"))
            .agg(F.count(F.lit(1)).alias("filas"), F.count(F.when(late, 1)).alias("tardias")))


def room_bed_days(spark: SparkSession, base: str, start: date = SPAN_START, end: date = DATA_CUT) -> DataFrame:
    """Bed-days used per room within [start, end], and the share of the range's days."""
    h = HospitalData(spark, base)
    first = F.greatest("fechaingreso", F.lit(start))
    stop = F.least(F.coalesce("fechaalta", F.date_add(F.lit(end), 1)), F.date_add(F.lit(end), 1))
    days = F.greatest(F.datediff(stop, first), F.lit(0))
    used = (_valid_stays(h).select("id_habitacion", days.alias("d"))
            .groupBy("id_habitacion").agg(F.sum("d").alias("dias_cama")))
    span = (end - start).days + 1
    return (h.habitacion().select("id_habitacion").join(used, "id_habitacion", "left")
            .select("id_habitacion", F.coalesce("dias_cama", F.lit(0)).cast("long").alias("dias_cama"))
            .withColumn("ocupacion", (F.col("dias_cama") / F.lit(span)).cast("double")))


def top_reasons_by_specialty(spark: SparkSession, base: str, top: int = 3) -> DataFrame:
    """The ``top`` most frequent normalised reasons per specialty name.

    Counts are global per (specialty code, reason); the rank filter lets Spark
    keep only the leading rows per group before the exchange (group limit).
    """
    h = HospitalData(spark, base)
    reason = F.lower(F.regexp_replace(F.col("motivo"), r"^[ \t]+|[ \t]+$", ""))
    per_code = (_lines_by_specialty(h).groupBy("id_especialidad", reason.alias("motivo"))
                .agg(F.count(F.lit(1)).alias("lineas")))
    named = (per_code.join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
             .groupBy("especialidad", "motivo").agg(F.sum("lineas").cast("long").alias("lineas")))
    w = Window.partitionBy("especialidad").orderBy(F.desc("lineas"), "motivo")
    return (named.withColumn("rango", F.row_number().over(w)).where(F.col("rango") <= top)
            .select("especialidad", "motivo", "lineas", F.col("rango").cast("int")))


def patient_first_visit_cohorts(spark: SparkSession, base: str, days: int = 90) -> DataFrame:
    """Patients by month of first visit, and how many returned within ``days``."""
    h = HospitalData(spark, base)
    visits = (h.cita().where(status_key().isin("realizada", "completada"))
              .select("id_persona", "fechahora"))
    first = visits.groupBy("id_persona").agg(F.min("fechahora").alias("primera"))
    returned = (visits.join(first, "id_persona")
                .where((F.col("fechahora") > F.col("primera"))
                       & (F.col("fechahora") <= F.col("primera") + F.expr(f"INTERVAL {days} DAYS")))
                .select("id_persona").distinct().withColumn("_r", F.lit(1)))
    return (first.join(returned, "id_persona", "left")
            .groupBy(month("primera").alias("mes"))
            .agg(F.count(F.lit(1)).alias("pacientes"), F.count("_r").alias("retornan")))


def revenue_per_patient_percentiles(spark: SparkSession, base: str) -> DataFrame:
    """Exact deciles of the total paid per person, among persons who paid anything."""
    h = HospitalData(spark, base)
    totals = payments_by_person(h).where(F.col("lineas") > 0).select("total")
    return (exact_rank_quantiles(totals, "total", 10)
            .select(F.col("k").cast("int").alias("decil"), F.col("total").cast("decimal(20,2)").alias("valor")))


def doctor_shift_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Doctors per (shift, specialty) names; overnight when a shift ends before it starts."""
    h = HospitalData(spark, base)
    shifts = h.codes("turno", "id_turno", "turno", with_hours=True).select(
        "id_turno", "turno", (F.col("horafin") < F.col("horainicio")).alias("_night"))
    return (
        h.personalmedico()
        .join(shifts, "id_turno")
        .join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
        .groupBy("turno", "especialidad")
        .agg(F.count(F.lit(1)).alias("medicos"), F.coalesce(F.max("_night"), F.lit(False)).alias("nocturno"))
    )


def shared_contact_households(spark: SparkSession, base: str) -> DataFrame:
    """Households: persons connected through shared contacts, transitively."""
    h = HospitalData(spark, base)
    edges = (h.personacontacto().where(F.col("id_persona").isNotNull() & F.col("id_contacto").isNotNull())
             .select("id_persona", "id_contacto"))
    return (connected_groups(edges, "id_persona", "id_contacto")
            .select("id_persona", F.col("group").alias("hogar"), F.col("size").alias("miembros")))


def _norm_name(c: str) -> Column:
    return F.lower(F.regexp_replace(F.trim(F.regexp_replace(F.col(c), r"\s+", " ")), r"^ | $", ""))


def person_duplicate_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Clusters of person rows that probably name one human.

    Rows link on the digits of the identity number without leading zeros, or
    on the full normalised name (trimmed, lower case, inner white space
    collapsed); clusters are the connected groups of two or more rows.
    """
    h = HospitalData(spark, base)
    p = h.persona()
    ci = F.regexp_replace(F.regexp_replace(F.col("ci"), r"[^0-9]", ""), r"^0+", "")
    ci_key = F.when(ci != "", F.concat(F.lit("ci:"), ci))
    names = [_norm_name(c) for c in ("nombre", "apellidopaterno", "apellidomaterno")]
    name_key = F.when(names[0].isNotNull() & names[1].isNotNull() & names[2].isNotNull(),
                      F.concat_ws("\u0001", F.lit("nm:"), *names))
    edges = (p.select("id_persona", F.explode(F.array(ci_key, name_key)).alias("k"))
             .where(F.col("k").isNotNull()))
    # keys held by a single row link nothing
    shared = edges.groupBy("k").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select("k")
    groups = connected_groups(edges.join(shared, "k", "left_semi"), "id_persona", "k")
    return (groups.where(F.col("size") > 1)
            .select("id_persona", F.col("group").alias("grupo"), F.col("size").alias("tamano")))


def bed_occupancy_by_month(spark: SparkSession, base: str, start: date = SPAN_START,
                           end: date = DATA_CUT) -> DataFrame:
    """Bed-days used per calendar month in [start, end] and the share of the rooms' capacity.

    A stay occupies days d with fechaingreso <= d < fechaalta (to the range end
    while open); it is split over the months it spans - at most the number of
    months in the range - rather than over its days.  Capacity is the number
    of rooms times the days of the month inside the range.
    """
    h = HospitalData(spark, base)
    lo, hi = F.lit(start), F.date_add(F.lit(end), 1)
    stays = _valid_stays(h).select(
        F.greatest("fechaingreso", lo).alias("a"),
        F.least(F.coalesce("fechaalta", hi), hi).alias("b")).where(F.col("b") > F.col("a"))
    months = stays.select("a", "b", F.explode(F.sequence(
        F.trunc("a", "month"), F.trunc(F.date_sub("b", 1), "month"), F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    used = months.select("mes", F.datediff(
        F.least("b", F.add_months("mes", 1)), F.greatest("a", "mes")).alias("d"))
    per_month = used.groupBy("mes").agg(F.sum("d").cast("long").alias("dias_cama"))
    rooms = h.row_count("habitacion")
    calendar = spark.range(1).select(F.explode(F.sequence(
        F.trunc(lo, "month"), F.trunc(F.lit(end), "month"), F.expr("INTERVAL 1 MONTH"))).alias("mes"))
    days = F.datediff(F.least(F.add_months("mes", 1), hi), F.greatest("mes", lo))
    return (calendar.join(F.broadcast(per_month), "mes", "left")
            .select("mes", F.coalesce("dias_cama", F.lit(0)).cast("long").alias("dias_cama"),
                    (F.coalesce("dias_cama", F.lit(0)) / (days * F.lit(rooms))).cast("double").alias("ocupacion")))


def prescription_cost_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    """Drug cost of prescriptions per month of the appointment and prescribing specialty name.

    Prescriptions are priced and summed per line first, lines per
    appointment, and only then joined to the appointment's month and doctor.
    """
    h = HospitalData(spark, base)
    per_line = (h.receta().join(h.medicamento("id_medicamento", "preciounitario"), "id_medicamento")
                .groupBy("id_detallecita")
                .agg(F.sum(F.col("cantidad") * F.col("preciounitario")).alias("c"), F.count(F.lit(1)).alias("n")))
    per_cita = (per_line.join(h.detallecita().select("id_detallecita", "id_cita"), "id_detallecita")
                .groupBy("id_cita").agg(F.sum("c").alias("c"), F.sum("n").alias("n")))
    doctors = h.personalmedico().select(F.col("id_personalmedico").alias("id_medico"), "id_especialidad")
    per_code = (per_cita.join(h.cita("id_medico", "fechahora").select("id_cita", "id_medico", "fechahora"), "id_cita")
                .join(doctors, "id_medico")
                .groupBy(month("fechahora").alias("mes"), "id_especialidad")
                .agg(F.sum("c").alias("c"), F.sum("n").alias("n")))
    return (per_code.join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
            .groupBy("mes", "especialidad")
            .agg(F.sum("c").cast("decimal(31,2)").alias("costo"), F.sum("n").cast("long").alias("recetas")))
