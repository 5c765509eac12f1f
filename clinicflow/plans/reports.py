"""Operational reports over the hospital tables.

Every report takes ``(spark, base, ...)`` where ``base`` is the folder holding
the tables, and returns a lazy DataFrame.  Facts are reduced by key before
names are joined on, and lookups go to every task as broadcasts, so the only
shuffles are the keyed aggregations on the fact tables.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import DATA_CUT, DATA_CUT_TS, wall_clock
from clinicflow.sources.tables import HospitalData


def _latest_per_patient(cita: DataFrame) -> DataFrame:
    """Appointments at each patient's greatest ``fechahora`` (ties all kept).

    The per-patient maximum is a partial aggregate; joining it back on
    (patient, instant) spreads even a very busy patient over many keys.
    """
    last = cita.groupBy("id_persona").agg(F.max("fechahora").alias("fechahora"))
    return cita.join(last, ["id_persona", "fechahora"], "left_semi")


def latest_appointment(spark: SparkSession, base: str) -> DataFrame:
    """Each patient's latest appointment(s), any status, newest first."""
    h = HospitalData(spark, base)
    latest = _latest_per_patient(h.cita())
    patients = h.persona().select(
        "id_persona", F.col("nombre").alias("paciente"), "apellidopaterno")
    return (
        latest.join(patients, "id_persona")
        .join(h.doctors("medico"), F.col("id_medico") == F.col("id_personalmedico"))
        .select("id_cita", "paciente", "apellidopaterno",
                F.col("fechahora").alias("fechacita"), "medico", "estado")
        .orderBy(F.desc("fechacita"), "id_cita")
    )


def recent_patients_top10(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` patients seen most recently, with the doctor(s) of that last instant.

    ``totalcitas`` counts the patient's appointments at that instant with that
    doctor.  Ties on the instant break by patient id, then doctor id.
    """
    h = HospitalData(spark, base)
    groups = (
        _latest_per_patient(h.cita())
        .groupBy("id_persona", "id_medico")
        .agg(F.max("fechahora").alias("fechaultimacita"), F.count(F.lit(1)).alias("totalcitas"))
    )
    patients = h.persona().select(
        "id_persona", F.concat("nombre", F.lit(" "), "apellidopaterno").alias("paciente"))
    doctors = h.doctors("_n", "_a").select(
        F.col("id_personalmedico").alias("id_medico"),
        F.concat("_n", F.lit(" "), "_a").alias("medico"))
    return (
        groups.join(patients, "id_persona").join(doctors, "id_medico")
        .orderBy(F.desc("fechaultimacita"), "id_persona", "id_medico")
        .limit(n)
        .select("id_persona", "id_medico", "paciente", "fechaultimacita", "medico", "totalcitas")
    )


def specialty_by_name(spark: SparkSession, base: str, name: str = "Neurología") -> DataFrame:
    """Specialty codes whose name equals ``name`` exactly (several may)."""
    h = HospitalData(spark, base)
    return (h.codes("especialidad", "id_especialidad")
            .where(F.col("nombre") == F.lit(name))
            .orderBy("id_especialidad"))


def _stays_by(stays: DataFrame, key: str, out: str) -> DataFrame:
    return stays.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def stays_per_room(spark: SparkSession, base: str) -> DataFrame:
    """Stays ever recorded per room, rooms never used giving 0, largest first."""
    h = HospitalData(spark, base)
    counts = _stays_by(h.hospitalizacion(), "id_habitacion", "cantidadpacientes")
    return (
        h.habitacion().select("id_habitacion")
        .join(counts, "id_habitacion", "left")
        .select("id_habitacion", F.coalesce("cantidadpacientes", F.lit(0)).alias("cantidadpacientes"))
        .orderBy(F.desc("cantidadpacientes"), "id_habitacion")
    )


def hospitalized_patients(spark: SparkSession, base: str, min_stays: int = 1) -> DataFrame:
    """Patients with at least ``min_stays`` stays; grouped by id so namesakes stay apart."""
    h = HospitalData(spark, base)
    counts = (_stays_by(h.hospitalizacion(), "id_paciente", "veceshospitalizado")
              .where(F.col("veceshospitalizado") >= min_stays))
    persons = h.persona().select(F.col("id_persona").alias("id_paciente"), "nombre", "apellidopaterno")
    return counts.join(persons, "id_paciente").select(
        "id_paciente", "nombre", "apellidopaterno", "veceshospitalizado")


def running_contracts(contratacion: DataFrame, as_of) -> DataFrame:
    """Contracts with no end or an end on/after ``as_of``; the start is ignored."""
    return contratacion.where(F.col("fechafin").isNull() | (F.col("fechafin") >= F.lit(as_of)))


def active_doctors(spark: SparkSession, base: str, as_of=DATA_CUT) -> DataFrame:
    """One row per contract still running at ``as_of``, with doctor name and specialty."""
    h = HospitalData(spark, base)
    doctors = (
        h.personalmedico().select("id_personalmedico", "id_persona", "id_especialidad")
        .join(h.persona().select("id_persona", "nombre", "apellidopaterno"), "id_persona")
        .join(h.codes("especialidad", "id_especialidad", "especialidad"), "id_especialidad")
    )
    return (
        running_contracts(h.contratacion(), as_of)
        .join(doctors, "id_personalmedico")
        .select("id_contratacion", "nombre", "apellidopaterno", "especialidad", "salario")
    )


def revenue_by_payment_method(spark: SparkSession, base: str) -> DataFrame:
    """Payments per method name, any appointment status; namesake codes merge."""
    h = HospitalData(spark, base)
    per_code = h.detallecita().groupBy("id_metodopago").agg(F.sum("pago").alias("pago"))
    return (
        per_code.join(h.codes("metodopago", "id_metodopago", "metodopago"), "id_metodopago")
        .groupBy("metodopago").agg(F.sum("pago").cast("decimal(20,2)").alias("totalrecaudado"))
    )


def stock_by_unit(spark: SparkSession, base: str) -> DataFrame:
    """Drug stock per unit name; units without drug rows are absent."""
    h = HospitalData(spark, base)
    per_code = (h.existencia().where(F.col("id_medicamento").isNotNull())
                .groupBy("id_unidad").agg(F.sum("cantidad").alias("cantidad")))
    return (
        per_code.join(h.codes("unidad", "id_unidad", "unidad"), "id_unidad")
        .groupBy("unidad").agg(F.sum("cantidad").cast("long").alias("totalstock"))
    )


def top_prescribed_drugs(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The ``n`` most prescribed drug names with their most common dose text.

    Counts are taken per (drug id, dose) first, so the fact table is reduced
    before any join; the mode is the dose with the highest count, ties to the
    smallest text in code-point order.
    """
    h = HospitalData(spark, base)
    per_dose = h.receta().groupBy("id_medicamento", "dosis").agg(F.count(F.lit(1)).alias("c"))
    by_name = (
        per_dose.join(h.medicamento("id_medicamento", "nombre"), "id_medicamento")
        .groupBy("nombre", "dosis").agg(F.sum("c").alias("c"))
    )
    return (
        by_name.groupBy(F.col("nombre").alias("medicamento"))
        .agg(F.sum("c").cast("long").alias("vecesrecetado"),
             F.min_by("dosis", F.struct(-F.col("c"), F.col("dosis"))).alias("dosismascomun"))
        .orderBy(F.desc("vecesrecetado"), "medicamento")
        .limit(n)
    )


def appointment_payments(spark: SparkSession, base: str) -> DataFrame:
    """Every appointment line with patient name, doctor name, reason and payment."""
    h = HospitalData(spark, base)
    cita = h.cita("id_persona", "id_medico").select("id_cita", "id_persona", "id_medico")
    patients = h.persona().select("id_persona", F.col("nombre").alias("paciente"))
    return (
        h.detallecita().join(cita, "id_cita")
        .join(patients, "id_persona")
        .join(h.doctors("medico"), F.col("id_medico") == F.col("id_personalmedico"))
        .select("id_detallecita", "paciente", "medico", "motivo", "pago")
    )


def well_equipped_units(spark: SparkSession, base: str, more_than: int = 5) -> DataFrame:
    """Unit names holding more than ``more_than`` distinct equipment items."""
    h = HospitalData(spark, base)
    items = (h.existencia().where(F.col("id_equipamiento").isNotNull())
             .select("id_unidad", "id_equipamiento").distinct())
    return (
        items.join(h.codes("unidad", "id_unidad", "unidad"), "id_unidad")
        .groupBy("unidad").agg(F.countDistinct("id_equipamiento").alias("totalequipos"))
        .where(F.col("totalequipos") > more_than)
    )


def persons_without_contact(spark: SparkSession, base: str) -> DataFrame:
    """Persons with no contact link at all (expired links still count)."""
    h = HospitalData(spark, base)
    linked = h.personacontacto().select("id_persona").where(F.col("id_persona").isNotNull())
    return (h.persona().join(linked, "id_persona", "left_anti")
            .select("id_persona", "nombre", "apellidopaterno"))


def stays_per_doctor(spark: SparkSession, base: str) -> DataFrame:
    """Stays per doctor whose person resolves; doctors without stays give 0."""
    h = HospitalData(spark, base)
    counts = _stays_by(h.hospitalizacion(), "id_medico", "total").withColumnRenamed(
        "id_medico", "id_personalmedico")
    return (
        h.doctors("nombre").join(counts, "id_personalmedico", "left")
        .select("id_personalmedico", "nombre", F.coalesce("total", F.lit(0)).alias("total"))
    )


def occupied_rooms(spark: SparkSession, base: str) -> DataFrame:
    """Rooms whose stored availability flag says unavailable."""
    h = HospitalData(spark, base)
    return h.habitacion().where(~F.col("disponible")).select("id_habitacion", "numero")


def future_appointments(spark: SparkSession, base: str, as_of_ts: datetime = DATA_CUT_TS) -> DataFrame:
    """Appointments strictly after ``as_of_ts``, any status, earliest first."""
    h = HospitalData(spark, base)
    return (
        h.cita().where(F.col("fechahora") > wall_clock(as_of_ts))
        .join(h.persona().select("id_persona", "nombre"), "id_persona")
        .select("id_cita", "nombre", "fechahora")
        .orderBy("fechahora", "id_cita")
    )


def prescription_cost(spark: SparkSession, base: str) -> DataFrame:
    """Cost of each prescription: quantity times the drug's unit price, exactly."""
    h = HospitalData(spark, base)
    return (
        h.receta().join(h.medicamento("id_medicamento", "nombre", "preciounitario"), "id_medicamento")
        .select("id_receta", "nombre", "cantidad", "preciounitario",
                (F.col("cantidad") * F.col("preciounitario")).cast("decimal(21,2)").alias("total"))
    )
