"""What happened to patients, what is booked for them, and who looks after them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.operators.ids import row_number_in_group
from clinicflow.plans.analytics import status_key
from clinicflow.sources.tables import HospitalData

# A measurement in a result text: name, number with point or comma, unit.
MEASUREMENT = r"^([^:]*[^:\s][^:]*):\s*([0-9]+(?:[.,][0-9]+)?)\s*([^\s,]*)"


def patient_events(h: HospitalData) -> DataFrame:
    """(id_persona, momento, rango, evento, id_origen, detalle) of every event of a known person."""
    def events(rows: DataFrame, rank: int, name: str, source: str, detail: Column, at: Column = F.col("momento")) -> DataFrame:
        return rows.select("id_persona", at.cast("timestamp_ntz").alias("momento"), F.lit(rank).alias("rango"),
                           F.lit(name).alias("evento"), F.col(source).alias("id_origen"), detail.alias("detalle"))

    none = F.lit(None).cast("string")
    visits = h.cita("id_persona", "estado", "fechahora").withColumnRenamed("fechahora", "momento")
    lines = (h.detallecita().select("id_detallecita", "id_cita", "motivo")
             .join(visits.select("id_cita", "id_persona", "momento"), "id_cita"))
    drugs = (h.receta().select("id_receta", "id_detallecita", "id_medicamento")
             .join(lines.select("id_detallecita", "id_persona", "momento"), "id_detallecita")
             .join(h.medicamento("id_medicamento", "nombre"), "id_medicamento", "left"))
    stays = h.hospitalizacion().withColumnRenamed("id_paciente", "id_persona")
    exams = h.raw("resultadoexamen").dropDuplicates(["id_resultadoexamen"])
    everything = (events(visits, 1, "cita", "id_cita", F.col("estado"))
                  .union(events(lines, 2, "motivo", "id_detallecita", F.col("motivo")))
                  .union(events(drugs, 3, "receta", "id_receta", F.col("nombre")))
                  .union(events(stays, 4, "ingreso", "id_hospitalizacion", none, F.col("fechaingreso")))
                  .union(events(stays.where("fechaalta is not null"), 5, "alta", "id_hospitalizacion", none, F.col("fechaalta")))
                  .union(events(exams, 6, "examen", "id_resultadoexamen", F.col("resultado"), F.col("registrado"))))
    return everything.join(h.persona().select("id_persona"), "id_persona", "left_semi")


def patient_history(spark: SparkSession, base: str) -> DataFrame:
    """Each person's appointments, reasons, prescriptions, stays and exam results, numbered in time order.

    Numbers come from slices of the whole order, so a patient with very many
    events spans several tasks.
    """
    numbered = row_number_in_group(patient_events(HospitalData(spark, base)), "id_persona",
                                   ["momento", "rango", "id_origen"], "orden")
    return numbered.select("id_persona", "orden", "momento", "evento", "id_origen", "detalle")


def _booked_twice(visits: DataFrame, who: str) -> DataFrame:
    """Appointments that share ``who`` and their time with another."""
    twice = visits.groupBy(who, "fechahora").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(who, "fechahora")
    return visits.join(twice, [who, "fechahora"], "left_semi")


def by_month(ranges: DataFrame, start: str, end: str, last: Column) -> DataFrame:
    """One row for each month that a date range touches, so that dates can meet ranges on equal months.

    ``end`` may be null (still running), which counts up to ``last``.  Ranges that
    end before they start are left out.
    """
    end_at = F.least(F.coalesce(end, last), last)
    months = F.sequence(F.trunc(start, "MM"), end_at, F.expr("interval 1 month"))
    return (ranges.where(F.coalesce(F.col(end) >= F.col(start), F.lit(True)) & (F.col(start) <= last))
            .withColumn("mes", F.explode(months)))


def appointment_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Appointments that can't take place as booked, one row for each problem.

    Doctor or patient booked twice at the time, no contract of the doctor on that
    day, or the patient in hospital before and after it.  Dates meet contracts and stays
    month by month, so a doctor's or patient's rows are never all paired.
    """
    h = HospitalData(spark, base)
    visits = h.cita("id_persona", "id_medico", "estado", "fechahora").where(status_key() != "cancelada")
    dated = visits.withColumn("fecha", F.to_date("fechahora")).withColumn("mes", F.trunc("fecha", "MM").cast("date"))
    last = visits.agg(F.to_date(F.max("fechahora"))).scalar()
    contracts = by_month(h.contratacion(), "fechainicio", "fechafin", last).select(
        F.col("id_personalmedico").alias("id_medico"), "mes", "fechainicio", "fechafin")
    covered = ((dated["id_medico"] == contracts["id_medico"]) & (dated["mes"] == contracts["mes"])
               & (dated["fecha"] >= contracts["fechainicio"])
               & F.coalesce(dated["fecha"] <= contracts["fechafin"], F.lit(True)))
    stays = by_month(h.hospitalizacion(), "fechaingreso", "fechaalta", last).select(
        "id_paciente", "mes", "fechaingreso", "fechaalta")
    inside = ((dated["id_persona"] == stays["id_paciente"]) & (dated["mes"] == stays["mes"])
              & (dated["fecha"] > stays["fechaingreso"]) & F.coalesce(dated["fecha"] < stays["fechaalta"], F.lit(True)))
    problems = {"medico_doble": _booked_twice(visits, "id_medico"), "paciente_doble": _booked_twice(visits, "id_persona"),
                "sin_contrato": dated.join(contracts, covered, "left_anti"), "ingresado": dated.join(stays, inside, "left_semi")}
    first, *rest = [rows.select("id_cita", F.lit(name).alias("problema")) for name, rows in problems.items()]
    for rows in rest:
        first = first.union(rows)
    return first


def measurements(results: DataFrame) -> DataFrame:
    """(id_persona, medida, unidad, orden, valor): the values in exam result texts.

    A text holds parts separated by semicolons; a measurement reads
    ``name: number unit``.  Case and extra spaces don't matter.
    """
    parts = results.select("id_persona", "registrado", "id_resultadoexamen",
                           F.posexplode(F.split(F.lower("resultado"), ";")).alias("lugar", "parte"))
    parts = parts.where(F.rlike("parte", F.lit(MEASUREMENT)))
    name, number, unit = (F.regexp_extract("parte", MEASUREMENT, i) for i in (1, 2, 3))
    return parts.select("id_persona", F.trim(F.regexp_replace(name, r"\s+", " ")).alias("medida"), unit.alias("unidad"),
                        F.struct("registrado", "id_resultadoexamen", "lugar").alias("orden"),
                        F.replace(number, F.lit(","), F.lit(".")).cast("double").alias("valor"))


def exam_value_trends(spark: SparkSession, base: str) -> DataFrame:
    """Each person's latest value of every measurement, the one before it, and how many there are.

    Before the shuffle each task keeps the last two values of a measurement
    only, so however many texts a person has, few rows meet.
    """
    found = measurements(HospitalData(spark, base).raw("resultadoexamen").dropDuplicates(["id_resultadoexamen"]))
    key = ["id_persona", "medida", "unidad"]
    counts = found.groupBy(*key).agg(F.count(F.lit(1)).alias("valores"))
    place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("orden")))
    last = (found.withColumn("puesto", place).where("puesto <= 2").groupBy(*key)
            .agg(F.max(F.when(F.col("puesto") == 1, F.col("valor"))).alias("ultimo"),
                 F.max(F.when(F.col("puesto") == 2, F.col("valor"))).alias("anterior")))
    return counts.join(last, key).select(*key, "valores", "ultimo", "anterior")


def doctor_workload_by_shift(spark: SparkSession, base: str) -> DataFrame:
    """Appointments per doctor and date inside and outside the doctor's shift.

    An overnight shift has a part before midnight and one after it, each on its own date.
    """
    h = HospitalData(spark, base)
    slots = (h.cita("id_medico", "fechahora").groupBy("id_medico", "fechahora").agg(F.count(F.lit(1)).alias("n")))
    shifts = h.codes("turno", "id_turno", with_hours=True).select("id_turno", "horainicio", "horafin")
    doctors = h.personalmedico().select(F.col("id_personalmedico").alias("id_medico"), "id_turno").join(shifts, "id_turno", "left")
    at, start, end = F.date_format("fechahora", "HH:mm:ss"), F.col("horainicio"), F.col("horafin")
    part = (F.when((start < end) & (at >= start) & (at < end), "turno")
            .when((start >= end) & (at >= start), "antes_medianoche")
            .when((start >= end) & (at < end), "tras_medianoche").otherwise("fuera"))
    return (slots.join(doctors, "id_medico", "left").groupBy("id_medico", F.to_date("fechahora").alias("fecha"), part.alias("tramo"))
            .agg(F.sum("n").alias("citas")))
