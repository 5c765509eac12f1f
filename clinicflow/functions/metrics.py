"""Per-key metrics: one value per id, with a default for ids without facts.

A point lookup ("total paid by person 4") is the one-row case of a set-based
job: aggregate the facts once by key, then left-join from the key table and
fill the default.  This keeps the work one partial aggregation plus one
join instead of one query per id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.config import DATA_CUT
from clinicflow.plans.reports import running_contracts
from clinicflow.sources.tables import HospitalData


def with_default(keys: DataFrame, key: str, facts: DataFrame, value: str, default: Column,
                 fact_key: str | None = None) -> DataFrame:
    """Left-join per-key ``facts`` onto ``keys`` and fill ``default`` where missing."""
    if fact_key and fact_key != key:
        facts = facts.withColumnRenamed(fact_key, key)
    return (keys.select(key).join(facts.select(key, value), key, "left")
            .select(key, F.coalesce(F.col(value), default).alias(value)))


def exists_flag(keys: DataFrame, key: str, matches: DataFrame, fact_key: str, out: str) -> DataFrame:
    """``out`` is true for keys that appear in ``matches[fact_key]``."""
    hits = matches.select(F.col(fact_key).alias(key)).distinct().withColumn("_hit", F.lit(True))
    return (keys.select(key).join(hits, key, "left")
            .select(key, F.col("_hit").isNotNull().alias(out)))


def payments_by_person(h: HospitalData) -> DataFrame:
    """(id_persona, total, lineas) over the lines of each person's current appointments."""
    per_cita = h.detallecita().groupBy("id_cita").agg(
        F.sum("pago").alias("s"), F.count(F.lit(1)).alias("n"))
    return (
        per_cita.join(h.cita("id_persona").select("id_cita", "id_persona"), "id_cita")
        .groupBy("id_persona")
        .agg(F.sum("s").cast("decimal(20,2)").alias("total"), F.sum("n").alias("lineas"))
    )


def mean_payment(total: Column, lines: Column) -> Column:
    """total / lines rounded half away from zero to 6 decimals; 0 when no lines."""
    return F.when(lines > 0, F.round(total / lines, 6)).otherwise(F.lit(0)).cast("decimal(14,6)")


def total_paid_by_person(spark: SparkSession, base: str) -> DataFrame:
    """Total paid per person over all their appointment lines; 0.00 without payments."""
    h = HospitalData(spark, base)
    return with_default(h.persona(), "id_persona", payments_by_person(h), "total",
                        F.lit(0).cast("decimal(20,2)"))


def total_paid_by_patient(spark: SparkSession, base: str) -> DataFrame:
    """As :func:`total_paid_by_person`, labelled for the patient billing print-out."""
    return total_paid_by_person(spark, base).select(
        "id_persona", F.lit("Total pagado por paciente").alias("descripcion"),
        F.col("total").alias("total_pagado"))


def is_under_contract(spark: SparkSession, base: str, as_of=DATA_CUT) -> DataFrame:
    """Whether each doctor has a contract still running at ``as_of``."""
    h = HospitalData(spark, base)
    return exists_flag(h.personalmedico(), "id_personalmedico",
                       running_contracts(h.contratacion(), as_of), "id_personalmedico",
                       "contratado")


def unit_stock_total(spark: SparkSession, base: str) -> DataFrame:
    """Sum of drug stock per unit code (not the number of drugs); 0 without stock."""
    h = HospitalData(spark, base)
    stock = (h.existencia().where(F.col("id_medicamento").isNotNull())
             .groupBy("id_unidad").agg(F.sum("cantidad").cast("long").alias("total")))
    return with_default(h.codes("unidad", "id_unidad"), "id_unidad", stock, "total",
                        F.lit(0).cast("long"))


def completed_appointments(spark: SparkSession, base: str, status: str = "Completada") -> DataFrame:
    """Current appointments per doctor whose status equals ``status`` exactly."""
    h = HospitalData(spark, base)
    done = (h.cita("id_medico", "estado").where(F.col("estado") == F.lit(status))
            .groupBy("id_medico").agg(F.count(F.lit(1)).alias("total")))
    return with_default(h.personalmedico(), "id_personalmedico", done, "total",
                        F.lit(0).cast("long"), fact_key="id_medico")


def average_payment(spark: SparkSession, base: str) -> DataFrame:
    """Mean payment per appointment line for each person; 0 without lines."""
    h = HospitalData(spark, base)
    paid = payments_by_person(h).select(
        "id_persona", mean_payment(F.col("total"), F.col("lineas")).alias("promedio"))
    return with_default(h.persona(), "id_persona", paid, "promedio",
                        F.lit(0).cast("decimal(14,6)"))


def drug_stock_total(spark: SparkSession, base: str) -> DataFrame:
    """Stock of each drug summed over all units; 0 when not stocked."""
    h = HospitalData(spark, base)
    stock = (h.existencia().where(F.col("id_medicamento").isNotNull())
             .groupBy("id_medicamento").agg(F.sum("cantidad").cast("long").alias("total")))
    return with_default(h.medicamento("id_medicamento"), "id_medicamento", stock, "total",
                        F.lit(0).cast("long"))


def is_hospitalized(spark: SparkSession, base: str) -> DataFrame:
    """Whether each person has an open stay (no discharge date)."""
    h = HospitalData(spark, base)
    open_stays = h.raw("hospitalizacion").where(F.col("fechaalta").isNull())
    return exists_flag(h.persona(), "id_persona", open_stays, "id_paciente", "hospitalizado")


def prescriptions_by_appointment(h: HospitalData) -> DataFrame:
    """(id_cita, recetas) over the distinct prescriptions of each appointment's lines."""
    per_line = h.receta().groupBy("id_detallecita").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_line.join(h.detallecita().select("id_detallecita", "id_cita"), "id_detallecita")
        .groupBy("id_cita").agg(F.sum("n").cast("long").alias("recetas"))
    )


def prescriptions_per_appointment(spark: SparkSession, base: str) -> DataFrame:
    """Prescriptions per current appointment over all its lines; 0 when none."""
    h = HospitalData(spark, base)
    return with_default(h.cita(), "id_cita", prescriptions_by_appointment(h), "recetas",
                        F.lit(0).cast("long"))
