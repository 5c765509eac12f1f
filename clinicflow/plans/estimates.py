"""Approximate aggregates and sampling.

Sketches are merged map-side (theta sketches for distinct counts, quantile
summaries for percentiles), so a hot key costs no more than a cold one.
Where an exact answer is as cheap as a sketch - the per-drug counts live on a
fixed formulary - the exact count is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.tables import HospitalData


def approx_distinct_patients_by_doctor(spark: SparkSession, base: str, log_entries: int = 12) -> DataFrame:
    """Approximate distinct patients per doctor, in one pass.

    A theta sketch keeps the smallest hashes, so a doctor with fewer than
    2 ** ``log_entries`` patients is counted exactly and takes no more room than
    these; beyond that the relative error is about 2 ** (-``log_entries`` / 2).
    """
    rows = HospitalData(spark, base).raw("cita").where(F.col("id_medico").isNotNull())
    return (rows.groupBy("id_medico").agg(F.theta_sketch_agg("id_persona", log_entries).alias("s"))
            .select("id_medico", F.theta_sketch_estimate("s").cast("long").alias("pacientes_aprox")))


def approx_payment_quantiles_by_method(spark: SparkSession, base: str, accuracy: int = 1000) -> DataFrame:
    """Approximate quartiles and 95th percentile of line payments per method code.

    Rank error is about 1/``accuracy`` of the method's line count.
    """
    h = HospitalData(spark, base)
    q = F.percentile_approx("pago", [0.25, 0.5, 0.75, 0.95], accuracy)
    return (h.detallecita().groupBy("id_metodopago").agg(q.alias("q"))
            .select("id_metodopago",
                    *[F.col("q")[i].cast("decimal(10,2)").alias(n)
                      for i, n in enumerate(("p25", "p50", "p75", "p95"))]))


def approx_top_drugs(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Drugs on at least ``share`` of all prescription rows (repeats included), with counts.

    Counts are exact: the per-drug table is bounded by the formulary, so the
    partial aggregate is as small as a sketch would be.
    """
    h = HospitalData(spark, base)
    rows = h.raw("receta")
    total = rows.count()  # Parquet footers only
    counts = rows.groupBy("id_medicamento").agg(F.count(F.lit(1)).alias("veces_aprox"))
    return counts.where(F.col("veces_aprox") >= F.lit(share * total)).select("id_medicamento", "veces_aprox")


def uniform_from_key(key: str, seed: int):
    """A reproducible draw in [0, 1) from a row key (independent of partitioning)."""
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1 << 53)).cast("double") / float(1 << 53)


def stratified_appointment_sample(spark: SparkSession, base: str, fraction: float = 0.01,
                                  seed: int = 42) -> DataFrame:
    """About ``fraction`` of the current appointments of every stored status.

    Each appointment is kept with probability ``fraction`` by a hash of its id
    (the same rows on every run and retry); the appointment with the smallest
    draw of each status is always kept, so no status present goes unsampled.
    """
    h = HospitalData(spark, base)
    cita = h.cita().withColumn("_u", uniform_from_key("id_cita", seed))
    firsts = (cita.groupBy("estado").agg(F.min(F.struct("_u", "id_cita")).alias("_m"))
              .select(F.col("_m.id_cita").alias("id_cita"), F.lit(True).alias("_first")))
    return (cita.join(firsts, "id_cita", "left")
            .where((F.col("_u") < fraction) | F.col("_first").isNotNull())
            .select("id_cita", "id_persona", "id_medico", "estado", "fechahora", "registrado"))
