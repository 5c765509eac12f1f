"""Booking rooms over time: discharges free them, and each run goes on from the stored stays."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.checks import with_reference_flag
from clinicflow.plans.changes import ADMITTED, CONSTRAINT_VIOLATION, ROOM_UNAVAILABLE
from clinicflow.session import reliable_checkpoints
from clinicflow.sources.store import write_changes
from clinicflow.sources.tables import HospitalData

_NEVER = "date'9999-12-31'"


def free_days(requests: DataFrame, held: DataFrame) -> DataFrame:
    """(id_habitacion, fechaingreso, corte): days with requests on which the room is free in the morning.

    ``requests`` has ``valida``; ``held`` says from which day each room is free.
    ``corte`` is the first valid request of the day that keeps the room overnight;
    later ones find it taken (null: all can have it).

    Whatever the number of requests, a room has one row a day here, so its days
    fit into one list, and one pass over the list follows stay after stay.
    """
    until = F.coalesce("fechaalta", F.expr(_NEVER))
    stays = F.when(F.col("valida") & (until > F.col("fechaingreso")),
                   F.struct("registrado", "id_hospitalizacion", until.alias("hasta")))
    days = requests.groupBy("id_habitacion", "fechaingreso").agg(F.min(stays).alias("corte"))
    day = "struct<fechaingreso:date,corte:struct<registrado:timestamp_ntz,id_hospitalizacion:bigint,hasta:date>>"
    rooms = (days.groupBy("id_habitacion").agg(F.sort_array(F.collect_list(F.struct("fechaingreso", "corte"))).alias("dias"))
             .join(held, "id_habitacion", "left"))
    start = F.struct(F.coalesce("libre", F.lit("0001-01-01").cast("date")).alias("libre"), F.array().cast(f"array<{day}>").alias("dias"))
    walked = F.aggregate("dias", start, lambda now, d: F.when(d["fechaingreso"] >= now["libre"], F.struct(
        F.coalesce(d["corte"]["hasta"], now["libre"]).alias("libre"), F.array_append(now["dias"], d).alias("dias"))).otherwise(now))
    return rooms.select("id_habitacion", F.inline(walked["dias"]))


def book_rooms(spark: SparkSession, store: str, requests: DataFrame) -> DataFrame:
    """Answer one batch of requests and write the admitted stays and the room flags to ``store``.

    Requests have the columns of a stay and take effect by admission date, then
    by ``registrado`` and id.  A stored stay holds its room until its discharge
    date, or for good without one.  A room is flagged available if it is free on
    the last day of the batch.  Returns (id_hospitalizacion, id_habitacion, resultado).
    """
    reliable_checkpoints(spark)
    h = HospitalData(spark, store)
    held = (h.raw("hospitalizacion").groupBy("id_habitacion")
            .agg(F.max(F.coalesce("fechaalta", F.expr(_NEVER))).alias("libre")))
    rows = with_reference_flag(requests, "id_paciente", h.persona().select("id_persona"), "paciente")
    rows = with_reference_flag(rows, "id_medico", h.personalmedico().select("id_personalmedico"), "medico")
    in_order = F.coalesce(F.col("fechaalta") >= F.col("fechaingreso"), F.lit(True))
    rows = (rows.join(h.habitacion().select("id_habitacion", F.lit(True).alias("existe")), "id_habitacion", "left")
            .withColumn("valida", F.col("paciente") & F.col("medico") & F.col("id_paciente").isNotNull()
                        & F.col("id_medico").isNotNull() & in_order).checkpoint())
    free = free_days(rows.where("existe"), held).withColumn("abierta", F.lit(True))
    before_cut = F.coalesce(F.struct("registrado", "id_hospitalizacion")
                            <= F.struct("corte.registrado", "corte.id_hospitalizacion"), F.lit(True))
    outcome = (F.when(F.col("abierta").isNull() | (F.col("corte").isNotNull() & ~before_cut), ROOM_UNAVAILABLE)
               .when(F.col("valida"), ADMITTED).otherwise(CONSTRAINT_VIOLATION))
    answered = (rows.join(free, ["id_habitacion", "fechaingreso"], "left").withColumn("resultado", outcome)
                .select(*requests.columns, "resultado").checkpoint())
    admitted = answered.where(F.col("resultado") == ADMITTED).drop("resultado")
    last_day = requests.agg(F.max("fechaingreso")).first()[0]
    taken = (held.union(admitted.groupBy("id_habitacion").agg(F.max(F.coalesce("fechaalta", F.expr(_NEVER)))))
             .groupBy("id_habitacion").agg(F.max("libre").alias("libre")))
    rooms = (h.habitacion().join(taken, "id_habitacion", "left")
             .select("id_habitacion", "numero", F.coalesce(F.col("libre") <= F.lit(last_day), F.lit(True)).alias("disponible")))
    write_changes(spark, store, None, "book_rooms", append={"hospitalizacion": admitted}, replace={"habitacion": rooms})
    return answered.select("id_hospitalizacion", "id_habitacion", "resultado")


def replay_admissions(spark: SparkSession, base: str, out: str | None = None,
                      batch: str = "year(fechaingreso)") -> DataFrame:
    """Book rooms year by year from empty wards, each year from the stays and rooms that the last one stored.

    ``batch`` is the SQL expression that parts the stays into runs, in ascending
    order; any that follows admission dates gives the same outcomes.
    """
    h = HospitalData(spark, base)
    stays = h.hospitalizacion()
    store = write_changes(spark, h.base, out, "replay_admissions", replace={
        "hospitalizacion": stays.limit(0), "habitacion": h.raw("habitacion").withColumn("disponible", F.lit(True))})
    batches = sorted(r[0] for r in stays.select(F.expr(batch)).distinct().collect())  # a few periods of the calendar
    answers = [book_rooms(spark, store, stays.where(F.expr(batch) == F.lit(b))) for b in batches]
    return reduce(DataFrame.union, answers) if answers else stays.select(
        "id_hospitalizacion", "id_habitacion", F.lit(ADMITTED).alias("resultado"))
