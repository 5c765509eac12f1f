"""Running the wards and the stores: exams, no-shows, discharges, stock and drug combinations."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.config import DATA_CUT_TS, SPAN_START, wall_clock
from clinicflow.plans.analytics import status_key
from clinicflow.session import reliable_checkpoints
from clinicflow.sources.store import write_changes
from clinicflow.sources.tables import HospitalData


def exams_by_type(spark: SparkSession, base: str) -> DataFrame:
    """Exam results per exam type name (namesake types merge); unused types are absent."""
    h = HospitalData(spark, base)
    per_code = (h.raw("resultadoexamen").dropDuplicates(["id_resultadoexamen"])
                .groupBy("id_tipoexamen").agg(F.count(F.lit(1)).alias("n")))
    return (per_code.join(h.codes("tipoexamen", "id_tipoexamen", "tipoexamen"), "id_tipoexamen")
            .groupBy("tipoexamen").agg(F.sum("n").cast("long").alias("total")))


def appointment_no_show_by_weekday(spark: SparkSession, base: str, as_of_ts=DATA_CUT_TS) -> DataFrame:
    """Share of past appointments that were cancelled, by weekday (1 Monday) and hour of the slot."""
    past = HospitalData(spark, base).cita("fechahora", "estado").where(F.col("fechahora") < wall_clock(as_of_ts))
    return (past.groupBy((F.weekday("fechahora") + 1).cast("int").alias("dia_semana"), F.hour("fechahora").alias("hora"))
            .agg(F.count(F.lit(1)).alias("citas"), F.count_if(status_key() == "cancelada").alias("canceladas"))
            .withColumn("proporcion", F.col("canceladas") / F.col("citas")))


def stock_movements(spark: SparkSession, base: str) -> DataFrame:
    """Units in, units out and stock on hand per unit, drug and day with a movement.

    Movements are summed by day first, so the running balance of a unit and
    drug has one row a day however many movements there are.
    """
    h = HospitalData(spark, base)
    key = ["id_unidad", "id_medicamento"]
    opening = h.existencia().dropDuplicates().groupBy(*key).agg(F.sum("cantidad").alias("inicial"))
    into = F.col("id_receta").isNull()
    days = (h.raw("movimientoalmacen").dropDuplicates(["id_movimientoalmacen"]).groupBy(*key, "fecha")
            .agg(F.coalesce(F.sum(F.when(into, F.col("cantidad"))), F.lit(0)).alias("entradas"),
                 F.coalesce(F.sum(F.when(~into, F.col("cantidad"))), F.lit(0)).alias("salidas")))
    change = F.sum(F.col("entradas") - F.col("salidas")).over(Window.partitionBy(*key).orderBy("fecha"))
    return (days.withColumn("cambio", change).join(opening, key, "left")
            .select(*key, "fecha", "entradas", "salidas",
                    (F.coalesce("inicial", F.lit(0)) + F.col("cambio")).alias("saldo")))


def coprescribed_drugs(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of drugs prescribed in one appointment, and how much more often than chance (lift)."""
    h = HospitalData(spark, base)
    given = (h.receta().select("id_detallecita", "id_medicamento").where("id_medicamento is not null")
             .join(h.detallecita().select("id_detallecita", "id_cita"), "id_detallecita")
             .select("id_cita", "id_medicamento").distinct())
    # an appointment has a handful of drugs: their pairs are made from one short list
    lists = given.groupBy("id_cita").agg(F.sort_array(F.collect_set("id_medicamento")).alias("m"))
    pairs = (lists.select("m", F.posexplode("m").alias("i", "id_medicamento_a"))
             .select("id_medicamento_a", F.explode(F.slice("m", F.col("i") + 2, F.size("m"))).alias("id_medicamento_b"))
             .groupBy("id_medicamento_a", "id_medicamento_b").agg(F.count(F.lit(1)).alias("citas")))
    each = given.groupBy("id_medicamento").agg(F.count(F.lit(1)).alias("n"))
    total = lists.agg(F.count(F.lit(1)).alias("total"))
    for side in "ab":
        pairs = pairs.join(each.withColumnsRenamed({"id_medicamento": f"id_medicamento_{side}", "n": f"citas_{side}"}),
                           f"id_medicamento_{side}")
    n = F.lit(total.first()[0])
    return pairs.select("id_medicamento_a", "id_medicamento_b", "citas", "citas_a", "citas_b",
                        (F.col("citas") * n / (F.col("citas_a") * F.col("citas_b"))).alias("lift"))


def discharge_patient(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Close open stays by discharge order and free each room that is left without an open stay.

    Orders take effect one by one, by time and id.  A stay is closed by its
    first valid order; a room is free after the order that closes its last open
    stay.  Stays and rooms are replaced in one version of the store ``base``, or
    of a new one at ``out``; the result is the outcome of each order.
    """
    reliable_checkpoints(spark)
    h = HospitalData(spark, base)
    stays = h.hospitalizacion()
    orders = (h.raw("ordenalta").dropDuplicates(["id_ordenalta"]).withColumnRenamed("fechaalta", "fecha")
              .withColumn("turno", F.struct("registrado", "id_ordenalta")).drop("registrado"))
    asked = orders.join(stays.select("id_hospitalizacion", "id_habitacion", "fechaingreso", "fechaalta",
                                     F.lit(True).alias("existe")), "id_hospitalizacion", "left")
    valid = F.col("existe") & F.col("fechaalta").isNull() & (F.col("fecha") >= F.col("fechaingreso"))
    closing = asked.where(valid).groupBy("id_hospitalizacion").agg(
        F.min_by(F.struct("turno", "fecha", "id_habitacion"), "turno").alias("cierre"))
    result = (F.when(F.col("existe").isNull(), "estancia_desconocida")
              .when(F.col("fechaalta").isNotNull() | (F.col("turno") > F.col("cierre.turno")), "ya_cerrada")
              .when(F.col("turno") == F.col("cierre.turno"), "alta").otherwise("fecha_invalida"))
    open_ = stays.where("fechaalta is null").groupBy("id_habitacion").agg(F.count(F.lit(1)).alias("abiertas"))
    freed = (closing.groupBy(F.col("cierre.id_habitacion").alias("id_habitacion"))
             .agg(F.count(F.lit(1)).alias("altas"), F.max("cierre.turno").alias("ultima"))
             .join(open_, "id_habitacion").where("altas = abiertas")
             .join(h.habitacion().select("id_habitacion"), "id_habitacion", "left_semi").select("id_habitacion", "ultima"))
    outcome = (asked.join(closing, "id_hospitalizacion", "left").withColumn("resultado", result)
               .join(freed, "id_habitacion", "left")
               .select("id_ordenalta", "id_hospitalizacion", "id_habitacion", "resultado",
                       F.coalesce((F.col("resultado") == "alta") & (F.col("turno") == F.col("ultima")),
                                  F.lit(False)).alias("libera")))
    closed = (stays.join(closing, "id_hospitalizacion", "left")
              .withColumn("fechaalta", F.coalesce("fechaalta", "cierre.fecha")).select(*stays.columns))
    rooms = (h.raw("habitacion").join(freed, "id_habitacion", "left")
             .select("id_habitacion", "numero", (F.col("disponible") | F.col("ultima").isNotNull()).alias("disponible")))
    outcome = outcome.checkpoint()
    write_changes(spark, h.base, out, "discharge_patient",
                  replace={"hospitalizacion": closed, "habitacion": rooms})
    return outcome


def room_stays_after_discharge(spark: SparkSession, base: str, first: date = SPAN_START,
                               last: date = date(2026, 7, 10)) -> DataFrame:
    """Patients in each room on each day from ``first`` to ``last``, once discharge orders are applied.

    Arrivals and departures are summed by room and day; the running sum has one
    row for each change, which is then spread over the days until the next.
    """
    h = HospitalData(spark, base)
    orders = h.raw("ordenalta").dropDuplicates(["id_ordenalta"]).withColumnRenamed("fechaalta", "fecha")
    stays = (h.hospitalizacion().select("id_hospitalizacion", "id_habitacion", "fechaingreso", "fechaalta")
             .join(h.habitacion().select("id_habitacion"), "id_habitacion", "left_semi"))
    closing = (orders.join(stays.where("fechaalta is null"), "id_hospitalizacion").where("fecha >= fechaingreso")
               .groupBy("id_hospitalizacion").agg(F.min_by("fecha", F.struct("registrado", "id_ordenalta")).alias("orden")))
    stays = (stays.join(closing, "id_hospitalizacion", "left").withColumn("alta", F.coalesce("fechaalta", "orden"))
             .withColumn("entra", F.greatest("fechaingreso", F.lit(first)))
             .where((F.col("entra") <= F.lit(last)) & F.coalesce(F.col("alta") > F.col("entra"), F.lit(True))))
    open_ = F.col("alta").isNull().cast("long")
    changes = (stays.select("id_habitacion", F.col("entra").alias("dia"), F.lit(1).alias("n"), open_.alias("abierta"))
               .union(stays.where("alta is not null").select("id_habitacion", "alta", F.lit(-1), F.lit(0)))
               .groupBy("id_habitacion", "dia").agg(F.sum("n").alias("n"), F.sum("abierta").alias("abierta")))
    days = Window.partitionBy("id_habitacion").orderBy("dia")
    until = F.least(F.coalesce(F.date_sub(F.lead("dia").over(days), 1), F.lit(last)), F.lit(last))
    return (changes.select("id_habitacion", "dia", until.alias("hasta"), F.sum("n").over(days).alias("internados"),
                           F.sum("abierta").over(days).alias("sin_alta"))
            .where("internados > 0 and dia <= hasta")
            .select("id_habitacion", F.explode(F.sequence("dia", "hasta")).alias("dia"), "internados", "sin_alta"))


def reorder_points(spark: SparkSession, base: str) -> DataFrame:
    """Days on which a drug's balance in a unit falls below what was dispensed in a week.

    Stock can only turn low on a day with a movement, so each of these is
    compared with the day before it; days without movements need no rows.
    """
    day = F.unix_date("fecha")
    key = Window.partitionBy("id_unidad", "id_medicamento").orderBy(day)
    before = F.col("saldo") - F.col("entradas") + F.col("salidas")
    return (stock_movements(spark, base)
            .withColumns({"semana": F.sum("salidas").over(key.rangeBetween(-6, 0)),
                          "semana_antes": F.coalesce(F.sum("salidas").over(key.rangeBetween(-7, -1)), F.lit(0))})
            .where((F.col("saldo") < F.col("semana")) & (before >= F.col("semana_antes")))
            .select("id_unidad", "id_medicamento", "fecha", "saldo", "semana"))
