"""Spark SQL access: tables, views and per-key functions for SQL users.

:func:`register_sql` publishes, for one folder of tables:

* every table as a temporary view under its own name, in the form the
  reports use (appointments in their current version, exact repeats of
  lines, prescriptions and stays collapsed); the recorded appointment rows
  stay available as ``cita_registros``;
* the four named views (``vistaresumencitas`` ...);
* the per-key metrics as SQL functions of one id, e.g.
  ``SELECT id_persona, totalpagadopersona(id_persona) FROM persona``.
  Spark rewrites such a call over a column into one aggregation plus a
  join, so it is as cheap as the DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from clinicflow.functions import metrics
from clinicflow.plans.views import register_views
from clinicflow.schema import SCHEMAS
from clinicflow.sources.tables import HospitalData

# SQL name -> (metric, its id column, its value column)
METRICS = {
    "totalpagadopersona": (metrics.total_paid_by_person, "id_persona", "total"),
    "totalpagadopaciente": (metrics.total_paid_by_patient, "id_persona", "total_pagado"),
    "cantidadmedicamentosunidad": (metrics.unit_stock_total, "id_unidad", "total"),
    "promediopagopaciente": (metrics.average_payment, "id_persona", "promedio"),
    "stocktotalpormedicamento": (metrics.drug_stock_total, "id_medicamento", "total"),
    "estahospitalizado": (metrics.is_hospitalized, "id_persona", "hospitalizado"),
    "numerorecetascita": (metrics.prescriptions_per_appointment, "id_cita", "recetas"),
}

# Functions whose second argument changes what is counted, so no stored metric can serve them.
WITH_ARGUMENT = {
    "estacontratado": ("fecha DATE DEFAULT current_date()", "BOOLEAN",
                       "SELECT count(*) > 0 FROM contratacion WHERE id_personalmedico = clave "
                       "AND coalesce(fechafin >= fecha, true)"),
    "citascompletadasmedico": ("texto STRING DEFAULT 'Completada'", "BIGINT",
                               "SELECT count(*) FROM cita WHERE id_medico = clave AND estado = texto"),
}


def register_tables(spark: SparkSession, base: str) -> list[str]:
    """Publish every table (cleaned forms for the activity tables) as a temporary view."""
    h = HospitalData(spark, base)
    cleaned = {"cita": h.cita(), "detallecita": h.detallecita(), "receta": h.receta(),
               "hospitalizacion": h.hospitalizacion()}
    for name in SCHEMAS:
        cleaned.get(name, h.raw(name)).createOrReplaceTempView(name)
    h.raw("cita").createOrReplaceTempView("cita_registros")
    return list(SCHEMAS) + ["cita_registros"]


def register_functions(spark: SparkSession, base: str) -> list[str]:
    """Create the per-key SQL functions (the table views must be registered)."""
    made = dict(WITH_ARGUMENT)
    for name, (metric, key, value) in METRICS.items():
        values = metric(spark, base)
        values.createOrReplaceTempView(f"valores_{name}")
        kind = values.schema[value].dataType.simpleString()
        made[name] = ("", kind, f"SELECT coalesce(max({value}), CAST(0 AS {kind})) FROM valores_{name} "
                                f"WHERE {key} = clave")
    for name, (more, returns, body) in made.items():
        arguments = ", ".join(["clave BIGINT", *[more] * bool(more)])
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({arguments}) RETURNS {returns} RETURN {body}")
    return list(made)


def register_sql(spark: SparkSession, base: str) -> list[str]:
    """Register tables, views and functions for the tables under ``base``."""
    return register_tables(spark, base) + register_views(spark, base) + register_functions(spark, base)
