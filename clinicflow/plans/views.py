"""Named views: joined, readable forms of the core tables.

Each view is a lazy DataFrame; :func:`register_views` also publishes them as
temporary views for Spark SQL users under their Spanish names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.sources.tables import HospitalData


def view_appointment_summary(spark: SparkSession, base: str) -> DataFrame:
    """Each current appointment with patient name, doctor id and name, time and status."""
    h = HospitalData(spark, base)
    return (
        h.cita()
        .join(h.persona().select("id_persona", F.col("nombre").alias("paciente")), "id_persona")
        .join(h.doctors("medico"), F.col("id_medico") == F.col("id_personalmedico"))
        .select("id_cita", "paciente", "id_personalmedico", "medico", "fechahora", "estado")
    )


def view_person_contacts(spark: SparkSession, base: str) -> DataFrame:
    """Every link of a person to a contact, expired links included."""
    h = HospitalData(spark, base)
    links = h.personacontacto().where(F.col("id_contacto").isNotNull())
    return (
        links.join(h.persona().select("id_persona", "nombre", "apellidopaterno"), "id_persona")
        .join(h.codes("tipocontacto", "id_tipocontacto", "tipocontacto"), "id_tipocontacto")
        .select("id_personacontacto", "id_persona", "nombre", "apellidopaterno", "numero",
                "tipocontacto", "fechainicio", "fechafin")
    )


def view_unit_equipment(spark: SparkSession, base: str) -> DataFrame:
    """Each equipment inventory row with its unit name, equipment name and quantity."""
    h = HospitalData(spark, base)
    return (
        h.existencia().where(F.col("id_equipamiento").isNotNull())
        .join(h.codes("unidad", "id_unidad", "unidad"), "id_unidad")
        .select("id_existencia", "unidad", F.col("equipo").alias("equipamiento"), "cantidad")
    )


def view_prescription_details(spark: SparkSession, base: str) -> DataFrame:
    """Each prescription with drug name, quantity, dose and the patient's name."""
    h = HospitalData(spark, base)
    line_patient = (
        h.detallecita().select("id_detallecita", "id_cita")
        .join(h.cita("id_persona").select("id_cita", "id_persona"), "id_cita")
        .join(h.persona().select("id_persona", F.col("nombre").alias("paciente")), "id_persona")
        .select("id_detallecita", "paciente")
    )
    return (
        h.receta()
        .join(h.medicamento("id_medicamento", F.col("nombre").alias("medicamento")), "id_medicamento")
        .join(line_patient, "id_detallecita")
        .select("id_receta", "medicamento", "cantidad", "dosis", "paciente")
    )


VIEWS = {
    "vistaresumencitas": view_appointment_summary,
    "vistacontactospersona": view_person_contacts,
    "vistaequiposunidad": view_unit_equipment,
    "vistarecetasdetalladas": view_prescription_details,
}


def register_views(spark: SparkSession, base: str) -> list[str]:
    """Publish the views as temporary views; returns their names."""
    for name, fn in VIEWS.items():
        fn(spark, base).createOrReplaceTempView(name)
    return list(VIEWS)
