"""Merging person records that stand for one human."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoints
from clinicflow.sources.store import write_changes
from clinicflow.sources.tables import HospitalData

# The tables that name persons, and in which column.
REFERENCES = {"cita": "id_persona", "hospitalizacion": "id_paciente", "personacontacto": "id_persona",
              "personalmedico": "id_persona", "resultadoexamen": "id_persona"}
FILLED = ("apellidomaterno", "genero")


def identity_digits(ci: str = "ci") -> Column:
    """The digits of an identity number without leading zeros; null if there are none."""
    return F.nullif(F.ltrim(F.regexp_replace(ci, "[^0-9]", ""), F.lit("0")), F.lit(""))


def survivors(persona: DataFrame) -> DataFrame:
    """(queda, registros, apellidomaterno, genero, numero) of each group of records with equal identity digits.

    The lowest id stays; each column takes the value of the lowest id that has
    one.  Records without digits are left out: they stay alone.
    """
    return (persona.withColumn("numero", identity_digits()).where("numero is not null").groupBy("numero")
            .agg(F.min("id_persona").alias("queda"), F.count(F.lit(1)).alias("registros"),
                 *[F.min(F.when(F.col(c).isNotNull(), F.struct("id_persona", c)))[c].alias(c) for c in FILLED]))


def merge_duplicate_persons(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge persons that share an identity number and point every reference at the record that stays.

    The person table and the five tables that name persons are replaced in one
    version of the store ``base``, or of a new one at ``out``.  Returns each
    person that stays with the filled columns, the number of records it stands
    for, and how many appointments, stays, links and exam results name it now.
    """
    reliable_checkpoints(spark)
    h = HospitalData(spark, base)
    persons = h.persona().dropDuplicates(["id_persona"]).withColumn("numero", identity_digits())
    groups = survivors(h.persona().dropDuplicates(["id_persona"])).where("registros > 1").checkpoint()
    merged = persons.join(groups.select("numero", "queda", "registros", F.struct(*FILLED).alias("valores")), "numero", "left").checkpoint()
    gone = merged.where("queda < id_persona").select(F.col("id_persona").alias("sale"), F.col("queda").alias("por"))
    stay = (merged.where("queda is null or queda = id_persona")
            .withColumns({c: F.coalesce(c, f"valores.{c}") for c in FILLED}))
    renamed = {}
    for name, column in REFERENCES.items():
        rows = h.raw(name)
        renamed[name] = (rows.join(gone, rows[column] == gone["sale"], "left")
                         .withColumn(column, F.coalesce("por", column)).select(*rows.columns))
    store = write_changes(spark, h.base, out, "merge_duplicate_persons",
                          replace={"persona": stay.select(*h.persona().columns), **renamed})
    after = HospitalData(spark, store)
    result = stay.select("id_persona", *FILLED, F.coalesce("registros", F.lit(1)).cast("long").alias("registros"))
    counted = {"citas": after.cita("id_persona"), "estancias": after.hospitalizacion().withColumnRenamed("id_paciente", "id_persona"),
               "contactos": after.personacontacto().dropDuplicates(["id_personacontacto"]),
               "examenes": after.raw("resultadoexamen").dropDuplicates(["id_resultadoexamen"])}
    for name, rows in counted.items():
        result = result.join(rows.groupBy("id_persona").agg(F.count(F.lit(1)).alias(name)), "id_persona", "left")
    return result.fillna(0, list(counted))
