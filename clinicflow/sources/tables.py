"""Typed access to the hospital tables stored as Parquet.

``HospitalData(spark, base)`` reads ``{base}/{table}.parquet`` under the
declared schema (no inference job, pruning and filter pushdown intact) and
offers the cleaned forms the reports share:

* appointments (``cita``) reduced to their current version per ``id_cita``;
* lines, prescriptions and stays with exact repeats collapsed;
* code lists of one ``catalogo`` domain, broadcast after a size check;
* the doctor dimension (doctor id to the doctor's person and names).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.operators.joins import checked_broadcast
from clinicflow.operators.versions import distinct_by_key, latest_version
from clinicflow.schema import FIXED_TABLES, SCHEMAS
from clinicflow.sources.store import BEGINNING, BEGINNING_AT, STORE_PREFIX, pinned, places

CATALOG_PREFIX = "catalog:"
# Loads store a table's rows by outcome, in folders named by this column.
STATUS, ACCEPTED = "estado_carga", "aceptada"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under its declared schema.

    The table is ``{base}/{name}.parquet`` (a file or a folder of files) or,
    failing that, a folder ``{base}/{name}``; with ``base = "catalog:<db>"``
    it is the catalog table ``<db>.<name>`` (see :mod:`clinicflow.sources.layout`), and with
    ``base = "store:<folder>"`` the table with all changes written to that store.
    Of a folder that a bulk load wrote, only the accepted rows are read.
    """
    if base.startswith(CATALOG_PREFIX):
        database = base[len(CATALOG_PREFIX):]
        return spark.table(f"{database}.{name}").select(*SCHEMAS[name].fieldNames())
    reader = spark.read.schema(SCHEMAS[name])
    if base.startswith(STORE_PREFIX):
        listed = places(spark, base)
        written = [p for p in listed.get(name, []) if p != BEGINNING]
        if written and BEGINNING not in listed[name]:
            return reader.parquet(*written)
        stored = read_table(spark, listed[BEGINNING_AT][0], name)
        return stored.unionByName(reader.parquet(*written)) if written else stored
    try:
        return reader.parquet(table_path(base, name))
    except AnalysisException as e:
        if "PATH_NOT_FOUND" not in str(e):
            raise
        with_status = spark.read.schema(T.StructType([*SCHEMAS[name].fields, T.StructField(STATUS, T.StringType())]))
        return (with_status.parquet(f"{base.rstrip('/')}/{name}")
                .where(F.coalesce(STATUS, F.lit(ACCEPTED)) == ACCEPTED).drop(STATUS))


class HospitalData:
    """The hospital tables under one folder, plus their cleaned forms."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = pinned(spark, base.rstrip("/"))
        self._rows: dict[str, int] = {}

    # -- stored tables -------------------------------------------------------
    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)

    def row_count(self, name: str) -> int:
        """Row count of a fixed-size table (Parquet footers only), counted once for this object."""
        if name not in self._rows:
            self._rows[name] = self.raw(name).count()
        return self._rows[name]

    def lookup(self, name: str) -> DataFrame:
        """A fixed-size table, broadcast once its row count is checked."""
        if name not in FIXED_TABLES:
            raise ValueError(f"{name} is not a fixed-size table; join it without a broadcast")
        return checked_broadcast(self.raw(name), self.row_count(name))

    def persona(self) -> DataFrame:
        return self.raw("persona")

    def personalmedico(self) -> DataFrame:
        return self.raw("personalmedico")

    def contratacion(self) -> DataFrame:
        return self.raw("contratacion")

    def personacontacto(self) -> DataFrame:
        return self.raw("personacontacto")

    def medicamento(self, *cols: str) -> DataFrame:
        df = self.raw("medicamento")
        if cols:
            df = df.select(*cols)
        return checked_broadcast(df, self.row_count("medicamento"))

    def habitacion(self) -> DataFrame:
        return self.lookup("habitacion")

    def existencia(self) -> DataFrame:
        return self.raw("existencia")

    # -- cleaned activity tables --------------------------------------------
    def cita(self, *columns: str) -> DataFrame:
        """Current appointments: the latest recorded version of each ``id_cita``.

        With ``columns``, only these, ``id_cita`` and ``registrado`` are read and shuffled.
        """
        rows = self.raw("cita")
        if columns:
            rows = rows.select(*dict.fromkeys(["id_cita", *columns, "registrado"]))
        return latest_version(rows, "id_cita", "registrado")

    def cita_rows(self) -> DataFrame:
        """Every distinct recorded appointment row, versions included."""
        return self.raw("cita").dropDuplicates(["id_cita", "registrado"])

    def detallecita(self) -> DataFrame:
        """Appointment lines with exact repeats collapsed.

        Copies share their appointment too, so the collapse groups by
        (id_cita, id_detallecita): on tables bucketed by appointment it needs
        no shuffle.
        """
        return self.raw("detallecita").dropDuplicates(["id_cita", "id_detallecita"])

    def receta(self) -> DataFrame:
        """Prescriptions with exact repeats collapsed (grouped with their line, as above)."""
        return self.raw("receta").dropDuplicates(["id_detallecita", "id_receta"])

    def hospitalizacion(self) -> DataFrame:
        """Stays with exact repeats collapsed."""
        return distinct_by_key(self.raw("hospitalizacion"), "id_hospitalizacion")

    # -- dimensions ------------------------------------------------------------
    def codes(self, domain: str, id_name: str = "codigo", name_as: str = "nombre",
              with_hours: bool = False) -> DataFrame:
        """The codes of one ``catalogo`` domain as (id_name, name_as[, hours])."""
        cols = [F.col("codigo").alias(id_name), F.col("nombre").alias(name_as)]
        if with_hours:
            cols += [F.col("horainicio"), F.col("horafin")]
        df = self.raw("catalogo").where(F.col("dominio") == domain).select(*cols)
        return checked_broadcast(df, self.row_count("catalogo"))

    def doctors(self, first: str = "medico", last: str | None = None) -> DataFrame:
        """Doctors whose person resolves: (id_personalmedico, first[, last]).

        A doctor's name is that of the person ``personalmedico.id_persona``;
        doctor ids and person ids are different key spaces.
        """
        cols = [F.col("p.nombre").alias(first)]
        if last:
            cols.append(F.col("p.apellidopaterno").alias(last))
        return (
            self.personalmedico().select("id_personalmedico", "id_persona").alias("m")
            .join(self.persona().select("id_persona", "nombre", "apellidopaterno").alias("p"),
                  F.col("m.id_persona") == F.col("p.id_persona"))
            .select(F.col("m.id_personalmedico"), *cols)
        )
