"""Validated bulk loads from raw files.

A load reads raw files under the declared schema, collapses exact repeats
(and, for appointments, superseded versions), classifies every remaining row
as accepted or rejected with the first rule it breaks, and writes one dataset
per table partitioned by outcome:

    {out}/{table}/estado_carga=aceptada    the loaded table
    {out}/{table}/estado_carga=rechazada   quarantine, with ``motivo_rechazo``
    {out}/{table}/estado_carga=repetida    superseded versions (appointments)

Raw files are Parquet under the declared schema, or text exports
(``fmt="csv"``, ``{raw}/{table}.csv``) whose values are coerced to the
declared types first; a row whose text does not convert is rejected as
``tipo_invalido``.  Parent tables for reference checks are read from ``base``.

``copias`` on each written row counts the raw rows it stands for.  A table's
rows are written before its children are checked, so children are validated
against the accepted parents read back from storage (which also keeps each
plan's lineage short).  The result is one count row per table:
``tabla, leidas, repetidas, aceptadas, rechazadas``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.checks import first_reason, too_long, with_reference_flag, with_row_reference_flag
from clinicflow.schema import CODE_NAME_LENGTH, GENDERS, SCHEMAS
from clinicflow.session import new_work_dir
from clinicflow.sources.raw import coerce_types, read_raw_csv
from clinicflow.sources.tables import ACCEPTED, STATUS, HospitalData, read_table

REJECTED, SUPERSEDED = "rechazada", "repetida"


def collapse_repeats(raw: DataFrame, near: str | None = None) -> DataFrame:
    """Distinct rows with ``copias`` = how many raw rows each stands for.

    With ``near``, rows are dealt by that column, so a join on it doesn't shuffle them again.
    It should be one that few different rows share.
    """
    if near:
        raw = raw.repartition(near)
    return raw.groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copias"))


def any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


class BulkLoad:
    """One load run writing under ``out``."""

    def __init__(self, spark: SparkSession, base: str, out: str | None, job: str,
                 raw: str | None = None, fmt: str = "parquet", parents: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.h = HospitalData(spark, base)
        self.parents = parents or {}
        self.raw_dir = (raw or base).rstrip("/")
        self.fmt = fmt
        self.out = (out or new_work_dir(spark, job)).rstrip("/")
        self.names: list[str] = []

    def parent(self, name: str, column: str) -> DataFrame:
        """Keys of a parent table: the given override (rows accepted earlier in a
        bulk load) or the stored table under ``base``."""
        df = self.parents.get(name)
        return (df if df is not None else self.h.raw(name)).select(column)

    def parent_codes(self, domain: str) -> DataFrame:
        """Codes of one catalogo domain, from the override or the stored code list."""
        df = self.parents.get("catalogo")
        df = df if df is not None else self.h.raw("catalogo")
        return df.where(F.col("dominio") == domain).select("codigo")

    def read(self, name: str) -> DataFrame:
        """Raw rows of ``name`` with ``_type_errors`` (columns whose text did not convert)."""
        if self.fmt == "csv":
            return coerce_types(read_raw_csv(self.spark, f"{self.raw_dir}/{name}.csv", name), name) \
                .withColumnRenamed("errores_tipo", "_type_errors")
        if self.fmt != "parquet":
            raise ValueError(f"unknown raw format {self.fmt!r}")
        return read_table(self.spark, self.raw_dir, name).withColumn(
            "_type_errors", F.array().cast("array<string>"))

    def path(self, name: str) -> str:
        return f"{self.out}/{name}"

    def write(self, name: str, rows: DataFrame, reason: Column,
              superseded: Column | None = None) -> None:
        """Write ``rows`` (distinct, with ``copias``) classified by ``reason``."""
        reason = F.coalesce(F.when(F.size("_type_errors") > 0, F.lit("tipo_invalido")), reason)
        status = F.when(reason.isNull(), F.lit(ACCEPTED)).otherwise(F.lit(REJECTED))
        if superseded is not None:
            status = F.when(superseded, F.lit(SUPERSEDED)).otherwise(status)
            reason = F.when(superseded, F.lit(None)).otherwise(reason)
        cols = list(SCHEMAS[name].fieldNames())
        (rows.select(*cols, "copias", reason.cast("string").alias("motivo_rechazo"), status.alias(STATUS))
         .write.mode("errorifexists").partitionBy(STATUS).parquet(self.path(name)))
        self.names.append(name)

    def accepted(self, name: str) -> DataFrame:
        """The accepted rows of a table written in this run."""
        return (self.spark.read.parquet(self.path(name))
                .where(F.col(STATUS) == ACCEPTED).select(*SCHEMAS[name].fieldNames()))

    def counts(self) -> DataFrame:
        parts = []
        for name in self.names:
            d = self.spark.read.parquet(self.path(name))
            parts.append(d.agg(
                F.lit(name).alias("tabla"),
                F.sum("copias").cast("long").alias("leidas"),
                (F.sum(F.when(F.col(STATUS) == SUPERSEDED, F.col("copias")).otherwise(F.col("copias") - 1))
                 ).cast("long").alias("repetidas"),
                F.count(F.when(F.col(STATUS) == ACCEPTED, 1)).alias("aceptadas"),
                F.count(F.when(F.col(STATUS) == REJECTED, 1)).alias("rechazadas"),
            ))
        return reduce(DataFrame.unionByName, parts).select(
            "tabla", F.coalesce("leidas", F.lit(0)).alias("leidas"),
            F.coalesce("repetidas", F.lit(0)).alias("repetidas"), "aceptadas", "rechazadas")


def _code_limit() -> Column:
    expr = None
    for dom, n in CODE_NAME_LENGTH.items():
        expr = (F.when(F.col("dominio") == dom, F.lit(n)) if expr is None
                else expr.when(F.col("dominio") == dom, F.lit(n)))
    return expr


def _first_holder(df: DataFrame, cols: list[str], key: str, flag: str) -> DataFrame:
    """Add ``flag``: the row's non-null ``cols`` are already held by a lower ``key``.

    A keyed minimum joined back (partial aggregation, no per-group window).
    """
    held = df.where(~any_null(cols))
    lowest = held.groupBy(*cols).agg(F.min(key).alias("_lowest"))
    return (held.join(lowest, cols)
            .withColumn(flag, F.coalesce(F.col(key) > F.col("_lowest"), F.lit(False))).drop("_lowest")
            .unionByName(df.where(any_null(cols)).withColumn(flag, F.lit(False))))  # nulls need no join


def load_reference_tables(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load code lists, drugs, rooms and unit holdings; reject invalid rows."""
    job = BulkLoad(spark, base, out, "load_reference_tables", raw, fmt, parents)
    cat = _first_holder(collapse_repeats(job.read("catalogo")),
                        ["dominio", "codigo"], "id_catalogo", "_dup")
    job.write("catalogo", cat, first_reason(
        ("campo_requerido", any_null(["id_catalogo", "dominio", "codigo", "nombre"])
         | ((F.col("dominio") == "turno") & any_null(["horainicio", "horafin"]))),
        ("longitud", too_long("nombre", _code_limit())),
        ("codigo_duplicado", F.col("_dup")),
    ))
    med = _first_holder(collapse_repeats(job.read("medicamento")),
                        ["atc"], "id_medicamento", "_dup")
    job.write("medicamento", med, first_reason(
        ("campo_requerido", any_null(["id_medicamento", "atc", "nombre", "descripcion", "preciounitario"])),
        ("longitud", too_long("nombre", 100) | too_long("atc", 150)),
        ("atc_duplicado", F.col("_dup")),
    ))
    hab = collapse_repeats(job.read("habitacion"))
    job.write("habitacion", hab, first_reason(
        ("campo_requerido", any_null(["id_habitacion", "numero", "disponible"])),
        ("longitud", too_long("numero", 10)),
    ))
    units = job.accepted("catalogo").where(F.col("dominio") == "unidad").select("codigo")
    ex = collapse_repeats(job.read("existencia"))
    ex = with_reference_flag(ex, "id_unidad", units, "_unit_ok")
    ex = with_reference_flag(ex, "id_medicamento", job.accepted("medicamento").select("id_medicamento"), "_drug_ok")
    job.write("existencia", ex, first_reason(
        ("campo_requerido", any_null(["id_existencia", "id_unidad", "cantidad"])),
        ("unidad_desconocida", ~F.col("_unit_ok")),
        ("medicamento_desconocido", ~F.col("_drug_ok")),
    ))
    return job.counts()


def load_persons(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load persons and their dated contact links; reject constraint breaks."""
    job = BulkLoad(spark, base, out, "load_persons", raw, fmt, parents)
    per = _first_holder(collapse_repeats(job.read("persona")), ["ci"], "id_persona", "_dup")
    job.write("persona", per, first_reason(
        ("campo_requerido", any_null(["id_persona", "nombre", "apellidopaterno"])),
        ("genero_invalido", F.col("genero").isNotNull() & ~F.col("genero").isin(*GENDERS)),
        ("longitud", too_long("nombre", 100) | too_long("apellidopaterno", 100)
         | too_long("apellidomaterno", 100) | too_long("ci", 50)),
        ("ci_duplicado", F.col("_dup")),
    ))
    raw_links = job.read("personacontacto")
    links = collapse_repeats(raw_links, near="id_personacontacto")
    links = with_row_reference_flag(links, "id_personacontacto", "id_persona", raw_links,
                                    job.accepted("persona").select("id_persona"), "_p_ok")
    links = with_reference_flag(links, "id_tipocontacto", job.parent_codes("tipocontacto"), "_t_ok")
    job.write("personacontacto", links, first_reason(
        ("campo_requerido", any_null(["id_personacontacto", "fechainicio"])),
        ("persona_desconocida", ~F.col("_p_ok")),
        ("tipo_desconocido", ~F.col("_t_ok")),
        ("longitud", too_long("numero", 255)),
        ("orden_fechas", F.col("fechafin") < F.col("fechainicio")),
    ))
    return job.counts()


def load_medical_staff(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load doctors and their contracts, checked against persons and code lists."""
    job = BulkLoad(spark, base, out, "load_medical_staff", raw, fmt, parents)
    doc = collapse_repeats(job.read("personalmedico"))
    doc = with_reference_flag(doc, "id_persona", job.parent("persona", "id_persona"), "_p_ok")
    doc = with_reference_flag(doc, "id_especialidad", job.parent_codes("especialidad"), "_e_ok")
    doc = with_reference_flag(doc, "id_turno", job.parent_codes("turno"), "_t_ok")
    job.write("personalmedico", doc, first_reason(
        ("campo_requerido", any_null(SCHEMAS["personalmedico"].fieldNames())),
        ("persona_desconocida", ~F.col("_p_ok")),
        ("especialidad_desconocida", ~F.col("_e_ok")),
        ("turno_desconocido", ~F.col("_t_ok")),
    ))
    con = collapse_repeats(job.read("contratacion"))
    con = with_reference_flag(con, "id_personalmedico",
                              job.accepted("personalmedico").select("id_personalmedico"), "_m_ok")
    job.write("contratacion", con, first_reason(
        ("campo_requerido", any_null(["id_contratacion", "id_personalmedico", "fechainicio", "salario"])),
        ("medico_desconocido", ~F.col("_m_ok")),
        ("orden_fechas", F.col("fechafin") < F.col("fechainicio")),
    ))
    return job.counts()


def load_appointments(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load appointments (current version), their lines and prescriptions; reject orphans."""
    job = BulkLoad(spark, base, out, "load_appointments", raw, fmt, parents)
    raw_cita = job.read("cita")
    cita = collapse_repeats(raw_cita, near="id_cita")
    latest = cita.groupBy("id_cita").agg(F.max("registrado").alias("_last"))
    cita = cita.join(latest, "id_cita", "left")
    cita = with_row_reference_flag(cita, "id_cita", "id_persona", raw_cita, job.parent("persona", "id_persona"), "_p_ok")
    cita = with_reference_flag(cita, "id_medico", job.parent("personalmedico", "id_personalmedico"), "_m_ok")
    job.write("cita", cita, first_reason(
        ("campo_requerido", any_null(SCHEMAS["cita"].fieldNames())),
        ("paciente_desconocido", ~F.col("_p_ok")),
        ("medico_desconocido", ~F.col("_m_ok")),
    ), superseded=F.col("id_cita").isNotNull() & (F.col("registrado") < F.col("_last")))
    det = collapse_repeats(job.read("detallecita"), near="id_cita")
    det = with_reference_flag(det, "id_cita", job.accepted("cita").select("id_cita"), "_c_ok")
    det = with_reference_flag(det, "id_metodopago", job.parent_codes("metodopago"), "_k_ok")
    job.write("detallecita", det, first_reason(
        ("campo_requerido", any_null(SCHEMAS["detallecita"].fieldNames())),
        ("cita_desconocida", ~F.col("_c_ok")),
        ("metodo_desconocido", ~F.col("_k_ok")),
    ))
    rec = collapse_repeats(job.read("receta"), near="id_detallecita")
    rec = with_reference_flag(rec, "id_detallecita", job.accepted("detallecita").select("id_detallecita"), "_d_ok")
    rec = with_reference_flag(rec, "id_medicamento", job.parent("medicamento", "id_medicamento"), "_m_ok")
    job.write("receta", rec, first_reason(
        ("campo_requerido", any_null(SCHEMAS["receta"].fieldNames())),
        ("linea_desconocida", ~F.col("_d_ok")),
        ("medicamento_desconocido", ~F.col("_m_ok")),
        ("longitud", too_long("dosis", 255)),
    ))
    return job.counts()


def load_stays(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load hospital stays; the room flags are left as stored."""
    job = BulkLoad(spark, base, out, "load_stays", raw, fmt, parents)
    raw_stays = job.read("hospitalizacion")
    s = collapse_repeats(raw_stays, near="id_hospitalizacion")
    s = with_row_reference_flag(s, "id_hospitalizacion", "id_paciente", raw_stays,
                                job.parent("persona", "id_persona"), "_p_ok")
    s = with_reference_flag(s, "id_habitacion", job.parent("habitacion", "id_habitacion"), "_h_ok")
    s = with_reference_flag(s, "id_medico", job.parent("personalmedico", "id_personalmedico"), "_m_ok")
    job.write("hospitalizacion", s, first_reason(
        ("campo_requerido", any_null(["id_hospitalizacion", "id_paciente", "id_habitacion", "id_medico",
                                      "fechaingreso", "registrado"])),
        ("paciente_desconocido", ~F.col("_p_ok")),
        ("habitacion_desconocida", ~F.col("_h_ok")),
        ("medico_desconocido", ~F.col("_m_ok")),
        ("orden_fechas", F.col("fechaalta") < F.col("fechaingreso")),
    ))
    return job.counts()


def load_ward_records(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
        fmt: str = "parquet", parents: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load exam results, discharge orders and stock movements; reject those that name what doesn't exist."""
    job = BulkLoad(spark, base, out, "load_ward_records", raw, fmt, parents)
    raw_results = job.read("resultadoexamen")
    res = collapse_repeats(raw_results, near="id_resultadoexamen")
    res = with_row_reference_flag(res, "id_resultadoexamen", "id_persona", raw_results,
                                  job.parent("persona", "id_persona"), "_p_ok")
    res = with_reference_flag(res, "id_tipoexamen", job.parent_codes("tipoexamen"), "_t_ok")
    job.write("resultadoexamen", res, first_reason(
        ("campo_requerido", any_null(SCHEMAS["resultadoexamen"].fieldNames())),
        ("persona_desconocida", ~F.col("_p_ok")),
        ("tipo_desconocido", ~F.col("_t_ok")),
    ))
    orders = collapse_repeats(job.read("ordenalta"), near="id_hospitalizacion")
    orders = with_reference_flag(orders, "id_hospitalizacion", job.parent("hospitalizacion", "id_hospitalizacion"), "_h_ok")
    job.write("ordenalta", orders, first_reason(
        ("campo_requerido", any_null(SCHEMAS["ordenalta"].fieldNames())),
        ("estancia_desconocida", ~F.col("_h_ok")),
    ))
    raw_moves = job.read("movimientoalmacen")
    moves = collapse_repeats(raw_moves, near="id_movimientoalmacen")
    moves = with_row_reference_flag(moves, "id_movimientoalmacen", "id_receta", raw_moves,
                                    job.parent("receta", "id_receta"), "_r_ok")
    moves = with_reference_flag(moves, "id_unidad", job.parent_codes("unidad"), "_u_ok")
    moves = with_reference_flag(moves, "id_medicamento", job.parent("medicamento", "id_medicamento"), "_m_ok")
    job.write("movimientoalmacen", moves, first_reason(
        ("campo_requerido", any_null(["id_movimientoalmacen", "id_unidad", "id_medicamento", "fecha", "cantidad"])),
        ("unidad_desconocida", ~F.col("_u_ok")),
        ("medicamento_desconocido", ~F.col("_m_ok")),
        ("receta_desconocida", ~F.col("_r_ok")),
    ))
    return job.counts()


def bulk_load(spark: SparkSession, base: str, out: str | None = None, raw: str | None = None,
              fmt: str = "parquet") -> DataFrame:
    """Load every table from raw files, parents before children, into one folder.

    Each load checks its references against the rows the earlier loads
    accepted (a person rejected here takes their appointments, contracts and
    stays with them), not against stored tables.  ``out`` then serves as the
    ``base`` of any report.  Returns the counts, one row per table.
    """
    out = (out or new_work_dir(spark, "bulk_load")).rstrip("/")
    accepted: dict[str, DataFrame] = {}
    counts = []
    loads = (
        (load_reference_tables, ("catalogo", "medicamento", "habitacion", "existencia")),
        (load_persons, ("persona", "personacontacto")),
        (load_medical_staff, ("personalmedico", "contratacion")),
        (load_appointments, ("cita", "detallecita", "receta")),
        (load_stays, ("hospitalizacion",)),
        (load_ward_records, ("resultadoexamen", "ordenalta", "movimientoalmacen")),
    )
    for load, tables in loads:
        counts.append(load(spark, base, out, raw, fmt, dict(accepted)))
        accepted |= {name: read_table(spark, out, name) for name in tables}
    return reduce(DataFrame.unionByName, counts)


def report_on_loaded_tables(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Load persons, doctors, appointments and lines, then report the activity per month and specialty from what was accepted.

    Rejected rows stay in the load's quarantine with their reason.  Appointments
    are summed up per line first, so each is counted once however many it has.
    """
    out = (out or new_work_dir(spark, "report_on_loaded_tables")).rstrip("/")
    accepted: dict[str, DataFrame] = {}
    for load, tables in ((load_persons, ("persona",)), (load_medical_staff, ("personalmedico",)), (load_appointments, ())):
        load(spark, base, out, parents=dict(accepted))
        accepted |= {name: read_table(spark, out, name) for name in tables}
    visits, lines, doctors = (read_table(spark, out, name) for name in ("cita", "detallecita", "personalmedico"))
    paid = lines.groupBy("id_cita").agg(F.sum("pago").alias("pago"))
    names = HospitalData(spark, base).codes("especialidad", "id_especialidad", "especialidad")
    doctors = doctors.select(F.col("id_personalmedico").alias("id_medico"), "id_especialidad").join(names, "id_especialidad")
    return (visits.select("id_cita", "id_persona", "id_medico", F.trunc("fechahora", "MM").alias("mes"))
            .join(paid, "id_cita", "left").join(doctors, "id_medico").groupBy("mes", "especialidad")
            .agg(F.count(F.lit(1)).alias("citas"), F.count_distinct("id_persona").alias("pacientes"),
                 F.coalesce(F.sum("pago"), F.lit(0)).cast("decimal(20,2)").alias("ingresos")))
