"""Integrity report: every table against its declared constraints.

Lists one row per violated check and row (``tabla, restriccion, columna,
clave``; ``clave`` is the row's first column as text) and writes the list as
a table.  Repeated rows count once; appointments are checked in their
current version.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.checks import (
    foreign_key_violations,
    key_violations,
    row_checks,
    too_long,
    unique_violations,
)
from clinicflow.schema import CODE_NAME_LENGTH, GENDERS, SPECS
from clinicflow.session import new_work_dir
from clinicflow.sources.tables import HospitalData


def _code_name_limit() -> Column:
    expr = None
    for dom, n in CODE_NAME_LENGTH.items():
        expr = (F.when(F.col("dominio") == dom, F.lit(n)) if expr is None
                else expr.when(F.col("dominio") == dom, F.lit(n)))
    return expr


def checked_forms(h: HospitalData) -> dict[str, DataFrame]:
    """Each table as it is checked: rows as stored, appointments in current version."""
    forms = {name: h.raw(name) for name in SPECS if name != "cita"}
    forms["cita"] = h.cita()
    return forms


def parent_keys(h: HospitalData, forms: dict[str, DataFrame], parent: str, column: str,
                domain: str | None) -> DataFrame:
    if parent == "catalogo":
        return h.codes(domain).select("codigo")
    return forms[parent].select(column)


RULES = ("primary_key", "unique", "not_null", "foreign_key", "allowed_values", "date_order", "length")


def table_violations(h: HospitalData, forms: dict[str, DataFrame], name: str,
                     rules: tuple[str, ...] = RULES) -> DataFrame:
    spec = SPECS[name]
    df = forms[name]
    key = spec.key
    checks: list[tuple[str, str, Column]] = [("not_null", c, F.col(c).isNull()) for c in spec.required]
    for c, cond in spec.required_when.items():
        checks.append(("not_null", c, F.expr(cond) & F.col(c).isNull()))
    if name == "persona":
        checks.append(("allowed_values", "genero", ~F.col("genero").isin(*GENDERS)))
    if spec.date_order:
        start, end = spec.date_order
        checks.append(("date_order", end, F.col(end) < F.col(start)))
    for c, n in spec.lengths.items():
        checks.append(("length", c, too_long(c, n)))
    if name == "catalogo":
        checks.append(("length", "nombre", too_long("nombre", _code_name_limit())))
    parts = [row_checks(df, name, key, [c for c in checks if c[0] in rules])]
    # appointments are checked in their current version: one row per id by construction
    if "primary_key" in rules and name != "cita":
        parts.append(key_violations(df, name, key))
    if "unique" in rules:
        parts += [unique_violations(df, name, key, c) for c in spec.unique]
    if "foreign_key" in rules:
        parts += [foreign_key_violations(df, name, key, fk.column,
                                         parent_keys(h, forms, fk.parent, fk.parent_column, fk.domain))
                  for fk in spec.foreign_keys]
    return reduce(DataFrame.unionByName, parts)


def integrity_violations(spark: SparkSession, base: str, rules: tuple[str, ...] = RULES) -> DataFrame:
    """Violations of the given kinds of constraint over all tables, lazily."""
    h = HospitalData(spark, base)
    forms = checked_forms(h)
    return reduce(DataFrame.unionByName, [table_violations(h, forms, n, rules) for n in SPECS])


def check_primary_key(spark: SparkSession, base: str) -> DataFrame:
    """Key values held by two or more different rows, in every table."""
    return integrity_violations(spark, base, ("primary_key",))


def check_unique(spark: SparkSession, base: str) -> DataFrame:
    """Rows sharing an identity number (persona.ci) or a drug code (medicamento.atc)."""
    return integrity_violations(spark, base, ("unique",))


def check_not_null(spark: SparkSession, base: str) -> DataFrame:
    """Rows missing a required column."""
    return integrity_violations(spark, base, ("not_null",))


def check_foreign_key(spark: SparkSession, base: str) -> DataFrame:
    """Rows whose non-null reference finds no parent row."""
    return integrity_violations(spark, base, ("foreign_key",))


def check_allowed_values(spark: SparkSession, base: str) -> DataFrame:
    """Persons whose gender is outside the allowed values."""
    return integrity_violations(spark, base, ("allowed_values",))


def check_date_order(spark: SparkSession, base: str) -> DataFrame:
    """Links, contracts and stays that end before they start."""
    return integrity_violations(spark, base, ("date_order",))


def check_value_bounds(spark: SparkSession, base: str) -> DataFrame:
    """Texts longer than their declared length once trailing spaces are dropped."""
    return integrity_violations(spark, base, ("length",))


def integrity_report(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Check every table, write the violations as a table at ``out`` and return it."""
    out = out or new_work_dir(spark, "integrity_report")
    integrity_violations(spark, base).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)
