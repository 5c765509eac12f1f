"""Declared schemas and constraints of the hospital tables.

Parquet stores no keys, NOT NULL flags or foreign keys, so every table carries
its declared shape and constraints here.  Reading applies the schema (no inference), and
the checks in :mod:`clinicflow.operators.checks` enforce the rest.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()
MONEY = T.DecimalType(10, 2)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


SCHEMAS: dict[str, T.StructType] = {
    "resultadoexamen": _struct(
        ("id_resultadoexamen", L), ("id_persona", L), ("id_tipoexamen", L), ("resultado", S), ("registrado", TS),
    ),
    "ordenalta": _struct(("id_ordenalta", L), ("id_hospitalizacion", L), ("fechaalta", D), ("registrado", TS)),
    "movimientoalmacen": _struct(
        ("id_movimientoalmacen", L), ("id_unidad", L), ("id_medicamento", L), ("id_receta", L), ("fecha", D),
        ("cantidad", I),
    ),
    "catalogo": _struct(
        ("id_catalogo", L), ("dominio", S), ("codigo", L), ("nombre", S),
        ("horainicio", S), ("horafin", S),
    ),
    "medicamento": _struct(
        ("id_medicamento", L), ("atc", S), ("nombre", S), ("descripcion", S),
        ("preciounitario", MONEY),
    ),
    "habitacion": _struct(("id_habitacion", L), ("numero", S), ("disponible", B)),
    "existencia": _struct(
        ("id_existencia", L), ("id_unidad", L), ("id_medicamento", L),
        ("id_equipamiento", L), ("equipo", S), ("cantidad", I),
    ),
    "persona": _struct(
        ("id_persona", L), ("ci", S), ("nombre", S), ("apellidopaterno", S),
        ("apellidomaterno", S), ("genero", S),
    ),
    "personacontacto": _struct(
        ("id_personacontacto", L), ("id_persona", L), ("id_contacto", L),
        ("numero", S), ("id_tipocontacto", L), ("fechainicio", D), ("fechafin", D),
    ),
    "personalmedico": _struct(
        ("id_personalmedico", L), ("id_persona", L), ("id_especialidad", L), ("id_turno", L),
    ),
    "contratacion": _struct(
        ("id_contratacion", L), ("id_personalmedico", L), ("fechainicio", D),
        ("salario", MONEY), ("fechafin", D),
    ),
    "cita": _struct(
        ("id_cita", L), ("id_persona", L), ("id_medico", L), ("estado", S),
        ("fechahora", TS), ("registrado", TS),
    ),
    "detallecita": _struct(
        ("id_detallecita", L), ("id_cita", L), ("motivo", S), ("id_metodopago", L),
        ("pago", MONEY),
    ),
    "receta": _struct(
        ("id_receta", L), ("id_detallecita", L), ("id_medicamento", L), ("cantidad", I),
        ("dosis", S),
    ),
    "hospitalizacion": _struct(
        ("id_hospitalizacion", L), ("id_paciente", L), ("id_habitacion", L), ("id_medico", L),
        ("fechaingreso", D), ("fechaalta", D), ("registrado", TS),
    ),
}

# Code-list domains held in ``catalogo``; ``codigo`` is the code inside its domain.
DOMAINS = ("especialidad", "metodopago", "tipoexamen", "tipocontacto", "unidad", "turno")

# Declared text lengths of the code names per domain (characters).
CODE_NAME_LENGTH = {
    "especialidad": 50, "metodopago": 50, "turno": 50,
    "tipoexamen": 100, "unidad": 100, "tipocontacto": 255,
}

# Allowed values of persona.genero.
GENDERS = ("Masculino", "Femenino", "Otro")

# Tables whose size is fixed by the hospital (code lists, formulary, rooms,
# holdings); they do not grow with the activity tables.
FIXED_TABLES = ("catalogo", "medicamento", "habitacion", "existencia")


@dataclass(frozen=True)
class ForeignKey:
    column: str
    parent: str
    parent_column: str
    domain: str | None = None  # for references into one catalogo domain


@dataclass(frozen=True)
class TableSpec:
    name: str
    key: str
    required: tuple[str, ...]
    lengths: dict[str, int] = field(default_factory=dict)
    foreign_keys: tuple[ForeignKey, ...] = ()
    unique: tuple[str, ...] = ()
    date_order: tuple[str, str] | None = None  # (start, end)
    required_when: dict[str, str] = field(default_factory=dict)  # column -> SQL condition


SPECS: dict[str, TableSpec] = {
    "resultadoexamen": TableSpec(
        "resultadoexamen", "id_resultadoexamen",
        ("id_resultadoexamen", "id_persona", "id_tipoexamen", "resultado", "registrado"),
        foreign_keys=(
            ForeignKey("id_persona", "persona", "id_persona"),
            ForeignKey("id_tipoexamen", "catalogo", "codigo", "tipoexamen"),
        ),
    ),
    "catalogo": TableSpec(
        "catalogo", "id_catalogo", ("id_catalogo", "dominio", "codigo", "nombre"),
        required_when={"horainicio": "dominio = 'turno'", "horafin": "dominio = 'turno'"},
    ),
    "medicamento": TableSpec(
        "medicamento", "id_medicamento",
        ("id_medicamento", "atc", "nombre", "descripcion", "preciounitario"),
        lengths={"atc": 150, "nombre": 100}, unique=("atc",),
    ),
    "habitacion": TableSpec(
        "habitacion", "id_habitacion", ("id_habitacion", "numero", "disponible"),
        lengths={"numero": 10},
    ),
    "existencia": TableSpec(
        "existencia", "id_existencia", ("id_existencia", "id_unidad", "cantidad"),
        lengths={"equipo": 100},
        foreign_keys=(
            ForeignKey("id_unidad", "catalogo", "codigo", "unidad"),
            ForeignKey("id_medicamento", "medicamento", "id_medicamento"),
        ),
    ),
    "persona": TableSpec(
        "persona", "id_persona", ("id_persona", "nombre", "apellidopaterno"),
        lengths={"ci": 50, "nombre": 100, "apellidopaterno": 100,
                 "apellidomaterno": 100, "genero": 100},
        unique=("ci",),
    ),
    "personacontacto": TableSpec(
        "personacontacto", "id_personacontacto", ("id_personacontacto", "fechainicio"),
        lengths={"numero": 255},
        foreign_keys=(
            ForeignKey("id_persona", "persona", "id_persona"),
            ForeignKey("id_tipocontacto", "catalogo", "codigo", "tipocontacto"),
        ),
        date_order=("fechainicio", "fechafin"),
    ),
    "personalmedico": TableSpec(
        "personalmedico", "id_personalmedico",
        ("id_personalmedico", "id_persona", "id_especialidad", "id_turno"),
        foreign_keys=(
            ForeignKey("id_persona", "persona", "id_persona"),
            ForeignKey("id_especialidad", "catalogo", "codigo", "especialidad"),
            ForeignKey("id_turno", "catalogo", "codigo", "turno"),
        ),
    ),
    "contratacion": TableSpec(
        "contratacion", "id_contratacion",
        ("id_contratacion", "id_personalmedico", "fechainicio", "salario"),
        foreign_keys=(ForeignKey("id_personalmedico", "personalmedico", "id_personalmedico"),),
        date_order=("fechainicio", "fechafin"),
    ),
    "cita": TableSpec(
        "cita", "id_cita",
        ("id_cita", "id_persona", "id_medico", "estado", "fechahora", "registrado"),
        foreign_keys=(
            ForeignKey("id_persona", "persona", "id_persona"),
            ForeignKey("id_medico", "personalmedico", "id_personalmedico"),
        ),
    ),
    "detallecita": TableSpec(
        "detallecita", "id_detallecita",
        ("id_detallecita", "id_cita", "motivo", "id_metodopago", "pago"),
        foreign_keys=(
            ForeignKey("id_cita", "cita", "id_cita"),
            ForeignKey("id_metodopago", "catalogo", "codigo", "metodopago"),
        ),
    ),
    "receta": TableSpec(
        "receta", "id_receta",
        ("id_receta", "id_detallecita", "id_medicamento", "cantidad", "dosis"),
        lengths={"dosis": 255},
        foreign_keys=(
            ForeignKey("id_detallecita", "detallecita", "id_detallecita"),
            ForeignKey("id_medicamento", "medicamento", "id_medicamento"),
        ),
    ),
    "hospitalizacion": TableSpec(
        "hospitalizacion", "id_hospitalizacion",
        ("id_hospitalizacion", "id_paciente", "id_habitacion", "id_medico",
         "fechaingreso", "registrado"),
        foreign_keys=(
            ForeignKey("id_paciente", "persona", "id_persona"),
            ForeignKey("id_habitacion", "habitacion", "id_habitacion"),
            ForeignKey("id_medico", "personalmedico", "id_personalmedico"),
        ),
        date_order=("fechaingreso", "fechaalta"),
    ),
}

TABLES = tuple(SCHEMAS)
