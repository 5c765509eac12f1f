"""Hand-built edge cases with known answers.

The tables below are made up for the test: a tiny hospital whose rows were
chosen to sit exactly on the boundaries each report must get right.
"""

import datetime as dt
import glob
import os
from decimal import Decimal

import pytest

from clinicflow.functions import metrics as m
from clinicflow.plans import analytics as a
from clinicflow.plans import reports as r
from clinicflow.plans import views as v
from clinicflow.plans.operations import stock_movements
from clinicflow.schema import SCHEMAS

D = dt.date
TS = dt.datetime


def _tables():
    catalogo = [
        (1, "especialidad", 1, "Neurología", None, None),
        (2, "especialidad", 2, "Neurología", None, None),        # namesake code
        (3, "especialidad", 3, "Pediatría", None, None),
        (4, "metodopago", 1, "Efectivo", None, None),
        (5, "metodopago", 2, "Efectivo", None, None),           # namesakes merge
        (6, "metodopago", 3, "Efectivo ", None, None),          # trailing space stays apart
        (7, "unidad", 1, "Farmacia", None, None),
        (8, "unidad", 2, "Farmacia", None, None),
        (9, "unidad", 3, "Quirófano", None, None),
        (10, "turno", 1, "Noche", "23:00:00", "07:00:00"),
        (11, "tipocontacto", 1, "Celular", None, None),
    ]
    medicamento = [(i, f"ATC{i}", "Ibuprofeno" if i in (1, 2) else f"Droga {i:02d}", "d", Decimal("2.50"))
                   for i in range(1, 13)]
    habitacion = [(1, "101", True), (2, "102", False), (3, "103", True)]
    existencia = (
        [(100 + i, 1, None, 1000 + i, f"Equipo {i}", 1) for i in range(5)]        # unit 1: 5 items
        + [(200 + i, 3, None, 2000 + i, f"Equipo {i}", 2) for i in range(6)]      # unit 3: 6 items
        + [(300, 3, None, 2000, "Equipo 0", 4)]                                     # item repeated
        + [(400, 1, 1, None, None, 10), (401, 2, 1, None, None, 5), (402, 3, 2, None, None, 0)]
    )
    persona = [
        (1, "001", "Ana", "Pérez", None, "Femenino"),
        (2, "002", "Ana", "Pérez", None, "Femenino"),         # namesake of 1
        (3, None, "Luis", "Rojas", "Mena", "Masculino"),
        (4, None, "Eva", "Soto", None, None),
        (10, "010", "Dra", "Uno", None, "Femenino"),
        (11, "011", "Dr", "Dos", None, "Masculino"),
    ]
    personacontacto = [
        (1, 1, 500, "700", 1, D(2020, 1, 1), D(2021, 1, 1)),     # expired link still counts
        (2, 2, None, None, None, D(2020, 1, 1), None),           # link without contact counts
        (3, None, 501, "701", 1, D(2020, 1, 1), None),           # null person matches nobody
    ]
    personalmedico = [(50, 10, 1, 1), (51, 11, 3, 1)]
    contratacion = [
        (1, 50, D(2020, 1, 1), Decimal("1000.00"), D(2026, 6, 30)),   # ends exactly on as_of
        (2, 51, D(2027, 1, 1), Decimal("2000.00"), None),            # starts after as_of
        (3, 51, D(2020, 1, 1), Decimal("500.00"), D(2026, 6, 29)),   # ended the day before
    ]
    cut = TS(2026, 6, 30, 0, 0, 0)
    cita = [
        (1, 1, 50, "Realizada", TS(2026, 5, 1, 9, 0), TS(2026, 5, 1, 10, 0)),
        (2, 1, 50, "Cancelada", TS(2026, 5, 1, 9, 0), TS(2026, 5, 1, 10, 0)),   # tie, same doctor
        (3, 2, 50, "Realizada", TS(2026, 5, 2, 9, 0), TS(2026, 5, 2, 10, 0)),
        (4, 2, 51, "Pendiente", TS(2026, 5, 2, 9, 0), TS(2026, 5, 2, 10, 0)),   # tie, other doctor
        (5, 3, 51, "Pendiente", cut, TS(2026, 1, 1, 8, 0)),                     # exactly at the cut
        (6, 3, 51, "Pendiente", TS(2026, 7, 1, 8, 0), TS(2026, 1, 1, 8, 0)),
        (6, 3, 51, "Cancelada", TS(2026, 7, 1, 8, 0), TS(2026, 2, 1, 8, 0)),    # newer version
        (7, 99, 50, "Realizada", TS(2026, 8, 1, 8, 0), TS(2026, 1, 1, 8, 0)),   # unknown patient
    ]
    detallecita = [
        (1, 1, "Control", 1, Decimal("10.00")),
        (2, 1, "Control", 2, Decimal("20.00")),
        (3, 2, "Dolor", 3, Decimal("5.00")),      # cancelled appointment still pays
        (3, 2, "Dolor", 3, Decimal("5.00")),      # exact repeat
        (4, 3, "Control", 1, Decimal("7.50")),
    ]
    receta = [(i, 1 + (i % 3), 1 + (i % 12), 1, "1 cada 8 horas" if i % 2 else "1 diaria")
              for i in range(1, 25)]
    hospitalizacion = [
        (1, 1, 1, 50, D(2026, 1, 1), D(2026, 1, 5), TS(2026, 1, 1, 9, 0)),
        (2, 1, 1, 50, D(2026, 1, 20), None, TS(2026, 1, 20, 9, 0)),     # readmitted after 15 days
        (3, 3, 3, 51, D(2026, 2, 1), D(2026, 2, 1), TS(2026, 2, 1, 9, 0)),  # same-day stay
    ]
    resultadoexamen = []
    ordenalta = []
    movimientoalmacen = [
        (1, 1, 1, None, D(2026, 1, 2), 4), (2, 1, 1, 7, D(2026, 1, 2), 11),     # 10 in stock: 10 + 4 - 11
        (3, 1, 1, 8, D(2026, 1, 5), 5), (3, 1, 1, 8, D(2026, 1, 5), 5),         # repeated row; below 0
        (4, 9, 5, 9, D(2026, 1, 1), 2),                                          # never stocked
    ]
    return {k: v for k, v in locals().items() if k in SCHEMAS}


@pytest.fixture(scope="module")
def tiny(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tiny"))
    for name, rows in _tables().items():
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/_{name}")
        part = glob.glob(f"{folder}/_{name}/*.parquet")[0]
        os.link(part, f"{folder}/{name}.parquet")
    return folder


def test_latest_appointment_keeps_ties(spark, tiny):
    got = sorted(x.id_cita for x in r.latest_appointment(spark, tiny).collect())
    # patient 1: two at one instant; patient 2: two at one instant with two doctors;
    # patient 3: its newer version of 6; patient 99 is unknown
    assert got == [1, 2, 3, 4, 6]


def test_recent_patients_counts_only_the_last_instant(spark, tiny):
    rows = [(x.id_persona, x.id_medico, x.totalcitas) for x in r.recent_patients_top10(spark, tiny).collect()]
    assert rows == [(3, 51, 1), (2, 50, 1), (2, 51, 1), (1, 50, 2)]


def test_specialty_namesakes_and_method_names(spark, tiny):
    assert sorted(x.id_especialidad for x in r.specialty_by_name(spark, tiny).collect()) == [1, 2]
    got = {x.metodopago: x.totalrecaudado for x in r.revenue_by_payment_method(spark, tiny).collect()}
    assert got == {"Efectivo": Decimal("37.50"), "Efectivo ": Decimal("5.00")}


def test_units_strictly_more_than_five_items(spark, tiny):
    got = {x.unidad: x.totalequipos for x in r.well_equipped_units(spark, tiny).collect()}
    assert got == {"Quirófano": 6}
    stock = {x.unidad: x.totalstock for x in r.stock_by_unit(spark, tiny).collect()}
    assert stock == {"Farmacia": 15, "Quirófano": 0}


def test_contract_boundaries(spark, tiny):
    got = {x.id_contratacion for x in r.active_doctors(spark, tiny).collect()}
    assert got == {1, 2}
    flags = {x.id_personalmedico: x.contratado for x in m.is_under_contract(spark, tiny).collect()}
    assert flags == {50: True, 51: True}


def test_future_appointments_exclude_the_cut_instant(spark, tiny):
    assert [x.id_cita for x in r.future_appointments(spark, tiny).collect()] == [6]


def test_contacts(spark, tiny):
    assert sorted(x.id_persona for x in r.persons_without_contact(spark, tiny).collect()) == [3, 4, 10, 11]
    assert [x.id_personacontacto for x in v.view_person_contacts(spark, tiny).collect()] == [1]


def test_payments_per_line_not_per_appointment(spark, tiny):
    avg = {x.id_persona: x.promedio for x in m.average_payment(spark, tiny).collect()}
    assert avg[1] == Decimal("11.666667") and avg[2] == Decimal("7.500000") and avg[4] == 0
    total = {x.id_persona: x.total for x in m.total_paid_by_person(spark, tiny).collect()}
    assert total[1] == Decimal("35.00") and total[3] == Decimal("0.00")
    assert {x.id_persona: x.total_pagado for x in m.total_paid_by_patient(spark, tiny).collect()} == total


def test_top_drugs_tie_break_by_name(spark, tiny):
    rows = r.top_prescribed_drugs(spark, tiny).collect()
    # the two "Ibuprofeno" ids merge (4 rows), the other ten drugs tie at 2: names ascending
    assert rows[0].medicamento == "Ibuprofeno" and rows[0].vecesrecetado == 4
    assert [x.medicamento for x in rows[1:]] == [f"Droga {i:02d}" for i in range(3, 12)]
    assert rows[0].dosismascomun == "1 cada 8 horas"


def test_stays_readmission_and_census(spark, tiny):
    re = [(x.id_hospitalizacion, x.id_anterior, x.dias_desde_alta)
          for x in a.readmissions_within_30_days(spark, tiny).collect()]
    assert re == [(2, 1, 15)]
    census = {x.dia: (x.ingresados, x.internados, x.altas) for x in a.daily_census(spark, tiny).collect()}
    assert census[D(2026, 2, 1)] == (1, 1, 1)       # same-day stay: admitted and discharged, not in bed
    assert census[D(2026, 1, 5)] == (0, 0, 1)
    flags = {x.id_persona: x.hospitalizado for x in m.is_hospitalized(spark, tiny).collect()}
    assert flags[1] is True and flags[3] is False


def test_unknown_ids_get_defaults(spark, tiny):
    per_appt = {x.id_cita: x.recetas for x in m.prescriptions_per_appointment(spark, tiny).collect()}
    assert set(per_appt) == {1, 2, 3, 4, 5, 6, 7} and per_appt[4] == 0
    units = {x.id_unidad: x.total for x in m.unit_stock_total(spark, tiny).collect()}
    assert units == {1: 10, 2: 5, 3: 0}


def test_nulls_and_equal_dates_pass_the_constraints(spark, tiny):
    from clinicflow.plans.integrity import integrity_violations
    got = {tuple(x) for x in integrity_violations(spark, tiny).collect()}
    # two null identity numbers, a null gender, a link with a null person and a
    # same-day stay are all valid; only the appointment of unknown patient 99 is not
    assert got == {("cita", "foreign_key", "id_persona", "7")}


def test_stock_balances(spark, tiny):
    got = sorted(tuple(x) for x in stock_movements(spark, tiny).collect())
    assert got == [(1, 1, D(2026, 1, 2), 4, 11, 3), (1, 1, D(2026, 1, 5), 0, 5, -2), (9, 5, D(2026, 1, 1), 0, 2, -2)]
