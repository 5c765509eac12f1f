"""The SQL functions agree with the DataFrame metrics, over a column of ids and for one id."""

import pytest

from clinicflow.functions import metrics as m
from clinicflow.functions.sql import register_sql

CASES = [
    ("totalpagadopersona", "persona", "id_persona", m.total_paid_by_person, "total", ""),
    ("totalpagadopaciente", "persona", "id_persona", m.total_paid_by_patient, "total_pagado", ""),
    ("estacontratado", "personalmedico", "id_personalmedico", m.is_under_contract, "contratado",
     ", DATE'2026-06-30'"),
    ("cantidadmedicamentosunidad", "(SELECT codigo AS id_unidad FROM catalogo WHERE dominio = 'unidad')",
     "id_unidad", m.unit_stock_total, "total", ""),
    ("citascompletadasmedico", "personalmedico", "id_personalmedico", m.completed_appointments, "total", ""),
    ("promediopagopaciente", "persona", "id_persona", m.average_payment, "promedio", ""),
    ("stocktotalpormedicamento", "medicamento", "id_medicamento", m.drug_stock_total, "total", ""),
    ("estahospitalizado", "persona", "id_persona", m.is_hospitalized, "hospitalizado", ""),
    ("numerorecetascita", "cita", "id_cita", m.prescriptions_per_appointment, "recetas", ""),
]


@pytest.mark.parametrize("fn,keys,key,metric,col,extra", CASES, ids=[c[0] for c in CASES])
def test_sql_function_equals_metric(spark, root, fn, keys, key, metric, col, extra):
    base = f"{root}/odd"
    register_sql(spark, base)
    got = {r[0]: r[1] for r in spark.sql(f"SELECT {key}, {fn}({key}{extra}) FROM {keys} t").collect()}
    want = {r[key]: r[col] for r in metric(spark, base).collect()}
    assert got == want
    # one id, and an id that matches nothing
    some = next(iter(want))
    assert spark.sql(f"SELECT {fn}({some}{extra})").first()[0] == want[some]
    assert spark.sql(f"SELECT {fn}(-987654321{extra})").first()[0] in (0, False)
