"""Ward and store queries: against reference SQL, and discharges against a one-by-one model."""

import pytest

from clinicflow.plans import operations as op
from clinicflow.sources.tables import read_table
from clinicflow.sqlfiles import reference_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", ["exams_by_type", "appointment_no_show_by_weekday", "stock_movements",
                                  "coprescribed_drugs"])
def test_matches_reference_sql(spark, root, folder, name):
    base = f"{root}/{folder}"
    assert_same(getattr(op, name)(spark, base), duck(base), reference_sql(name))


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_discharges_equal_a_one_by_one_run(spark, root, scratch, folder):
    base = f"{root}/{folder}"
    con = duck(base)
    stays = {r[0]: list(r[1:]) for r in con.execute(
        "SELECT DISTINCT id_hospitalizacion, id_habitacion, fechaingreso, fechaalta FROM hospitalizacion").fetchall()}
    rooms = dict(con.execute("SELECT id_habitacion, disponible FROM habitacion").fetchall())
    want = {}
    for order, stay, day in con.execute("SELECT id_ordenalta, id_hospitalizacion, fechaalta FROM "
                                        "(SELECT DISTINCT * FROM ordenalta) ORDER BY registrado, id_ordenalta").fetchall():
        room, entry, left = stays.get(stay, (None, None, None))
        result = ("estancia_desconocida" if stay not in stays else "ya_cerrada" if left
                  else "fecha_invalida" if day < entry else "alta")
        free = False
        if result == "alta":
            stays[stay][2] = day
            free = room in rooms and not any(s[0] == room and s[2] is None for s in stays.values())
            rooms |= {room: True} if free else {}
        want[order] = (stay, room, result, free)
    out = f"{scratch}/discharged"
    got = {r[0]: tuple(r[1:]) for r in op.discharge_patient(spark, base, out).collect()}
    assert got == want
    assert {r.id_habitacion: r.disponible for r in read_table(spark, f"store:{out}", "habitacion").collect()} == rooms
    written = read_table(spark, f"store:{out}", "hospitalizacion").collect()
    assert {r.id_hospitalizacion: r.fechaalta for r in written} == {i: s[2] for i, s in stays.items()}
