"""Room bookings against a loop over the requests, one by one."""

import datetime as dt
import random

import pytest

from clinicflow.plans.bookings import replay_admissions
from clinicflow.schema import SCHEMAS
from clinicflow.sources.store import write_changes
from clinicflow.sources.tables import read_table


def one_by_one(stays, rooms, persons, doctors):
    free_from, outcomes = dict.fromkeys(rooms, dt.date.min), {}
    for s in sorted(stays, key=lambda s: (s.fechaingreso, s.registrado, s.id_hospitalizacion)):
        if s.id_habitacion not in rooms or free_from[s.id_habitacion] > s.fechaingreso:
            result = "room_unavailable"
        elif s.id_paciente not in persons or s.id_medico not in doctors or (s.fechaalta or dt.date.max) < s.fechaingreso:
            result = "constraint_violation"
        else:
            result, free_from[s.id_habitacion] = "admitted", s.fechaalta or dt.date.max
        outcomes[s.id_hospitalizacion] = (s.id_habitacion, result)
    return outcomes


def ids(spark, base, name):
    return {r[0] for r in read_table(spark, base, name).collect()}


def check(spark, base, scratch, batches):
    stays = read_table(spark, base, "hospitalizacion").dropDuplicates(["id_hospitalizacion"]).collect()
    want = one_by_one(stays, ids(spark, base, "habitacion"), ids(spark, base, "persona"), ids(spark, base, "personalmedico"))
    for k, batch in enumerate(batches):
        out = f"{scratch}/{k}"
        got = replay_admissions(spark, base, out, batch).collect()
        assert len(got) == len(want) and {r[0]: tuple(r[1:]) for r in got} == want
        written = ids(spark, f"store:{out}", "hospitalizacion")
        assert written == {i for i, (_, result) in want.items() if result == "admitted"}
    return want


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_batch_borders_change_nothing(spark, root, scratch, folder):
    check(spark, f"{root}/{folder}", scratch, ["year(fechaingreso)", "0"])


def test_equals_a_loop_on_random_requests(spark, root, scratch):
    rnd, day = random.Random(3), dt.date(2025, 1, 1)
    stays = []
    for i in range(1500):  # made-up stays in few rooms, many of them short, on the same days
        start = day + dt.timedelta(rnd.randrange(120))
        end = None if rnd.random() < 0.01 else start + dt.timedelta(rnd.choice([-1, 0, 0, 1, 2, 5]))
        stays.append((i, rnd.choice([1, 2, 3, 99]), rnd.randrange(6), rnd.choice([7, 7, 8]), start, end,
                      dt.datetime(2025, 1, 1, rnd.randrange(24))))
    tables = {"hospitalizacion": stays, "habitacion": [(i, str(i), False) for i in range(1, 6)],
              "persona": [(i, None, "A", "B", None, None) for i in (1, 2, 3)], "personalmedico": [(7, 1, 1, 1)]}
    base = write_changes(spark, f"{root}/odd", f"{scratch}/made-up", "", replace={
        n: spark.createDataFrame(rows, SCHEMAS[n]) for n, rows in tables.items()})
    results = [r for _, r in check(spark, base, scratch, ["month(fechaingreso)", "0"]).values()]
    assert min(map(results.count, ("admitted", "constraint_violation", "room_unavailable"))) > 20
