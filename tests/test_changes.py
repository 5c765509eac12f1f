"""Batch changes against plain sequential models, on small hand-built tables."""

import datetime as dt
import random

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clinicflow.operators.ids import global_row_number
from clinicflow.sources.store import write_changes
from clinicflow.sources.tables import read_table

D = dt.date(2026, 1, 10)


def _rooms(spark, rows):
    return spark.createDataFrame(rows, "id_habitacion long, numero string, disponible boolean")


def sequential_admissions(rooms, persons, doctors, requests):
    free = {r: ok for r, _, ok in rooms}
    out = {}
    for seq, pid, hid, mid, ing, alta in sorted(requests):
        if not free.get(hid, False):
            out[seq] = "room_unavailable"
        elif pid not in persons or mid not in doctors or (alta is not None and alta < ing):
            out[seq] = "constraint_violation"
        else:
            out[seq] = "admitted"
            free[hid] = False
    return out


def test_global_row_number_is_dense_and_ordered(spark):
    rnd = random.Random(3)
    keys = rnd.sample(range(10**9), 5000)
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.rn for r in global_row_number(df, ["k"], slices=7).collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}


def test_previous_in_group_across_slices(spark):
    from clinicflow.operators.ids import previous_in_group
    rnd = random.Random(11)
    # one hot group holding most rows, several small ones, a group of one
    rows = [(1 if rnd.random() < 0.6 else rnd.randint(2, 9), rnd.randint(0, 50), i) for i in range(3000)]
    rows.append((99, 5, 5000))
    df = spark.createDataFrame(rows, "g long, t long, id long")
    got = {r.id: r.prev_id for r in previous_in_group(df, "g", ["t", "id"], ["id"], slices=13).collect()}
    want = {}
    for g in {r[0] for r in rows}:
        seq = sorted((t, i) for gg, t, i in rows if gg == g)
        for k, (_, i) in enumerate(seq):
            want[i] = seq[k - 1][1] if k else None
    assert got == want


def test_global_running_sum(spark):
    from clinicflow.operators.ids import global_running_sum
    rows = [(i, i % 3) for i in range(1, 400)]
    df = spark.createDataFrame(rows, "k long, v long")
    got = {r.k: r.s for r in global_running_sum(df, ["k"], F.col("v"), "s", slices=5).collect()}
    run, want = 0, {}
    for k, v in rows:
        run += v
        want[k] = run
    assert got == want


def _stay_requests(spark, stays):
    rows = [(i + 1, s.id_paciente, s.id_habitacion, s.id_medico, s.fechaingreso, None, s.registrado, s.id_hospitalizacion)
            for i, s in enumerate(stays)]
    return spark.createDataFrame(rows, "request_seq long, id_paciente long, id_habitacion long, id_medico long, "
                                       "fechaingreso date, fechaalta date, registrado timestamp_ntz, id_hospitalizacion long")


def test_a_store_keeps_versions_and_refuses_to_begin_twice(spark, root, scratch):
    base, rows = f"{root}/sf0.001", spark.createDataFrame([(1, "A", True)], "id_habitacion long, numero string, disponible boolean")
    store = write_changes(spark, base, f"{scratch}/s", "", replace={"habitacion": rows})
    write_changes(spark, store, None, "", append={"habitacion": rows.withColumn("id_habitacion", F.lit(2).cast("long"))})
    counts = [read_table(spark, f"{store}{v}", "habitacion").count() for v in ("@0", "@1", "")]
    assert counts == [1, 2, 2] and read_table(spark, store, "persona").count() == read_table(spark, base, "persona").count()
    with pytest.raises(ValueError, match="holds a store"):
        write_changes(spark, base, f"{scratch}/s", "", replace={"habitacion": rows})
    with pytest.raises(AnalysisException):  # another run has committed on top of version 0
        write_changes(spark, f"{store}@0", None, "", replace={"habitacion": rows})
