"""Bucketed catalog tables: same answers as the files, fewer shuffles."""

import contextlib
import io

import pytest

from clinicflow.functions import metrics as m
from clinicflow.sources.layout import publish_tables


@pytest.fixture(scope="module")
def catalog(spark, root):
    publish_tables(spark, f"{root}/odd", "hospital_odd", buckets=8)
    return "catalog:hospital_odd"


def _exchanges(df) -> int:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue().count("Exchange hashpartitioning")


def test_bucketing_removes_fact_shuffles(spark, root, catalog):
    files = _exchanges(m.total_paid_by_person(spark, f"{root}/odd"))
    tables = _exchanges(m.total_paid_by_person(spark, catalog))
    assert tables < files
