"""Tables that changes are written to, version by version.

A store is a folder that begins as a view of existing tables and keeps what is
written on top.  Each version lists, for every changed table, the folders that
hold its rows: an append adds a folder and leaves the stored rows alone, a
replacement puts one folder in place of all.  The list is written last, so
tables that change together change at once, and a run that fails before leaves
folders that no version names.

``store:<folder>`` is the ``base`` of any job and means the newest version;
``store:<folder>@<n>`` means version ``n``.

    <folder>/versiones/version=N        (tabla, lugar) of version N
    <folder>/datos/<table>/<run>        rows that one run wrote
"""

from __future__ import annotations

import re
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from clinicflow.session import new_work_dir

STORE_PREFIX = "store:"
# In place of a folder: the rows of the table in the tables that the store began with, and where these are.
BEGINNING, BEGINNING_AT = "", "*"


def _parts(base: str) -> tuple[str, int | None]:
    folder, version = re.fullmatch(rf"{STORE_PREFIX}(.*?)(?:@(\d+))?", base).groups()
    return folder.rstrip("/"), None if version is None else int(version)


def _lists(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema("tabla string, lugar string, version long").parquet(f"{folder}/versiones")


def pinned(spark: SparkSession, base: str) -> str:
    """``base`` with its newest version named, so that all later reads see the same tables."""
    if not base.startswith(STORE_PREFIX):
        return base
    folder, version = _parts(base)
    if version is None:
        version = _lists(spark, folder).agg({"version": "max"}).first()[0]
    return f"{STORE_PREFIX}{folder}@{version}"


def places(spark: SparkSession, base: str) -> dict[str, list[str]]:
    """The folders of each changed table, and under ``BEGINNING_AT`` the base of the others."""
    folder, version = _parts(pinned(spark, base))
    found: dict[str, list[str]] = {}
    for row in _lists(spark, folder).where(f"version = {version}").select("tabla", "lugar").collect():
        found.setdefault(row.tabla, []).append(row.lugar)
    return found


def write_changes(spark: SparkSession, base: str, out: str | None, job: str, append: dict[str, DataFrame] | None = None,
                  replace: dict[str, DataFrame] | None = None) -> str:
    """Write changed tables as one new version and return the store's base.

    With ``out``, a store begins there on top of ``base``.  Without it, the next
    version is written to the store ``base``, or if that is none, to a new one
    in the work folder of ``job``.  Of two runs that start from the same version
    only one can commit; the other fails and changes nothing.
    """
    base = pinned(spark, base)
    if out or not base.startswith(STORE_PREFIX):
        folder, version, now = (out or new_work_dir(spark, job)).rstrip("/"), -1, {BEGINNING_AT: [base]}
        try:
            _lists(spark, folder)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" not in str(e):
                raise
        else:
            raise ValueError(f"{folder} holds a store already; pass {STORE_PREFIX}{folder} as the base to go on from it")
    else:
        (folder, version), now = _parts(base), places(spark, base)
    run = uuid.uuid4().hex
    for name, rows in {**(append or {}), **(replace or {})}.items():
        place = f"{folder}/datos/{name}/{run}"
        rows.write.mode("errorifexists").parquet(place)
        now[name] = [place] if name in (replace or {}) else [*now.get(name, [BEGINNING]), place]
    rows = [(name, place) for name, listed in now.items() for place in listed]
    (spark.createDataFrame(rows, "tabla string, lugar string").coalesce(1)
     .write.mode("errorifexists").parquet(f"{folder}/versiones/version={version + 1}"))
    return f"{STORE_PREFIX}{folder}"
