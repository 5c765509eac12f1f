"""clinicflow: hospital operations analytics on Apache Spark.

The package turns a hospital's operational tables (persons, doctors, contracts,
appointments, payments, prescriptions, drugs, stock, rooms and stays) into
reports, per-key metrics, integrity checks, batch changes and streaming state,
all expressed as DataFrame / Spark SQL / Structured Streaming plans.

Layout:

* ``schema``      declared table schemas and their constraints
* ``sources``     typed table reading and validated bulk loads
* ``operators``   general DataFrame operators (versions, keyed metrics,
                  first-come allocation, dense ids, connected groups, checks)
* ``functions``   per-key metrics and their Spark SQL registration
* ``plans``       the hospital reports, views, summaries, changes and models
* ``streaming``   Structured Streaming jobs with restartable state
"""

from clinicflow.config import DATA_CUT, DATA_CUT_TS, SPAN_START

__all__ = ["DATA_CUT", "DATA_CUT_TS", "SPAN_START"]
