"""Merged persons: against reference SQL, and no table still names a record that went."""

import pytest

from clinicflow.plans.merges import REFERENCES, identity_digits, merge_duplicate_persons
from clinicflow.sources.tables import read_table
from clinicflow.sqlfiles import reference_sql
from tests.oracle import assert_same, duck


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_references_follow_the_record_that_stays(spark, root, scratch, folder):
    base, store = f"{root}/{folder}", f"store:{scratch}/merged"
    got = merge_duplicate_persons(spark, base, f"{scratch}/merged")
    assert_same(got, duck(base), reference_sql("merge_duplicate_persons"))
    assert got.where("registros > 1").count() > 0
    stay, before = (read_table(spark, s, "persona").select("id_persona") for s in (store, base))
    gone = before.exceptAll(stay)
    for name, column in REFERENCES.items():
        old, new = read_table(spark, base, name), read_table(spark, store, name)
        assert new.join(gone, new[column] == gone["id_persona"], "left_semi").count() == 0
        assert new.drop(column).exceptAll(old.drop(column)).count() == 0 and new.count() == old.count()
    digits = read_table(spark, store, "persona").select(identity_digits().alias("d")).where("d is not null")
    assert digits.count() == digits.distinct().count()


def test_identity_digits(spark):
    texts = ["0012-3", "LP 123", "123", "000", "", "abc", None]
    df = spark.createDataFrame([(t,) for t in texts], "ci string")
    assert [r.d for r in df.select(identity_digits().alias("d")).collect()] == ["123", "123", "123", None, None, None, None]
