"""Each job with a reference statement returns the same rows as that statement."""

import pytest

from compare import assert_same_rows, duck, rows_of_duck, rows_of_spark
from pricelens.plans import jobs, reference_sql

# Relative tolerance per job where sums of doubles may differ in the last bits.
TOLERANCE = {}


@pytest.mark.parametrize("name", reference_sql.available())
def test_job_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(duck(sf001), reference_sql.statement(name), columns)
    assert_same_rows(got, want, rel=TOLERANCE.get(name, 1e-9))


def test_every_reference_statement_has_its_dependencies():
    for name in reference_sql.available():
        assert name in reference_sql.DEPENDS_ON, name
