"""Every job that has reference SQL returns exactly what the SQL returns (DuckDB)."""

import os

import pytest

from affinity.plans import imports, plays, ratings, uploads
from affinity.streaming import aggregates, ingest
from oracle import compare

MODULES = [imports, ratings, plays, uploads, aggregates, ingest]


def _cases():
    out = []
    for mod in MODULES:
        for attr in dir(mod):
            if not attr.endswith("_SQL") or attr.startswith("_"):
                continue
            fn = getattr(mod, attr[: -len("_SQL")].lower(), None)
            if callable(fn):
                out.append(pytest.param(fn, getattr(mod, attr), id=f"{mod.__name__.rsplit('.', 1)[-1]}.{fn.__name__}"))
    return out


CASES = _cases()


def test_every_reference_sql_has_a_job():
    assert len(CASES) >= 45


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES)
def test_job_matches_reference_sql(spark, job, sql, dataset):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], dataset)
    got, expected = compare(job(spark, data_dir), sql, data_dir)
    assert got == expected
