"""Building blocks and file-tree reports against their reference SQL (sf0.01 and odd tables)."""

from __future__ import annotations

import pytest

from cohortpulse.plans import (
    blocks, blocks_sql, clinic, clinic_sql, coverage, coverage_sql, files, files_sql, outputs,
)
from tests.oracle import assert_same_rows, duck_query


def _cases(jobs_modules, sql_module):
    out = []
    for name in sorted(n for n in dir(sql_module) if n.endswith("_SQL")):
        query = name[:-4].lower()
        for module in jobs_modules:
            job = getattr(module, f"{query}_job", None)
            if job is not None:
                out.append((query, job, getattr(sql_module, name)))
                break
    return out


SQL_MODULES = [([blocks, outputs], blocks_sql), ([files, clinic], files_sql), ([coverage, outputs], coverage_sql),
               ([clinic], clinic_sql)]
CASES = [case for jobs, sql in SQL_MODULES for case in _cases(jobs, sql)]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, name, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same_rows(job(spark, tables), duck_query(tables, sql))


def test_every_reference_sql_has_a_job():
    assert len(CASES) == sum(len([n for n in dir(sql) if n.endswith("_SQL")]) for _, sql in SQL_MODULES)
