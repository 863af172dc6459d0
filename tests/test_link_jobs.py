"""Groups along similar links and the check of later links, against DuckDB and small graphs."""

from __future__ import annotations

import pytest
from hopsketch.plans import link_jobs
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (link_jobs.similar_link_groups, link_jobs.SIMILAR_LINK_GROUPS_SQL),
    (link_jobs.future_link_check, link_jobs.FUTURE_LINK_CHECK_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, job, sql, folder_name):
    folder = data_dir(folder_name)
    assert_same(job(spark, folder), folder, sql)


def test_groups_of_chains(spark):
    chain = [(i + 1, i) if i % 2 else (i, i + 1) for i in range(10, 30)]
    links = spark.createDataFrame(chain + [(11, 10), (5, 90)], "src long, dst long")
    got = {r.node: tuple(r)[1:] for r in link_jobs.link_groups(links).collect()}
    assert got == {**{i: (10, 21, 1 if i in (10, 30) else 2) for i in range(10, 31)}, 5: (5, 2, 1), 90: (5, 2, 1)}
    assert link_jobs.link_groups(links.where("src < 0")).count() == 0
