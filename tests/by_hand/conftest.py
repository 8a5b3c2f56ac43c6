import pytest

from tallyward.jobs import get_jobs, get_year_end_jobs

JOBS = get_jobs() | get_year_end_jobs()


@pytest.fixture
def run(spark, folder_of):
    """Return a function that runs a job on clinic data, optionally selects columns, and sorts the rows nulls first."""

    def run_job(job_name, clinic, *columns, **options):
        result = (
            JOBS[job_name](spark, folder_of(clinic.tables), **options)
            .select(*columns or "*")
            .collect()
        )
        return sorted(
            map(tuple, result),
            key=lambda row: [(value is not None, value) for value in row],
        )

    return run_job
