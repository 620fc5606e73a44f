"""End-to-end CLI tests, from CSV input to CSV report output."""

import pytest

from martwright.cli import find_jobs, main
from martwright.reports.flat import export_flat_sales
from tests.builders import line, record


def test_every_job_is_listed_with_a_summary(capsys):
    main(["jobs"])
    listed_jobs = [
        entry.split(maxsplit=1) for entry in capsys.readouterr().out.splitlines()
    ]
    assert [name for name, _ in listed_jobs] == list(find_jobs())
    assert "run_nightly_batch" in find_jobs()


def test_error_names_unsupported_job_option(spark, empty):
    with pytest.raises(SystemExit, match="check_primary_keys .* 'target'"):
        main(["run", empty, "check_primary_keys", "--target", "elsewhere"])
