"""The command-line runner."""

from __future__ import annotations

import pytest

from logscope.__main__ import job_settings, jobs, main


def test_jobs_take_a_session_and_a_table_folder():
    names = jobs()
    for expected in ("region_kpis", "ip_range_join", "bid_log_load_quality", "teacher_top3_per_subject"):
        assert expected in names
    assert "write_region_counts" not in names


def test_list_prints_job_names(capsys):
    assert main(["--list"]) == 0
    assert "region_kpis" in capsys.readouterr().out.split()


def test_settings_reach_the_job_by_name():
    top = jobs()["top_client_addresses"]
    assert job_settings(top, ["k=5"]) == {"k": 5}
    assert job_settings(jobs()["region_kpis"], ["db_url=jdbc:x;create=true"]) == {"db_url": "jdbc:x;create=true"}
    for wrong in ("spark=1", "k"):
        with pytest.raises(ValueError, match="NAME=VALUE"):
            job_settings(top, [wrong])
