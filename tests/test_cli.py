"""The command line lists the jobs and runs one."""

from __future__ import annotations

import os

from tidemark.__main__ import main
from tidemark.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert all(name in out for name in JOBS)


def test_tick_report_over_tick_files(scratch, capsys):
    folder = os.path.join(scratch, "ticks")
    os.makedirs(folder)
    with open(os.path.join(folder, "run-1.json"), "w", encoding="utf-8") as fh:
        fh.write('[\n{"Timestamp": "2024-03-01 23:40:00", "Behaviour": "Up", "Price": 100},\n')
        fh.write('{"Timestamp": "2024-03-01 23:49:59", "Behaviour": "Down", "Price": 103}\n]\n')
    assert main(["tick-report", "--ticks", folder]) == 0
    out = capsys.readouterr().out
    assert "23:40" in out and "101.5" in out
