"""Tests for the command-line interface."""

import pytest

from platewise import cli
from tests.support import InputTables, collect_tuples


def test_options_match_job_parameters():
    options = cli.build_parser().parse_args(
        "collect_sites --data-dir in --out-dir out --all-sites".split()
    )
    assert (options.data_dir, options.out_dir, options.site, options.all_sites) == (
        "in",
        "out",
        None,
        True,
    )
    with pytest.raises(SystemExit):
        cli.build_parser().parse_args(["navermap_reviews", "--min-count", "5"])


def test_help_lists_every_job():
    usage = cli.build_parser().format_help()
    assert all(name in usage for name in cli.JOBS)


def test_runs_job_with_options_and_writes_result(spark, tmp_path, out):
    load_rounds = [
        {"site": "kakaomap", "run_id": 1, "snapshot_seq": seq, "n_new": 3}
        for seq in range(4)
    ]
    InputTables.create(tmp_path, load_rounds=load_rounds)
    cli.main(
        [
            "cutoff_on_growth",
            "--data-dir",
            str(tmp_path),
            "--target",
            "5",
            "--result-dir",
            out.path,
        ]
    )
    assert collect_tuples(spark.read.parquet(out.path)) == [(1, 1, "target", 6, 2)]
