"""Tests for the CLI, from dataset generation to reporting."""

import shutil

import pytest

from gapwise.cli import main


@pytest.mark.parametrize("option", ["--strategy top-k", "--k 0", "--missing-rate 1.5"])
def test_invalid_options_exit_before_writing_output(tmp_path, option):
    with pytest.raises(SystemExit):
        main(
            f"backtest-csv --input nowhere --target label --output {tmp_path} {option}".split()
        )
    assert not list(tmp_path.iterdir())
