"""Tests for resumable training, which reuses completed work only if examples and config are unchanged."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pytest

from factorloom import cli
from factorloom.settings import BoostingConfig, TrainingConfig
from tests.support import collect_sorted_tuples

FAST_TRAINING_CONFIG = TrainingConfig(
    label_gap_days=1, n_shuffles=1, boosting=BoostingConfig(max_rounds=2)
)


def write_parquet(df, path):
    df.write.parquet(path)
    return path


def test_cli_passes_embargo_config_to_training(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        cli, "train_under_embargo", lambda *args: calls.append(args) or spark.range(0)
    )
    command = (
        "train-embargoed --factors f --model-dir m --baseline b --horizon 9 --n-folds 2"
    )
    assert cli.main(command.split(), spark) == 0
    assert calls == [(spark, "f", "m", TrainingConfig(n_folds=2, embargo_rows=9), "b")]
