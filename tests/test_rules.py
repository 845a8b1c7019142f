"""Tests for rule configuration, both in code and through CLI options."""

from datetime import timedelta
from decimal import Decimal

import pytest

from cardsieve import Rules
from cardsieve.cli import Commands, build_parser


@pytest.mark.parametrize(
    "settings",
    [
        {"batch_window": timedelta(0)},
        {"live_window": timedelta(minutes=-1)},
        {"count_threshold": -1},
        {"allowed_lateness": timedelta(seconds=-1)},
        {"max_time_ahead": timedelta(seconds=-1)},
    ],
)
def test_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        Rules(**settings)


def test_cli_options_override_only_specified_settings():
    command = "detect-batch --tables t --output o --amount-threshold 499.99 --batch-window 0.5 --max-time-ahead 10"

    assert Commands(None, build_parser().parse_args(command.split())).rules == Rules(
        amount_threshold=Decimal("499.99"),
        batch_window=timedelta(seconds=30),
        max_time_ahead=timedelta(minutes=10),
    )
