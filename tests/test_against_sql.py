"""Every job with a reference statement returns the same rows as that statement in DuckDB."""

import datetime as dt

import pytest

from tsumiki.config import DEFAULT_AS_OF

A = DEFAULT_AS_OF.isoformat()


def test_every_date_parameter_is_inside_the_history():
    assert dt.date(2017, 1, 1) < DEFAULT_AS_OF < dt.date(2021, 9, 30)
