"""Tests for input schema validation in streaming jobs."""

import pytest
from bookvalue.sources.schemas import TABLES
from bookvalue.sources.tables import MissingColumnsError
from bookvalue.streaming import cross_sell
from bookvalue.streaming.feed import FileFeed
from tests import samples


def test_rejects_feed_with_missing_columns(spark, tmp_path):
    samples.write(
        tmp_path / "landing" / "0.parquet", TABLES["branches"], samples.BRANCHES
    )
    with pytest.raises(MissingColumnsError, match="contact_id"):
        cross_sell.track_uptake(
            spark, FileFeed(str(tmp_path / "landing")), str(tmp_path / "out")
        )
