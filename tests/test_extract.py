"""Tests for source extraction, watermarks and the Bronze catalog. Invalid watermarks are synthetic."""

from dataclasses import replace
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from patronage.sources.bronze import (
    INITIAL_WATERMARK,
    register_archive,
    read_watermark,
    create_sandbox,
)
from patronage.sources.lake import Lake
from patronage.tables import BRONZE_CALENDAR, BRONZE_LINES
from tests.builders import line, option, write_archive
from tests.comparing import values

TONIGHT = "20240715T030000"
TOMORROW = "20240716T030000"
WATERMARK = datetime(2024, 7, 1, 12, tzinfo=UTC)


@pytest.fixture
def marked_lake(lake, tmp_path) -> Lake:
    watermarks = {"order_items": '{"last_watermark": "2024-07-01 12:00:00"}'}
    register_archive(
        lake, write_archive(tmp_path / "archive", [line()], marks=watermarks)
    )
    return lake


@pytest.mark.parametrize(
    "marks, expected",
    [
        ({"order_items": '{"last_watermark": "2024-07-01T12:00:00Z"}'}, WATERMARK),
        ({"order_items": '{"last_watermark": "2024-07-01'}, INITIAL_WATERMARK),
        ({"order_items": '{"last_watermark": "NaT"}'}, INITIAL_WATERMARK),
        (
            {"ORDER_ITEMS": '{"last_watermark": "2024-07-01T12:00:00Z"}'},
            INITIAL_WATERMARK,
        ),
    ],
)
def test_missing_or_invalid_watermark_falls_back_to_initial(
    spark, tmp_path, marks, expected
):
    assert (
        read_watermark(
            create_sandbox(spark, write_archive(tmp_path, marks=marks)), BRONZE_LINES
        )
        == expected
    )


def test_registering_missing_archive_raises(lake, tmp_path):
    with pytest.raises(FileNotFoundError):
        register_archive(lake, tmp_path / "nowhere")
