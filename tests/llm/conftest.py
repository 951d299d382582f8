from __future__ import annotations

import pytest

from clickvalue.llm import packing, substring_dedup, tiles, words


@pytest.fixture
def tiny_limits(monkeypatch, configure) -> None:
    """Lower all size thresholds so that small inputs exercise the large-corpus code paths."""
    configure("spark.clickvalue.broadcastBytes", "0")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(words, "CHUNK_BYTES", 3000)
    monkeypatch.setattr(packing, "BUCKET_RECORDS", 100)
    monkeypatch.setattr(packing, "FAN_OUT", 32)
    monkeypatch.setattr(tiles, "CHUNK_CROWD", 3)
    monkeypatch.setattr(tiles, "BUCKET_CROWD", 12)
    monkeypatch.setattr(tiles, "BLOCK_SETS", 4)
    monkeypatch.setattr(tiles, "BUNDLE_BLOCKS", 3)
    monkeypatch.setattr(substring_dedup, "LANE_WORDS", 500)


@pytest.fixture(params=["production limits", "tiny limits"])
def any_limits(request) -> None:
    """Parametrize a test over the production and lowered size thresholds."""
    if request.param == "tiny limits":
        request.getfixturevalue("tiny_limits")
