"""Tests for reading and writing CSV files on disk."""

import csv
import gzip
import math
from pathlib import Path

import pandas as pd
import pytest
from marginfold.plans.manifests_sql import REJECTED_LINES
from marginfold.runtime import get_shared_dir
from marginfold.streaming.manifests import stream_csv_upsert
from tests.awkward import MANIFESTS
from tests.helpers import settings, write_manifests

MANIFEST_LINES = pd.DataFrame(
    [
        (name, line_no, text)
        for name, lines in MANIFESTS.items()
        for line_no, text in enumerate(lines, 1)
    ],
    columns=["file_name", "line_no", "line_text"],
)


def test_stream_cleans_up_staging_tables(spark, tmp_path):
    write_manifests(tmp_path / "in", MANIFEST_LINES)
    paths_before = set(Path(get_shared_dir(spark)).glob("*/stage-*"))
    stream_csv_upsert(spark, str(tmp_path / "in"), tmp_path / "out")
    assert set(Path(get_shared_dir(spark)).glob("*/stage-*")) == paths_before
