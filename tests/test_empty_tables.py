"""Jobs that do not fit on labelled data also handle empty input tables."""

import shutil

import pytest

from marginfold import passengers
from marginfold.plans import features
from marginfold.sources.tables import InputTable
from marginfold.streaming.manifests import stream_csv_upsert, stream_update_model
from tests.helpers import to_sorted_rows, write_table


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for table in vars(passengers).values():
        if isinstance(table, InputTable):
            write_table(data_dir, table, [])
    for table in (passengers.SAVED_MODELS, passengers.SUPPORT_VECTORS):
        shutil.copyfile(table.path(small_dir), table.path(data_dir))
    return data_dir


def test_streams_start_with_empty_input_directory(spark, tmp_path):
    input_dir = tmp_path / "in"
    input_dir.mkdir()
    assert stream_csv_upsert(spark, str(input_dir), tmp_path / "out").isEmpty()
    assert to_sorted_rows(
        stream_update_model(spark, str(input_dir)).select("action", "n_rows")
    ) == [("wait", 0)]

    (input_dir / "first.csv").write_text("PassengerId\n007\n")
    assert to_sorted_rows(
        stream_csv_upsert(spark, str(input_dir), tmp_path / "out").select(
            "passenger_id"
        )
    ) == [("007",)]
