from pathlib import Path

import pytest

from marginfold import cli


@pytest.fixture(autouse=True)
def existing_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "session_builder", lambda name: spark.builder)


def test_help_and_readme_list_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    texts = capsys.readouterr().out, (
        Path(__file__).parents[1] / "README.md"
    ).read_text("utf-8")
    assert [
        name for name in cli.discover_jobs() if not all(name in text for text in texts)
    ] == []
