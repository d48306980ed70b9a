"""Tests for table and model storage, the shared directory and the CLI."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from lendlens import cli
from lendlens.errors import TooManyRowsError
from lendlens.runtime import get_cache_dir, collect_bounded, get_shared_dir
from lendlens.sources import models
from tests.support import JOBS


def test_new_version_preserves_previous_version(spark, store):
    first_df = store.write("numbers", spark.range(2))
    store.write("numbers", spark.range(5))
    assert (
        first_df.count(),
        store.read("numbers").count(),
        store.read_all("numbers", "id long").count(),
    ) == (2, 5, 7)


def test_writing_same_version_is_idempotent(spark, store):
    for _ in range(2):
        store.write("batch", spark.range(3), version=4)
    assert store.has("batch", 4) and not store.has("batch", 3)
    assert store.read_all("batch", "id long").count() == 3


def test_incomplete_write_is_ignored(store):
    (Path(store.path("numbers")) / "00000000-deadbeef").mkdir(parents=True)
    assert not store.has("numbers")
    with pytest.raises(FileNotFoundError):
        store.read("numbers")


@pytest.mark.parametrize(
    ("module", "name"), [("subprocess", "Popen"), ("lendlens.cli", "main")]
)
def test_model_load_rejects_non_model_classes(spark, tmp_path, module, name):
    (tmp_path / "model.json").write_text(
        json.dumps({"module": module, "class": name, "fields": {}})
    )
    with pytest.raises(ValueError):
        models.load(spark, str(tmp_path))


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(TooManyRowsError):
        collect_bounded(spark.range(11), 10, "rows")


def test_cluster_requires_configured_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_local_sessions_without_shared_dir_use_same_cache_dir():
    contexts = [
        SimpleNamespace(master="local[2]", getCheckpointDir=lambda path=path: path)
        for path in ("/one", "/two")
    ]
    assert (
        len(
            {
                get_cache_dir(SimpleNamespace(conf={}, sparkContext=context))
                for context in contexts
            }
        )
        == 1
    )


def test_cli_lists_every_job_with_summary(capsys):
    cli.main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == sorted(JOBS)
    assert all(line.endswith(".") for line in lines)
