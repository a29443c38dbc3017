import pytest

from creditloom.concurrency import map_concurrently
from creditloom.jobs.training import train
from creditloom.sources.deliveries import Delivery
from creditloom.sources.filesystem import exists
from creditloom.sources.scratch import (
    create_app_temp_dir,
    create_scoped_temp_dir,
    scratch_scope,
    shared_folder,
)
from tests.applicants import APPLICATIONS, FILE_BODIES
from tests.support import make_files_df


@pytest.fixture
def shared(spark, tmp_path, monkeypatch):
    """Use a per-test directory for scratch tables. Checkpoints stay in the session directory, which other tests may use."""
    shared_folder(spark)
    monkeypatch.setattr(
        "creditloom.sources.scratch.shared_folder",
        lambda spark: str(tmp_path / "shared"),
    )
    return tmp_path / "shared"


def _make_delivery(spark, bodies=FILE_BODIES) -> Delivery:
    return Delivery(*(make_files_df(spark, [body]) for body in bodies))


def test_scratch_scope_removes_only_its_own_temp_dirs(spark):
    before_dir = create_scoped_temp_dir(spark, "before")
    with scratch_scope():
        outer_dir = create_scoped_temp_dir(spark, "outer")
        with scratch_scope():
            inner_dirs = map_concurrently(
                spark,
                lambda label: create_scoped_temp_dir(spark, label),
                ["one", "two"],
            )
            app_dir = create_app_temp_dir(spark, "lasting")
            assert all(exists(spark, path) for path in inner_dirs)
        assert exists(spark, outer_dir) and not any(
            exists(spark, path) for path in inner_dirs
        )
    after_dir = create_scoped_temp_dir(spark, "after")
    assert not exists(spark, outer_dir) and all(
        exists(spark, path) for path in (before_dir, app_dir, after_dir)
    )


def test_scratch_scope_cleans_up_on_exception(spark):
    with pytest.raises(ZeroDivisionError), scratch_scope():
        temp_dir = create_scoped_temp_dir(spark, "failed")
        raise ZeroDivisionError
    assert not exists(spark, temp_dir)
