"""Tests for syncing the raw store from a publisher's directory."""

from pathlib import Path

import pytest

from hailmill.cli import main
from hailmill.jobs.sync import sync_store
from hailmill.sources import transfer

YEAR_2024 = range(2024, 2025)


def write_source_files(root, contents_by_month, dataset="fhvhv"):
    year_dir = Path(root, "raw-data", dataset, "2024")
    year_dir.mkdir(parents=True)
    for month, content in contents_by_month.items():
        (year_dir / f"{month:02d}.parquet").write_bytes(content)
    return year_dir


def read_file_contents(year_dir):
    return {int(path.stem): path.read_bytes() for path in year_dir.glob("*.parquet")}


@pytest.fixture
def folders(tmp_path):
    return str(tmp_path / "the publisher"), str(tmp_path / "the store")


def test_fetches_only_missing_and_undersized_files_unless_forced(spark, folders):
    # The contents are dummy data, not valid Parquet; only their sizes and bytes matter.
    old, new = b"old" * 4, bytes(range(256))
    write_source_files(folders[0], {1: new, 2: new, 3: new, 4: b"short"})
    store_dir = write_source_files(folders[1], {1: old, 2: b"cut", 4: b"cut", 5: old})

    def run_sync(**options):
        return sync_store(
            spark, *folders, years=YEAR_2024, min_bytes=12, pause_seconds=0, **options
        )

    files_df = (
        run_sync()
        .files.filter("month < 7")
        .select("month", "found", "outcome", "tries")
    )
    assert sorted(files_df.collect()) == [
        (1, "valid", "skipped", 0),
        (2, "too_small", "ok", 1),
        (3, "missing", "ok", 1),
        (4, "too_small", "failed", 3),
        (5, "valid", "skipped", 0),
        (6, "missing", "not_found", 1),
    ]
    assert read_file_contents(store_dir) == {1: old, 2: new, 3: new, 4: b"cut", 5: old}
    assert run_sync().outcomes == {"ok": 0, "skipped": 4, "not_found": 7, "failed": 1}
    assert run_sync(force=True).outcomes == {
        "ok": 3,
        "skipped": 0,
        "not_found": 8,
        "failed": 1,
    }
    assert read_file_contents(store_dir) == {1: new, 2: new, 3: new, 4: b"cut", 5: old}


def test_retries_truncated_transfer(tmp_path, monkeypatch):
    source = tmp_path / "source"
    target = tmp_path / "target"
    read_sizes = iter([60, 100])
    source.write_bytes(b"x" * 100)
    monkeypatch.setattr(
        transfer.shutil,
        "copyfileobj",
        lambda src, dst, _: dst.write(src.read(next(read_sizes))),
    )
    fetch = transfer.FileTransfer(min_bytes=50, tries=3, pause_seconds=0).fetch
    assert fetch(source.as_uri(), target.as_uri(), tmp_path.as_uri()) == ("ok", 2, None)
    assert target.read_bytes() == source.read_bytes()


def test_cli_syncs_multiple_datasets_into_empty_store(spark, folders, capsys):
    for dataset in ("green", "yellow"):
        write_source_files(folders[0], {1: b"whole"}, dataset)
    options = "--datasets green yellow --first-year 2024 --last-year 2024 --min-bytes 5".split()
    assert (
        main(["sync", "--publisher", folders[0], "--root", folders[1], *options]) == 0
    )
    assert "'ok': 2, 'skipped': 0, 'not_found': 22" in capsys.readouterr().out
