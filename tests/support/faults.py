"""Fault injection helpers that make a job fail at a chosen point."""

import itertools
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import pytest

from cartload.storage import staging
from cartload.storage.location import Location


@contextmanager
def stopping_at(owner: object, function: str, call: int = 1) -> Iterator[None]:
    """Patch the function to raise from its ``call``-th call on, and assert that the block raises."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def call_or_fail(*args, **kwargs):
        if next(call_counter) >= call:
            raise OSError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, function, call_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


@contextmanager
def stopping_at_move(move: int, half_made: bool = False) -> Iterator[None]:
    """Fail a commit from its ``move``-th move on, counting moves in all tasks and metadata moves.

    If ``half_made`` is set, a failing move first copies one file to simulate a non-atomic
    rename on an object store.
    """
    counter_dir = Path(tempfile.mkdtemp(prefix="moves-"))
    original_move_file = staging.move_file
    original_move_to = Location.move_to

    def count_move_or_fail(source: Path, destination: Path) -> None:
        for move_number in range(1, move):
            with suppress(FileExistsError):
                return (counter_dir / str(move_number)).mkdir()
        for first_file in sorted(source.iterdir())[:1] if source.is_dir() else [source]:
            if half_made:
                target = destination / first_file.relative_to(source)
                target.parent.mkdir(parents=True, exist_ok=True)
                target.write_bytes(first_file.read_bytes())
        raise OSError("stopped by the test")

    def patched_move_file(source_fs, source_path, target_fs, target_path) -> None:
        count_move_or_fail(
            Path(source_fs.base_path, source_path),
            Path(target_fs.base_path, target_path),
        )
        original_move_file(source_fs, source_path, target_fs, target_path)

    def patched_move_to(source: Location, target: Location) -> None:
        count_move_or_fail(
            *(Path(loc.uri.removeprefix("file:")) for loc in (source, target))
        )
        original_move_to(source, target)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(staging, "move_file", patched_move_file)
        patch.setattr(Location, "move_to", patched_move_to)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def corrupt_parquet_rows(path: Path) -> None:
    """Corrupt a Parquet file's data pages but keep its footer statistics, so only row reads fail."""
    content = path.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    path.write_bytes(
        content[:4]
        + b"\xff" * (len(content) - footer_size - 4)
        + content[-footer_size:]
    )
    path.with_name(f".{path.name}.crc").unlink(missing_ok=True)
