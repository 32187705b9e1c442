"""An interrupted publish leaves readers with either the old or the new output, never a missing one."""

from contextlib import suppress
from itertools import count
from pathlib import Path

import pytest
from cityhum.sources import filesystem
from cityhum.sources.outputs import resolve_output_path, publishing, publishing_file


def publish_text(spark, path: Path, text: str) -> None:
    with publishing(spark, str(path)) as staging_dir:
        filesystem.create_text(spark, staging_dir, "note.txt", text)


def read_published_text(spark, path: Path) -> str | None:
    resolved_path = resolve_output_path(spark, str(path))
    return resolved_path and filesystem.read_text(spark, f"{resolved_path}/note.txt")


def intercept_renames(patch: pytest.MonkeyPatch, before_rename) -> None:
    """Call `before_rename` with the target path before each rename. Every publish step commits via a rename."""
    original_rename = filesystem.rename

    def rename_with_hook(spark, source, target):
        before_rename(target)
        original_rename(spark, source, target)

    patch.setattr(filesystem, "rename", rename_with_hook)


def interrupt_if(condition: bool) -> None:
    if condition:
        raise KeyboardInterrupt


@pytest.mark.parametrize("old", [None, "old"])
def test_publish_is_atomic_when_interrupted_at_any_step(
    spark, tmp_path, monkeypatch, old
):
    observed_texts = []
    for interrupt_step in range(6):
        path, step_counter = tmp_path / str(interrupt_step) / "output", count()
        if old:
            publish_text(spark, path, old)
        with monkeypatch.context() as patch, suppress(KeyboardInterrupt):
            intercept_renames(
                patch, lambda _: interrupt_if(next(step_counter) == interrupt_step)
            )
            publish_text(spark, path, "new")
        observed_texts.append(read_published_text(spark, path))
        assert (
            observed_texts[-1] is None
            or (path / "note.txt").read_text() == observed_texts[-1]
        )
        publish_text(spark, path, "next")
        assert read_published_text(spark, path) == "next"
    assert observed_texts == (
        [old] * 4 + ["new"] * 2 if old else [None] * 3 + ["new"] * 3
    )


def test_read_only_reader_gets_staged_output_and_next_run_restores_path(
    spark, tmp_path, monkeypatch
):
    def deny_output_rename(target: str) -> None:
        if target.endswith("/output"):
            raise PermissionError(target)

    path = tmp_path / "output"
    publish_text(spark, path, "old")
    with monkeypatch.context() as patch:
        intercept_renames(patch, deny_output_rename)
        with pytest.raises(PermissionError):
            publish_text(spark, path, "new")
        assert read_published_text(spark, path) == "new" and not path.exists()
    with pytest.raises(KeyboardInterrupt), publishing(spark, str(path)):
        raise KeyboardInterrupt
    assert (path / "note.txt").read_text() == "new"


def test_publish_succeeds_when_reader_completes_final_rename(
    spark, tmp_path, monkeypatch
):
    path = tmp_path / "output"
    observed_texts = []
    call_counter = count()

    def read_before_final_rename(target: str) -> None:
        if target.endswith("/output") and not next(call_counter):
            observed_texts.append(read_published_text(spark, path))

    publish_text(spark, path, "old")
    intercept_renames(monkeypatch, read_before_final_rename)
    publish_text(spark, path, "new")
    assert observed_texts == [read_published_text(spark, path)] == ["new"]


def test_slower_concurrent_publish_fails_without_overwriting_output(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing(spark, str(tmp_path / "output")):
        publish_text(spark, tmp_path / "output", "faster")
    assert read_published_text(spark, tmp_path / "output") == "faster"


def test_publishing_file_does_not_overwrite_directory(spark, tmp_path):
    with pytest.raises(FileExistsError), publishing_file(spark, str(tmp_path)):
        pass
