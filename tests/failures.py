"""Fault injection helpers that crash a job at a chosen point."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter


class SimulatedCrash(Exception):
    def __init__(self) -> None:
        super().__init__("simulated crash")


@contextmanager
def _patch_and_expect_crash(
    owner: object, name: str, replacement: object
) -> Iterator[None]:
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(owner, name, replacement)
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="simulated crash"
        ):
            yield


def crash_after(owner: object, name: str):
    """Inject a crash right after the first call to `owner.name` completes. The `with` block must raise it."""
    original = getattr(owner, name)

    def call_then_crash(*args, **kwargs):
        original(*args, **kwargs)
        raise SimulatedCrash

    return _patch_and_expect_crash(owner, name, call_then_crash)


def crash_before_commit():
    """Inject a crash after a micro-batch is processed but before it is committed to the checkpoint.

    The stream in the `with` block must fail with this crash.
    """
    original = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, process_batch):
        def process_then_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise SimulatedCrash

        return original(writer, process_then_crash)

    return _patch_and_expect_crash(
        DataStreamWriter, "foreachBatch", foreach_batch_with_crash
    )


def crash_before(
    owner: object, name: str, predicate: Callable[..., bool] = lambda *args: True
):
    """Inject a crash just before the first call to `owner.name` whose arguments satisfy `predicate`.

    The `with` block must raise it.
    """
    original = getattr(owner, name)

    def crash_on_match(*args):
        if predicate(*args):
            raise SimulatedCrash
        return original(*args)

    return _patch_and_expect_crash(owner, name, crash_on_match)


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Corrupt the files for the duration of the `with` block, so that any job that reads one fails."""
    contents = {path: path.read_bytes() for path in paths}
    assert contents
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        assert path.exists()
        path.write_bytes(content)
