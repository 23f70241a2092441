"""Fault injection helpers that simulate job crashes and detect unexpected file access."""

from contextlib import contextmanager

import pytest


@contextmanager
def stopped_at(owner, name, after=lambda *_: None):
    """Replace ``owner.name`` with a stub that calls ``after`` and raises. Assert the block fails with that error."""

    def failing_stub(*args):
        after(*args)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, name, failing_stub)
        yield


@contextmanager
def unreadable(folder):
    """Temporarily corrupt existing Parquet files under ``folder`` to verify the block neither reads nor replaces them."""
    originals = {path: path.read_bytes() for path in folder.rglob("*.parquet")}
    corrupt_bytes = b"made up to fail any read"
    assert originals
    for path in originals:
        path.write_bytes(corrupt_bytes)
    yield
    for path, content in originals.items():
        assert path.read_bytes() == corrupt_bytes
        path.write_bytes(content)
