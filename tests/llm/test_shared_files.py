"""Test atomic writes: a failed task exposes no partial file, and a retry commits the full file."""

import pytest

from mailsift.llm.shared_files import create_file, open_file


def test_only_completed_writes_are_visible(tmp_path):
    uri = (tmp_path / "part").as_uri()
    with pytest.raises(InterruptedError), create_file(uri) as stream:
        stream.write(b"wh")
        raise InterruptedError
    assert not list(tmp_path.glob("[!.]*"))

    with create_file(uri) as straggler, create_file(uri) as speculative:
        straggler.write(b"whole")
        speculative.write(b"whole")
    assert [file.name for file in tmp_path.glob("[!.]*")] == ["part"]
    assert open_file(uri).read() == b"whole"
