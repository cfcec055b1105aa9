"""Fixtures for the text operator tests."""

import pytest


@pytest.fixture
def own_shared_folder(tmp_path, monkeypatch):
    """Redirect the shared directory to an empty temporary one, so a test can inspect the files a job leaves behind."""
    (tmp_path / "shared").mkdir()
    monkeypatch.setattr(
        "touchline.workspace.shared_folder", lambda _: str(tmp_path / "shared")
    )
    return tmp_path / "shared"
