from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def large_archive(shared_tables) -> str:
    return str(shared_tables / "sf0.1")
