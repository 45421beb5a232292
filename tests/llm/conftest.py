from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def sample(data_folder: Path) -> str:
    """Return the directory of the 1,000-document sample corpus."""
    return str(data_folder / "sf0.01")
