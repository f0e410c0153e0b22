import pytest

from presslake.operators import rows


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch):
    """Run a test with both lookup join strategies: broadcast (for small tables) and salted (for large ones)."""
    if request.param == "salted":
        monkeypatch.setattr(rows, "BROADCAST_BYTES", -1)
        request.getfixturevalue("many_tasks")
