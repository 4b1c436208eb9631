"""Reference SQL (DuckDB dialect) stated beside the jobs it checks.

Each ``.sql`` file next to a job module states, over the user tables registered as views
under their own names, the rows that job returns. Tests run both and compare.
"""

from __future__ import annotations

from importlib import resources


def load(package: str, name: str) -> str:
    """Text of ``<name>.sql`` in ``package`` (for example ``ferry.plans``)."""
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available(package: str) -> dict[str, str]:
    """All reference SQL files of a package, by name."""
    out = {}
    for entry in resources.files(package).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out
