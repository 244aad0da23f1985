"""Access to the DuckDB statements kept beside the operators.

Each ``<name>.sql`` file states, over the layer tables as named views
(``bronze_readings``, ``silver_readings``, ``gold_windows``,
``landing_files``), what the operator of the same name returns. They serve as
independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Subpackages that hold statement files.
_PACKAGES = ["plantpulse.operators", "plantpulse.plans", "plantpulse.sources", "plantpulse.streaming"]


def statements() -> dict[str, str]:
    """All statements by name."""
    found: dict[str, str] = {}
    for package in _PACKAGES:
        root = resources.files(package)
        for entry in sorted(root.iterdir(), key=lambda p: p.name):
            if entry.name.endswith(".sql"):
                found[entry.name[: -len(".sql")]] = entry.read_text(encoding="utf-8")
    return found


def statement(name: str) -> str:
    """One statement by name."""
    return statements()[name]
