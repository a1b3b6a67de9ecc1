"""DuckDB statements that state what several jobs return, over the raw tables
registered as views named ``loan_export``, ``repayment_export`` and
``monitoring_log``. They serve as independent checks of the Spark jobs."""

from __future__ import annotations

from importlib import resources

SHARED = "typed_exports"


def _read(name: str) -> str:
    return resources.files("featurelake.plans").joinpath("sql", f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """The complete statement for ``name``, with the shared typed-table definitions."""
    shared = "\n".join(
        line for line in _read(SHARED).splitlines() if not line.lstrip().startswith("--")
    )
    body = _read(name)
    if body.lstrip().upper().startswith("WITH "):
        # The statement's own definitions follow the shared ones.
        body = ",\n" + body.lstrip()[5:]
    return f"WITH {shared}\n{body}"


def available() -> list[str]:
    folder = resources.files("featurelake.plans").joinpath("sql")
    return sorted(
        p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql") and p.name[:-4] != SHARED
    )
