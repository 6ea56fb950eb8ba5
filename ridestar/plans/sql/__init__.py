"""Independent SQL (DuckDB dialect) stating what some reports return.

Each ``<report>.sql`` file reads the landed tables ``trip_log``,
``driver_roster``, ``ride_starts``, ``promo_rules`` and ``city_regions`` as views and
computes the report directly, so tests can compare the Spark job with an
independent formulation.  ``_typed.sql`` holds the shared typed reading as
common table expressions and is prepended to every query that uses it.
"""

from __future__ import annotations

from importlib import resources

PRELUDE = "_typed.sql"


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(name).read_text(encoding="utf-8")


def load(report: str) -> str:
    """The SQL of one report, with the shared typed reading prepended when it uses it."""
    body = _read(f"{report}.sql")
    if "-- uses: typed" not in body:
        return body
    rest = body.split("-- uses: typed", 1)[1].lstrip()
    prelude = _read(PRELUDE).rstrip()
    if rest[:6].upper() == "SELECT":
        prelude = prelude.rstrip(",")
    return prelude + "\n" + rest


def load_all() -> dict[str, str]:
    """Every report that has independent SQL, by name."""
    names = sorted(
        p.name[:-4]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
    return {n: load(n) for n in names}
