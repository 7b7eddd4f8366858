"""Reference SQL of the queries whose result SQL can state, gathered from the
operator modules that hold it next to each query (DuckDB dialect; the stored
tables are views under their own names)."""

from __future__ import annotations

from accesslens.operators import costs, errors, latency, object_usage, objects, provenance, quality

_MODULES = (quality, provenance, latency, errors, objects, object_usage, costs)


def oracle_statements() -> dict[str, str]:
    """Query name -> SQL, from every ``<NAME>_SQL`` constant of the modules."""
    out: dict[str, str] = {}
    for module in _MODULES:
        for attr, value in vars(module).items():
            if attr.endswith("_SQL") and not attr.startswith("_") and isinstance(value, str) and attr.isupper():
                name = attr[: -len("_SQL")].lower()
                if name in ("requests_view", "event_time", "busiest_container"):
                    continue
                out[name] = value
    return out
