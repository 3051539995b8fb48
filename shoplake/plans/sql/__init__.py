"""DuckDB statements that state what some reports return, as checks.

Each ``<report>.sql`` is one SELECT over the landed line tables, registered
as views named ``order_lines``, ``event_lines`` and ``delivery_failures``.
It may use the shared typed and silver layers of ``typed_orders.sql`` and
``typed_events.sql`` and the helpers of ``page_keys.sql`` and
``customer_keys.sql``; :func:`statement` prefixes them.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_LAYERS = ["typed_orders", "typed_events", "page_keys", "customer_keys"]


def _body(name: str) -> str:
    text = (_HERE / f"{name}.sql").read_text()
    return "\n".join(line for line in text.splitlines() if not line.startswith("--")).strip()


def reports() -> list[str]:
    """Names of the reports that have a statement."""
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem not in _LAYERS)


def statement(name: str) -> str:
    """The full DuckDB statement for report ``name``."""
    layers = ",\n".join(_body(n) for n in _LAYERS)
    return f"WITH {layers}\n{_body(name)}"
