"""DuckDB SQL stating what some jobs return, used to test them.

Each ``.sql`` file in this folder is named for what it computes. Files whose
name starts with ``_`` are shared common table expressions that the others
build on; ``oracle_queries`` prefixes them. The SQL reads the tables under
their own names (``gov_registry``, ``purchase_orders``, ...).
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def _read(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    """Job name -> complete DuckDB SQL."""
    base = {p.stem: p.read_text() for p in _HERE.glob("_*.sql")}
    out = {}
    for p in sorted(_HERE.glob("[!_]*.sql")):
        text = p.read_text()
        needs = [line[len("-- uses "):].strip() for line in text.splitlines() if line.startswith("-- uses ")]
        if needs:
            ctes = ",\n".join(base[n].strip().rstrip(";") for n in needs)
            out[p.stem] = f"WITH {ctes}\n{_strip_uses(text)}"
        else:
            out[p.stem] = text
    return out


def _strip_uses(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.startswith("-- uses "))
