"""Reference SQL (DuckDB dialect) stating what several queries return.

``model_layers.sql`` holds the model build as common table expressions
over ``raw_registrations``; each ``<query>.sql`` selects from those layers.
The tests run these statements in DuckDB over the same tables and compare
the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

def _text(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def statement(name: str) -> str:
    """The full statement for ``name``, with the model layers prepended."""
    body = _text(name).strip()
    if not body.lstrip().startswith("-- layered"):
        return body
    layers = _text("model_layers").strip()
    body = body.split("\n", 1)[1].strip()
    if body.upper().startswith("WITH "):
        return f"WITH {layers},\n{body[5:]}"
    # A body may add its own expressions after the layers with a leading comma.
    return f"WITH {layers}\n{body}"


def available() -> list[str]:
    names = [p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != "model_layers")
