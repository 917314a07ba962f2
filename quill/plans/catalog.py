"""Finds jobs that carry a reference SQL statement.

A job ``name`` in the subpackage ``quill.plans.<group>`` may have a DuckDB
statement ``<group>/<name>.sql`` beside it that states the same result over
the same tables (registered as views under their names).  Tests run both and
compare them.
"""

from __future__ import annotations

import importlib
import os

_HERE = os.path.dirname(os.path.abspath(__file__))


def reference_sql() -> dict[str, str]:
    """Job name to reference SQL text, for every job that has one."""
    out: dict[str, str] = {}
    for group in sorted(os.listdir(_HERE)):
        folder = os.path.join(_HERE, group)
        if not os.path.isdir(folder) or group.startswith("_"):
            continue
        for fname in sorted(os.listdir(folder)):
            if fname.endswith(".sql"):
                with open(os.path.join(folder, fname), encoding="utf-8") as fh:
                    out[fname[:-4]] = fh.read()
    return out


def job(name: str):
    """The job function ``name`` from whichever plan group defines it."""
    for group in sorted(os.listdir(_HERE)):
        folder = os.path.join(_HERE, group)
        if os.path.isdir(folder) and os.path.exists(os.path.join(folder, "__init__.py")):
            module = importlib.import_module(f"quill.plans.{group}")
            if hasattr(module, name):
                return getattr(module, name)
    raise KeyError(name)
