"""DuckDB statements that state the expected result of the reports.

Each ``<report>.sql`` file sits beside the module that computes the report and
reads the input tables as views named ``business``, ``checkin``, ``inspection``
and ``business_feed``.  The tests run them over the same tables and compare.
Reports without an exact expected result (approximate sketches, ZIP archives,
streams over archives) have no statement.
"""

from __future__ import annotations

from importlib import resources

_FOLDERS = ("operators", "plans", "sources", "streaming")


def reference_sql() -> dict[str, str]:
    """Report name to DuckDB SQL."""
    root = resources.files("hoodlens")
    statements: dict[str, str] = {}
    for folder in _FOLDERS:
        for entry in sorted((root / folder).iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                statements[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    # A report's name in braces stands for its statement.
    for name, text in statements.items():
        for other in statements:
            text = text.replace("{" + other + "}", statements[other])
        statements[name] = text
    return statements
