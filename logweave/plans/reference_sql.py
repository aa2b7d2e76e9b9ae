"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each ``<name>.sql`` file beside the jobs computes a job's result directly
over the stored tables, registered as views under their table names. Tests
run both and compare. Two placeholders stand for the table of Unicode decimal
digits, which is derived from the Unicode database rather than written out.
"""

from __future__ import annotations

from pathlib import Path

from logweave.functions.text import _decimal_digit_map

# Batch jobs keep their SQL beside them in plans/, streaming jobs in streaming/.
_FOLDERS = [Path(__file__).parent, Path(__file__).parent.parent / "streaming"]


def _files() -> dict[str, Path]:
    return {p.stem: p for folder in _FOLDERS for p in folder.glob("*.sql")}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_files())


def reference_sql(name: str) -> str:
    """The reference SQL of a job, placeholders filled in."""
    text = _files()[name].read_text()
    src, dst = _decimal_digit_map()
    return text.replace("{digits_from}", src).replace("{digits_to}", dst)
