"""Reference SQL (DuckDB dialect) stating what several jobs return, over the raw tables by name.

Each file is named after the job it restates. ``{daily_bars}`` inside a file
stands for the daily-bars query of ``daily_bars.sql``, and ``{labels}`` for
the outcome labels of ``stock_outcome_labels.sql``, so the derived inputs are
written once. Tests run these statements in DuckDB and compare them with the
Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).parent
_FRAGMENTS = {"daily_bars": "daily_bars", "labels": "stock_outcome_labels", "rankings": "run_rankings",
              "scores": "signal_scores", "names": "member_names", "benchmark": "benchmark_returns",
              "index_closes": "index_closes"}


def _raw(name: str) -> str:
    return (_DIR / f"{name}.sql").read_text().strip().rstrip(";")


def load(name: str) -> str:
    """The statement of ``name`` with its fragments expanded."""
    text = _raw(name)
    for _ in range(4):
        for key, fragment in _FRAGMENTS.items():
            token = "{" + key + "}"
            if token in text:
                text = text.replace(token, f"({_raw(fragment)})")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))
