"""Reference SQL queries for validating job output against a second engine.

Each job with an exact result has a file of the same name in the `sql` folder next to its code. The
queries use the DuckDB dialect and favour clarity over performance. They read the raw feeds by
name, and the cleaned feeds defined in `sources/cleaned_feeds.sql`.
"""

from pathlib import Path

_PACKAGE = Path(__file__).parent


def with_cleaned_feed_ctes(query: str) -> str:
    """Prepend the cleaned feed CTEs to a query to form a complete statement."""
    feed_ctes = (_PACKAGE / "sources" / "cleaned_feeds.sql").read_text(encoding="utf-8")
    return f"{feed_ctes}SELECT * FROM (\n{query}\n)"


def load_specs() -> dict[str, str]:
    """Load each reference query as a complete statement, keyed by job name."""
    files = sorted(_PACKAGE.rglob("sql/*.sql"))
    return {
        file.stem: with_cleaned_feed_ctes(file.read_text(encoding="utf-8"))
        for file in files
    }
