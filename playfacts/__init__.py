"""Tournament game analytics on Spark.

Turns a raw log of tournament events (joins, finishes, room closes, reward
claims, purchases and app events) into three fact tables -- one row per game,
per room and per player-day -- keeps them current with partition overwrites,
keyed upserts and Structured Streaming, and checks them for missing and
duplicate keys.  Every job is a Spark DataFrame plan; nothing is collected to
the driver except small control tables (run schedules, touched dates).
"""

from playfacts.functions.kinds import CLAIM, CLOSE, FINISH, JOIN, PURCHASE

__all__ = ["JOIN", "FINISH", "CLOSE", "CLAIM", "PURCHASE"]


def query_sql(name: str, **params) -> str:
    """Check SQL (DuckDB dialect) stating what query ``name`` returns.

    The files sit beside the code that computes each query and read the input
    tables as views named after them (``game_events``, ``refresh_runs``,
    ``event_upload_lines``).  ``$name`` placeholders take ``params``; an
    ``@other(rel)`` reference expands to the SQL of query ``other`` as a
    subquery reading relation ``rel`` in place of ``game_events``.  Tests run
    these to check the Spark plans.
    """
    import re
    from pathlib import Path
    from string import Template

    root = Path(__file__).parent
    hits = sorted(root.glob(f"*/{name}.sql"))
    if not hits:
        raise KeyError(name)
    text = Template(hits[0].read_text()).safe_substitute(
        {k: str(v) for k, v in params.items()}
    )

    def expand(match):
        inner = query_sql(match.group(1), **params)
        inner = re.sub(r"\bgame_events\b", match.group(2), inner)
        body = "\n".join(l for l in inner.splitlines() if not l.lstrip().startswith("--"))
        return f"({body})"

    return re.sub(r"@(\w+)\((\w+)\)", expand, text)
