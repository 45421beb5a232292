"""Reference DuckDB SQL for the corpus queries, to the extent that SQL can express them.

The reference queries use brute-force comparisons with no regard for scale, which makes them an
independent correctness check. They read from views named after the tables.
"""

from pathlib import Path


def definition(name: str) -> str:
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")
