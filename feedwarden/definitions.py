"""Reference SQL definitions of the jobs, in DuckDB's dialect.

Each lives in the `sql` folder next to its job and is an independent implementation that tests
compare the job against. A first line `-- uses: a, b` lists other definitions it reads as tables.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent


def load_sql_definition(name: str, extra_dir: Path | None = None) -> str:
    """Load `{name}.sql` with its dependencies inlined as CTEs, so that it reads only base tables.

    `extra_dir` is an additional directory to search for definitions outside this package.
    """
    search_dirs = [_PACKAGE_DIR, extra_dir] if extra_dir else [_PACKAGE_DIR]
    paths = {
        path.stem: path for folder in search_dirs for path in folder.rglob("*.sql")
    }
    statements: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = paths[cte_name].read_text(encoding="utf-8")
        if header := re.match(r"-- uses: (.+)", sql):
            for dependency in header.group(1).split(", "):
                add_cte(dependency)
        statements.setdefault(cte_name, sql)

    add_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in statements.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
