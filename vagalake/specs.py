"""Reference implementations of each query in plain DuckDB SQL, used by the tests to verify query results.

The specs live in ``sql`` directories next to the query code and favour clear correctness over performance.
A spec can depend on other specs by listing them in a ``-- uses:`` line.
"""

from __future__ import annotations

import re
import zipfile
from functools import cache
from pathlib import Path

from pyspark.find_spark_home import _find_spark_home

PACKAGE_DIR = Path(__file__).parent
USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)


def find_spec_files(*extra_dirs: Path) -> dict[str, Path]:
    """Map spec names to the SQL files found in this package and in ``extra_dirs``."""
    return {
        path.stem: path
        for folder in (PACKAGE_DIR, *extra_dirs)
        for path in sorted(folder.rglob("*.sql"))
    }


def build_spec_sql(name: str, *extra_dirs: Path) -> str:
    """Build a self-contained SQL statement over the source tables, with the spec's dependencies as CTEs."""
    files = find_spec_files(*extra_dirs)
    ctes: dict[str, str] = {}

    def add_cte(spec_name: str) -> None:
        if spec_name not in ctes:
            sql = files[spec_name].read_text(encoding="utf-8")
            for dependency in (
                " ".join(USES_PATTERN.findall(sql)).replace(",", " ").split()
            ):
                add_cte(dependency)
            ctes[spec_name] = sql

    add_cte(name)
    cte_sql = ",\n".join(
        f"{spec_name} AS MATERIALIZED (\n{sql})" for spec_name, sql in ctes.items()
    )
    return re.sub(
        r"\$stop_words",
        lambda _: _load_stop_words(),
        f"WITH {cte_sql}\nSELECT * FROM {name}",
    )


@cache
def _load_stop_words() -> str:
    """Load Spark's Portuguese stop words from the MLlib jar, so no SparkSession is needed."""
    jar = next(Path(_find_spark_home()).glob("jars/spark-mllib_*.jar"))
    stop_words_file = zipfile.Path(
        jar, "org/apache/spark/ml/feature/stopwords/portuguese.txt"
    )
    return " ".join(stop_words_file.read_text(encoding="utf-8").split())
