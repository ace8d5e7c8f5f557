"""Entry points that run each job and report against a directory of input tables.

Each plan is a function of `(spark, data_dir)` that returns a DataFrame; `sources.dataset` lists the
tables. Plans write only to a scratch directory and never modify their input.

Where its result can be specified exactly, a plan has a `.sql` file of the same name alongside it with
a reference implementation in plain DuckDB SQL, not designed to scale. The tests compare the two.
"""

from collections.abc import Callable
from importlib import import_module
from importlib.resources import files
from inspect import isfunction
from string import Template

from pyspark.sql import DataFrame, SparkSession

Plan = Callable[[SparkSession, str], DataFrame]

TOPICS = ("messages", "summaries", "streams", "quality", "production", "statistics")


def get_all_plans() -> dict[str, Plan]:
    """Return all plans keyed by name, in topic order."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_plan_sql(plan: Plan) -> str | None:
    """Load a plan's reference SQL, if any, replacing each `$name` with the CTEs in `shared/name.sql`."""
    sql_file = files(plan.__module__) / f"{plan.__name__}.sql"
    if not sql_file.is_file():
        return None
    template = Template(sql_file.read_text("utf-8"))
    shared_dir = files(__name__) / "shared"
    ctes = {
        name: (shared_dir / f"{name}.sql").read_text("utf-8").strip()
        for name in template.get_identifiers()
    }
    return template.substitute(ctes)
