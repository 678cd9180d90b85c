"""Validate and run SQL that must be a single read-only query over the six stored tables.

Validation uses Spark's parser and analyzer, so keywords in comments and string literals are
ignored. This guards against user and model mistakes. It does not limit query cost and is not a
substitute for read-only storage permissions.
"""

import json
import re
from collections.abc import Mapping
from typing import Any

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from tallyhouse.schema import SALES_TABLES
from tallyhouse.sources import files
from tallyhouse.sources.tables import read_table, table_path

_SESSION_RESTRICTIONS = {
    "spark.sql.runSQLOnFiles": "false",
    # Substitution would expand ${env:NAME} in a query to the value of an environment variable.
    "spark.sql.variable.substitute": "false",
}

# With this prefix, Spark accepts only a single query and analyzes it without executing it.
_DRY_RUN_PREFIX = "DESCRIBE QUERY\n"

# Plan nodes that can execute external code: TRANSFORM ... USING and reflect().
_CODE_EXECUTION_NODES = {
    "ScriptTransformation",
    "CallMethodViaReflection",
    "TryReflect",
}

# Overrides for camel-case names that cannot be derived from the stored names.
_IRREGULAR_NAMES = {"dim_category": "ProductCategory", "region_name": "Region"}


class QueryRefused(ValueError):
    """Raised when SQL is not a single valid read-only query over the stored tables."""


class SqlConsole:
    """SQL interface that exposes the sales tables in ``folder`` as temp views of the same name.

    The console uses an isolated session, so it cannot read or replace the caller's views.
    ``camel_case`` registers a second set of views, such as
    ``Customer(CustomerID, FirstName, ...)``, for SQL that uses that naming convention.
    """

    def __init__(self, spark: SparkSession, folder: str, camel_case: bool = False):
        self.session = spark.newSession()
        for key, value in spark.conf.getAll.items() - self.session.conf.getAll.items():
            self.session.conf.set(key, value)
        for key, value in _SESSION_RESTRICTIONS.items():
            self.session.conf.set(key, value)
        self.camel_case = camel_case
        self.tables = [
            table
            for table in SALES_TABLES
            if files.exists(spark, table_path(folder, table.name))
        ]
        for table in self.tables:
            df = read_table(self.session, folder, table)
            df.createTempView(table.name)
            if camel_case:
                df.toDF(*map(_to_camel_case, df.columns)).createTempView(
                    _to_camel_case(table.name)
                )

    def spelling(self, name: str) -> str:
        """Return a stored table or column name in this console's naming convention."""
        return _to_camel_case(name) if self.camel_case else name

    def query(self, sql: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Return a lazy DataFrame for ``sql``, binding ``parameters`` to its ``:name`` markers.

        Raises :class:`QueryRefused` before execution if validation fails.
        """
        sql_args = dict(parameters) if parameters else None
        try:
            self.session.sql(_DRY_RUN_PREFIX + sql, sql_args)
            df = self.session.sql(sql, sql_args)
        except PySparkException as error:
            raise QueryRefused(
                f"not one valid read-only query: {_format_dry_run_error(error)}"
            ) from error
        json.loads(
            df._jdf.queryExecution().analyzed().toJSON(),
            object_hook=_validate_plan_node,
        )
        return df


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting Spark's plans and stack traces."""
    return str(error).strip().partition("\n")[0]


def _format_dry_run_error(error: PySparkException) -> str:
    """Summarize a dry-run error, adjusting its line number to match the user's SQL."""
    line_no_pattern = r"(?<=line )\d+(?=,? pos )"
    return re.sub(
        line_no_pattern, lambda match: str(int(match[0]) - 1), summarize_error(error)
    )


def _to_camel_case(name: str) -> str:
    words = name.removeprefix("dim_").split("_")
    default_name = "".join("ID" if word == "id" else word.title() for word in words)
    return _IRREGULAR_NAMES.get(name, default_name)


def _validate_plan_node(node: dict[str, Any]) -> None:
    """Reject an analyzed plan node that runs external code or reads outside the console's views."""
    if node.get("class", "").rpartition(".")[2] in _CODE_EXECUTION_NODES:
        raise QueryRefused("a query may not run scripts or Java methods")
    # Only catalog tables and views have a qualifier.
    if node.get("product-class", "").endswith(".AliasIdentifier") and node["qualifier"]:
        raise QueryRefused(f"{node['name']} is not one of the stored sales tables")
