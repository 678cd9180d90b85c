"""Translate natural-language questions to SQL using a caller-supplied language model."""

import logging
import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from tallyhouse.console.queries import QueryRefused, SqlConsole
from tallyhouse.functions.text import WHITE_SPACE
from tallyhouse.schema import Table

logger = logging.getLogger(__name__)

# Takes a prompt and returns the model's response.
LanguageModel = Callable[[str], str]

_FENCE = "```"
_PROMPT_TEMPLATE = """\
Answer the question with one read-only Spark SQL query. Reply with the query and nothing else.

Tables:
{tables}

Joins:
{joins}

An order line has no price. Its amount is {price} * {quantity}.

Question: {question}
"""


class Answer(NamedTuple):
    """A query result with its user-written or model-generated SQL, included for review."""

    sql: str
    rows: DataFrame


def ask(console: SqlConsole, question: str, model: LanguageModel) -> Answer:
    """Generate SQL for ``question`` with ``model``, then validate and run it like any other query.

    The prompt includes the question and the table schemas, but no row data.
    """
    if not question.strip(WHITE_SPACE):
        raise ValueError("the question is blank")
    return log_and_run_query(
        console, unwrap_sql(model(_build_prompt(console, question)))
    )


def log_and_run_query(console: SqlConsole, sql: str) -> Answer:
    """Validate and run ``sql``, logging it first so it appears above the result or error."""
    logger.info("SQL:\n%s", sql)
    try:
        return Answer(sql, console.query(sql))
    except QueryRefused as error:
        error.add_note(f"SQL:\n{sql}")
        raise


def unwrap_sql(response: str) -> str:
    """Strip surrounding whitespace and, if the response starts with one, a Markdown code fence."""
    text = response.strip(WHITE_SPACE)
    if not text.startswith(_FENCE):
        return text
    code_block = text.strip("`").strip(WHITE_SPACE)
    return re.sub(r"\A[Ss][Qq][Ll]", "", code_block).strip(WHITE_SPACE)


def _build_prompt(console: SqlConsole, question: str) -> str:
    format_name = console.spelling

    def format_schema(table: Table) -> str:
        columns = ", ".join(
            f"{format_name(name)} {dtype}" for name, dtype in table.types.items()
        )
        return f"- {format_name(table.name)}({columns})"

    def format_join(child: Table, parent: Table) -> str:
        join_key = format_name(parent.key)
        return f"- {format_name(child.name)}.{join_key} = {format_name(parent.name)}.{join_key}"

    joins = (
        format_join(table, parent)
        for table in console.tables
        for parent in table.parents
    )
    return _PROMPT_TEMPLATE.format(
        tables="\n".join(map(format_schema, console.tables)),
        joins="\n".join(joins),
        price=format_name("product_unit_price"),
        quantity=format_name("quantity_ordered"),
        question=question,
    )
