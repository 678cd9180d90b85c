"""Jobs that run read-only SQL over the tables stored in a folder."""

from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyhouse.console import saved_queries
from tallyhouse.console.assistant import LanguageModel, ask, log_and_run_query
from tallyhouse.console.queries import QueryRefused, SqlConsole
from tallyhouse.console.requests import process_requests
from tallyhouse.schema import SQL_REQUESTS
from tallyhouse.sources.tables import read_table
from tallyhouse.workspace import output_folder


def run_sql(
    spark: SparkSession,
    folder: str,
    text: str,
    parameters: dict[str, Any] | None = None,
    camel_case: bool = False,
) -> DataFrame:
    """Run a single read-only query, binding parameters to its :name markers."""
    return SqlConsole(spark, folder, camel_case).query(text, parameters)


def yearly_category_sales(
    spark: SparkSession, folder: str, min_quantity: int = 1
) -> DataFrame:
    """Run the saved query for sales and customer counts by category and year."""
    parameters = {"min_quantity": min_quantity}
    return run_sql(spark, folder, saved_queries.YEARLY_CATEGORY_SALES, parameters)


def customers_above_country_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved query for customers whose spending exceeds their country's mean per buyer."""
    return run_sql(spark, folder, saved_queries.CUSTOMERS_ABOVE_COUNTRY_MEAN)


def first_day_purchases(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved query for order lines on each customer's first order date."""
    return run_sql(spark, folder, saved_queries.FIRST_DAY_PURCHASES)


def answer_typed_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run queued user-written SQL and write results and messages to <output>/typed."""
    return _process_request_queue(spark, folder, "typed", output).drop(
        "sql_text", "message"
    )


def answer_model_requests(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Run queued model-generated SQL and write results and messages to <output>/model."""
    return _process_request_queue(spark, folder, "model", output).drop("message")


def answer_question(
    spark: SparkSession,
    folder: str,
    question: str,
    model: LanguageModel,
    camel_case: bool = False,
) -> DataFrame:
    """Answer a natural-language question using the given model and log the generated SQL."""
    return ask(SqlConsole(spark, folder, camel_case), question, model).rows


def sql_console(
    spark: SparkSession,
    folder: str,
    text: str | None = None,
    question: str | None = None,
    model: LanguageModel | None = None,
) -> DataFrame:
    """Log and run supplied or model-generated SQL on camel-case views (default: five customers)."""
    if (question is None) != (model is None) or None not in (text, question):
        raise QueryRefused("give either a text, or a question and a model")
    console = SqlConsole(spark, folder, camel_case=True)
    if question is not None:
        return ask(console, question, model).rows
    return log_and_run_query(
        console, saved_queries.SAMPLE_CUSTOMERS if text is None else text
    ).rows


def customer_category_spending(spark: SparkSession, folder: str) -> DataFrame:
    """Run the saved camel-case query for spending by customer and category."""
    return sql_console(spark, folder, saved_queries.CUSTOMER_CATEGORY_SPENDING)


def _process_request_queue(
    spark: SparkSession, folder: str, origin: str, output: str | None
) -> DataFrame:
    requests_df = read_table(spark, folder, SQL_REQUESTS).filter(
        col("origin") == origin
    )
    output_path = f"{output_folder(spark, output)}/{origin}"
    return process_requests(SqlConsole(spark, folder), requests_df, output_path)
