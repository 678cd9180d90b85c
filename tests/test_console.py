"""Tests for ad hoc SQL queries. Malicious statements and model responses are synthetic."""

import duckdb
import pyarrow.parquet as pq
import pytest

from tallyhouse.console import jobs
from tallyhouse.console.assistant import ask, unwrap_sql
from tallyhouse.console.queries import QueryRefused, SqlConsole
from tallyhouse.console.requests import RequestsFailed
from tests.support import (
    add_row_ids,
    rows_of,
    run_duckdb,
    sorted_rows,
    read_stored_rows,
    write_tables,
)

REGIONS = [(1, "North"), (2, "it's; DROP")]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("console"), dim_region=REGIONS)


@pytest.fixture(scope="module")
def console(spark, folder):
    spark.range(1).write.mode("overwrite").saveAsTable("payroll")
    spark.range(1).createOrReplaceGlobalTempView("bonuses")
    caller_session = spark.newSession()
    caller_session.range(1).createTempView("private_view")
    return SqlConsole(caller_session, folder)


@pytest.mark.parametrize(
    "text",
    [
        "select * from DIM_REGION;",
        "-- drop table; insert\nSELECT * FROM dim_region ; -- done",
        "/* DELETE */ SELECT * FROM dim_region WHERE region_name <> 'reflect(); DROP TABLE x'",
        "WITH r AS (SELECT * FROM dim_region) SELECT * FROM r ORDER BY 1",
        "(SELECT * FROM dim_region) UNION (TABLE dim_region)",
        "FROM dim_region |> WHERE region_id IN (SELECT id FROM range(5))",
    ],
)
def test_executes_read_only_queries(console, text):
    assert sorted_rows(console.query(text)) == REGIONS


@pytest.mark.parametrize(
    "text",
    [
        "DROP VIEW dim_region",
        "/* SELECT */ INSERT OVERWRITE dim_region VALUES (3, 'x')",
        "WITH r AS (SELECT * FROM dim_region) INSERT INTO dim_region SELECT * FROM r",
        "FROM dim_region INSERT INTO dim_region SELECT *",
        "EXECUTE IMMEDIATE 'DROP VIEW dim_region'",
        "BEGIN DROP VIEW dim_region; END",
        "SET spark.sql.runSQLOnFiles = true",
        "RESET",
        "SELECT 1; SELECT 2",
        "SELECT 1) UNION (SELECT 2",
        "-- only a comment",
        "SELECT missing FROM dim_region",
        "SELECT * FROM order_inbox",
        "SELECT * FROM private_view",
        "SELECT * FROM global_temp.bonuses",
        "SELECT (SELECT max(id) FROM payroll) FROM dim_region",
        "WITH dim_region AS (SELECT * FROM IDENTIFIER('pay' || 'roll')) SELECT * FROM dim_region",
        "SELECT * FROM parquet.`{folder}/order_inbox.parquet`",
        "SELECT TRANSFORM(region_id) USING 'cat' FROM dim_region",
        "SELECT java_method('java.lang.System', 'lineSeparator')",
        "SELECT 1 WHERE EXISTS (SELECT try_reflect('java.lang.System', 'lineSeparator'))",
    ],
)
def test_rejects_unsafe_or_invalid_sql_without_side_effects(console, folder, text):
    with pytest.raises(QueryRefused):
        console.query(text.format(folder=folder))
    assert sorted_rows(console.query("SELECT * FROM dim_region")) == REGIONS


def test_rejection_reports_position_in_original_query(console):
    with pytest.raises(QueryRefused, match="line 2 pos 2"):
        console.query("SELECT\n  missing FROM dim_region")


def test_camel_case_names_are_opt_in(spark, console, folder):
    sql = """
        SELECT RegionID, Region FROM Region
        UNION ALL SELECT ProductCategoryID, ProductCategoryDescription FROM ProductCategory
        UNION ALL SELECT OrderID, FirstName FROM OrderDetail JOIN Customer USING (CustomerID)"""
    assert sorted_rows(jobs.run_sql(spark, folder, sql, camel_case=True)) == REGIONS
    with pytest.raises(QueryRefused):
        console.query(sql)


def test_prevents_sql_injection_and_variable_substitution(console):
    sql = "SELECT region_id FROM dim_region WHERE region_name = :name"
    assert rows_of(console.query(sql, {"name": "it's; DROP"})) == [(2,)]
    for payload in ("x' OR '1' = '1", "x\\' OR 1 = 1 --"):
        assert rows_of(console.query(sql, {"name": payload})) == []
        assert rows_of(console.query("SELECT :name", {"name": payload})) == [(payload,)]
    assert rows_of(console.query("SELECT '${env:PATH}'")) == [("${env:PATH}",)]


@pytest.mark.parametrize(
    ("reply", "sql"),
    [
        (" SELECT 1;\n", "SELECT 1;"),
        ("```SQL\nSELECT 1\n```\n", "SELECT 1"),
        ("```` sql SELECT 1", "SELECT 1"),
        ("```sql\n```", ""),
        ("sql SELECT `a`", "sql SELECT `a`"),
        ("Try:\n```SELECT 1```", "Try:\n```SELECT 1```"),
    ],
)
def test_unwraps_only_replies_starting_with_code_fence(reply, sql):
    assert unwrap_sql(reply) == sql


def test_prompt_includes_question_and_schema_but_no_rows(console):
    prompts = []

    def fake_model(prompt):
        prompts.append(prompt)
        return "```sql\nSELECT count(*) FROM dim_region\n```"

    answer = ask(console, "How many {regions}?", fake_model)
    assert (answer.sql, rows_of(answer.rows)) == (
        "SELECT count(*) FROM dim_region",
        [(2,)],
    )
    assert (
        "How many {regions}?" in prompts[0]
        and "dim_region(region_id bigint" in prompts[0]
    )
    assert "North" not in prompts[0]
    with pytest.raises(ValueError, match="blank"):
        ask(console, " \n", fake_model)
    with pytest.raises(QueryRefused):
        ask(console, "Tidy up", lambda prompt: "DROP VIEW dim_region")


def test_writes_result_or_error_message_per_request(spark, tmp_path):
    statements = [
        "SELECT region_id, region_id, NULL, array((region_id, region_id)) FROM dim_region",
        "SELECT 1 / (region_id - 1) FROM dim_region",
        "CREATE TEMPORARY VIEW spare AS SELECT 1",
        "SELECT * FROM spare",
        "```sql\nSELECT 1\n```",
        None,
        "SELECT * FROM order_detail",
    ]
    requests = add_row_ids(("typed", sql) for sql in statements)
    folder = write_tables(tmp_path, dim_region=REGIONS, sql_requests=requests)
    assert sorted_rows(
        jobs.answer_typed_requests(spark, folder, str(tmp_path / "out"))
    ) == [
        (1, "ok", 4, 2),
        *((request_id, "rejected", None, None) for request_id in (2, 3, 4, 5)),
        (6, "blank", None, None),
        (7, "ok", 5, 0),
    ]
    output_dir = tmp_path / "out" / "typed"
    assert [row[:3] for row in read_stored_rows(output_dir, "result_1")] == [
        (1, 1, None),
        (2, 2, None),
    ]
    messages = [row[-1] for row in read_stored_rows(output_dir, "outcomes")]
    assert "DIVIDE_BY_ZERO" in messages[1] and "spare" in messages[3]


def test_storage_error_fails_job_after_processing_remaining_requests(spark, tmp_path):
    requests = add_row_ids(
        [("typed", "SELECT * FROM dim_region"), ("typed", "SELECT 7")]
    )
    folder = write_tables(tmp_path, dim_region=REGIONS, sql_requests=requests)
    jobs.answer_typed_requests(spark, folder, folder)
    # Corrupt the table to trigger a read failure.
    (tmp_path / "dim_region.parquet").write_text("not Parquet at all")
    with pytest.raises(RequestsFailed, match="request 1 failed"):
        jobs.answer_typed_requests(spark, folder, folder)
    output_dir = tmp_path / "typed"
    assert [row[2] for row in read_stored_rows(output_dir, "outcomes")] == [
        "failed",
        "ok",
    ]
    assert (
        read_stored_rows(output_dir, "result_1"),
        read_stored_rows(output_dir, "result_2"),
    ) == ([], [(7,)])


def test_console_logs_sql_and_uses_camel_case_names(spark, odd, caplog):
    def fake_model(prompt):
        assert "Region(RegionID bigint, Region string)" in prompt and "_" not in prompt
        return "```sql\nSELECT Region FROM region WHERE REGIONID = 5\n```"

    caplog.set_level("INFO", "tallyhouse")
    assert jobs.sql_console(spark, odd).select("CustomerID").count() == 5
    assert rows_of(
        jobs.sql_console(spark, odd, question="Fifth?", model=fake_model)
    ) == [("Unused",)]
    assert rows_of(
        jobs.answer_question(spark, odd, "Fifth?", fake_model, camel_case=True)
    )
    with pytest.raises(QueryRefused, match="SQL:\nDROP VIEW Region"):
        jobs.sql_console(spark, odd, "DROP VIEW Region")
    assert (
        "SELECT * FROM Customer LIMIT 5;" in caplog.text
        and "REGIONID = 5" in caplog.text
    )


def outcome_in_duckdb(folder, sql):
    if not sql.strip():
        return "blank", None, None
    try:
        if [s.type for s in duckdb.extract_statements(sql)] == [
            duckdb.StatementType.SELECT
        ]:
            result = run_duckdb(folder, sql)
            return "ok", result.num_columns, result.num_rows
    except duckdb.Error:
        pass
    return "rejected", None, None


def test_sample_request_outcomes_match_duckdb(spark, sample):
    expected = {"typed": [], "model": []}
    for request_id, origin, text in sorted_rows(
        pq.read_table(f"{sample}/sql_requests.parquet")
    ):
        if origin == "typed":
            expected[origin].append(
                (request_id, *outcome_in_duckdb(sample, text or ""))
            )
        else:
            sql = unwrap_sql(text or "")
            expected[origin].append((request_id, sql, *outcome_in_duckdb(sample, sql)))
    assert sorted_rows(jobs.answer_typed_requests(spark, sample)) == expected["typed"]
    assert sorted_rows(jobs.answer_model_requests(spark, sample)) == expected["model"]
