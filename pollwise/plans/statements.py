"""Jobs over statement polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pollwise.operators import code as C
from pollwise.operators import printed_tables as T
from pollwise.operators import readiness as Rd
from pollwise.operators import statements as S
from pollwise.operators.catalog import materialize, scan_table, use_database
from pollwise.plans import inputs
from pollwise.schemas import DEFAULT_START_TIMEOUT_S
from pollwise.sources import read_table


def _outcomes(spark: SparkSession, base: str, *fields: str, with_times: bool = False) -> DataFrame:
    return S.statement_outcomes(inputs.statement_polls(spark, base), with_times, fields)


def statement_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """First final poll of every statement, classified, with output text and error."""
    return _outcomes(spark, base, *S.OUTPUT_FIELDS)


def statement_latency(spark: SparkSession, base: str) -> DataFrame:
    """Seconds from first poll to deciding poll of every decided statement."""
    return S.statement_latency(_outcomes(spark, base, with_times=True))


def statement_latency_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate statement-latency quantiles per day and outcome."""
    return S.statement_latency_quantiles(statement_latency(spark, base))


def error_name_counts(spark: SparkSession, base: str) -> DataFrame:
    """Error names of statements that failed in user code, with statement and session counts."""
    return S.error_name_counts(_outcomes(spark, base, "ename"))


def error_message_templates(spark: SparkSession, base: str) -> DataFrame:
    """Error messages grouped into templates (quoted names become ?, digit runs become #), with
    counts and an example."""
    return S.error_message_templates(_outcomes(spark, base, "evalue"))


def statement_output_search(spark: SparkSession, base: str, term: str = "Only Showing") -> DataFrame:
    """Statements whose output text contains ``term``, ignoring case."""
    return S.statement_output_search(_outcomes(spark, base, "text"), term)


def repeated_code_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Source texts submitted as two or more statements, to spot repeated and copy-pasted jobs."""
    return S.repeated_code_submissions(inputs.statement_polls(spark, base))


def largest_outputs_top_k(spark: SparkSession, base: str) -> DataFrame:
    """The ten statements with the longest output text."""
    return S.largest_outputs_top_k(_outcomes(spark, base, "text"), 10)


def job_run_report(spark: SparkSession, base: str) -> DataFrame:
    """Per polled session: did it start, and how did its first statement end, as one status."""
    readiness = Rd.session_readiness(inputs.polls(spark, base), DEFAULT_START_TIMEOUT_S)
    return S.job_run_report(readiness, _outcomes(spark, base))


def statement_queue_wait(spark: SparkSession, base: str) -> DataFrame:
    """Seconds each statement waited before it started running."""
    return S.statement_queue_wait(inputs.statement_polls(spark, base))



def session_statement_mix(spark: SparkSession, base: str) -> DataFrame:
    """Per session: statements by outcome."""
    return S.session_statement_mix(_outcomes(spark, base))


def user_statement_summary(spark: SparkSession, base: str) -> DataFrame:
    """Statements, code errors and aborts per listed user."""
    return S.user_statement_summary(_outcomes(spark, base), inputs.registry(spark, base))


def failed_code_recovery(spark: SparkSession, base: str) -> DataFrame:
    """When the code of each failed statement next succeeded, to tell flaky jobs from broken ones."""
    return S.failed_code_recovery(inputs.statement_polls(spark, base))


def statement_progress_stalls(spark: SparkSession, base: str) -> DataFrame:
    """Running statements whose progress did not rise for over 15 minutes, to spot hung jobs."""
    return S.statement_progress_stalls(read_table(spark, base, "progress_polls"))


def table_usage_from_code(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse tables that submitted code reads and writes, how often, by how many users and when last."""
    return C.table_usage(inputs.statement_polls(spark, base), inputs.registry(spark, base))


def table_drop_losses(spark: SparkSession, base: str) -> DataFrame:
    """Statements that dropped a table holding data another user had written, and what was lost."""
    return C.table_drop_losses(inputs.statement_polls(spark, base), inputs.registry(spark, base))


def result_table_load(spark: SparkSession, base: str) -> DataFrame:
    """Load the tables that statements printed as text into a table with one row per cell, so that
    earlier results can be queried; lines that don't fit their table go to a quarantine table."""
    lines = materialize(T.printed_lines(_outcomes(spark, base, "text")))
    db = use_database(spark)
    T.misfit_lines(lines).write.mode("overwrite").format("parquet").saveAsTable(f"{db}.result_quarantine")
    T.printed_cells(lines).write.mode("overwrite").format("parquet").saveAsTable(f"{db}.result_cells")
    return scan_table(spark, f"{db}.result_cells")
