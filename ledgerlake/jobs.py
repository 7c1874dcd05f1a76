"""Named jobs: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the input tables as ``<name>.parquet``. Jobs that
write (loads, report, snapshots, streams) put their outputs under the shared
folder from :func:`ledgerlake.session.job_dir` and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import (
    analysis, companies, concepts, distribution, extraction, facts, files, history, panel, quality, records, replies,
    similar_names, statements, worklist,
)
from ledgerlake.plans import loads, pipeline, reconcile, repair, report
from ledgerlake.schemas import STATUS_OK
from ledgerlake.session import DEFAULT_RUN_TIME, job_dir, run_stamp
from ledgerlake.sources import read_store, read_table, sinks
from ledgerlake.streaming import facts as stream_facts
from ledgerlake.streaming import replies as stream_replies
from ledgerlake.streaming import sessions as stream_sessions


def _store(spark: SparkSession, root: str):
    t = read_store(spark, root)
    return t["filing_documents"], t


# Stored tables: joins and report metrics.

def join_income(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.join_income(d, t["income_statements"])


def join_balance(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.join_balance(d, t["balance_sheets"])


def join_income_cash_flow(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.join_income_cash_flow(d, t["income_statements"], t["cash_flows"])


def previous_period(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.previous_period(d, t["income_statements"])


def revenue_growth(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.revenue_growth(d, t["income_statements"])


def revenue_growth_global(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.revenue_growth_global(d, t["income_statements"])


def net_margin(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.net_margin(d, t["income_statements"])


def assets_liabilities_change(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.assets_liabilities_change(d, t["balance_sheets"])


def assets_liabilities_change_global(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.assets_liabilities_change_global(d, t["balance_sheets"])


def operating_cash_flow_trend(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.operating_cash_flow_trend(d, t["income_statements"], t["cash_flows"])


def liquidity_indicator(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.liquidity_indicator(d, t["balance_sheets"])


def summary_statistics(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.summary_statistics(d, t["income_statements"], t["cash_flows"])


def summary_statistics_by_company(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.summary_statistics(d, t["income_statements"], t["cash_flows"], by=("company_name",))


def summary_statistics_by_year(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.summary_statistics(d, t["income_statements"], t["cash_flows"], by=("fiscal_year",))


def annual_metrics_wide(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.annual_metrics_wide(d, t)


def top_growth_companies(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.top_growth_companies(d, t["income_statements"])


def revenue_quantiles_by_year(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return analysis.revenue_quantiles_by_year(d, t["income_statements"])


def distinct_companies_by_year(spark: SparkSession, root: str) -> DataFrame:
    return analysis.distinct_companies_by_year(read_table(spark, root, "filing_documents"))


# Stored tables: integrity and data-quality checks.

def orphan_statements(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.orphan_statements(d, t)


def statement_row_counts(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.statement_row_counts(d, t)


def suspected_fallback_documents(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return statements.suspected_fallback_documents(d, t)


def duplicate_company_years(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_company_years(read_table(spark, root, "filing_documents"))


def fiscal_year_gaps(spark: SparkSession, root: str) -> DataFrame:
    return quality.fiscal_year_gaps(read_table(spark, root, "filing_documents"))


def company_name_variants(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_name_variants(read_table(spark, root, "filing_documents"))


def revenue_growth_by_name_key(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return quality.revenue_growth_by_name_key(d, t["income_statements"])


def restated_statements(spark: SparkSession, root: str) -> DataFrame:
    return quality.restated_statements(read_store(spark, root))


def thousandfold_figures(spark: SparkSession, root: str) -> DataFrame:
    d, t = _store(spark, root)
    return quality.thousandfold_figures(d, t["income_statements"])


def company_name_clusters(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_name_clusters(read_table(spark, root, "extracted_records"))


# Extraction replies.

def _replies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "assistant_replies")


def latest_reply(spark: SparkSession, root: str) -> DataFrame:
    return replies.latest_reply(_replies(spark, root))


def parse_records(spark: SparkSession, root: str) -> DataFrame:
    return replies.parse_records(replies.latest_reply(_replies(spark, root)))


def fallback_records(spark: SparkSession, root: str) -> DataFrame:
    return replies.fallback_records(_replies(spark, root))


def validate_records(spark: SparkSession, root: str) -> DataFrame:
    return replies.validate_records(parse_records(spark, root))


def processing_summary(spark: SparkSession, root: str) -> DataFrame:
    return replies.processing_summary(replies.file_records(_replies(spark, root)))


def processing_status_counts(spark: SparkSession, root: str) -> DataFrame:
    return replies.processing_status_counts(replies.file_records(_replies(spark, root)))


def reject_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    return replies.reject_reason_counts(parse_records(spark, root))


# Exported records and the tables built from them.

def _exports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "extracted_records")


def _ok_exports(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_export_per_file(_exports(spark, root)).where(F.col("status") == STATUS_OK)


def latest_export_per_file(spark: SparkSession, root: str) -> DataFrame:
    return records.latest_export_per_file(_exports(spark, root))


def build_documents(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    return records.build_documents(_ok_exports(spark, root), loaded_at)


def build_income_statements(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    return records.build_statements(_ok_exports(spark, root), "income_statement", loaded_at)


def build_balance_sheets(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    return records.build_statements(_ok_exports(spark, root), "balance_sheet", loaded_at)


def build_cash_flows(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    return records.build_statements(_ok_exports(spark, root), "cash_flow", loaded_at)


def statement_snapshots(spark: SparkSession, root: str, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    """Write the run's snapshot of each statement category and return all its rows."""
    accepted = _ok_exports(spark, root)
    sinks.write_snapshots(accepted, job_dir(spark, "statement_snapshots"), run_stamp(run_time))
    return records.statement_snapshots(accepted, run_time)


def _replaced(frame: DataFrame, spark: SparkSession, job: str) -> DataFrame:
    """Write a job's table over its last one and read it back."""
    path = f"{job_dir(spark, job)}/{job}.parquet"
    sinks.write_frame(frame, path)
    return spark.read.schema(frame.schema).parquet(path)


def record_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Store every version of each file's exported record, with the time it held."""
    return _replaced(history.record_version_history(_exports(spark, root)), spark, "record_version_history")


def stored_figure_sources(spark: SparkSession, root: str) -> DataFrame:
    return history.stored_figure_sources(*_store(spark, root), _exports(spark, root))


# Companies.

def company_year_panel(spark: SparkSession, root: str) -> DataFrame:
    """Store one clean row per company and fiscal year."""
    return _replaced(panel.company_year_panel(*_store(spark, root)), spark, "company_year_panel")


def prior_year_restatements(spark: SparkSession, root: str) -> DataFrame:
    return panel.prior_year_restatements(_prior_figures(spark, root), panel.company_year_panel(*_store(spark, root)))


def backfill_missing_years(spark: SparkSession, root: str) -> DataFrame:
    """Find company-years that only the next year's report has, and store the panel together with them."""
    stored = company_year_panel(spark, root)
    added = _replaced(panel.backfill_missing_years(_prior_figures(spark, root), stored), spark, "backfill_missing_years")
    both = stored.withColumn("backfilled", F.lit(False)).unionByName(
        added.drop("file_name").withColumn("backfilled", F.lit(True)), allowMissingColumns=True
    )
    _replaced(both, spark, "backfilled_panel")
    return added


def similar_company_names(spark: SparkSession, root: str) -> DataFrame:
    return similar_names.similar_company_names(read_table(spark, root, "filing_documents"))


def revenue_distribution_by_span(spark: SparkSession, root: str) -> DataFrame:
    """Store one revenue summary per fiscal year, and answer every span of years from them."""
    documents, tables = _store(spark, root)
    yearly = distribution.yearly_revenue_summaries(documents, tables["income_statements"])
    return distribution.revenue_distribution_by_span(_replaced(yearly, spark, "yearly_revenue_summaries"))


def companies_overview(spark: SparkSession, root: str) -> DataFrame:
    return companies.companies_overview(*_store(spark, root))


def revenue_cagr_by_company(spark: SparkSession, root: str) -> DataFrame:
    documents, tables = _store(spark, root)
    return companies.revenue_cagr_by_company(documents, tables["income_statements"])


def filing_latency(spark: SparkSession, root: str) -> DataFrame:
    return companies.filing_latency(read_table(spark, root, "assistant_replies"))


# Filing file listings.

def scan_filings(spark: SparkSession, root: str) -> DataFrame:
    return files.scan_filings(read_table(spark, root, "filing_pdfs"))


def latest_per_file(spark: SparkSession, root: str) -> DataFrame:
    return files.latest_per_file(files.scan_filings(read_table(spark, root, "filing_pdfs")))


def extraction_worklist(spark: SparkSession, root: str) -> DataFrame:
    return worklist.extraction_worklist(latest_per_file(spark, root), _replies(spark, root))


# Inline-XBRL report pages.

def _pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ixbrl_html")


def _facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.extract_facts(_pages(spark, root))


def numeric_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.numeric_facts(_facts(spark, root))


def text_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.text_facts(_facts(spark, root))


def all_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.all_facts(_facts(spark, root))


def clean_numbers(spark: SparkSession, root: str) -> DataFrame:
    return facts.clean_numbers(_facts(spark, root))


def normalize_millions(spark: SparkSession, root: str) -> DataFrame:
    return facts.normalize_millions(facts.numeric_facts(_facts(spark, root)))


def statements_from_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.statements_from_facts(
        _facts(spark, root), read_table(spark, root, "concept_map"), _pages(spark, root)
    )


def unmapped_concepts(spark: SparkSession, root: str) -> DataFrame:
    return facts.unmapped_concepts(_facts(spark, root), read_table(spark, root, "concept_map"))


def field_coverage(spark: SparkSession, root: str) -> DataFrame:
    return facts.field_coverage(statements_from_facts(spark, root))


def conflicting_facts(spark: SparkSession, root: str) -> DataFrame:
    return facts.conflicting_facts(_facts(spark, root), read_table(spark, root, "concept_map"))


def balance_identity_facts(spark: SparkSession, root: str) -> DataFrame:
    return concepts.balance_identity_facts(_facts(spark, root), read_table(spark, root, "concept_map"), _pages(spark, root))


def _prior_figures(spark: SparkSession, root: str) -> DataFrame:
    return panel.prior_year_figures(_facts(spark, root), read_table(spark, root, "concept_map"), _pages(spark, root))


def concept_field_proposals(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.concept_field_proposals(
        _pages(spark, root), read_table(spark, root, "concept_map"), _replies(spark, root)
    )


# Batch loads, the report and reconciliation. Outputs go under the job's shared folder.

def reply_batch_load(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME, run_time=DEFAULT_RUN_TIME,
                     include_fallback: bool = False) -> DataFrame:
    return loads.reply_batch_load(
        spark, read_table(spark, root, "filing_pdfs"), _replies(spark, root),
        job_dir(spark, "reply_batch_load"), loaded_at, run_time, include_fallback,
    )


def html_batch_load(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return loads.html_batch_load(
        spark, _pages(spark, root), read_table(spark, root, "concept_map"),
        job_dir(spark, "html_batch_load"), loaded_at, run_time,
    )


def html_filings_to_report(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return pipeline.html_filings_to_report(
        spark, _pages(spark, root), read_table(spark, root, "concept_map"),
        job_dir(spark, "html_filings_to_report"), loaded_at, run_time,
    )


def legacy_records_load(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return loads.legacy_records_load(spark, _exports(spark, root), job_dir(spark, "legacy_records_load"), loaded_at, run_time)


def best_source_load(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME, run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return pipeline.best_source_load(
        spark, _replies(spark, root), _pages(spark, root), read_table(spark, root, "concept_map"), _exports(spark, root),
        job_dir(spark, "best_source_load"), loaded_at, run_time,
    )


def store_repair(spark: SparkSession, root: str) -> DataFrame:
    return repair.store_repair(spark, read_store(spark, root), job_dir(spark, "store_repair"))


def _report(spark: SparkSession, root: str, by_company: bool, job: str) -> DataFrame:
    d, t = _store(spark, root)
    out = job_dir(spark, job)
    sinks.write_report(report.ordered_report(report.analysis_report(d, t, by_company), t), out)
    cols = "row_ref string, company_name string, fiscal_year string, metric string, value double, section string"
    if not by_company:
        cols = cols.replace("company_name string, ", "")
    back = spark.read.schema(cols).parquet(out)
    first = ["section", "row_ref"] + (["company_name"] if by_company else [])
    return back.select(*first, "fiscal_year", "metric", "value")


def financial_analysis_report(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, True, "financial_analysis_report")


def financial_analysis_report_global(spark: SparkSession, root: str) -> DataFrame:
    return _report(spark, root, False, "financial_analysis_report_global")


def html_reply_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reconcile.html_reply_reconciliation(
        _pages(spark, root), read_table(spark, root, "concept_map"), _replies(spark, root)
    )


# Streams: each source folder keeps its own checkpoint under the job folder, in a
# folder named for the state layout so a changed layout starts a new checkpoint.

STREAM_STATE_VERSION = "v1"


def _stream_dir(spark: SparkSession, job: str, root: str) -> str:
    return job_dir(spark, f"{job}/{STREAM_STATE_VERSION}/{stream_replies.source_tag(root)}")


def stream_reply_load(spark: SparkSession, root: str, loaded_at=DEFAULT_RUN_TIME) -> DataFrame:
    out = _stream_dir(spark, "stream_reply_load", root)
    return stream_replies.stream_reply_load(spark, root, out, loaded_at)


def stream_reply_status(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_dir(spark, "stream_reply_status", root)
    return stream_replies.stream_reply_status(spark, root, out)


def stream_reply_sessions(spark: SparkSession, root: str) -> DataFrame:
    return stream_sessions.stream_reply_sessions(spark, root, _stream_dir(spark, "stream_reply_sessions", root))


def stream_html_facts(spark: SparkSession, root: str) -> DataFrame:
    out = _stream_dir(spark, "stream_html_facts", root)
    return stream_facts.stream_html_facts(spark, root, out)


# Filing files through an extractor (the PDF text layer unless a model is supplied).

def model_reply_extraction(spark: SparkSession, root: str, extractor=None) -> DataFrame:
    listing = read_table(spark, root, "filing_pdfs")
    return pipeline.model_reply_extraction(listing, extractor or extraction.text_layer)


def pdf_filings_to_report(spark: SparkSession, root: str, extractor=None, loaded_at=DEFAULT_RUN_TIME,
                          run_time=DEFAULT_RUN_TIME) -> DataFrame:
    return pipeline.pdf_filings_to_report(
        spark, read_table(spark, root, "filing_pdfs"), job_dir(spark, "pdf_filings_to_report"),
        loaded_at, run_time, extractor or extraction.text_layer,
    )
