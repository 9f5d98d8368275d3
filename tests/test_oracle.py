"""Each query against an independent DuckDB formulation, on a scale folder and the odd tables."""

from __future__ import annotations

import pytest

from liquida.plans import closing, credit, errors, ingest, late_settlement, marina, marina_load, payroll, quality, sales
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (marina.member_report, marina.MEMBER_REPORT_SQL),
    (marina.member_usage_grades, marina.MEMBER_USAGE_GRADES_SQL),
    (marina.period_usage_average_query, marina.PERIOD_USAGE_AVERAGE_SQL),
    (marina.member_period_usage_query, marina.MEMBER_PERIOD_USAGE_SQL),
    (marina.member_boat_class, marina.MEMBER_BOAT_CLASS_SQL),
    (quality.check_reading_key, quality.READING_KEY_CHECK_SQL),
    (quality.check_reading_not_null, quality.READING_NOT_NULL_CHECK_SQL),
    (quality.check_member_text_length, quality.MEMBER_TEXT_LENGTH_CHECK_SQL),
    (quality.check_order_key, quality.ORDER_KEY_CHECK_SQL),
    (quality.check_boat_owner, quality.BOAT_OWNER_CHECK_SQL),
    (quality.check_receipt_employee, quality.RECEIPT_EMPLOYEE_CHECK_SQL),
    (sales.seller_settlement, sales.SELLER_SETTLEMENT_SQL),
    (sales.seller_settlement_all_sellers, sales.SELLER_SETTLEMENT_ALL_SELLERS_SQL),
    (marina.member_report_strict, marina.MEMBER_REPORT_STRICT_SQL),
    (sales.seller_totals, sales.SELLER_TOTALS_SQL),
    (sales.order_allowance, sales.ORDER_ALLOWANCE_SQL),
    (sales.seller_store_address, sales.SELLER_STORE_ADDRESS_SQL),
    (sales.seller_commission_rate, sales.SELLER_COMMISSION_RATE_SQL),
    (sales.orders_ingest, sales.ORDERS_INGEST_SQL),
    (payroll.payroll, payroll.PAYROLL_SQL),
    (payroll.employee_monthly_sales, payroll.EMPLOYEE_MONTHLY_SALES_SQL),
    (payroll.employee_seniority_rate, payroll.EMPLOYEE_SENIORITY_RATE_SQL),
    (payroll.employee_education_rate, payroll.EMPLOYEE_EDUCATION_RATE_SQL),
    (payroll.employee_codes, payroll.EMPLOYEE_CODES_SQL),
    (payroll.receipt_sequence, payroll.RECEIPT_SEQUENCE_SQL),
    (payroll.employee_headcount_purge, payroll.EMPLOYEE_HEADCOUNT_PURGE_SQL),
    (credit.credit_state_merge, credit.CREDIT_STATE_SQL),
    (credit.credit_limit_audit, credit.CREDIT_LIMIT_AUDIT_SQL),
    (credit.customer_insert_audit, credit.CUSTOMER_INSERT_AUDIT_SQL),
    (credit.customer_delete_audit, credit.CUSTOMER_DELETE_AUDIT_SQL),
    (credit.credit_floor_on_insert, credit.CREDIT_FLOOR_SQL),
    (credit.credit_total_refresh, credit.CREDIT_TOTAL_SQL),
    (ingest.readings_ingest, ingest.READINGS_INGEST_SQL),
    (ingest.receipts_ingest, ingest.RECEIPTS_INGEST_SQL),
    (credit.customer_headcount_refresh, credit.CUSTOMER_HEADCOUNT_SQL),
    (credit.customer_update_note, credit.CUSTOMER_UPDATE_NOTE_SQL),
    (credit.deleted_customer_archive, credit.DELETED_CUSTOMER_ARCHIVE_SQL),
    (credit.credit_snapshot_changes, credit.CREDIT_SNAPSHOT_CHANGES_SQL),
    (payroll.payroll_grades, payroll.PAYROLL_GRADES_SQL),
    (payroll.payroll_rerun_after_late_receipts, payroll.PAYROLL_SQL),
    (sales.seller_totals_by_month, sales.SELLER_TOTALS_BY_MONTH_SQL),
    (ingest.reading_insert_or_reject, ingest.READING_INSERT_OR_REJECT_SQL),
    (ingest.reading_rejects, ingest.READING_REJECTS_SQL),
    (payroll.payroll_back_pay, payroll.PAYROLL_BACK_PAY_SQL),
    (closing.month_close, closing.MONTH_CLOSE_SQL),
    (credit.credit_limit_history, credit.CREDIT_LIMIT_HISTORY_SQL),
    (marina.reading_gaps, marina.READING_GAPS_SQL),
    (marina.member_report_corrections, marina.MEMBER_REPORT_CORRECTIONS_SQL),
    (marina_load.marina_load, marina_load.MARINA_LOAD_SQL),
    (late_settlement.seller_late_settlement, late_settlement.SELLER_LATE_SETTLEMENT_SQL),
    (payroll.payroll_strict, payroll.PAYROLL_STRICT_SQL),
]

# Error logs: compared without message, user and time.
ERROR_CASES = [
    (marina.member_report_errors, marina.MEMBER_REPORT_ERRORS_SQL),
    (sales.seller_settlement_errors, sales.SELLER_SETTLEMENT_ERRORS_SQL),
    (payroll.payroll_errors, payroll.PAYROLL_ERRORS_SQL),
    (errors.error_journal, errors.ERROR_JOURNAL_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001).collect(), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql_on_odd_tables(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).collect(), duckdb_rows(odd, sql))


@pytest.mark.parametrize("query,sql", ERROR_CASES, ids=[q.__name__ for q, _ in ERROR_CASES])
def test_error_logs_match_reference_sql(spark, sf001, query, sql):
    assert_same_rows(query(spark, sf001).drop("mensaje", "usuario", "registrado").collect(), duckdb_rows(sf001, sql))


@pytest.mark.parametrize("query,sql", ERROR_CASES, ids=[q.__name__ for q, _ in ERROR_CASES])
def test_error_logs_on_odd_tables(spark, odd, query, sql):
    assert_same_rows(query(spark, odd).drop("mensaje", "usuario", "registrado").collect(), duckdb_rows(odd, sql))
