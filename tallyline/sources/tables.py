"""Declared schemas of the replicated input tables and a reader for them.

Reading with a declared schema (rather than inferring one) keeps types stable
across file drops, lets Parquet prune columns and push filters into the scan,
and fails fast when a feed changes shape.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_REPLICATED = "is_deleted boolean, synced_at timestamp_ntz"
_VERSIONED = ("is_active boolean, valid_from timestamp_ntz, valid_to timestamp_ntz, "
              "synced_at timestamp_ntz")
_ADDRESS = "struct<line1: string, city: string, state: string, postal_code: string>"

SCHEMAS: dict[str, str] = {
    "job_versions": (
        "job string, dbid string, description string, status string, job_type string, "
        "job_complete boolean, ar_customer string, cost_account_prefix string, "
        "daily_entry_control string, supervisor string, estimator string, coordinator string, "
        "size decimal(18,2), revised_contract_amount decimal(18,2), "
        "co_request_contract_changes decimal(18,2), cost_rate_override decimal(9,6), "
        "estimated_start_date date, revised_start_date date, actual_start_date date, "
        "estimated_comp_date date, revised_comp_date date, actual_complete_date date, "
        "date_stamp timestamp_ntz, " + _VERSIONED),
    "cost_entries": (
        "row_id bigint, dbid string, job string, cost_code string, transaction_type string, "
        "transaction_date date, accounting_date date, amount decimal(18,2), "
        "debit_account string, credit_account string, batch bigint, invoice string, "
        "date_stamp date, time_stamp string, operator_stamp string, " + _REPLICATED),
    "ledger_entries": (
        "entry_id bigint, dbid string, batch bigint, run_number bigint, sequence_number bigint, "
        "account string, job string, accounting_date date, date_stamp date, "
        "transaction_desc string, debit decimal(18,2), credit decimal(18,2), " + _REPLICATED),
    "customer_master": (
        "customer string, dbid string, name string, telephone string, gl_prefix string, "
        + _REPLICATED),
    "receivable_entries": (
        "row_id bigint, dbid string, customer string, invoice string, job string, "
        "transaction_type string, amount decimal(18,2), accounting_date date, due_date date, "
        "status_date date, status_type string, status_seq int, sequence int, "
        "credit_account_accrual string, batch bigint, batch_source string, amount_type string, "
        + _REPLICATED),
    "payable_headers": (
        "invoiceid bigint, vendor string, invoice string, description string, invoice_date date, "
        "accounting_date date, deleted int, inserted_in_ap int, inserted_by string, "
        "date_stamp timestamp_ntz, " + _VERSIONED),
    "payable_lines": (
        "invoiceid bigint, distseq int, job string, cost_code string, category string, "
        "amount decimal(18,2), expense_account string, ap_account string, " + _VERSIONED),
    "field_jobs": (
        "job_id bigint, modified_at timestamp_ntz, "
        "job_info struct<job_number: string, job_name: string, associated_job_id: bigint, "
        "division: string, status: string, date_added: timestamp_ntz, "
        "date_last_update: timestamp_ntz, reason_for_closing: string>, "
        "customer struct<individual_id: bigint, first_name: string, last_name: string, "
        "addresses: array<struct<line1: string, line2: string, city: string, state: string, "
        "postal_code: string, country: string>>>, "
        "dates array<struct<date_name: string, date_type_id: int, value: timestamp_ntz, "
        "entered_by: struct<first_name: string, last_name: string>, when_entered: timestamp_ntz>>, "
        "internal_participants array<struct<id: bigint, role: string, first_name: string, "
        "last_name: string>>, "
        "company_relations array<struct<relationship_type: int, relationship_type_name: string, "
        "company_id: bigint, company_name: string>>, "
        "individual_relations array<struct<relationship_type: int, individual_id: bigint, "
        "first_name: string, last_name: string>>"),
    "field_accounting": (
        "job_id bigint, modified_at timestamp_ntz, total_estimates decimal(18,2), "
        "total_job_cost decimal(18,2), labor_cost decimal(18,2), subtrade_cost decimal(18,2), "
        "gross_profit_pct decimal(18,2), labor_gp_pct decimal(18,2), "
        "materials_gp_pct decimal(18,2), subtrade_gp_pct decimal(18,2), "
        "invoices array<struct<invoice_id: bigint, amount: decimal(18,2), tax: decimal(18,2), "
        "invoice_balance: decimal(18,2), date_added: timestamp_ntz, date_invoiced: date, "
        "line_items: array<struct<line_item_id: bigint, item_description: string, "
        "rate: decimal(18,2), extended_amount: decimal(18,2), line_date: date>>>>, "
        "payments array<struct<payment_id: bigint, invoice_id: bigint, amount: decimal(18,2), "
        "discount_amount: decimal(18,2), date_paid: date, mode: string>>, "
        "job_costings array<struct<job_costing_id: bigint, cost_date: date, quantity: double, "
        "rate: decimal(18,2), extended: decimal(18,2), category: string>>"),
    "rate_cards": (
        "card string, dbid string, division string, type_number string, "
        "lower_limit decimal(18,2), upper_limit decimal(18,2), cost_rate decimal(9,6)"),
    "payroll_files": (
        "file_name string, line_no bigint, modified_at timestamp_ntz, id string, "
        "employee_name string, work_date date, hours decimal(9,2), wages decimal(18,2), "
        "hourly_rate decimal(18,2), pay_code string, account string"),
    "accounting_records": (
        "record_id bigint, cost_code struct<job: string, dbid: string, cost_code: string, "
        "description: string, status: string, extra: string, is_deleted: boolean, "
        "synced_at: timestamp_ntz>, receipt struct<dbid: string, customer: string, "
        "invoice: string, job: string, activity_type: string, cash_receipt_type: string, "
        "amount: decimal(18,2), activity_date: date, bank_account: string, deposit_id: string, "
        "is_deleted: boolean, synced_at: timestamp_ntz>, bank struct<bank_account: string, "
        "deposit_id: string, type: string, description: string, accounting_date: date, "
        "addition: decimal(18,2), subtraction: decimal(18,2), is_posted: boolean, "
        "is_voided: boolean, is_deleted: boolean, synced_at: timestamp_ntz>, "
        "project struct<project_id: string, name: string, status: string, "
        "changed_at: timestamp_ntz, is_deleted: boolean>, expense_report struct<"
        "approval_status_code: string, approval_status_name: string, "
        "payment_status_code: string, payment_status_name: string, submitted_on: date>, "
        "expense struct<report_id: bigint, user_id: string, transaction_date: date, "
        "posted_amount: decimal(18,2), approved_amount: decimal(18,2), expense_type: string, "
        "vendor: string, org_unit_1: string, org_unit_2: string>, "
        "itemization struct<entry_id: bigint, amount: decimal(18,2)>, "
        "split struct<itemization_id: bigint, percentage: decimal(9,2), job: string, "
        "division: string, account_code: string>"),
    "subsidiary_accounting": (
        "record_id bigint, customer struct<name: string, full_name: string, parent_id: bigint, "
        "parent_name: string, job_status: string, job_description: string, job_start_date: date, "
        "job_projected_end_date: date, job_end_date: date, created_at: timestamp_ntz>, "
        "estimate struct<customer_id: bigint, total_amount: decimal(18,2), estimate_date: date>, "
        "invoice struct<customer_name: string, template_name: string, subtotal: decimal(18,2), "
        "applied_amount: decimal(18,2), invoice_date: date, due_date: date, ship_date: date, "
        "is_paid: boolean>"),
    "uploaded_lines": (
        "file_name string, line_no bigint, modified_at timestamp_ntz, "
        "staff struct<associate_id: string, position_id: string, first_name: string, "
        "last_name: string, job_title: string, department: string, location: string, "
        "position_status: string, hire_date: date, termination_date: date, reports_to: string, "
        "annual_salary: decimal(18,2)>, aging struct<client: string, job: string, "
        "current: decimal(18,2), d1_30: decimal(18,2), d31_60: decimal(18,2), "
        "d61_90: decimal(18,2), over_90: decimal(18,2), total: decimal(18,2)>, "
        "wip struct<job: string, team: string, contract: decimal(18,2), budget: decimal(18,2), "
        "cost: decimal(18,2), billed: decimal(18,2)>, access struct<email: string, "
        "location: string>"),
    "crm_documents": (
        "document_id bigint, modified_at timestamp_ntz, is_active boolean, "
        "company struct<info: struct<name: string, company_type: string, "
        "categories: array<string>, campaigns: array<string>, parent_company_id: bigint, "
        "responsible_rep: struct<first_name: string, last_name: string>, sales_stage: string>, "
        f"contacts: array<struct<contact_id: bigint, address: {_ADDRESS}, "
        f"billing_address: {_ADDRESS}, mailing_address: {_ADDRESS}, email: string, "
        "main_phone: struct<number: string, extension: string>>>>, "
        "individual struct<info: struct<name: struct<first_name: string, last_name: string>, "
        "company_id: bigint, contact_type: string, title: string, categories: array<string>, "
        "responsible_rep: struct<first_name: string, last_name: string>, sales_stage: string>>, "
        "location struct<provider_id: bigint, name: string, address: struct<line1: string, "
        "city: string, state: string, postal_code: string>, main_phone: string, "
        "primary_contact: struct<first_name: string, last_name: string>, "
        "development_manager: struct<first_name: string, last_name: string>>"),
    "general_ledger": (
        "entry_id bigint, account_no string, account_title string, account_type string, "
        "category string, normal_balance string, book_id string, currency string, "
        "entry_state string, entry_date date, amount decimal(18,2)"),
}


def schema_of(name: str) -> StructType:
    """The declared schema of an input table."""
    return StructType.fromDDL(SCHEMAS[name])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table from ``root`` with its declared schema."""
    return spark.read.schema(schema_of(name)).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables under one folder: ``Tables(spark, root).cost_entries``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
