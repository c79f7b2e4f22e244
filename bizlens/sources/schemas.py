"""Declared schemas of the raw extracts (Spark DDL strings).

Inputs are read with these schemas instead of inferring them, so a changed
extract fails loudly at the scan and column pruning works from the first run.
``ts`` columns are wall-clock timestamps without a zone (TIMESTAMP_NTZ); money is
DECIMAL(18,2); JSON stays text until a job parses it.
"""

from __future__ import annotations


LEADS = (
    "leadid string, product string, activity string, accountid string, customer_id bigint, "
    "created_by string, assign_to string, company_name string, first_name string, last_name string, "
    "phone_mobile string, emails string, date_entered timestamp_ntz, status string, leadlifetime int, "
    "date_converted timestamp_ntz, description string, lead_source string, campaign string, "
    "campaignnum bigint, media string, date_modified timestamp_ntz, status_changed timestamp_ntz, "
    "do_not_call boolean, statustype string, campaign_date_entered timestamp_ntz, "
    "marketing_campaign string, country string"
)

INTERACTIONS = (
    "customer_ids string, interaction string, date timestamp_ntz, duration int, direction string, "
    "status string, phone_number string, admin_user_name string, department string, "
    "from_email string, to_email string, products string"
)

CUSTOMERS = (
    "accountid string, customer_id bigint, estimated_profit decimal(18,2), `group` string, "
    "groupcategory string, temporary int"
)

OPPORTUNITIES = (
    "leadid string, opportunity_mid_status string, is_deleted boolean, product_type_c string, "
    "product_amount int, product_price decimal(18,2)"
)

CAMPAIGNS = (
    "campaignid bigint, year int, month int, cost_per_lead_usd decimal(18,2), "
    "cost_per_lead_ils decimal(18,2)"
)

PRODUCT_SALES = (
    "customer_id bigint, product_line string, `group` string, saley_n string, sale_date timestamp_ntz"
)

FEATURE_LINES = (
    "invoice_id bigint, invoice_date date, domain string, customer_id string, customer_name string, "
    "customer_type string, feature_name string, feature_total_price decimal(18,2), "
    "customerinvoicestatus string, is_deleted boolean"
)

INVOICES = ("invoice_id bigint, invoice_num int, customer_id bigint, is_deleted boolean")

SALES_RECORDS = ("customer_id bigint, createdbydepartment string")

PROJECTS = (
    "id bigint, title string, description string, created_at string, updated_at string, "
    "start_date date, end_date date, category string, creator string, manager string, assigned string"
)

TASKS = (
    "id decimal(20,0), ticket string, title string, description string, project string, list string, "
    "stage string, creator string, assigned string, comments decimal(10,2), percent_progress int, "
    "parent_id decimal(20,0), sub_tasks decimal(10,2), created_at string, updated_at string, "
    "completed_at string, start_date date, completed boolean, completed_by bigint, "
    "estimated_mins decimal(10,2), estimated_hours decimal(10,2)"
)

PEOPLE = ("id bigint, first_name string, last_name string, email string")
TASK_DUE_DATES = "task_id bigint, set_at timestamp_ntz, due_date date"
WORK_CALENDAR = "day date, opens int, closes int, reason string"

SCHEMAS: dict[str, str] = {
    "leads": LEADS,
    "interactions": INTERACTIONS,
    "customers": CUSTOMERS,
    "opportunities": OPPORTUNITIES,
    "campaigns": CAMPAIGNS,
    "product_sales": PRODUCT_SALES,
    "feature_lines": FEATURE_LINES,
    "invoices": INVOICES,
    "sales_records": SALES_RECORDS,
    "projects": PROJECTS,
    "tasks": TASKS,
    "people": PEOPLE,
    "task_due_dates": TASK_DUE_DATES,
    "work_calendar": WORK_CALENDAR,
}
