"""Column names, roles and types of the tables cashcast reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

KEY = "agent_id"
DATE = "TransactionDate"

# The eleven transaction categories, in the order their columns are stored.
CATEGORIES = [
    "Withdrawal", "Deposit", "Airtime", "BillPayment", "WalletTransfer", "Transfer",
    "Levy", "Commission", "Reversal", "Insurance", "Other",
]

TARGET_WITHDRAWAL = "Target_Next_Day_Withdrawal_Amount"
TARGET_DEPOSIT = "Target_Next_Day_Deposit_Amount"
TARGET_HAS_DEPOSIT = "Target_Has_Deposit_Tomorrow"
TARGETS = [TARGET_WITHDRAWAL, TARGET_DEPOSIT, TARGET_HAS_DEPOSIT]

_CATEGORY_COLUMNS = [c for cat in CATEGORIES for c in (f"{cat}_Amount", f"{cat}_Count")]

# The 50 columns of the canonical daily table, in stored order.
CANONICAL_COLUMNS = [
    DATE, "Total_Debit", "Total_Credit", "Transaction_Count", "Closing_Balance", "Net_Flow",
    *_CATEGORY_COLUMNS,
    "DayOfWeek", "Month", "WeekOfMonth", "Quarter", "IsWeekend",
    "Average_Withdrawal_Size", "Average_Deposit_Size", "Credit_Debit_Ratio",
    "Lag_1_Withdrawal_Amount", "Lag_1_Deposit_Amount",
    "Lag_7_Withdrawal_Amount", "Lag_7_Deposit_Amount",
    "Lag_30_Withdrawal_Amount", "Lag_30_Deposit_Amount",
    "Rolling_7_Day_Withdrawal_Amount", "Rolling_7_Day_Deposit_Amount",
    "Rolling_30_Day_Withdrawal_Amount", "Rolling_30_Day_Deposit_Amount",
    TARGET_WITHDRAWAL, TARGET_DEPOSIT, "Has_Deposit", TARGET_HAS_DEPOSIT,
]

INTEGER_COLUMNS = frozenset(
    ["Transaction_Count", *[f"{c}_Count" for c in CATEGORIES],
     "DayOfWeek", "Month", "WeekOfMonth", "Quarter", "IsWeekend", "Has_Deposit", TARGET_HAS_DEPOSIT]
)

# The 46 model features: stored positions 2-46, then Has_Deposit.
FEATURE_COLUMNS = CANONICAL_COLUMNS[1:46] + ["Has_Deposit"]

NUMERIC_COLUMNS = CANONICAL_COLUMNS[1:]


def canonical_type(name: str) -> T.DataType:
    if name == DATE:
        return T.DateType()
    return T.LongType() if name in INTEGER_COLUMNS else T.DoubleType()


def canonical_struct(with_key: bool = True) -> T.StructType:
    fields = [T.StructField(KEY, T.LongType())] if with_key else []
    fields += [T.StructField(c, canonical_type(c)) for c in CANONICAL_COLUMNS]
    return T.StructType(fields)


def column_role(name: str) -> str:
    if name == KEY:
        return "key"
    if name == DATE:
        return "date"
    if name in TARGETS:
        return "target"
    return "feature"


# Old daily-table names and the canonical names they are repaired to.
OLD_NAME_REPAIRS = [
    ("Target_Withdrawal_Tomorrow", TARGET_WITHDRAWAL),
    ("Rolling_7_Day_Average", "Rolling_7_Day_Withdrawal_Amount"),
    ("Rolling_30_Day_Average", "Rolling_30_Day_Withdrawal_Amount"),
    ("Lag_1_Day", "Lag_1_Withdrawal_Amount"),
    ("Lag_7_Day", "Lag_7_Withdrawal_Amount"),
    ("Lag_30_Day", "Lag_30_Withdrawal_Amount"),
    ("Cash_Flow_Ratio", "Credit_Debit_Ratio"),
]

# Columns of the older 21-column daily table, in output order.
LEGACY_COLUMNS = [
    DATE, "DayOfWeek", "Liquidity_Risk", "Transaction_Count", "Withdrawal_Count", "Deposit_Count",
    "Month", "WeekOfMonth", "IsWeekend", "Total_Debit", "Total_Credit", "Closing_Balance", "Net_Flow",
    "Rolling_7_Day_Withdrawal_Amount", "Rolling_30_Day_Withdrawal_Amount",
    "Lag_1_Withdrawal_Amount", "Lag_7_Withdrawal_Amount", "Lag_30_Withdrawal_Amount",
    "Credit_Debit_Ratio", "Transaction_Intensity", TARGET_WITHDRAWAL,
]

# Raw statement columns; the date column may carry any of the alternative names.
STATEMENT_TEXT_COLUMNS = ["TransactionDate", "TransactionTime", "Narration", "Reference", "Debit", "Credit", "Balance"]
DATE_COLUMN_ALIASES = ["TransactionDate", "Date", "Transaction Date", "Transaction_Date", "Value Date"]
RAW_REQUIRED = ["Narration", "Reference", "Debit", "Credit"]

STATEMENT_LINES_SCHEMA = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("row_seq", T.LongType()),
    T.StructField("file_id", T.LongType()),
    *[T.StructField(c, T.StringType()) for c in STATEMENT_TEXT_COLUMNS],
    T.StructField("loaded_at", T.TimestampType()),
])

AGENTS_SCHEMA = T.StructType([
    T.StructField("agent_id", T.LongType()),
    T.StructField("agent_code", T.StringType()),
    T.StructField("business_name", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("provider", T.StringType()),
    T.StructField("wallet_account", T.StringType()),
    T.StructField("settlement_account", T.StringType()),
    T.StructField("onboarded_on", T.DateType()),
    T.StructField("tier", T.StringType()),
    T.StructField("status", T.StringType()),
])

STATEMENT_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("file_format", T.StringType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("uploaded_at", T.TimestampType()),
])

UPLOAD_ROWS_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
])

FORECAST_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("model_name", T.StringType()),
])

FORECAST_LOG_SCHEMA = T.StructType([
    T.StructField("log_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("predicted_withdrawal", T.DoubleType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("session_id", T.StringType()),
])

STATEMENT_WORKBOOKS_SCHEMA = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("agent_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("content", T.BinaryType()),
    T.StructField("received_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "agents": AGENTS_SCHEMA,
    "statement_files": STATEMENT_FILES_SCHEMA,
    "statement_lines": STATEMENT_LINES_SCHEMA,
    "upload_rows": UPLOAD_ROWS_SCHEMA,
    "forecast_requests": FORECAST_REQUESTS_SCHEMA,
    "forecast_log": FORECAST_LOG_SCHEMA,
    "statement_workbooks": STATEMENT_WORKBOOKS_SCHEMA,
}
