"""Declared schemas of the input tables and a checked reader.

Each input table is read from `<data_dir>/<name>.parquet`.  The reader checks
the file's columns and types against the declared schema, fails on a missing
or mistyped column, and returns the declared columns only, so Spark prunes
everything else at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MONEY = "decimal(18,2)"

_SALES_MONEY = [
    "order_quantity_pounds", "net_revenue", "tier_1_total", "tier_2_total", "tier_3_total",
    "tier_4_total", "cost_to_serve", "enterprise_profit", "interplant_freight_allocation",
    "wh_handling_interplant_allocation", "plant_ops_non_value_allocation",
    "plant_ops_filling_packaging_allocation", "plant_ops_production_processing_allocation",
    "plant_ops_milk_receiving_allocation", "plant_ops_testing_allocation",
]

SALES_LEDGER_DDL = ", ".join(
    [
        "invoice_id_line string", "extract_timestamp timestamp", "l3_customer_name string",
        "product_distance_zone string", "primary_production_plant_name string",
        "fulfillment_facility_name string", "ibp_group_2_text string", "kosher_indicator int",
        "organic_indicator int", "non_gmo_indicator int", "lactose_free_indicator int",
        "product_brand_type_text string", "asset_type string", "distribution_channel_text string",
        "order_type_dairy_cheese string", "invoice_date date", "calendar_date date", "fiscal_year int",
    ]
    + [f"{c} {MONEY}" for c in _SALES_MONEY]
    + ["line_note string"]
)

_DIST_MONEY_1 = ["ship_qty", "return_amount"]
_DIST_MONEY_2 = ["net_revenue", "unit_price", "system_unit_price", "price_override_cost"]
_DIST_MONEY_3 = [
    "cogs", "variable_transaction_costs", "semi_variable_transaction_costs", "semi_fixed_systemic_costs",
    "fixed_systemic_costs", "cost_to_serve", "tier_1_costs_less_cogs", "return_handling_ops_labor",
    "return_freight", "handling_ops_labor", "gross_profit", "profit_post_tier_2", "enterprise_profit",
]

DISTRIBUTION_LEDGER_DDL = ", ".join(
    [
        "invoice_id_line string", "ledger_id bigint", "bill_to_customer_id bigint",
        "bill_to_customer_name string", "customer_type string", "customer_size string",
        "customer_city string", "customer_state string", "price_class string", "price_matrix_id bigint",
        "price_branch_id bigint", "product_type string", "commodity_code string", "commodity_desc string",
        "product_id bigint", "order_date date", "invoice_date date", "invoice_month string",
        "extract_timestamp timestamp", "outside_sales_id bigint", "order_channel string", "is_return int",
    ]
    + [f"{c} {MONEY}" for c in _DIST_MONEY_1]
    + ["return_code_broad string"]
    + [f"{c} {MONEY}" for c in _DIST_MONEY_2]
    + ["is_price_override int"]
    + [f"{c} {MONEY}" for c in _DIST_MONEY_3]
)

PRICE_MATRIX_DDL = (
    "EclipseMatrixId bigint, EffectiveDate date, MatrixID_ADJ string, PM_Part1 string, "
    "PM_Part2 string, PM_Part3 string, PriceFormulaCleaned string"
)
VALIDATION_RULES_DDL = "target_table string, validation_type string, column_name string, rule string"
USER_SELECTIONS_DDL = (
    "selection_id bigint, user_cred string, l3_customer string, product_type string, metric string, "
    "threshold double, saved_at timestamp, note string"
)

DECLARED = {
    "sales_ledger": SALES_LEDGER_DDL,
    "distribution_ledger": DISTRIBUTION_LEDGER_DDL,
    "price_class_matrix": PRICE_MATRIX_DDL,
    "validation_rules": VALIDATION_RULES_DDL,
    "user_selections": USER_SELECTIONS_DDL,
}


class SchemaMismatch(ValueError):
    """A source table lacks a declared column or stores it with another type."""


def declared_schema(name: str) -> StructType:
    return StructType.fromDDL(DECLARED[name])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_schema(df: DataFrame, expected: StructType, name: str = "table") -> DataFrame:
    """Fail on a missing or mistyped column; return the declared columns in order."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in expected.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*[df[f.name] for f in expected.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table, checked against its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    if name in DECLARED:
        return check_schema(df, declared_schema(name), name)
    return df
