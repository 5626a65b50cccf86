"""Names, labels and parameters shared by the jobs.

Everything here is data, not logic: the cost measures, the reporting grain,
the source-to-canonical renames and the fixed label sets the reporting
tables use.  Jobs take these as defaults and accept overrides.
"""

from __future__ import annotations

from fractions import Fraction

# Sales ledger source columns renamed to the canonical reporting names.
SALES_RENAMES = {
    "l3_customer_name": "l3_customer",
    "product_distance_zone": "product_distance",
    "primary_production_plant_name": "production_plant",
    "fulfillment_facility_name": "fulfillment_warehouse",
    "ibp_group_2_text": "product_type",
    "non_gmo_indicator": "gmo_indicator",
    "lactose_free_indicator": "lactose_indicator",
    "product_brand_type_text": "brand",
    "asset_type": "packaging",
    "distribution_channel_text": "distribution_channel",
    "order_type_dairy_cheese": "order_type",
    "tier_2_total": "tier_2",
    "tier_3_total": "tier_3",
}

# The 11-column reporting grain of the sales tables, in output order.
GRAIN = [
    "l3_customer",
    "product_distance",
    "production_plant",
    "fulfillment_warehouse",
    "product_type",
    "kosher_indicator",
    "organic_indicator",
    "gmo_indicator",
    "lactose_indicator",
    "brand",
    "packaging",
]

INDICATORS = ["kosher_indicator", "organic_indicator", "gmo_indicator", "lactose_indicator"]

# Labels for indicator values 1 and 0; any other value, null included, is "Other".
INDICATOR_LABELS = {
    "kosher_indicator": ("Kosher", "Non - Kosher"),
    "organic_indicator": ("Organic", "Non - Organic"),
    "gmo_indicator": ("Non - GMO", "GMO"),
    "lactose_indicator": ("Lactose - Free", "Contains Lactose"),
}
OTHER_LABEL = "Other"

# Allocation columns that make up the two composite allocation measures.
INTERPLANT_PARTS = ["interplant_freight_allocation", "wh_handling_interplant_allocation"]
PLANT_OPS_PARTS = [
    "plant_ops_non_value_allocation",
    "plant_ops_filling_packaging_allocation",
    "plant_ops_production_processing_allocation",
    "plant_ops_milk_receiving_allocation",
    "plant_ops_testing_allocation",
]

# The 8 base cost measures, in reporting order.
BASE_MEASURES = [
    "cost_to_serve",
    "tier_2",
    "tier_3",
    "tier_2_3",
    "enterprise_profit",
    "interplant_logistics",
    "plant_ops",
    "net_revenue",
]

# Metric formats: name suffix and the label used in the benchmark table.
FORMATS = [("", "Actual $"), ("_pct_sales", "% Sales"), ("_per_lb", "$/lb")]

ALL_METRICS = [b + s for b in BASE_MEASURES for s, _ in FORMATS]
# Revenue as a share of itself is 100 or 0 and carries no information.
ANALYSED_METRICS = [m for m in ALL_METRICS if m != "net_revenue_pct_sales"]

REVENUE = "net_revenue"
POUNDS = "order_quantity_pounds"

# Product type removed from every reporting table.
EXCLUDED_PRODUCT_TYPE = "Production/WIP"
# (order type, product type) pairs that are not benchmarked or listed as dimensions.
EXCLUDED_PAIRS = [
    ("Dairy Foods", "Production/WIP"),
    ("Cheese", "Milk Protein Concentrate(MPC)"),
    ("Cheese", "NULL"),
    ("Cheese", "Sour Cream"),
]

# Source field names behind the dimension columns, used for "No <field>" labels.
DIMENSION_SOURCE_FIELDS = {
    "l3_customer": "l3_customer_name",
    "product_distance": "product_distance_zone",
    "production_plant": "primary_production_plant_name",
    "fulfillment_warehouse": "fulfillment_facility_name",
    "product_type": "ibp_group_2_text",
    "brand": "product_brand_type_text",
    "packaging": "asset_type",
    "distribution_channel": "distribution_channel_text",
    "order_type": "order_type_dairy_cheese",
    "fiscal_year": "fiscal_year",
}
# Missing-value label that does not follow the underscores-to-words rule.
MISSING_LABEL_OVERRIDES = {"order_type": "No Order Type - Dairy Cheese"}

COHORT_SEPARATOR = " | "

# Benchmark grid: 5th to 95th percentile in steps of 5.
GRID = [Fraction(i, 20) for i in range(1, 20)]
GRID_LABELS = [f"p{5 * i}" for i in range(1, 20)]

# Target percentile of the cohort grid per order type; unmapped types use the default.
BAD_TARGETS = {"Cheese": "p5"}
BAD_DEFAULT = "p10"
GOOD_TARGETS = {"Cheese": "p95"}
GOOD_DEFAULT = "p90"

RECENCY_QUARTERS = 8
IQR_FACTOR = 1.5
TRAILING_MONTHS = 24

# Recency-frequency segments, indexed by (R offset from n, F offset from n).
RF_BINS = 3
RF_NO_BREACH_SEGMENT = "NA"

# Sales distribution ledger.
ENTITY_KEY = [
    "bill_to_customer_id",
    "price_class",
    "product_type",
    "customer_type",
    "bill_to_customer_name",
    "commodity_code",
]

# Return reasons reported as share columns.
RETURN_REASONS = ["Damaged", "Wrong Item", "Late/Cancelled", "Customer Error", "Overstock", "UNKNOWN"]

# Customer spend bands: upper edge (inclusive unless noted) and label.
SPEND_BANDS = [
    ("$0-$500k", 500_000, True),
    ("$501k-$999k", 1_000_000, False),
    ("$1M-$2.5M", 2_500_000, True),
]
SPEND_TOP_BAND = ">$2.5M"

INSIDE_SALES = "Inside Sales"
OUTSIDE_SALES = "Outside Sales"

DEFAULT_SCORE_REQUIRED = 75.0
