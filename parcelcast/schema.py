"""Column names, table schemas and validation constraints for the request form."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

SEED = 42

# Allowed values for each request form attribute: a list of choices or an inclusive range.
FORM_CHOICES = {
    "warehouse_block": ("A", "B", "C", "D", "F"),
    "shipment_mode": ("Flight", "Road", "Ship"),
    "importance": ("low", "medium", "high"),
    "gender": ("M", "F"),
}
FORM_RANGES = {
    "care_calls": (2, 7),
    "rating": (1, 5),
    "cost": (90, 320),
    "prior_purchases": (2, 10),
    "discount": (1, 65),
    "weight_g": (1000, 8000),
}

# Maps export file header fields to column names, in file order.
EXPORT_HEADER = {
    "ID": "id",
    "Warehouse_block": "warehouse_block",
    "Mode_of_Shipment": "shipment_mode",
    "Customer_care_calls": "care_calls",
    "Customer_rating": "rating",
    "Cost_of_the_Product": "cost",
    "Prior_purchases": "prior_purchases",
    "Product_importance": "importance",
    "Gender": "gender",
    "Discount_offered": "discount",
    "Weight_in_gms": "weight_g",
    "Reached.on.Time_Y.N": "label",
}

CATEGORIES = tuple(FORM_CHOICES)
MEASURES = tuple(FORM_RANGES)
ATTRIBUTES = tuple(
    name for name in EXPORT_HEADER.values() if name in CATEGORIES + MEASURES
)

# Categorical columns used to segment outcomes and model metrics.
SEGMENTS = ("shipment_mode", "importance", "warehouse_block")

CODED_CATEGORIES = ("importance", "gender")
CODES = tuple(f"{name}_code" for name in CODED_CATEGORIES)

# Maps each one-hot indicator to its source column and value. Block A and mode Flight are the all-zero baseline.
INDICATORS = {
    "block_b": ("warehouse_block", "B"),
    "block_c": ("warehouse_block", "C"),
    "block_d": ("warehouse_block", "D"),
    "block_f": ("warehouse_block", "F"),
    "mode_road": ("shipment_mode", "Road"),
    "mode_ship": ("shipment_mode", "Ship"),
}
DERIVED = (
    "cost_to_weight",
    "cost_x_weight",
    "discount_ratio",
    "calls_to_purchases",
    "cost_weight_discount",
)
FEATURES = (*MEASURES, *CODES, *INDICATORS, *DERIVED)


def _struct(**field_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in field_types.items()]
    )


_ATTRIBUTE_TYPES = {
    name: StringType() if name in CATEGORIES else LongType() for name in ATTRIBUTES
}

TABLES = {
    "shipments": _struct(id=LongType(), **_ATTRIBUTE_TYPES, label=IntegerType()),
    "shipment_file_lines": _struct(
        file_name=StringType(), line_no=LongType(), line_text=StringType()
    ),
    "scoring_requests": _struct(
        request_id=LongType(),
        submitted_at=TimestampNTZType(),
        shipment_id=LongType(),
        **_ATTRIBUTE_TYPES,
    ),
    "model_scores": _struct(
        shipment_id=LongType(),
        model=StringType(),
        fold=IntegerType(),
        label=IntegerType(),
        probability=DoubleType(),
        margin=DoubleType(),
        scored_at=TimestampNTZType(),
    ),
    "saved_encoders": _struct(
        column_name=StringType(), category=StringType(), code=IntegerType()
    ),
    "saved_scaler": _struct(
        column_name=StringType(), center=DoubleType(), spread=DoubleType()
    ),
    "saved_model_inputs": _struct(feature=StringType(), input_no=IntegerType()),
    "saved_model_nodes": _struct(
        node_key=StringType(),
        tree_no=IntegerType(),
        node_no=IntegerType(),
        feature=StringType(),
        split_at=DoubleType(),
        yes_node=IntegerType(),
        no_node=IntegerType(),
        leaf_value=DoubleType(),
        gain=DoubleType(),
    ),
}
SHIPMENT_COLUMNS = tuple(TABLES["shipments"].names)
