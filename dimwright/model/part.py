"""The part dimension, which has a numeric business key and shares the customer load logic."""

from __future__ import annotations

from dataclasses import replace

from dimwright.functions.derivations import Bands, banded
from dimwright.model.dimension import DimensionSpec
from dimwright.model.schema import (
    BIGINT,
    DOUBLE,
    INT,
    TEXT,
    TIME,
    Default,
    Field,
    TableSchema,
)

SIZE_BANDS = Bands({"Small": 10, "Medium": 30}, top="Large")

SOURCE_PART = TableSchema(
    "source_part",
    (
        Field("p_partkey", BIGINT, "The part's number in the catalog", required=True),
        Field("p_name", TEXT, "Name"),
        Field("p_brand", TEXT, "Brand"),
        Field("p_size", INT, "Size"),
        Field("max_quantity", DOUBLE, "Largest quantity on one order line"),
    ),
    unique=("p_partkey",),
    description="The part catalog with each part's largest order line",
)

DIM_PART = TableSchema(
    "dim_part",
    (
        Field("part_key", BIGINT, "The warehouse's permanent key", required=True),
        *SOURCE_PART.pick("p_partkey", "p_name", "p_brand", "p_size"),
        Field("size_band", TEXT, "Band of size"),
        SOURCE_PART["max_quantity"],
        Field(
            "load_date",
            TIME,
            "Last insert or update",
            required=True,
            default=Default.RUN_TIME,
        ),
    ),
    unique=("part_key", "p_partkey"),
    description="One row for every part ever loaded",
)

PART = DimensionSpec(
    source=SOURCE_PART,
    staging=replace(
        SOURCE_PART, name="staging_part", description="The latest validated extract"
    ),
    target=DIM_PART,
    business_key="p_partkey",
    surrogate_key="part_key",
    tracked=("p_name", "p_brand", "max_quantity"),
    derivations=(banded("size_band", "p_size", SIZE_BANDS),),
    lookup_columns=("size_band",),
)
