"""Column expressions shared by the operators."""

from tillroll.functions.costs import (
    COST_EXACT,
    NUMBER_TEXT,
    QUANTITY_EXACT,
    as_double,
    cost_exact,
    cost_value,
    exact_ratio,
    quantity_exact,
    spells_number,
)
from tillroll.functions.keys import content_digest, name_key
from tillroll.functions.times import (
    filing_day,
    iso_day,
    purchase_day,
    purchase_hour,
    valid_datetime,
)

__all__ = [
    "COST_EXACT",
    "NUMBER_TEXT",
    "QUANTITY_EXACT",
    "as_double",
    "content_digest",
    "cost_exact",
    "cost_value",
    "exact_ratio",
    "filing_day",
    "iso_day",
    "name_key",
    "purchase_day",
    "purchase_hour",
    "quantity_exact",
    "spells_number",
    "valid_datetime",
]
