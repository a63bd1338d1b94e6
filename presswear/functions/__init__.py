"""Column expressions shared by the operators: ids, dates, wear and urgency rules, formatting."""

from presswear.functions.columns import (
    clamp,
    clean_id,
    excel_or_text_date,
    iso_or_dayfirst_date,
    kind_rank,
    mass_kg,
    safe_inverse_ratio,
    urgency,
)

__all__ = [
    "clamp",
    "clean_id",
    "excel_or_text_date",
    "iso_or_dayfirst_date",
    "kind_rank",
    "mass_kg",
    "safe_inverse_ratio",
    "urgency",
]
