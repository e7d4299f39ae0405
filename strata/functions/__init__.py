"""Column expressions shared by the operators (all JVM-side built-ins)."""

from strata.functions.numeric import exact_mean, fit_int32, to_decimal
from strata.functions.keys import scd_id, version_key_text
from strata.functions.compare import differing_columns, same_values
from strata.functions.text import iso_utc_text, normalize_label, parse_instant

__all__ = [
    "exact_mean", "fit_int32", "to_decimal", "scd_id", "version_key_text",
    "differing_columns", "same_values", "iso_utc_text", "normalize_label",
    "parse_instant",
]
