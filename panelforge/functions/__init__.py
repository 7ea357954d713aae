"""Column-level helpers shared by every operator."""

from panelforge.functions.arith import div, finite, nan_to_null, null_if_not_finite, safe_ratio
from panelforge.functions.symbols import instrument_of, is_six_digits, to_dotted, from_dotted

__all__ = [
    "div",
    "finite",
    "nan_to_null",
    "null_if_not_finite",
    "safe_ratio",
    "instrument_of",
    "is_six_digits",
    "to_dotted",
    "from_dotted",
]
