"""Column expressions used by the analyses."""

from salarium.functions.cleaning import (
    decode,
    normalize_code,
    ordinal_encode,
    region_of,
    relabel,
    trim_spaces,
)
from salarium.functions.formatting import (
    cast_label,
    concat_label,
    format_value,
    rescale,
    round_half_even,
    round_half_up,
)

__all__ = [
    "cast_label", "concat_label", "decode", "format_value", "normalize_code",
    "ordinal_encode", "region_of", "relabel", "rescale", "round_half_even",
    "round_half_up", "trim_spaces",
]
