"""Column expressions shared by the operators: JSON fields, exact rounding, outcomes."""

from rookery.functions.json_fields import field, is_falsy, is_number, json_text, json_type, number, type_name
from rookery.functions.numeric import div_half_up, percent_text, round_percent
from rookery.functions.outcomes import flip_outcome, white_outcome

__all__ = [
    "div_half_up",
    "field",
    "flip_outcome",
    "is_falsy",
    "is_number",
    "json_text",
    "json_type",
    "number",
    "percent_text",
    "round_percent",
    "type_name",
    "white_outcome",
]
