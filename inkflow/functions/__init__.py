"""Column expressions: text-to-number reads, Pacific wall clock, file names, object keys."""

from inkflow.functions.clock import (
    day_key,
    epoch_to_utc,
    epoch_to_wall_clock,
    key_text,
    local_midnight_epoch,
    midnight_epoch,
    parse_wall_clock,
    wall_clock_text,
    wall_clock_to_epoch,
)
from inkflow.functions.names import object_key, sanitize_filename
from inkflow.functions.numbers import digits_epoch, signed_integer, text_flag

__all__ = [
    "day_key", "digits_epoch", "epoch_to_utc", "epoch_to_wall_clock", "key_text",
    "local_midnight_epoch", "midnight_epoch", "object_key", "parse_wall_clock",
    "sanitize_filename", "signed_integer", "text_flag", "wall_clock_text", "wall_clock_to_epoch",
]
