"""Column expressions shared by the jobs; all run inside Spark's generated code."""

from gnssflow.functions.columns import (
    basename, drop_suffix, split_stem, split_ext, has_extension, tokens,
    utc_day, format_epoch, epoch_from_fields, time_fields, epoch_of_fields, TIME_FIELDS, evaluate_once, is_decimal, to_double, station_of,
    text_after_last, literal_replacement, first_option_value, replace_option,
)
