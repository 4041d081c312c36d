"""Column-level functions: heat index, warning bands, time keys, payload codec, labels."""

from heatwatch.functions.heat import heat_index, warning_level
from heatwatch.functions.timekeys import date_key, time_key

__all__ = ["heat_index", "warning_level", "date_key", "time_key"]
