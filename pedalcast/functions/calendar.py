"""Calendar labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names for day_of_week 1 (Sunday) to 7 (Saturday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]

# Short column labels for the same days, used by grids.
DAY_ABBREVIATIONS = ["sun", "mon", "tue", "wed", "thu", "fri", "sat"]


def day_name(day_of_week) -> Column:
    """'Sunday' for 1 to 'Saturday' for 7, otherwise 'Unknown(n)'."""
    c = F.col(day_of_week) if isinstance(day_of_week, str) else day_of_week
    expr = F.format_string("Unknown(%d)", c)
    for number, name in reversed(list(enumerate(DAY_NAMES, start=1))):
        expr = F.when(c == number, F.lit(name)).otherwise(expr)
    return expr
