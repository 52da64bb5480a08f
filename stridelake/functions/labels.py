"""Display labels for the French-language dashboard."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_format, format_string


def km_label(km_col: str, decimals: int) -> Column:
    return format_string(f"%.{decimals}f km", km_col)


def minutes_label(minutes_col: str) -> Column:
    return format_string("%.0f min", minutes_col)


def period_label(start_col: str, end_col: str) -> Column:
    return concat_ws(
        " au ",
        *[date_format(date_col, "dd/MM/yyyy") for date_col in (start_col, end_col)],
    )
