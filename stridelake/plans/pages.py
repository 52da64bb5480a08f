"""Build athlete pages from a published dashboard: key figures, stress, volume and activities."""

from collections.abc import Iterator
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, posexplode, row_number

from stridelake.analytics.summaries.overview import DISPLAY_NAMES, with_display_names
from stridelake.analytics.volume.weekly import ATHLETE_WEEK_KEYS
from stridelake.functions.zones import ZONE_NAMES
from stridelake.periods import DEFAULT_AS_OF
from stridelake.plans.dashboard import PAGE_KEY, read_dashboard, refresh_dashboard
from stridelake.schemas import ATHLETE_KEY
from stridelake.sources.folders import new_scratch_path
from stridelake.sources.store import Store

# Maps each key figure's heading to its (value column, display text column).
KEY_FIGURES = {
    "Distance Totale": ("total_km", "km_label"),
    "Sessions": ("sessions", "sessions"),
    "Temps d'effort": ("total_minutes", "minutes_label"),
}
NO_DATA_MESSAGE = "Aucune activité sur cette période."

_LINE_COLUMN_TYPES = {
    "line_number": "int",
    "line_date": "date",
    "label": "string",
    "value": "double",
    "activity_id": "bigint",
}
_CELL_WIDTH = 20


def build_page_lines(spark: SparkSession, dashboard_dir: str, as_of: date) -> DataFrame:
    """Return one row per line of every page, numbered from 1 within each ``section``."""
    read_table = partial(read_dashboard, spark, dashboard_dir, as_of)
    pages = read_table("key_figures")

    def build_section(name: str, df: DataFrame, **columns: Column) -> DataFrame:
        line_cols = [
            columns.get(col_name, lit(None)).cast(dtype).alias(col_name)
            for col_name, dtype in _LINE_COLUMN_TYPES.items()
        ]
        return df.select(*PAGE_KEY, lit(name).alias("section"), *line_cols)

    def row_number_by(*order_cols: str) -> Column:
        return row_number().over(Window.partitionBy(*PAGE_KEY).orderBy(*order_cols))

    key_figure_values = array(
        *[col(value_col).cast("double") for value_col, _ in KEY_FIGURES.values()]
    )
    sections = [
        build_section(
            "key_figures",
            pages.select(*PAGE_KEY, posexplode(key_figure_values)),
            line_number=col("pos") + 1,
            label=lit(list(KEY_FIGURES))[col("pos")],
            value=col("col"),
        ),
        build_section(
            "daily_stress",
            read_table("daily_stress"),
            line_number=row_number_by("activity_date"),
            line_date=col("activity_date"),
            value=col("daily_stress_score"),
        ),
        build_section(
            "weekly_volume",
            pages.select(*PAGE_KEY).join(read_table("weekly_volume"), ATHLETE_KEY),
            line_number=row_number_by("week_start", "zone"),
            line_date=col("week_start"),
            label=col("speed_zone"),
            value=col("distance_km"),
        ),
        build_section(
            "activities",
            read_table("activity_list"),
            line_number=col("list_position"),
            line_date=col("start_time_gmt"),
            label=col("sport"),
            value=col("distance_m"),
            activity_id=col("activity_id"),
        ),
    ]
    return reduce(DataFrame.union, sections)


def render_page_text(
    spark: SparkSession, dashboard_dir: str, as_of: date, athlete_id: int, period: str
) -> Iterator[str]:
    """Yield one page as lines of text, or only a notice if the period has no activities."""
    page_filter = {"athlete_id": athlete_id, "period": period}
    read_table = partial(read_dashboard, spark, dashboard_dir, as_of, **page_filter)
    if (key_figures := read_table("key_figures").first()) is None:
        yield NO_DATA_MESSAGE
        return
    yield key_figures.period_label
    yield from (
        f"{heading}: {key_figures[label_col]}"
        for heading, (_, label_col) in KEY_FIGURES.items()
    )

    daily_stress = read_table("daily_stress").select(
        "activity_date", F.round("daily_stress_score", 1)
    )
    yield from _format_table(daily_stress.toDF("Jour", "Stress"))
    zone_pivot = (
        read_table("weekly_volume")
        .groupBy(*ATHLETE_WEEK_KEYS)
        .pivot("speed_zone", list(ZONE_NAMES))
    )
    weekly_volume = zone_pivot.agg(F.round(F.sum("distance_km"), 1)).join(
        read_table("weekly_totals"), ATHLETE_WEEK_KEYS
    )
    weekly_volume = weekly_volume.orderBy("week_start").select(
        "week_start", *ZONE_NAMES, "km_label"
    )
    yield from _format_table(weekly_volume.toDF("Semaine", *ZONE_NAMES, "Total"))
    yield from _format_table(
        with_display_names(read_table("activity_list").select(*DISPLAY_NAMES))
    )


def _format_table(df: DataFrame) -> Iterator[str]:
    def format_row(values) -> str:
        return "".join(
            f"{'' if v is None else v!s:{_CELL_WIDTH - 1}} " for v in values
        ).rstrip()

    yield from ("", format_row(df.columns))
    yield from map(format_row, df.toLocalIterator())


def query_athlete_pages(
    spark: SparkSession, store_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the dashboard page lines for every athlete and period, using each athlete's zones."""
    dashboard_dir = new_scratch_path(spark, "dashboard")
    refresh_dashboard(Store(spark, store_dir), as_of, dashboard_dir)
    return build_page_lines(spark, dashboard_dir, as_of)
