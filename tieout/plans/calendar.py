"""The reporting calendar used to partition all stored tables."""

from datetime import date

from pyspark.sql import DataFrame


def collect_cut_dates(df: DataFrame) -> list[date]:
    """Collect the sorted distinct cut dates: one per reporting period, regardless of volume."""
    date_rows = df.select("fecha_corte").dropna().distinct().collect()
    return sorted(row.fecha_corte for row in date_rows)
