"""Fallback holiday calendar, used when no holiday table is provided."""

from collections.abc import Iterable
from datetime import date, timedelta

import pyarrow as pa
from dateutil.easter import easter
from pyspark.sql import DataFrame, SparkSession

from wattloom.market import COUNTRY
from wattloom.sources.schemas import HOLIDAYS

# Spain's fixed-date national holidays, keyed by (month, day).
FIXED_HOLIDAYS = {
    (1, 1): "Año Nuevo",
    (1, 6): "Epifanía del Señor",
    (5, 1): "Fiesta del Trabajo",
    (8, 15): "Asunción de la Virgen",
    (10, 12): "Fiesta Nacional de España",
    (11, 1): "Todos los Santos",
    (12, 6): "Día de la Constitución Española",
    (12, 8): "Inmaculada Concepción",
    (12, 25): "Natividad del Señor",
}
GOOD_FRIDAY = "Viernes Santo"


def spanish_holidays(
    spark: SparkSession, years: Iterable[int] = range(2000, 2100)
) -> DataFrame:
    """Return Spain's ten national holidays for each year. Days moved by annual decree are not included."""
    rows = []
    for year in years:
        rows += [
            (COUNTRY, date(year, month, day), name)
            for (month, day), name in FIXED_HOLIDAYS.items()
        ]
        rows.append((COUNTRY, easter(year) - timedelta(days=2), GOOD_FRIDAY))
    return spark.createDataFrame(pa.table(list(zip(*rows)), names=HOLIDAYS.columns))
