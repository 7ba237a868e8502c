"""Zone name formatting for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, when

from tripmart.functions.values import ColumnOrName, as_column

# Dashboard placeholders for a missing zone name or borough.
UNKNOWN_ZONE = "Zona desconocida"
UNKNOWN_BOROUGH = "N/A"

# Missing-value markers found in CSV files from spreadsheets and pandas.
MISSING_MARKERS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def marker_to_null(text: ColumnOrName) -> Column:
    """Replace values that exactly match a missing-value marker with null."""
    column = as_column(text)
    return when(~column.isin(*MISSING_MARKERS), column)


def fill_zone_defaults(
    name: ColumnOrName, borough: ColumnOrName
) -> tuple[Column, Column]:
    """Return the zone name and borough with nulls replaced by their placeholders."""
    return coalesce(name, lit(UNKNOWN_ZONE)), coalesce(borough, lit(UNKNOWN_BOROUGH))


def zone_label(name: ColumnOrName, zone_id: ColumnOrName) -> Column:
    """Format a zone as ``Name (id)`` to disambiguate duplicate names; null if the ID is null."""
    return concat(name, lit(" ("), as_column(zone_id).cast("string"), lit(")"))
