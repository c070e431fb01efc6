"""Map source columns to a declared table schema by name."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.schemas import Table


def match_columns(available: Sequence[str], required: Sequence[str]) -> dict[str, str]:
    """Map each required column to its name in the source.

    Matching ignores case, spaces and underscores, so ``Order ID`` and ``OrderID`` both match
    ``order_id``. Raises ``ValueError`` if a column is missing or ambiguous.
    """
    matches = {
        name: [
            header
            for header in available
            if normalize_header(header) == normalize_header(name)
        ]
        for name in required
    }
    if missing := [name for name, headers in matches.items() if not headers]:
        raise ValueError(
            f"the source lacks the required columns {missing}; it has {list(available)}"
        )
    if ambiguous := [headers for headers in matches.values() if len(headers) > 1]:
        raise ValueError(
            f"the source has several columns with the same meaning: {ambiguous}"
        )
    return {name: headers[0] for name, headers in matches.items()}


def conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Rename and cast columns to match the table's schema, dropping any extra columns."""
    if df.schema == table.schema:
        return df
    source_names = match_columns(df.columns, table.columns)
    return df.select(
        [
            F.col(source_names[name]).cast(data_type).alias(name)
            for name, data_type in table.types.items()
        ]
    )


def normalize_header(name: str) -> str:
    return name.replace(" ", "").replace("_", "").lower()
