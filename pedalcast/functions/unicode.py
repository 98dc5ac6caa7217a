"""Unicode folding of station names.

Spark SQL has no Unicode normaliser, so folding is an Arrow-batched pandas
UDF. Callers apply it to distinct values only (after a grouped count), never
to every row.
"""

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def fold_station_name(name):
    """Unicode NFC, surrounding white space removed, then full lower-casing."""
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


def fold_names(column):
    """Vectorised ``fold_station_name`` as a column expression.

    The batch function is defined locally so that it travels to the Python
    workers by value: executors need pandas and the standard library, not
    this package on their path. The function is marked non-deterministic so
    that a filter on its result stays above the count that makes names distinct.
    """

    def fold_batch(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).strip().lower())

    return F.pandas_udf(fold_batch, StringType()).asNondeterministic()(column)


def compose_names(column):
    """Unicode NFC without surrounding white space, case kept; see ``fold_names``."""

    def compose_batch(names: pd.Series) -> pd.Series:
        return names.map(lambda n: None if n is None else unicodedata.normalize("NFC", n).strip())

    return F.pandas_udf(compose_batch, StringType()).asNondeterministic()(column)
