"""Comparison key for names under a case- and accent-insensitive rule.

A name's key drops trailing spaces, lower-cases the text, writes ``ß`` as
``s``, then decomposes it and drops combining marks, so ``ö`` equals ``o``.
Leading and inner spaces and every other character stay. Spark has no Unicode
decomposition function, so the key is computed by a vectorised pandas UDF: a
small per-value helper run on Arrow batches inside the tasks.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


# Ship this module's functions to the Python workers by value, so executors
# need no installed copy of the library to evaluate the key.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def name_key_text(name: str | None) -> str | None:
    """The comparison key of one name."""
    if name is None:
        return None
    folded = name.rstrip(" ").lower().replace("ß", "s")
    return "".join(ch for ch in unicodedata.normalize("NFD", folded) if not unicodedata.combining(ch))


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(name_key_text, na_action="ignore")


def name_key(c: Column | str) -> Column:
    """Column of comparison keys for the names in ``c``."""
    return _name_key_udf(F.col(c) if isinstance(c, str) else c)
