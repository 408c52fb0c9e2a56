"""Words of free text, the same for composed and decomposed accents."""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def composed(texts: pd.Series) -> pd.Series:
    """Canonical composition (NFC); Spark has no function for it."""
    return texts.map(lambda t: None if t is None else unicodedata.normalize("NFC", t))


def word_set(text: Column) -> Column:
    """The distinct runs of letters and digits, in lower case and in order; none for a null text."""
    found = F.regexp_extract_all(F.lower(composed(text)), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_sort(F.array_distinct(F.coalesce(found, F.array().cast("array<string>"))))


# Ship this module by value so executors need no installed package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
