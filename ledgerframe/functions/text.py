"""Text normal forms for matching merchant spellings.

Spark has no Unicode compatibility normalization, so this one step is an
Arrow-batched pandas UDF; it is applied to distinct spellings only, never to
every transaction row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


@F.pandas_udf(T.StringType())
def normal_form(s: pd.Series) -> pd.Series:
    """NFKC, then case folding, then trimmed and with inner white space runs collapsed to one space."""
    out = s.str.normalize("NFKC").str.casefold().str.strip()
    return out.str.replace(r"\s+", " ", regex=True)


def normalized(col: Column | str) -> Column:
    """Column form of :func:`normal_form`."""
    return normal_form(F.col(col) if isinstance(col, str) else col)
