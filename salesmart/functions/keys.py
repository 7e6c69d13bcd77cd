"""Folding product names so spelling variants meet.

The normalized key of a name: canonical decomposition (NFD), combining marks
removed, lower case, outer white space removed and inner runs of white space
made one space.  Unicode decomposition has no Spark built-in, so this is an
Arrow-batched pandas UDF; callers apply it to distinct names only, after
aggregation, never to raw sales rows.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold(text: str | None) -> str | None:
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFD", text)
    unmarked = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join(unmarked.lower().split())


@F.pandas_udf(T.StringType())
def normalized_key(names: pd.Series) -> pd.Series:
    return names.map(lambda s: fold(s) if isinstance(s, str) else None)
