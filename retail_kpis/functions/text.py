"""Text normalisation for matching names across extracts."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

_SPACES = re.compile(r"\s+")


def normalise(value: str | None) -> str | None:
    """Unicode NFKC, case-folded, trimmed, inner white space collapsed to one space."""
    if value is None:
        return None
    text = unicodedata.normalize("NFKC", value).casefold()
    return _SPACES.sub(" ", text).strip()


@pandas_udf(StringType())
def _normalise_batch(values: pd.Series) -> pd.Series:
    return values.map(normalise, na_action="ignore")


def normalised_text(c) -> Column:
    """Matching key of a text column; Spark has no Unicode normalisation, so this runs as an Arrow batch UDF."""
    return _normalise_batch(F.col(c) if isinstance(c, str) else c)
