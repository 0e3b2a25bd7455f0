"""Folding of place names so that spelling variants group together.

A folded name is lower case, has its accents removed (Unicode canonical
decomposition with the combining marks dropped), its outer blanks trimmed
and every inner run of blanks made one space.  Spark has no Unicode
normalisation built in, so the fold runs as a vectorised pandas UDF.
Names are folded once each (a few thousand per data set), review messages
row by row.

The folding functions are built as closures so that the UDF is shipped to
Python workers by value: executors need no copy of this package installed.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _folder(drop_state_suffix: bool) -> Callable[[str | None], str | None]:
    import re
    import unicodedata

    blanks = re.compile(r"\s+")
    # A trailing state suffix such as " / sp" or "/rj" on a seller city.
    state_suffix = re.compile(r"\s*/\s*[a-z]{2}$")

    def fold(value: str | None) -> str | None:
        if value is None:
            return None
        decomposed = unicodedata.normalize("NFD", value.lower())
        stripped = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
        folded = blanks.sub(" ", stripped).strip()
        if drop_state_suffix:
            folded = state_suffix.sub("", folded).strip()
        return folded

    return fold


fold_name = _folder(drop_state_suffix=False)
fold_seller_city = _folder(drop_state_suffix=True)


def _vectorised(fold: Callable[[str | None], str | None]):
    def run(names: pd.Series) -> pd.Series:
        return names.map(fold, na_action="ignore")

    return F.pandas_udf(run, StringType())


_fold = _vectorised(fold_name)
_fold_seller = _vectorised(fold_seller_city)


def folded(col: Column) -> Column:
    """Folded form of a name column."""
    return _fold(col)


def folded_seller_city(col: Column) -> Column:
    """Folded form of a seller city column, state suffix removed."""
    return _fold_seller(col)
