"""Number formatting that matches Python's ``repr`` of a float."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


@F.pandas_udf(StringType())
def python_float_text(values: pd.Series) -> pd.Series:
    """Shortest round-trip decimal as Python prints it; null becomes ``None``.

    Java's double-to-text switches to exponent form at other bounds and is not always the
    shortest form, so this small vectorised helper formats the value with Python itself.
    Nulls arrive as NaN here; ``float_text`` replaces them with ``None`` outside the UDF.
    """
    return values.map(lambda v: repr(float(v)))


def float_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull(), F.lit("None")).otherwise(python_float_text(c))
