"""Text normalisation for comparing manually entered names."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, regexp_replace, trim


def fold(text: Column) -> Column:
    """Lowercase the text, strip accents, and trim and collapse whitespace.

    Spark has no Unicode decomposition, so that step runs in a vectorised Arrow UDF.
    """

    @arrow_udf("string")
    def decompose_and_lowercase(texts: pa.Array) -> pa.Array:
        return pc.utf8_lower(pc.utf8_normalize(texts, "NFD"))

    unaccented = regexp_replace(decompose_and_lowercase(text), r"\p{M}+", "")
    return trim(regexp_replace(unaccented, r"\s+", " "))
