"""Feature vectors with Spark ML, for users who need them as vectors.

The pipeline indexes each categorical attribute by frequency (ties in
alphabetical order), one-hot encodes it and assembles the blocks in
attribute order.  Null values take the extra index that ``dropLast``
removes, so a null sets nothing.  An attribute whose values are all null
has no block (the encoder cannot fit it).  The similarity scorer does not
need these vectors; their dot product with the seeds' summed vector equals
its score.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.schema import CATEGORICAL


def fit_pipeline(df: DataFrame, cols: Sequence[str] = CATEGORICAL,
                 out: str = "features") -> PipelineModel:
    """Fit indexers, encoders and the assembler on the attributes that hold values."""
    present = df.agg(*[F.count(c).alias(c) for c in cols]).first()
    used = [c for c in cols if present[c] > 0]
    # The encoder refuses an empty label; '' is an ordinary value here, so it
    # is relabelled as U+0000, which sorts in the same place among ties.
    relabel = SQLTransformer(statement="SELECT *, " + ", ".join(
        f"CASE WHEN `{c}` = '' THEN '\\u0000' ELSE `{c}` END AS `{c}_lbl`" for c in used)
        + " FROM __THIS__")
    idx = StringIndexer(inputCols=[f"{c}_lbl" for c in used],
                        outputCols=[f"{c}_idx" for c in used],
                        stringOrderType="frequencyDesc", handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_idx" for c in used],
                        outputCols=[f"{c}_vec" for c in used], dropLast=True)
    asm = VectorAssembler(inputCols=[f"{c}_vec" for c in used], outputCol=out)
    return Pipeline(stages=[relabel, idx, enc, asm]).fit(df)


def vector_dot(a: str, b_array) -> F.Column:
    """Dot product of vector column ``a`` with an array column or literal."""
    return F.aggregate(F.zip_with(vector_to_array(F.col(a)), b_array, lambda x, y: x * y),
                       F.lit(0.0), lambda acc, v: acc + v)
