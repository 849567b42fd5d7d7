"""Pipeline stages of our own, which are saved and loaded with the model they belong to."""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mlworks.functions.columns import parse_double


class TextNumbers(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Assemble a feature vector from numbers held as text; missing and malformed ones become 0.

    ``least`` replaces all smaller numbers.
    """

    least = Param(Params._dummy(), "least", "smallest number allowed", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str | None = None, least: float | None = None):
        super().__init__()
        self._setDefault(least=float("-inf"))
        self._set(**{name: value for name, value in self._input_kwargs.items() if value is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        least = F.lit(self.getOrDefault(self.least))
        numbers = [F.greatest(F.coalesce(parse_double(c), F.lit(0.0)), least) for c in self.getInputCols()]
        return dataset.withColumn(self.getOutputCol(), array_to_vector(F.array(*numbers)))
