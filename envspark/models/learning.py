"""Training, persistence and scoring for linear models."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

log = logging.getLogger(__name__)

# Light L2 regularization keeps the fit stable with constant or collinear features.
REG_PARAM = 1e-3


@dataclass(frozen=True)
class ModelSpec:
    """A model's name, feature expressions, label and output column.

    A saved model includes its feature SQL, so it can score hourly rows without preprocessing.
    """

    name: str
    features: Mapping[str, str]
    label: str
    output: str
    is_classifier: bool

    def train(self, train_df: DataFrame, base_dir: str) -> PipelineModel | None:
        """Fit the pipeline and save it under ``base_dir``. Return None if ``train_df`` is empty."""
        if train_df.isEmpty():
            log.warning("No training rows for %s", self.name)
            return None
        feature_sql = ", ".join(
            f"{sql} AS {name}" for name, sql in self.features.items()
        )
        stages = [
            SQLTransformer(statement=f"SELECT *, {feature_sql} FROM __THIS__"),
            VectorAssembler(inputCols=list(self.features), outputCol="features"),
            self._estimator(),
        ]
        Pipeline(stages=stages).fit(train_df).write().overwrite().save(
            self._path(base_dir)
        )
        log.info("Saved %s", self._path(base_dir))
        # Reload to drop the training summary, whose session reference can break task serialization.
        return self.load(base_dir)

    def load(self, base_dir: str) -> PipelineModel:
        """Load the model that :meth:`train` saved under ``base_dir``."""
        return PipelineModel.load(self._path(base_dir))

    def score(self, model: PipelineModel | None, df: DataFrame) -> DataFrame:
        """Add the prediction or positive-class probability, or null if ``model`` is None."""
        if model is None:
            return df.withColumn(self.output, lit(None).cast("double"))
        prediction = (
            vector_to_array(col("chances"))[1]
            if self.is_classifier
            else col("prediction")
        )
        return model.transform(df).select(*df.columns, prediction.alias(self.output))

    def _estimator(self) -> LogisticRegression | LinearRegression:
        if self.is_classifier:
            return LogisticRegression(
                labelCol=self.label,
                probabilityCol="chances",
                regParam=REG_PARAM,
                tol=1e-4,
            )
        return LinearRegression(
            labelCol=self.label, regParam=REG_PARAM, solver="normal"
        )

    def _path(self, base_dir: str) -> str:
        return f"{base_dir}/models/{self.name}"
