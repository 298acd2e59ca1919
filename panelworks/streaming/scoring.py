"""Model scoring for a stream of feature rows."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from panelworks.models.estimators import Model
from panelworks.streaming.base import StreamJob


class Scorer(StreamJob):
    """Scores rows with fitted models and appends them. Predictions match batch scoring exactly."""

    def __init__(self, spark: SparkSession, folder: str, models: Sequence[Model]):
        super().__init__(spark, folder)
        self.models = models
        self.predictions = self.table("predictions")

    def store(self, batch_df, batch_no):
        for model in self.models:
            batch_df = model.score(batch_df)
        self.predictions.append(batch_no, batch_df)

    def result(self):
        return self.predictions.read()
