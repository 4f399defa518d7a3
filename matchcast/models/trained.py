"""A fitted model bundled with the feature names and scaler needed for inference."""

from __future__ import annotations

from dataclasses import dataclass, replace

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from matchcast.functions.numeric import finite_or_default
from matchcast.models.base import feature_value, output_name
from matchcast.models.ensembles import BoostedTrees
from matchcast.models.poisson import PoissonRegression
from matchcast.models.specs import BOOSTED, POISSON
from matchcast.operators.frames import create_local_dataframe
from matchcast.operators.scaling import Scaler
from matchcast.sources import storage


@dataclass(frozen=True)
class TrainedModel:
    """A model that scales and scores raw features. Use ``on_scaled_features`` for scaled input."""

    name: str
    feature_names: tuple[str, ...]
    predictor: BoostedTrees | PoissonRegression
    scaler: Scaler

    @property
    def family(self) -> str:
        return POISSON if isinstance(self.predictor, PoissonRegression) else BOOSTED

    @property
    def classes(self) -> range:
        return range(self.predictor.outputs)

    def on_scaled_features(self) -> TrainedModel:
        return replace(self, scaler=Scaler({}))

    def for_large_tables(self) -> TrainedModel:
        """Return the model with batch scoring enabled. Only boosted trees are affected."""
        if self.family != BOOSTED:
            return self
        return replace(self, predictor=replace(self.predictor, in_batches=True))

    def inputs(self, df: DataFrame) -> list[Column]:
        """Return the scaled features in training order, imputing missing ones with 0 (the mean)."""
        available_columns = set(df.columns)
        return [
            finite_or_default(
                self.scaler.scale(name, feature_value(name, available_columns)), 0.0
            )
            for name in self.feature_names
        ]

    def transform(self, df: DataFrame, where: Column | None = None) -> DataFrame:
        output_columns = [output_name(self.name, index) for index in self.classes]
        scored_df = self.predictor.predict(df, self.inputs(df), output_columns)
        if where is None:
            return scored_df
        return scored_df.withColumns(
            {name: when(where, col(name)) for name in output_columns}
        )

    def feature_importance(self, spark: SparkSession) -> DataFrame:
        """Return each feature's share of total tree gain, or its absolute Poisson coefficient."""
        importances = self.predictor.importances().tolist()
        indexed = enumerate(zip(self.feature_names, importances), start=1)
        return create_local_dataframe(
            spark,
            [
                (self.name, name, feature_no, importance)
                for feature_no, (name, importance) in indexed
            ],
            "model string, feature string, feature_no int, importance double",
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Write ``model.json`` and any trees (in Spark ML format) to a new directory."""
        metadata = {
            "name": self.name,
            "family": self.family,
            "feature_names": list(self.feature_names),
            "scaler": self.scaler.statistics,
            "parameters": self.predictor.save(model_dir),
        }
        storage.write_json(spark, f"{model_dir}/model.json", metadata)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> TrainedModel:
        """Load a saved model. Raises ``OSError`` if it is missing, ``ValueError`` if corrupt."""
        metadata = storage.read_json(spark, f"{model_dir}/model.json")
        try:
            feature_names = tuple(metadata["feature_names"])
            predictor_cls = {BOOSTED: BoostedTrees, POISSON: PoissonRegression}[
                metadata["family"]
            ]
            predictor = predictor_cls.load(
                model_dir, metadata["parameters"], len(feature_names)
            )
            scaler = Scaler(
                {name: (mean, std) for name, (mean, std) in metadata["scaler"].items()}
            )
            return cls(metadata["name"], feature_names, predictor, scaler)
        except (
            KeyError,
            TypeError,
            AttributeError,
            Py4JJavaError,
            PySparkException,
        ) as error:
            raise ValueError(
                f"the model in {model_dir} is damaged: {error!s:.300}"
            ) from error
