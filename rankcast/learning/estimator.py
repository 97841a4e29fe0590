"""``pyspark.ml`` wrappers around the booster, for use in pipelines and parameter grids."""

from __future__ import annotations

from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsReader,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame

from rankcast.learning.fitting import fit_model
from rankcast.learning.params import TrainingBudget, Hyperparameters, TreeParams
from rankcast.learning.training import prepare_training
from rankcast.operators.scoring import predict
from rankcast.sources.packages import load_package, save_package
from rankcast.spec import RACE_SPEC, ColumnSpec
from rankcast.trees.model import RankModel


class SoftLabelBooster(Estimator):
    """Fits boosted trees to the soft label. Each label and tree hyperparameter is exposed as a ``Param``."""

    def __init__(
        self,
        spec: ColumnSpec = RACE_SPEC,
        budget: TrainingBudget = TrainingBudget(),
        **kwargs: float,
    ):
        super().__init__()
        self.spec, self.budget = spec, budget
        defaults = Hyperparameters().values() | asdict(TreeParams())
        for name in defaults:
            setattr(self, name, Param(self, name, "see rankcast.learning.params"))
        self._setDefault(**defaults)
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> SoftLabelModel:
        params = Hyperparameters.from_values(
            {param.name: value for param, value in self.extractParamMap().items()}
        )
        training = prepare_training(dataset, self.spec, params.trees)
        return SoftLabelModel(
            fit_model(training, params, self.budget).model, self.spec.position
        )


class SoftLabelModel(Model, MLReadable, MLWritable):
    """Adds ``pred_prob`` and ``pred_label`` to previous non-winners. Persisted as a model package."""

    def __init__(self, model: RankModel, position: str = RACE_SPEC.position):
        super().__init__()
        self.model, self.position = model, position

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return predict(dataset, self.model, replace(RACE_SPEC, position=self.position))

    def write(self) -> MLWriter:
        return _PackageWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _PackageReader()


class _PackageWriter(MLWriter):
    def __init__(self, stage: SoftLabelModel):
        super().__init__()
        self._stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(
            self._stage, path, self.sparkSession, {"position": self._stage.position}
        )
        save_package(self.sparkSession, self._stage.model, path)


class _PackageReader(MLReader):
    def load(self, path: str) -> SoftLabelModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        return SoftLabelModel(
            load_package(self.sparkSession, path), metadata["position"]
        )
