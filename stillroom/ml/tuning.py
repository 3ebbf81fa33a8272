"""Tune student hyperparameters with Spark ML cross-validation, scored by fidelity to the teacher."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Any, ClassVar

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stillroom.functions.sql import quote_identifier
from stillroom.ml.params import Stage
from stillroom.ml.stages import DistilledStudent
from stillroom.operators.classes import class_fidelity
from stillroom.options import DistillOptions

METRICS = ("agreement", "mse", "cross_entropy")


class FidelityEvaluator(Stage, Evaluator):
    """Measures how closely a classifier's ``probabilityCol`` matches the softened ``logitsCol``.

    ``metricName`` must be one of ``METRICS``. Labels are not required. Rows without exactly one
    logit per class are filtered out, and a ValueError is raised if no rows remain.
    """

    defaults: ClassVar = {
        "logitsCol": "logits",
        "probabilityCol": "probability",
        "temperature": DistillOptions.temperature,
        "metricName": "mse",
    }

    def _evaluate(self, dataset: DataFrame) -> float:
        logits, probability = (
            F.col(quote_identifier(x))
            for x in self.values("logitsCol", "probabilityCol")
        )
        outputs_df = dataset.select(
            logits.alias("logits"), vector_to_array(probability).alias("probs")
        )
        valid_df = outputs_df.filter("size(logits) = size(probs)")
        metrics_df = class_fidelity(valid_df, [], self.getOrDefault("temperature"))
        [metric_value] = metrics_df.select(self._metric()).first()
        if metric_value is None:
            raise ValueError("no row has a usable teacher output")
        return metric_value

    def isLargerBetter(self) -> bool:
        return self._metric() == "agreement"

    def _metric(self) -> str:
        if (name := self.getOrDefault("metricName")) not in METRICS:
            raise ValueError(f"unknown metric {name}; choose from {', '.join(METRICS)}")
        return name


@dataclass(frozen=True)
class Candidate:
    """A hyperparameter combination with its metric's mean and standard deviation across folds."""

    settings: dict[str, Any]
    mean: float
    spread: float


class _SharedFitPipeline(Pipeline):
    """A pipeline that reuses a single fit when the param maps differ only in tree size."""

    def fitMultiple(
        self, dataset: DataFrame, paramMaps: Sequence[Mapping]
    ) -> Iterator[tuple[int, PipelineModel]]:
        *feature_stages, estimator = self.getStages()
        if not (
            isinstance(estimator, DistilledStudent)
            and estimator.are_tree_sizes(paramMaps)
        ):
            return super().fitMultiple(dataset, paramMaps)
        feature_model = Pipeline(stages=feature_stages).fit(dataset)
        students = estimator.fit_sizes(feature_model.transform(dataset), paramMaps)
        return iter(
            list(
                enumerate(
                    PipelineModel([*feature_model.stages, student])
                    for student in students
                )
            )
        )


def _find_param(pipeline: Pipeline, name: str) -> Param:
    matching_stages = [stage for stage in pipeline.getStages() if stage.hasParam(name)]
    if len(matching_stages) != 1:
        raise ValueError(
            f"{name} must be a param of one stage, but {len(matching_stages)} have it"
        )
    return matching_stages[0].getParam(name)


def cross_validate(
    pipeline: Pipeline,
    df: DataFrame,
    grid: Mapping[str, Sequence],
    evaluator: Evaluator,
    n_folds: int,
    parallelism: int = 1,
) -> tuple[PipelineModel, list[Candidate]]:
    """Run a grid search and return the best model, refitted on all rows, and the ranked candidates.

    Candidates are sorted best first, with ties in grid order. ``grid`` maps Param names to values.
    ``df`` must have a ``fold_no`` column, because random fold assignment depends on partitioning.
    An empty fold raises an error.
    """
    builder = ParamGridBuilder()
    larger_is_better = evaluator.isLargerBetter()
    for name, values in grid.items():
        builder.addGrid(_find_param(pipeline, name), list(values))
    param_maps = builder.build()
    cv_model = CrossValidator(
        estimator=_SharedFitPipeline(stages=pipeline.getStages()),
        estimatorParamMaps=param_maps,
        evaluator=evaluator,
        numFolds=n_folds,
        foldCol="fold_no",
        parallelism=parallelism,
    ).fit(df)
    candidates = [
        Candidate(
            {param.name: value for param, value in param_map.items()},
            float(mean),
            float(std),
        )
        for param_map, mean, std in zip(
            param_maps, cv_model.avgMetrics, cv_model.stdMetrics
        )
    ]
    return cv_model.bestModel, sorted(
        candidates, key=lambda x: x.mean, reverse=larger_is_better
    )
