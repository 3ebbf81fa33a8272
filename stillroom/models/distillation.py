"""Train a student model from labelled texts and teacher margins."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import sigmoid_with_temperature
from stillroom.models.base import TrainingSet
from stillroom.models.catalog import TextModel, DEFAULT_MODEL_ID
from stillroom.operators.frame import (
    JoinStats,
    FrameStats,
    build_distillation_frame,
    join_teacher_margins,
)
from stillroom.operators.vectorizer import Vectorizer, with_joined_tokens
from stillroom.options import Options
from stillroom.session import run_concurrently
from stillroom.sources.files import checkpoint_df, stage_as_parquet
from stillroom.sources.run_options import save_options


@dataclass(frozen=True)
class DistillationResult:
    """A fitted model and its training DataFrame, including features."""

    model: TextModel
    frame: DataFrame
    pairing: JoinStats

    def scored_frame(self, *extra_cols: str) -> DataFrame:
        """Return the training DataFrame with features replaced by the student's predictions."""
        return self.model.student.score(self.frame, *extra_cols)


@dataclass(frozen=True)
class DistillationData:
    """Prepared training data that can be reused to distil multiple students.

    ``pairs`` holds the reviews joined with their margins, in columnar storage. ``featured`` is the
    checkpoint scanned repeatedly during training; it contains the features but no text.
    """

    vectorizer: Vectorizer
    pairs: DataFrame
    featured: DataFrame
    tally: FrameStats

    @property
    def pairing(self) -> JoinStats:
        """Statistics for the join between reviews and teacher margins."""
        return self.tally.pairing

    @classmethod
    def of(
        cls,
        reviews_df: DataFrame,
        margins_df: DataFrame,
        options: Options,
        keep_text: bool = False,
        temperatures: Sequence[float] = (),
    ) -> DistillationData:
        """Tokenise distinct labelled reviews once, and fit the vectorizer on all of them.

        One aggregation computes the statistics for the configured temperature and ``temperatures``.
        """
        text_cols = ["text AS kept_text"] if keep_text else []
        joined_df = join_teacher_margins(
            reviews_df.selectExpr("review_id", "label", "text", *text_cols), margins_df
        )
        tokenized_df = with_joined_tokens(joined_df, options.vectorizer)
        joined_df = stage_as_parquet(
            tokenized_df.withColumnRenamed("kept_text", "text")
        )
        (vectorizer, features_df), stats = run_concurrently(
            reviews_df.sparkSession,
            lambda: Vectorizer.fit_and_weigh(
                joined_df.drop("text"), options.vectorizer
            ),
            lambda: FrameStats.of(
                joined_df, (options.distill.temperature, *temperatures)
            ),
        )
        features_df = checkpoint_df(features_df.filter("margin IS NOT NULL"))
        return cls(vectorizer, joined_df.drop("tokens"), features_df, stats)

    def distil(self, options: Options) -> DistillationResult:
        """Fit the student configured by ``options`` on the reviews that have a teacher margin."""
        train_df = build_distillation_frame(
            self.featured, self.pairing, options.distill
        )
        has_cached_totals = options.distill.temperature in self.tally.soft_sums
        totals = self.tally.totals(options.distill) if has_cached_totals else None
        training = TrainingSet.of(train_df, self.vectorizer.size, totals)
        student = DEFAULT_MODEL_ID(training, options.student, options.distill.task)
        return DistillationResult(
            TextModel(self.vectorizer, student), train_df, self.pairing
        )


def distill_from_soft_labels(
    reviews_df: DataFrame, margins_df: DataFrame, options: Options
) -> tuple[TextModel, int]:
    """Fit a model on soft labels only, and return it with the number of distinct reviews used."""
    target_expr = (
        f"{sigmoid_with_temperature('margin', options.distill.temperature)} AS target"
    )
    joined_df = reviews_df.join(margins_df, "review_id")
    train_df = joined_df.selectExpr(
        "review_id", "text", target_expr, "1D AS sample_weight"
    )
    tokenized_df = stage_as_parquet(with_joined_tokens(train_df, options.vectorizer))
    vectorizer, features_df = Vectorizer.fit_and_weigh(tokenized_df, options.vectorizer)
    training = TrainingSet.of(checkpoint_df(features_df), vectorizer.size)
    student = DEFAULT_MODEL_ID(training, options.student, options.distill.task)
    return TextModel(vectorizer, student), training.n_rows


def save_run(
    spark: SparkSession, run_dir: str, model: TextModel, options: Options
) -> None:
    """Save a model and its training options in the layout the registry expects."""
    save_options(spark, run_dir, options)
    model.save(spark, f"{run_dir}/student")
