"""Incremental corpus ingestion, with the student retrained after each delivery of reviews.

One directory holds the ``corpus`` and ``quarantine`` tables, a run directory per delivery under
``runs``, the ``registry``, and the ``history`` of completed deliveries, which is written last.
Every step is idempotent, so a partially processed delivery can be retried.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stillroom.functions.probability import clipped_neg_log
from stillroom.functions.sql import literal
from stillroom.models.catalog import TextModel, score_models
from stillroom.models.distillation import DistillationData, save_run
from stillroom.operators import corpus
from stillroom.operators.metrics import classification_metrics
from stillroom.operators.periods import quarters
from stillroom.operators.teacher_outputs import get_latest_margins
from stillroom.options import Options
from stillroom.plans.inputs import JobInputs
from stillroom.plans.students import LOGISTIC
from stillroom.registry.store import Registry
from stillroom.session import run_concurrently
from stillroom.sources import files
from stillroom.sources.corpus_table import SCHEMA, CorpusTable
from stillroom.sources.stored import VersionedTable, current_version, new_version
from stillroom.sources.tables import create_local_df, read_validated_table

_REPORT_SCHEMA = """period string, n_added bigint, n_stored bigint, n_fit bigint, n_test bigint,
    log_loss double, accuracy double, previous_log_loss double, previous_accuracy double"""


class GrowingCorpus:
    """An incrementally loaded corpus directory, optionally initialized by ``corpus_ingest``."""

    def __init__(self, spark: SparkSession, folder: str, options: Options) -> None:
        self.spark = spark
        self.folder = folder
        self.options = options
        self.corpus = CorpusTable(
            spark, f"{folder}/corpus", n_buckets=options.execution.n_buckets
        )
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", SCHEMA)
        self.registry = Registry(spark, f"{folder}/registry")

    def history(self) -> list[dict[str, Any]]:
        """Return the reports of completed deliveries in processing order."""
        version_dir = current_version(self.spark, f"{self.folder}/history")
        return (
            files.read_json(self.spark, f"{version_dir}/deliveries.json")
            if version_dir
            else []
        )

    def add(self, name: str, reviews: DataFrame) -> None:
        """Append reviews with new IDs to the corpus, or quarantine them with a rejection reason."""
        validated = corpus.with_status(reviews)

        def append_new_reviews(table: VersionedTable, condition: str) -> None:
            deduplicated = corpus.deduplicate_with_counts(validated.filter(condition))
            new_reviews = deduplicated.join(
                table.read().select("review_id"), "review_id", "left_anti"
            )
            table.append(new_reviews.selectExpr("*", f"{literal(name)} AS delivery"))

        run_concurrently(
            self.spark,
            lambda: append_new_reviews(self.corpus, corpus.IS_ACCEPTED),
            lambda: append_new_reviews(self.quarantine, f"NOT {corpus.IS_ACCEPTED}"),
        )

    def refresh(
        self, name: str, reviews: DataFrame, margins: DataFrame
    ) -> dict[str, Any]:
        """Ingest a delivery, retrain on the updated corpus, and compare with the previous student.

        Both students are evaluated on this delivery's test reviews. Training is skipped unless both
        classes have reviews with a teacher margin. If the named delivery has already completed,
        its report is returned without reprocessing.
        """
        history = self.history()
        if existing_reports := [
            report for report in history if report["period"] == name
        ]:
            return existing_reports[0]
        self.add(name, reviews)
        stored = self.corpus.read()
        in_delivery = f"delivery = {literal(name)}"
        counts = stored.selectExpr(
            f"count_if({in_delivery}) AS n_added",
            "count(*) AS n_stored",
            f"count_if({in_delivery} AND split = 'test') AS n_test",
        )
        train_data = DistillationData.of(
            corpus.labelled(stored, "train"), margins, self.options
        )
        has_student = bool(
            train_data.pairing.n_negative and train_data.pairing.n_positive
        )
        models = {}
        if history and history[-1]["has_student"]:
            models["previous_"] = TextModel.load(
                self.spark, self._run_dir(history[-1]["period"])
            )
        if has_student:
            models[""] = train_data.distil(self.options).model
            save_run(self.spark, self._run_dir(name), models[""], self.options)
        report = {
            "period": name,
            "has_student": has_student,
            "n_fit": train_data.pairing.n_paired,
            **counts.first().asDict(),
            **_evaluate_models(
                stored.filter(f"{in_delivery} AND split = 'test'"), models
            ),
        }
        if has_student:
            files.write_json(self.spark, f"{self._run_dir(name)}/metrics.json", report)
            model_id = f"{self.options.student.model_type}_{name}"
            self.registry.register_run(self._run_dir(name), model_id)
        with new_version(self.spark, f"{self.folder}/history") as folder:
            files.write_json(
                self.spark, f"{folder}/deliveries.json", [*history, report]
            )
        return report

    def _run_dir(self, name: str) -> str:
        return f"{self.folder}/runs/{files.sanitize_file_name(name)}"


def _evaluate_models(
    test: DataFrame, models: Mapping[str, TextModel]
) -> dict[str, float]:
    """Return each model's metrics prefixed with its key, or an empty dict if ``test`` is empty."""
    if not models:
        return {}
    scored = score_models(test.select("label", "text"), models)
    log_loss_expr = (
        f"avg({clipped_neg_log('if(label = 1, prob_1, 1D - prob_1)')}) AS log_loss"
    )
    return {
        f"{row.model_id}{name}": row[name]
        for row in classification_metrics(scored, ["model_id"], log_loss_expr).collect()
        for name in ("log_loss", "accuracy", "macro_f1")
    }


def distill_delivery(
    spark: SparkSession,
    data_dir: str,
    name: str,
    out_dir: str,
    options: Options = LOGISTIC,
) -> DataFrame:
    """Add the reviews in ``data_dir`` to the corpus in ``out_dir`` and retrain its student."""
    inputs = JobInputs(spark, data_dir, options)
    growing_corpus = GrowingCorpus(spark, out_dir, inputs.with_stop_words())
    reviews = read_validated_table(spark, data_dir, "reviews")
    report = growing_corpus.refresh(str(name), reviews, inputs.margins())
    growing_corpus.registry.publish()
    return create_local_df(spark, [report], _REPORT_SCHEMA)


def distill_growing_corpus(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    options: Options = LOGISTIC,
) -> DataFrame:
    """Ingest reviews in quarterly batches and compare each new student with the previous one.

    Each student is trained on teacher outputs scored before the end of its quarter. Reviews with
    a null ``posted_at`` are included in the first quarter.
    """
    inputs = JobInputs(spark, data_dir, options)
    growing_corpus = GrowingCorpus(
        spark, files.output_dir(spark, out_dir), inputs.with_stop_words()
    )
    reviews = read_validated_table(spark, data_dir, "reviews")
    reports = []
    for quarter in quarters(reviews, "posted_at"):
        undated_filter = "false" if reports else "posted_at IS NULL"
        batch = reviews.filter(f"{quarter.holds('posted_at')} OR {undated_filter}")
        margins = get_latest_margins(
            inputs.logits().filter(f"scored_at < {quarter.end}")
        )
        reports.append(growing_corpus.refresh(quarter.name, batch, margins))
    growing_corpus.registry.publish()
    return create_local_df(spark, reports, _REPORT_SCHEMA)
