"""Shared readers for the job inputs in a data directory."""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from stillroom.models.finetuning import TransformerTeacher
from stillroom.operators.corpus import (
    select_labelled_reviews,
    deduplicate_reviews,
    with_folds,
)
from stillroom.operators.metrics import get_latest_predictions
from stillroom.operators.teacher_outputs import get_latest_margins, filter_by_checkpoint
from stillroom.operators.vectorizer import with_stop_words
from stillroom.options import DEFAULTS, Options
from stillroom.sources.corpus_table import CorpusTable
from stillroom.sources.stored import VersionedTable, current_version
from stillroom.sources.tables import collect_bounded, read_table


@dataclass(frozen=True)
class JobInputs:
    """Reads the tables in ``data_dir`` according to a job's options."""

    spark: SparkSession
    data_dir: str
    options: Options = DEFAULTS

    def table(self, name: str) -> DataFrame:
        """Read a raw table, or the corpus table for ``reviews`` if ``data.corpus_dir`` is set."""
        if name == "reviews" and (corpus_dir := self.options.data.corpus_dir):
            return CorpusTable.existing(self.spark, f"{corpus_dir}/corpus").read()
        return read_table(self.spark, self.data_dir, name)

    def reviews(self, *columns: str) -> DataFrame:
        """Return the deduplicated reviews with ``review_id`` and the given columns."""
        return deduplicate_reviews(self.table("reviews"), *columns)

    def labelled(self, *splits: str) -> DataFrame:
        """Return the deduplicated labelled reviews in ``splits``, with split, label and text."""
        labelled_reviews = select_labelled_reviews(
            self.table("reviews"), self.options.data, *splits
        )
        return deduplicate_reviews(labelled_reviews, "split", "label", "text")

    def folded(self) -> DataFrame:
        """Return the labelled rows, including duplicates, with their fold assignments."""
        return with_folds(self.table("reviews"), self.options.data)

    def margins(self) -> DataFrame:
        """Return the configured teacher's margin for each review whose latest output is valid."""
        return get_latest_margins(self.logits())

    def logits(self) -> DataFrame:
        """Return all logits from the configured teacher."""
        teacher_dir = self.options.data.teacher_dir
        checkpoint = self.options.data.checkpoint_name
        if teacher_dir and current_version(self.spark, f"{teacher_dir}/logits"):
            logits = VersionedTable(self.spark, f"{teacher_dir}/logits").read()
        else:
            logits = read_table(
                self.spark, teacher_dir or self.data_dir, "teacher_logits"
            )
        return (
            logits if checkpoint is None else filter_by_checkpoint(logits, checkpoint)
        )

    def taught_by(self, teacher_dir: str | None) -> JobInputs:
        """Return these inputs with teacher outputs read from ``teacher_dir``, if given."""
        if teacher_dir is None:
            return self
        return replace(
            self, options=self.options.override(data={"teacher_dir": teacher_dir})
        )

    def predictions(self) -> DataFrame:
        """Return the latest logged prediction for each student and review."""
        return get_latest_predictions(self.table("student_scores"))

    def word_pieces(self) -> pa.Table:
        """Collect the subword vocabulary and its weights to the driver."""
        return collect_bounded(self.table("word_pieces"), "word pieces")

    def transformer(self) -> TransformerTeacher:
        """Load the pretrained transformer from ``finetune.model_dir``, or ``data_dir`` if unset."""
        finetune = self.options.finetune
        encoding = self.options.encoding
        model_dir = finetune.model_dir or self.data_dir
        return TransformerTeacher.pretrained(
            self.spark, model_dir, encoding, finetune.n_heads
        )

    def with_stop_words(self) -> Options:
        """Return the options with the vectorizer's stop words populated."""
        vectorizer_options = with_stop_words(
            self.spark, self.data_dir, self.options.vectorizer
        )
        return replace(self.options, vectorizer=vectorizer_options)
