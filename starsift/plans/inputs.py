"""Access to a folder's input tables, and the dictionaries, store and datasets built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.analyze import run_analysis
from starsift.operators.classifiers import Classifier, WordWeights
from starsift.operators.cleaning import clean
from starsift.operators.dictionaries import stop_word_list
from starsift.operators.keyword_index import ThemeMatcher, theme_matcher
from starsift.operators.keywords import TfIdf
from starsift.operators.lexicon import Lexicon
from starsift.operators.scaling import spread
from starsift.operators.sentiment import Tagger
from starsift.session import run_in_parallel
from starsift.sources.datasets import write_dataset
from starsift.sources.scratch import create_scratch_folder
from starsift.sources.store import ReviewStore
from starsift.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Inputs:
    spark: SparkSession
    folder: str

    def __getitem__(self, table: str) -> DataFrame:
        return read_table(self.spark, self.folder, table)

    def texts(self, table: str) -> DataFrame:
        """Read a table and distribute it across partitions for per-row text processing."""
        return spread(self[table])

    def path(self, table: str) -> str:
        return table_path(self.folder, table)

    def output(self, name: str) -> str:
        """Return an unused scratch path for a job's output."""
        return f"{create_scratch_folder(self.spark, 'output')}/{name}"

    def clean_path(self) -> str:
        """Write the cleaned reviews to a new dataset and return its path for downstream jobs."""
        path = self.output("clean.parquet")
        write_dataset(clean(self["raw_reviews"]), path)
        return path

    def stop_words(self) -> list[str]:
        return stop_word_list(self["stop_words"])

    def tfidf(self) -> TfIdf:
        return TfIdf(self.stop_words())

    def themes(self) -> ThemeMatcher:
        return theme_matcher(self["theme_rules"])

    def lexicon(self) -> Lexicon:
        return Lexicon(self["lexicon_words"], self["modifier_words"])

    def word_model(self) -> WordWeights:
        return WordWeights(self["classifier_weights"])

    def tagger(self, model: Classifier | None = None) -> Tagger:
        return Tagger(self.lexicon(), self.themes(), model)

    def store(self, *, banks: bool = True, reviews: bool = True) -> ReviewStore:
        """Create a store, optionally seeded with the folder's stored banks and reviews."""
        return ReviewStore(
            self.spark,
            self.output("store"),
            banks=self["stored_banks"] if banks else None,
            reviews=self["stored_reviews"] if reviews else None,
        )

    def analysis(self, model: Classifier | None = None) -> DataFrame:
        """Clean the folder's raw reviews, run the analysis job and return its output."""
        clean_path, tagger, tfidf = run_in_parallel(
            self.spark, self.clean_path, lambda: self.tagger(model), self.tfidf
        )
        return run_analysis(
            self.spark, clean_path, self.output("analysis"), tagger, tfidf
        ).rows
