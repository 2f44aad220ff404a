"""Command-line interface with one subcommand per batch job."""

from __future__ import annotations

import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starsift import schemas
from starsift.defaults import DATE_FORMATS, NULL_MARKERS, QUOTA_PER_APP
from starsift.jobs import load, publish, scripts, train
from starsift.jobs.analyze import run_analysis
from starsift.jobs.clean import run_cleaning
from starsift.jobs.collect import run_collection, run_history
from starsift.jobs.end_to_end import run_all
from starsift.jobs.exchange import run_file_check, run_raw_import
from starsift.jobs.load_database import run_database_load, verify_database
from starsift.jobs.reporting import run_charts, run_report
from starsift.jobs.results import JobResult, quarantine_malformed
from starsift.jobs.update import run_update
from starsift.learning.naive_bayes import NaiveBayes
from starsift.operators.classifiers import DEFAULT_BATCH_SIZE, WordWeights, onnx_model
from starsift.operators.deliveries import REQUIRED_HEADERS
from starsift.operators.dictionaries import stop_word_list
from starsift.operators.idioms import Idioms
from starsift.operators.keyword_index import ThemeMatcher, theme_matcher
from starsift.operators.keywords import TfIdf
from starsift.operators.lexicon import Lexicon
from starsift.operators.sentiment import Tagger
from starsift.operators.themes import ThemeRules
from starsift.plans.catalog import named_queries
from starsift.session import get_session
from starsift.sources.database import Database
from starsift.sources.datasets import (
    check_no_path_overlap,
    check_dataset_exists,
    open_dataset,
    read_dataset,
    read_lexicon,
    write_dataset,
)
from starsift.sources.filesystem import Location
from starsift.sources.store import ReviewStore

# Limits terminal output only; reports are written in full.
MAX_DISPLAY_ROWS = 100

_OPTIONS = {
    "--input": {"required": True, "help": "data set to read"},
    "--feed": {"required": True, "nargs": "+", "help": "data sets of feed items"},
    "--output": {"required": True, "help": "where to write; what is there is replaced"},
    "--work": {
        "required": True,
        "help": "folder for all stages; give it again to resume",
    },
    "--store": {"required": True, "help": "folder of the review store"},
    "--apps": {"required": True, "help": "data set of the configured apps"},
    "--kind": {
        "required": True,
        "choices": list(REQUIRED_HEADERS),
        "help": "what the files hold",
    },
    "--quota": {
        "type": int,
        "default": QUOTA_PER_APP,
        "help": "reviews per app and run",
    },
    "--quarantine": {"help": "where to write the rows that are turned away"},
    "--null-ids": {
        "choices": ["collapse", "keep"],
        "default": "collapse",
        "help": "whether rows without a review id count as copies of each other",
    },
    "--na-strings": {
        "nargs": "*",
        "metavar": "TEXT",
        "help": "fields that mean null, such as N/A (default: none, or the usual ones on import)",
    },
    "--date-forms": {
        "nargs": "*",
        "metavar": "FORM",
        "help": f"date forms besides ISO (default: none, or {' and '.join(DATE_FORMATS)} on import)",
    },
    "--infer-dates": {
        "action": "store_true",
        "help": "let each file's own dates decide whether it writes the day or the month first",
    },
    "--refresh-banks": {
        "metavar": "APPS",
        "help": "first upsert the banks of these apps",
    },
    "--lexicon": {"required": True, "help": "data set or .txt file of word valences"},
    "--modifiers": {
        "help": "data set of modifier words (default: a short English list)"
    },
    "--idioms": {
        "nargs": "?",
        "const": "",
        "metavar": "IDIOMS",
        "help": "also score idioms and emoji: those of this data set, or else a short list",
    },
    "--themes": {
        "help": "data set of theme rules (default: the standard banking themes)"
    },
    "--stop-words": {"help": "data set of stop words (default: Spark's English list)"},
    "--backend": {
        "choices": ["lexicon", "weights", "trained", "onnx"],
        "default": "lexicon",
        "help": "what gives the sentiment label",
    },
    "--model": {"help": "the backend's word weights, trained model or ONNX folder"},
    "--batch-size": {
        "type": int,
        "default": DEFAULT_BATCH_SIZE,
        "help": "texts per model call",
    },
    "--from-clean": {
        "action": "store_true",
        "help": "the input was cleaned but not analysed",
    },
    "--strict": {"action": "store_true", "help": "fail instead of quarantining rows"},
    "--url": {
        "required": True,
        "help": "JDBC URL; PGUSER and PGPASSWORD are used if set",
    },
    "--slice": {
        "nargs": 2,
        "metavar": ("BANK_ID", "MONTH"),
        "help": "refresh only this slice",
    },
    "--test-from": {
        "required": True,
        "type": date.fromisoformat,
        "help": "reviews from this day on are used for testing and not for training",
    },
    "--script": {"help": "file of SQL statements (default: the verification script)"},
    "--database": {
        "help": "name of the store in the catalog (default: made from its path)"
    },
    "--results": {"help": "folder in which to write each statement's result"},
    "--tables": {"required": True, "help": "folder of Parquet tables"},
    "--save": {"help": "also write the result to this data set"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "%(choices)s",
    },
}
_TAGGING_OPTIONS = (
    "--lexicon --modifiers --idioms --themes --backend --model --batch-size"
)


def _subcommand(options: str) -> Callable[[Callable], Callable]:
    def decorator(method: Callable) -> Callable:
        method.options = options.split()
        return method

    return decorator


class Commands:
    """CLI subcommands. Each ``@_subcommand`` method's docstring is used as its help text."""

    def __init__(self, spark: SparkSession, args: Namespace):
        self.spark = spark
        self.given = args

    @_subcommand("--feed --output --apps --quota")
    def collect(self) -> JobResult:
        """Ingest landed feed pages into the raw dataset."""
        args = self.given
        return run_collection(
            self.spark, args.feed, args.output, self._apps(), args.quota
        )

    @_subcommand("--feed --output")
    def history(self) -> JobResult:
        """Write every version of each review in the feed, with its validity period."""
        return run_history(self.spark, self.given.feed, self.given.output)

    @_subcommand("--input --kind --output")
    def check_files(self) -> JobResult:
        """Check the headers of delivered CSV files for missing required columns."""
        return run_file_check(
            self.spark, self.given.input, self.given.kind, self.given.output
        )

    @_subcommand("--input --output --na-strings --date-forms --infer-dates")
    def import_files(self) -> JobResult:
        """Import and clean a directory of raw CSV files as one batch, accounting for every record."""
        args = self.given
        return run_raw_import(
            self.spark,
            args.input,
            args.output,
            na_strings=NULL_MARKERS if args.na_strings is None else args.na_strings,
            date_forms=DATE_FORMATS if args.date_forms is None else args.date_forms,
            infer_dates=args.infer_dates,
        )

    @_subcommand(
        "--input --output --quarantine --null-ids --na-strings --date-forms --infer-dates"
    )
    def clean(self) -> JobResult:
        """Validate and deduplicate the raw dataset."""
        args = self.given
        return run_cleaning(
            self.spark,
            args.input,
            args.output,
            quarantine_path=args.quarantine,
            null_ids=args.null_ids,
            na_strings=args.na_strings or (),
            date_forms=args.date_forms or (),
            infer_dates=args.infer_dates,
        )

    @_subcommand(f"--input --output {_TAGGING_OPTIONS} --stop-words")
    def analyze(self) -> JobResult:
        """Assign a sequence number, sentiment and theme to each clean review."""
        args = self.given
        return run_analysis(
            self.spark, args.input, args.output, self._tagger(), self._tfidf()
        )

    @_subcommand("--input --store --apps --from-clean --strict")
    def load(self) -> JobResult:
        """Overwrite the store's reviews and verify them."""
        args = self.given
        return load.run_load(
            self._store(),
            args.input,
            self._apps(),
            from_clean=args.from_clean,
            strict=args.strict,
        )

    @_subcommand("--input --url --apps --from-clean --quarantine --strict")
    def load_database(self) -> JobResult:
        """Overwrite a relational database's reviews and verify them."""
        args = self.given
        return run_database_load(
            self._database(),
            args.input,
            self._apps(),
            from_clean=args.from_clean,
            quarantine_path=args.quarantine,
            strict=args.strict,
        )

    @_subcommand("--url --refresh-banks")
    def verify_database(self) -> JobResult:
        """Report on a relational database's reviews without changing them."""
        apps_df = self._table(self.given.refresh_banks, schemas.APPS)
        reports = verify_database(self._database(), apps_df)
        return JobResult(reports["bank_totals"], reports)

    @_subcommand("--input --store --apps")
    def merge(self) -> JobResult:
        """Merge an analysis dataset into the store by review id."""
        return load.run_merge(self._store(), self.given.input, self._apps())

    @_subcommand(f"--feed --store --apps {_TAGGING_OPTIONS}")
    def update(self) -> JobResult:
        """Incrementally update the store from a collection run, analyzing only new data."""
        feed = open_dataset(self.spark, self.given.feed, schemas.FEED)
        store = self._store()
        result = run_update(store, feed.rows, self._apps(), self._tagger())
        return quarantine_malformed(result, feed, store.path)

    @_subcommand("--store --script --database --results")
    def sql(self) -> JobResult:
        """Query or modify the store's banks and reviews tables with SQL."""
        args = self.given
        script = scripts.VERIFICATION_SCRIPT
        check_dataset_exists(self.spark, args.store, "store")
        if args.script:
            check_dataset_exists(self.spark, args.script, "script")
            script = Location(self.spark, args.script).read_text()
        return scripts.run_script(
            self._store(), script, database=args.database, output_path=args.results
        )

    @_subcommand("--store --apps")
    def verify(self) -> JobResult:
        """Refresh the store's banks and report on its reviews."""
        return load.run_verification(self._store(), self._apps())

    @_subcommand(f"--store {_TAGGING_OPTIONS}")
    def backfill(self) -> JobResult:
        """Tag the stored reviews that have no sentiment or theme."""
        return load.run_backfill(self._store(), self._tagger())

    @_subcommand("--store --apps")
    def retire(self) -> JobResult:
        """Delete unconfigured banks and their reviews from the store."""
        return load.run_retirement(self._store(), self._apps())

    @_subcommand("--store --output --slice")
    def publish(self) -> JobResult:
        """Write the stored reviews partitioned by bank and month."""
        reviews_df = self._store().reviews.read()
        args = self.given
        if args.slice:
            return publish.refresh_partition(
                reviews_df, args.output, int(args.slice[0]), args.slice[1]
            )
        return publish.run_publication(reviews_df, args.output)

    @_subcommand("--store --output")
    def dashboard(self) -> JobResult:
        """Write the store's metrics by bank, month, theme and sentiment, with all subtotals."""
        check_no_path_overlap(self.spark, self.given.store, self.given.output)
        return publish.run_dashboard(self._store().reviews.read(), self.given.output)

    @_subcommand("--input --output --stop-words")
    def charts(self) -> JobResult:
        """Write the data for the five standard charts."""
        return run_charts(
            self.spark, self.given.input, self.given.output, self._tfidf()
        )

    @_subcommand("--input --output --stop-words")
    def report(self) -> JobResult:
        """Write the insights report as text."""
        return run_report(
            self.spark, self.given.input, self.given.output, self._tfidf()
        )

    @_subcommand(f"--feed --work --apps --quota {_TAGGING_OPTIONS}")
    def run_all(self) -> JobResult:
        """Collect, clean, analyze, load and summarize, resuming an interrupted run."""
        args, apps_df = self.given, self._apps()
        return run_all(
            self.spark, args.feed, args.work, apps_df, self._tagger(), args.quota
        )

    @_subcommand("--input --output --test-from")
    def train_sentiment(self) -> JobResult:
        """Train a sentiment model on star ratings, for use with --backend trained."""
        return train.run_sentiment_training(
            self._scored(), self.given.output, self.given.test_from
        )

    @_subcommand("--input --output --test-from --themes")
    def train_themes(self) -> JobResult:
        """Train a theme model on tagged reviews."""
        args, themes = self.given, self._themes().themes
        return train.run_theme_training(
            self._scored(), themes, args.output, args.test_from
        )

    @_subcommand("--input --output --stop-words")
    def cluster(self) -> JobResult:
        """Cluster low-rated reviews into complaint categories."""
        return train.run_clustering(
            self._scored(), self._tfidf().stop_words, self.given.output
        )

    @_subcommand("--input --output --stop-words")
    def topics(self) -> JobResult:
        """Find ten topics across all reviews, with top terms and per-review topic distributions."""
        stop_words = self._tfidf().stop_words
        return train.run_topic_discovery(self._scored(), stop_words, self.given.output)

    @_subcommand("name --tables --save")
    def query(self) -> JobResult:
        """Run a named query over a directory of Parquet tables."""
        result_df = named_queries()[self.given.name](self.spark, self.given.tables)
        if self.given.save:
            check_no_path_overlap(self.spark, self.given.tables, self.given.save)
            result_df = write_dataset(result_df, self.given.save)
        return JobResult(result_df, {self.given.name: result_df})

    def _table(self, path: str | None, spec: schemas.DatasetSpec) -> DataFrame | None:
        return read_dataset(self.spark, path, spec) if path else None

    def _apps(self) -> DataFrame:
        return self._table(self.given.apps, schemas.APPS)

    def _scored(self) -> DataFrame:
        return self._table(self.given.input, schemas.ANALYSIS)

    def _themes(self) -> ThemeMatcher:
        rules_df = self._table(self.given.themes, schemas.THEME_RULES)
        return ThemeRules() if rules_df is None else theme_matcher(rules_df)

    def _idioms(self) -> Idioms | None:
        if self.given.idioms:
            return Idioms(self._table(self.given.idioms, schemas.IDIOMS))
        return None if self.given.idioms is None else Idioms.standard(self.spark)

    def _store(self) -> ReviewStore:
        return ReviewStore(self.spark, self.given.store)

    def _database(self) -> Database:
        credentials = {
            "user": os.environ.get("PGUSER"),
            "password": os.environ.get("PGPASSWORD"),
        }
        return Database(
            self.spark, self.given.url, {k: v for k, v in credentials.items() if v}
        )

    def _tfidf(self) -> TfIdf:
        return TfIdf(
            stop_word_list(self._table(self.given.stop_words, schemas.STOP_WORDS))
        )

    def _tagger(self) -> Tagger:
        args = self.given
        if (args.backend == "lexicon") != (args.model is None):
            raise ValueError("--model goes with every --backend except lexicon")
        backends = {
            "lexicon": lambda: None,
            "weights": lambda: WordWeights(self._table(args.model, schemas.WEIGHTS)),
            "trained": lambda: NaiveBayes(self.spark, args.model),
            "onnx": lambda: onnx_model(self.spark, args.model, args.batch_size),
        }
        modifiers_df = self._table(args.modifiers, schemas.MODIFIERS)
        lexicon = Lexicon(
            read_lexicon(self.spark, args.lexicon), modifiers_df, self._idioms()
        )
        return Tagger(lexicon, self._themes(), backends[args.backend]())


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "starsift", description="App-store review analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            doc = method.__doc__
            subparser = subparsers.add_parser(
                name.replace("_", "-"), help=doc, description=doc
            )
            subparser.set_defaults(run=method)
            for option in method.options:
                subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and print its reports. Return 1 if the input is missing or invalid."""
    args = build_parser().parse_args(argv)
    try:
        result = args.run(
            Commands(SparkSession.getActiveSession() or get_session(), args)
        )
    except (ConnectionError, FileNotFoundError, ValueError) as error:
        print(f"starsift: {error}", file=sys.stderr)
        return 1
    for name, report in result.reports.items():
        print(name)
        sort_cols = [
            column
            for column in ("bank_id", "bank", "rating")
            if column in report.columns
        ]
        display_df = (
            report.orderBy(sort_cols) if sort_cols and not result.in_order else report
        )
        display_df.show(MAX_DISPLAY_ROWS, truncate=False)
    for note in result.notes:
        print(note)
    if "output" in args:
        print(f"Wrote {args.output}")
    return 0
