"""Command-line interface: python -m mailsift <job> ..."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

import mailsift.queries
from mailsift.defaults import LABEL_DESCRIPTIONS, default_phrases
from mailsift.models.classifier import TextClassifier
from mailsift.models.scorers import EntailmentScorer
from mailsift.operators import training_sets
from mailsift.operators.enrichment import drop_null_bodies, with_clean_body
from mailsift.operators.zero_shot import DEFAULT_PRESET, PRESETS
from mailsift.plans import (
    classify,
    experiments,
    hand_labels,
    ingest,
    mailbox,
    relabelling,
)
from mailsift.session import build_session
from mailsift.sources.csv_records import stream_lines
from mailsift.sources.inputs import ADDED_COLUMNS, PLACE_COLUMNS, load_mail, read_input
from mailsift.sources.tables import repartition_small_scan, write_table
from mailsift.streaming.exports import label_exports


def _load_phrases(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return spark.read.parquet(args.phrases) if args.phrases else default_phrases(spark)


def _parse_candidate(text: str) -> tuple[str | None, str]:
    code, separator, description = text.partition("=")
    return (code, description) if separator else (None, text)


def _run_classify(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Enrich and classify emails, then write the results as Parquet and CSV, with reports."""
    scorer = EntailmentScorer(args.entailment_model) if args.entailment_model else None
    candidates = args.label or LABEL_DESCRIPTIONS.items()
    return classify.classify_emails(
        spark,
        args.input,
        args.output,
        args.model,
        _load_phrases(spark, args),
        args.calls,
        args.preset,
        scorer,
        candidates,
    )


def _run_experiments(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Compare models trained on real, synthetic and combined data; label real emails with the combined model."""
    phrases = _load_phrases(spark, args)
    return experiments.classify_with_combined_training(
        spark, args.input, args.synthetic, args.output, phrases
    )


def _run_enrich(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Write each email's cleaned text, rule label, sentiment, entities and summary."""
    return mailbox.write_enriched(
        load_mail(spark, args.input, args.output),
        _load_phrases(spark, args),
        args.output,
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load CSV exports into a typed table and quarantine malformed records."""
    return ingest.ingest_exports(
        read_input(spark, args.input), args.output, needs_id=False
    )


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Incrementally label CSV exports added to a directory since the last run."""
    job = label_exports(
        stream_lines(spark, args.input),
        _load_phrases(spark, args),
        args.output,
        needs_id=False,
    )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    job.start(**trigger).awaitTermination()
    return job.table.read()


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train the ensemble on the rule labels of all emails and save it to the output directory."""
    emails_df = drop_null_bodies(load_mail(spark, args.input, args.output))
    TextClassifier.fit(
        training_sets.from_real(emails_df, _load_phrases(spark, args), key="row_id")
    ).save(spark, args.output)


def _run_predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Predict email labels with a saved ensemble."""
    cleaned_df = with_clean_body(
        drop_null_bodies(load_mail(spark, args.input, args.output))
    )
    predictions_df = TextClassifier.load(spark, args.saved_model).predict(cleaned_df)
    return write_table(
        predictions_df.drop(*ADDED_COLUMNS, "email_body", "clean_body"),
        args.output,
        "predictions",
    )


def _run_labeling_sheet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Sample distinct emails for each final label and write a CSV sheet for manual labeling."""
    classified_df = repartition_small_scan(spark.read.parquet(args.input))
    key_columns = [name for name in PLACE_COLUMNS if name in classified_df.columns] or [
        "email_id"
    ]
    return hand_labels.write_sheet(
        classified_df, args.output, args.per_label, key=key_columns
    )


def _run_evaluate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Evaluate a saved ensemble and the rules against manually labeled CSV files."""
    return hand_labels.evaluate_labelers(
        spark, args.saved_model, args.input, args.output, _load_phrases(spark, args)
    )


def _run_relabel(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh stored rule labels from the current emails and phrases; report changes caused by the new phrases."""
    emails_df = drop_null_bodies(repartition_small_scan(spark.read.parquet(args.input)))
    return relabelling.relabel(emails_df, None, _load_phrases(spark, args), args.output)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a built-in query, merge or streaming job on a directory of tables."""
    query = get_builtin_queries()[args.name]
    if "output_dir" in inspect.signature(query).parameters:
        return query(spark, args.input, args.output)
    return write_table(query(spark, args.input), args.output, args.name)


def get_builtin_queries() -> dict[str, Callable]:
    """Return the public DataFrame-returning functions in `mailsift.queries` by name, excluding `read_*`."""
    queries = {}
    for module_info in pkgutil.iter_modules(
        mailsift.queries.__path__, "mailsift.queries."
    ):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name), inspect.isfunction
        ):
            returns_dataframe = (
                inspect.signature(function).return_annotation is DataFrame
            )
            if (
                returns_dataframe
                and function.__module__ == module_info.name
                and not name.startswith(("_", "read_"))
            ):
                queries[name] = function
    return queries


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Run the selected job with `args.run(spark, args)`."""
    parser = argparse.ArgumentParser(prog="mailsift", description=mailsift.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        handler: Callable,
        input_help: str = "CSV export(s) or a Parquet table",
    ) -> argparse.ArgumentParser:
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        job_parser.set_defaults(run=handler)
        job_parser.add_argument("--input", required=True, help=input_help)
        job_parser.add_argument(
            "--output", required=True, help="the folder to write to"
        )
        return job_parser

    classify_parser = add_job("classify", _run_classify)
    classify_parser.add_argument(
        "--model", choices=classify.MODELS, default=classify.ENSEMBLE
    )
    classify_parser.add_argument(
        "--calls", help="zero-shot: Parquet table of an outside model's logits"
    )
    classify_parser.add_argument(
        "--preset",
        choices=PRESETS,
        default=DEFAULT_PRESET,
        help="zero-shot: whose logits to use",
    )
    classify_parser.add_argument(
        "--entailment-model", help="zero-shot: folder of an ONNX model to run instead"
    )
    classify_parser.add_argument(
        "--label",
        action="append",
        type=_parse_candidate,
        metavar="[CODE=]DESCRIPTION",
        help="with --entailment-model: a label to choose from, once per label (default: the built-in six)",
    )

    experiments_parser = add_job("experiments", _run_experiments)
    experiments_parser.add_argument(
        "--synthetic", required=True, help="mail with a true_label column"
    )

    watch_parser = add_job(
        "watch", _run_watch, input_help="the folder in which CSV exports arrive"
    )
    watch_parser.add_argument(
        "--every",
        help='keep running and look for new files at this interval, e.g. "1 minute"',
    )

    sheet_parser = add_job(
        "sheet",
        _run_labeling_sheet,
        input_help="the table classified_emails that classify wrote",
    )
    sheet_parser.add_argument(
        "--per-label",
        type=int,
        default=hand_labels.SAMPLES_PER_LABEL,
        help="default: %(default)s",
    )

    evaluate_parser = add_job(
        "evaluate",
        _run_evaluate,
        input_help="CSV file(s) with a true_label column, such as filled-in sheets",
    )
    relabel_parser = add_job("relabel", _run_relabel, input_help="a Parquet table")
    enrich_parser = add_job("enrich", _run_enrich)
    train_parser = add_job("train", _run_train)
    for job_parser in (
        classify_parser,
        experiments_parser,
        watch_parser,
        evaluate_parser,
        relabel_parser,
        enrich_parser,
        train_parser,
    ):
        job_parser.add_argument(
            "--phrases",
            help="Parquet table of rule phrases (default: the built-in list)",
        )

    for job_parser in (evaluate_parser, add_job("predict", _run_predict)):
        job_parser.add_argument(
            "--saved-model", required=True, help="the output folder of train"
        )
    add_job(
        "ingest", _run_ingest, input_help="CSV export(s) or a Parquet table of them"
    )
    query_parser = add_job(
        "query", _run_query, input_help="a folder of <table>.parquet"
    )
    query_parser.add_argument(
        "name",
        choices=sorted(get_builtin_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("mailsift").setLevel(logging.INFO)
    result = args.run(build_session(), args)
    if result is not None:
        result.show(10, truncate=30)
