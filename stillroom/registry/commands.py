"""The ``registry`` CLI subcommands. Each returns a DataFrame or a small dict to display or write."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame

from stillroom.options import TASKS
from stillroom.registry.entries import (
    comparison,
    filter_entries,
    sort_listing,
    build_listing,
)
from stillroom.registry.export import export_best, export_model
from stillroom.registry.ranking import get_best_entry
from stillroom.registry.store import Registry


def _handle_register(registry: Registry, args: Namespace) -> dict:
    model_id = registry.register_run(
        args.run_dir, args.model_id, args.description, args.metrics
    )
    registry.publish()
    return {"registered": model_id}


def _handle_list(registry: Registry, args: Namespace) -> DataFrame:
    entries_df = filter_entries(registry.entries(), args.task, args.model_type)
    return sort_listing(build_listing(entries_df, args.metrics, args.sort, args.desc))


def _handle_compare(registry: Registry, args: Namespace) -> DataFrame:
    filters = (args.model_ids, args.task, args.model_type)
    comparison_df = comparison(
        registry.entries(), *filters, args.metrics, args.sort, args.desc
    )
    return sort_listing(comparison_df)


def _handle_show(registry: Registry, args: Namespace) -> dict:
    entry = registry.get(args.model_id)
    if entry is None:
        raise ValueError(f"there is no model {args.model_id!r} in the registry")
    return entry.asDict()


def _handle_best(registry: Registry, args: Namespace) -> dict:
    entry = get_best_entry(registry.entries(), args.task, args.model_type)
    return entry.asDict() if entry else {}


def _handle_export(registry: Registry, args: Namespace) -> DataFrame | dict:
    entries_df = registry.entries()
    copy_files = not args.paths_only
    if args.model_id:
        with_metrics = not args.no_metrics
        return {
            "path": export_model(
                entries_df, args.model_id, args.to, with_metrics, copy_files
            )
        }
    return export_best(entries_df, args.to, args.task, args.model_type, copy_files)


def _handle_delete(registry: Registry, args: Namespace) -> dict:
    unknown_ids = {row.model_id for row in registry.delete(args.model_ids).collect()}
    registry.publish()
    return {
        "deleted": sorted(set(args.model_ids) - unknown_ids),
        "unknown": sorted(unknown_ids),
    }


def add_subcommands(parser: ArgumentParser, parent_parser: ArgumentParser) -> None:
    """Add the registry subcommands to ``parser``, each inheriting ``parent_parser``'s arguments."""
    parser.add_argument("--dir", required=True, help="folder of the registry")
    subparsers = parser.add_subparsers(dest="action", required=True)

    def add_command(name: str, handler: Callable, help_text: str) -> ArgumentParser:
        subparser = subparsers.add_parser(name, help=help_text, parents=[parent_parser])
        subparser.set_defaults(
            handle=lambda spark, args: handler(Registry(spark, args.dir), args)
        )
        return subparser

    register_parser = add_command(
        "register", _handle_register, "register the student of a run folder"
    )
    register_parser.add_argument("run_dir")
    register_parser.add_argument("--model-id", help="by default its type and the time")
    register_parser.add_argument("--description")
    register_parser.add_argument(
        "--metrics", help="an evaluation report or other JSON file of figures"
    )

    compare_parser = add_command(
        "compare", _handle_compare, "compare chosen models, or those of a task"
    )
    compare_parser.add_argument("model_ids", nargs="*")
    for listing_parser in (
        add_command("list", _handle_list, "list the live models"),
        compare_parser,
    ):
        listing_parser.add_argument("--task")
        listing_parser.add_argument("--model-type")
        listing_parser.add_argument("--metrics", nargs="+", help="by default all")
        listing_parser.add_argument("--sort", help="a metric or field")
        listing_parser.add_argument("--desc", action="store_true")

    add_command("show", _handle_show, "show one model's entry").add_argument("model_id")

    best_parser = add_command("best", _handle_best, "show the best model of a task")
    best_parser.add_argument("task", choices=TASKS)
    best_parser.add_argument("--model-type")

    export_parser = add_command(
        "export", _handle_export, "export the best models, or one model"
    )
    export_parser.add_argument("to", help="the inference folder")
    export_parser.add_argument("--model-id")
    export_parser.add_argument("--task", nargs="+", default=())
    export_parser.add_argument("--model-type", nargs="+", default=())
    export_parser.add_argument(
        "--no-metrics", action="store_true", help="with --model-id"
    )
    export_parser.add_argument(
        "--paths-only", action="store_true", help="record paths, copy no files"
    )

    add_command("delete", _handle_delete, "withdraw models").add_argument(
        "model_ids", nargs="+"
    )
